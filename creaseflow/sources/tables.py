"""Readers and writers of the raw feeds, the clean layer and the summaries.

Tables live under a root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files).  Every read applies the declared schema, so column
pruning and predicate pushdown reach the Parquet scan and a schema drift in a
source is caught at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creaseflow import schemas

# What a CSV export writes for a missing value.
CSV_NULLS = ["", "NA"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema; a declared column the files lack is an error."""
    schema = schema or schemas.RAW_SCHEMAS.get(name) or schemas.SUMMARY_SCHEMAS.get(name) \
        or schemas.CLEAN_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        missing = set(schema.names) - set(reader.parquet(table_path(root, name)).columns)
        if missing:
            raise ValueError(f"{table_path(root, name)} lacks the columns {sorted(missing)}")
        reader = spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header line into typed columns, found by name in any order.

    A header that lacks a declared column or has an unknown one is refused, and so is
    a row with too many or too few fields or a text that is no value of its column's
    type.  Quoted fields may hold commas, doubled quotes and line breaks; text comes
    back as it is, but an empty field and ``NA`` are null.  All files of one call have
    the same header.

    The lines are looked through first: only feeds with line breaks inside quotes need
    one task for each file, so these should come in many files.  All others are split.
    """
    line = F.col("value")
    # A record that goes on in the next line leaves a quote open; a line of mere white space is refused only as a record.
    unsplit = (F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1) | line.rlike(r"^\s+$")
    whole_files = not spark.read.text(path).where(unsplit).isEmpty()
    options = {"header": True, "escape": '"', "multiLine": whole_files, "mode": "FAILFAST", "enforceSchema": False}
    header = spark.read.options(**options).csv(path).columns
    missing, unknown = sorted(set(schema.names) - set(header)), sorted(set(header) - set(schema.names))
    if missing or unknown or len(header) != len(schema):
        raise ValueError(f"the header of {path} lacks {missing} and has unknown columns {unknown}")
    texts = spark.read.options(**options).schema(StructType([StructField(name, StringType()) for name in header])).csv(path)
    columns = []
    for f in schema.fields:
        text = F.when(~F.col(f.name).isin(CSV_NULLS), F.col(f.name))
        if not isinstance(f.dataType, StringType):
            wrong = F.raise_error(F.concat(F.lit(f"no {f.dataType.simpleString()} in column {f.name}: "), text))
            value = text.try_cast(f.dataType)
            text = F.when(text.isNotNull() & value.isNull(), wrong.cast(f.dataType)).otherwise(value)
        columns.append(text.alias(f.name))
    return texts.select(*columns)


def load_csv_feeds(spark: SparkSession, matches: str, deliveries: str, root: str) -> None:
    """Load the match and delivery feeds from CSV and store them as the raw tables under ``root``."""
    for name, path in (("raw_matches", matches), ("raw_deliveries", deliveries)):
        read_csv(spark, path, schemas.RAW_SCHEMAS[name]).write.parquet(table_path(root, name))


def matches_with_balls(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every raw match row with the number of its delivery rows and the sum of their runs."""
    balls = deliveries.groupBy(F.col("match_id").alias("id")).agg(
        F.count("*").alias("deliveries"), F.sum("total_runs").alias("delivery_runs"))
    return matches.join(balls, "id", "left").select(*matches.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("deliveries", "delivery_runs")))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"').option("dateFormat", "yyyy-MM-dd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
