"""Tables as single CSV files, for tools that read no folders of part files."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseflow.sources import fs

#: Doubled quotes inside quoted fields, as ordinary readers expect; white space and backslashes stay as they are.
DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``<folder>/<name>.csv`` and report what the files hold.

    Nulls become empty fields, dates ``yyyy-MM-dd``.  One file has one writer, so each
    table is computed in parallel and its rows then stream through a single task,
    which holds none of them.  Existing files are never replaced.
    """
    taken = set(fs.list_names(spark, folder)) & {f"{name}.csv" for name in tables}
    if taken:
        raise FileExistsError(f"{folder} already holds {sorted(taken)}")
    parts = f"{folder}/_parts-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.repartition(1).write.options(**DIALECT, dateFormat="yyyy-MM-dd", nullValue="", emptyValue="").csv(f"{parts}/{name}")
        written = next(x for x in fs.list_names(spark, f"{parts}/{name}") if x.startswith("part-"))
        fs.move(spark, f"{parts}/{name}/{written}", f"{folder}/{name}.csv")
    fs.remove(spark, parts)
    return reduce(DataFrame.unionAll, (describe_csv(spark, name, f"{folder}/{name}.csv") for name in tables))


def describe_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One row: records, columns and empty fields, counted from the file."""
    rows = spark.read.options(**DIALECT, multiLine=True).csv(path)
    empty = sum((F.count_if(F.coalesce(F.col(f"`{c}`"), F.lit("")) == "") for c in rows.columns), F.lit(0).cast("long"))
    return rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                    F.lit(len(rows.columns)).cast("long").alias("column_count"), empty.alias("empty_cells"))
