"""Merge arriving batches of raw match rows into the clean match table by match id.

Each micro-batch is cleaned exactly like the batch clean layer; within a batch
the last row per match id in file order wins (arrival order of the files, then
the row's position in its file).  All files that have landed make one batch unless
``max_files_per_trigger`` says otherwise, as every merge writes the whole table.  The merge keeps every stored match the batch
does not mention and takes the batch's row for every id it does, then commits
the result as a new table version.  Merging a batch again changes nothing, so one
re-delivered after a failure does no harm, and a stream that starts over with a
new checkpoint brings the table up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseflow import schemas
from creaseflow.operators.cleaning import standardize_match_rows
from creaseflow.sources.versioned import VersionedStore

TABLE = "matches_clean"
ORDER_COLUMNS = ["__file_time", "__file_name", "__row"]


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach the file arrival time, file name and row position of each raw row."""
    return df.select(
        "*",
        F.col("_metadata.file_modification_time").alias("__file_time"),
        F.col("_metadata.file_name").alias("__file_name"),
        F.col("_metadata.row_index").alias("__row"),
    )


def latest_per_match(batch: DataFrame) -> DataFrame:
    """The last row per match id in file order (rows without order columns keep any one)."""
    if all(c in batch.columns for c in ORDER_COLUMNS):
        order = [F.desc(c) for c in ORDER_COLUMNS]
        w = Window.partitionBy("id").orderBy(*order)
        batch = batch.withColumn("__n", F.row_number().over(w)).filter("__n = 1").drop("__n", *ORDER_COLUMNS)
    else:
        batch = batch.dropDuplicates(["id"])
    return batch


def merge_matches(store: VersionedStore, batch: DataFrame, aliases: DataFrame, fills: DataFrame) -> None:
    """Merge one batch of raw match rows into the store."""
    cleaned = standardize_match_rows(latest_per_match(batch), aliases, fills)
    current = store.read(TABLE, schemas.MATCHES_CLEAN)
    if current is None:
        merged = cleaned
    else:
        kept = current.join(cleaned.select("match_id"), "match_id", "left_anti")
        merged = kept.unionByName(cleaned)
    # co-locate rows by match id so point lookups and later joins prune well
    store.write({TABLE: merged.repartition("match_id")})


def start_upsert(spark: SparkSession, source: str, aliases: DataFrame, fills: DataFrame, store_path: str,
                 checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str = "30 seconds") -> StreamingQuery:
    reader = spark.readStream.schema(schemas.RAW_MATCHES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = with_file_order(reader.parquet(source))
    store = VersionedStore(spark, store_path)

    def merge(batch: DataFrame, _: int) -> None:
        merge_matches(store, batch, aliases, fills)

    w = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def read_matches(spark: SparkSession, store_path: str) -> DataFrame | None:
    return VersionedStore(spark, store_path).read(TABLE, schemas.MATCHES_CLEAN)
