"""Live feed processing: ball state, innings scoreboard and event-time windows.

One stream reads the feed; each micro-batch is folded into the tables of a
versioned store:

* ``balls``   — one row per ball with its highest revision (``live_ball_state``)
* ``innings`` — one scoreboard row per (match, inning) (``live_innings_score``)
* ``windows`` — runs per match in five-minute event-time windows
* ``receipts`` — id and arrival time of every message that has been counted

Only the balls, matches and windows a micro-batch touches are recomputed; all
other rows are carried over.  A correction or a late message simply updates
its ball and every window and scoreboard row that depends on it, so results
never depend on arrival order and late messages are never dropped.  Messages
with a receipt are left out of a batch, so a batch that is delivered again, or a
whole feed read again under a new checkpoint, neither loses nor double-counts
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseflow import schemas
from creaseflow.operators import feed
from creaseflow.sources.versioned import VersionedStore

BALLS, INNINGS, WINDOWS, RECEIPTS = "balls", "innings", "windows", "receipts"
RECEIPT = ["msg_id", "received_at"]


def _replace(current: DataFrame | None, fresh: DataFrame, key: DataFrame, on: list[str]) -> DataFrame:
    if current is None:
        return fresh
    return current.join(key, on, "left_anti").unionByName(fresh)


def fold_batch(store: VersionedStore, batch: DataFrame, window_minutes: int = 5) -> bool:
    """Fold one batch of feed messages into the store; False if all of them were already counted."""
    receipts = store.read(RECEIPTS)
    if receipts is not None:
        batch = batch.join(receipts, RECEIPT, "left_anti")
    if batch.isEmpty():
        return False
    update = feed.ball_state(batch)
    current = store.read(BALLS)
    touched_balls = update.select(*feed.BALL_KEY)
    if current is None:
        balls = update
    else:
        changed = feed.merge_ball_state(current.join(touched_balls, feed.BALL_KEY, "left_semi"), update)
        balls = current.join(touched_balls, feed.BALL_KEY, "left_anti").unionByName(changed)

    version = store.next_version()
    balls = store.stage_table(version, BALLS, balls.repartition("match_id"))
    touched = update.select("match_id").distinct()
    scoped = balls.join(touched, "match_id", "left_semi")
    innings = _replace(store.read(INNINGS), feed.innings_score(scoped), touched, ["match_id"])
    windows = _replace(store.read(WINDOWS), feed.event_windows(scoped, window_minutes), touched, ["match_id"])
    store.stage_table(version, INNINGS, innings)
    store.stage_table(version, WINDOWS, windows)
    counted = batch.select(*RECEIPT).distinct()
    store.stage_table(version, RECEIPTS, counted if receipts is None else receipts.unionByName(counted))
    store.commit(version)
    return True


def start_live_feed(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None,
                    processing_time: str = "10 seconds", window_minutes: int = 5) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.BALL_FEED).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    store = VersionedStore(spark, store_path)

    def fold(batch: DataFrame, _: int) -> None:
        batch.persist()
        try:
            fold_batch(store, batch, window_minutes)
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def read_live(spark: SparkSession, store_path: str, table: str) -> DataFrame | None:
    return VersionedStore(spark, store_path).read(table)
