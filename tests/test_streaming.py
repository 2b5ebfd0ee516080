"""Streams give the batch result whatever the batching, with repeats and restarts."""

import os

from pyspark.sql import functions as F

from creaseflow import schemas
from creaseflow.operators import cleaning, feed
from creaseflow.sources.tables import read_table
from creaseflow.streaming import live, upsert


def land(df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` files named ``<name>-<i>.parquet`` under ``folder``, split by ``order_col``."""
    bucket = F.abs(F.xxhash64(order_col)) % parts
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}-{i:03d}.parquet")


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_upsert_is_idempotent_and_replaces(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "raw_matches")
    aliases = read_table(spark, root, "label_aliases")
    fills = read_table(spark, root, "city_fills")
    store = upsert.VersionedStore(spark, f"{scratch}/store")
    changed = raw.withColumn("umpire1", F.lit("Changed Umpire"))
    upsert.merge_matches(store, raw, aliases, fills)
    upsert.merge_matches(store, changed, aliases, fills)
    once = rows(upsert.read_matches(spark, f"{scratch}/store"))
    upsert.merge_matches(store, changed, aliases, fills)  # a re-delivered batch changes nothing
    assert rows(upsert.read_matches(spark, f"{scratch}/store")) == once
    upsert.merge_matches(store, raw, aliases, fills)
    got = upsert.read_matches(spark, f"{scratch}/store")
    assert got.count() == got.select("match_id").distinct().count()
    assert rows(got) == rows(cleaning.clean_matches(raw, aliases, fills))


def test_upsert_stream_resumes(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "raw_matches")
    aliases = read_table(spark, root, "label_aliases")
    fills = read_table(spark, root, "city_fills")
    landing = f"{scratch}/landing"
    land(raw, landing, "a", 2, "id")
    q = upsert.start_upsert(spark, landing, aliases, fills, f"{scratch}/store", f"{scratch}/ck")
    q.awaitTermination()
    land(raw, landing, "b", 2, "season")
    q = upsert.start_upsert(spark, landing, aliases, fills, f"{scratch}/store", f"{scratch}/ck")
    q.awaitTermination()
    got = upsert.read_matches(spark, f"{scratch}/store")
    assert rows(got) == rows(cleaning.clean_matches(raw, aliases, fills))


def test_upsert_goes_on_under_a_new_checkpoint(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "raw_matches")
    aliases, fills = read_table(spark, root, "label_aliases"), read_table(spark, root, "city_fills")
    land(raw.filter("id % 2 = 0"), f"{scratch}/first", "a", 2, "id")
    land(raw.filter("id % 2 = 1"), f"{scratch}/second", "a", 1, "id")
    for n in ("first", "second"):
        upsert.start_upsert(spark, f"{scratch}/{n}", aliases, fills, f"{scratch}/store", f"{scratch}/ck-{n}").awaitTermination()
    assert rows(upsert.read_matches(spark, f"{scratch}/store")) == rows(cleaning.clean_matches(raw, aliases, fills))


def test_live_feed_goes_on_under_a_new_checkpoint(spark, data_dir, scratch):
    msgs = read_table(spark, f"{data_dir}/sf0.001", "ball_feed")
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    land(msgs.filter("msg_id % 3 > 0"), landing, "a", 1, "msg_id")
    live.start_live_feed(spark, landing, store, f"{scratch}/ck-1").awaitTermination()
    land(msgs.filter("msg_id % 3 = 0"), landing, "b", 1, "msg_id")
    live.start_live_feed(spark, landing, store, f"{scratch}/ck-2").awaitTermination()  # reads the first files again
    assert rows(live.read_live(spark, store, live.BALLS)) == rows(feed.ball_state(msgs))


def test_live_feed_independent_of_arrival(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    msgs = read_table(spark, root, "ball_feed")
    landing = f"{scratch}/landing"
    # corrections land in the first file, their originals later: the highest revision must still win
    land(msgs.filter(F.col("revision") > 1), landing, "a", 1, "msg_id")
    land(msgs.filter(F.col("revision") == 1), landing, "b", 3, "msg_id")
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    q = live.start_live_feed(spark, landing, store, ck, max_files_per_trigger=1)
    q.awaitTermination()
    q = live.start_live_feed(spark, landing, store, ck, max_files_per_trigger=1)  # restart: nothing new
    q.awaitTermination()
    balls = feed.ball_state(msgs)
    assert rows(live.read_live(spark, store, live.BALLS)) == rows(balls)
    assert rows(live.read_live(spark, store, live.INNINGS)) == rows(feed.innings_score(balls))
    assert rows(live.read_live(spark, store, live.WINDOWS)) == rows(feed.event_windows(balls))
    assert os.path.isdir(ck)


def test_ball_state_keeps_latest_revision(spark):
    # made-up messages: a correction arrives before its original, and a re-send repeats the original
    schema = schemas.BALL_FEED
    base = dict(match_id=1, inning=1, over=0, ball=1, batting_team="Reds", bowling_team="Blues", batter="P",
                bowler="X", extra_runs=0, extras_type=None, is_wicket=0, dismissal_kind=None)
    import datetime as dt
    t0 = dt.datetime(2025, 4, 1, 12, 0, 0)
    msgs = [
        dict(base, msg_id=2, received_at=t0 + dt.timedelta(seconds=5), event_time=t0, revision=2, batsman_runs=4),
        dict(base, msg_id=1, received_at=t0 + dt.timedelta(seconds=9), event_time=t0, revision=1, batsman_runs=1),
        dict(base, msg_id=1, received_at=t0 + dt.timedelta(seconds=60), event_time=t0, revision=1, batsman_runs=1),
    ]
    df = spark.createDataFrame([tuple(m[f.name] for f in schema.fields) for m in msgs], schema)
    state = feed.ball_state(df).collect()[0]
    assert (state.revision, state.batsman_runs, state.messages) == (2, 4, 3)
    quality = feed.feed_arrival_quality(df).collect()[0]
    assert (quality.messages, quality.resent_messages, quality.corrected_balls, quality.late_messages) == (3, 1, 1, 0)
    assert quality.max_lag_seconds == 60.0
