"""Live ball-by-ball feed: latest state per ball, scoreboards, windows, reconciliation.

Every message names a ball (match_id, inning, over, ball) and a revision;
a later correction carries a higher revision and a re-sent message repeats
its content.  The state of a ball is the content of its highest revision, so
results never depend on arrival order.  These functions work on any batch of
feed rows; the streaming jobs apply the same functions to each micro-batch and
to the state they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, sum_long
from creaseflow.operators.cleaning import row_hash

BALL_KEY = ["match_id", "inning", "over", "ball"]
BALL_VALUES = ["revision", "event_time", "batting_team", "bowling_team", "batter", "bowler",
               "batsman_runs", "extra_runs", "extras_type", "is_wicket", "dismissal_kind"]
# column order of a ball-state row
BALL_STATE_COLUMNS = BALL_KEY + ["event_time", "revision"] + BALL_VALUES[2:] + ["messages"]
COMPARED = ["batting_team", "bowling_team", "batter", "bowler", "batsman_runs", "extra_runs",
            "extras_type", "is_wicket", "dismissal_kind"]


def _latest_struct() -> F.Column:
    # max of a struct compares field by field: revision is the first field, so
    # the highest revision wins; the remaining fields only break ties between
    # copies of the same revision
    return F.max(F.struct(*[F.col(c) for c in BALL_VALUES]))


def ball_state(feed: DataFrame) -> DataFrame:
    """One row per ball: the highest revision's values and the number of messages."""
    g = feed.groupBy(*BALL_KEY).agg(_latest_struct().alias("__s"), F.count(F.lit(1)).cast("long").alias("messages"))
    return g.select(*BALL_KEY, *[F.col(f"__s.{c}").alias(c) for c in BALL_VALUES], "messages") \
        .select(*BALL_STATE_COLUMNS)


def merge_ball_state(current: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two ball-state tables (messages add up, the highest revision wins)."""
    both = current.select(*BALL_KEY, *BALL_VALUES, "messages").unionByName(
        update.select(*BALL_KEY, *BALL_VALUES, "messages"))
    g = both.groupBy(*BALL_KEY).agg(_latest_struct().alias("__s"), sum_long("messages").alias("messages"))
    return g.select(*BALL_KEY, *[F.col(f"__s.{c}").alias(c) for c in BALL_VALUES], "messages") \
        .select(*BALL_STATE_COLUMNS)


def innings_score(balls: DataFrame) -> DataFrame:
    """Scoreboard per (match, inning) from ball states."""
    legal = flags.is_legal()
    g = balls.groupBy("match_id", "inning").agg(
        F.max("batting_team").alias("batting_team"),
        sum_long(F.col("batsman_runs") + F.col("extra_runs")).alias("runs"),
        sum_long("is_wicket").alias("wickets"),
        count_if(legal).alias("legal_balls"),
        F.max("event_time").alias("last_event_time"),
    )
    return g.select("match_id", "inning", "batting_team", "runs", "wickets", "legal_balls",
                    (F.col("legal_balls") / F.lit(6.0)).alias("overs"), "last_event_time")


def event_windows(balls: DataFrame, minutes: int = 5) -> DataFrame:
    """Runs, balls and wickets per match in aligned event-time windows."""
    w = F.window("event_time", f"{minutes} minutes")
    g = balls.groupBy("match_id", w.alias("__w")).agg(
        F.count(F.lit(1)).cast("long").alias("balls"),
        sum_long(F.col("batsman_runs") + F.col("extra_runs")).alias("runs"),
        sum_long("is_wicket").alias("wickets"),
    )
    return g.select("match_id", F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
                    "balls", "runs", "wickets")


def feed_vs_record_diff(balls: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Balls of the feed's matches that are missing on either side or differ in any compared column.

    Each table is shuffled once, by ball, the recorded one without the matches that the
    feed does not have; their ids, one for each match, are sent to every task.
    """
    feed = balls.select(*BALL_KEY, *[F.col(c).alias(f"f_{c}") for c in COMPARED], F.lit(True).alias("__in_feed"))
    matches = F.broadcast(balls.select("match_id").distinct())
    rows = raw_deliveries.join(matches, "match_id", "left_semi").select(*BALL_KEY, *COMPARED, row_hash(raw_deliveries).alias("__row"))
    record = rows.repartition(*BALL_KEY).distinct().select(
        *BALL_KEY, *[F.col(c).alias(f"r_{c}") for c in COMPARED], F.lit(True).alias("__in_record"))
    j = feed.join(record, BALL_KEY, "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"f_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in COMPARED
    ]))
    issue = F.when(F.col("__in_feed").isNull(), "missing_in_feed") \
        .when(F.col("__in_record").isNull(), "missing_in_record") \
        .when(F.size(diffs) > 0, "value_mismatch")
    out = j.select(*BALL_KEY, issue.alias("issue"),
                   F.when(F.col("__in_feed").isNull() | F.col("__in_record").isNull(), F.lit(""))
                   .otherwise(F.array_join(diffs, ",")).alias("columns_differing"))
    return out.filter(F.col("issue").isNotNull())


def merge_corrections(raw_deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """The recorded deliveries brought up to date from the feed, with ``change`` telling what was mended.

    Of a ball's messages those with its highest revision count; where these differ, the
    greatest value of each column does.  A correction replaces the runs, any message
    a missing batter, and balls that only the feed has are added.  Both tables are
    shuffled once, by ball.
    """
    sent = [c for c in COMPARED if c in raw_deliveries.columns]
    revisions = feed.select(*BALL_KEY, "revision", *sent).repartition(*BALL_KEY).groupBy(*BALL_KEY, "revision").agg(
        *(F.max(c).alias(c) for c in sent))
    latest = revisions.groupBy(*BALL_KEY).agg(F.max_by(F.struct("revision", *sent), "revision").alias("feed"))
    record = raw_deliveries.repartition(*BALL_KEY).distinct()
    values = [c for c in raw_deliveries.columns if c not in BALL_KEY]
    both = record.select(*BALL_KEY, F.struct(*values).alias("record")).join(latest, BALL_KEY, "full_outer")

    added, corrected = F.col("record").isNull(), flags.is_true(F.col("feed.revision") > 1)
    merged = {c: F.when(added, F.col(f"feed.{c}") if c in sent else F.lit(None)).otherwise(F.col(f"record.{c}")) for c in values}
    for c in ("batsman_runs", "extra_runs", "extras_type"):
        merged[c] = F.when(added | corrected, F.col(f"feed.{c}")).otherwise(F.col(f"record.{c}"))
    merged["total_runs"] = F.when(added | corrected, F.col("feed.batsman_runs") + F.col("feed.extra_runs")).otherwise(F.col("record.total_runs"))
    merged["batter"] = F.coalesce("record.batter", "feed.batter")
    differs = {c: ~merged[c].eqNullSafe(F.col(f"record.{c}")) for c in ("batsman_runs", "extra_runs", "total_runs", "extras_type", "batter")}
    filled = differs.pop("batter")
    change = F.when(added, "added").when(F.greatest(*differs.values()), "corrected").when(filled, "filled").otherwise("none")
    return both.select(*BALL_KEY, *(value.alias(c) for c, value in merged.items()), change.alias("change"))


def feed_arrival_quality(feed: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per match: messages, re-sends, corrected balls, late messages and the worst lag.

    Aggregated per (match, ball) first and then per match; re-sends come from
    a separate (match, msg_id) rollup, so no distinct count spans a whole match.
    """
    # exact: the difference of whole microseconds, then one division
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6)
    per_ball = feed.groupBy("match_id", "inning", "over", "ball").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.max("revision").alias("max_rev"),
        count_if(lag > late_seconds).alias("late"),
        F.max(lag).alias("lag"),
    )
    g = per_ball.groupBy("match_id").agg(
        sum_long("messages").alias("messages"),
        F.count(F.lit(1)).cast("long").alias("balls"),
        count_if(F.col("max_rev") > 1).alias("corrected_balls"),
        sum_long("late").alias("late_messages"),
        F.max("lag").alias("max_lag_seconds"),
    )
    msgs = feed.groupBy("match_id", "msg_id").agg(F.lit(1).alias("__one")).groupBy("match_id").agg(
        F.count(F.lit(1)).cast("long").alias("__distinct_msgs"))
    g = g.join(msgs, "match_id", "left")
    return g.select("match_id", "messages", (F.col("messages") - F.col("__distinct_msgs")).alias("resent_messages"),
                    "balls", "corrected_balls", "late_messages", "max_lag_seconds")
