"""Builders of small raw tables for hand-computed cases (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseflow import schemas

MATCH_DEFAULTS = dict(
    id=1, season="2012", city="Alpha", date="2012-04-01", match_type="League", player_of_match="P",
    venue="Ground A", team1="Reds", team2="Blues", toss_winner="Reds", toss_decision="bat", winner="Reds",
    result="runs", result_margin=10.0, target_runs=None, target_overs=None, super_over="N", method=None,
    umpire1="U1", umpire2="U2",
)

DELIVERY_DEFAULTS = dict(
    match_id=1, inning=1, batting_team="Reds", bowling_team="Blues", over=0, ball=1, batter="P", bowler="X",
    non_striker="Q", batsman_runs=0, extra_runs=0, total_runs=0, extras_type=None, is_wicket=0,
    player_dismissed=None, dismissal_kind=None, fielder=None,
)


def _frame(spark: SparkSession, schema, defaults: dict, rows: list[dict]) -> DataFrame:
    full = [tuple({**defaults, **r}[f.name] for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def matches(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, schemas.RAW_MATCHES, MATCH_DEFAULTS, rows)


def deliveries(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, schemas.RAW_DELIVERIES, DELIVERY_DEFAULTS, rows)


def aliases(spark: SparkSession, rows: list[tuple[str, str, str]] | None = None) -> DataFrame:
    rows = rows or [("team", "Old Reds", "Reds"), ("venue", "Ground A, Alpha", "Ground A"), ("city", "Alfa", "Alpha")]
    return spark.createDataFrame([(i + 1, f, r, s) for i, (f, r, s) in enumerate(rows)], schemas.LABEL_ALIASES)


def fills(spark: SparkSession, rows: list[tuple[str, str]] | None = None) -> DataFrame:
    rows = rows or [("Ground B", "Beta")]
    return spark.createDataFrame(rows, schemas.CITY_FILLS)


def one_over(spark: SparkSession) -> DataFrame:
    """One over by bowler X: a four, a wide, a no-ball hit for six, a leg-bye, a dot,
    a run out of the non-striker P, and a catch of Q."""
    return deliveries(spark, [
        dict(ball=1, batter="P", non_striker="Q", batsman_runs=4, total_runs=4),
        dict(ball=2, batter="P", non_striker="Q", extra_runs=1, total_runs=1, extras_type="wides"),
        dict(ball=3, batter="P", non_striker="Q", batsman_runs=6, extra_runs=1, total_runs=7, extras_type="noballs"),
        dict(ball=4, batter="P", non_striker="Q", extra_runs=1, total_runs=1, extras_type="legbyes"),
        dict(ball=5, batter="Q", non_striker="P"),
        dict(ball=6, batter="Q", non_striker="P", is_wicket=1, player_dismissed="P", dismissal_kind="run out"),
        dict(ball=7, batter="Q", non_striker="R", is_wicket=1, player_dismissed="Q", dismissal_kind="caught",
             fielder="F"),
    ])
