"""Career and season views over the summaries.

Rates are recomputed from summed numerators and denominators (never averaged
across seasons) and rounded to two decimals, halves away from zero.  The
inputs are already one row per (season, entity), so these aggregates are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, round2, rounded_rate, sum_long


def team_overall(team_season: DataFrame) -> DataFrame:
    sums = [
        "matches_played", "decided_matches", "wins", "losses", "ties", "no_results",
        "total_runs_scored", "total_runs_conceded", "total_wickets_taken",
        "toss_wins", "toss_decided_matches", "toss_match_wins",
    ]
    t = team_season.groupBy("team").agg(
        F.count(F.lit(1)).alias("seasons_played"), *[sum_long(c).alias(c) for c in sums]
    )
    return t.select(
        "team", "seasons_played", "matches_played", "decided_matches", "wins", "losses",
        "ties", "no_results",
        rounded_rate("wins", "decided_matches", 100).alias("win_percentage"),
        "total_runs_scored", "total_runs_conceded", "total_wickets_taken",
        "toss_wins", "toss_decided_matches", "toss_match_wins",
        rounded_rate("toss_match_wins", "toss_decided_matches", 100).alias("toss_to_match_win_percentage"),
    )


def batting_career(batting: DataFrame) -> DataFrame:
    sums = ["runs", "balls_faced", "fours", "sixes", "boundary_runs", "dot_balls", "dismissals"]
    b = batting.groupBy("batter").agg(
        F.count(F.lit(1)).alias("seasons_played"),
        sum_long("matches").alias("season_match_appearances"),
        *[sum_long(c).alias(c) for c in sums],
    )
    return b.select(
        "batter", "seasons_played", "season_match_appearances", *sums,
        rounded_rate("runs", "balls_faced", 100).alias("strike_rate"),
        rounded_rate("runs", "dismissals").alias("batting_average"),
        rounded_rate("boundary_runs", "runs", 100).alias("boundary_percentage"),
        rounded_rate("dot_balls", "balls_faced", 100).alias("dot_ball_percentage"),
    )


def bowling_career(bowling: DataFrame) -> DataFrame:
    sums = ["legal_balls", "runs_conceded", "wickets", "dot_balls", "wides", "no_balls"]
    b = bowling.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("seasons_played"),
        sum_long("matches").alias("season_match_appearances"),
        *[sum_long(c).alias(c) for c in sums],
    )
    return b.select(
        "bowler", "seasons_played", "season_match_appearances", "legal_balls",
        round2(F.col("legal_balls") / F.lit(6.0)).alias("overs_bowled"),
        "runs_conceded", "wickets",
        rounded_rate("runs_conceded", "legal_balls", 6).alias("economy_rate"),
        "dot_balls",
        rounded_rate("dot_balls", "legal_balls", 100).alias("dot_ball_percentage"),
        "wides", "no_balls",
    )


def toss_by_season(match_summary: DataFrame) -> DataFrame:
    """Per season, how often the toss winner won, over runs / wickets results only."""
    m = match_summary.filter(flags.is_decided())
    t = m.groupBy(F.col("season_label").alias("season")).agg(
        F.count(F.lit(1)).cast("long").alias("eligible_matches"),
        count_if(F.col("toss_winner") == F.col("winning_team")).alias("toss_winner_match_wins"),
    )
    return t.withColumn(
        "toss_winner_match_win_percentage",
        rounded_rate("toss_winner_match_wins", "eligible_matches", 100),
    )


def scoring_rates(innings: DataFrame) -> DataFrame:
    """Career runs, legal balls and rounded scoring rate per batting team."""
    s = innings.groupBy(F.col("batting_team").alias("team")).agg(
        sum_long("total_runs").alias("runs"), sum_long("legal_balls").alias("legal_balls")
    )
    return s.withColumn("scoring_rate", rounded_rate("runs", "legal_balls", 6))
