"""Leaderboards, rankings and toss analyses over the career views and summaries.

Two general mechanisms carry every query here:

* ``top_k`` — a qualified, fully ordered top-k (``orderBy(...).limit(k)``),
  which Spark plans as ``TakeOrderedAndProject``: each task keeps only its own
  k best rows, so no task ever sorts the whole input.
* ``competition_rank`` — standard competition ranks (ties share, next skips).
  Partitioned by season it runs per season; unpartitioned it is applied only
  to already-aggregated, qualified career rows (one row per player or team).

Ranks are computed after qualification, and career ranks use the rounded rates
(so rounding can create ties) while season ranks use the unrounded ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseflow import rules
from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, round2, rounded_rate, safe_rate
from creaseflow.operators import views


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def competition_rank(order: list[Column], partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.rank().over(w)


# ---------------------------------------------------------------- teams

def teams_by_total_wins(team_overall: DataFrame, k: int = 15) -> DataFrame:
    cols = ["team", "matches_played", "wins", "losses", "ties", "no_results", "win_percentage"]
    return top_k(
        team_overall.select(*cols),
        [F.desc("wins"), F.desc_nulls_last("win_percentage"), F.asc("team")], k,
    )


def qualified_teams_by_win_percentage(team_overall: DataFrame, min_decided: int = rules.MIN_DECIDED_MATCHES) -> DataFrame:
    return team_overall.filter(F.col("decided_matches") >= min_decided).select(
        "team", "decided_matches", "wins", "losses", "win_percentage"
    ).orderBy(F.desc_nulls_last("win_percentage"), F.desc("wins"), F.asc("team"))


def team_matches_played(team_overall: DataFrame) -> DataFrame:
    return team_overall.select(
        "team", "matches_played", "decided_matches", "ties", "no_results"
    ).orderBy(F.desc("matches_played"), F.asc("team"))


def team_season_performance(team_season: DataFrame) -> DataFrame:
    return team_season.select(
        "season", "team", "matches_played", "wins", "losses", "ties", "no_results",
        round2("win_percentage").alias("win_percentage"),
        "total_runs_scored", "total_runs_conceded", "total_wickets_taken",
    ).orderBy(F.asc("season"), F.desc("wins"), F.desc_nulls_last("win_percentage"), F.asc("team"))


def qualified_teams_by_scoring_rate(innings: DataFrame, min_legal_balls: int = rules.MIN_TEAM_LEGAL_BALLS) -> DataFrame:
    s = views.scoring_rates(innings).filter(F.col("legal_balls") >= min_legal_balls)
    return s.select("team", "runs", "legal_balls", "scoring_rate").orderBy(
        F.desc_nulls_last("scoring_rate"), F.desc("runs"), F.asc("team")
    )


def strongest_overall_team_profiles(
    team_overall: DataFrame, innings: DataFrame, min_decided: int = rules.MIN_DECIDED_MATCHES
) -> DataFrame:
    eligible = team_overall.filter(F.col("decided_matches") >= min_decided).join(
        views.scoring_rates(innings).select("team", "scoring_rate"), "team", "inner"
    )
    ranked = eligible.select(
        "team", "seasons_played", "matches_played", "wins", "decided_matches",
        "win_percentage", "total_wickets_taken", "scoring_rate",
        competition_rank([F.desc("wins")]).alias("wins_rank"),
        competition_rank([F.desc_nulls_last("win_percentage")]).alias("win_rate_rank"),
        competition_rank([F.desc_nulls_last("scoring_rate")]).alias("scoring_rank"),
        competition_rank([F.desc("total_wickets_taken")]).alias("wickets_rank"),
    )
    score = (F.col("wins_rank") + F.col("win_rate_rank") + F.col("scoring_rank") + F.col("wickets_rank")) / F.lit(4.0)
    return ranked.withColumn("composite_rank_score", round2(score)).orderBy(
        "composite_rank_score", "win_rate_rank", "wins_rank", "team"
    )


# -------------------------------------------------------------- batting

def top_15_run_scorers(batting_career: DataFrame, k: int = 15) -> DataFrame:
    return top_k(
        batting_career.select("batter", "runs", "balls_faced", "dismissals", "strike_rate", "batting_average"),
        [F.desc("runs"), F.desc_nulls_last("strike_rate"), F.asc("batter")], k,
    )


def qualified_strike_rate_leaders(batting_career: DataFrame, min_balls: int = rules.MIN_BALLS_FACED, k: int = 15) -> DataFrame:
    q = batting_career.filter(F.col("balls_faced") >= min_balls)
    return top_k(
        q.select("batter", "runs", "balls_faced", "strike_rate", "boundary_percentage"),
        [F.desc_nulls_last("strike_rate"), F.desc("runs"), F.asc("batter")], k,
    )


def most_fours(batting_career: DataFrame, k: int = 15) -> DataFrame:
    return top_k(
        batting_career.select("batter", "runs", "fours", "boundary_percentage"),
        [F.desc("fours"), F.desc("runs"), F.asc("batter")], k,
    )


def most_sixes(batting_career: DataFrame, k: int = 15) -> DataFrame:
    return top_k(
        batting_career.select("batter", "runs", "sixes", "boundary_percentage"),
        [F.desc("sixes"), F.desc("runs"), F.asc("batter")], k,
    )


def qualified_batting_average_leaders(batting_career: DataFrame, min_dismissals: int = rules.MIN_DISMISSALS, k: int = 15) -> DataFrame:
    q = batting_career.filter(F.col("dismissals") >= min_dismissals)
    return top_k(
        q.select("batter", "runs", "dismissals", "batting_average", "strike_rate"),
        [F.desc_nulls_last("batting_average"), F.desc("runs"), F.asc("batter")], k,
    )


def top_run_scorers_by_season(batting: DataFrame, top: int = 3) -> DataFrame:
    r = batting.select(
        "season",
        competition_rank([F.desc("runs")], ["season"]).alias("season_run_rank"),
        "batter", "runs", "balls_faced",
        round2("strike_rate").alias("strike_rate"),
    )
    return r.filter(F.col("season_run_rank") <= top).orderBy("season", "season_run_rank", "batter")


def high_volume_high_strike_rate_batters(
    batting_career: DataFrame, min_runs: int = rules.MIN_CAREER_RUNS,
    min_balls: int = rules.MIN_BALLS_FACED, k: int = 20,
) -> DataFrame:
    q = batting_career.filter((F.col("runs") >= min_runs) & (F.col("balls_faced") >= min_balls))
    r = q.select(
        "batter", "runs", "balls_faced", "strike_rate", "batting_average",
        competition_rank([F.desc("runs")]).alias("run_rank"),
        competition_rank([F.desc_nulls_last("strike_rate")]).alias("strike_rate_rank"),
    ).withColumn("combined_rank_score", round2((F.col("run_rank") + F.col("strike_rate_rank")) / F.lit(2.0)))
    return top_k(r, [F.asc("combined_rank_score"), F.desc("runs"), F.asc("batter")], k)


# -------------------------------------------------------------- bowling

def top_15_wicket_takers(bowling_career: DataFrame, k: int = 15) -> DataFrame:
    return top_k(
        bowling_career.select("bowler", "wickets", "legal_balls", "economy_rate", "dot_ball_percentage"),
        [F.desc("wickets"), F.asc_nulls_first("economy_rate"), F.asc("bowler")], k,
    )


def qualified_economy_leaders(bowling_career: DataFrame, min_legal_balls: int = rules.MIN_BOWLER_LEGAL_BALLS, k: int = 15) -> DataFrame:
    q = bowling_career.filter(F.col("legal_balls") >= min_legal_balls)
    return top_k(
        q.select("bowler", "legal_balls", "wickets", "economy_rate", "dot_ball_percentage"),
        [F.asc_nulls_last("economy_rate"), F.desc("wickets"), F.asc("bowler")], k,
    )


def top_wicket_takers_by_season(bowling: DataFrame, top: int = 3) -> DataFrame:
    r = bowling.select(
        "season",
        competition_rank([F.desc("wickets")], ["season"]).alias("season_wicket_rank"),
        "bowler", "wickets", "legal_balls",
        round2("economy_rate").alias("economy_rate"),
    )
    return r.filter(F.col("season_wicket_rank") <= top).orderBy("season", "season_wicket_rank", "bowler")


def high_wicket_good_economy_bowlers(bowling_career: DataFrame, min_wickets: int = rules.MIN_CAREER_WICKETS) -> DataFrame:
    return bowling_career.filter(F.col("wickets") >= min_wickets).select(
        "bowler", "wickets", "legal_balls", "economy_rate", "dot_ball_percentage"
    ).orderBy(F.asc_nulls_last("economy_rate"), F.desc("wickets"), F.asc("bowler"))


def most_legal_balls_bowled(bowling_career: DataFrame, k: int = 15) -> DataFrame:
    return top_k(
        bowling_career.select("bowler", "legal_balls", "overs_bowled", "wickets", "economy_rate"),
        [F.desc("legal_balls"), F.desc("wickets"), F.asc("bowler")], k,
    )


def strongest_overall_bowling_profiles(
    bowling_career: DataFrame, min_legal_balls: int = rules.MIN_BOWLER_LEGAL_BALLS, k: int = 20
) -> DataFrame:
    q = bowling_career.filter(F.col("legal_balls") >= min_legal_balls)
    r = q.select(
        "bowler", "wickets", "legal_balls", "economy_rate", "dot_ball_percentage",
        competition_rank([F.desc("wickets")]).alias("wicket_rank"),
        competition_rank([F.asc_nulls_last("economy_rate")]).alias("economy_rank"),
        competition_rank([F.desc_nulls_last("dot_ball_percentage")]).alias("dot_rank"),
    )
    score = (F.col("wicket_rank") + F.col("economy_rank") + F.col("dot_rank")) / F.lit(3.0)
    r = r.withColumn("composite_rank_score", round2(score))
    return top_k(r, [F.asc("composite_rank_score"), F.asc("wicket_rank"), F.asc("bowler")], k)


# ----------------------------------------------------------------- toss

def overall_toss_winner_match_win_rate(match_summary: DataFrame) -> DataFrame:
    m = match_summary.filter(flags.is_decided())
    t = m.agg(
        F.count(F.lit(1)).cast("long").alias("eligible_matches"),
        count_if(F.col("toss_winner") == F.col("winning_team")).alias("toss_winner_match_wins"),
    )
    return t.withColumn(
        "toss_winner_match_win_percentage", rounded_rate("toss_winner_match_wins", "eligible_matches", 100)
    )


def qualified_team_toss_win_percentage(team_overall: DataFrame, min_matches: int = rules.MIN_MATCHES_PLAYED) -> DataFrame:
    q = team_overall.filter(F.col("matches_played") >= min_matches)
    return q.select(
        "team", "matches_played", "toss_wins",
        rounded_rate("toss_wins", "matches_played", 100).alias("toss_win_percentage"),
    ).orderBy(F.desc_nulls_last("toss_win_percentage"), F.desc("toss_wins"), F.asc("team"))


def qualified_team_toss_to_match_win_percentage(team_overall: DataFrame, min_toss_decided: int = rules.MIN_TOSS_DECIDED) -> DataFrame:
    q = team_overall.filter(F.col("toss_decided_matches") >= min_toss_decided)
    return q.select(
        "team", "toss_decided_matches", "toss_match_wins", "toss_to_match_win_percentage"
    ).orderBy(F.desc_nulls_last("toss_to_match_win_percentage"), F.desc("toss_match_wins"), F.asc("team"))


def toss_relationship_by_season(match_summary: DataFrame) -> DataFrame:
    return views.toss_by_season(match_summary).orderBy("season")


def team_toss_win_rate_difference(match_summary: DataFrame, min_each: int = rules.MIN_TOSS_SPLIT) -> DataFrame:
    m = match_summary.filter(flags.is_decided())
    p = m.select(
        F.explode(F.array("team1", "team2")).alias("team"), "toss_winner", "winning_team"
    )
    won = flags.is_true(F.col("winning_team") == F.col("team"))
    toss_won = flags.is_true(F.col("toss_winner") == F.col("team"))
    toss_lost = F.col("toss_winner").isNotNull() & ~toss_won
    t = p.filter(F.col("team").isNotNull()).groupBy("team").agg(
        count_if(toss_won).alias("toss_won_matches"),
        count_if(toss_won & won).alias("wins_after_toss_win"),
        count_if(toss_lost).alias("toss_lost_matches"),
        count_if(toss_lost & won).alias("wins_after_toss_loss"),
    ).filter((F.col("toss_won_matches") >= min_each) & (F.col("toss_lost_matches") >= min_each))
    a = safe_rate("wins_after_toss_win", "toss_won_matches", 100)
    b = safe_rate("wins_after_toss_loss", "toss_lost_matches", 100)
    return t.select(
        "team", "toss_won_matches", "wins_after_toss_win", round2(a).alias("win_rate_after_toss_win"),
        "toss_lost_matches", "wins_after_toss_loss", round2(b).alias("win_rate_after_toss_loss"),
        round2(a - b).alias("descriptive_percentage_point_difference"),
    ).orderBy(F.desc_nulls_last("descriptive_percentage_point_difference"), F.asc("team"))


# ------------------------------------------------------- season rankings

def team_rank_within_season(team_season: DataFrame) -> DataFrame:
    return team_season.select(
        "season", "team", "matches_played", "wins", "win_percentage",
        competition_rank([F.desc("wins"), F.desc_nulls_last("win_percentage")], ["season"]).alias("season_team_rank"),
    )


def batter_rank_within_season(batting: DataFrame) -> DataFrame:
    return batting.select(
        "season", "batter", "runs", "strike_rate",
        competition_rank([F.desc("runs")], ["season"]).alias("season_run_rank"),
    )


def bowler_rank_within_season(bowling: DataFrame) -> DataFrame:
    return bowling.select(
        "season", "bowler", "wickets", "economy_rate",
        competition_rank([F.desc("wickets")], ["season"]).alias("season_wicket_rank"),
    )


def top_batter_each_season(batting: DataFrame) -> DataFrame:
    w = Window.partitionBy("season").orderBy(F.desc("runs"), F.desc_nulls_last("strike_rate"), F.asc("batter"))
    return batting.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1).select(
        "season", "batter", "runs", round2("strike_rate").alias("strike_rate")
    )


def team_vs_season_average(team_season: DataFrame) -> DataFrame:
    avg = round2(F.avg("win_percentage").over(Window.partitionBy("season")))
    t = team_season.select("season", "team", "wins", "win_percentage", avg.alias("season_average_win_percentage"))
    wp, sa = F.col("win_percentage"), F.col("season_average_win_percentage")
    return t.withColumns({
        "percentage_points_vs_season_average": round2(wp - sa),
        "comparison": F.when(wp > sa, "Above season average").when(wp < sa, "Below season average")
        .otherwise("At season average"),
    })


def team_wins_year_over_year(team_season: DataFrame) -> DataFrame:
    start = F.substring("season", 1, 4).try_cast("int")
    w = Window.partitionBy("team").orderBy(start, F.col("season"))
    prev = F.lag("wins").over(w)
    return team_season.select(
        "season", "team", "wins", prev.alias("previous_season_wins")
    ).withColumn("change_in_wins", F.col("wins") - F.col("previous_season_wins"))


# ------------------------------------------------------------- controls

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table (zero counts included)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconciliation_totals(match_summary: DataFrame, innings: DataFrame, bowling: DataFrame) -> DataFrame:
    """One row of six control totals; three one-row aggregates joined on a constant key."""
    a = match_summary.agg(F.count(F.lit(1)).cast("long").alias("matches")).withColumn("__k", F.lit(1))
    b = innings.agg(
        F.sum("total_runs").cast("long").alias("total_runs"),
        F.sum("batsman_runs").cast("long").alias("batter_runs"),
        F.sum("extra_runs").cast("long").alias("extras"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
    ).withColumn("__k", F.lit(1))
    c = bowling.agg(F.sum("wickets").cast("long").alias("bowler_credit_wickets")).withColumn("__k", F.lit(1))
    return a.join(b, "__k").join(c, "__k").drop("__k")
