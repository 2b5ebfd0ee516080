"""Datasets behind the dashboard: KPI cards, trend views, selections and leaders.

Every rate is a ratio of sums at the chosen grain (never an average of stored
rates), and every selection is a plain filter that Catalyst pushes towards the
scan.  "All" is spelled ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, safe_rate, sum_long
from creaseflow.operators.leaderboards import top_k


def _season_filter(df: DataFrame, column: str, season: str | None) -> DataFrame:
    return df if season is None else df.filter(F.col(column) == season)


def _single_row_join(*parts: DataFrame) -> DataFrame:
    """Join one-row aggregates side by side on a constant key."""
    out = parts[0].withColumn("__k", F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn("__k", F.lit(1)), "__k")
    return out.drop("__k")


def dashboard_kpis(match_summary: DataFrame, season: str | None = None) -> DataFrame:
    scoped = _season_filter(match_summary, "season_label", season).agg(
        F.countDistinct("match_id").cast("long").alias("total_matches"),
        sum_long("match_total_runs").alias("total_runs"),
        sum_long("match_wickets").alias("total_wickets"),
    )
    overall = match_summary.agg(
        F.countDistinct("season_label").cast("long").alias("total_seasons"),
        F.countDistinct("team1").cast("long").alias("total_teams"),
    )
    return _single_row_join(scoped, overall)


def matches_by_season(match_summary: DataFrame) -> DataFrame:
    return match_summary.groupBy("season_label").agg(F.count(F.lit(1)).cast("long").alias("matches"))


def wins_by_team(match_summary: DataFrame, season: str | None = None) -> DataFrame:
    m = _season_filter(match_summary, "season_label", season).filter(F.col("winning_team").isNotNull())
    return m.groupBy("winning_team").agg(F.count(F.lit(1)).cast("long").alias("wins"))


def top_players(batting: DataFrame, bowling: DataFrame, season: str | None = None, n: int = 10) -> DataFrame:
    def ranked(df: DataFrame, name: str, measure: str, role: str) -> DataFrame:
        totals = _season_filter(df, "season", season).groupBy(F.col(name).alias("player")).agg(
            sum_long(measure).alias("value")
        )
        w = Window.orderBy(F.desc("value"), F.asc("player"))
        # top-k first, so the numbering window only ever sees n rows
        top = top_k(totals, [F.desc("value"), F.asc("player")], n)
        return top.select(F.lit(role).alias("role"), F.row_number().over(w).alias("position"), "player", "value")

    return ranked(batting, "batter", "runs", "batter").unionByName(ranked(bowling, "bowler", "wickets", "bowler"))


def _group_cols(by: list[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _grouped(df: DataFrame, by: list[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def weighted_team_metrics(team_season: DataFrame, by: list[str] | str | None = "team") -> DataFrame:
    by = _group_cols(by)
    sums = ["wins", "decided_matches", "toss_wins", "matches_played", "toss_match_wins",
            "toss_decided_matches", "total_runs_scored", "total_wickets_taken"]
    g = _grouped(team_season, by, *[sum_long(c).alias(c) for c in sums])
    return g.select(
        *by,
        safe_rate("wins", "decided_matches", 100).alias("win_percentage"),
        safe_rate("toss_wins", "matches_played", 100).alias("toss_win_percentage"),
        safe_rate("toss_match_wins", "toss_decided_matches", 100).alias("toss_to_match_win_percentage"),
        safe_rate("total_runs_scored", "matches_played").alias("runs_per_match"),
        safe_rate("total_wickets_taken", "matches_played").alias("wickets_per_match"),
    )


def weighted_run_rate(innings: DataFrame, by: list[str] | str | None = "season", regulation_only: bool = False) -> DataFrame:
    by = _group_cols(by)
    df = innings.filter(F.col("inning").isin(1, 2)) if regulation_only else innings
    g = _grouped(df, by, sum_long("total_runs").alias("total_runs"), sum_long("legal_balls").alias("legal_balls"))
    return g.withColumn("run_rate", safe_rate("total_runs", "legal_balls", 6))


def weighted_batting_metrics(
    batting: DataFrame, by: list[str] | str | None = "batter", season: str | None = None, min_balls: int = 1000
) -> DataFrame:
    by = _group_cols(by)
    df = _season_filter(batting, "season", season)
    g = _grouped(df, by, *[sum_long(c).alias(c) for c in ["runs", "balls_faced", "dismissals", "boundary_runs"]])
    g = g.filter(F.col("balls_faced") >= min_balls)
    return g.withColumns({
        "strike_rate": safe_rate("runs", "balls_faced", 100),
        "batting_average": safe_rate("runs", "dismissals"),
        "boundary_percentage": safe_rate("boundary_runs", "runs", 100),
    })


def weighted_bowling_metrics(
    bowling: DataFrame, by: list[str] | str | None = "bowler", season: str | None = None, min_legal_balls: int = 1200
) -> DataFrame:
    by = _group_cols(by)
    df = _season_filter(bowling, "season", season)
    g = _grouped(df, by, *[sum_long(c).alias(c) for c in ["legal_balls", "runs_conceded", "wickets", "dot_balls"]])
    g = g.filter(F.col("legal_balls") >= min_legal_balls)
    return g.withColumns({
        "economy_rate": safe_rate("runs_conceded", "legal_balls", 6),
        "dot_ball_percentage": safe_rate("dot_balls", "legal_balls", 100),
    })


def toss_outcomes(match_summary: DataFrame, by: list[str] | str | None = "toss_decision") -> DataFrame:
    by = _group_cols(by)
    eligible = flags.is_decided()
    also = eligible & flags.is_true(F.col("toss_winner") == F.col("winning_team"))
    g = _grouped(match_summary, by, count_if(eligible).alias("eligible_matches"),
                 count_if(also).alias("toss_winner_also_won"))
    return g.select(
        *by, "eligible_matches", "toss_winner_also_won",
        (F.col("eligible_matches") - F.col("toss_winner_also_won")).alias("toss_winner_did_not_win"),
        safe_rate("toss_winner_also_won", "eligible_matches", 100).alias("toss_winner_match_win_percentage"),
    )


TEAM_METRICS = ("Wins", "Win %", "Runs Scored", "Wickets Taken")


def selected_team_metric(team_season: DataFrame, metric: str = "Wins", season: str | None = None) -> DataFrame:
    if metric not in TEAM_METRICS:
        raise ValueError(f"metric must be one of {TEAM_METRICS}")
    df = _season_filter(team_season, "season", season)
    g = df.groupBy("team").agg(*[sum_long(c).alias(c) for c in
                                 ["wins", "decided_matches", "total_runs_scored", "total_wickets_taken"]])
    value = {
        "Wins": F.col("wins").cast("double"),
        "Win %": safe_rate("wins", "decided_matches", 100),
        "Runs Scored": F.col("total_runs_scored").cast("double"),
        "Wickets Taken": F.col("total_wickets_taken").cast("double"),
    }[metric]
    g = g.select("team", value.alias("metric_value"))
    # one row per team: the ordering window runs over the small per-team table
    w = Window.orderBy(F.desc_nulls_last("metric_value"), F.asc("team"))
    return g.withColumn("position", F.row_number().over(w))


# Which selections apply to which summary grain.
MATCH_GRAIN = {"season": "season_label", "team": ("team1", "team2"), "venue": "venue", "city": "city",
               "stage": "match_stage", "toss_decision": "toss_decision"}
INNINGS_GRAIN = {"season": "season", "team": ("batting_team", "bowling_team")}
TEAM_GRAIN = {"season": "season", "team": "team"}
BATTING_GRAIN = {"season": "season", "player": "batter"}
BOWLING_GRAIN = {"season": "season", "player": "bowler"}
GRAINS = {
    "match_summary": MATCH_GRAIN,
    "innings_summary": INNINGS_GRAIN,
    "team_season_summary": TEAM_GRAIN,
    "batting_summary": BATTING_GRAIN,
    "bowling_summary": BOWLING_GRAIN,
}


def context_filter(df: DataFrame, grain: str, **selections: str | None) -> DataFrame:
    """Apply dashboard selections (None = All) that the summary's grain supports.

    ``grain`` names the summary (``match_summary``, ``innings_summary``,
    ``team_season_summary``, ``batting_summary`` or ``bowling_summary``).
    A team selection matches either side of a match or innings; venue, city,
    stage and toss decision apply only at match grain; a player selection
    applies only to the batting and bowling tables.  A selection the grain does
    not carry is ignored, as the dashboard does.
    """
    columns = GRAINS[grain]
    for key, value in selections.items():
        if value is None or key not in columns:
            continue
        target = columns[key]
        if isinstance(target, tuple):
            df = df.filter(F.col(target[0]).eqNullSafe(value) | F.col(target[1]).eqNullSafe(value))
        else:
            df = df.filter(F.col(target) == value)
    return df


def _leader(df: DataFrame, name: str, measure: str, alias: str) -> DataFrame:
    totals = df.groupBy(name).agg(F.sum(measure).alias("__m"))
    return top_k(totals, [F.desc_nulls_last("__m"), F.asc(name)], 1).select(F.col(name).alias(alias))


def leader_cards(batting: DataFrame, bowling: DataFrame, season: str | None = None) -> DataFrame:
    bt = _season_filter(batting, "season", season)
    bw = _season_filter(bowling, "season", season)
    bat = bt.agg(
        sum_long("runs").alias("total_runs"),
        safe_rate(F.sum("runs"), F.sum("balls_faced"), 100).alias("weighted_strike_rate"),
    )
    bowl = bw.agg(
        sum_long("wickets").alias("total_wickets"),
        safe_rate(F.sum("runs_conceded"), F.sum("legal_balls"), 6).alias("weighted_economy"),
    )
    # A left join onto the one-row totals keeps the card when a selection is empty.
    out = _single_row_join(bat, bowl).withColumn("__k", F.lit(1))
    for part in [
        _leader(bt, "batter", "runs", "top_run_scorer"),
        _leader(bt, "batter", "sixes", "most_sixes_batter"),
        _leader(bw, "bowler", "wickets", "top_wicket_taker"),
        _leader(bw, "bowler", "legal_balls", "most_legal_balls_bowler"),
    ]:
        out = out.join(part.withColumn("__k", F.lit(1)), "__k", "left")
    return out.select(
        "total_runs", "weighted_strike_rate", "top_run_scorer", "most_sixes_batter",
        "total_wickets", "weighted_economy", "top_wicket_taker", "most_legal_balls_bowler",
    )


def overview_kpis(match_summary: DataFrame, team_season: DataFrame, season: str | None = None, team: str | None = None) -> DataFrame:
    m = context_filter(match_summary, "match_summary", season=season, team=team)
    t = context_filter(team_season, "team_season_summary", season=season, team=team)
    res = F.col("result")
    cards = m.agg(
        F.countDistinct("match_id").cast("long").alias("total_matches"),
        sum_long("match_total_runs").alias("total_runs"),
        sum_long("match_bowler_wickets").alias("total_wickets"),
        F.countDistinct("season_label").cast("long").alias("total_seasons"),
        count_if(res == "runs").alias("runs_wins"),
        count_if(res == "wickets").alias("wickets_wins"),
        count_if(res == "tie").alias("ties"),
        count_if(res == "no result").alias("no_results"),
    )
    teams = t.agg(F.countDistinct("team").cast("long").alias("total_teams"))
    return _single_row_join(cards, teams).select(
        "total_matches", "total_runs", "total_wickets", "total_seasons", "total_teams",
        "runs_wins", "wickets_wins", "ties", "no_results",
    )


def _season_leader(df: DataFrame, name: str, measure: str, name_alias: str, value_alias: str | None) -> DataFrame:
    w = Window.partitionBy("season").orderBy(F.desc(measure), F.asc(name))
    top = df.filter(F.col(measure).isNotNull()).withColumn("__n", F.row_number().over(w)).filter("__n = 1")
    cols = [F.col("season"), F.col(name).alias(name_alias)]
    if value_alias:
        cols.append(F.col(measure).alias(value_alias))
    return top.select(*cols)


def season_review(match_summary: DataFrame, team_season: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    s = match_summary.groupBy(F.col("season_label").alias("season")).agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        sum_long("match_total_runs").alias("total_runs"),
        safe_rate(F.sum("match_total_runs"), F.sum("match_legal_balls"), 6).alias("run_rate"),
    )
    wins = _season_leader(team_season.filter(F.col("wins") > 0), "team", "wins", "most_wins_team", None)
    bat = _season_leader(batting, "batter", "runs", "top_run_scorer", "top_runs")
    bowl = _season_leader(bowling, "bowler", "wickets", "top_wicket_taker", "top_wickets")
    out = s.join(wins, "season", "left").join(bat, "season", "left").join(bowl, "season", "left")
    return out.select(
        "season", "matches", "total_runs", "run_rate", "most_wins_team",
        "top_run_scorer", "top_runs", "top_wicket_taker", "top_wickets",
    )
