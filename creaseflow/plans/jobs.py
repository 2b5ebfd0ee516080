"""Runnable jobs: each function takes a session and a data folder and returns a DataFrame.

The folder holds the raw tables (``raw_matches``, ``raw_deliveries``,
``ball_feed``, ``label_aliases``, ``city_fills``) as Parquet.  Every job reads
the whole of its input tables and lets Spark plan the work; none collects data
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseflow.operators import (
    alias_suggestions,
    chase,
    dashboard,
    exploration,
    feed,
    profiling,
    quality,
    ratings,
    records,
    sampling,
    scorecards,
    summaries,
    views,
)
from creaseflow.operators import leaderboards as lb
from creaseflow.plans import named_queries, pipeline
from creaseflow.plans.layers import Layers
from creaseflow.session import ensure_checkpoint_dir, run_dir
from creaseflow.sources import fingerprints
from creaseflow.sources.tables import table_path
from creaseflow.streaming import ingest, live, upsert


def _layers(spark: SparkSession, root: str) -> Layers:
    return Layers(spark, root)


def _stored_layers(spark: SparkSession, root: str) -> Layers:
    """Layers stored once, for suites that scan the same tables many times."""
    return Layers(spark, root).stored()


# ------------------------------------------------------------ clean layer

def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).clean_matches


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).clean_deliveries


# -------------------------------------------------------------- summaries

def innings_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).innings_summary


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).match_summary


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).team_season_summary


def batting_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).batting_summary


def bowling_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).bowling_summary


# ------------------------------------------------------------------ views

def team_overall(spark: SparkSession, root: str) -> DataFrame:
    return views.team_overall(_layers(spark, root).team_season_summary)


def batting_career(spark: SparkSession, root: str) -> DataFrame:
    return views.batting_career(_layers(spark, root).batting_summary)


def bowling_career(spark: SparkSession, root: str) -> DataFrame:
    return views.bowling_career(_layers(spark, root).bowling_summary)


def toss_by_season(spark: SparkSession, root: str) -> DataFrame:
    return views.toss_by_season(_layers(spark, root).match_summary)


# ---------------------------------------------------------- team queries

def teams_by_total_wins(spark: SparkSession, root: str) -> DataFrame:
    return lb.teams_by_total_wins(team_overall(spark, root))


def qualified_teams_by_win_percentage(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_teams_by_win_percentage(team_overall(spark, root))


def team_matches_played(spark: SparkSession, root: str) -> DataFrame:
    return lb.team_matches_played(team_overall(spark, root))


def team_season_performance(spark: SparkSession, root: str) -> DataFrame:
    return lb.team_season_performance(_layers(spark, root).team_season_summary)


def qualified_teams_by_scoring_rate(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_teams_by_scoring_rate(_layers(spark, root).innings_summary)


def strongest_overall_team_profiles(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return lb.strongest_overall_team_profiles(views.team_overall(layers.team_season_summary), layers.innings_summary)


# -------------------------------------------------------- batting queries

def top_15_run_scorers(spark: SparkSession, root: str) -> DataFrame:
    return lb.top_15_run_scorers(batting_career(spark, root))


def qualified_strike_rate_leaders(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_strike_rate_leaders(batting_career(spark, root))


def most_fours(spark: SparkSession, root: str) -> DataFrame:
    return lb.most_fours(batting_career(spark, root))


def most_sixes(spark: SparkSession, root: str) -> DataFrame:
    return lb.most_sixes(batting_career(spark, root))


def qualified_batting_average_leaders(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_batting_average_leaders(batting_career(spark, root))


def top_run_scorers_by_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.top_run_scorers_by_season(_layers(spark, root).batting_summary)


def high_volume_high_strike_rate_batters(spark: SparkSession, root: str) -> DataFrame:
    return lb.high_volume_high_strike_rate_batters(batting_career(spark, root))


# -------------------------------------------------------- bowling queries

def top_15_wicket_takers(spark: SparkSession, root: str) -> DataFrame:
    return lb.top_15_wicket_takers(bowling_career(spark, root))


def qualified_economy_leaders(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_economy_leaders(bowling_career(spark, root))


def top_wicket_takers_by_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.top_wicket_takers_by_season(_layers(spark, root).bowling_summary)


def high_wicket_good_economy_bowlers(spark: SparkSession, root: str) -> DataFrame:
    return lb.high_wicket_good_economy_bowlers(bowling_career(spark, root))


def most_legal_balls_bowled(spark: SparkSession, root: str) -> DataFrame:
    return lb.most_legal_balls_bowled(bowling_career(spark, root))


def strongest_overall_bowling_profiles(spark: SparkSession, root: str) -> DataFrame:
    return lb.strongest_overall_bowling_profiles(bowling_career(spark, root))


# ----------------------------------------------------------- toss queries

def overall_toss_winner_match_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return lb.overall_toss_winner_match_win_rate(_layers(spark, root).match_summary)


def qualified_team_toss_win_percentage(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_team_toss_win_percentage(team_overall(spark, root))


def qualified_team_toss_to_match_win_percentage(spark: SparkSession, root: str) -> DataFrame:
    return lb.qualified_team_toss_to_match_win_percentage(team_overall(spark, root))


def toss_relationship_by_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.toss_relationship_by_season(_layers(spark, root).match_summary)


def team_toss_win_rate_difference(spark: SparkSession, root: str) -> DataFrame:
    return lb.team_toss_win_rate_difference(_layers(spark, root).match_summary)


# ------------------------------------------------------- season rankings

def team_rank_within_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.team_rank_within_season(_layers(spark, root).team_season_summary)


def batter_rank_within_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.batter_rank_within_season(_layers(spark, root).batting_summary)


def bowler_rank_within_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.bowler_rank_within_season(_layers(spark, root).bowling_summary)


def top_batter_each_season(spark: SparkSession, root: str) -> DataFrame:
    return lb.top_batter_each_season(_layers(spark, root).batting_summary)


def team_vs_season_average(spark: SparkSession, root: str) -> DataFrame:
    return lb.team_vs_season_average(_layers(spark, root).team_season_summary)


def team_wins_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return lb.team_wins_year_over_year(_layers(spark, root).team_season_summary)


# --------------------------------------------------------------- controls

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return lb.table_row_counts(_layers(spark, root).summaries())


def reconciliation_totals(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return lb.reconciliation_totals(layers.match_summary, layers.innings_summary, layers.bowling_summary)


# -------------------------------------------------------------- dashboard

def dashboard_kpis(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    return dashboard.dashboard_kpis(_layers(spark, root).match_summary, season)


def matches_by_season(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.matches_by_season(_layers(spark, root).match_summary)


def wins_by_team(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    return dashboard.wins_by_team(_layers(spark, root).match_summary, season)


def top_players(spark: SparkSession, root: str, season: str | None = None, n: int = 10) -> DataFrame:
    layers = _layers(spark, root)
    return dashboard.top_players(layers.batting_summary, layers.bowling_summary, season, n)


def weighted_team_metrics(spark: SparkSession, root: str, by: list[str] | str | None = "team") -> DataFrame:
    return dashboard.weighted_team_metrics(_layers(spark, root).team_season_summary, by)


def weighted_run_rate(spark: SparkSession, root: str, by: list[str] | str | None = "season",
                      regulation_only: bool = False) -> DataFrame:
    return dashboard.weighted_run_rate(_layers(spark, root).innings_summary, by, regulation_only)


def weighted_batting_metrics(spark: SparkSession, root: str, by: list[str] | str | None = "batter",
                             season: str | None = None, min_balls: int = 1000) -> DataFrame:
    return dashboard.weighted_batting_metrics(_layers(spark, root).batting_summary, by, season, min_balls)


def weighted_bowling_metrics(spark: SparkSession, root: str, by: list[str] | str | None = "bowler",
                             season: str | None = None, min_legal_balls: int = 1200) -> DataFrame:
    return dashboard.weighted_bowling_metrics(_layers(spark, root).bowling_summary, by, season, min_legal_balls)


def toss_outcomes(spark: SparkSession, root: str, by: list[str] | str | None = "toss_decision") -> DataFrame:
    return dashboard.toss_outcomes(_layers(spark, root).match_summary, by)


def selected_team_metric(spark: SparkSession, root: str, metric: str = "Wins", season: str | None = None) -> DataFrame:
    return dashboard.selected_team_metric(_layers(spark, root).team_season_summary, metric, season)


def context_filter(spark: SparkSession, root: str, grain: str = "match_summary", **selections: str | None) -> DataFrame:
    """Dashboard selections applied to one summary (by default the latest season's matches)."""
    layers = _layers(spark, root)
    table = layers.summaries()[grain]
    if not selections:
        latest = layers.match_summary.agg(F.max("season_label").alias("s")).first()["s"]
        selections = {"season": latest}
    return dashboard.context_filter(table, grain, **selections)


def leader_cards(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    layers = _layers(spark, root)
    return dashboard.leader_cards(layers.batting_summary, layers.bowling_summary, season)


def overview_kpis(spark: SparkSession, root: str, season: str | None = None, team: str | None = None) -> DataFrame:
    layers = _layers(spark, root)
    return dashboard.overview_kpis(layers.match_summary, layers.team_season_summary, season, team)


def season_review(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return dashboard.season_review(layers.match_summary, layers.team_season_summary,
                                   layers.batting_summary, layers.bowling_summary)


# -------------------------------------------------------------- profiling

MATCH_MEASURES = ["result_margin", "target_runs", "target_overs"]
DELIVERY_MEASURES = ["inning", "over", "ball", "batsman_runs", "extra_runs", "total_runs", "is_wicket"]


def _raw_tables(layers: Layers) -> dict[str, DataFrame]:
    return {"raw_matches": layers.raw_matches, "raw_deliveries": layers.raw_deliveries}


def schema_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    tables = _raw_tables(_layers(spark, root))
    names = [table] if table else list(tables)
    return quality.union_all([profiling.schema_summary(tables[n], n) for n in names])


def approx_column_profile(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    tables = _raw_tables(_layers(spark, root))
    names = [table] if table else list(tables)
    return quality.union_all([profiling.approx_column_profile(tables[n], n) for n in names])


def numeric_summary(spark: SparkSession, root: str, by: str | None = None) -> DataFrame:
    layers = _layers(spark, root)
    if by:
        return profiling.numeric_summary(layers.raw_matches, "raw_matches", MATCH_MEASURES, by)
    return profiling.numeric_summary(layers.raw_matches, "raw_matches", MATCH_MEASURES).unionByName(
        profiling.numeric_summary(layers.raw_deliveries, "raw_deliveries", DELIVERY_MEASURES))


def missing_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    tables = _raw_tables(_layers(spark, root))
    names = [table] if table else list(tables)
    return quality.union_all([profiling.missing_summary(tables[n], n) for n in names])


def conditional_null_profile(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profiling.conditional_null_profile(layers.raw_matches, layers.raw_deliveries)


def missing_city_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_city_by_venue(_layers(spark, root).raw_matches)


def fielder_presence_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return profiling.fielder_presence_by_kind(_layers(spark, root).raw_deliveries)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profiling.key_profile(layers.raw_matches, layers.raw_deliveries)


def value_counts(spark: SparkSession, root: str, table: str = "raw_matches", column: str | list[str] = "match_type",
                 n: int | None = None, dropna: bool = True) -> DataFrame:
    tables = _raw_tables(_layers(spark, root))
    return profiling.value_counts(tables[table], column, n, dropna)


def margin_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return profiling.margin_histogram(_layers(spark, root).raw_matches, bins)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_inventory(_raw_tables(_layers(spark, root)))


def mapping_impact(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profiling.mapping_impact(layers.raw_matches, layers.raw_deliveries, layers.label_aliases, layers.city_fills)


def before_after_profile(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profiling.before_after_profile(layers.raw_matches, layers.raw_deliveries,
                                          layers.clean_matches, layers.clean_deliveries)


def observed_values(spark: SparkSession, root: str, key: str = "venue_standard", value: str = "city_standard") -> DataFrame:
    return profiling.observed_values(_layers(spark, root).clean_matches, key, value)


def alias_candidates(spark: SparkSession, root: str, candidates: DataFrame | None = None) -> DataFrame:
    """By default each team alias rule is a candidate group holding its raw and standard spelling."""
    layers = _layers(spark, root)
    if candidates is None:
        rules_ = layers.label_aliases.filter(F.col("field") == "team")
        candidates = rules_.select(F.col("standard_value").alias("candidate_group"),
                                   F.explode(F.array("raw_value", "standard_value")).alias("raw_name")).distinct()
    return profiling.alias_candidates(layers.raw_matches, candidates)


def approx_innings_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_innings_quantiles(_layers(spark, root).innings_summary)


def legal_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.legal_delivery_summary(_layers(spark, root).clean_deliveries)


# ------------------------------------------------------------ exploration

def league_overview(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return exploration.league_overview(layers.raw_matches, layers.raw_deliveries)


def raw_team_record(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_team_record(_layers(spark, root).raw_matches)


def raw_toss_record(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_toss_record(_layers(spark, root).raw_matches)


def raw_batting_totals(spark: SparkSession, root: str) -> DataFrame:
    return exploration.raw_batting_totals(_layers(spark, root).raw_deliveries)


def season_scoring(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return exploration.season_scoring(layers.raw_matches, layers.raw_deliveries)


def wicket_breakdown(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return exploration.wicket_breakdown(layers.raw_matches, layers.raw_deliveries)


def player_census(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return exploration.player_census(layers.raw_matches, layers.raw_deliveries)


def player_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return exploration.player_leaderboard(layers.raw_matches, layers.raw_deliveries)


def super_over_matches(spark: SparkSession, root: str) -> DataFrame:
    return exploration.super_over_matches(_layers(spark, root).raw_matches)


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return exploration.key_findings(layers.raw_matches, layers.raw_deliveries)


# ----------------------------------------------------------------- checks

def check_schema(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_schema(spark, {"matches_clean": layers.clean_matches,
                                        "deliveries_clean": layers.clean_deliveries})


def check_blank_strings(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_blank_strings({"matches_clean": layers.clean_matches,
                                        "deliveries_clean": layers.clean_deliveries})


def check_domains(spark: SparkSession, root: str, seasons: list[str] | None = None) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_domains(layers.clean_matches, layers.clean_deliveries, seasons)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_keys({
        "raw_matches": (layers.raw_matches, ["id"]),
        "raw_deliveries": (layers.raw_deliveries, quality.DELIVERY_KEY),
        "matches_clean": (layers.clean_matches, ["match_id"]),
        "deliveries_clean": (layers.clean_deliveries, quality.DELIVERY_KEY),
    })


def check_references(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_references(layers.raw_matches, layers.raw_deliveries)


def check_participants(spark: SparkSession, root: str, allow_null_toss: bool = False) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_participants(layers.clean_matches, layers.clean_deliveries, allow_null_toss)


def check_team_sets(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_team_sets(layers.clean_matches, layers.clean_deliveries)


def check_mappings(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_mappings(layers.clean_matches, layers.clean_deliveries, layers.label_aliases)


def check_city_fills(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_city_fills(layers.clean_matches, layers.city_fills)


def venue_city_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.venue_city_conflicts(_layers(spark, root).clean_matches)


def check_seasons_and_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_seasons_and_dates(_layers(spark, root).clean_matches)


def check_run_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    balls = layers.balls(["batting_team_standard", "bowling_team_standard", *quality.RUN_COLUMNS], whole=True)
    return quality.check_run_arithmetic(balls, layers.raw_deliveries)


def check_targets(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_targets(layers.clean_matches, layers.clean_deliveries)


def check_wickets(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_wickets(_layers(spark, root).clean_deliveries)


def check_fielders(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_fielders(_layers(spark, root).clean_deliveries)


def check_legal_deliveries(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_legal_deliveries(layers.clean_deliveries, layers.raw_deliveries)


def check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_outcomes(_layers(spark, root).clean_matches)


def check_data_loss(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root).stored_clean()
    return quality.check_data_loss(layers.raw_matches, layers.raw_deliveries,
                                   layers.clean_matches, layers.clean_deliveries)


def check_null_policy(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_null_policy(_layers(spark, root).summaries())


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(_layers(spark, root).summaries())


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    layers = _stored_layers(spark, root)
    return quality.reconcile_totals(layers.clean_matches, layers.clean_deliveries, layers.summaries())


def check_formulas(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_formulas(_stored_layers(spark, root).summaries())


def check_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_table_constraints(_stored_layers(spark, root).summaries())


def check_baselines(spark: SparkSession, root: str, expected: dict[str, str] | None = None) -> DataFrame:
    layers = _layers(spark, root)
    return quality.check_baselines(layers.clean_matches, layers.clean_deliveries, expected)


def clean_layer_gate(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root).stored_clean()
    return quality.clean_layer_gate(layers.raw_matches, layers.raw_deliveries, layers.clean_matches,
                                    layers.clean_deliveries, layers.label_aliases, layers.city_fills)


def clean_layer_audit(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root).stored_clean()
    paths = [table_path(root, "raw_matches"), table_path(root, "raw_deliveries")]
    return pipeline.clean_layer_audit(spark, layers, paths)


def summary_gate(spark: SparkSession, root: str) -> DataFrame:
    layers = _stored_layers(spark, root)
    gate = quality.summary_gate(layers.clean_matches, layers.clean_deliveries, layers.summaries())
    return quality.raise_on_fail(gate, "summary gate")


def validate_dashboard_sources(spark: SparkSession, root: str) -> DataFrame:
    layers = _stored_layers(spark, root)
    return pipeline.validate_dashboard_sources(spark, layers, layers.summaries())


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """PASS / WARN / FAIL counts of the row-level checks, one category per check."""
    layers = _layers(spark, root).stored_clean()
    lm, ld, rd = layers.clean_matches, layers.clean_deliveries, layers.raw_deliveries
    reports = {
        "check_participants": quality.check_participants(lm, ld),
        "check_team_sets": quality.check_team_sets(lm, ld),
        "check_mappings": quality.check_mappings(lm, ld, layers.label_aliases),
        "check_city_fills": quality.check_city_fills(lm, layers.city_fills).drop("fills"),
        "check_seasons_and_dates": quality.check_seasons_and_dates(lm),
        "check_run_arithmetic": quality.check_run_arithmetic(ld, rd),
        "check_wickets": quality.check_wickets(ld),
        "check_fielders": quality.check_fielders(ld),
        "check_legal_deliveries": quality.check_legal_deliveries(ld, rd),
        "check_outcomes": quality.check_outcomes(lm),
        "check_references": quality.check_references(layers.raw_matches, rd),
    }
    report = quality.union_all([quality.with_category(r.select(*quality.REPORT_COLUMNS), name)
                                for name, r in reports.items()])
    return quality.status_summary(report)


# ------------------------------------------------------------ match pages

def innings_progression(spark: SparkSession, root: str) -> DataFrame:
    """Score after each over of every innings."""
    return scorecards.innings_progression(_layers(spark, root).balls(["batting_team_standard", "total_runs", "is_wicket"]))


def batting_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The batting card of every innings."""
    return scorecards.batting_scorecard(_layers(spark, root).clean_deliveries)


def bowling_figures(spark: SparkSession, root: str) -> DataFrame:
    """The bowling card of every innings."""
    return scorecards.bowling_figures(_layers(spark, root).balls(["bowling_team_standard", *summaries.BOWLING_INPUT]))


def partnership_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs and balls of every pair of batters."""
    columns = ["batting_team_standard", "batter", "non_striker", "total_runs", "extras_type"]
    return scorecards.partnership_summary(_layers(spark, root).balls(columns))


def phase_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scoring of each team in powerplay, middle and death overs."""
    columns = ["batting_team_standard", "bowling_team_standard", "total_runs", "legal_ball", "is_wicket"]
    return scorecards.phase_scoring(_layers(spark, root).balls(columns))


def points_table(spark: SparkSession, root: str) -> DataFrame:
    """League standings of every season."""
    layers = _layers(spark, root)
    return scorecards.points_table(layers.clean_matches, layers.innings_summary)


# ---------------------------------------------------------------- records

def batter_bowler_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Career record of every batter against every bowler they have faced."""
    balls = _layers(spark, root).raw_deliveries.select(*quality.DELIVERY_KEY, *records.MATCHUP_INPUT)
    return records.batter_bowler_matchups(balls.distinct())


def venue_scoring_profile(spark: SparkSession, root: str) -> DataFrame:
    """First-innings totals, success of chases and choice at the toss, by ground."""
    layers = _layers(spark, root)
    return records.venue_scoring_profile(layers.clean_matches, layers.balls(["total_runs"]))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Results, runs and wickets between each pair of teams."""
    layers = _layers(spark, root)
    balls = layers.balls(["batting_team_standard", "bowling_team_standard", "total_runs", "dismissal_kind"])
    return records.head_to_head(layers.clean_matches, balls)


def dismissal_breakdown_by_bowler(spark: SparkSession, root: str) -> DataFrame:
    """How each bowler takes wickets, per season."""
    layers = _layers(spark, root)
    return records.dismissal_breakdown_by_bowler(layers.clean_matches, layers.balls(["bowler", "dismissal_kind"]))


def player_team_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each player did for each team in each season: batting, bowling and fielding."""
    layers = _layers(spark, root)
    return records.player_team_summary(layers.clean_matches, layers.balls(records.PLAYER_INPUT))


def runs_against_expectation(spark: SparkSession, root: str) -> DataFrame:
    """Runs off each player's balls beside those that the state of the innings let one expect."""
    balls = _layers(spark, root).balls(["batter", "bowler", "total_runs", "extras_type", "is_wicket"])
    return records.runs_against_expectation(balls)


# ----------------------------------------------------------------- models

def opponent_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Runs per ball of every batter and bowler, corrected for their opponents."""
    ensure_checkpoint_dir(spark)
    balls = _layers(spark, root).raw_deliveries.select(*quality.DELIVERY_KEY, "batter", "bowler", "batsman_runs", "extras_type")
    return ratings.opponent_adjusted_ratings(balls.distinct())


def chase_win_probability(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Chances of the chasing sides of the latest season before every ball; the model is stored at ``model_path``."""
    layers = _layers(spark, root)
    path = model_path or f"{run_dir(spark, 'chase')}/model"
    balls = layers.balls(["batting_team_standard", "total_runs", "legal_ball", "is_wicket"])
    return chase.latest_season_chances(layers.clean_matches, balls, path)


def suggest_label_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of team or venue spellings that probably mean the same."""
    return alias_suggestions.suggest_label_aliases(_layers(spark, root).raw_matches)


# ---------------------------------------------------------------- pipeline

def file_fingerprints(spark: SparkSession, root: str, baseline: DataFrame | None = None) -> DataFrame:
    """Fingerprint the raw input files and compare them with ``baseline`` (path, sha256), if there is one."""
    paths = [table_path(root, "raw_matches"), table_path(root, "raw_deliveries")]
    return fingerprints.file_fingerprints(spark, paths, baseline)


def full_refresh(spark: SparkSession, root: str, target: str | None = None, max_defects: int | None = None) -> DataFrame:
    return pipeline.full_refresh(spark, root, target or run_dir(spark, "published"), max_defects)


def export_dashboard_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check the five summaries, write each as one CSV file under ``target`` and report what the files hold."""
    return pipeline.export_dashboard_files(spark, _stored_layers(spark, root), target or run_dir(spark, "dashboard"))


def sample_dataset(spark: SparkSession, root: str, share: float | str = "0.01", seed: int = 1, target: str | None = None) -> DataFrame:
    """Write a sample of whole matches as a data folder of its own and count its rows."""
    layers, target = _layers(spark, root), target or run_dir(spark, "sample")
    ensure_checkpoint_dir(spark)
    chosen = sampling.sample_matches(layers.raw_matches, share, seed).checkpoint()
    for name, key in (("raw_matches", "id"), ("raw_deliveries", "match_id")):
        rows = getattr(layers, name)
        rows.join(chosen, rows[key] == chosen["match_id"], "left_semi").write.parquet(table_path(target, name))
    sample = _layers(spark, target)
    return sampling.sampled_rows(chosen, sample.raw_matches, sample.raw_deliveries)


def publish_summaries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    layers = _stored_layers(spark, root)
    return pipeline.publish_summaries(spark, layers.summaries(), target or run_dir(spark, "published"),
                                      layers.clean_matches, layers.clean_deliveries)


def validate_published_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    layers = _stored_layers(spark, root)
    target = target or run_dir(spark, "published")
    pipeline.publish_summaries(spark, layers.summaries(), target, layers.clean_matches, layers.clean_deliveries)
    published = pipeline.published_layers(spark, root, target)
    return pipeline.validate_published_tables(spark, layers, published.summaries())


def run_named_query(spark: SparkSession, root: str, name: str | None = None, topic: str = "batting",
                    target: str | None = None) -> DataFrame:
    """Run one named query, or every query of a topic, as (query_name, row_json) rows.

    The queries read the summaries published under ``target``; without one, they are published first.
    """
    if target is None:
        target = run_dir(spark, "published")
        full_refresh(spark, root, target)
    layers = pipeline.published_layers(spark, root, target)
    frames = {name: named_queries.run_named_query(layers, name)} if name else \
        named_queries.run_topic(layers, topic)
    parts = [df.select(F.lit(n).alias("query_name"), F.to_json(F.struct(*df.columns)).alias("row_json"))
             for n, df in frames.items()]
    return quality.union_all(parts)


# ---------------------------------------------------------------- streams

def ingest_deliveries_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed delivery files of ``root`` into a new clean delivery table."""
    layers = _layers(spark, root)
    out = run_dir(spark, "ingest")
    q = ingest.start_ingest(spark, f"{root}/raw_deliveries*.parquet", layers.label_aliases,
                            f"{out}/deliveries_clean", f"{out}/checkpoint")
    q.awaitTermination()
    return ingest.read_ingested(spark, f"{out}/deliveries_clean")


def upsert_matches(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed match files of ``root`` into a new clean match table."""
    layers = _layers(spark, root)
    out = run_dir(spark, "upsert")
    q = upsert.start_upsert(spark, f"{root}/raw_matches*.parquet", layers.label_aliases, layers.city_fills,
                            f"{out}/store", f"{out}/checkpoint")
    q.awaitTermination()
    return upsert.read_matches(spark, f"{out}/store")


def _live(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = run_dir(spark, "live")
    q = live.start_live_feed(spark, f"{root}/ball_feed*.parquet", f"{out}/store", f"{out}/checkpoint")
    q.awaitTermination()
    return live.read_live(spark, f"{out}/store", table)


def live_ball_state(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, live.BALLS)


def live_innings_score(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, live.INNINGS)


def runs_per_event_window(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, live.WINDOWS)


def feed_vs_record_diff(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return feed.feed_vs_record_diff(feed.ball_state(layers.ball_feed), layers.raw_deliveries)


def merge_feed_corrections(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the deliveries, brought up to date from the live feed, as a table of their own; the raw ones stay as they are."""
    layers, path = _layers(spark, root), table_path(target or run_dir(spark, "mended"), "deliveries")
    feed.merge_corrections(layers.raw_deliveries, layers.ball_feed).write.parquet(path)
    return spark.read.parquet(path)


def feed_arrival_quality(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_arrival_quality(_layers(spark, root).ball_feed)
