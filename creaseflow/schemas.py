"""Declared schemas of the raw inputs, the clean layer and the five summaries.

Every reader applies these schemas instead of inferring them, so a renamed or
retyped source column fails loudly at read time instead of silently changing
results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
}


def struct(spec: str) -> StructType:
    """Build a nullable StructType from 'name type, name type, ...'."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


RAW_MATCHES = struct(
    "id long, season string, city string, date string, match_type string, "
    "player_of_match string, venue string, team1 string, team2 string, "
    "toss_winner string, toss_decision string, winner string, result string, "
    "result_margin double, target_runs double, target_overs double, "
    "super_over string, method string, umpire1 string, umpire2 string"
)

RAW_DELIVERIES = struct(
    "match_id long, inning long, batting_team string, bowling_team string, "
    "over long, ball long, batter string, bowler string, non_striker string, "
    "batsman_runs long, extra_runs long, total_runs long, extras_type string, "
    "is_wicket long, player_dismissed string, dismissal_kind string, fielder string"
)

BALL_FEED = struct(
    "msg_id long, received_at timestamp, event_time timestamp, match_id long, "
    "inning long, over long, ball long, revision long, batting_team string, "
    "bowling_team string, batter string, bowler string, batsman_runs long, "
    "extra_runs long, extras_type string, is_wicket long, dismissal_kind string"
)

LABEL_ALIASES = struct("alias_id long, field string, raw_value string, standard_value string")

CITY_FILLS = struct("venue string, city string")

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_matches": RAW_MATCHES,
    "raw_deliveries": RAW_DELIVERIES,
    "ball_feed": BALL_FEED,
    "label_aliases": LABEL_ALIASES,
    "city_fills": CITY_FILLS,
}

MATCHES_CLEAN = struct(
    "match_id long, season_raw string, season_standard string, season_start_year long, "
    "date_raw string, match_date date, match_year long, match_month long, match_day long, "
    "match_type string, city_raw string, city_standard string, venue_raw string, "
    "venue_standard string, team1_raw string, team1_standard string, team2_raw string, "
    "team2_standard string, toss_winner_raw string, toss_winner_standard string, "
    "toss_decision string, winner_raw string, winner_standard string, "
    "player_of_match string, result string, result_margin double, target_runs double, "
    "target_overs double, super_over string, method string, umpire1 string, umpire2 string"
)

DELIVERIES_CLEAN = struct(
    "match_id long, inning long, batting_team_raw string, batting_team_standard string, "
    "bowling_team_raw string, bowling_team_standard string, over long, ball long, "
    "batter string, bowler string, non_striker string, batsman_runs long, "
    "extra_runs long, total_runs long, extras_type string, is_wicket long, "
    "player_dismissed string, dismissal_kind string, fielder string, "
    "is_legal_delivery boolean, legal_ball long"
)

MATCH_SUMMARY = struct(
    "match_id long, season_label string, match_date date, city string, venue string, "
    "team1 string, team2 string, toss_winner string, toss_decision string, "
    "winning_team string, result string, result_margin double, player_of_match string, "
    "match_type string, super_over string, method string, match_decided boolean, "
    "toss_winner_is_match_winner boolean, losing_team string, win_margin_type string, "
    "match_stage string, innings_count long, match_recorded_deliveries long, "
    "match_legal_balls long, match_illegal_deliveries long, match_total_runs long, "
    "match_batsman_runs long, match_extra_runs long, match_wickets long, "
    "match_bowler_wickets long, match_fours long, match_sixes long, match_dot_balls long"
)

INNINGS_SUMMARY = struct(
    "match_id long, season string, inning long, batting_team string, bowling_team string, "
    "recorded_deliveries long, legal_balls long, illegal_deliveries long, total_runs long, "
    "batsman_runs long, extra_runs long, wickets long, bowler_wickets long, fours long, "
    "sixes long, dot_balls long, run_rate double"
)

TEAM_SEASON_SUMMARY = struct(
    "season string, team string, matches_played long, decided_matches long, wins long, "
    "losses long, ties long, no_results long, win_percentage double, "
    "total_runs_scored long, total_runs_conceded long, average_runs_scored double, "
    "average_runs_conceded double, total_wickets_taken long, total_wickets_lost long, "
    "toss_wins long, toss_decided_matches long, toss_match_wins long, "
    "toss_to_match_win_percentage double"
)

BATTING_SUMMARY = struct(
    "season string, batter string, matches long, runs long, balls_faced long, fours long, "
    "sixes long, boundary_runs long, dot_balls long, dismissals long, strike_rate double, "
    "batting_average double, boundary_percentage double, dot_ball_percentage double"
)

BOWLING_SUMMARY = struct(
    "season string, bowler string, matches long, legal_balls long, overs_bowled double, "
    "runs_conceded long, wickets long, economy_rate double, dot_balls long, "
    "dot_ball_percentage double, wides long, no_balls long"
)

SUMMARY_SCHEMAS: dict[str, StructType] = {
    "match_summary": MATCH_SUMMARY,
    "innings_summary": INNINGS_SUMMARY,
    "team_season_summary": TEAM_SEASON_SUMMARY,
    "batting_summary": BATTING_SUMMARY,
    "bowling_summary": BOWLING_SUMMARY,
}

CLEAN_SCHEMAS: dict[str, StructType] = {
    "matches_clean": MATCHES_CLEAN,
    "deliveries_clean": DELIVERIES_CLEAN,
}

# Grain (primary key) of every table the pipeline writes.
TABLE_KEYS: dict[str, list[str]] = {
    "matches_clean": ["match_id"],
    "deliveries_clean": ["match_id", "inning", "over", "ball"],
    "match_summary": ["match_id"],
    "innings_summary": ["match_id", "inning", "batting_team", "bowling_team"],
    "team_season_summary": ["season", "team"],
    "batting_summary": ["season", "batter"],
    "bowling_summary": ["season", "bowler"],
}
