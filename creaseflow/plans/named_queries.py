"""Registry of the named analytical queries, grouped by topic.

``run_named_query(layers, name)`` runs one query; ``run_topic(layers, topic)``
runs every query of a topic.  ``layers`` may rebuild the summaries from raw
data (``Layers``) or read a published version (``PublishedLayers``); either
way each query is a lazy DataFrame over the five summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from creaseflow.operators import leaderboards as lb
from creaseflow.operators import views
from creaseflow.plans.layers import Layers

Query = Callable[[Layers], DataFrame]


def _team(l: Layers) -> DataFrame:
    return views.team_overall(l.team_season_summary)


def _bat(l: Layers) -> DataFrame:
    return views.batting_career(l.batting_summary)


def _bowl(l: Layers) -> DataFrame:
    return views.bowling_career(l.bowling_summary)


TOPICS: dict[str, dict[str, Query]] = {
    "team_performance": {
        "teams_by_total_wins": lambda l: lb.teams_by_total_wins(_team(l)),
        "qualified_teams_by_win_percentage": lambda l: lb.qualified_teams_by_win_percentage(_team(l)),
        "team_matches_played": lambda l: lb.team_matches_played(_team(l)),
        "team_season_performance": lambda l: lb.team_season_performance(l.team_season_summary),
        "qualified_teams_by_scoring_rate": lambda l: lb.qualified_teams_by_scoring_rate(l.innings_summary),
        "strongest_overall_team_profiles": lambda l: lb.strongest_overall_team_profiles(_team(l), l.innings_summary),
    },
    "batting": {
        "top_15_run_scorers": lambda l: lb.top_15_run_scorers(_bat(l)),
        "qualified_strike_rate_leaders": lambda l: lb.qualified_strike_rate_leaders(_bat(l)),
        "most_fours": lambda l: lb.most_fours(_bat(l)),
        "most_sixes": lambda l: lb.most_sixes(_bat(l)),
        "qualified_batting_average_leaders": lambda l: lb.qualified_batting_average_leaders(_bat(l)),
        "top_run_scorers_by_season": lambda l: lb.top_run_scorers_by_season(l.batting_summary),
        "high_volume_high_strike_rate_batters": lambda l: lb.high_volume_high_strike_rate_batters(_bat(l)),
    },
    "bowling": {
        "top_15_wicket_takers": lambda l: lb.top_15_wicket_takers(_bowl(l)),
        "qualified_economy_leaders": lambda l: lb.qualified_economy_leaders(_bowl(l)),
        "top_wicket_takers_by_season": lambda l: lb.top_wicket_takers_by_season(l.bowling_summary),
        "high_wicket_good_economy_bowlers": lambda l: lb.high_wicket_good_economy_bowlers(_bowl(l)),
        "most_legal_balls_bowled": lambda l: lb.most_legal_balls_bowled(_bowl(l)),
        "strongest_overall_bowling_profiles": lambda l: lb.strongest_overall_bowling_profiles(_bowl(l)),
    },
    "toss": {
        "overall_toss_winner_match_win_rate": lambda l: lb.overall_toss_winner_match_win_rate(l.match_summary),
        "qualified_team_toss_win_percentage": lambda l: lb.qualified_team_toss_win_percentage(_team(l)),
        "qualified_team_toss_to_match_win_percentage":
            lambda l: lb.qualified_team_toss_to_match_win_percentage(_team(l)),
        "toss_relationship_by_season": lambda l: lb.toss_relationship_by_season(l.match_summary),
        "team_toss_win_rate_difference": lambda l: lb.team_toss_win_rate_difference(l.match_summary),
    },
    "advanced": {
        "team_rank_within_season": lambda l: lb.team_rank_within_season(l.team_season_summary),
        "batter_rank_within_season": lambda l: lb.batter_rank_within_season(l.batting_summary),
        "bowler_rank_within_season": lambda l: lb.bowler_rank_within_season(l.bowling_summary),
        "top_batter_each_season": lambda l: lb.top_batter_each_season(l.batting_summary),
        "team_vs_season_average": lambda l: lb.team_vs_season_average(l.team_season_summary),
        "team_wins_year_over_year": lambda l: lb.team_wins_year_over_year(l.team_season_summary),
    },
    "controls": {
        "table_row_counts": lambda l: lb.table_row_counts(l.summaries()),
        "reconciliation_totals":
            lambda l: lb.reconciliation_totals(l.match_summary, l.innings_summary, l.bowling_summary),
    },
}

QUERIES: dict[str, Query] = {name: q for topic in TOPICS.values() for name, q in topic.items()}


def run_named_query(layers: Layers, name: str) -> DataFrame:
    if name not in QUERIES:
        raise KeyError(f"unknown query {name!r}; known: {sorted(QUERIES)}")
    return QUERIES[name](layers)


def run_topic(layers: Layers, topic: str) -> dict[str, DataFrame]:
    if topic not in TOPICS:
        raise KeyError(f"unknown topic {topic!r}; known: {sorted(TOPICS)}")
    return {name: q(layers) for name, q in TOPICS[topic].items()}
