"""Business rules as configuration: closed domains, credited dismissals, stages.

These value lists define the league's vocabulary; the operators and checks read
them from here so that a rule change is made in one place.
"""

from __future__ import annotations

# Dismissal kinds credited to the bowler (run outs, retirements and
# obstructing the field are not).
BOWLER_CREDITED_KINDS = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"]

# Extras that make a delivery illegal (it does not count as one of the six balls).
ILLEGAL_EXTRAS = ["wides", "noballs"]

# Extras that are not charged to the bowler's runs conceded.
EXTRAS_NOT_CONCEDED = ["byes", "legbyes", "penalty"]

# The dismissal kind that does not count as a batter's dismissal.
NOT_OUT_KIND = "retired hurt"

# Results that end with a runs or wickets margin (an "ordinary" decision).
DECIDED_RESULTS = ["runs", "wickets"]

# Closed domains of the categorical columns.
MATCH_TYPES = [
    "League", "Final", "Qualifier 1", "Qualifier 2", "Eliminator",
    "Semi Final", "Elimination Final", "3rd Place Play-Off",
]
RESULTS = ["runs", "wickets", "tie", "no result"]
EXTRAS_TYPES = ["wides", "noballs", "byes", "legbyes", "penalty"]
DISMISSAL_KINDS = [
    "caught", "bowled", "lbw", "run out", "stumped", "caught and bowled",
    "hit wicket", "retired hurt", "retired out", "obstructing the field",
]
TOSS_DECISIONS = ["bat", "field"]
SUPER_OVER_FLAGS = ["Y", "N"]

# Season labels of the league, in order (split labels span two calendar years).
SEASON_LABELS = [
    "2010/11", "2011", "2012", "2013", "2014", "2015", "2016", "2017", "2018",
    "2019", "2020", "2020/21", "2022", "2023", "2024", "2025", "2026",
]

# Match type to competition stage; anything unlisted has no stage.
MATCH_STAGES = {
    "League": "League",
    "Final": "Final",
    "Qualifier 1": "Playoffs",
    "Qualifier 2": "Playoffs",
    "Eliminator": "Playoffs",
    "Semi Final": "Playoffs",
    "Elimination Final": "Playoffs",
    "3rd Place Play-Off": "Playoffs",
}

# Kinds that must name a fielder, and kinds that may.
FIELDER_REQUIRED_KINDS = ["caught", "stumped"]
FIELDER_ALLOWED_KINDS = ["caught", "stumped", "run out"]

# Default qualification thresholds of the leaderboards.
MIN_DECIDED_MATCHES = 50
MIN_MATCHES_PLAYED = 50
MIN_TOSS_DECIDED = 25
MIN_TOSS_SPLIT = 20
MIN_TEAM_LEGAL_BALLS = 3000
MIN_BALLS_FACED = 1000
MIN_DISMISSALS = 50
MIN_CAREER_RUNS = 2000
MIN_BOWLER_LEGAL_BALLS = 1200
MIN_CAREER_WICKETS = 100

# Columns of the summaries that may legitimately hold nulls.
NULLABLE_SUMMARY_COLUMNS = {
    "match_summary": [
        "winning_team", "result_margin", "player_of_match", "method",
        "toss_winner_is_match_winner", "losing_team", "win_margin_type", "match_stage",
        "match_recorded_deliveries", "match_legal_balls", "match_illegal_deliveries",
        "match_total_runs", "match_batsman_runs", "match_extra_runs", "match_wickets",
        "match_bowler_wickets", "match_fours", "match_sixes", "match_dot_balls",
    ],
    "innings_summary": ["season", "run_rate"],
    "team_season_summary": ["win_percentage", "toss_to_match_win_percentage"],
    "batting_summary": ["strike_rate", "batting_average", "boundary_percentage", "dot_ball_percentage"],
    "bowling_summary": ["economy_rate", "dot_ball_percentage"],
}
