"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (raw_matches, raw_deliveries, ball_feed, label_aliases,
city_fills).  They are an independent statement of the rules, used by the
tests to check the Spark operators row for row.

Rounded rates use exact integer arithmetic: for non-negative ``n`` and
``d > 0``, ``round(m * n / d, 2)`` with halves away from zero is
``(200*m*n + d) // (2*d) / 100``.  This equals Spark's ``round`` on the
double ``m * n / d``, whereas DuckDB's own ``round`` on a double can land on
the other side of a half.
"""

from __future__ import annotations

CREDITED = "('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')"
OUTER_SPACE = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"


def rate(num: str, den: str, mult: int | float = 1) -> str:
    """Unrounded ``mult * num / den`` as a double, null unless ``den > 0``."""
    return f"(CASE WHEN ({den}) > 0 THEN ({float(mult)}::DOUBLE * ({num})::DOUBLE) / ({den})::DOUBLE END)"


def rounded(num: str, den: str, mult: int = 1) -> str:
    """``mult * num / den`` rounded to 2 decimals, halves away from zero (num >= 0)."""
    n, d = f"(({num})::HUGEINT)", f"(({den})::HUGEINT)"
    return f"(CASE WHEN {d} > 0 THEN ((200 * {mult} * {n} + {d}) // (2 * {d}))::DOUBLE / 100.0::DOUBLE END)"


def rounded_signed(num: str, den: str, mult: int = 1) -> str:
    """As ``rounded`` for a numerator of either sign (halves away from zero)."""
    n, d = f"(({num})::HUGEINT)", f"(({den})::HUGEINT)"
    pos = f"((200 * {mult} * {n} + {d}) // (2 * {d}))"
    neg = f"(-((200 * {mult} * (-{n}) + {d}) // (2 * {d})))"
    return f"(CASE WHEN {d} > 0 THEN (CASE WHEN {n} >= 0 THEN {pos} ELSE {neg} END)::DOUBLE / 100.0::DOUBLE END)"


# ------------------------------------------------------------ clean layer

CLEAN_CTES = f"""
ta AS (SELECT raw_value, standard_value FROM label_aliases WHERE field = 'team'),
va AS (SELECT raw_value, standard_value FROM label_aliases WHERE field = 'venue'),
ca AS (SELECT raw_value, standard_value FROM label_aliases WHERE field = 'city'),
m0 AS (
  SELECT *, regexp_replace(season, {OUTER_SPACE}, '', 'g') AS __ss,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS __dt
  FROM (SELECT DISTINCT * FROM raw_matches)
),
cm AS (
  SELECT m.id AS match_id, m.season AS season_raw, m.__ss AS season_standard,
         TRY_CAST(substr(m.__ss, 1, 4) AS BIGINT) AS season_start_year,
         m.date AS date_raw, m.__dt AS match_date,
         CAST(year(m.__dt) AS BIGINT) AS match_year, CAST(month(m.__dt) AS BIGINT) AS match_month,
         CAST(day(m.__dt) AS BIGINT) AS match_day, m.match_type,
         m.city AS city_raw, COALESCE(c.standard_value, m.city, f.city) AS city_standard,
         m.venue AS venue_raw, COALESCE(v.standard_value, m.venue) AS venue_standard,
         m.team1 AS team1_raw, COALESCE(t1.standard_value, m.team1) AS team1_standard,
         m.team2 AS team2_raw, COALESCE(t2.standard_value, m.team2) AS team2_standard,
         m.toss_winner AS toss_winner_raw, COALESCE(tt.standard_value, m.toss_winner) AS toss_winner_standard,
         m.toss_decision, m.winner AS winner_raw, COALESCE(tw.standard_value, m.winner) AS winner_standard,
         m.player_of_match, m.result, m.result_margin, m.target_runs, m.target_overs,
         m.super_over, m.method, m.umpire1, m.umpire2
  FROM m0 m
  LEFT JOIN ta t1 ON t1.raw_value = m.team1
  LEFT JOIN ta t2 ON t2.raw_value = m.team2
  LEFT JOIN ta tt ON tt.raw_value = m.toss_winner
  LEFT JOIN ta tw ON tw.raw_value = m.winner
  LEFT JOIN va v ON v.raw_value = m.venue
  LEFT JOIN ca c ON c.raw_value = m.city
  LEFT JOIN city_fills f ON f.venue = COALESCE(v.standard_value, m.venue)
),
cd AS (
  SELECT d.match_id, d.inning,
         d.batting_team AS batting_team_raw, COALESCE(b.standard_value, d.batting_team) AS batting_team_standard,
         d.bowling_team AS bowling_team_raw, COALESCE(w.standard_value, d.bowling_team) AS bowling_team_standard,
         d."over", d.ball, d.batter, d.bowler, d.non_striker, d.batsman_runs, d.extra_runs, d.total_runs,
         d.extras_type, d.is_wicket, d.player_dismissed, d.dismissal_kind, d.fielder,
         NOT COALESCE(d.extras_type IN ('wides', 'noballs'), false) AS is_legal_delivery,
         CAST(CASE WHEN COALESCE(d.extras_type IN ('wides', 'noballs'), false) THEN 0 ELSE 1 END AS BIGINT) AS legal_ball
  FROM (SELECT DISTINCT * FROM raw_deliveries) d
  LEFT JOIN ta b ON b.raw_value = d.batting_team
  LEFT JOIN ta w ON w.raw_value = d.bowling_team
),
dws AS (SELECT d.*, cm.season_standard AS season FROM cd d LEFT JOIN cm ON cm.match_id = d.match_id)
"""

# --------------------------------------------------------------- summaries

SUMMARY_CTES = CLEAN_CTES + f""",
inn AS (
  SELECT match_id, season, inning, batting_team_standard AS batting_team, bowling_team_standard AS bowling_team,
         CAST(count(*) AS BIGINT) AS recorded_deliveries,
         CAST(sum(legal_ball) AS BIGINT) AS legal_balls,
         CAST(count(*) - sum(legal_ball) AS BIGINT) AS illegal_deliveries,
         CAST(sum(total_runs) AS BIGINT) AS total_runs,
         CAST(sum(batsman_runs) AS BIGINT) AS batsman_runs,
         CAST(sum(extra_runs) AS BIGINT) AS extra_runs,
         CAST(sum(is_wicket) AS BIGINT) AS wickets,
         CAST(count(*) FILTER (WHERE dismissal_kind IN {CREDITED}) AS BIGINT) AS bowler_wickets,
         CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
         CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes,
         CAST(count(*) FILTER (WHERE is_legal_delivery AND total_runs = 0) AS BIGINT) AS dot_balls,
         {rate("sum(total_runs)", "sum(legal_ball)", 6)} AS run_rate
  FROM dws GROUP BY match_id, season, inning, batting_team_standard, bowling_team_standard
),
ms AS (
  SELECT cm.match_id, cm.season_standard AS season_label, cm.match_date, cm.city_standard AS city,
         cm.venue_standard AS venue, cm.team1_standard AS team1, cm.team2_standard AS team2,
         cm.toss_winner_standard AS toss_winner, cm.toss_decision, cm.winner_standard AS winning_team,
         cm.result, cm.result_margin, cm.player_of_match, cm.match_type, cm.super_over, cm.method,
         cm.winner_standard IS NOT NULL AS match_decided,
         CASE WHEN cm.toss_winner_standard IS NOT NULL AND cm.winner_standard IS NOT NULL
              THEN cm.toss_winner_standard = cm.winner_standard END AS toss_winner_is_match_winner,
         CASE WHEN cm.result IN ('runs', 'wickets') AND cm.winner_standard = cm.team1_standard THEN cm.team2_standard
              WHEN cm.result IN ('runs', 'wickets') AND cm.winner_standard = cm.team2_standard THEN cm.team1_standard
         END AS losing_team,
         CASE WHEN cm.result IN ('runs', 'wickets') THEN cm.result END AS win_margin_type,
         CASE WHEN cm.match_type = 'League' THEN 'League' WHEN cm.match_type = 'Final' THEN 'Final'
              WHEN cm.match_type IN ('Qualifier 1', 'Qualifier 2', 'Eliminator', 'Semi Final',
                                     'Elimination Final', '3rd Place Play-Off') THEN 'Playoffs' END AS match_stage,
         CAST(COALESCE(t.innings_count, 0) AS BIGINT) AS innings_count,
         t.match_recorded_deliveries, t.match_legal_balls, t.match_illegal_deliveries, t.match_total_runs,
         t.match_batsman_runs, t.match_extra_runs, t.match_wickets, t.match_bowler_wickets,
         t.match_fours, t.match_sixes, t.match_dot_balls
  FROM cm LEFT JOIN (
    SELECT match_id, count(DISTINCT inning) AS innings_count,
           CAST(sum(recorded_deliveries) AS BIGINT) AS match_recorded_deliveries,
           CAST(sum(legal_balls) AS BIGINT) AS match_legal_balls,
           CAST(sum(illegal_deliveries) AS BIGINT) AS match_illegal_deliveries,
           CAST(sum(total_runs) AS BIGINT) AS match_total_runs,
           CAST(sum(batsman_runs) AS BIGINT) AS match_batsman_runs,
           CAST(sum(extra_runs) AS BIGINT) AS match_extra_runs,
           CAST(sum(wickets) AS BIGINT) AS match_wickets,
           CAST(sum(bowler_wickets) AS BIGINT) AS match_bowler_wickets,
           CAST(sum(fours) AS BIGINT) AS match_fours,
           CAST(sum(sixes) AS BIGINT) AS match_sixes,
           CAST(sum(dot_balls) AS BIGINT) AS match_dot_balls
    FROM inn GROUP BY match_id
  ) t ON t.match_id = cm.match_id
),
part AS (
  SELECT match_id, season_standard AS season, team1_standard AS team, winner_standard AS winner,
         toss_winner_standard AS toss_winner, result FROM cm
  UNION ALL
  SELECT match_id, season_standard, team2_standard, winner_standard, toss_winner_standard, result FROM cm
),
tp AS (
  SELECT season, team,
         CAST(count(DISTINCT match_id) AS BIGINT) AS matches_played,
         CAST(count(*) FILTER (WHERE result IN ('runs', 'wickets') AND winner = team) AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE result IN ('runs', 'wickets') AND winner IS DISTINCT FROM team) AS BIGINT) AS losses,
         CAST(count(*) FILTER (WHERE result = 'tie') AS BIGINT) AS ties,
         CAST(count(*) FILTER (WHERE result = 'no result') AS BIGINT) AS no_results,
         CAST(count(*) FILTER (WHERE toss_winner = team) AS BIGINT) AS toss_wins,
         CAST(count(*) FILTER (WHERE result IN ('runs', 'wickets') AND toss_winner = team) AS BIGINT) AS toss_decided_matches,
         CAST(count(*) FILTER (WHERE result IN ('runs', 'wickets') AND toss_winner = team AND winner = team) AS BIGINT)
           AS toss_match_wins
  FROM part WHERE season IS NOT NULL AND team IS NOT NULL GROUP BY season, team
),
scored AS (SELECT season, batting_team AS team, sum(total_runs) AS r, sum(bowler_wickets) AS w FROM inn GROUP BY ALL),
conceded AS (SELECT season, bowling_team AS team, sum(total_runs) AS r, sum(bowler_wickets) AS w FROM inn GROUP BY ALL),
ts AS (
  SELECT tp.season, tp.team, tp.matches_played, tp.wins + tp.losses AS decided_matches, tp.wins, tp.losses, tp.ties,
         tp.no_results, {rate("tp.wins", "tp.wins + tp.losses", 100)} AS win_percentage,
         CAST(COALESCE(s.r, 0) AS BIGINT) AS total_runs_scored,
         CAST(COALESCE(c.r, 0) AS BIGINT) AS total_runs_conceded,
         {rate("COALESCE(s.r, 0)", "tp.matches_played")} AS average_runs_scored,
         {rate("COALESCE(c.r, 0)", "tp.matches_played")} AS average_runs_conceded,
         CAST(COALESCE(c.w, 0) AS BIGINT) AS total_wickets_taken,
         CAST(COALESCE(s.w, 0) AS BIGINT) AS total_wickets_lost,
         tp.toss_wins, tp.toss_decided_matches, tp.toss_match_wins,
         {rate("tp.toss_match_wins", "tp.toss_decided_matches", 100)} AS toss_to_match_win_percentage
  FROM tp
  LEFT JOIN scored s ON s.season = tp.season AND s.team = tp.team
  LEFT JOIN conceded c ON c.season = tp.season AND c.team = tp.team
),
bat0 AS (
  SELECT season, batter, CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
         CAST(sum(batsman_runs) AS BIGINT) AS runs,
         CAST(count(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides') AS BIGINT) AS balls_faced,
         CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
         CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes,
         CAST(count(*) FILTER (WHERE is_legal_delivery AND total_runs = 0) AS BIGINT) AS dot_balls
  FROM dws WHERE season IS NOT NULL AND batter IS NOT NULL GROUP BY season, batter
),
outs AS (
  SELECT season, player_dismissed AS batter, count(*) AS n FROM dws
  WHERE player_dismissed IS NOT NULL AND dismissal_kind IS DISTINCT FROM 'retired hurt' GROUP BY ALL
),
bs AS (
  SELECT b.season, b.batter, b.matches, b.runs, b.balls_faced, b.fours, b.sixes,
         CAST(4 * b.fours + 6 * b.sixes AS BIGINT) AS boundary_runs, b.dot_balls,
         CAST(COALESCE(o.n, 0) AS BIGINT) AS dismissals,
         {rate("b.runs", "b.balls_faced", 100)} AS strike_rate,
         {rate("b.runs", "COALESCE(o.n, 0)")} AS batting_average,
         {rate("4 * b.fours + 6 * b.sixes", "b.runs", 100)} AS boundary_percentage,
         {rate("b.dot_balls", "b.balls_faced", 100)} AS dot_ball_percentage
  FROM bat0 b LEFT JOIN outs o ON o.season = b.season AND o.batter = b.batter
),
bw AS (
  SELECT season, bowler, CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
         CAST(sum(legal_ball) AS BIGINT) AS legal_balls,
         CAST(sum(legal_ball) AS DOUBLE) / 6.0::DOUBLE AS overs_bowled,
         CAST(sum(total_runs - CASE WHEN extras_type IN ('byes', 'legbyes', 'penalty') THEN extra_runs ELSE 0 END)
              AS BIGINT) AS runs_conceded,
         CAST(count(*) FILTER (WHERE dismissal_kind IN {CREDITED}) AS BIGINT) AS wickets,
         {rate("sum(total_runs - CASE WHEN extras_type IN ('byes', 'legbyes', 'penalty') THEN extra_runs ELSE 0 END)",
               "sum(legal_ball)", 6)} AS economy_rate,
         CAST(count(*) FILTER (WHERE is_legal_delivery AND total_runs = 0) AS BIGINT) AS dot_balls,
         {rate("count(*) FILTER (WHERE is_legal_delivery AND total_runs = 0)", "sum(legal_ball)", 100)}
           AS dot_ball_percentage,
         CAST(count(*) FILTER (WHERE extras_type = 'wides') AS BIGINT) AS wides,
         CAST(count(*) FILTER (WHERE extras_type = 'noballs') AS BIGINT) AS no_balls
  FROM dws WHERE season IS NOT NULL AND bowler IS NOT NULL GROUP BY season, bowler
)
"""

VIEW_CTES = SUMMARY_CTES + f""",
team_overall AS (
  SELECT team, CAST(count(*) AS BIGINT) AS seasons_played,
         CAST(sum(matches_played) AS BIGINT) AS matches_played, CAST(sum(decided_matches) AS BIGINT) AS decided_matches,
         CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(losses) AS BIGINT) AS losses, CAST(sum(ties) AS BIGINT) AS ties,
         CAST(sum(no_results) AS BIGINT) AS no_results,
         {rounded("sum(wins)", "sum(decided_matches)", 100)} AS win_percentage,
         CAST(sum(total_runs_scored) AS BIGINT) AS total_runs_scored,
         CAST(sum(total_runs_conceded) AS BIGINT) AS total_runs_conceded,
         CAST(sum(total_wickets_taken) AS BIGINT) AS total_wickets_taken,
         CAST(sum(toss_wins) AS BIGINT) AS toss_wins, CAST(sum(toss_decided_matches) AS BIGINT) AS toss_decided_matches,
         CAST(sum(toss_match_wins) AS BIGINT) AS toss_match_wins,
         {rounded("sum(toss_match_wins)", "sum(toss_decided_matches)", 100)} AS toss_to_match_win_percentage
  FROM ts GROUP BY team
),
batting_career AS (
  SELECT batter, CAST(count(*) AS BIGINT) AS seasons_played, CAST(sum(matches) AS BIGINT) AS season_match_appearances,
         CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls_faced) AS BIGINT) AS balls_faced,
         CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes,
         CAST(sum(boundary_runs) AS BIGINT) AS boundary_runs, CAST(sum(dot_balls) AS BIGINT) AS dot_balls,
         CAST(sum(dismissals) AS BIGINT) AS dismissals,
         {rounded("sum(runs)", "sum(balls_faced)", 100)} AS strike_rate,
         {rounded("sum(runs)", "sum(dismissals)")} AS batting_average,
         {rounded("sum(boundary_runs)", "sum(runs)", 100)} AS boundary_percentage,
         {rounded("sum(dot_balls)", "sum(balls_faced)", 100)} AS dot_ball_percentage
  FROM bs GROUP BY batter
),
bowling_career AS (
  SELECT bowler, CAST(count(*) AS BIGINT) AS seasons_played, CAST(sum(matches) AS BIGINT) AS season_match_appearances,
         CAST(sum(legal_balls) AS BIGINT) AS legal_balls,
         {rounded("sum(legal_balls)", "6")} AS overs_bowled,
         CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded, CAST(sum(wickets) AS BIGINT) AS wickets,
         {rounded("sum(runs_conceded)", "sum(legal_balls)", 6)} AS economy_rate,
         CAST(sum(dot_balls) AS BIGINT) AS dot_balls,
         {rounded("sum(dot_balls)", "sum(legal_balls)", 100)} AS dot_ball_percentage,
         CAST(sum(wides) AS BIGINT) AS wides, CAST(sum(no_balls) AS BIGINT) AS no_balls
  FROM bw GROUP BY bowler
),
toss_by_season AS (
  SELECT season_label AS season, CAST(count(*) AS BIGINT) AS eligible_matches,
         CAST(count(*) FILTER (WHERE toss_winner = winning_team) AS BIGINT) AS toss_winner_match_wins,
         {rounded("count(*) FILTER (WHERE toss_winner = winning_team)", "count(*)", 100)}
           AS toss_winner_match_win_percentage
  FROM ms WHERE result IN ('runs', 'wickets') GROUP BY season_label
),
scoring AS (
  SELECT batting_team AS team, CAST(sum(total_runs) AS BIGINT) AS runs, CAST(sum(legal_balls) AS BIGINT) AS legal_balls,
         {rounded("sum(total_runs)", "sum(legal_balls)", 6)} AS scoring_rate
  FROM inn GROUP BY batting_team
)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


CLEAN_MATCHES_SQL = _with(CLEAN_CTES, "SELECT * FROM cm")
CLEAN_DELIVERIES_SQL = _with(CLEAN_CTES, "SELECT * FROM cd")
INNINGS_SUMMARY_SQL = _with(SUMMARY_CTES, "SELECT * FROM inn")
MATCH_SUMMARY_SQL = _with(SUMMARY_CTES, "SELECT * FROM ms")
TEAM_SEASON_SUMMARY_SQL = _with(SUMMARY_CTES, "SELECT * FROM ts")
BATTING_SUMMARY_SQL = _with(SUMMARY_CTES, "SELECT * FROM bs")
BOWLING_SUMMARY_SQL = _with(SUMMARY_CTES, "SELECT * FROM bw")
TEAM_OVERALL_SQL = _with(VIEW_CTES, "SELECT * FROM team_overall")
BATTING_CAREER_SQL = _with(VIEW_CTES, "SELECT * FROM batting_career")
BOWLING_CAREER_SQL = _with(VIEW_CTES, "SELECT * FROM bowling_career")
TOSS_BY_SEASON_SQL = _with(VIEW_CTES, "SELECT * FROM toss_by_season")

# ------------------------------------------------------------ leaderboards

TEAMS_BY_TOTAL_WINS_SQL = _with(VIEW_CTES, """
SELECT team, matches_played, wins, losses, ties, no_results, win_percentage FROM team_overall
ORDER BY wins DESC, win_percentage DESC NULLS LAST, team ASC LIMIT 15""")

QUALIFIED_TEAMS_BY_WIN_PERCENTAGE_SQL = _with(VIEW_CTES, """
SELECT team, decided_matches, wins, losses, win_percentage FROM team_overall WHERE decided_matches >= 50
ORDER BY win_percentage DESC NULLS LAST, wins DESC, team""")

TEAM_MATCHES_PLAYED_SQL = _with(VIEW_CTES, """
SELECT team, matches_played, decided_matches, ties, no_results FROM team_overall ORDER BY matches_played DESC, team""")

TEAM_SEASON_PERFORMANCE_SQL = _with(VIEW_CTES, f"""
SELECT season, team, matches_played, wins, losses, ties, no_results,
       {rounded("wins", "decided_matches", 100)} AS win_percentage,
       total_runs_scored, total_runs_conceded, total_wickets_taken
FROM ts ORDER BY season, wins DESC, win_percentage DESC NULLS LAST, team""")

QUALIFIED_TEAMS_BY_SCORING_RATE_SQL = _with(VIEW_CTES, """
SELECT team, runs, legal_balls, scoring_rate FROM scoring WHERE legal_balls >= 3000
ORDER BY scoring_rate DESC NULLS LAST, runs DESC, team""")

STRONGEST_OVERALL_TEAM_PROFILES_SQL = _with(VIEW_CTES, f""",
e AS (SELECT t.*, s.scoring_rate FROM team_overall t JOIN scoring s ON s.team = t.team WHERE t.decided_matches >= 50),
r AS (
  SELECT team, seasons_played, matches_played, wins, decided_matches, win_percentage, total_wickets_taken, scoring_rate,
         CAST(rank() OVER (ORDER BY wins DESC) AS INTEGER) AS wins_rank,
         CAST(rank() OVER (ORDER BY win_percentage DESC NULLS LAST) AS INTEGER) AS win_rate_rank,
         CAST(rank() OVER (ORDER BY scoring_rate DESC NULLS LAST) AS INTEGER) AS scoring_rank,
         CAST(rank() OVER (ORDER BY total_wickets_taken DESC) AS INTEGER) AS wickets_rank
  FROM e
)
SELECT *, {rounded("wins_rank + win_rate_rank + scoring_rank + wickets_rank", "4")} AS composite_rank_score FROM r
ORDER BY composite_rank_score, win_rate_rank, wins_rank, team""")

TOP_15_RUN_SCORERS_SQL = _with(VIEW_CTES, """
SELECT batter, runs, balls_faced, dismissals, strike_rate, batting_average FROM batting_career
ORDER BY runs DESC, strike_rate DESC NULLS LAST, batter LIMIT 15""")

QUALIFIED_STRIKE_RATE_LEADERS_SQL = _with(VIEW_CTES, """
SELECT batter, runs, balls_faced, strike_rate, boundary_percentage FROM batting_career WHERE balls_faced >= 1000
ORDER BY strike_rate DESC NULLS LAST, runs DESC, batter LIMIT 15""")

MOST_FOURS_SQL = _with(VIEW_CTES, """
SELECT batter, runs, fours, boundary_percentage FROM batting_career ORDER BY fours DESC, runs DESC, batter LIMIT 15""")

MOST_SIXES_SQL = _with(VIEW_CTES, """
SELECT batter, runs, sixes, boundary_percentage FROM batting_career ORDER BY sixes DESC, runs DESC, batter LIMIT 15""")

QUALIFIED_BATTING_AVERAGE_LEADERS_SQL = _with(VIEW_CTES, """
SELECT batter, runs, dismissals, batting_average, strike_rate FROM batting_career WHERE dismissals >= 50
ORDER BY batting_average DESC NULLS LAST, runs DESC, batter LIMIT 15""")

TOP_RUN_SCORERS_BY_SEASON_SQL = _with(VIEW_CTES, f""",
r AS (SELECT season, CAST(rank() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS season_run_rank,
             batter, runs, balls_faced, {rounded("runs", "balls_faced", 100)} AS strike_rate FROM bs)
SELECT * FROM r WHERE season_run_rank <= 3 ORDER BY season, season_run_rank, batter""")

HIGH_VOLUME_HIGH_STRIKE_RATE_BATTERS_SQL = _with(VIEW_CTES, f""",
r AS (SELECT batter, runs, balls_faced, strike_rate, batting_average,
             CAST(rank() OVER (ORDER BY runs DESC) AS INTEGER) AS run_rank,
             CAST(rank() OVER (ORDER BY strike_rate DESC NULLS LAST) AS INTEGER) AS strike_rate_rank
      FROM batting_career WHERE runs >= 2000 AND balls_faced >= 1000)
SELECT *, {rounded("run_rank + strike_rate_rank", "2")} AS combined_rank_score FROM r
ORDER BY combined_rank_score, runs DESC, batter LIMIT 20""")

TOP_15_WICKET_TAKERS_SQL = _with(VIEW_CTES, """
SELECT bowler, wickets, legal_balls, economy_rate, dot_ball_percentage FROM bowling_career
ORDER BY wickets DESC, economy_rate ASC NULLS FIRST, bowler LIMIT 15""")

QUALIFIED_ECONOMY_LEADERS_SQL = _with(VIEW_CTES, """
SELECT bowler, legal_balls, wickets, economy_rate, dot_ball_percentage FROM bowling_career WHERE legal_balls >= 1200
ORDER BY economy_rate ASC NULLS LAST, wickets DESC, bowler LIMIT 15""")

TOP_WICKET_TAKERS_BY_SEASON_SQL = _with(VIEW_CTES, f""",
r AS (SELECT season, CAST(rank() OVER (PARTITION BY season ORDER BY wickets DESC) AS INTEGER) AS season_wicket_rank,
             bowler, wickets, legal_balls,
             {rounded("runs_conceded", "legal_balls", 6)} AS economy_rate FROM bw)
SELECT * FROM r WHERE season_wicket_rank <= 3 ORDER BY season, season_wicket_rank, bowler""")

HIGH_WICKET_GOOD_ECONOMY_BOWLERS_SQL = _with(VIEW_CTES, """
SELECT bowler, wickets, legal_balls, economy_rate, dot_ball_percentage FROM bowling_career WHERE wickets >= 100
ORDER BY economy_rate ASC NULLS LAST, wickets DESC, bowler""")

MOST_LEGAL_BALLS_BOWLED_SQL = _with(VIEW_CTES, """
SELECT bowler, legal_balls, overs_bowled, wickets, economy_rate FROM bowling_career
ORDER BY legal_balls DESC, wickets DESC, bowler LIMIT 15""")

STRONGEST_OVERALL_BOWLING_PROFILES_SQL = _with(VIEW_CTES, f""",
r AS (SELECT bowler, wickets, legal_balls, economy_rate, dot_ball_percentage,
             CAST(rank() OVER (ORDER BY wickets DESC) AS INTEGER) AS wicket_rank,
             CAST(rank() OVER (ORDER BY economy_rate ASC NULLS LAST) AS INTEGER) AS economy_rank,
             CAST(rank() OVER (ORDER BY dot_ball_percentage DESC NULLS LAST) AS INTEGER) AS dot_rank
      FROM bowling_career WHERE legal_balls >= 1200)
SELECT *, {rounded("wicket_rank + economy_rank + dot_rank", "3")} AS composite_rank_score FROM r
ORDER BY composite_rank_score, wicket_rank, bowler LIMIT 20""")

OVERALL_TOSS_WINNER_MATCH_WIN_RATE_SQL = _with(VIEW_CTES, f"""
SELECT CAST(count(*) AS BIGINT) AS eligible_matches,
       CAST(count(*) FILTER (WHERE toss_winner = winning_team) AS BIGINT) AS toss_winner_match_wins,
       {rounded("count(*) FILTER (WHERE toss_winner = winning_team)", "count(*)", 100)} AS toss_winner_match_win_percentage
FROM ms WHERE result IN ('runs', 'wickets')""")

QUALIFIED_TEAM_TOSS_WIN_PERCENTAGE_SQL = _with(VIEW_CTES, f"""
SELECT team, matches_played, toss_wins, {rounded("toss_wins", "matches_played", 100)} AS toss_win_percentage
FROM team_overall WHERE matches_played >= 50 ORDER BY toss_win_percentage DESC NULLS LAST, toss_wins DESC, team""")

QUALIFIED_TEAM_TOSS_TO_MATCH_WIN_PERCENTAGE_SQL = _with(VIEW_CTES, """
SELECT team, toss_decided_matches, toss_match_wins, toss_to_match_win_percentage FROM team_overall
WHERE toss_decided_matches >= 25 ORDER BY toss_to_match_win_percentage DESC NULLS LAST, toss_match_wins DESC, team""")

TOSS_RELATIONSHIP_BY_SEASON_SQL = _with(VIEW_CTES, "SELECT * FROM toss_by_season ORDER BY season")

TEAM_TOSS_WIN_RATE_DIFFERENCE_SQL = _with(VIEW_CTES, f""",
p AS (SELECT team1 AS team, toss_winner, winning_team FROM ms WHERE result IN ('runs', 'wickets') AND team1 IS NOT NULL
      UNION ALL
      SELECT team2, toss_winner, winning_team FROM ms WHERE result IN ('runs', 'wickets') AND team2 IS NOT NULL),
g AS (SELECT team,
             count(*) FILTER (WHERE toss_winner = team) AS tw,
             count(*) FILTER (WHERE toss_winner = team AND winning_team = team) AS ww,
             count(*) FILTER (WHERE toss_winner IS NOT NULL AND toss_winner <> team) AS tl,
             count(*) FILTER (WHERE toss_winner IS NOT NULL AND toss_winner <> team AND winning_team = team) AS wl
      FROM p GROUP BY team)
SELECT team, CAST(tw AS BIGINT) AS toss_won_matches, CAST(ww AS BIGINT) AS wins_after_toss_win,
       {rounded("ww", "tw", 100)} AS win_rate_after_toss_win,
       CAST(tl AS BIGINT) AS toss_lost_matches, CAST(wl AS BIGINT) AS wins_after_toss_loss,
       {rounded("wl", "tl", 100)} AS win_rate_after_toss_loss,
       {rounded_signed("ww * tl - wl * tw", "tw * tl", 100)} AS descriptive_percentage_point_difference
FROM g WHERE tw >= 20 AND tl >= 20
ORDER BY descriptive_percentage_point_difference DESC NULLS LAST, team""")

TEAM_RANK_WITHIN_SEASON_SQL = _with(VIEW_CTES, """
SELECT season, team, matches_played, wins, win_percentage,
       CAST(rank() OVER (PARTITION BY season ORDER BY wins DESC, win_percentage DESC NULLS LAST) AS INTEGER)
         AS season_team_rank
FROM ts""")

BATTER_RANK_WITHIN_SEASON_SQL = _with(VIEW_CTES, """
SELECT season, batter, runs, strike_rate,
       CAST(rank() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS season_run_rank FROM bs""")

BOWLER_RANK_WITHIN_SEASON_SQL = _with(VIEW_CTES, """
SELECT season, bowler, wickets, economy_rate,
       CAST(rank() OVER (PARTITION BY season ORDER BY wickets DESC) AS INTEGER) AS season_wicket_rank FROM bw""")

TOP_BATTER_EACH_SEASON_SQL = _with(VIEW_CTES, f"""
SELECT season, batter, runs, {rounded("runs", "balls_faced", 100)} AS strike_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY runs DESC, strike_rate DESC NULLS LAST, batter) AS n FROM bs
) WHERE n = 1""")

TEAM_WINS_YEAR_OVER_YEAR_SQL = _with(VIEW_CTES, """
SELECT season, team, wins, prev AS previous_season_wins, wins - prev AS change_in_wins FROM (
  SELECT season, team, wins,
         lag(wins) OVER (PARTITION BY team ORDER BY TRY_CAST(substr(season, 1, 4) AS INTEGER), season) AS prev FROM ts)""")

TABLE_ROW_COUNTS_SQL = _with(VIEW_CTES, """
SELECT 'match_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ms
UNION ALL SELECT 'innings_summary', count(*) FROM inn
UNION ALL SELECT 'team_season_summary', count(*) FROM ts
UNION ALL SELECT 'batting_summary', count(*) FROM bs
UNION ALL SELECT 'bowling_summary', count(*) FROM bw""")

RECONCILIATION_TOTALS_SQL = _with(VIEW_CTES, """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ms) AS matches,
       (SELECT CAST(sum(total_runs) AS BIGINT) FROM inn) AS total_runs,
       (SELECT CAST(sum(batsman_runs) AS BIGINT) FROM inn) AS batter_runs,
       (SELECT CAST(sum(extra_runs) AS BIGINT) FROM inn) AS extras,
       (SELECT CAST(sum(legal_balls) AS BIGINT) FROM inn) AS legal_balls,
       (SELECT CAST(sum(wickets) AS BIGINT) FROM bw) AS bowler_credit_wickets""")

# --------------------------------------------------------------- dashboard

DASHBOARD_KPIS_SQL = _with(VIEW_CTES, """
SELECT CAST(count(DISTINCT match_id) AS BIGINT) AS total_matches,
       CAST(sum(match_total_runs) AS BIGINT) AS total_runs,
       CAST(sum(match_wickets) AS BIGINT) AS total_wickets,
       CAST(count(DISTINCT season_label) AS BIGINT) AS total_seasons,
       CAST(count(DISTINCT team1) AS BIGINT) AS total_teams
FROM ms""")

MATCHES_BY_SEASON_SQL = _with(VIEW_CTES, """
SELECT season_label, CAST(count(*) AS BIGINT) AS matches FROM ms GROUP BY season_label""")

WINS_BY_TEAM_SQL = _with(VIEW_CTES, """
SELECT winning_team, CAST(count(*) AS BIGINT) AS wins FROM ms WHERE winning_team IS NOT NULL GROUP BY winning_team""")

TOP_PLAYERS_SQL = _with(VIEW_CTES, """,
b AS (SELECT batter AS player, CAST(sum(runs) AS BIGINT) AS value FROM bs GROUP BY batter),
w AS (SELECT bowler AS player, CAST(sum(wickets) AS BIGINT) AS value FROM bw GROUP BY bowler)
SELECT * FROM (
  SELECT 'batter' AS role, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, player) AS INTEGER) AS position,
         player, value FROM b
  UNION ALL
  SELECT 'bowler', CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, player) AS INTEGER), player, value FROM w
) WHERE position <= 10""")

WEIGHTED_TEAM_METRICS_SQL = _with(VIEW_CTES, f"""
SELECT team,
       {rate("sum(wins)", "sum(decided_matches)", 100)} AS win_percentage,
       {rate("sum(toss_wins)", "sum(matches_played)", 100)} AS toss_win_percentage,
       {rate("sum(toss_match_wins)", "sum(toss_decided_matches)", 100)} AS toss_to_match_win_percentage,
       {rate("sum(total_runs_scored)", "sum(matches_played)")} AS runs_per_match,
       {rate("sum(total_wickets_taken)", "sum(matches_played)")} AS wickets_per_match
FROM ts GROUP BY team""")

WEIGHTED_RUN_RATE_SQL = _with(VIEW_CTES, f"""
SELECT season, CAST(sum(total_runs) AS BIGINT) AS total_runs, CAST(sum(legal_balls) AS BIGINT) AS legal_balls,
       {rate("sum(total_runs)", "sum(legal_balls)", 6)} AS run_rate
FROM inn GROUP BY season""")

WEIGHTED_BATTING_METRICS_SQL = _with(VIEW_CTES, f"""
SELECT batter, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls_faced) AS BIGINT) AS balls_faced,
       CAST(sum(dismissals) AS BIGINT) AS dismissals, CAST(sum(boundary_runs) AS BIGINT) AS boundary_runs,
       {rate("sum(runs)", "sum(balls_faced)", 100)} AS strike_rate,
       {rate("sum(runs)", "sum(dismissals)")} AS batting_average,
       {rate("sum(boundary_runs)", "sum(runs)", 100)} AS boundary_percentage
FROM bs GROUP BY batter HAVING sum(balls_faced) >= 1000""")

WEIGHTED_BOWLING_METRICS_SQL = _with(VIEW_CTES, f"""
SELECT bowler, CAST(sum(legal_balls) AS BIGINT) AS legal_balls, CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
       CAST(sum(wickets) AS BIGINT) AS wickets, CAST(sum(dot_balls) AS BIGINT) AS dot_balls,
       {rate("sum(runs_conceded)", "sum(legal_balls)", 6)} AS economy_rate,
       {rate("sum(dot_balls)", "sum(legal_balls)", 100)} AS dot_ball_percentage
FROM bw GROUP BY bowler HAVING sum(legal_balls) >= 1200""")

TOSS_OUTCOMES_SQL = _with(VIEW_CTES, f""",
g AS (SELECT toss_decision,
             count(*) FILTER (WHERE result IN ('runs', 'wickets')) AS e,
             count(*) FILTER (WHERE result IN ('runs', 'wickets') AND toss_winner = winning_team) AS a
      FROM ms GROUP BY toss_decision)
SELECT toss_decision, CAST(e AS BIGINT) AS eligible_matches, CAST(a AS BIGINT) AS toss_winner_also_won,
       CAST(e - a AS BIGINT) AS toss_winner_did_not_win, {rate("a", "e", 100)} AS toss_winner_match_win_percentage
FROM g""")

SELECTED_TEAM_METRIC_SQL = _with(VIEW_CTES, """
SELECT team, CAST(sum(wins) AS DOUBLE) AS metric_value,
       CAST(row_number() OVER (ORDER BY sum(wins) DESC NULLS LAST, team) AS INTEGER) AS position
FROM ts GROUP BY team""")

LEADER_CARDS_SQL = _with(VIEW_CTES, f"""
SELECT (SELECT CAST(sum(runs) AS BIGINT) FROM bs) AS total_runs,
       (SELECT {rate("sum(runs)", "sum(balls_faced)", 100)} FROM bs) AS weighted_strike_rate,
       (SELECT batter FROM bs GROUP BY batter ORDER BY sum(runs) DESC NULLS LAST, batter LIMIT 1) AS top_run_scorer,
       (SELECT batter FROM bs GROUP BY batter ORDER BY sum(sixes) DESC NULLS LAST, batter LIMIT 1) AS most_sixes_batter,
       (SELECT CAST(sum(wickets) AS BIGINT) FROM bw) AS total_wickets,
       (SELECT {rate("sum(runs_conceded)", "sum(legal_balls)", 6)} FROM bw) AS weighted_economy,
       (SELECT bowler FROM bw GROUP BY bowler ORDER BY sum(wickets) DESC NULLS LAST, bowler LIMIT 1) AS top_wicket_taker,
       (SELECT bowler FROM bw GROUP BY bowler ORDER BY sum(legal_balls) DESC NULLS LAST, bowler LIMIT 1)
         AS most_legal_balls_bowler""")

OVERVIEW_KPIS_SQL = _with(VIEW_CTES, """
SELECT CAST(count(DISTINCT match_id) AS BIGINT) AS total_matches,
       CAST(sum(match_total_runs) AS BIGINT) AS total_runs,
       CAST(sum(match_bowler_wickets) AS BIGINT) AS total_wickets,
       CAST(count(DISTINCT season_label) AS BIGINT) AS total_seasons,
       (SELECT CAST(count(DISTINCT team) AS BIGINT) FROM ts) AS total_teams,
       CAST(count(*) FILTER (WHERE result = 'runs') AS BIGINT) AS runs_wins,
       CAST(count(*) FILTER (WHERE result = 'wickets') AS BIGINT) AS wickets_wins,
       CAST(count(*) FILTER (WHERE result = 'tie') AS BIGINT) AS ties,
       CAST(count(*) FILTER (WHERE result = 'no result') AS BIGINT) AS no_results
FROM ms""")

SEASON_REVIEW_SQL = _with(VIEW_CTES, f""",
s AS (SELECT season_label AS season, CAST(count(*) AS BIGINT) AS matches,
             CAST(sum(match_total_runs) AS BIGINT) AS total_runs,
             {rate("sum(match_total_runs)", "sum(match_legal_balls)", 6)} AS run_rate
      FROM ms GROUP BY season_label),
w AS (SELECT season, team FROM (SELECT season, team, row_number() OVER (PARTITION BY season ORDER BY wins DESC, team) AS n
                                FROM ts WHERE wins > 0) WHERE n = 1),
b AS (SELECT season, batter, runs FROM (SELECT season, batter, runs,
             row_number() OVER (PARTITION BY season ORDER BY runs DESC, batter) AS n FROM bs WHERE runs IS NOT NULL)
      WHERE n = 1),
k AS (SELECT season, bowler, wickets FROM (SELECT season, bowler, wickets,
             row_number() OVER (PARTITION BY season ORDER BY wickets DESC, bowler) AS n FROM bw WHERE wickets IS NOT NULL)
      WHERE n = 1)
SELECT s.season, s.matches, s.total_runs, s.run_rate, w.team AS most_wins_team,
       b.batter AS top_run_scorer, b.runs AS top_runs, k.bowler AS top_wicket_taker, k.wickets AS top_wickets
FROM s LEFT JOIN w ON w.season = s.season LEFT JOIN b ON b.season = s.season LEFT JOIN k ON k.season = s.season""")

# ------------------------------------------------------------- exploration

RAW_CTES = f"""
rm AS (SELECT DISTINCT * FROM raw_matches),
rd AS (SELECT DISTINCT * FROM raw_deliveries)
"""

MISSING_CITY_BY_VENUE_SQL = """
SELECT venue, CAST(count(*) AS BIGINT) AS missing_city_rows FROM raw_matches WHERE city IS NULL GROUP BY venue"""

FIELDER_PRESENCE_BY_KIND_SQL = """
SELECT dismissal_kind, CAST(count(*) AS BIGINT) AS wicket_rows, CAST(count(fielder) AS BIGINT) AS with_fielder,
       CAST(count(*) - count(fielder) AS BIGINT) AS without_fielder
FROM raw_deliveries WHERE is_wicket = 1 GROUP BY dismissal_kind"""

CONDITIONAL_NULL_PROFILE_SQL = """
SELECT 'No-result matches missing winner' AS check_name,
       CAST(count(*) FILTER (WHERE result = 'no result' AND winner IS NULL) AS BIGINT) AS row_count FROM raw_matches
UNION ALL SELECT 'Tie/no-result matches missing margin',
       count(*) FILTER (WHERE result IN ('tie', 'no result') AND result_margin IS NULL) FROM raw_matches
UNION ALL SELECT 'Non-wicket rows missing dismissed player',
       count(*) FILTER (WHERE is_wicket = 0 AND player_dismissed IS NULL) FROM raw_deliveries
UNION ALL SELECT 'Wicket rows missing dismissed player',
       count(*) FILTER (WHERE is_wicket = 1 AND player_dismissed IS NULL) FROM raw_deliveries
UNION ALL SELECT 'Positive-extra rows missing extras type',
       count(*) FILTER (WHERE extra_runs > 0 AND extras_type IS NULL) FROM raw_deliveries"""

LEGAL_DELIVERY_SUMMARY_SQL = _with(CLEAN_CTES, """
SELECT CAST(count(*) AS BIGINT) AS recorded_deliveries,
       CAST(count(*) FILTER (WHERE is_legal_delivery) AS BIGINT) AS legal_deliveries,
       CAST(count(*) FILTER (WHERE NOT is_legal_delivery) AS BIGINT) AS illegal_deliveries,
       CAST(count(*) FILTER (WHERE extras_type = 'wides') AS BIGINT) AS wides,
       CAST(count(*) FILTER (WHERE extras_type = 'noballs') AS BIGINT) AS no_balls,
       CAST(count(*) FILTER (WHERE ball > 6) AS BIGINT) AS ball_above_6
FROM cd""")

SUPER_OVER_MATCHES_SQL = """
SELECT DISTINCT id, season, date, team1, team2, result, winner FROM raw_matches WHERE super_over = 'Y'"""

LEAGUE_OVERVIEW_SQL = _with(RAW_CTES, """,
one AS (SELECT * FROM rm QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM one) AS matches,
       (SELECT CAST(count(DISTINCT season) AS BIGINT) FROM raw_matches) AS season_labels,
       (SELECT CAST(count(DISTINCT t) AS BIGINT) FROM (SELECT team1 AS t FROM raw_matches UNION ALL
                                                         SELECT team2 FROM raw_matches)) AS team_names,
       (SELECT CAST(count(DISTINCT p) AS BIGINT) FROM (
          SELECT batter AS p FROM raw_deliveries UNION ALL SELECT bowler FROM raw_deliveries
          UNION ALL SELECT non_striker FROM raw_deliveries UNION ALL SELECT player_dismissed FROM raw_deliveries
          UNION ALL SELECT fielder FROM raw_deliveries UNION ALL SELECT player_of_match FROM raw_matches)
        WHERE p IS NOT NULL) AS players,
       (SELECT CAST(count(*) FILTER (WHERE result = 'tie') AS BIGINT) FROM one) AS ties,
       (SELECT CAST(count(*) FILTER (WHERE result = 'no result') AS BIGINT) FROM one) AS no_results,
       (SELECT CAST(count(*) FILTER (WHERE super_over = 'Y') AS BIGINT) FROM one) AS super_over_matches,
       (SELECT CAST(count(*) FILTER (WHERE method = 'D/L') AS BIGINT) FROM one) AS dl_matches""")

RAW_TEAM_RECORD_SQL = _with(RAW_CTES, f""",
p AS (SELECT team1 AS team, winner, toss_winner FROM rm UNION ALL SELECT team2, winner, toss_winner FROM rm)
SELECT team, CAST(count(*) AS BIGINT) AS matches_played,
       CAST(count(*) FILTER (WHERE winner = team) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE toss_winner = team) AS BIGINT) AS toss_wins,
       CAST(count(*) - count(*) FILTER (WHERE winner = team) AS BIGINT) AS losses_or_no_result,
       {rate("count(*) FILTER (WHERE winner = team)", "count(*)", 100)} AS win_percentage
FROM p WHERE team IS NOT NULL GROUP BY team""")

RAW_TOSS_RECORD_SQL = _with(RAW_CTES, f""",
d AS (SELECT * FROM rm WHERE winner IS NOT NULL)
SELECT season, CAST(count(*) AS BIGINT) AS decided_matches,
       CAST(count(*) FILTER (WHERE toss_winner = winner) AS BIGINT) AS toss_winner_wins,
       {rate("count(*) FILTER (WHERE toss_winner = winner)", "count(*)", 100)} AS toss_winner_win_rate_pct
FROM d GROUP BY season
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE toss_winner = winner) AS BIGINT),
       {rate("count(*) FILTER (WHERE toss_winner = winner)", "count(*)", 100)}
FROM d""")

RAW_BATTING_TOTALS_SQL = _with(RAW_CTES, """
SELECT batting_team, CAST(sum(total_runs) AS BIGINT) AS total_runs, CAST(sum(batsman_runs) AS BIGINT) AS batter_runs,
       CAST(sum(extra_runs) AS BIGINT) AS extras, CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes
FROM rd GROUP BY ROLLUP (batting_team)""")

SEASON_SCORING_SQL = _with(RAW_CTES, """
SELECT s.season, CAST(sum(d.total_runs) AS BIGINT) AS total_runs, CAST(sum(d.batsman_runs) AS BIGINT) AS batter_runs,
       CAST(sum(d.extra_runs) AS BIGINT) AS extras
FROM rd d LEFT JOIN (SELECT DISTINCT id, season FROM rm) s ON s.id = d.match_id GROUP BY s.season""")

WICKET_BREAKDOWN_SQL = _with(RAW_CTES, f""",
w AS (SELECT d.bowler, d.bowling_team, s.season FROM rd d LEFT JOIN (SELECT DISTINCT id, season FROM rm) s
      ON s.id = d.match_id WHERE d.dismissal_kind IN {CREDITED})
SELECT * FROM (SELECT 'bowler' AS dimension, bowler AS member, CAST(count(*) AS BIGINT) AS bowler_wickets
               FROM w GROUP BY bowler ORDER BY bowler_wickets DESC, member NULLS FIRST LIMIT 15)
UNION ALL SELECT 'bowling_team', bowling_team, CAST(count(*) AS BIGINT) FROM w GROUP BY bowling_team
UNION ALL SELECT 'season', season, CAST(count(*) AS BIGINT) FROM w GROUP BY season""")

PLAYER_CENSUS_SQL = """,
c AS (SELECT DISTINCT role, name FROM (
        SELECT 'batter' AS role, batter AS name FROM raw_deliveries
        UNION ALL SELECT 'bowler', bowler FROM raw_deliveries
        UNION ALL SELECT 'non_striker', non_striker FROM raw_deliveries
        UNION ALL SELECT 'player_dismissed', player_dismissed FROM raw_deliveries
        UNION ALL SELECT 'fielder', fielder FROM raw_deliveries
        UNION ALL SELECT 'player_of_match', player_of_match FROM raw_matches) WHERE name IS NOT NULL)
SELECT role, CAST(count(*) AS BIGINT) AS unique_names FROM c GROUP BY role
UNION ALL SELECT 'all', CAST(count(DISTINCT name) AS BIGINT) FROM c""".replace(",\n", "WITH\n", 1)

PLAYER_LEADERBOARD_SQL = _with(RAW_CTES, f""",
b AS (SELECT batter AS player, CAST(sum(batsman_runs) AS BIGINT) AS v FROM rd WHERE batter IS NOT NULL
      GROUP BY batter ORDER BY v DESC, player LIMIT 15),
w AS (SELECT bowler AS player, CAST(count(*) AS BIGINT) AS v FROM rd
      WHERE dismissal_kind IN {CREDITED} AND bowler IS NOT NULL GROUP BY bowler ORDER BY v DESC, player LIMIT 15),
a AS (SELECT player_of_match AS player, CAST(count(*) AS BIGINT) AS v FROM rm WHERE player_of_match IS NOT NULL
      GROUP BY player_of_match ORDER BY v DESC, player LIMIT 15),
names AS (SELECT player FROM b UNION SELECT player FROM w UNION SELECT player FROM a)
SELECT n.player, b.v AS batter_runs, w.v AS bowler_wickets, a.v AS player_of_match_awards
FROM names n LEFT JOIN b ON b.player = n.player LEFT JOIN w ON w.player = n.player LEFT JOIN a ON a.player = n.player""")

VALUE_COUNTS_SQL = """
SELECT CAST(match_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count FROM raw_matches
WHERE match_type IS NOT NULL GROUP BY match_type"""

MARGIN_HISTOGRAM_SQL = """
WITH m AS (SELECT result, result_margin AS x FROM raw_matches WHERE result_margin IS NOT NULL),
r AS (SELECT result, min(x) AS lo, max(x) AS hi FROM m GROUP BY result),
b AS (SELECT m.result, CASE WHEN r.hi = r.lo THEN 1
                            ELSE least(CAST(floor((m.x - r.lo) / ((r.hi - r.lo) / 20.0::DOUBLE)) AS INTEGER) + 1, 20) END AS bin
      FROM m JOIN r USING (result)),
c AS (SELECT result, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT r.result, CAST(i AS INTEGER) AS bin, r.lo, r.hi FROM r, range(1, 21) t(i))
SELECT g.result, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 20.0::DOUBLE) AS bin_low,
       CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 20.0::DOUBLE) END AS bin_high,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
FROM g LEFT JOIN c ON c.result = g.result AND c.bin = g.bin"""

MAPPING_IMPACT_SQL = """
WITH cells AS (
  SELECT 'team' AS field, v FROM (SELECT team1 AS v FROM raw_matches UNION ALL SELECT team2 FROM raw_matches
     UNION ALL SELECT toss_winner FROM raw_matches UNION ALL SELECT winner FROM raw_matches
     UNION ALL SELECT batting_team FROM raw_deliveries UNION ALL SELECT bowling_team FROM raw_deliveries)
  UNION ALL SELECT 'venue', venue FROM raw_matches
  UNION ALL SELECT 'city', city FROM raw_matches),
counts AS (SELECT field, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
va AS (SELECT raw_value, standard_value FROM label_aliases WHERE field = 'venue'),
nc AS (SELECT COALESCE(va.standard_value, m.venue) AS vs, count(*) AS n FROM raw_matches m
       LEFT JOIN va ON va.raw_value = m.venue WHERE m.city IS NULL GROUP BY ALL)
SELECT a.field AS rule_type, a.raw_value AS source, a.standard_value AS result, CAST(COALESCE(c.n, 0) AS BIGINT) AS affected
FROM label_aliases a LEFT JOIN counts c ON c.field = a.field AND c.v = a.raw_value
UNION ALL
SELECT 'city_fill', f.venue, f.city, CAST(COALESCE(nc.n, 0) AS BIGINT) FROM city_fills f LEFT JOIN nc ON nc.vs = f.venue"""

KEY_FINDINGS_SQL = _with(RAW_CTES, f""",
apps AS (SELECT team, count(*) AS apps, count(*) FILTER (WHERE winner = team) AS wins FROM (
           SELECT team1 AS team, winner FROM rm UNION ALL SELECT team2, winner FROM rm) GROUP BY team)
SELECT * FROM (SELECT 'busiest_season' AS finding, season AS subject, CAST(count(*) AS DOUBLE) AS value FROM rm
               WHERE season IS NOT NULL GROUP BY season ORDER BY value DESC, subject LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'most_wins_team', winner, CAST(count(*) AS DOUBLE) AS v FROM rm WHERE winner IS NOT NULL
               GROUP BY winner ORDER BY v DESC, winner LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'best_win_pct_team', team, {rate("wins", "apps", 100)} AS v FROM apps
               WHERE team IS NOT NULL AND apps > 0 ORDER BY v DESC, team LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_batter', batter, CAST(sum(batsman_runs) AS DOUBLE) AS v FROM rd
               WHERE batter IS NOT NULL GROUP BY batter HAVING sum(batsman_runs) IS NOT NULL ORDER BY v DESC, batter LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_bowler', bowler, CAST(count(*) AS DOUBLE) AS v FROM rd
               WHERE dismissal_kind IN {CREDITED} AND bowler IS NOT NULL GROUP BY bowler ORDER BY v DESC, bowler LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'most_awards', player_of_match, CAST(count(*) AS DOUBLE) AS v FROM rm
               WHERE player_of_match IS NOT NULL GROUP BY player_of_match ORDER BY v DESC, player_of_match LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'most_frequent_venue', venue, CAST(count(*) AS DOUBLE) AS v FROM rm
               WHERE venue IS NOT NULL GROUP BY venue ORDER BY v DESC, venue LIMIT 1)""")

# -------------------------------------------------------------------- feed

BALL_STATE_CTE = """
bs_feed AS (
  SELECT match_id, inning, "over", ball, CAST(event_time AS TIMESTAMP) AS event_time, revision, batting_team, bowling_team, batter, bowler,
         batsman_runs, extra_runs, extras_type, is_wicket, dismissal_kind,
         CAST(count(*) OVER (PARTITION BY match_id, inning, "over", ball) AS BIGINT) AS messages,
         row_number() OVER (PARTITION BY match_id, inning, "over", ball
                            ORDER BY revision DESC NULLS LAST, event_time DESC NULLS LAST, batting_team DESC NULLS LAST,
                                     bowling_team DESC NULLS LAST, batter DESC NULLS LAST, bowler DESC NULLS LAST,
                                     batsman_runs DESC NULLS LAST, extra_runs DESC NULLS LAST,
                                     extras_type DESC NULLS LAST, is_wicket DESC NULLS LAST,
                                     dismissal_kind DESC NULLS LAST) AS __n
  FROM ball_feed
),
balls AS (SELECT * EXCLUDE (__n) FROM bs_feed WHERE __n = 1)
"""

LIVE_BALL_STATE_SQL = _with(BALL_STATE_CTE, "SELECT * FROM balls")

LIVE_INNINGS_SCORE_SQL = _with(BALL_STATE_CTE, """
SELECT match_id, inning, max(batting_team) AS batting_team, CAST(sum(batsman_runs + extra_runs) AS BIGINT) AS runs,
       CAST(sum(is_wicket) AS BIGINT) AS wickets,
       CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS legal_balls,
       CAST(count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS DOUBLE)
         / 6.0::DOUBLE AS overs,
       max(event_time) AS last_event_time
FROM balls GROUP BY match_id, inning""")

RUNS_PER_EVENT_WINDOW_SQL = _with(BALL_STATE_CTE, """
SELECT match_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS balls, CAST(sum(batsman_runs + extra_runs) AS BIGINT) AS runs,
       CAST(sum(is_wicket) AS BIGINT) AS wickets
FROM balls GROUP BY ALL""")

FEED_ARRIVAL_QUALITY_SQL = """
SELECT match_id, CAST(count(*) AS BIGINT) AS messages, CAST(count(*) - count(DISTINCT msg_id) AS BIGINT) AS resent_messages,
       CAST(count(DISTINCT (inning, "over", ball)) AS BIGINT) AS balls,
       CAST((SELECT count(*) FROM (SELECT 1 FROM ball_feed f2 WHERE f2.match_id = f.match_id
              GROUP BY inning, "over", ball HAVING max(revision) > 1)) AS BIGINT) AS corrected_balls,
       CAST(count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6::DOUBLE > 60) AS BIGINT)
         AS late_messages,
       max((epoch_us(received_at) - epoch_us(event_time)) / 1e6::DOUBLE) AS max_lag_seconds
FROM ball_feed f GROUP BY match_id"""

FEED_VS_RECORD_DIFF_SQL = _with(BALL_STATE_CTE, """,
rec AS (SELECT DISTINCT * FROM raw_deliveries WHERE match_id IN (SELECT match_id FROM balls)),
j AS (SELECT COALESCE(f.match_id, r.match_id) AS match_id, COALESCE(f.inning, r.inning) AS inning,
             COALESCE(f."over", r."over") AS "over", COALESCE(f.ball, r.ball) AS ball,
             f.match_id IS NOT NULL AS in_feed, r.match_id IS NOT NULL AS in_record,
             concat_ws(',',
               CASE WHEN f.batting_team IS DISTINCT FROM r.batting_team THEN 'batting_team' END,
               CASE WHEN f.bowling_team IS DISTINCT FROM r.bowling_team THEN 'bowling_team' END,
               CASE WHEN f.batter IS DISTINCT FROM r.batter THEN 'batter' END,
               CASE WHEN f.bowler IS DISTINCT FROM r.bowler THEN 'bowler' END,
               CASE WHEN f.batsman_runs IS DISTINCT FROM r.batsman_runs THEN 'batsman_runs' END,
               CASE WHEN f.extra_runs IS DISTINCT FROM r.extra_runs THEN 'extra_runs' END,
               CASE WHEN f.extras_type IS DISTINCT FROM r.extras_type THEN 'extras_type' END,
               CASE WHEN f.is_wicket IS DISTINCT FROM r.is_wicket THEN 'is_wicket' END,
               CASE WHEN f.dismissal_kind IS DISTINCT FROM r.dismissal_kind THEN 'dismissal_kind' END) AS diffs
      FROM balls f FULL OUTER JOIN rec r
        ON f.match_id = r.match_id AND f.inning = r.inning AND f."over" = r."over" AND f.ball = r.ball)
SELECT match_id, inning, "over", ball,
       CASE WHEN NOT in_feed THEN 'missing_in_feed' WHEN NOT in_record THEN 'missing_in_record'
            ELSE 'value_mismatch' END AS issue,
       CASE WHEN in_feed AND in_record THEN diffs ELSE '' END AS columns_differing
FROM j WHERE NOT in_feed OR NOT in_record OR diffs <> ''""")

# ------------------------------------------------------------------ checks


def _report(rows: list[tuple[str, str, str]], source: str) -> str:
    """Report rows (check_name, issue_count, status) from aggregate expressions over one source."""
    parts = [
        f"SELECT '{name}' AS check_name, CAST(({expr}) AS BIGINT) AS issue_count, "
        f"CASE WHEN ({expr}) = 0 THEN 'PASS' ELSE '{sev}' END AS status FROM {source}"
        for name, expr, sev in rows
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_WICKETS_SQL = _with(CLEAN_CTES, _report([
    ("wicket_flag_binary", "count(DISTINCT is_wicket) FILTER (WHERE is_wicket NOT IN (0, 1))", "FAIL"),
    ("wicket_has_player", "count(*) FILTER (WHERE is_wicket = 1 AND player_dismissed IS NULL)", "FAIL"),
    ("wicket_has_kind", "count(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind IS NULL)", "FAIL"),
    ("player_implies_wicket",
     "count(*) FILTER (WHERE player_dismissed IS NOT NULL AND is_wicket IS DISTINCT FROM 1)", "FAIL"),
    ("no_dismissal_without_wicket",
     "count(*) FILTER (WHERE is_wicket = 0 AND (player_dismissed IS NOT NULL OR dismissal_kind IS NOT NULL))", "FAIL"),
], "cd"))

CHECK_FIELDERS_SQL = _with(CLEAN_CTES, _report([
    ("fielder_required", "count(*) FILTER (WHERE dismissal_kind IN ('caught', 'stumped') AND fielder IS NULL)", "FAIL"),
    ("fielder_not_allowed", "count(*) FILTER (WHERE fielder IS NOT NULL AND "
                            "COALESCE(dismissal_kind NOT IN ('caught', 'stumped', 'run out'), true))", "FAIL"),
    ("run_out_without_fielder", "count(*) FILTER (WHERE dismissal_kind = 'run out' AND fielder IS NULL)", "WARN"),
], "cd"))

CHECK_OUTCOMES_SQL = _with(CLEAN_CTES, _report([
    ("decided_have_winner",
     "count(*) FILTER (WHERE result IS DISTINCT FROM 'no result' AND winner_standard IS NULL)", "FAIL"),
    ("no_result_has_no_winner", "count(*) FILTER (WHERE result = 'no result' AND winner_standard IS NOT NULL)", "FAIL"),
    ("margin_only_when_meaningful",
     "count(*) FILTER (WHERE result IN ('runs', 'wickets') AND result_margin IS NULL) + "
     "count(*) FILTER (WHERE result IN ('tie', 'no result') AND result_margin IS NOT NULL)", "FAIL"),
    ("tie_iff_super_over",
     "count(*) FILTER (WHERE COALESCE(result = 'tie', false) <> COALESCE(super_over = 'Y', false))", "FAIL"),
    ("method_null_or_dl", "count(*) FILTER (WHERE method IS NOT NULL AND method <> 'D/L')", "FAIL"),
    ("super_over_domain", "count(DISTINCT super_over) FILTER (WHERE super_over NOT IN ('Y', 'N'))", "FAIL"),
], "cm"))

CHECK_LEGAL_DELIVERIES_SQL = _with(CLEAN_CTES, _report([
    ("legal_flag_follows_extras", "count(*) FILTER (WHERE is_legal_delivery IS DISTINCT FROM "
                                  "(NOT COALESCE(extras_type IN ('wides', 'noballs'), false)))", "FAIL"),
    ("legal_ball_matches_flag", "count(*) FILTER (WHERE legal_ball IS DISTINCT FROM "
                                "(CASE WHEN is_legal_delivery THEN 1 ELSE 0 END))", "FAIL"),
    ("illegal_reconciles", "abs(count(*) FILTER (WHERE extras_type IN ('wides', 'noballs')) - "
                           "count(*) FILTER (WHERE NOT COALESCE(is_legal_delivery, false)))", "FAIL"),
    ("other_extras_legal", "count(*) FILTER (WHERE extras_type IN ('byes', 'legbyes', 'penalty') "
                           "AND NOT COALESCE(is_legal_delivery, false))", "FAIL"),
    ("ball_above_6_preserved", "abs(count(*) FILTER (WHERE ball > 6) - "
                               "(SELECT count(*) FROM (SELECT DISTINCT * FROM raw_deliveries) WHERE ball > 6))", "FAIL"),
], "cd"))

CHECK_RUN_ARITHMETIC_SQL = _with(CLEAN_CTES, f""",
s AS (SELECT sum(batsman_runs) AS b, sum(extra_runs) AS e, sum(total_runs) AS t FROM cd),
r AS (SELECT sum(batsman_runs) AS b, sum(extra_runs) AS e, sum(total_runs) AS t FROM (SELECT DISTINCT * FROM raw_deliveries)),
x AS (SELECT (CASE WHEN s.b IS NOT DISTINCT FROM r.b THEN 0 ELSE 1 END) + (CASE WHEN s.e IS NOT DISTINCT FROM r.e
             THEN 0 ELSE 1 END) + (CASE WHEN s.t IS NOT DISTINCT FROM r.t THEN 0 ELSE 1 END) AS n FROM s, r)
{_report([
    ("runs_non_negative", "count(*) FILTER (WHERE batsman_runs < 0) + count(*) FILTER (WHERE extra_runs < 0) + "
                          "count(*) FILTER (WHERE total_runs < 0)", "FAIL"),
    ("total_equals_parts",
     "count(*) FILTER (WHERE total_runs IS DISTINCT FROM batsman_runs + extra_runs OR "
     "batsman_runs + extra_runs IS NULL)", "FAIL"),
], "cd")}
UNION ALL
SELECT 'totals_equal_raw', CAST(n AS BIGINT), CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM x""")

CHECK_TARGETS_SQL = _with(CLEAN_CTES, """,
f AS (SELECT match_id, sum(total_runs) AS r FROM cd WHERE inning = 1 GROUP BY match_id),
e AS (SELECT cm.target_runs, f.r FROM cm JOIN f ON f.match_id = cm.match_id
      WHERE cm.target_runs IS NOT NULL AND cm.method IS NULL)
SELECT 'target_equals_first_innings_plus_one' AS check_name, CAST(count(*) AS BIGINT) AS eligible_matches,
       CAST(count(*) FILTER (WHERE target_runs <> r + 1) AS BIGINT) AS issue_count,
       CASE WHEN count(*) FILTER (WHERE target_runs <> r + 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM e""")

CHECK_REFERENCES_SQL = """
WITH p AS (SELECT DISTINCT id AS match_id FROM raw_matches WHERE id IS NOT NULL),
o AS (SELECT * FROM raw_deliveries d WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.match_id = d.match_id)),
c AS (SELECT DISTINCT match_id FROM raw_deliveries WHERE match_id IS NOT NULL),
n AS (SELECT (SELECT count(DISTINCT match_id) FROM o) AS ids, (SELECT count(*) FROM o) AS rws,
             (SELECT count(*) FROM p WHERE match_id NOT IN (SELECT match_id FROM c)) AS childless)
SELECT 'orphan_match_ids' AS check_name, CAST(ids AS BIGINT) AS issue_count,
       CASE WHEN ids = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM n
UNION ALL SELECT 'orphan_delivery_rows', CAST(rws AS BIGINT), CASE WHEN rws = 0 THEN 'PASS' ELSE 'FAIL' END FROM n
UNION ALL SELECT 'matches_without_deliveries', CAST(childless AS BIGINT),
       CASE WHEN childless = 0 THEN 'PASS' ELSE 'WARN' END FROM n"""

CHECK_KEYS_SQL = _with(CLEAN_CTES, """,
k AS (
  SELECT 'raw_matches' AS table_name, count(*) FILTER (WHERE id IS NULL) AS nk,
         count(*) FILTER (WHERE id IS NOT NULL) - count(DISTINCT id) AS dk FROM raw_matches
  UNION ALL
  SELECT 'raw_deliveries', count(*) FILTER (WHERE match_id IS NULL OR inning IS NULL OR "over" IS NULL OR ball IS NULL),
         count(*) FILTER (WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT match_id, inning, "over", ball FROM raw_deliveries
            WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL))
  FROM raw_deliveries
  UNION ALL
  SELECT 'matches_clean', count(*) FILTER (WHERE match_id IS NULL),
         count(*) FILTER (WHERE match_id IS NOT NULL) - count(DISTINCT match_id) FROM cm
  UNION ALL
  SELECT 'deliveries_clean', count(*) FILTER (WHERE match_id IS NULL OR inning IS NULL OR "over" IS NULL OR ball IS NULL),
         count(*) FILTER (WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT match_id, inning, "over", ball FROM cd
            WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL))
  FROM cd)
SELECT table_name, CAST(nk AS BIGINT) AS null_key_rows, CAST(dk AS BIGINT) AS duplicate_key_rows,
       CASE WHEN nk = 0 AND dk = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM k""")

VENUE_CITY_CONFLICTS_SQL = _with(CLEAN_CTES, """
SELECT venue_standard AS venue, CAST(count(DISTINCT city_standard) AS BIGINT) AS city_count,
       list_sort(list(DISTINCT city_standard)) AS cities
FROM cm WHERE venue_standard IS NOT NULL AND city_standard IS NOT NULL
GROUP BY venue_standard HAVING count(DISTINCT city_standard) > 1""")

CHECK_CITY_FILLS_SQL = _with(CLEAN_CTES, """
SELECT 'fill:' || f.venue AS check_name,
       CAST(count(m.venue_standard) AS BIGINT) AS fills,
       CAST(count(*) FILTER (WHERE m.venue_standard IS NOT NULL AND m.city_standard IS DISTINCT FROM f.city) AS BIGINT)
         AS issue_count,
       CASE WHEN count(*) FILTER (WHERE m.venue_standard IS NOT NULL AND m.city_standard IS DISTINCT FROM f.city) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM city_fills f LEFT JOIN (SELECT * FROM cm WHERE city_raw IS NULL) m ON m.venue_standard = f.venue
GROUP BY f.venue
UNION ALL
SELECT 'city_standard_not_null', NULL, CAST(count(*) FILTER (WHERE city_standard IS NULL) AS BIGINT),
       CASE WHEN count(*) FILTER (WHERE city_standard IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END FROM cm""")

KEY_PROFILE_SQL = """
WITH mi AS (SELECT DISTINCT id AS match_id FROM raw_matches WHERE id IS NOT NULL),
di AS (SELECT DISTINCT match_id FROM raw_deliveries WHERE match_id IS NOT NULL),
v AS (
  SELECT 'No exact duplicate matches' AS check_name,
         (SELECT count(*) FROM raw_matches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_matches)) AS n
  UNION ALL SELECT 'No exact duplicate deliveries',
         (SELECT count(*) FROM raw_deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_deliveries))
  UNION ALL SELECT 'Unique matches.id', (SELECT count(*) - count(DISTINCT id) FROM raw_matches)
  UNION ALL SELECT 'Unique delivery composite key', (SELECT count(*) FROM raw_deliveries) -
         (SELECT count(*) FROM (SELECT DISTINCT match_id, inning, "over", ball FROM raw_deliveries))
  UNION ALL SELECT 'No null matches.id', (SELECT count(*) FILTER (WHERE id IS NULL) FROM raw_matches)
  UNION ALL SELECT 'No null deliveries.match_id', (SELECT count(*) FILTER (WHERE match_id IS NULL) FROM raw_deliveries)
  UNION ALL SELECT 'No delivery IDs absent from matches', (SELECT count(*) FROM di WHERE match_id NOT IN (SELECT match_id FROM mi))
  UNION ALL SELECT 'No matches without deliveries', (SELECT count(*) FROM mi WHERE match_id NOT IN (SELECT match_id FROM di)))
SELECT check_name, CAST(n AS BIGINT) AS issue_count, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM v"""

CHECK_TEAM_SETS_SQL = _with(CLEAN_CTES, """,
s AS (SELECT match_id, list_sort(list(DISTINCT t) FILTER (WHERE t IS NOT NULL)) AS seen FROM (
        SELECT match_id, batting_team_standard AS t FROM cd UNION ALL SELECT match_id, bowling_team_standard FROM cd)
      GROUP BY match_id),
e AS (SELECT match_id, list_sort(list_distinct(list_filter([team1_standard, team2_standard], lambda x: x IS NOT NULL)))
             AS expected FROM cm),
j AS (SELECT s.seen, e.expected FROM s LEFT JOIN e ON e.match_id = s.match_id)
SELECT 'per_match_team_sets_agree' AS check_name,
       CAST(count(*) FILTER (WHERE expected IS NULL OR seen <> expected) AS BIGINT) AS issue_count,
       CASE WHEN count(*) FILTER (WHERE expected IS NULL OR seen <> expected) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM j""")


def _rows(items: list[tuple[str, str, str, str]]) -> str:
    """Report rows from (check_name, aggregate expression, failing status, source) items."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, CAST(({expr}) AS BIGINT) AS issue_count, "
        f"CASE WHEN ({expr}) = 0 THEN 'PASS' ELSE '{sev}' END AS status FROM {src}"
        for name, expr, sev, src in items)


def _member(c: str, a: str, b: str) -> str:
    return f"(COALESCE({c} = {a}, false) OR COALESCE({c} = {b}, false))"


CHECK_PARTICIPANTS_SQL = _with(CLEAN_CTES, """,
dj AS (SELECT d.batting_team_standard AS bat, d.bowling_team_standard AS bowl, m.team1_standard AS t1,
              m.team2_standard AS t2 FROM cd d LEFT JOIN cm m ON m.match_id = d.match_id)
""" + _rows([
    ("batting_team_in_match", f"count(*) FILTER (WHERE NOT {_member('bat', 't1', 't2')})", "FAIL", "dj"),
    ("bowling_team_in_match", f"count(*) FILTER (WHERE NOT {_member('bowl', 't1', 't2')})", "FAIL", "dj"),
    ("toss_winner_is_participant",
     f"count(*) FILTER (WHERE NOT {_member('toss_winner_standard', 'team1_standard', 'team2_standard')})", "FAIL", "cm"),
    ("winner_is_participant", "count(*) FILTER (WHERE winner_standard IS NOT NULL AND NOT "
     f"{_member('winner_standard', 'team1_standard', 'team2_standard')})", "FAIL", "cm"),
    ("participants_differ", "count(*) FILTER (WHERE team1_standard = team2_standard)", "FAIL", "cm"),
    ("delivery_teams_differ", "count(*) FILTER (WHERE bat = bowl)", "FAIL", "dj"),
]))


def _mapped_mismatch(table: str, raw: str, std: str, lookup: str, only_non_null: bool = False) -> str:
    extra = f" AND t.{raw} IS NOT NULL" if only_non_null else ""
    return (f"(SELECT count(*) FROM {table} t LEFT JOIN {lookup} a ON a.raw_value = t.{raw} "
            f"WHERE t.{std} IS DISTINCT FROM COALESCE(a.standard_value, t.{raw}){extra})")


def _retired(table: str, col: str, lookup: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {col} IN (SELECT raw_value FROM {lookup}))"


_TEAM_PAIRS = [("cm", "team1_raw", "team1_standard"), ("cm", "team2_raw", "team2_standard"),
               ("cm", "toss_winner_raw", "toss_winner_standard"), ("cm", "winner_raw", "winner_standard"),
               ("cd", "batting_team_raw", "batting_team_standard"), ("cd", "bowling_team_raw", "bowling_team_standard")]

CHECK_MAPPINGS_SQL = _with(CLEAN_CTES, ",\none AS (SELECT 1 AS x)\n" + _rows([
    ("team_mapping", " + ".join(_mapped_mismatch(t, r, s, "ta") for t, r, s in _TEAM_PAIRS), "FAIL", "one"),
    ("venue_mapping", _mapped_mismatch("cm", "venue_raw", "venue_standard", "va"), "FAIL", "one"),
    ("city_mapping", _mapped_mismatch("cm", "city_raw", "city_standard", "ca", True), "FAIL", "one"),
    ("retired_team_labels", " + ".join(_retired(t, s, "ta") for t, _, s in _TEAM_PAIRS), "FAIL", "one"),
    ("retired_city_labels", _retired("cm", "city_standard", "ca"), "FAIL", "one"),
]))

_FITS = """(CASE
  WHEN regexp_full_match(season_standard, '[0-9]{4}') THEN year(match_date) = CAST(season_standard AS INTEGER)
  WHEN regexp_full_match(season_standard, '[0-9]{4}/[0-9]{2}') THEN
    year(match_date) = CAST(substr(season_standard, 1, 4) AS INTEGER)
    OR year(match_date) = (CAST(substr(season_standard, 1, 4) AS INTEGER) // 100) * 100
                          + CAST(substr(season_standard, 6, 2) AS INTEGER)
                          + (CASE WHEN CAST(substr(season_standard, 6, 2) AS INTEGER)
                                       < CAST(substr(season_standard, 1, 4) AS INTEGER) % 100 THEN 100 ELSE 0 END)
  ELSE false END)"""

CHECK_SEASONS_AND_DATES_SQL = _with(CLEAN_CTES, "\n" + _rows([
    ("match_date_not_null", "count(*) FILTER (WHERE match_date IS NULL)", "FAIL", "cm"),
    ("season_label_preserved", "count(*) FILTER (WHERE season_standard IS DISTINCT FROM "
                               f"regexp_replace(season_raw, {OUTER_SPACE}, '', 'g'))", "FAIL", "cm"),
    ("season_start_year", "count(*) FILTER (WHERE season_start_year IS DISTINCT FROM "
                          "TRY_CAST(substr(season_standard, 1, 4) AS BIGINT))", "FAIL", "cm"),
    ("calendar_parts", "count(*) FILTER (WHERE match_year IS DISTINCT FROM year(match_date)) + "
                       "count(*) FILTER (WHERE match_month IS DISTINCT FROM month(match_date)) + "
                       "count(*) FILTER (WHERE match_day IS DISTINCT FROM day(match_date))", "FAIL", "cm"),
    ("match_year_fits_season", f"count(*) FILTER (WHERE match_date IS NOT NULL AND NOT COALESCE({_FITS}, false))",
     "FAIL", "cm"),
]))


def _sql_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) + ")"


def _outside(col: str, allowed) -> str:
    return f"count(DISTINCT {col}) FILTER (WHERE {col} NOT IN {_sql_list(allowed)})"


def _symdiff(col: str, expected) -> str:
    return (f"{_outside(col, expected)} + {len(set(expected))} - "
            f"count(DISTINCT {col}) FILTER (WHERE {col} IN {_sql_list(expected)})")


def _domains_sql() -> str:
    from creaseflow import rules

    return _with(CLEAN_CTES, "\n" + _rows([
        ("match_type", _outside("match_type", rules.MATCH_TYPES), "FAIL", "cm"),
        ("result", _outside("result", rules.RESULTS), "FAIL", "cm"),
        ("toss_decision", _symdiff("toss_decision", rules.TOSS_DECISIONS), "FAIL", "cm"),
        ("super_over", _symdiff("super_over", rules.SUPER_OVER_FLAGS), "FAIL", "cm"),
        ("season_standard", _symdiff("season_standard", rules.SEASON_LABELS), "FAIL", "cm"),
        ("extras_type", _outside("extras_type", rules.EXTRAS_TYPES), "FAIL", "cd"),
        ("dismissal_kind", _outside("dismissal_kind", rules.DISMISSAL_KINDS), "FAIL", "cd"),
        ("is_wicket", _outside("is_wicket", [0, 1]), "FAIL", "cd"),
    ]))


CHECK_DOMAINS_SQL = _domains_sql()

_NULL_TWINS = [("raw_matches", "winner", "cm", "winner_standard"),
               ("raw_matches", "player_of_match", "cm", "player_of_match"),
               ("raw_matches", "result_margin", "cm", "result_margin"), ("raw_matches", "method", "cm", "method")] + \
              [("raw_deliveries", c, "cd", c) for c in ["extras_type", "player_dismissed", "dismissal_kind", "fielder"]]

CHECK_DATA_LOSS_SQL = _with(CLEAN_CTES, """,
one AS (SELECT 1 AS x),
rk AS (SELECT match_id, inning, "over", ball FROM (SELECT DISTINCT * FROM raw_deliveries)),
ck AS (SELECT match_id, inning, "over", ball FROM cd),
ri AS (SELECT DISTINCT id AS match_id FROM raw_matches),
ci AS (SELECT DISTINCT match_id FROM cm),
rs AS (SELECT sum(batsman_runs) AS b, sum(extra_runs) AS e, sum(total_runs) AS t FROM (SELECT DISTINCT * FROM raw_deliveries)),
cs AS (SELECT sum(batsman_runs) AS b, sum(extra_runs) AS e, sum(total_runs) AS t FROM cd)
""" + _rows([
    ("match_keys_preserved", "(SELECT count(*) FROM (SELECT match_id FROM ri EXCEPT SELECT match_id FROM ci)) + "
                             "(SELECT count(*) FROM (SELECT match_id FROM ci EXCEPT SELECT match_id FROM ri))",
     "FAIL", "one"),
    ("delivery_keys_preserved", "(SELECT count(*) FROM (SELECT * FROM rk EXCEPT ALL SELECT * FROM ck)) + "
                                "(SELECT count(*) FROM (SELECT * FROM ck EXCEPT ALL SELECT * FROM rk))", "FAIL", "one"),
    ("run_totals_preserved", "(SELECT (CASE WHEN rs.b IS NOT DISTINCT FROM cs.b THEN 0 ELSE 1 END) + "
                             "(CASE WHEN rs.e IS NOT DISTINCT FROM cs.e THEN 0 ELSE 1 END) + "
                             "(CASE WHEN rs.t IS NOT DISTINCT FROM cs.t THEN 0 ELSE 1 END) FROM rs, cs)", "FAIL", "one"),
    ("nulls_preserved", " + ".join(
        f"(CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT * FROM {rt}) WHERE {rc} IS NULL) = "
        f"(SELECT count(*) FROM {ct} WHERE {cc} IS NULL) THEN 0 ELSE 1 END)" for rt, rc, ct, cc in _NULL_TWINS),
     "FAIL", "one"),
]))

RECONCILE_TOTALS_SQL = _with(VIEW_CTES, f""",
e AS (SELECT sum(total_runs) AS runs, sum(extra_runs) AS extras, sum(legal_ball) AS legal, sum(is_wicket) AS wkts,
             sum(total_runs) FILTER (WHERE season IS NOT NULL) AS team_runs,
             count(*) FILTER (WHERE season IS NOT NULL AND dismissal_kind IN {CREDITED}) AS team_wkts,
             sum(batsman_runs) FILTER (WHERE batter IS NOT NULL) AS bat_runs,
             count(*) FILTER (WHERE dismissal_kind IN {CREDITED}) AS bowl_wkts,
             sum(total_runs - CASE WHEN extras_type IN ('byes', 'legbyes', 'penalty') THEN extra_runs ELSE 0 END)
               AS conceded
      FROM dws),
a AS (SELECT (SELECT sum(total_runs) FROM inn) AS inn_runs, (SELECT sum(extra_runs) FROM inn) AS inn_extras,
             (SELECT sum(legal_balls) FROM inn) AS inn_legal, (SELECT sum(wickets) FROM inn) AS inn_wkts,
             (SELECT sum(match_total_runs) FROM ms) AS match_runs,
             (SELECT sum(total_runs_scored) FROM ts) AS scored, (SELECT sum(total_runs_conceded) FROM ts) AS conceded_t,
             (SELECT sum(total_wickets_taken) FROM ts) AS team_wkts_a, (SELECT sum(runs) FROM bs) AS bat_runs_a,
             (SELECT sum(wickets) FROM bw) AS bowl_wkts_a, (SELECT sum(runs_conceded) FROM bw) AS bowl_conceded,
             (SELECT sum(legal_balls) FROM bw) AS bowl_legal),
p AS (
  SELECT 'innings_total_runs' AS check_name, e.runs AS expected, a.inn_runs AS actual FROM e, a
  UNION ALL SELECT 'match_total_runs', e.runs, a.match_runs FROM e, a
  UNION ALL SELECT 'innings_extra_runs', e.extras, a.inn_extras FROM e, a
  UNION ALL SELECT 'innings_legal_balls', e.legal, a.inn_legal FROM e, a
  UNION ALL SELECT 'innings_wickets', e.wkts, a.inn_wkts FROM e, a
  UNION ALL SELECT 'team_runs_scored', e.team_runs, a.scored FROM e, a
  UNION ALL SELECT 'team_runs_conceded', e.team_runs, a.conceded_t FROM e, a
  UNION ALL SELECT 'team_wickets_taken', e.team_wkts, a.team_wkts_a FROM e, a
  UNION ALL SELECT 'batting_runs', e.bat_runs, a.bat_runs_a FROM e, a
  UNION ALL SELECT 'bowling_wickets', e.bowl_wkts, a.bowl_wkts_a FROM e, a
  UNION ALL SELECT 'bowling_runs_conceded', e.conceded, a.bowl_conceded FROM e, a
  UNION ALL SELECT 'bowling_legal_balls', e.legal, a.bowl_legal FROM e, a)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       CASE WHEN expected IS NOT DISTINCT FROM actual THEN 'PASS' ELSE 'FAIL' END AS status FROM p""")

_SUMMARY_CTE_NAMES = {"match_summary": "ms", "innings_summary": "inn", "team_season_summary": "ts",
                      "batting_summary": "bs", "bowling_summary": "bw"}


def _per_column_sql(kind: str) -> str:
    from pyspark.sql.types import NumericType

    from creaseflow import rules, schemas

    parts = []
    for table, cte in _SUMMARY_CTE_NAMES.items():
        for f in schemas.SUMMARY_SCHEMAS[table].fields:
            c = f'"{f.name}"'
            if kind == "nulls":
                ok = f.name in rules.NULLABLE_SUMMARY_COLUMNS.get(table, [])
                n = f"count(*) FILTER (WHERE {c} IS NULL)"
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST({n} AS BIGINT) "
                             f"AS null_count, CASE WHEN {'false' if ok else 'true'} AND {n} > 0 THEN 'FAIL' "
                             f"ELSE 'PASS' END AS status FROM {cte}")
            elif isinstance(f.dataType, NumericType):
                bad = f"{c} < 0" + (f" OR {c} > 100" if f.name.endswith("_percentage") else "")
                n = f"count(*) FILTER (WHERE {bad})"
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST({n} AS BIGINT) "
                             f"AS issue_count, CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {cte}")
    return _with(VIEW_CTES, "\n" + "\nUNION ALL\n".join(parts))


CHECK_NULL_POLICY_SQL = _per_column_sql("nulls")
CHECK_RANGES_SQL = _per_column_sql("ranges")

# ------------------------------------------------- pipeline, streams, profiles

# The streams' final tables equal the batch clean layer over the whole input.
INGEST_DELIVERIES_STREAM_SQL = CLEAN_DELIVERIES_SQL
UPSERT_MATCHES_SQL = CLEAN_MATCHES_SQL

PUBLISH_SUMMARIES_SQL = TABLE_ROW_COUNTS_SQL

FULL_REFRESH_SQL = _with(VIEW_CTES, """
SELECT 'matches_clean' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cm
UNION ALL SELECT 'deliveries_clean', count(*) FROM cd
UNION ALL SELECT 'match_summary', count(*) FROM ms
UNION ALL SELECT 'innings_summary', count(*) FROM inn
UNION ALL SELECT 'team_season_summary', count(*) FROM ts
UNION ALL SELECT 'batting_summary', count(*) FROM bs
UNION ALL SELECT 'bowling_summary', count(*) FROM bw""")


def _raw_columns() -> dict[str, list[str]]:
    from creaseflow import schemas

    return {"raw_matches": schemas.RAW_MATCHES.fieldNames(), "raw_deliveries": schemas.RAW_DELIVERIES.fieldNames()}


def _missing_summary_sql() -> str:
    parts = []
    for table, cols in _raw_columns().items():
        for c in cols:
            n = f'count(*) FILTER (WHERE "{c}" IS NULL)'
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({n} AS BIGINT) AS missing_count, "
                         f"{rate(n, 'count(*)', 100)} AS missing_percent FROM {table} HAVING {n} > 0")
    return "\nUNION ALL\n".join(parts)


def _table_inventory_sql() -> str:
    parts = []
    for table, cols in _raw_columns().items():
        nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
        parts.append(f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
                     f"CAST({len(cols)} AS BIGINT) AS column_count, CAST({nulls} AS BIGINT) AS null_cells, "
                     f"'{', '.join(cols)}' AS column_names FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _blank_strings_sql() -> str:
    from pyspark.sql.types import StringType

    from creaseflow import schemas

    parts = []
    for table, cte in [("matches_clean", "cm"), ("deliveries_clean", "cd")]:
        for f in schemas.CLEAN_SCHEMAS[table].fields:
            if isinstance(f.dataType, StringType):
                n = f"count(*) FILTER (WHERE regexp_full_match(\"{f.name}\", '[\\s\\p{{Z}}]*'))"
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST({n} AS BIGINT) "
                             f"AS issue_count, CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {cte}")
    return _with(CLEAN_CTES, "\n" + "\nUNION ALL\n".join(parts))


MISSING_SUMMARY_SQL = _missing_summary_sql()
TABLE_INVENTORY_SQL = _table_inventory_sql()
CHECK_BLANK_STRINGS_SQL = _blank_strings_sql()


def _differs(stored: str, recomputed: str) -> str:
    return f"round({stored}, 10) IS DISTINCT FROM round({recomputed}, 10)"


CHECK_FORMULAS_SQL = _with(VIEW_CTES, "\n" + _rows([
    ("run_rate", f"count(*) FILTER (WHERE {_differs('run_rate', rate('total_runs', 'legal_balls', 6))})", "FAIL", "inn"),
    ("illegal_equals_recorded_minus_legal", "count(*) FILTER (WHERE illegal_deliveries IS DISTINCT FROM "
                                            "recorded_deliveries - legal_balls)", "FAIL", "inn"),
    ("win_percentage", f"count(*) FILTER (WHERE {_differs('win_percentage', rate('wins', 'decided_matches', 100))})",
     "FAIL", "ts"),
    ("toss_to_match_win_percentage", "count(*) FILTER (WHERE " + _differs(
        "toss_to_match_win_percentage", rate("toss_match_wins", "toss_decided_matches", 100)) + ")", "FAIL", "ts"),
    ("decided_equals_wins_plus_losses", "count(*) FILTER (WHERE decided_matches IS DISTINCT FROM wins + losses)",
     "FAIL", "ts"),
    ("strike_rate", f"count(*) FILTER (WHERE {_differs('strike_rate', rate('runs', 'balls_faced', 100))})", "FAIL", "bs"),
    ("batting_average", f"count(*) FILTER (WHERE {_differs('batting_average', rate('runs', 'dismissals'))})",
     "FAIL", "bs"),
    ("boundary_percentage",
     f"count(*) FILTER (WHERE {_differs('boundary_percentage', rate('boundary_runs', 'runs', 100))})", "FAIL", "bs"),
    ("batting_dot_ball_percentage",
     f"count(*) FILTER (WHERE {_differs('dot_ball_percentage', rate('dot_balls', 'balls_faced', 100))})", "FAIL", "bs"),
    ("boundary_runs_identity", "count(*) FILTER (WHERE boundary_runs IS DISTINCT FROM 4 * fours + 6 * sixes)",
     "FAIL", "bs"),
    ("economy_rate", f"count(*) FILTER (WHERE {_differs('economy_rate', rate('runs_conceded', 'legal_balls', 6))})",
     "FAIL", "bw"),
    ("bowling_dot_ball_percentage",
     f"count(*) FILTER (WHERE {_differs('dot_ball_percentage', rate('dot_balls', 'legal_balls', 100))})", "FAIL", "bw"),
    ("no_invented_outcome", "count(*) FILTER (WHERE COALESCE(result NOT IN ('runs', 'wickets'), true) AND "
                            "(losing_team IS NOT NULL OR win_margin_type IS NOT NULL))", "FAIL", "ms"),
]))

# ------------------------------------------------------------ more profiles

TEAM_VS_SEASON_AVERAGE_SQL = _with(VIEW_CTES, """,
a AS (SELECT season, round(avg(win_percentage), 2) AS sa FROM ts GROUP BY season)
SELECT ts.season, ts.team, ts.wins, ts.win_percentage, a.sa AS season_average_win_percentage,
       round(ts.win_percentage - a.sa, 2) AS percentage_points_vs_season_average,
       CASE WHEN ts.win_percentage > a.sa THEN 'Above season average'
            WHEN ts.win_percentage < a.sa THEN 'Below season average' ELSE 'At season average' END AS comparison
FROM ts JOIN a ON a.season IS NOT DISTINCT FROM ts.season""")


def _schema_summary_sql() -> str:
    from creaseflow import schemas

    parts = []
    for table, schema in [("raw_matches", schemas.RAW_MATCHES), ("raw_deliveries", schemas.RAW_DELIVERIES)]:
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, CAST(count(\"{f.name}\") AS BIGINT) AS non_null_rows, "
                         f"CAST(count(DISTINCT \"{f.name}\") AS BIGINT) AS unique_non_null FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _numeric_summary_sql() -> str:
    measures = [("raw_matches", ["result_margin", "target_runs", "target_overs"]),
                ("raw_deliveries", ["inning", "over", "ball", "batsman_runs", "extra_runs", "total_runs", "is_wicket"])]
    parts = []
    for table, cols in measures:
        for c in cols:
            v = f'CAST("{c}" AS DOUBLE)'
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, "
                         f"avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
                         f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
                         f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)


SCHEMA_SUMMARY_SQL = _schema_summary_sql()
NUMERIC_SUMMARY_SQL = _numeric_summary_sql()

BEFORE_AFTER_PROFILE_SQL = _with(CLEAN_CTES, """,
b AS (
  SELECT 'match_rows' AS measure, (SELECT count(*) FROM raw_matches) AS v
  UNION ALL SELECT 'delivery_rows', (SELECT count(*) FROM raw_deliveries)
  UNION ALL SELECT 'team_values', (SELECT count(DISTINCT t) FROM (SELECT team1 AS t FROM raw_matches
                                                                 UNION ALL SELECT team2 FROM raw_matches))
  UNION ALL SELECT 'venue_values', (SELECT count(DISTINCT venue) FROM raw_matches)
  UNION ALL SELECT 'city_values', (SELECT count(DISTINCT city) FROM raw_matches)
  UNION ALL SELECT 'missing_city', (SELECT count(*) FILTER (WHERE city IS NULL) FROM raw_matches)
  UNION ALL SELECT 'missing_winner', (SELECT count(*) FILTER (WHERE winner IS NULL) FROM raw_matches)
  UNION ALL SELECT 'missing_player_of_match', (SELECT count(*) FILTER (WHERE player_of_match IS NULL) FROM raw_matches)
  UNION ALL SELECT 'missing_result_margin', (SELECT count(*) FILTER (WHERE result_margin IS NULL) FROM raw_matches)
  UNION ALL SELECT 'missing_method', (SELECT count(*) FILTER (WHERE method IS NULL) FROM raw_matches)
  UNION ALL SELECT 'missing_extras_type', (SELECT count(*) FILTER (WHERE extras_type IS NULL) FROM raw_deliveries)
  UNION ALL SELECT 'missing_player_dismissed',
                   (SELECT count(*) FILTER (WHERE player_dismissed IS NULL) FROM raw_deliveries)
  UNION ALL SELECT 'missing_fielder', (SELECT count(*) FILTER (WHERE fielder IS NULL) FROM raw_deliveries)),
a AS (
  SELECT 'match_rows' AS measure, (SELECT count(*) FROM cm) AS v
  UNION ALL SELECT 'delivery_rows', (SELECT count(*) FROM cd)
  UNION ALL SELECT 'team_values', (SELECT count(DISTINCT t) FROM (SELECT team1_standard AS t FROM cm
                                                                 UNION ALL SELECT team2_standard FROM cm))
  UNION ALL SELECT 'venue_values', (SELECT count(DISTINCT venue_standard) FROM cm)
  UNION ALL SELECT 'city_values', (SELECT count(DISTINCT city_standard) FROM cm)
  UNION ALL SELECT 'missing_city', (SELECT count(*) FILTER (WHERE city_standard IS NULL) FROM cm)
  UNION ALL SELECT 'missing_winner', (SELECT count(*) FILTER (WHERE winner_standard IS NULL) FROM cm)
  UNION ALL SELECT 'missing_player_of_match', (SELECT count(*) FILTER (WHERE player_of_match IS NULL) FROM cm)
  UNION ALL SELECT 'missing_result_margin', (SELECT count(*) FILTER (WHERE result_margin IS NULL) FROM cm)
  UNION ALL SELECT 'missing_method', (SELECT count(*) FILTER (WHERE method IS NULL) FROM cm)
  UNION ALL SELECT 'missing_extras_type', (SELECT count(*) FILTER (WHERE extras_type IS NULL) FROM cd)
  UNION ALL SELECT 'missing_player_dismissed', (SELECT count(*) FILTER (WHERE player_dismissed IS NULL) FROM cd)
  UNION ALL SELECT 'missing_fielder', (SELECT count(*) FILTER (WHERE fielder IS NULL) FROM cd))
SELECT b.measure, CAST(b.v AS BIGINT) AS before, CAST(a.v AS BIGINT) AS after FROM b JOIN a USING (measure)""")

OBSERVED_VALUES_SQL = _with(CLEAN_CTES, """
SELECT CAST(venue_standard AS VARCHAR) AS key_value,
       CAST(count(DISTINCT city_standard) AS BIGINT) AS value_count,
       COALESCE(list_sort(list(DISTINCT city_standard) FILTER (WHERE city_standard IS NOT NULL)), []) AS observed
FROM cm WHERE venue_standard IS NOT NULL GROUP BY venue_standard""")

ALIAS_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT standard_value AS candidate_group, raw_name FROM label_aliases,
           unnest([raw_value, standard_value]) AS u(raw_name) WHERE field = 'team'),
n AS (SELECT t AS raw_name, count(*) AS k FROM (SELECT team1 AS t FROM raw_matches UNION ALL
                                                SELECT team2 FROM raw_matches) GROUP BY t)
SELECT c.candidate_group, c.raw_name, COALESCE(n.k, 0) > 0 AS observed, CAST(COALESCE(n.k, 0) AS BIGINT) AS occurrences
FROM c LEFT JOIN n ON n.raw_name = c.raw_name"""


def _status_summary_sql() -> str:
    reports = {
        "check_participants": CHECK_PARTICIPANTS_SQL, "check_team_sets": CHECK_TEAM_SETS_SQL,
        "check_mappings": CHECK_MAPPINGS_SQL, "check_city_fills": CHECK_CITY_FILLS_SQL,
        "check_seasons_and_dates": CHECK_SEASONS_AND_DATES_SQL, "check_run_arithmetic": CHECK_RUN_ARITHMETIC_SQL,
        "check_wickets": CHECK_WICKETS_SQL, "check_fielders": CHECK_FIELDERS_SQL,
        "check_legal_deliveries": CHECK_LEGAL_DELIVERIES_SQL, "check_outcomes": CHECK_OUTCOMES_SQL,
        "check_references": CHECK_REFERENCES_SQL,
    }
    union = "\nUNION ALL\n".join(f"SELECT '{name}' AS category, status FROM ({sql})" for name, sql in reports.items())
    return f"""SELECT category, CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS pass_count,
       CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS warn_count,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS fail_count
FROM ({union}) GROUP BY category"""


STATUS_SUMMARY_SQL = _status_summary_sql()

CHECK_BASELINES_SQL = _with(CLEAN_CTES, """,
w AS (SELECT count(*) FILTER (WHERE winner_standard IS NOT NULL) AS d,
             count(*) FILTER (WHERE winner_standard IS NOT NULL AND toss_winner_standard = winner_standard) AS n FROM cm),
v AS (
  SELECT 'match_rows' AS measure, CAST((SELECT count(*) FROM cm) AS VARCHAR) AS actual
  UNION ALL SELECT 'delivery_rows', CAST((SELECT count(*) FROM cd) AS VARCHAR)
  UNION ALL SELECT 'standard_teams', CAST((SELECT count(DISTINCT t) FROM (SELECT team1_standard AS t FROM cm
                                                                        UNION ALL SELECT team2_standard FROM cm)) AS VARCHAR)
  UNION ALL SELECT 'standard_venues', CAST((SELECT count(DISTINCT venue_standard) FROM cm) AS VARCHAR)
  UNION ALL SELECT 'standard_cities', CAST((SELECT count(DISTINCT city_standard) FROM cm) AS VARCHAR)
  UNION ALL SELECT 'date_min', strftime((SELECT min(match_date) FROM cm), '%Y-%m-%d')
  UNION ALL SELECT 'date_max', strftime((SELECT max(match_date) FROM cm), '%Y-%m-%d')
  UNION ALL SELECT 'ties', CAST((SELECT count(*) FILTER (WHERE result = 'tie') FROM cm) AS VARCHAR)
  UNION ALL SELECT 'no_results', CAST((SELECT count(*) FILTER (WHERE result = 'no result') FROM cm) AS VARCHAR)
  UNION ALL SELECT 'legal_deliveries', CAST((SELECT count(*) FILTER (WHERE is_legal_delivery) FROM cd) AS VARCHAR)
  UNION ALL SELECT 'illegal_deliveries', CAST((SELECT count(*) FILTER (WHERE NOT is_legal_delivery) FROM cd) AS VARCHAR)
  UNION ALL SELECT 'toss_winner_won_pct', (SELECT CASE WHEN d > 0 THEN
        CAST(CAST((2000 * CAST(n AS HUGEINT) + d) // (2 * d) AS DOUBLE) / 10.0::DOUBLE AS VARCHAR) END FROM w))
SELECT measure, CAST(NULL AS VARCHAR) AS expected, actual, 'WARN' AS status FROM v""")
