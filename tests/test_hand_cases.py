"""Hand-computed cases of the cleaning and summary rules (made-up rows)."""

from pyspark.sql import functions as F

from creaseflow.operators import cleaning, leaderboards, summaries, views

from helpers import aliases, deliveries, fills, matches, one_over


def build(spark, m_rows, d_frame, alias_rows=None):
    m = cleaning.clean_matches(matches(spark, m_rows), aliases(spark, alias_rows), fills(spark))
    d = cleaning.clean_deliveries(d_frame, aliases(spark, alias_rows))
    inn = summaries.innings_summary(m, d)
    return m, d, inn


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_one_over_innings(spark):
    m, d, inn = build(spark, [{}], one_over(spark))
    row = inn.collect()[0]
    assert row.recorded_deliveries == 7
    assert row.legal_balls == 5
    assert row.illegal_deliveries == 2
    assert row.total_runs == 13 and row.batsman_runs == 10 and row.extra_runs == 3
    assert row.wickets == 2 and row.bowler_wickets == 1
    assert row.dot_balls == 3
    assert abs(row.run_rate - 15.6) < 1e-12


def test_one_over_batting(spark):
    m, d, _ = build(spark, [{}], one_over(spark))
    b = by(summaries.batting_summary(m, d), "batter")
    p, q = b["P"], b["Q"]
    assert (p["runs"], p["balls_faced"], p["dismissals"]) == (10, 3, 1)
    assert round(p["strike_rate"], 2) == 333.33
    assert p["boundary_percentage"] == 100.0
    assert (q["runs"], q["balls_faced"], q["dismissals"]) == (0, 3, 1)
    assert q["batting_average"] == 0.0
    assert q["boundary_percentage"] is None
    assert q["dot_ball_percentage"] == 100.0
    # R was only ever the non-striker: no batting row
    assert "R" not in b


def test_one_over_bowling(spark):
    m, d, _ = build(spark, [{}], one_over(spark))
    x = summaries.bowling_summary(m, d).collect()[0]
    assert (x.legal_balls, x.runs_conceded, x.wickets, x.wides, x.no_balls) == (5, 12, 1, 1, 1)
    assert abs(x.economy_rate - 14.4) < 1e-12
    assert abs(x.dot_ball_percentage - 60.0) < 1e-12
    assert abs(x.overs_bowled - 5 / 6) < 1e-12


def test_cleaning_labels_dates_and_fills(spark):
    m_rows = [
        dict(id=1, season=" 2012\t", team1="Old Reds", toss_winner="Old Reds", winner="Old Reds",
             venue="Ground A, Alpha", city="Alfa"),
        dict(id=2, season="2012 ", date="2012-02-30", venue="Ground B", city=None),
        dict(id=3, date="03/04/2012", match_type="Exhibition"),
        dict(id=3, date="03/04/2012", match_type="Exhibition"),  # an exact repeat counts once
    ]
    m = by(cleaning.clean_matches(matches(spark, m_rows), aliases(spark), fills(spark)), "match_id")
    assert len(m) == 3
    one, two, three = m[1], m[2], m[3]
    assert one["season_raw"] == " 2012\t" and one["season_standard"] == "2012" and one["season_start_year"] == 2012
    assert one["team1_raw"] == "Old Reds" and one["team1_standard"] == "Reds"
    assert one["winner_standard"] == "Reds" and one["toss_winner_standard"] == "Reds"
    assert one["venue_standard"] == "Ground A" and one["city_standard"] == "Alpha"
    assert one["match_date"].isoformat() == "2012-04-01" and one["match_month"] == 4
    assert two["season_standard"] == "2012"
    assert two["match_date"] is None and two["match_year"] is None
    assert two["city_raw"] is None and two["city_standard"] == "Beta"
    assert three["match_date"] is None


def test_tie_no_result_and_stage(spark):
    m_rows = [
        dict(id=1, result="tie", winner="Blues", result_margin=None, super_over="Y"),
        dict(id=2, result="no result", winner=None, result_margin=None, player_of_match=None),
        dict(id=3, match_type="Exhibition"),
        dict(id=4, match_type="Qualifier 2", winner="Blues", result="wickets", toss_winner=None),
    ]
    m = cleaning.clean_matches(matches(spark, m_rows), aliases(spark), fills(spark))
    d = cleaning.clean_deliveries(deliveries(spark, [dict(match_id=3)]), aliases(spark))
    inn = summaries.innings_summary(m, d)
    ms = by(summaries.match_summary(m, inn), "match_id")
    assert ms[1]["match_decided"] is True and ms[1]["losing_team"] is None and ms[1]["win_margin_type"] is None
    assert ms[2]["match_decided"] is False and ms[2]["toss_winner_is_match_winner"] is None
    assert ms[3]["match_stage"] is None and ms[3]["losing_team"] == "Blues"
    assert ms[4]["match_stage"] == "Playoffs" and ms[4]["losing_team"] == "Reds"
    assert ms[4]["toss_winner_is_match_winner"] is None
    # a match without deliveries has no innings and null totals
    assert ms[1]["innings_count"] == 0 and ms[1]["match_total_runs"] is None
    assert ms[3]["innings_count"] == 1
    ts = summaries.team_season_summary(m, inn)
    reds = ts.filter(F.col("team") == "Reds").collect()[0]
    # runs/wickets results only: a super-over winner of a tie is not a win
    assert (reds.matches_played, reds.wins, reds.losses, reds.ties, reds.no_results) == (4, 1, 1, 1, 1)
    blues = ts.filter(F.col("team") == "Blues").collect()[0]
    assert (blues.wins, blues.losses, blues.decided_matches) == (1, 1, 2)
    assert blues.win_percentage == 50.0


def test_retirements_and_null_batter(spark):
    d = deliveries(spark, [
        dict(ball=1, batter="P", is_wicket=1, player_dismissed="P", dismissal_kind="retired hurt"),
        dict(ball=2, batter="P", is_wicket=1, player_dismissed="P", dismissal_kind="retired out"),
        dict(ball=3, batter=None, batsman_runs=1, total_runs=1),
        dict(ball=4, batter="W", extra_runs=1, total_runs=1, extras_type="wides"),
    ])
    m, cd, _ = build(spark, [{}], d)
    b = by(summaries.batting_summary(m, cd), "batter")
    assert b["P"]["dismissals"] == 1
    assert None not in b
    # a batter who only faced a wide has no balls faced: rates are null, never an error
    assert b["W"]["balls_faced"] == 0 and b["W"]["strike_rate"] is None and b["W"]["dot_ball_percentage"] is None
    bowl = summaries.bowling_summary(m, cd).collect()[0]
    assert bowl.wickets == 0  # retirements are never bowler wickets


def test_super_over_innings_count(spark):
    d = deliveries(spark, [
        dict(inning=1, batsman_runs=4, total_runs=4),
        dict(inning=3, batting_team="Blues", bowling_team="Reds", batsman_runs=6, total_runs=6),
    ])
    m, cd, inn = build(spark, [dict(result="tie", winner="Blues", super_over="Y", result_margin=None)], d)
    assert inn.count() == 2
    ms = summaries.match_summary(m, inn).collect()[0]
    assert ms.innings_count == 2 and ms.match_total_runs == 10


def test_rounding_half_away_from_zero(spark):
    # 201 runs over 200 dismissals is 1.005: halves round away from zero
    bs = spark.createDataFrame(
        [("2012", "P", 1, 201, 100, 0, 0, 0, 0, 200, None, None, None, None)],
        "season string, batter string, matches long, runs long, balls_faced long, fours long, sixes long, "
        "boundary_runs long, dot_balls long, dismissals long, strike_rate double, batting_average double, "
        "boundary_percentage double, dot_ball_percentage double")
    row = views.batting_career(bs).collect()[0]
    assert row.batting_average == 1.01
    assert row.strike_rate == 201.0


def test_year_over_year_orders_split_seasons(spark):
    ts = spark.createDataFrame(
        [("2009", "Reds", 5), ("2009/10", "Reds", 7), ("2011", "Reds", 4)], "season string, team string, wins long")
    out = {r.season: r for r in leaderboards.team_wins_year_over_year(ts).collect()}
    assert out["2009"].previous_season_wins is None
    assert out["2009/10"].previous_season_wins == 5 and out["2009/10"].change_in_wins == 2
    assert out["2011"].previous_season_wins == 7  # a skipped year is not a gap


def test_competition_ranks_keep_ties(spark):
    bs = spark.createDataFrame(
        [("2012", "A", 50, 100.0), ("2012", "B", 50, 90.0), ("2012", "C", 40, 80.0), ("2012", "D", 30, None)],
        "season string, batter string, runs long, strike_rate double")
    ranks = {r.batter: r.season_run_rank for r in leaderboards.batter_rank_within_season(bs).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3, "D": 4}
    top = leaderboards.top_batter_each_season(bs.withColumn("balls_faced", F.lit(1))).collect()
    assert [r.batter for r in top] == ["A"]


def test_changed_aliases_hold_at_once(spark, scratch):
    # team names made up for the test
    from creaseflow.functions import labels

    teams, path = spark.createDataFrame([("Old",), ("Other",), (None,)], "raw string"), f"{scratch}/aliases"
    for name in ("First", "Second"):
        spark.createDataFrame([("Old", name), ("Old", name)], "raw_value string, standard_value string").write.mode(
            "overwrite"
        ).parquet(path)
        got = labels.standardize(teams, spark.read.parquet(path), {"raw": "name"}).collect()
        assert sorted(str(r.name) for r in got) == sorted([name, "None", "Other"])
