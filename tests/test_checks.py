"""Data-quality checks pass on good rows and fail on a corrupted copy (made-up rows)."""

from pyspark.sql import functions as F

from creaseflow import schemas
from creaseflow.operators import cleaning, quality, summaries

from helpers import aliases, deliveries, fills, matches, one_over


def statuses(report, key="check_name"):
    return {r[key]: (r["issue_count"], r["status"]) for r in report.collect()}


def clean(spark, m_rows=None, d_frame=None):
    m = cleaning.clean_matches(matches(spark, m_rows or [{}]), aliases(spark), fills(spark))
    d = cleaning.clean_deliveries(d_frame if d_frame is not None else one_over(spark), aliases(spark))
    return m, d


def test_wickets_and_fielders(spark):
    m, d = clean(spark)
    assert all(s == "PASS" for _, s in statuses(quality.check_wickets(d)).values())
    f = statuses(quality.check_fielders(d))
    assert f["run_out_without_fielder"] == (1, "WARN")
    assert f["fielder_required"][1] == "PASS"
    bad = deliveries(spark, [
        dict(ball=1, is_wicket=1, player_dismissed=None, dismissal_kind="caught"),   # missing player and fielder
        dict(ball=2, is_wicket=0, player_dismissed="P"),                             # player without wicket
        dict(ball=3, is_wicket=2),                                                   # not a 0/1 flag
        dict(ball=4, is_wicket=1, player_dismissed="P", dismissal_kind="bowled", fielder="F"),
    ])
    bd = cleaning.clean_deliveries(bad, aliases(spark))
    w = statuses(quality.check_wickets(bd))
    assert w["wicket_has_player"][1] == "FAIL"
    assert w["player_implies_wicket"][1] == "FAIL"
    assert w["no_dismissal_without_wicket"][1] == "FAIL"
    assert w["wicket_flag_binary"] == (1, "FAIL")
    f = statuses(quality.check_fielders(bd))
    assert f["fielder_required"] == (1, "FAIL")
    assert f["fielder_not_allowed"] == (1, "FAIL")


def test_run_arithmetic_and_legality(spark):
    m, d = clean(spark)
    raw = one_over(spark)
    assert all(s == "PASS" for _, s in statuses(quality.check_run_arithmetic(d, raw)).values())
    assert all(s == "PASS" for _, s in statuses(quality.check_legal_deliveries(d, raw)).values())
    broken = d.withColumn("total_runs", F.when(F.col("ball") == 1, 5).otherwise(F.col("total_runs"))) \
        .withColumn("is_legal_delivery", F.when(F.col("ball") == 2, True).otherwise(F.col("is_legal_delivery")))
    r = statuses(quality.check_run_arithmetic(broken, raw))
    assert r["total_equals_parts"] == (1, "FAIL") and r["totals_equal_raw"] == (1, "FAIL")
    lg = statuses(quality.check_legal_deliveries(broken, raw))
    assert lg["legal_flag_follows_extras"] == (1, "FAIL")
    assert lg["legal_ball_matches_flag"] == (1, "FAIL")
    assert lg["illegal_reconciles"] == (1, "FAIL")


def test_participants_team_sets_and_mappings(spark):
    m, d = clean(spark, [dict(team1="Old Reds")], one_over(spark))
    assert all(s == "PASS" for _, s in statuses(quality.check_participants(m, d)).values())
    assert statuses(quality.check_team_sets(m, d))["per_match_team_sets_agree"] == (0, "PASS")
    assert all(s == "PASS" for _, s in statuses(quality.check_mappings(m, d, aliases(spark))).values())
    wrong = d.withColumn("batting_team_standard", F.when(F.col("ball") == 1, "Greens")
                         .otherwise(F.col("batting_team_standard")))
    p = statuses(quality.check_participants(m, wrong))
    assert p["batting_team_in_match"] == (1, "FAIL")
    assert statuses(quality.check_team_sets(m, wrong))["per_match_team_sets_agree"] == (1, "FAIL")
    unmapped = m.withColumn("team1_standard", F.col("team1_raw"))
    mp = statuses(quality.check_mappings(unmapped, d, aliases(spark)))
    assert mp["team_mapping"] == (1, "FAIL") and mp["retired_team_labels"] == (1, "FAIL")
    null_toss = m.withColumn("toss_winner_standard", F.lit(None).cast("string"))
    assert statuses(quality.check_participants(null_toss, d))["toss_winner_is_participant"][1] == "FAIL"
    assert statuses(quality.check_participants(null_toss, d, allow_null_toss=True))[
        "toss_winner_is_participant"][1] == "PASS"


def test_seasons_dates_and_outcomes(spark):
    rows = [dict(id=1, season="2020/21", date="2021-01-05"), dict(id=2, season="2099/00", date="2100-01-01"),
            dict(id=3, season="2012", date="2013-05-01"), dict(id=4, date="2012-13-40")]
    m, _ = clean(spark, rows)
    s = statuses(quality.check_seasons_and_dates(m))
    assert s["match_date_not_null"] == (1, "FAIL")
    assert s["match_year_fits_season"] == (1, "FAIL")   # only 2013 in season 2012
    assert s["season_label_preserved"][1] == "PASS" and s["calendar_parts"][1] == "PASS"
    o = statuses(quality.check_outcomes(m))
    assert all(v[1] == "PASS" for v in o.values())
    bad, _ = clean(spark, [dict(id=1, result="tie", super_over="N", result_margin=None),
                           dict(id=2, result="no result", winner="Reds", result_margin=None),
                           dict(id=3, method="rain")])
    o = statuses(quality.check_outcomes(bad))
    assert o["tie_iff_super_over"] == (1, "FAIL")
    assert o["no_result_has_no_winner"] == (1, "FAIL")
    assert o["method_null_or_dl"] == (1, "FAIL")


def test_domains_keys_references(spark):
    m, d = clean(spark, [dict(match_type="Exhibition")])
    dom = statuses(quality.check_domains(m, d, seasons=["2012"]))
    assert dom["match_type"] == (1, "FAIL")
    assert dom["season_standard"] == (0, "PASS")
    # only 'bat' is seen and 'N' for super over: one expected value missing from each exact set
    assert dom["toss_decision"] == (1, "FAIL") and dom["super_over"] == (1, "FAIL")
    raw_m = matches(spark, [dict(id=1), dict(id=1), dict(id=2)])
    raw_d = deliveries(spark, [dict(match_id=1), dict(match_id=9, ball=2), dict(match_id=9, ball=3)])
    ref = statuses(quality.check_references(raw_m, raw_d))
    assert ref["orphan_match_ids"] == (1, "FAIL") and ref["orphan_delivery_rows"] == (2, "FAIL")
    assert ref["matches_without_deliveries"] == (1, "WARN")
    keys = {r.table_name: r for r in quality.check_keys({"raw_matches": (raw_m, ["id"])}).collect()}
    assert keys["raw_matches"].duplicate_key_rows == 1 and keys["raw_matches"].status == "FAIL"


def test_copies_of_a_row_repeat_its_key(spark):
    rows = deliveries(spark, [dict(), dict(), dict(batter="Q"), dict(ball=2), dict(ball=None), dict(ball=None)])
    found = quality.check_keys({
        "as_sent": (rows, quality.DELIVERY_KEY),
        "copies_counted": (quality.sent_deliveries(rows), quality.DELIVERY_KEY, "copies"),
    })
    assert {(r.null_key_rows, r.duplicate_key_rows, r.status) for r in found.collect()} == {(2, 2, "FAIL")}


def test_data_loss_and_schema(spark):
    raw_m = matches(spark, [dict(id=1), dict(id=1)])
    raw_d = one_over(spark)
    m, d = clean(spark, [dict(id=1), dict(id=1)], raw_d)
    assert all(s == "PASS" for _, s in statuses(quality.check_data_loss(raw_m, raw_d, m, d)).values())
    lost = d.filter(F.col("ball") != 7)
    dl = statuses(quality.check_data_loss(raw_m, raw_d, m, lost))
    assert dl["delivery_keys_preserved"] == (1, "FAIL") and dl["nulls_preserved"][1] == "FAIL"
    ok = {r.table_name: r.status for r in quality.check_schema(spark, {"matches_clean": m}).collect()}
    assert ok == {"matches_clean": "PASS"}
    bad = {r.table_name: r for r in quality.check_schema(
        spark, {"matches_clean": m.drop("umpire2").withColumn("extra", F.lit(1))}).collect()}
    assert bad["matches_clean"].missing_columns == "umpire2" and bad["matches_clean"].extra_columns == "extra"
    assert bad["matches_clean"].status == "FAIL"


def test_summary_checks(spark):
    m, d = clean(spark)
    inn = summaries.innings_summary(m, d)
    tables = {
        "match_summary": summaries.match_summary(m, inn), "innings_summary": inn,
        "team_season_summary": summaries.team_season_summary(m, inn),
        "batting_summary": summaries.batting_summary(m, d), "bowling_summary": summaries.bowling_summary(m, d),
    }
    assert all(r.status == "PASS" for r in quality.reconcile_totals(m, d, tables).collect())
    assert all(r.status == "PASS" for r in quality.check_formulas(tables).collect())
    assert all(r.status == "PASS" for r in quality.check_ranges(tables).collect())
    assert all(r.status == "PASS" for r in quality.check_null_policy(tables).collect())
    assert all(r.status == "PASS" for r in quality.check_table_constraints(tables).collect())
    broken = dict(tables, batting_summary=tables["batting_summary"].withColumn("strike_rate", F.lit(150.0)))
    f = statuses(quality.check_formulas(broken))
    assert f["strike_rate"][1] == "FAIL"
    broken = dict(tables, innings_summary=inn.withColumn("total_runs", F.col("total_runs") + 1))
    r = {x.check_name: x.status for x in quality.reconcile_totals(m, d, broken).collect()}
    assert r["innings_total_runs"] == "FAIL" and r["match_total_runs"] == "PASS"
    rep = quality.with_category(quality.check_fielders(d), "fielders").unionByName(
        quality.with_category(quality.check_wickets(d), "wickets"))
    counts = {x.category: (x.pass_count, x.warn_count, x.fail_count) for x in quality.status_summary(rep).collect()}
    assert counts == {"fielders": (2, 1, 0), "wickets": (5, 0, 0)}


def test_city_fills_and_conflicts(spark):
    m, _ = clean(spark, [dict(id=1, venue="Ground B", city=None), dict(id=2, venue="Ground A", city="Alpha"),
                         dict(id=3, venue="Ground A", city="Gamma")])
    cf = {r.check_name: (r.fills, r.issue_count, r.status) for r in quality.check_city_fills(m, fills(spark)).collect()}
    assert cf["fill:Ground B"] == (1, 0, "PASS")
    assert cf["city_standard_not_null"] == (None, 0, "PASS")
    conflicts = quality.venue_city_conflicts(m).collect()
    assert [(r.venue, r.city_count, r.cities) for r in conflicts] == [("Ground A", 2, ["Alpha", "Gamma"])]


def test_gate_raises_on_fail(spark, scratch):
    import pytest

    spark.sparkContext.setCheckpointDir(scratch)
    rows = [dict(match_type="Exhibition", date="2012-02-30")]
    m, d = clean(spark, rows)
    gate = quality.clean_layer_gate(matches(spark, rows), one_over(spark), m, d, aliases(spark), fills(spark))
    # source defects are reported but do not block
    statuses_ = {r.check_name: r.status for r in gate.collect()}
    assert statuses_["match_type"] == "WARN" and statuses_["match_date_not_null"] == "WARN"
    quality.raise_on_fail(gate, "clean layer gate", max_defects=1)
    with pytest.raises(quality.GateFailed, match="match_type=1"):
        quality.raise_on_fail(gate, "clean layer gate", max_defects=0)
    lost = quality.clean_layer_gate(matches(spark, rows), one_over(spark), m, d.filter("ball <> 3"), aliases(spark), fills(spark))
    with pytest.raises(quality.GateFailed, match="every_delivery_kept_once=1"):
        quality.raise_on_fail(lost, "clean layer gate")
    m, d = clean(spark, [dict(winner="Greens")])
    gate = quality.clean_layer_gate(matches(spark, rows), one_over(spark), m, d, aliases(spark), fills(spark))
    with pytest.raises(quality.GateFailed, match="winner_is_participant=1"):
        quality.raise_on_fail(gate, "clean layer gate")
    assert set(schemas.CLEAN_SCHEMAS) == {"matches_clean", "deliveries_clean"}
