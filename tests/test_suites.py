"""Suites over the given data, and dashboard selections at each grain (made-up rows)."""

from pyspark.sql import functions as F

from creaseflow.operators import dashboard
from creaseflow.plans import jobs


def test_gates_do_not_block_the_given_data(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["clean_layer_gate", "summary_gate"]:
        report = getattr(jobs, name)(spark, root)
        assert report.filter(F.col("status") == "FAIL").count() == 0, name
    audit = jobs.clean_layer_audit(spark, root)
    cats = {r.category for r in audit.select("category").distinct().collect()}
    assert {"schema", "keys", "mappings", "data_loss", "fingerprints"} <= cats
    assert audit.filter((F.col("category") == "data_loss") & (F.col("status") != "PASS")).count() == 0


def test_context_filter_respects_grain(spark):
    ms = spark.createDataFrame(
        [(1, "2012", "Reds", "Blues", "Ground A"), (2, "2012", "Greens", "Reds", "Ground B"),
         (3, "2013", "Greens", "Blues", "Ground A")],
        "match_id long, season_label string, team1 string, team2 string, venue string")
    bs = spark.createDataFrame([("2012", "P", 10), ("2013", "Q", 5)], "season string, batter string, runs long")
    ids = {r.match_id for r in dashboard.context_filter(ms, "match_summary", team="Reds").collect()}
    assert ids == {1, 2}  # a team matches either side
    ids = {r.match_id for r in dashboard.context_filter(ms, "match_summary", team="Reds", venue="Ground A",
                                                        season=None).collect()}
    assert ids == {1}
    # venue and team do not apply to a player table; season and player do
    rows = dashboard.context_filter(bs, "batting_summary", season="2012", venue="Ground A", team="Reds").collect()
    assert [r.batter for r in rows] == ["P"]
    assert dashboard.context_filter(bs, "batting_summary", player="Q").count() == 1
