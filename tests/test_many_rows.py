"""How the work is divided when there are many matches; all rows are made up for the tests."""

import re

import pytest

from creaseflow import schemas
from creaseflow.operators import cleaning, feed, profiling
from creaseflow.plans import jobs
from creaseflow.plans.layers import Layers
from creaseflow.sources.tables import read_csv, table_path
from tests.helpers import aliases, deliveries, fills, matches


@pytest.fixture
def league(spark, scratch):
    """A data folder with forty matches of one ball each."""
    tables = {
        "raw_matches": matches(spark, [dict(id=i) for i in range(40)]),
        "raw_deliveries": deliveries(spark, [dict(match_id=i, batsman_runs=1, total_runs=1) for i in range(40)]),
        "label_aliases": aliases(spark), "city_fills": fills(spark),
        "ball_feed": spark.createDataFrame([], schemas.BALL_FEED),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(scratch, name))
    return scratch


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [
    "raw_batting_totals", "player_leaderboard", "innings_progression", "points_table", "innings_summary", "context_filter",
    "reconciliation_totals", "dismissal_breakdown_by_bowler", "check_null_policy", "approx_innings_quantiles",
    "team_season_performance", "team_season_summary",
])
def test_more_rows_go_to_more_parts(spark, league, monkeypatch, query):
    monkeypatch.setattr(cleaning, "FEW_ROWS", 10)
    monkeypatch.setattr(cleaning, "PART_ROWS", 2)
    assert "RepartitionByExpression [match_id" in (text := plan(getattr(jobs, query)(spark, league)))
    assert all(line.rstrip().endswith(", 20") for line in text.splitlines() if "RepartitionByExpression [match_id" in line)


def test_balls_compared_in_full_keep_few_columns(spark):
    rows = deliveries(spark, [dict(fielder="F"), dict(fielder="F"), dict(player_dismissed="F"), dict()])
    found = cleaning.clean_deliveries(rows, aliases(spark), ["total_runs"], whole=True)
    assert found.columns == ["match_id", "inning", "over", "ball", "total_runs"]
    assert found.count() == 3


def test_run_check_shuffles_no_names(spark, league):
    shuffled = [line for line in plan(jobs.check_run_arithmetic(spark, league)).splitlines() if "Aggregate [match_id" in line]
    assert shuffled and not any("non_striker" in line for line in shuffled)


def test_audit_shuffles_balls_by_match_only(spark, league):
    text = jobs.clean_layer_audit(spark, league)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(match_id" in text
    assert not re.search(r"hashpartitioning\(match_id#\w+, inning", text)


def test_layers_are_stored_as_columns(spark, league):
    layers = Layers(spark, league).stored()
    for table in (layers.clean_matches, layers.clean_deliveries, *layers.summaries().values()):
        assert table.inputFiles()


def test_publishing_cleans_the_balls_once(spark, league, monkeypatch):
    calls, clean = [], cleaning.clean_deliveries
    monkeypatch.setattr(cleaning, "clean_deliveries", lambda *a, **b: calls.append(a) or clean(*a, **b))
    assert jobs.publish_summaries(spark, league).count() == 5
    assert len(calls) == 1


def test_columns_are_profiled_one_by_one(spark):
    rows = matches(spark, [dict(id=1, result_margin=0.0), dict(id=1, result_margin=-0.0), dict(id=2, city=None, result_margin=None)])
    found = profiling.schema_summary(rows, "raw_matches")
    assert "Expand" not in plan(found)
    counts = {r["column_name"]: (r["non_null_rows"], r["unique_non_null"]) for r in found.collect()}
    assert (counts["id"], counts["city"], counts["result_margin"], counts["method"]) == ((3, 2), (2, 1), (2, 1), (0, 0))


@pytest.mark.parametrize("venue, split", [("Ground A", True), ("Ground\nA", False)])
def test_csv_files_are_split_unless_quotes_hold_line_breaks(spark, scratch, monkeypatch, venue, split):
    rows = matches(spark, [dict(id=i, venue=venue) for i in range(20_000)]).coalesce(1)
    rows.write.csv(f"{scratch}/feed", header=True, escape='"', quoteAll=True)
    found = read_csv(spark, f"{scratch}/feed", schemas.RAW_MATCHES)
    assert (found.rdd.getNumPartitions() > 1) == split
    assert found.where(found["venue"] == venue).count() == 20_000


def test_feed_is_compared_with_its_own_matches_only(spark, league):
    layers = Layers(spark, league)
    record = layers.raw_deliveries
    text = feed.feed_vs_record_diff(feed.ball_state(layers.ball_feed), record)._jdf.queryExecution().optimizedPlan().toString()
    below = text[text.index("RepartitionByExpression [match_id"):]
    assert "LeftSemi" in below  # the other matches are left out before the shuffle
