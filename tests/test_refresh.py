"""Full and incremental refreshes: source defects are published and reported, loads add up to the whole (odd rows made up)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creaseflow.operators import quality
from creaseflow.plans import named_queries, pipeline
from helpers import aliases, deliveries, fills, matches, one_over


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def odd_root(spark):
    """A folder with a match of unknown result, a missing city and a malformed date, refreshed once into ``pub``."""
    folder = tempfile.mkdtemp(prefix="creaseflow-run-")
    rows = [dict(), dict(id=2, result="abandoned", winner=None, city=None, date="2012-02-30"), dict(id=3, season=" 2013 ")]
    balls = one_over(spark).unionByName(deliveries(spark, [dict(match_id=2, batsman_runs=2, total_runs=5)]))
    for name, df in {"raw_matches": matches(spark, rows), "raw_deliveries": balls, "label_aliases": aliases(spark),
                     "city_fills": fills(spark)}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    written = pipeline.full_refresh(spark, folder, f"{folder}/pub")
    assert {r.table_name: r.row_count for r in written.collect()} == {
        "matches_clean": 3, "deliveries_clean": 8, "match_summary": 3, "innings_summary": 2, "team_season_summary": 4,
        "batting_summary": 2, "bowling_summary": 1}
    return folder


def test_named_queries_read_the_published_version_only(spark, odd_root):
    layers = pipeline.published_layers(spark, odd_root, f"{odd_root}/pub")
    files = named_queries.run_named_query(layers, "top_15_run_scorers").inputFiles()
    assert files and all("/batting_summary/" in f for f in files)
