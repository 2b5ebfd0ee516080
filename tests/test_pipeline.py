"""Publishing is all or nothing, refuses foreign targets, and the plans stay Spark-native."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from creaseflow.operators import quality
from creaseflow.plans import jobs, pipeline
from creaseflow.plans.layers import Layers


def test_publish_refuses_foreign_target(spark, data_dir, scratch):
    layers = Layers(spark, f"{data_dir}/sf0.001")
    target = f"{scratch}/pub"
    os.makedirs(target)
    with open(f"{target}/notes.txt", "w") as f:
        f.write("someone else's file\n")
    with pytest.raises(pipeline.PublishRefused):
        pipeline.publish_summaries(spark, layers.summaries(), target, layers.clean_matches, layers.clean_deliveries)
    assert os.listdir(target) == ["notes.txt"]


def test_validate_published_tables(spark, data_dir):
    report = jobs.validate_published_tables(spark, f"{data_dir}/sf0.001")
    assert {r.category for r in report.filter(F.col("status") != "PASS").collect()} == {"row_counts", "anchors"}
    assert report.filter(F.col("status") == "FAIL").count() == 0  # without expected values these are WARN
    assert report.filter(F.col("category") == "named_queries").count() >= 30


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_keep_top_k(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["top_15_run_scorers", "batting_summary", "team_season_summary", "check_participants",
                 "feed_vs_record_diff", "season_review"]:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    top = getattr(jobs, "top_15_run_scorers")(spark, root)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().optimizedPlan().toString() or \
        "TakeOrderedAndProject" in _plan(top) or "limit=15" in _plan(top).lower()


def test_raw_scan_prunes_columns(spark, data_dir):
    plan = _plan(jobs.missing_city_by_venue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<city:string,venue:string>" in plan
    assert "IsNull(city)" in plan


def test_summaries_read_only_the_columns_they_use(spark, data_dir):
    leaves = jobs.top_15_run_scorers(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().collectLeaves()
    read = [{leaves.apply(i).output().apply(k).name() for k in range(leaves.apply(i).output().size())} for i in range(leaves.size())]
    columns = next(c for c in read if "ball" in c)
    assert columns == {"match_id", "inning", "over", "ball", "batter", "batsman_runs", "total_runs", "extras_type",
                       "player_dismissed", "dismissal_kind"}
