"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from creaseflow.operators import reference_sql
from creaseflow.plans import jobs

TABLES = ["raw_matches", "raw_deliveries", "ball_feed", "label_aliases", "city_fills"]
QUERIES = sorted(n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL"))
# the summaries and a few leaderboards are also checked on the copy with nulls and repeated rows
ODD_QUERIES = ["clean_matches", "clean_deliveries", "innings_summary", "match_summary", "team_season_summary",
               "batting_summary", "bowling_summary", "top_15_run_scorers", "team_toss_win_rate_difference",
               "live_ball_state", "feed_vs_record_diff"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted(repr(tuple(norm(v) for v in r)) for r in cur.fetchall())


def check(spark, root, name):
    cols, expected = duck_rows(root, getattr(reference_sql, f"{name.upper()}_SQL"))
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    got = sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())
    assert got == expected


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_dir, name):
    check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no copy with odd rows beside the scale folders")
    check(spark, root, name)
