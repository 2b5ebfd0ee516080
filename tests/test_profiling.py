"""Profiles without reference SQL, checked against brute-force pandas over the same rows."""

import math

import pandas as pd

from creaseflow.plans import jobs


def raw(data_dir, name):
    return pd.read_parquet(f"{data_dir}/sf0.001/{name}.parquet")


def test_schema_summary_exact(spark, data_dir):
    got = {(r.table_name, r.column_name): r for r in jobs.schema_summary(spark, f"{data_dir}/sf0.001").collect()}
    for table in ["raw_matches", "raw_deliveries"]:
        pdf = raw(data_dir, table)
        for c in pdf.columns:
            r = got[(table, c)]
            assert r.non_null_rows == int(pdf[c].notna().sum())
            assert r.unique_non_null == int(pdf[c].dropna().nunique())
    assert got[("raw_matches", "id")].data_type == "bigint"
    assert got[("raw_matches", "season")].data_type == "string"


def test_approx_profile_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.table_name, r.column_name): r for r in jobs.schema_summary(spark, root).collect()}
    for r in jobs.approx_column_profile(spark, root).collect():
        e = exact[(r.table_name, r.column_name)]
        assert r.non_null_rows == e.non_null_rows
        assert abs(r.approx_distinct - e.unique_non_null) <= 0.05 * e.unique_non_null


def test_numeric_summary_matches_pandas(spark, data_dir):
    got = {(r.table_name, r.column_name): r for r in jobs.numeric_summary(spark, f"{data_dir}/sf0.001").collect()}
    for table, cols in [("raw_matches", ["result_margin", "target_runs"]), ("raw_deliveries", ["ball", "total_runs"])]:
        pdf = raw(data_dir, table)
        for c in cols:
            s = pdf[c].dropna().astype(float)
            r = got[(table, c)]
            assert r["count"] == len(s)
            assert math.isclose(r.mean, s.mean(), rel_tol=1e-12)
            assert math.isclose(r.std, s.std(ddof=1), rel_tol=1e-9)
            for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
                assert math.isclose(v, s.quantile(q, interpolation="linear"), rel_tol=1e-12)
            assert (r.min, r.max) == (s.min(), s.max())


def test_missing_summary_matches_pandas(spark, data_dir):
    got = {(r.table_name, r.column_name): r for r in jobs.missing_summary(spark, f"{data_dir}/sf0.001").collect()}
    for table in ["raw_matches", "raw_deliveries"]:
        pdf = raw(data_dir, table)
        expected = {c: int(n) for c, n in pdf.isna().sum().items() if n > 0}
        assert {c for (t, c) in got if t == table} == set(expected)
        for c, n in expected.items():
            assert got[(table, c)].missing_count == n
            assert math.isclose(got[(table, c)].missing_percent, 100.0 * n / len(pdf), rel_tol=1e-12)


def test_approx_quantiles_are_real_values_near_the_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    innings = jobs.innings_summary(spark, root).filter("inning in (1, 2)").toPandas()
    for r in jobs.approx_innings_quantiles(spark, root).collect():
        totals = sorted(innings.loc[innings.season == r.season, "total_runs"].tolist())
        n = len(totals)
        assert r.innings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in [(0.1, r.p10), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            assert v in totals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(totals) if x == v]
            assert min(abs(k - target) for k in ranks) <= slack


def test_observed_values_and_before_after(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clean = jobs.clean_matches(spark, root).toPandas()
    got = {r.key_value: r for r in jobs.observed_values(spark, root).collect()}
    for venue, grp in clean.dropna(subset=["venue_standard"]).groupby("venue_standard"):
        cities = sorted(grp.city_standard.dropna().unique())
        assert got[venue].observed == cities and got[venue].value_count == len(cities)
    ba = {r.measure: (r.before, r.after) for r in jobs.before_after_profile(spark, root).collect()}
    rm = raw(data_dir, "raw_matches")
    assert ba["match_rows"] == (len(rm), len(rm.drop_duplicates()))
    assert ba["team_values"][0] == pd.concat([rm.team1, rm.team2]).nunique()
    assert ba["missing_city"][1] == 0


def test_alias_candidates_count_raw_cells(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rm = raw(data_dir, "raw_matches")
    names = pd.concat([rm.team1, rm.team2]).value_counts()
    for r in jobs.alias_candidates(spark, root).collect():
        assert r.occurrences == int(names.get(r.raw_name, 0))
        assert r.observed == (r.occurrences > 0)
