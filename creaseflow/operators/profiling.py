"""Profiling of any table: schema, numeric and missing-value summaries, keys,
value counts, histograms, label mapping impact and before/after comparisons.

Each profile is one or two aggregates over the whole table (all columns in one
pass), reshaped with ``unpivot``; no profile loops over rows on the driver.
Exact distinct counts are the default; ``approx_column_profile`` swaps them for
HyperLogLog++ sketches, which stay cheap at any scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.functions import flags, labels
from creaseflow.functions.rates import count_if, safe_rate, sum_long
from creaseflow.operators.leaderboards import top_k


def schema_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Type, populated rows and exact distinct values of every column; each column is read and grouped by itself."""
    parts = []
    for f in df.schema.fields:
        values = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(values.agg(
            F.coalesce(sum_long(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null_rows"),
            F.count("value").alias("unique_non_null"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), "non_null_rows", "unique_non_null"))
    return reduce(DataFrame.unionByName, parts)


def approx_column_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Exact non-null counts and HyperLogLog++ distinct estimates (of the text form) for every column.

    The table is unpivoted to (column, value-as-text) pairs and sketched per
    column: every task ships one small sketch per column, and no aggregation
    buffer has to hold all sketches at once.  ``rsd`` 0.01 keeps the estimate
    within a few percent of the exact count.
    """
    args = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in df.columns)
    pairs = df.selectExpr(f"stack({len(df.columns)}, {args}) AS (column_name, value)")
    g = pairs.groupBy("column_name").agg(
        F.count("value").cast("long").alias("non_null_rows"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    )
    return g.select(F.lit(table_name).alias("table_name"), "column_name", "non_null_rows", "approx_distinct")


def numeric_summary(df: DataFrame, table_name: str, columns: list[str], by: str | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    stacked = df.select(
        *([F.col(by).alias("group")] if by else []),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
        ])),
    )
    keys = (["group"] if by else []) + ["column_name"]
    v = F.col("v")
    g = stacked.groupBy(*keys).agg(
        F.count(v).cast("long").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    )
    cols = [F.lit(table_name).alias("table_name"), "column_name"]
    if by:
        cols.append(F.col("group").alias(by))
    return g.select(*cols, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def missing_summary(df: DataFrame, table_name: str) -> DataFrame:
    names = df.columns
    # the table's row count travels inside the same one-row aggregate
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[count_if(F.col(c).isNull()).alias(f"mc{i}") for i, c in enumerate(names)])
    structs = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"mc{i}").alias("missing_count"))
        for i, n in enumerate(names)
    ]
    res = row.select("__rows", F.inline(F.array(*structs)))
    return res.filter(F.col("missing_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("missing_count").cast("long"),
        safe_rate("missing_count", "__rows", 100).alias("missing_percent"),
    )


def conditional_null_profile(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    res = F.col("result")
    m = raw_matches.agg(
        count_if((res == "no result") & F.col("winner").isNull()).alias("a"),
        count_if(res.isin("tie", "no result") & F.col("result_margin").isNull()).alias("b"),
    )
    d = raw_deliveries.agg(
        count_if((F.col("is_wicket") == 0) & F.col("player_dismissed").isNull()).alias("c"),
        count_if((F.col("is_wicket") == 1) & F.col("player_dismissed").isNull()).alias("d"),
        count_if((F.col("extra_runs") > 0) & F.col("extras_type").isNull()).alias("e"),
    )
    checks = [
        ("No-result matches missing winner", m, "a"),
        ("Tie/no-result matches missing margin", m, "b"),
        ("Non-wicket rows missing dismissed player", d, "c"),
        ("Wicket rows missing dismissed player", d, "d"),
        ("Positive-extra rows missing extras type", d, "e"),
    ]
    parts = [src.select(F.lit(name).alias("check_name"), F.col(c).cast("long").alias("row_count"))
             for name, src, c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_city_by_venue(raw_matches: DataFrame) -> DataFrame:
    return raw_matches.filter(F.col("city").isNull()).groupBy("venue").agg(
        F.count(F.lit(1)).cast("long").alias("missing_city_rows")
    )


def fielder_presence_by_kind(raw_deliveries: DataFrame) -> DataFrame:
    w = raw_deliveries.filter(F.col("is_wicket") == 1)
    return w.groupBy("dismissal_kind").agg(
        F.count(F.lit(1)).cast("long").alias("wicket_rows"),
        F.count("fielder").cast("long").alias("with_fielder"),
    ).withColumn("without_fielder", F.col("wicket_rows") - F.col("with_fielder"))


def _status(issue: Column, fail: str = "FAIL") -> Column:
    return F.when(issue == 0, F.lit("PASS")).otherwise(F.lit(fail))


def side_by_side(*parts: DataFrame) -> DataFrame:
    """Join one-row aggregates into one row (equi-join on a constant key)."""
    out = parts[0].withColumn("__k", F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn("__k", F.lit(1)), "__k")
    return out.drop("__k")


def key_profile(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    key = ["match_id", "inning", "over", "ball"]
    mcount = raw_matches.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids"),
                             count_if(F.col("id").isNull()).alias("null_ids"))
    dcount = raw_deliveries.agg(F.count(F.lit(1)).alias("rows"), count_if(F.col("match_id").isNull()).alias("null_ids"))
    m_distinct = raw_matches.distinct().agg(F.count(F.lit(1)).alias("n"))
    d_distinct = raw_deliveries.distinct().agg(F.count(F.lit(1)).alias("n"))
    d_keys = raw_deliveries.select(*key).distinct().agg(F.count(F.lit(1)).alias("n"))
    match_ids = raw_matches.select(F.col("id").alias("match_id")).filter("match_id is not null").distinct()
    deliv_ids = raw_deliveries.select("match_id").filter("match_id is not null").distinct()
    orphans = deliv_ids.join(match_ids, "match_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    childless = match_ids.join(deliv_ids, "match_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))

    def row(name: str, value: DataFrame) -> DataFrame:
        return value.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("issue_count"))

    parts = [
        row("No exact duplicate matches", side_by_side(mcount, m_distinct).select((F.col("rows") - F.col("n")).alias("v"))),
        row("No exact duplicate deliveries", side_by_side(dcount, d_distinct).select((F.col("rows") - F.col("n")).alias("v"))),
        row("Unique matches.id", mcount.select((F.col("rows") - F.col("ids")).alias("v"))),
        row("Unique delivery composite key", side_by_side(dcount, d_keys).select((F.col("rows") - F.col("n")).alias("v"))),
        row("No null matches.id", mcount.select(F.col("null_ids").alias("v"))),
        row("No null deliveries.match_id", dcount.select(F.col("null_ids").alias("v"))),
        row("No delivery IDs absent from matches", orphans.select(F.col("n").alias("v"))),
        row("No matches without deliveries", childless.select(F.col("n").alias("v"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("issue_count")))


def value_counts(df: DataFrame, columns: list[str] | str, n: int | None = None, dropna: bool = True) -> DataFrame:
    """Frequencies of the values of one column (or of a combination of columns)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    if len(cols) == 1:
        value = F.col(cols[0]).cast("string")
    else:
        value = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols])
    v = df.select(value.alias("value"))
    if dropna:
        v = v.filter(F.col("value").isNotNull()) if len(cols) == 1 else df.dropna(subset=cols).select(value.alias("value"))
    g = v.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return top_k(g, [F.desc("row_count"), F.asc_nulls_first("value")], n) if n is not None else g


def margin_histogram(raw_matches: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of result_margin per result; every bin appears, empty ones with 0."""
    m = raw_matches.filter(F.col("result_margin").isNotNull()).select("result", F.col("result_margin").alias("x"))
    rng = m.groupBy("result").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # the (tiny) per-result range table is joined back to the rows
    b = m.join(F.broadcast(rng), "result").withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
        ),
    )
    counts = b.groupBy("result", "bin").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    grid = rng.select("result", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select(
        "result", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("bin_high"),
    )
    return grid.join(counts, ["result", "bin"], "left").fillna(0, ["row_count"]).select(
        "result", "bin", "bin_low", "bin_high", "row_count"
    )


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        nulls = sum((count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        parts.append(df.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"), nulls.cast("long").alias("null_cells")
        ).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("long").alias("column_count"),
            "null_cells", F.lit(", ".join(df.columns)).alias("column_names"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mapping_impact(raw_matches: DataFrame, raw_deliveries: DataFrame, aliases: DataFrame, fills: DataFrame) -> DataFrame:
    """How many raw cells each alias rule and each city-fill rule affects."""
    team_cells = raw_matches.select(F.explode(F.array("team1", "team2", "toss_winner", "winner")).alias("v")) \
        .unionByName(raw_deliveries.select(F.explode(F.array("batting_team", "bowling_team")).alias("v")))
    cells = (
        team_cells.select(F.lit("team").alias("field"), "v")
        .unionByName(raw_matches.select(F.lit("venue").alias("field"), F.col("venue").alias("v")))
        .unionByName(raw_matches.select(F.lit("city").alias("field"), F.col("city").alias("v")))
        .filter(F.col("v").isNotNull())
        .groupBy("field", "v").agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    rules = aliases.select("field", "raw_value", "standard_value")
    alias_rows = rules.join(cells, (rules["field"] == cells["field"]) & (rules["raw_value"] == cells["v"]), "left") \
        .select(rules["field"].alias("rule_type"), F.col("raw_value").alias("source"),
                F.col("standard_value").alias("result"), F.coalesce(F.col("n"), F.lit(0)).alias("affected"))
    venues = labels.alias_table(aliases, "venue")
    no_city = labels.standardize(raw_matches.filter(F.col("city").isNull()).select("venue"), venues,
                                 {"venue": "venue_standard"})
    fill_counts = no_city.groupBy("venue_standard").agg(F.count(F.lit(1)).cast("long").alias("n"))
    fill_rows = fills.join(fill_counts, fills["venue"] == fill_counts["venue_standard"], "left").select(
        F.lit("city_fill").alias("rule_type"), F.col("venue").alias("source"), F.col("city").alias("result"),
        F.coalesce(F.col("n"), F.lit(0)).alias("affected"),
    )
    return alias_rows.unionByName(fill_rows).withColumn("affected", F.col("affected").cast("long"))


def before_after_profile(raw_matches: DataFrame, raw_deliveries: DataFrame,
                         clean_matches: DataFrame, clean_deliveries: DataFrame) -> DataFrame:
    def match_side(m: DataFrame, team1: str, team2: str, venue: str, city: str, winner: str) -> DataFrame:
        return m.agg(
            F.count(F.lit(1)).cast("long").alias("match_rows"),
            F.count_distinct(F.col(venue)).cast("long").alias("venue_values"),
            F.count_distinct(F.col(city)).cast("long").alias("city_values"),
            count_if(F.col(city).isNull()).alias("missing_city"),
            count_if(F.col(winner).isNull()).alias("missing_winner"),
            count_if(F.col("player_of_match").isNull()).alias("missing_player_of_match"),
            count_if(F.col("result_margin").isNull()).alias("missing_result_margin"),
            count_if(F.col("method").isNull()).alias("missing_method"),
        )

    def team_values(m: DataFrame, team1: str, team2: str) -> DataFrame:
        return m.select(F.explode(F.array(team1, team2)).alias("t")).agg(
            F.count_distinct("t").cast("long").alias("team_values"))

    def delivery_side(d: DataFrame) -> DataFrame:
        return d.agg(
            F.count(F.lit(1)).cast("long").alias("delivery_rows"),
            count_if(F.col("extras_type").isNull()).alias("missing_extras_type"),
            count_if(F.col("player_dismissed").isNull()).alias("missing_player_dismissed"),
            count_if(F.col("fielder").isNull()).alias("missing_fielder"),
        )

    measures = ["match_rows", "delivery_rows", "team_values", "venue_values", "city_values", "missing_city",
                "missing_winner", "missing_player_of_match", "missing_result_margin", "missing_method",
                "missing_extras_type", "missing_player_dismissed", "missing_fielder"]

    def one_row(m, d, t1, t2, venue, city, winner):
        row = side_by_side(match_side(m, t1, t2, venue, city, winner), delivery_side(d), team_values(m, t1, t2))
        return row.select(F.inline(F.array(*[
            F.struct(F.lit(x).alias("measure"), F.col(x).cast("long").alias("v")) for x in measures
        ])))

    before = one_row(raw_matches, raw_deliveries, "team1", "team2", "venue", "city", "winner") \
        .withColumnRenamed("v", "before")
    after = one_row(clean_matches, clean_deliveries, "team1_standard", "team2_standard", "venue_standard",
                    "city_standard", "winner_standard").withColumnRenamed("v", "after")
    return before.join(after, "measure").select("measure", "before", "after")


def observed_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sorted distinct non-null values of ``value`` per non-null ``key``."""
    g = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.sort_array(F.collect_set(F.col(value))).alias("__vals")
    )
    return g.select(
        "key_value", F.size("__vals").cast("long").alias("value_count"),
        F.transform("__vals", lambda x: x.cast("string")).alias("observed"),
    )


def alias_candidates(raw_matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` has (candidate_group, raw_name); counts exact team1/team2 matches."""
    names = raw_matches.select(F.explode(F.array("team1", "team2")).alias("raw_name")).groupBy("raw_name") \
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    out = candidates.join(names, "raw_name", "left").fillna(0, ["occurrences"])
    return out.select("candidate_group", "raw_name", (F.col("occurrences") > 0).alias("observed"), "occurrences")


def legal_delivery_summary(clean_deliveries: DataFrame) -> DataFrame:
    d = clean_deliveries
    return d.agg(
        F.count(F.lit(1)).cast("long").alias("recorded_deliveries"),
        count_if(F.col("is_legal_delivery")).alias("legal_deliveries"),
        count_if(~F.col("is_legal_delivery")).alias("illegal_deliveries"),
        count_if(flags.is_wide()).alias("wides"),
        count_if(flags.is_no_ball()).alias("no_balls"),
        count_if(F.col("ball") > 6).alias("ball_above_6"),
    )


def approx_innings_quantiles(innings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch) of regulation innings totals per season."""
    r = innings.filter(F.col("inning").isin(1, 2))
    q = F.percentile_approx(F.col("total_runs").cast("double"), [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    g = r.groupBy("season").agg(F.count(F.lit(1)).cast("long").alias("innings"), q.alias("__q"))
    return g.select("season", "innings", *[F.col("__q")[i].alias(n) for i, n in
                                           enumerate(["p10", "p25", "p50", "p75", "p90"])])
