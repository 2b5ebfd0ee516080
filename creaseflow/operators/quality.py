"""Data-quality checks of the raw, clean and summary layers.

A check reads tables and returns report rows; it never repairs data.  Each
check is a set of rules compiled into ONE aggregate over its table (all rules
of a table fused into a single scan), then reshaped into rows of
``(check_name, issue_count, status)``.  Status is PASS when nothing is wrong,
otherwise FAIL (or WARN for rules that flag something worth a look but not an
error).  Suites union several checks under a ``category`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegralType, NumericType,
    StringType, StructType, TimestampType,
)

from creaseflow import rules, schemas
from creaseflow.functions import flags, labels
from creaseflow.functions.rates import count_if, sum_long
from creaseflow.operators.cleaning import distinct_deliveries, repartition_by_match
from creaseflow.operators.profiling import side_by_side

REPORT_COLUMNS = ["check_name", "issue_count", "status"]


@dataclass
class Rule:
    name: str
    issue: Column  # an aggregate expression giving the number of issues
    severity: str = "FAIL"


def status(issue: Column, severity: str = "FAIL") -> Column:
    return F.when(issue == 0, F.lit("PASS")).otherwise(F.lit(severity))


def run_rules(df: DataFrame, rule_list: list[Rule]) -> DataFrame:
    """Evaluate every rule in one aggregate over ``df``; one report row per rule."""
    row = df.agg(*[r.issue.cast("long").alias(f"__i{k}") for k, r in enumerate(rule_list)])
    return from_row(row, [(r.name, f"__i{k}", r.severity) for k, r in enumerate(rule_list)])


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def from_row(row: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
    """Reshape a one-row frame into report rows: (check name, column, severity).

    One ``stack`` expression unpivots all items at once.
    """
    args = ", ".join(f"{_sql_text(name)}, CAST(`{col}` AS BIGINT), {_sql_text(sev)}" for name, col, sev in items)
    out = row.selectExpr(f"stack({len(items)}, {args}) AS (check_name, issue_count, __sev)")
    return out.selectExpr("check_name", "issue_count",
                          "CASE WHEN issue_count = 0 THEN 'PASS' ELSE __sev END AS status")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def with_category(report: DataFrame, category: str) -> DataFrame:
    return report.select(F.lit(category).alias("category"), *report.columns)


# ------------------------------------------------------------- schema

def type_class(dt) -> str:
    if isinstance(dt, IntegralType):
        return "integer"
    if isinstance(dt, (DoubleType, FloatType, DecimalType)):
        return "floating"
    if isinstance(dt, (DateType, TimestampType)):
        return "date"
    if isinstance(dt, BooleanType):
        return "boolean"
    if isinstance(dt, StringType):
        return "string"
    return dt.simpleString()


def schema_findings(actual: StructType, expected: StructType) -> dict:
    """Missing / extra columns, order and type-class mismatches (metadata only)."""
    a = [f.name for f in actual.fields]
    e = [f.name for f in expected.fields]
    missing = sorted(set(e) - set(a))
    extra = sorted(set(a) - set(e))
    shared_a = [c for c in a if c in set(e)]
    shared_e = [c for c in e if c in set(a)]
    at = {f.name: type_class(f.dataType) for f in actual.fields}
    et = {f.name: type_class(f.dataType) for f in expected.fields}
    mism = sum(1 for c in shared_e if at[c] != et[c])
    ok = not missing and not extra and shared_a == shared_e and mism == 0
    return {
        "missing_columns": ", ".join(missing), "extra_columns": ", ".join(extra),
        "order_matches": shared_a == shared_e, "type_mismatches": mism, "status": "PASS" if ok else "FAIL",
    }


def check_schema(spark: SparkSession, tables: dict[str, DataFrame], declared: dict[str, StructType] | None = None) -> DataFrame:
    """Compare each table's columns, order and type classes with its declared schema."""
    declared = declared or schemas.CLEAN_SCHEMAS
    rows = [dict(table_name=name, **schema_findings(df.schema, declared[name])) for name, df in tables.items()]
    schema = "table_name string, missing_columns string, extra_columns string, order_matches boolean, " \
             "type_mismatches long, status string"
    return spark.createDataFrame(rows, schema)


def check_blank_strings(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        rep = run_rules(df, [Rule(c, count_if(F.col(c).rlike(labels.BLANK))) for c in cols])
        parts.append(rep.select(F.lit(name).alias("table_name"), F.col("check_name").alias("column_name"),
                                "issue_count", "status"))
    return union_all(parts)


def _outside(c: str, allowed: list) -> Column:
    """Distinct non-null values of ``c`` outside ``allowed``."""
    return F.countDistinct(F.when(~F.col(c).isin(allowed), F.col(c)))


def _symmetric_difference(c: str, expected: list) -> Column:
    """Size of the symmetric difference between the observed and expected value sets."""
    seen_expected = F.countDistinct(F.when(F.col(c).isin(expected), F.col(c)))
    return _outside(c, expected) + (F.lit(len(set(expected))) - seen_expected)


def match_domain_rules(seasons: list[str] | None = None) -> list[Rule]:
    seasons = seasons or rules.SEASON_LABELS
    return [
        Rule("match_type", _outside("match_type", rules.MATCH_TYPES)),
        Rule("result", _outside("result", rules.RESULTS)),
        Rule("toss_decision", _symmetric_difference("toss_decision", rules.TOSS_DECISIONS)),
        Rule("super_over", _symmetric_difference("super_over", rules.SUPER_OVER_FLAGS)),
        Rule("season_standard", _symmetric_difference("season_standard", seasons)),
    ]


def delivery_domain_rules() -> list[Rule]:
    return [
        Rule("extras_type", _outside("extras_type", rules.EXTRAS_TYPES)),
        Rule("dismissal_kind", _outside("dismissal_kind", rules.DISMISSAL_KINDS)),
        Rule("is_wicket", _outside("is_wicket", [0, 1])),
    ]


def check_domains(clean_matches: DataFrame, clean_deliveries: DataFrame,
                  seasons: list[str] | None = None) -> DataFrame:
    return run_rules(clean_matches, match_domain_rules(seasons)).unionByName(
        run_rules(clean_deliveries, delivery_domain_rules()))


def key_counts(df: DataFrame, key: list[str], table_name: str, copies: str | None = None) -> DataFrame:
    """Rows with a null in their key, and rows beyond the first of each key; column ``copies`` counts a row several times."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    groups = df.groupBy(*key).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("__rows"))
    row = groups.agg(
        F.coalesce(sum_long(F.when(any_null, F.col("__rows"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(sum_long(F.when(~any_null, F.col("__rows") - 1)), F.lit(0)).alias("duplicate_key_rows"),
    )
    return row.select(F.lit(table_name).alias("table_name"), "null_key_rows", "duplicate_key_rows").withColumn(
        "status", F.when((F.col("null_key_rows") == 0) & (F.col("duplicate_key_rows") == 0), "PASS").otherwise("FAIL"))


def check_keys(tables: dict[str, tuple]) -> DataFrame:
    """Null and repeated keys of tables given as (rows, key), or as (rows, key, column that counts copies)."""
    return union_all([key_counts(df, key, name, *copies) for name, (df, key, *copies) in tables.items()])


def check_references(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    parents = raw_matches.select(F.col("id").alias("match_id")).filter("match_id is not null").distinct()
    orphan_rows = raw_deliveries.join(parents, "match_id", "left_anti")
    child_ids = raw_deliveries.select("match_id").filter("match_id is not null").distinct()
    a = orphan_rows.agg(F.countDistinct("match_id").cast("long").alias("ids"),
                        F.count(F.lit(1)).cast("long").alias("rows"))
    b = parents.join(child_ids, "match_id", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("childless"))
    return from_row(side_by_side(a, b), [
        ("orphan_match_ids", "ids", "FAIL"),
        ("orphan_delivery_rows", "rows", "FAIL"),
        ("matches_without_deliveries", "childless", "WARN"),
    ])


def _match_teams(clean_matches: DataFrame) -> DataFrame:
    return clean_matches.select("match_id", F.col("team1_standard").alias("__t1"),
                                F.col("team2_standard").alias("__t2"))


def _member(c: Column, a: Column, b: Column) -> Column:
    return flags.is_true(c == a) | flags.is_true(c == b)


def check_participants(clean_matches: DataFrame, clean_deliveries: DataFrame, allow_null_toss: bool = False) -> DataFrame:
    d = clean_deliveries.join(_match_teams(clean_matches), "match_id", "left")
    t1, t2 = F.col("__t1"), F.col("__t2")
    bat, bowl = F.col("batting_team_standard"), F.col("bowling_team_standard")
    dr = d.agg(
        count_if(~_member(bat, t1, t2)).alias("bat"),
        count_if(~_member(bowl, t1, t2)).alias("bowl"),
        count_if(flags.is_true(bat == bowl)).alias("same"),
    )
    m = clean_matches
    a, b = F.col("team1_standard"), F.col("team2_standard")
    toss, win = F.col("toss_winner_standard"), F.col("winner_standard")
    toss_bad = ~_member(toss, a, b)
    if allow_null_toss:
        toss_bad = toss_bad & toss.isNotNull()
    mr = m.agg(
        count_if(toss_bad).alias("toss"),
        count_if(win.isNotNull() & ~_member(win, a, b)).alias("win"),
        count_if(flags.is_true(a == b)).alias("diff"),
    )
    return from_row(side_by_side(dr, mr), [
        ("batting_team_in_match", "bat", "FAIL"),
        ("bowling_team_in_match", "bowl", "FAIL"),
        ("toss_winner_is_participant", "toss", "FAIL"),
        ("winner_is_participant", "win", "FAIL"),
        ("participants_differ", "diff", "FAIL"),
        ("delivery_teams_differ", "same", "FAIL"),
    ])


def check_team_sets(clean_matches: DataFrame, clean_deliveries: DataFrame) -> DataFrame:
    per_match = clean_deliveries.groupBy("match_id").agg(
        F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set(
            F.array("batting_team_standard", "bowling_team_standard")))))).alias("__seen")
    )
    expected = clean_matches.select(
        "match_id",
        F.array_sort(F.array_distinct(F.array_compact(F.array("team1_standard", "team2_standard")))).alias("__exp"),
    )
    j = per_match.join(expected, "match_id", "left")
    return run_rules(j, [Rule("per_match_team_sets_agree",
                              count_if(~flags.is_true(F.col("__seen") == F.col("__exp"))))])


def check_mappings(clean_matches: DataFrame, clean_deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    teams = labels.alias_table(aliases, "team")
    venues = labels.alias_table(aliases, "venue")
    cities = labels.alias_table(aliases, "city")
    team_pairs_m = {"team1_raw": "team1_standard", "team2_raw": "team2_standard",
                    "toss_winner_raw": "toss_winner_standard", "winner_raw": "winner_standard"}
    team_pairs_d = {"batting_team_raw": "batting_team_standard", "bowling_team_raw": "bowling_team_standard"}

    def expected(df: DataFrame, lookup: DataFrame, pairs: dict[str, str]) -> DataFrame:
        return labels.standardize(df, lookup, {raw: f"__exp_{raw}" for raw in pairs})

    def mismatches(pairs: dict[str, str], only_non_null_raw: bool = False) -> Column:
        total = F.lit(0)
        for raw, std in pairs.items():
            bad = ~F.col(std).eqNullSafe(F.col(f"__exp_{raw}"))
            if only_non_null_raw:
                bad = bad & F.col(raw).isNotNull()
            total = total + count_if(bad)
        return total

    retired_teams = teams.select(F.col("raw_value").alias("__retired"))
    retired_cities = cities.select(F.col("raw_value").alias("__retired"))

    def retired_count(df: DataFrame, cols: list[str], retired: DataFrame) -> DataFrame:
        cells = df.select(F.explode(F.array(*cols)).alias("__v"))
        return cells.join(retired, cells["__v"] == retired["__retired"], "left_semi") \
            .agg(F.count(F.lit(1)).cast("long").alias("n"))

    m = expected(clean_matches, teams, team_pairs_m)
    m = expected(m, venues, {"venue_raw": "venue_standard"})
    m = expected(m, cities, {"city_raw": "city_standard"})
    mr = m.agg(
        mismatches(team_pairs_m).alias("__team_m"),
        mismatches({"venue_raw": "venue_standard"}).alias("venue"),
    )
    # city: compare only where the raw city exists (fills are checked separately)
    cr = m.agg(mismatches({"city_raw": "city_standard"}, only_non_null_raw=True).alias("city"))
    dr = expected(clean_deliveries, teams, team_pairs_d).agg(mismatches(team_pairs_d).alias("__team_d"))
    rt_m = retired_count(clean_matches, list(team_pairs_m.values()), retired_teams).withColumnRenamed("n", "__rt_m")
    rt_d = retired_count(clean_deliveries, list(team_pairs_d.values()), retired_teams).withColumnRenamed("n", "__rt_d")
    rc = retired_count(clean_matches, ["city_standard"], retired_cities).withColumnRenamed("n", "rc")
    row = side_by_side(mr, cr, dr, rt_m, rt_d, rc).select(
        (F.col("__team_m") + F.col("__team_d")).alias("team"), "venue", "city",
        (F.col("__rt_m") + F.col("__rt_d")).alias("rt"), "rc",
    )
    return from_row(row, [
        ("team_mapping", "team", "FAIL"), ("venue_mapping", "venue", "FAIL"), ("city_mapping", "city", "FAIL"),
        ("retired_team_labels", "rt", "FAIL"), ("retired_city_labels", "rc", "FAIL"),
    ])


def check_city_fills(clean_matches: DataFrame, fills: DataFrame) -> DataFrame:
    f = fills.select(F.col("venue").alias("__venue"), F.col("city").alias("__city"))
    m = clean_matches.filter(F.col("city_raw").isNull()).select("venue_standard", "city_standard")
    per_venue = f.join(m, f["__venue"] == m["venue_standard"], "left").groupBy("__venue").agg(
        F.count("venue_standard").cast("long").alias("fills"),
        count_if(F.col("venue_standard").isNotNull() & ~F.col("city_standard").eqNullSafe(F.col("__city")))
        .alias("issue_count"),
    ).select(F.concat(F.lit("fill:"), F.col("__venue")).alias("check_name"), "fills", "issue_count")
    missing = clean_matches.agg(count_if(F.col("city_standard").isNull()).alias("issue_count")).select(
        F.lit("city_standard_not_null").alias("check_name"), F.lit(None).cast("long").alias("fills"), "issue_count")
    return per_venue.unionByName(missing).withColumn("status", status(F.col("issue_count")))


def venue_city_conflicts(clean_matches: DataFrame) -> DataFrame:
    g = clean_matches.filter(F.col("venue_standard").isNotNull() & F.col("city_standard").isNotNull()) \
        .groupBy(F.col("venue_standard").alias("venue")).agg(F.sort_array(F.collect_set("city_standard")).alias("cities"))
    return g.filter(F.size("cities") > 1).select("venue", F.size("cities").cast("long").alias("city_count"), "cities")


def season_end_year(label: Column) -> Column:
    """End year of a split label 'YYYY/YY' (next century when YY < start's last two digits)."""
    start = F.substring(label, 1, 4).try_cast("int")
    yy = F.substring(label, 6, 2).try_cast("int")
    base = F.floor(start / 100).cast("int") * 100 + yy
    return F.when(yy < start % 100, base + 100).otherwise(base)


def year_fits_season(year: Column, label: Column) -> Column:
    single = label.rlike(r"^[0-9]{4}$")
    split = label.rlike(r"^[0-9]{4}/[0-9]{2}$")
    start = F.substring(label, 1, 4).try_cast("int")
    return flags.is_true(
        F.when(single, year == start).when(split, (year == start) | (year == season_end_year(label)))
        .otherwise(F.lit(False))
    )


def check_seasons_and_dates(clean_matches: DataFrame) -> DataFrame:
    d = F.col("match_date")
    parts = (
        count_if(~F.col("match_year").eqNullSafe(F.year(d).cast("long")))
        + count_if(~F.col("match_month").eqNullSafe(F.month(d).cast("long")))
        + count_if(~F.col("match_day").eqNullSafe(F.dayofmonth(d).cast("long")))
    )
    return run_rules(clean_matches, [
        Rule("match_date_not_null", count_if(d.isNull())),
        Rule("season_label_preserved",
             count_if(~F.col("season_standard").eqNullSafe(labels.strip_outer_space("season_raw")))),
        Rule("season_start_year",
             count_if(~F.col("season_start_year").eqNullSafe(
                 F.substring("season_standard", 1, 4).try_cast("long")))),
        Rule("calendar_parts", parts),
        Rule("match_year_fits_season",
             count_if(d.isNotNull() & ~year_fits_season(F.year(d), F.col("season_standard")))),
    ])


RUN_COLUMNS = ["batsman_runs", "extra_runs", "total_runs"]


def arithmetic_rules() -> list[Rule]:
    neg = sum((count_if(F.col(c) < 0) for c in RUN_COLUMNS), F.lit(0))
    return [
        Rule("runs_non_negative", neg),
        Rule("total_equals_parts",
             count_if(~flags.is_true(F.col("total_runs") == F.col("batsman_runs") + F.col("extra_runs")))),
    ]


def sent_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """The distinct raw deliveries, with the same columns for every check, so that a suite of checks shuffles them once."""
    return distinct_deliveries(raw_deliveries, [*DELIVERY_KEY, *RUN_COLUMNS, *DELIVERY_NULL_TWINS])


def kept_keys(clean_deliveries: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """The keys of the clean deliveries, in the same parts as ``sent_deliveries``, so that comparing both shuffles neither again."""
    return repartition_by_match(clean_deliveries.select(*DELIVERY_KEY), like=raw_deliveries)


def check_run_arithmetic(clean_deliveries: DataFrame, raw_deliveries: DataFrame | None = None) -> DataFrame:
    """Non-negative runs, total = batter + extras, and (with ``raw_deliveries``) totals equal to the raw feed."""
    own = run_rules(clean_deliveries, arithmetic_rules())
    if raw_deliveries is None:
        return own
    c = clean_deliveries.agg(*[F.sum(x).alias(f"__c_{x}") for x in RUN_COLUMNS])
    r = sent_deliveries(raw_deliveries).agg(*[F.sum(x).alias(f"__r_{x}") for x in RUN_COLUMNS])
    diff = sum((F.when(F.col(f"__c_{x}").eqNullSafe(F.col(f"__r_{x}")), 0).otherwise(1) for x in RUN_COLUMNS),
               F.lit(0))
    return own.unionByName(from_row(side_by_side(c, r).withColumn("raw", diff), [("totals_equal_raw", "raw", "FAIL")]))


def check_targets(clean_matches: DataFrame, clean_deliveries: DataFrame) -> DataFrame:
    first = clean_deliveries.filter(F.col("inning") == 1).groupBy("match_id").agg(
        F.sum("total_runs").alias("__first"))
    e = clean_matches.filter(F.col("target_runs").isNotNull() & F.col("method").isNull()) \
        .join(first, "match_id", "inner")
    row = e.agg(F.count(F.lit(1)).cast("long").alias("eligible_matches"),
                count_if(F.col("target_runs") != F.col("__first") + 1).alias("issue_count"))
    return row.select(F.lit("target_equals_first_innings_plus_one").alias("check_name"), "eligible_matches",
                      "issue_count", status(F.col("issue_count")).alias("status"))


def wicket_rules() -> list[Rule]:
    w, p, k = F.col("is_wicket"), F.col("player_dismissed"), F.col("dismissal_kind")
    return [
        Rule("wicket_flag_binary", _outside("is_wicket", [0, 1])),
        Rule("wicket_has_player", count_if((w == 1) & p.isNull())),
        Rule("wicket_has_kind", count_if((w == 1) & k.isNull())),
        Rule("player_implies_wicket", count_if(p.isNotNull() & ~flags.is_true(w == 1))),
        Rule("no_dismissal_without_wicket", count_if((w == 0) & (p.isNotNull() | k.isNotNull()))),
    ]


def check_wickets(clean_deliveries: DataFrame) -> DataFrame:
    return run_rules(clean_deliveries, wicket_rules())


def fielder_rules() -> list[Rule]:
    k, f = F.col("dismissal_kind"), F.col("fielder")
    return [
        Rule("fielder_required", count_if(flags.in_list(k, rules.FIELDER_REQUIRED_KINDS) & f.isNull())),
        Rule("fielder_not_allowed", count_if(f.isNotNull() & ~flags.in_list(k, rules.FIELDER_ALLOWED_KINDS))),
        Rule("run_out_without_fielder", count_if((k == "run out") & f.isNull()), "WARN"),
    ]


def check_fielders(clean_deliveries: DataFrame) -> DataFrame:
    return run_rules(clean_deliveries, fielder_rules())


def legality_rules() -> list[Rule]:
    legal = F.col("is_legal_delivery")
    return [
        Rule("legal_flag_follows_extras", count_if(~legal.eqNullSafe(flags.is_legal()))),
        Rule("legal_ball_matches_flag", count_if(~F.col("legal_ball").eqNullSafe(flags.flag(flags.is_true(legal))))),
        Rule("illegal_reconciles",
             F.abs(count_if(flags.is_wide() | flags.is_no_ball()) - count_if(~flags.is_true(legal)))),
        Rule("other_extras_legal",
             count_if(flags.in_list("extras_type", rules.EXTRAS_NOT_CONCEDED) & ~flags.is_true(legal))),
    ]


def check_legal_deliveries(clean_deliveries: DataFrame, raw_deliveries: DataFrame | None = None) -> DataFrame:
    """Legality flag, its 0/1 twin, illegal = wides + no-balls, and (with raw rows) balls above six kept."""
    own = run_rules(clean_deliveries, legality_rules())
    if raw_deliveries is None:
        return own
    c = clean_deliveries.agg(count_if(F.col("ball") > 6).alias("__c6"))
    r = sent_deliveries(raw_deliveries).agg(count_if(F.col("ball") > 6).alias("__r6"))
    row = side_by_side(c, r).withColumn("above", F.abs(F.col("__c6") - F.col("__r6")))
    return own.unionByName(from_row(row, [("ball_above_6_preserved", "above", "FAIL")]))


def check_outcomes(clean_matches: DataFrame) -> DataFrame:
    res, win, margin = F.col("result"), F.col("winner_standard"), F.col("result_margin")
    no_result = flags.is_true(res == "no result")
    decided = flags.is_decided()
    tie_or_nr = flags.in_list(res, ["tie", "no result"])
    return run_rules(clean_matches, [
        Rule("decided_have_winner", count_if(~no_result & win.isNull())),
        Rule("no_result_has_no_winner", count_if(no_result & win.isNotNull())),
        Rule("margin_only_when_meaningful", count_if(decided & margin.isNull()) + count_if(tie_or_nr & margin.isNotNull())),
        Rule("tie_iff_super_over",
             count_if(flags.is_true(res == "tie") != flags.is_true(F.col("super_over") == "Y"))),
        Rule("method_null_or_dl", count_if(F.col("method").isNotNull() & (F.col("method") != "D/L"))),
        Rule("super_over_domain", _outside("super_over", rules.SUPER_OVER_FLAGS)),
    ])


MATCH_NULL_TWINS = {"winner": "winner_standard", "player_of_match": "player_of_match",
                    "result_margin": "result_margin", "method": "method"}
DELIVERY_NULL_TWINS = {c: c for c in ["extras_type", "player_dismissed", "dismissal_kind", "fielder"]}
DELIVERY_KEY = ["match_id", "inning", "over", "ball"]


def check_data_loss(raw_matches: DataFrame, raw_deliveries: DataFrame,
                    clean_matches: DataFrame, clean_deliveries: DataFrame) -> DataFrame:
    rm = raw_matches.distinct()
    rd = sent_deliveries(raw_deliveries)
    raw_ids = rm.select(F.col("id").alias("match_id")).distinct()
    clean_ids = clean_matches.select("match_id").distinct()
    id_diff = raw_ids.join(clean_ids, "match_id", "left_anti").unionByName(
        clean_ids.join(raw_ids, "match_id", "left_anti")).agg(F.count(F.lit(1)).cast("long").alias("ids"))
    # how many more rows one side has of each key than the other
    kept = kept_keys(clean_deliveries, raw_deliveries)
    both = rd.select(*DELIVERY_KEY, F.lit(1).alias("n")).unionByName(kept.select(*DELIVERY_KEY, F.lit(-1).alias("n")))
    key_diff = both.groupBy(*DELIVERY_KEY).agg(F.sum("n").alias("n")).agg(F.coalesce(sum_long(F.abs("n")), F.lit(0)).alias("keys"))
    rs = rd.agg(*[F.sum(c).alias(f"__r_{c}") for c in RUN_COLUMNS],
                *[count_if(F.col(c).isNull()).alias(f"__rn_{c}") for c in DELIVERY_NULL_TWINS])
    cs = clean_deliveries.agg(*[F.sum(c).alias(f"__c_{c}") for c in RUN_COLUMNS],
                              *[count_if(F.col(c).isNull()).alias(f"__cn_{c}") for c in DELIVERY_NULL_TWINS.values()])
    rmn = rm.agg(*[count_if(F.col(c).isNull()).alias(f"__rn_{c}") for c in MATCH_NULL_TWINS])
    cmn = clean_matches.agg(*[count_if(F.col(c).isNull()).alias(f"__cn_{c}") for c in MATCH_NULL_TWINS.values()])
    row = side_by_side(id_diff, key_diff, rs, cs, rmn, cmn)
    runs = sum((F.when(F.col(f"__r_{c}").eqNullSafe(F.col(f"__c_{c}")), 0).otherwise(1) for c in RUN_COLUMNS),
               F.lit(0))
    pairs = list(MATCH_NULL_TWINS.items()) + list(DELIVERY_NULL_TWINS.items())
    nulls = sum((F.when(F.col(f"__rn_{r}") == F.col(f"__cn_{c}"), 0).otherwise(1) for r, c in pairs), F.lit(0))
    row = row.withColumns({"runs": runs, "nulls": nulls})
    return from_row(row, [
        ("match_keys_preserved", "ids", "FAIL"), ("delivery_keys_preserved", "keys", "FAIL"),
        ("run_totals_preserved", "runs", "FAIL"), ("nulls_preserved", "nulls", "FAIL"),
    ])


# ------------------------------------------------------------ summaries

def check_null_policy(summaries: dict[str, DataFrame], nullable: dict[str, list[str]] | None = None) -> DataFrame:
    nullable = nullable or rules.NULLABLE_SUMMARY_COLUMNS
    parts = []
    for name, df in summaries.items():
        cols = df.columns
        row = df.agg(*[count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
        ok = set(nullable.get(name, []))
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"),
                            F.lit(c in ok).alias("__ok")) for i, c in enumerate(cols)]
        r = row.select(F.inline(F.array(*structs)))
        parts.append(r.select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("long"),
            F.when(~F.col("__ok") & (F.col("null_count") > 0), "FAIL").otherwise("PASS").alias("status"),
        ))
    return union_all(parts)


def check_ranges(summaries: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in summaries.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        rule_list = []
        for c in cols:
            bad = F.col(c) < 0
            if c.endswith("_percentage"):
                bad = bad | (F.col(c) > 100)
            rule_list.append(Rule(c, count_if(bad)))
        rep = run_rules(df, rule_list)
        parts.append(rep.select(F.lit(name).alias("table_name"), F.col("check_name").alias("column_name"),
                                "issue_count", "status"))
    return union_all(parts)


def status_summary(report: DataFrame) -> DataFrame:
    """PASS / WARN / FAIL counts per category, zero-filled."""
    s = F.col("status")
    return report.groupBy("category").agg(
        count_if(s == "PASS").alias("pass_count"),
        count_if(s == "WARN").alias("warn_count"),
        count_if(s == "FAIL").alias("fail_count"),
    )


def reconcile_totals(clean_matches: DataFrame, clean_deliveries: DataFrame, summaries: dict[str, DataFrame]) -> DataFrame:
    seasons = clean_matches.select("match_id", F.col("season_standard").alias("__season"))
    # only the sums of each match are joined to its season
    d = clean_deliveries.groupBy("match_id").agg(
        sum_long("total_runs").alias("e_runs"),
        sum_long("extra_runs").alias("e_extras"),
        sum_long("legal_ball").alias("e_legal"),
        sum_long("is_wicket").alias("e_wkts"),
        sum_long(F.when(F.col("batter").isNotNull(), F.col("batsman_runs"))).alias("e_bat_runs"),
        count_if(flags.is_bowler_wicket()).alias("e_bowl_wkts"),
        sum_long(flags.runs_conceded()).alias("e_conceded"),
    ).join(seasons, "match_id", "left")
    has_season = F.col("__season").isNotNull()
    exp = d.agg(
        *(sum_long(c).alias(c) for c in ("e_runs", "e_extras", "e_legal", "e_wkts", "e_bat_runs", "e_conceded")),
        F.coalesce(sum_long("e_bowl_wkts"), F.lit(0)).alias("e_bowl_wkts"),
        sum_long(F.when(has_season, F.col("e_runs"))).alias("e_team_runs"),
        F.coalesce(sum_long(F.when(has_season, F.col("e_bowl_wkts"))), F.lit(0)).alias("e_team_wkts"),
    )
    inn = summaries["innings_summary"].agg(
        sum_long("total_runs").alias("a_inn_runs"), sum_long("extra_runs").alias("a_inn_extras"),
        sum_long("legal_balls").alias("a_inn_legal"), sum_long("wickets").alias("a_inn_wkts"))
    mat = summaries["match_summary"].agg(sum_long("match_total_runs").alias("a_match_runs"))
    team = summaries["team_season_summary"].agg(
        sum_long("total_runs_scored").alias("a_scored"), sum_long("total_runs_conceded").alias("a_conceded_t"),
        sum_long("total_wickets_taken").alias("a_team_wkts"))
    bat = summaries["batting_summary"].agg(sum_long("runs").alias("a_bat_runs"))
    bowl = summaries["bowling_summary"].agg(
        sum_long("wickets").alias("a_bowl_wkts"), sum_long("runs_conceded").alias("a_bowl_conceded"),
        sum_long("legal_balls").alias("a_bowl_legal"))
    row = side_by_side(exp, inn, mat, team, bat, bowl)
    pairs = [
        ("innings_total_runs", "e_runs", "a_inn_runs"), ("match_total_runs", "e_runs", "a_match_runs"),
        ("innings_extra_runs", "e_extras", "a_inn_extras"), ("innings_legal_balls", "e_legal", "a_inn_legal"),
        ("innings_wickets", "e_wkts", "a_inn_wkts"), ("team_runs_scored", "e_team_runs", "a_scored"),
        ("team_runs_conceded", "e_team_runs", "a_conceded_t"), ("team_wickets_taken", "e_team_wkts", "a_team_wkts"),
        ("batting_runs", "e_bat_runs", "a_bat_runs"), ("bowling_wickets", "e_bowl_wkts", "a_bowl_wkts"),
        ("bowling_runs_conceded", "e_conceded", "a_bowl_conceded"), ("bowling_legal_balls", "e_legal", "a_bowl_legal"),
    ]
    structs = [F.struct(F.lit(n).alias("check_name"), F.col(e).cast("long").alias("expected"),
                        F.col(a).cast("long").alias("actual")) for n, e, a in pairs]
    out = row.select(F.inline(F.array(*structs)))
    return out.withColumn("status", F.when(F.col("expected").eqNullSafe(F.col("actual")), "PASS").otherwise("FAIL"))


def _differs(stored: str, recomputed: Column) -> Column:
    return ~F.round(F.col(stored), 10).eqNullSafe(F.round(recomputed, 10))


def check_formulas(summaries: dict[str, DataFrame]) -> DataFrame:
    from creaseflow.functions.rates import safe_rate

    inn = run_rules(summaries["innings_summary"], [
        Rule("run_rate", count_if(_differs("run_rate", safe_rate("total_runs", "legal_balls", 6)))),
        Rule("illegal_equals_recorded_minus_legal",
             count_if(~flags.is_true(F.col("illegal_deliveries") == F.col("recorded_deliveries") - F.col("legal_balls")))),
    ])
    team = run_rules(summaries["team_season_summary"], [
        Rule("win_percentage", count_if(_differs("win_percentage", safe_rate("wins", "decided_matches", 100)))),
        Rule("toss_to_match_win_percentage", count_if(_differs(
            "toss_to_match_win_percentage", safe_rate("toss_match_wins", "toss_decided_matches", 100)))),
        Rule("decided_equals_wins_plus_losses",
             count_if(~flags.is_true(F.col("decided_matches") == F.col("wins") + F.col("losses")))),
    ])
    bat = run_rules(summaries["batting_summary"], [
        Rule("strike_rate", count_if(_differs("strike_rate", safe_rate("runs", "balls_faced", 100)))),
        Rule("batting_average", count_if(_differs("batting_average", safe_rate("runs", "dismissals")))),
        Rule("boundary_percentage", count_if(_differs("boundary_percentage", safe_rate("boundary_runs", "runs", 100)))),
        Rule("batting_dot_ball_percentage",
             count_if(_differs("dot_ball_percentage", safe_rate("dot_balls", "balls_faced", 100)))),
        Rule("boundary_runs_identity",
             count_if(~flags.is_true(F.col("boundary_runs") == 4 * F.col("fours") + 6 * F.col("sixes")))),
    ])
    bowl = run_rules(summaries["bowling_summary"], [
        Rule("economy_rate", count_if(_differs("economy_rate", safe_rate("runs_conceded", "legal_balls", 6)))),
        Rule("bowling_dot_ball_percentage",
             count_if(_differs("dot_ball_percentage", safe_rate("dot_balls", "legal_balls", 100)))),
    ])
    match = run_rules(summaries["match_summary"], [
        Rule("no_invented_outcome", count_if(~flags.is_decided()
                                             & (F.col("losing_team").isNotNull() | F.col("win_margin_type").isNotNull()))),
    ])
    return union_all([inn, team, bat, bowl, match])


def _from_source_runs(column: str) -> bool:
    """Runs, margins and rates of runs are as good as the feed: a negative one is a slip of the source."""
    return any(word in column for word in ("runs", "run_rate", "margin", "economy", "strike_rate", "average", "boundary_percentage"))


def row_constraints(table: str) -> list[Rule]:
    """CHECKs of one summary table that compare columns with each other; null operands pass."""
    c = F.col
    broken = {
        "match_summary": [
            Rule("check:opponents_differ", count_if(c("team1") == c("team2"))),
            Rule("check:toss_winner_plays", count_if(~c("toss_winner").isin(c("team1"), c("team2")))),
            Rule("check:winner_plays", count_if(~c("winning_team").isin(c("team1"), c("team2")))),
            Rule("check:deliveries_add_up",
                 count_if(c("match_recorded_deliveries") != c("match_legal_balls") + c("match_illegal_deliveries"))),
            # the feeds hold run slips, which are kept and reported
            Rule("check:runs_add_up",
                 count_if(c("match_total_runs") != c("match_batsman_runs") + c("match_extra_runs")), "WARN"),
        ],
        "innings_summary": [
            Rule("check:opponents_differ", count_if(c("batting_team") == c("bowling_team"))),
            Rule("check:deliveries_add_up", count_if(c("recorded_deliveries") != c("legal_balls") + c("illegal_deliveries"))),
            Rule("check:runs_add_up", count_if(c("total_runs") != c("batsman_runs") + c("extra_runs")), "WARN"),
        ],
        "team_season_summary": [
            Rule("check:outcomes_add_up",
                 count_if(c("matches_played") < c("wins") + c("losses") + c("ties") + c("no_results"))),
            # a match with a result outside the four known ones is none of them
            Rule("check:outcomes_known",
                 count_if(c("matches_played") > c("wins") + c("losses") + c("ties") + c("no_results")), "WARN"),
            Rule("check:decided_add_up", count_if(c("decided_matches") != c("wins") + c("losses"))),
        ],
        "batting_summary": [
            Rule("check:boundaries_add_up", count_if(c("boundary_runs") != 4 * c("fours") + 6 * c("sixes"))),
        ],
        "bowling_summary": [
            Rule("check:dots_are_legal", count_if(c("dot_balls") > c("legal_balls"))),
        ],
    }
    return broken.get(table, [])


def check_table_constraints(summaries: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL, CHECK, primary-key and foreign-key constraints of the published tables.

    Rows: (table_name, constraint_type, constraint_name, violations, status).
    A CHECK passes on null, as in SQL.  Primary keys, foreign keys and CHECKs
    FAIL; a NOT NULL violation outside the key is a WARN, because such nulls
    (a malformed source date, a rate over an empty denominator) are kept on
    purpose and reported rather than repaired.  So is a CHECK that only values of
    the source can break (an unknown result, negative runs).
    """
    parts = []
    for name, df in summaries.items():
        ok = set(rules.NULLABLE_SUMMARY_COLUMNS.get(name, []))
        key = set(schemas.TABLE_KEYS[name])
        rs = [Rule(f"not_null:{c}", count_if(F.col(c).isNull()), "FAIL" if c in key else "WARN")
              for c in df.columns if c not in ok]
        for f in df.schema.fields:
            if isinstance(f.dataType, NumericType):
                bad = F.col(f.name) < 0
                if f.name.endswith("_percentage"):
                    bad = bad | (F.col(f.name) > 100)
                rs.append(Rule(f"check:{f.name}", count_if(bad), "WARN" if _from_source_runs(f.name) else "FAIL"))
        if name == "match_summary":
            rs.append(Rule("check:result", count_if(~F.col("result").isin(rules.RESULTS)), "WARN"))
            rs.append(Rule("check:super_over", count_if(~F.col("super_over").isin(rules.SUPER_OVER_FLAGS)), "WARN"))
        rep = run_rules(df, rs + row_constraints(name))
        parts.append(rep.select(F.lit(name).alias("table_name"),
                                F.split("check_name", ":")[0].alias("constraint_type"),
                                F.split("check_name", ":")[1].alias("constraint_name"),
                                F.col("issue_count").alias("violations"), "status"))
        pk = key_counts(df, schemas.TABLE_KEYS[name], name)
        parts.append(pk.select("table_name", F.lit("primary_key").alias("constraint_type"),
                               F.lit(",".join(schemas.TABLE_KEYS[name])).alias("constraint_name"),
                               (F.col("null_key_rows") + F.col("duplicate_key_rows")).alias("violations"), "status"))
    matches = summaries["match_summary"].select("match_id").distinct()
    fk = summaries["innings_summary"].join(matches, "match_id", "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("violations"))
    parts.append(fk.select(F.lit("innings_summary").alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
                           F.lit("match_id -> match_summary").alias("constraint_name"), "violations",
                           status(F.col("violations")).alias("status")))
    return union_all(parts)


def check_baselines(clean_matches: DataFrame, clean_deliveries: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    expected = expected or {}
    m = clean_matches
    teams = m.select(F.explode(F.array("team1_standard", "team2_standard")).alias("t")).agg(
        F.countDistinct("t").cast("string").alias("standard_teams"))
    has_winner = F.col("winner_standard").isNotNull()
    mr = m.agg(
        F.count(F.lit(1)).cast("string").alias("match_rows"),
        F.countDistinct("venue_standard").cast("string").alias("standard_venues"),
        F.countDistinct("city_standard").cast("string").alias("standard_cities"),
        F.date_format(F.min("match_date"), "yyyy-MM-dd").alias("date_min"),
        F.date_format(F.max("match_date"), "yyyy-MM-dd").alias("date_max"),
        count_if(F.col("result") == "tie").cast("string").alias("ties"),
        count_if(F.col("result") == "no result").cast("string").alias("no_results"),
        F.round(F.lit(100.0) * count_if(has_winner & (F.col("toss_winner_standard") == F.col("winner_standard")))
                / F.nullif(count_if(has_winner), F.lit(0)), 1).cast("string").alias("toss_winner_won_pct"),
    )
    dr = clean_deliveries.agg(
        F.count(F.lit(1)).cast("string").alias("delivery_rows"),
        count_if(F.col("is_legal_delivery")).cast("string").alias("legal_deliveries"),
        count_if(~F.col("is_legal_delivery")).cast("string").alias("illegal_deliveries"),
    )
    measures = ["match_rows", "delivery_rows", "standard_teams", "standard_venues", "standard_cities", "date_min",
                "date_max", "ties", "no_results", "legal_deliveries", "illegal_deliveries", "toss_winner_won_pct"]
    row = side_by_side(mr, dr, teams)
    structs = [F.struct(F.lit(x).alias("measure"), F.lit(expected.get(x)).cast("string").alias("expected"),
                        F.col(x).alias("actual")) for x in measures]
    out = row.select(F.inline(F.array(*structs)))
    return out.withColumn("status", F.when(F.col("expected").isNull(), "WARN")
                          .when(F.col("expected").eqNullSafe(F.col("actual")), "PASS").otherwise("FAIL"))


# ---------------------------------------------------------------- suites

def downgrade(report: DataFrame, checks: list[str], to: str = "WARN") -> DataFrame:
    """Report the named checks' failures with a milder status (they do not block)."""
    return report.withColumn("status", F.when((F.col("status") == "FAIL") & F.col("check_name").isin(checks), to)
                             .otherwise(F.col("status")))


# Defects of the source feeds that cleaning preserves on purpose (bad dates become
# null, run slips and incomplete wicket rows are kept for audit).  The full audit
# reports them as FAIL; the pre-save gate reports them as WARN so they never block.
SOURCE_DEFECTS = [
    "match_type", "result", "extras_type", "dismissal_kind", "is_wicket", "match_date_not_null",
    "runs_non_negative", "total_equals_parts", "wicket_has_player", "wicket_has_kind",
    "player_implies_wicket", "no_dismissal_without_wicket", "city_standard_not_null", "season_label_known",
]


def rows_kept(raw: DataFrame, clean: DataFrame, raw_key: list[str], name: str) -> DataFrame:
    """How far the clean rows are from one for every key that the source sent."""
    sent = raw.select(*raw_key).distinct().agg(F.count(F.lit(1)).alias("sent"))
    row = side_by_side(sent, clean.agg(F.count(F.lit(1)).alias("kept")))
    return from_row(row.select(F.abs(F.col("sent") - F.col("kept")).alias("lost")), [(name, "lost", "FAIL")])


def clean_layer_gate(raw_matches: DataFrame, raw_deliveries: DataFrame, clean_matches: DataFrame,
                     clean_deliveries: DataFrame, aliases: DataFrame, fills: DataFrame,
                     seasons: list[str] | None = None) -> DataFrame:
    """The pre-save gate over the clean layer (category, check_name, issue_count, status).

    FAIL (blocking): unique keys, one clean row for every match and ball sent,
    participating teams present, winners and toss winners among the participants
    (a null toss winner is tolerated here; the full audit reports it), every
    delivery belonging to a match, alias maps and city fills applied, legality
    flags consistent.  WARN: the source defects in ``SOURCE_DEFECTS``.
    """
    keys = check_keys({
        "matches_clean": (clean_matches, ["match_id"]),
        "deliveries_clean": (clean_deliveries, DELIVERY_KEY),
    }).select(F.col("table_name").alias("check_name"),
              (F.col("null_key_rows") + F.col("duplicate_key_rows")).alias("issue_count"), "status")
    # every match-level and delivery-level row rule in one aggregate per table
    match_rules = [
        Rule("participating_teams_present",
             count_if(F.col("team1_standard").isNull()) + count_if(F.col("team2_standard").isNull())),
        Rule("match_date_not_null", count_if(F.col("match_date").isNull())),
        Rule("season_label_known", _outside("season_standard", seasons or rules.SEASON_LABELS)),
    ] + [r for r in match_domain_rules() if r.name in ("match_type", "result")]
    delivery_rules = legality_rules() + delivery_domain_rules() + arithmetic_rules() + wicket_rules()
    delivery_rules = [r for r in delivery_rules if r.name != "wicket_flag_binary"]
    known = clean_matches.select("match_id").distinct()
    orphans = clean_deliveries.select("match_id").distinct().join(known, "match_id", "left_anti")
    refs = run_rules(orphans, [Rule("every_delivery_has_a_match", F.count(F.lit(1)))])
    report = union_all([
        with_category(keys, "keys"),
        with_category(rows_kept(raw_matches, clean_matches, ["id"], "every_match_kept_once"), "rows"),
        with_category(rows_kept(raw_deliveries, clean_deliveries, DELIVERY_KEY, "every_delivery_kept_once"), "rows"),
        with_category(run_rules(clean_matches, match_rules), "matches"),
        with_category(run_rules(clean_deliveries, delivery_rules), "deliveries"),
        with_category(refs, "references"),
        with_category(check_participants(clean_matches, clean_deliveries, allow_null_toss=True), "participants"),
        with_category(check_mappings(clean_matches, clean_deliveries, aliases), "mappings"),
        with_category(check_city_fills(clean_matches, fills).drop("fills"), "city_fills"),
    ])
    return downgrade(report, SOURCE_DEFECTS)


def summary_rules(name: str, df: DataFrame, nullable: dict[str, list[str]] | None = None) -> list[Rule]:
    """Every row rule of one summary table: nulls, ranges and recomputed formulas.

    The rules are evaluated together in one aggregate per table.  A null in a
    non-nullable column is a FAIL in the grain key and a WARN elsewhere (such
    nulls come from source defects that cleaning preserves).
    """
    from creaseflow.functions.rates import safe_rate

    nullable = nullable or rules.NULLABLE_SUMMARY_COLUMNS
    ok, key = set(nullable.get(name, [])), set(schemas.TABLE_KEYS[name])
    out = [Rule(f"{name}.{c}.not_null", count_if(F.col(c).isNull()), "FAIL" if c in key else "WARN")
           for c in df.columns if c not in ok]
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            bad = F.col(f.name) < 0
            if f.name.endswith("_percentage"):
                bad = bad | (F.col(f.name) > 100)
            out.append(Rule(f"{name}.{f.name}.in_range", count_if(bad), "WARN" if _from_source_runs(f.name) else "FAIL"))
    formulas = {
        "innings_summary": [("run_rate", safe_rate("total_runs", "legal_balls", 6))],
        "team_season_summary": [("win_percentage", safe_rate("wins", "decided_matches", 100)),
                                ("toss_to_match_win_percentage",
                                 safe_rate("toss_match_wins", "toss_decided_matches", 100))],
        "batting_summary": [("strike_rate", safe_rate("runs", "balls_faced", 100)),
                            ("batting_average", safe_rate("runs", "dismissals")),
                            ("boundary_percentage", safe_rate("boundary_runs", "runs", 100)),
                            ("dot_ball_percentage", safe_rate("dot_balls", "balls_faced", 100))],
        "bowling_summary": [("economy_rate", safe_rate("runs_conceded", "legal_balls", 6)),
                            ("dot_ball_percentage", safe_rate("dot_balls", "legal_balls", 100))],
    }
    for col, expr in formulas.get(name, []):
        out.append(Rule(f"{name}.{col}.formula", count_if(_differs(col, expr))))
    identities = {
        "innings_summary": F.col("illegal_deliveries") == F.col("recorded_deliveries") - F.col("legal_balls"),
        "team_season_summary": F.col("decided_matches") == F.col("wins") + F.col("losses"),
        "batting_summary": F.col("boundary_runs") == 4 * F.col("fours") + 6 * F.col("sixes"),
    }
    if name in identities:
        out.append(Rule(f"{name}.identity", count_if(~flags.is_true(identities[name]))))
    if name == "match_summary":
        out.append(Rule("match_summary.no_invented_outcome", count_if(
            ~flags.is_decided() & (F.col("losing_team").isNotNull() | F.col("win_margin_type").isNotNull()))))
    return out


def summary_gate(clean_matches: DataFrame, clean_deliveries: DataFrame, summaries: dict[str, DataFrame]) -> DataFrame:
    """Validation of the five summaries before they are saved.

    FAIL (blocking): grain keys unique and complete, seasons and player names
    known to the clean layer, counts and percentages in range, totals
    reconciled, stored rates equal to their recomputation.  A null outside the
    grain keys (for example a match date the source sent malformed) is a WARN.
    """
    grains = union_all([
        key_counts(df, schemas.TABLE_KEYS[n], n).select(
            F.col("table_name").alias("check_name"),
            (F.col("null_key_rows") + F.col("duplicate_key_rows")).alias("issue_count"), "status")
        for n, df in summaries.items()
    ])
    row_rules = union_all([run_rules(df, summary_rules(n, df)) for n, df in summaries.items()])
    known_seasons = clean_matches.select(F.col("season_standard").alias("season")).distinct()
    membership = [
        summaries[n].select("season").join(known_seasons, "season", "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("issue_count"))
        .select(F.lit(f"{n}.season_known").alias("check_name"), "issue_count")
        for n in ["team_season_summary", "batting_summary", "bowling_summary"]
    ]
    for n, col in [("batting_summary", "batter"), ("bowling_summary", "bowler")]:
        names = clean_deliveries.select(F.col(col).alias("__name")).distinct()
        membership.append(summaries[n].select(F.col(col).alias("__name")).join(names, "__name", "left_anti")
                          .agg(F.count(F.lit(1)).cast("long").alias("issue_count"))
                          .select(F.lit(f"{n}.{col}_known").alias("check_name"), "issue_count"))
    members = union_all(membership).withColumn("status", status(F.col("issue_count")))
    totals = reconcile_totals(clean_matches, clean_deliveries, summaries).select(
        "check_name", F.when(F.col("status") == "PASS", 0).otherwise(1).cast("long").alias("issue_count"), "status")
    return union_all([
        with_category(grains, "grain"), with_category(row_rules, "rows"),
        with_category(members, "membership"), with_category(totals, "totals"),
    ])


class GateFailed(RuntimeError):
    """Raised when a gate reports at least one FAIL."""


def raise_on_fail(report: DataFrame, what: str, max_defects: int | None = None) -> DataFrame:
    """Raise if any row of the report is FAIL, or a WARN counts more than ``max_defects`` rows.

    The report is written once to the checkpoint folder and returned from there.
    """
    report = report.checkpoint()
    stops = F.col("status") == "FAIL"
    if max_defects is not None:
        stops = stops | ((F.col("status") == "WARN") & (F.col("issue_count") > max_defects))
    rows = report.filter(stops).collect()
    if rows:
        names = ", ".join(f"{r['check_name']}={r['issue_count']}" for r in rows)
        raise GateFailed(f"{what} failed: {names}")
    return report
