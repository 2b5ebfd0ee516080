"""The end-to-end pipeline: clean, gate, summarise, validate, publish.

::

    raw tables --clean--> staged clean layer --gate--> summaries
        --> staged summaries --summary gate + constraints + reconciliation--> commit

Everything is written into a new, not yet visible version folder; the commit
marker is written last, so readers switch to the new version at once and a
failed gate leaves the previous version current.  Writes and gates are the
only actions.  The summaries are built from the clean layer read back from
its staged files, which cuts the lineage there: a lost executor recomputes
from the stored clean layer, never from the raw feed.  Reconciliation runs on
the staged tables *before* the commit, so a version whose totals do not
reconcile is never published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseflow import schemas
from creaseflow.operators import quality, summaries, views
from creaseflow.operators.leaderboards import table_row_counts
from creaseflow.plans.layers import Layers, PublishedLayers
from creaseflow.plans.named_queries import QUERIES
from creaseflow.session import ensure_checkpoint_dir
from creaseflow.sources import exports, fs
from creaseflow.sources.versioned import VersionedStore

SUMMARY_TABLES = list(schemas.SUMMARY_SCHEMAS)
CLEAN_TABLES = list(schemas.CLEAN_SCHEMAS)
REPORT_TABLE = "quality_report"
#: Sums behind the batting summary, kept so that later loads can be added to them.
TOTALS_TABLE = "batting_totals"


class PublishRefused(RuntimeError):
    """The publish target holds objects this pipeline did not create."""


def stage_summaries(store: VersionedStore, version: str, matches: DataFrame, deliveries: DataFrame) -> dict[str, DataFrame]:
    """Build the five summaries into a staged version; the innings come first, as matches and teams are summed from them."""
    innings = store.stage_table(version, "innings_summary", summaries.innings_summary(matches, deliveries))
    totals = store.stage_table(version, TOTALS_TABLE, summaries.batting_totals(matches, deliveries))
    built = store.stage_many(version, {
        "match_summary": summaries.match_summary(matches, innings),
        "team_season_summary": summaries.team_season_summary(matches, innings),
        "batting_summary": summaries.batting_from_totals(totals),
        "bowling_summary": summaries.bowling_summary(matches, deliveries),
    })
    return {name: innings if name == "innings_summary" else built[name] for name in SUMMARY_TABLES}


def guard_target(spark: SparkSession, target: str) -> VersionedStore:
    store = VersionedStore(spark, target)
    unknown = [n for n in fs.list_names(spark, target) if not store.known_entry(n)]
    if unknown:
        raise PublishRefused(f"{target} holds objects this pipeline does not own: {unknown[:10]}")
    return store


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the five summaries and the four derived views as temp views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    views.team_overall(tables["team_season_summary"]).createOrReplaceTempView("v_team_overall")
    views.batting_career(tables["batting_summary"]).createOrReplaceTempView("v_batting_career")
    views.bowling_career(tables["bowling_summary"]).createOrReplaceTempView("v_bowling_career")
    views.toss_by_season(tables["match_summary"]).createOrReplaceTempView("v_toss_by_season")


def constraint_report(summaries: dict[str, DataFrame]) -> DataFrame:
    """The table constraints as rows of a gate (check_name, issue_count, status)."""
    return quality.check_table_constraints(summaries).select(
        F.concat_ws(":", "table_name", "constraint_type", "constraint_name").alias("check_name"),
        F.col("violations").alias("issue_count"), "status")


def publish_summaries(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                      clean_matches: DataFrame, clean_deliveries: DataFrame,
                      record: dict | None = None) -> DataFrame:
    """Stage the five summaries as a new version, check them, then publish all or nothing.

    Returns one row per published table with its row count.
    """
    ensure_checkpoint_dir(spark)
    store = guard_target(spark, target)
    version = store.next_version()
    staged = store.stage_many(version, {name: tables[name] for name in SUMMARY_TABLES})
    constraints = constraint_report(staged)
    totals = quality.reconcile_totals(clean_matches, clean_deliveries, staged).select(
        "check_name", F.when(F.col("status") == "PASS", 0).otherwise(1).cast("long").alias("issue_count"), "status")
    quality.raise_on_fail(constraints.unionByName(totals), "publish checks")
    store.commit(version, dict(record or {}, tables=SUMMARY_TABLES))
    register_views(spark, staged)
    return table_row_counts(staged)


def export_dashboard_files(spark: SparkSession, layers: Layers, folder: str) -> DataFrame:
    """Check the summaries, then write them as CSV files; defects of the source rows don't stop it."""
    tables = layers.summaries()
    gate = quality.summary_gate(layers.clean_matches, layers.clean_deliveries, tables)
    quality.raise_on_fail(gate, "summary gate")
    return exports.export_csv(spark, tables, folder)


def published_layers(spark: SparkSession, root: str, target: str) -> PublishedLayers:
    folder = VersionedStore(spark, target).folder()
    if folder is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return PublishedLayers(spark, root, folder)


def full_refresh(spark: SparkSession, root: str, target: str, max_defects: int | None = None) -> DataFrame:
    """Clean, gate, summarise, validate and publish; returns row counts of every table written.

    Everything is staged in a new version folder first; only when every gate
    passes is the version committed.  If any gate fails, nothing is committed
    and the previously published version stays current.

    Defects that come with the source rows (malformed dates, run slips, unknown
    results, missing cities) don't stop the job: each is a WARN in the version's
    ``quality_report`` with the number of rows it affects, unless that number
    exceeds ``max_defects``.  Lost, invented or repeated rows, wrong mappings and
    totals that don't reconcile always stop it.
    """
    ensure_checkpoint_dir(spark)
    layers = Layers(spark, root)
    store = guard_target(spark, target)
    version = store.next_version()
    # The gates run over the written tables, so every layer is computed once.
    clean = store.stage_many(version, {"matches_clean": layers.clean_matches, "deliveries_clean": layers.clean_deliveries})
    matches, deliveries = clean["matches_clean"], clean["deliveries_clean"]
    gate = quality.clean_layer_gate(layers.raw_matches, layers.raw_deliveries, matches, deliveries,
                                    layers.label_aliases, layers.city_fills)
    cleaned = quality.raise_on_fail(gate, "clean layer gate", max_defects)

    staged = stage_summaries(store, version, matches, deliveries)
    gate = quality.summary_gate(matches, deliveries, staged).unionByName(
        quality.with_category(constraint_report(staged), "constraints"))
    summarised = quality.raise_on_fail(gate, "summary gate", max_defects)
    store.stage_table(version, REPORT_TABLE, cleaned.unionByName(summarised).coalesce(1))
    store.commit(version, {"tables": CLEAN_TABLES + SUMMARY_TABLES, "loads": [version]})
    register_views(spark, staged)
    return table_row_counts({**clean, **staged})


def defects(spark: SparkSession, target: str) -> DataFrame:
    """The source defects of the published version: (category, check_name, issue_count), most frequent first."""
    report = VersionedStore(spark, target).read(REPORT_TABLE)
    return report.filter("status = 'WARN'").select("category", "check_name", "issue_count").orderBy(F.desc("issue_count"), "check_name")


def validate_published_tables(spark: SparkSession, layers: Layers, published: dict[str, DataFrame],
                              expected_rows: dict[str, int] | None = None,
                              anchors: dict[str, int] | None = None) -> DataFrame:
    """Post-publish checks: foreign key, row counts, anchors, cross-table totals, named queries run.

    Rows: (category, check_name, expected, actual, status).
    """
    expected_rows = expected_rows or {}
    anchors = anchors or {}
    parts = []
    fk = published["innings_summary"].join(published["match_summary"].select("match_id"), "match_id", "left_anti") \
        .agg(F.count(F.lit(1)).cast("long").alias("actual"))
    parts.append(fk.select(F.lit("foreign_key").alias("category"), F.lit("innings_summary.match_id").alias("check_name"),
                           F.lit(0).cast("long").alias("expected"), "actual"))
    counts = table_row_counts(published)
    exp_map = F.create_map(*[F.lit(x) for kv in expected_rows.items() for x in kv]) if expected_rows else None
    parts.append(counts.select(
        F.lit("row_counts").alias("category"), F.col("table_name").alias("check_name"),
        (F.element_at(exp_map, F.col("table_name")).cast("long") if exp_map is not None
         else F.lit(None).cast("long")).alias("expected"),
        F.col("row_count").alias("actual")))
    totals = quality.reconcile_totals(layers.clean_matches, layers.clean_deliveries, published)
    parts.append(totals.select(F.lit("cross_table_totals").alias("category"), "check_name", "expected", "actual"))
    from creaseflow.operators.leaderboards import reconciliation_totals
    rec = reconciliation_totals(published["match_summary"], published["innings_summary"], published["bowling_summary"])
    anchor_cols = ["matches", "total_runs", "batter_runs", "extras", "legal_balls", "bowler_credit_wickets"]
    parts.append(rec.select(F.inline(F.array(*[
        F.struct(F.lit("anchors").alias("category"), F.lit(c).alias("check_name"),
                 F.lit(anchors.get(c)).cast("long").alias("expected"), F.col(c).cast("long").alias("actual"))
        for c in anchor_cols]))))
    out = quality.union_all(parts)
    # every named query must plan and run; its row count is the evidence
    runs = [QUERIES[name](PublishedLayersView(layers, published)).agg(F.count(F.lit(1)).cast("long").alias("actual"))
            .select(F.lit("named_queries").alias("category"), F.lit(name).alias("check_name"),
                    F.lit(None).cast("long").alias("expected"), "actual")
            for name in QUERIES]
    out = out.unionByName(quality.union_all(runs))
    unknown = F.col("expected").isNull() & (F.col("category") != "named_queries")
    return out.withColumn("status", F.when(unknown, "WARN")
                          .when(F.col("expected") == F.col("actual"), "PASS")
                          .when(F.col("category") == "named_queries", "PASS").otherwise("FAIL"))


class PublishedLayersView(Layers):
    """Layers whose summaries are given DataFrames (for checks over a published version)."""

    def __init__(self, base: Layers, tables: dict[str, DataFrame]):
        super().__init__(base.spark, base.root)
        self.__dict__.update(tables)


def clean_layer_audit(spark: SparkSession, layers: Layers, fingerprint_paths: list[str] | None = None) -> DataFrame:
    """The full audit of raw and clean layers; rows (category, check_name, issue_count, status)."""
    from creaseflow.sources.fingerprints import file_fingerprints

    lm, ld = layers.clean_matches, layers.clean_deliveries
    rm, rd = layers.raw_matches, layers.raw_deliveries
    schema = quality.check_schema(spark, {"matches_clean": lm, "deliveries_clean": ld}).select(
        F.col("table_name").alias("check_name"),
        (F.length("missing_columns") + F.length("extra_columns") + F.col("type_mismatches")
         + F.when(F.col("order_matches"), 0).otherwise(1)).cast("long").alias("issue_count"), "status")
    blanks = quality.check_blank_strings({"matches_clean": lm, "deliveries_clean": ld}).select(
        F.concat_ws(".", "table_name", "column_name").alias("check_name"), "issue_count", "status")
    keys = quality.check_keys({
        "raw_matches": (rm, ["id"]), "raw_deliveries": (quality.sent_deliveries(rd), quality.DELIVERY_KEY, "copies"),
        "matches_clean": (lm, ["match_id"]), "deliveries_clean": (quality.kept_keys(ld, rd), quality.DELIVERY_KEY),
    }).select(F.col("table_name").alias("check_name"),
              (F.col("null_key_rows") + F.col("duplicate_key_rows")).alias("issue_count"), "status")
    parts = [
        quality.with_category(schema, "schema"),
        quality.with_category(blanks, "blank_strings"),
        quality.with_category(quality.check_domains(lm, ld), "domains"),
        quality.with_category(keys, "keys"),
        quality.with_category(quality.check_references(rm, rd), "references"),
        quality.with_category(quality.check_participants(lm, ld), "participants"),
        quality.with_category(quality.check_team_sets(lm, ld), "team_sets"),
        quality.with_category(quality.check_mappings(lm, ld, layers.label_aliases), "mappings"),
        quality.with_category(quality.check_city_fills(lm, layers.city_fills).drop("fills"), "city_fills"),
        quality.with_category(
            quality.venue_city_conflicts(lm).agg(F.count(F.lit(1)).cast("long").alias("issue_count")).select(
                F.lit("venue_has_one_city").alias("check_name"), "issue_count",
                quality.status(F.col("issue_count"), "WARN").alias("status")), "venue_cities"),
        quality.with_category(quality.check_seasons_and_dates(lm), "dates"),
        quality.with_category(quality.check_run_arithmetic(ld, rd), "run_arithmetic"),
        quality.with_category(quality.check_targets(lm, ld).drop("eligible_matches"), "targets"),
        quality.with_category(quality.check_wickets(ld), "wickets"),
        quality.with_category(quality.check_fielders(ld), "fielders"),
        quality.with_category(quality.check_legal_deliveries(ld, rd), "legal_deliveries"),
        quality.with_category(quality.check_outcomes(lm), "outcomes"),
        quality.with_category(quality.check_data_loss(rm, rd, lm, ld), "data_loss"),
    ]
    if fingerprint_paths:
        fp = file_fingerprints(spark, fingerprint_paths)
        parts.append(quality.with_category(fp.select(
            F.col("path").alias("check_name"), F.lit(0).cast("long").alias("issue_count"), "status"), "fingerprints"))
    return quality.union_all(parts)


def validate_dashboard_sources(spark: SparkSession, layers: Layers, tables: dict[str, DataFrame],
                               expected_rows: dict[str, int] | None = None) -> DataFrame:
    """Dashboard readiness: declared schemas, nulls, blanks, grain, feature validation and row counts."""
    expected_rows = expected_rows or {}
    declared = quality.check_schema(spark, tables, schemas.SUMMARY_SCHEMAS).select(
        F.col("table_name").alias("check_name"),
        (F.length("missing_columns") + F.length("extra_columns") + F.col("type_mismatches")
         + F.when(F.col("order_matches"), 0).otherwise(1)).cast("long").alias("issue_count"), "status")
    blanks = quality.check_blank_strings(tables).select(
        F.concat_ws(".", "table_name", "column_name").alias("check_name"), "issue_count", "status")
    counts = table_row_counts(tables)
    expected = F.lit(None).cast("long")
    if expected_rows:
        expected = F.element_at(F.create_map(*[F.lit(x) for kv in expected_rows.items() for x in kv]), F.col("table_name"))
    # rows too many or too few; with nothing expected the count itself is shown as a WARN
    anchors = counts.select(
        F.col("table_name").alias("check_name"),
        F.coalesce(F.abs(F.col("row_count") - expected), F.col("row_count")).cast("long").alias("issue_count"),
        F.when(expected.isNull(), "WARN").when(F.col("row_count") == expected, "PASS").otherwise("FAIL").alias("status"))
    return quality.union_all([
        quality.with_category(declared, "schemas"),
        quality.with_category(blanks, "blank_strings"),
        quality.summary_gate(layers.clean_matches, layers.clean_deliveries, tables),
        quality.with_category(anchors, "row_counts"),
    ])
