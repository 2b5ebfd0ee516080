"""Clean layer: standard labels beside raw twins, strict dates, legality flags.

Cleaning never drops a row for a bad value and never overwrites a raw value:
each standardised field keeps its ``_raw`` twin so every change is auditable.
Exact repeats of a raw row (a row sent twice) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow import schemas
from creaseflow.functions import flags, labels

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_match_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` naming a real calendar day, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def season_start_year(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, 4).try_cast("long")


#: Delivery rows that one task is given at most, on average, and rows up to which Spark may choose the number of tasks.
PART_ROWS, FEW_ROWS = 500_000, 4_000_000


def repartition_by_match(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Hash-partition deliveries by match so dedup, innings and match rollups share one shuffle.

    The rows are counted first (Parquet files keep their counts), and more rows go to
    more parts, so that a task needs no more memory over many matches than over few.
    With ``like`` its rows are counted instead: tables to be compared need equal parts.
    """
    rows = (df if like is None else like).count()
    if rows <= FEW_ROWS:
        return df.repartition("match_id")
    # No fewer parts than the session's own number, or a later join would shuffle the balls again.
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // PART_ROWS)), "match_id")


def distinct_deliveries(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``match_id`` and these columns of every distinct raw delivery row, and how many ``copies`` of it were sent.

    Rows are compared in full, by a hash of all their columns next to what is kept, so
    columns that nobody reads are not shuffled.
    """
    kept = list(dict.fromkeys(["match_id", *columns]))
    rows = repartition_by_match(raw.select(*kept, row_hash(raw).alias("__row")))
    return rows.groupBy(*kept, "__row").agg(F.count(F.lit(1)).alias("copies")).drop("__row")


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row; it passes over nulls, so it also gets which columns are null."""
    return F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))


def clean_matches(raw: DataFrame, aliases: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per distinct raw match row, with standard twins of every label.

    ``aliases`` is the (field, raw_value, standard_value) map and ``fills``
    the (venue, city) table used where the city is missing; both are broadcast
    behind a size check.
    """
    return standardize_match_rows(raw.repartition("id").distinct(), aliases, fills)


def standardize_match_rows(m: DataFrame, aliases: DataFrame, fills: DataFrame) -> DataFrame:
    """Row-level cleaning of raw match rows (no dedup); shared by batch and streams."""
    teams = labels.alias_table(aliases, "team")
    venues = labels.alias_table(aliases, "venue")
    cities = labels.alias_table(aliases, "city")
    fill = fills.select("venue", "city")

    season_std = labels.strip_outer_space("season")
    date = parse_match_date("date")
    m = m.select(
        F.col("id").alias("match_id"),
        F.col("season").alias("season_raw"),
        season_std.alias("season_standard"),
        season_start_year(season_std).alias("season_start_year"),
        F.col("date").alias("date_raw"),
        date.alias("match_date"),
        F.year(date).cast("long").alias("match_year"),
        F.month(date).cast("long").alias("match_month"),
        F.dayofmonth(date).cast("long").alias("match_day"),
        "match_type",
        F.col("city").alias("city_raw"),
        F.col("venue").alias("venue_raw"),
        F.col("team1").alias("team1_raw"),
        F.col("team2").alias("team2_raw"),
        F.col("toss_winner").alias("toss_winner_raw"),
        "toss_decision",
        F.col("winner").alias("winner_raw"),
        "player_of_match", "result", "result_margin", "target_runs", "target_overs",
        "super_over", "method", "umpire1", "umpire2",
    )
    m = labels.standardize(m, teams, {
        "team1_raw": "team1_standard",
        "team2_raw": "team2_standard",
        "toss_winner_raw": "toss_winner_standard",
        "winner_raw": "winner_standard",
    })
    m = labels.standardize(m, venues, {"venue_raw": "venue_standard"})
    m = labels.standardize(m, cities, {"city_raw": "city_standard"})
    m = labels.fill_city(m, fill, "city_standard", "venue_standard")
    return m.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MATCHES_CLEAN.fields])


def clean_deliveries(raw: DataFrame, aliases: DataFrame, columns: list[str] | None = None, whole: bool = False) -> DataFrame:
    """One row per distinct raw delivery row, standard team names and legality.

    The input is hash-partitioned by ``match_id`` before the dedup, so the
    dedup, the innings rollup and the join to matches reuse that one shuffle.

    With ``columns`` only these clean columns and the key are built, and only what
    they need is read and shuffled.  Rows with equal keys are then taken for copies;
    without it, and with ``whole``, they are compared in full.
    """
    if columns is None:
        return standardize_delivery_rows(repartition_by_match(raw).distinct(), aliases)
    wanted = [f for f in schemas.DELIVERIES_CLEAN.names if f in {*schemas.TABLE_KEYS["deliveries_clean"], *columns}]
    sources = dict.fromkeys(_source_column(c) for c in wanted)
    rows = distinct_deliveries(raw, [*sources]) if whole else repartition_by_match(raw.select(*sources)).distinct()
    return standardize_delivery_rows(rows, aliases, wanted)


def _source_column(clean: str) -> str:
    """The raw delivery column that a clean one is made from."""
    return "extras_type" if clean in ("is_legal_delivery", "legal_ball") else clean.removesuffix("_raw").removesuffix("_standard")


def standardize_delivery_rows(d: DataFrame, aliases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row-level cleaning of raw delivery rows (no dedup); shared by batch and streams."""
    teams = {f"{side}_team_raw": f"{side}_team_standard" for side in ("batting", "bowling") if f"{side}_team" in d.columns}
    d = d.withColumnsRenamed({"batting_team": "batting_team_raw", "bowling_team": "bowling_team_raw"})
    d = labels.standardize(d, labels.alias_table(aliases, "team"), teams)
    if "extras_type" in d.columns:
        legal = flags.is_legal()
        d = d.withColumn("is_legal_delivery", legal).withColumn("legal_ball", flags.flag(legal))
    fields = [f for f in schemas.DELIVERIES_CLEAN.fields if columns is None or f.name in columns]
    return d.select(*[F.col(f.name).cast(f.dataType) for f in fields])


def bad_dates(clean: DataFrame) -> DataFrame:
    """Matches whose date failed the strict parse (ids and raw text)."""
    return clean.filter(F.col("match_date").isNull()).select("match_id", "date_raw")
