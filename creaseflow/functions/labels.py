"""Label standardisation: exact-match alias maps and city fills.

Alias maps and fill rules are tables of their own and are joined like any other:
Spark reads them anew for every query, so a changed rule holds at once, and
broadcasts them while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading / trailing white space: ASCII white space, no-break space and every
# other Unicode space separator.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
BLANK = r"^[\s\p{Z}]*$"


def strip_outer_space(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, OUTER_SPACE, "")


def alias_table(aliases: DataFrame, field: str) -> DataFrame:
    """The (raw_value, standard_value) pairs of one alias field."""
    return aliases.filter(F.col("field") == field).select("raw_value", "standard_value")


def _unique(lookup: DataFrame, key: str, value: str, named: str) -> DataFrame:
    """One row per key (the smallest value if a key repeats), with columns ``named``_key and ``named``_value."""
    rows = lookup.groupBy(F.col(key).alias(f"{named}_key"))
    return rows.agg(F.min(value).alias(f"{named}_value"))


def standardize(df: DataFrame, lookup: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``out = lookup[raw] if raw is mapped else raw`` for each ``raw -> out`` pair.

    ``lookup`` has columns (raw_value, standard_value); matching is exact (case
    and spaces count) and a null raw value stays null.
    """
    for i, (raw, out) in enumerate(columns.items()):
        named = f"__alias_{i}"
        rules = _unique(lookup, "raw_value", "standard_value", named)
        df = (
            df.join(rules, df[raw] == rules[f"{named}_key"], "left")
            .withColumn(out, F.coalesce(F.col(f"{named}_value"), F.col(raw)))
            .drop(f"{named}_key", f"{named}_value")
        )
    return df


def fill_city(df: DataFrame, fills: DataFrame, city: str, venue: str) -> DataFrame:
    """Where ``city`` is null, take the fill city of the (standard) ``venue``."""
    rules = _unique(fills, "venue", "city", "__fill")
    return (
        df.join(rules, df[venue] == rules["__fill_key"], "left")
        .withColumn(city, F.coalesce(F.col(city), F.col("__fill_value")))
        .drop("__fill_key", "__fill_value")
    )
