"""Two-valued delivery and match flags.

A missing ``extras_type`` or ``dismissal_kind`` must never make a flag null:
a null there means "no extra" / "no dismissal", so every flag is wrapped so
that it is strictly true or false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseflow import rules


def is_true(cond: Column) -> Column:
    """Null-safe boolean: null becomes false."""
    return F.coalesce(cond, F.lit(False))


def in_list(c: str | Column, values: list[str]) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return is_true(col.isin(values))


def is_legal() -> Column:
    """A delivery is legal unless it is a wide or a no-ball (null extras are legal)."""
    return ~in_list("extras_type", rules.ILLEGAL_EXTRAS)


def is_faced() -> Column:
    """The striker faced the ball unless it was a wide (a no-ball is faced)."""
    return ~is_true(F.col("extras_type") == "wides")


def is_wide() -> Column:
    return is_true(F.col("extras_type") == "wides")


def is_no_ball() -> Column:
    return is_true(F.col("extras_type") == "noballs")


def is_bowler_wicket() -> Column:
    """The dismissal is credited to the bowler."""
    return in_list("dismissal_kind", rules.BOWLER_CREDITED_KINDS)


def is_dot(legal: Column | None = None) -> Column:
    """A legal delivery off which no run of any kind was scored."""
    legal = is_legal() if legal is None else legal
    return legal & is_true(F.col("total_runs") == 0)


def runs_conceded() -> Column:
    """Runs charged to the bowler: total less byes, leg-byes and penalty extras."""
    return F.col("total_runs") - F.when(
        in_list("extras_type", rules.EXTRAS_NOT_CONCEDED), F.col("extra_runs")
    ).otherwise(F.lit(0))


def is_batter_dismissal() -> Column:
    """A dismissal that counts against the batter (everything but retired hurt)."""
    return ~is_true(F.col("dismissal_kind") == rules.NOT_OUT_KIND)


def flag(cond: Column) -> Column:
    """0/1 long of a condition, for summing."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def is_decided(result: str | Column = "result") -> Column:
    """An ordinary runs or wickets result."""
    return in_list(result, rules.DECIDED_RESULTS)


def match_stage(match_type: str | Column = "match_type") -> Column:
    """Map a match type to League / Playoffs / Final; unknown types give null."""
    mt = F.col(match_type) if isinstance(match_type, str) else match_type
    expr = None
    for key, stage in rules.MATCH_STAGES.items():
        expr = F.when(mt == key, F.lit(stage)) if expr is None else expr.when(mt == key, F.lit(stage))
    return expr
