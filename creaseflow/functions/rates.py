"""Rate expressions: ratios that are null on an empty denominator, and rounding.

Rates are always recomputed from summed numerators and denominators and the
multiplier is applied before the division (``mult * num / den``) so that the
result is the correctly rounded double of the exact ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_rate(num: ColumnOrName, den: ColumnOrName, mult: float = 1.0) -> Column:
    """``mult * num / den`` as a double, null unless ``den > 0``."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, F.lit(float(mult)) * n.cast("double") / d.cast("double"))


def round2(c: ColumnOrName, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``); null stays null."""
    return F.round(_col(c), scale)


def rounded_rate(num: ColumnOrName, den: ColumnOrName, mult: float = 1.0, scale: int = 2) -> Column:
    """``safe_rate`` rounded to ``scale`` decimals, halves away from zero."""
    return round2(safe_rate(num, den, mult), scale)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false), as a long; 0 over no rows."""
    return F.count_if(cond)


def sum_long(c: ColumnOrName) -> Column:
    """Sum as a long (null over no rows)."""
    return F.sum(_col(c)).cast("long")
