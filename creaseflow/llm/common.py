"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.session import ensure_checkpoint_dir

#: Rows up to which a counted table of narrow rows is broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 200_000

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: later steps survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def hinted(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint if its counted ``rows`` are few, else as it is."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_key(text: Column) -> Column:
    """A 64-bit hash that stands for a text in joins whose matches are compared afterwards."""
    return F.xxhash64(text).alias("key")
