"""Small samples of whole matches, the same for the same data, share and seed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.functions.labels import strip_outer_space

#: Bits of a draw that name its part of a season; only the parts are added up, and each is sorted on its own.
PART_BITS = 10


def sample_matches(matches: DataFrame, share: float | str = "0.01", seed: int = 1) -> DataFrame:
    """``match_id``, ``season`` of the chosen matches: of each season's matches ``share``, rounded up, at random.

    Every match draws a number from its id and the seed, and the lowest draws of each
    season are taken, so the order of the rows and repeated rows don't matter.
    """
    part = Fraction(str(share))
    if not 0 <= part <= 1:
        raise ValueError(f"the share of matches is {share}, not between 0 and 1")
    draw = F.xxhash64("match_id", F.lit(seed).cast("long"))
    drawn = matches.select(F.col("id").alias("match_id"), strip_outer_space("season").alias("season")).distinct().select(
        "match_id", "season", draw.alias("draw"), F.shiftright(draw, 64 - PART_BITS).alias("part"))
    season = Window.partitionBy("season")
    sizes = drawn.groupBy("season", "part").agg(F.count("*").alias("size")).select(
        "season", "part", (F.sum("size").over(season.orderBy("part")) - F.col("size")).alias("before"), F.sum("size").over(season).alias("all"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("season", "part").orderBy("draw", "match_id"))
    wanted = F.expr(f"(`all` * {part.numerator} + {part.denominator - 1}) div {part.denominator}")  # whole numbers: no rounding errors
    return drawn.join(sizes, ["season", "part"]).withColumn("place", place).where(F.col("place") <= wanted).select("match_id", "season")


def sampled_rows(chosen: DataFrame, matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The chosen matches with their numbers of match and delivery rows, repeats counted."""
    counts = [matches.groupBy(F.col("id").alias("match_id")).agg(F.count("*").alias("match_rows")),
              deliveries.groupBy("match_id").agg(F.count("*").alias("delivery_rows"))]
    return chosen.join(counts[0], "match_id", "left").join(counts[1], "match_id", "left").fillna(0, ["match_rows", "delivery_rows"])
