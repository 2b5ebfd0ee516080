"""Players' runs per ball, corrected for the opponents they faced.

Every batter and every bowler gets a value; together they explain the runs off each
ball best, in the sense of least squares with a penalty on large values (a ridge
regression).  Only the counts of each batter against each bowler enter, so the balls
are read once.  The equations are solved by conjugate gradients: every step is one
join of those pairs with the players' values and one sum for each player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.functions import flags

#: How strongly values are drawn to zero: as if each player had this many balls at the average.
PENALTY = 100.0
#: Steps end when the remaining error has shrunk to this share of the first one.
TOLERANCE = 1e-7
NODE = ["role", "player"]


def opponent_adjusted_ratings(deliveries: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE,
                              max_steps: int = 500) -> DataFrame:
    """``role``, ``player``, ``balls``, ``runs_per_ball``, ``adjusted_runs_per_ball``.

    ``deliveries`` are raw or clean balls without repeats.  Wides and balls without a
    batter don't count.  Needs a checkpoint folder.
    """
    faced = deliveries.where(F.col("batter").isNotNull() & F.col("bowler").isNotNull() & flags.is_faced())
    pairs = faced.groupBy("batter", "bowler").agg(F.count("*").alias("balls"), F.sum("batsman_runs").alias("runs")).checkpoint()
    total = pairs.agg(F.sum("balls"), F.sum("runs")).first()
    mean = total[1] / total[0] if total[0] else 0.0

    # Each pair as seen from its batter and from its bowler.
    def seen(own: str, other: str):
        return F.struct(F.lit(own).alias("role"), F.col(own).alias("player"), F.lit(other).alias("other_role"), F.col(other).alias("other"))

    links = pairs.select("balls", "runs", F.inline(F.array(seen("batter", "bowler"), seen("bowler", "batter")))).checkpoint()
    nodes = links.groupBy(*NODE).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    weight = F.col("balls") + F.lit(penalty)
    # value: the solution so far; error: what the equations still miss; step: the direction to go next.
    error = F.col("runs") - mean * F.col("balls")
    state = nodes.select(*NODE, "balls", "runs", weight.alias("weight"), F.lit(0.0).alias("value"), error.alias("error"),
                         (error / weight).alias("step")).checkpoint()
    left = first = state.agg(F.sum(F.col("error") * F.col("error") / F.col("weight"))).first()[0] or 0.0
    for _ in range(max_steps):
        if left <= tolerance**2 * first:
            break
        steps = state.select(F.col("role").alias("other_role"), F.col("player").alias("other"), F.col("step").alias("other_step"))
        pull = links.join(steps, ["other_role", "other"]).groupBy(*NODE).agg(F.sum(F.col("balls") * F.col("other_step")).alias("pull"))
        moved = state.join(pull, NODE).withColumn("change", F.col("weight") * F.col("step") + F.col("pull")).drop("pull").checkpoint()
        c, e, w = F.col("change"), F.col("error"), F.col("weight")
        along, cross, square = moved.agg(F.sum(F.col("step") * c), F.sum(e * c / w), F.sum(c * c / w)).first()
        length = left / along
        rest = max(left - 2 * length * cross + length * length * square, 0.0)
        state = moved.withColumn("value", F.col("value") + length * F.col("step")).withColumn("error", e - length * c)
        state = state.withColumn("step", F.col("error") / w + rest / left * F.col("step")).drop("change")
        left = rest
    return state.select(*NODE, "balls", (F.col("runs") / F.col("balls")).alias("runs_per_ball"),
                        (F.lit(mean) + F.col("value")).alias("adjusted_runs_per_ball"))
