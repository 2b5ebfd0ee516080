"""How likely a chasing side is to win, ball by ball.

A logistic regression learns from finished chases what runs needed, balls left and
wickets left meant for the result.  A row describes the moment before a ball, so
nothing that happened later enters a prediction.  The learnt model is stored and can
score matches that come later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WICKETS = 10
# Runs needed a ball, what is left, and how both weigh together; sides never have less than one ball to go here.
FEATURES = {
    "rate": "least(runs_needed / greatest(balls_left, 1), 12)",
    "rate_squared": "pow(least(runs_needed / greatest(balls_left, 1), 12), 2)",
    "runs": "runs_needed / 100",
    "balls": "balls_left / 100",
    "wickets": "wickets_left / 10",
    "wickets_squared": "pow(wickets_left / 10, 2)",
    "runs_a_wicket": "least(runs_needed / greatest(wickets_left, 1), 100) / 20",
    "rate_late": "least(runs_needed / greatest(balls_left, 1), 12) * (1 - least(balls_left, 120) / 120)",
    "margin": "(runs_needed - 1.3 * balls_left) / sqrt(greatest(balls_left, 1))",
}


def chase_states(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per ball of every finished chase, as it stood before the ball, with its season and who won."""
    chases = matches.where(
        F.col("result").isin("runs", "wickets") & F.col("winner_standard").isNotNull()
        & F.col("target_runs").isNotNull() & F.col("target_overs").isNotNull()
    ).select("match_id", F.struct("season_start_year", "season_standard").alias("season"), "winner_standard", "target_runs", "target_overs")
    earlier = Window.partitionBy("match_id").orderBy("over", "ball").rowsBetween(Window.unboundedPreceding, -1)
    before = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("total_runs", "legal_ball", "is_wicket")}
    balls = deliveries.where("inning = 2").join(chases, "match_id")
    return balls.select(
        "match_id", "season", "over", "ball",
        (F.col("target_runs") - before["total_runs"]).alias("runs_needed"),
        (6 * F.col("target_overs") - before["legal_ball"]).alias("balls_left"),
        (WICKETS - before["is_wicket"]).alias("wickets_left"),
        (F.col("batting_team_standard") == F.col("winner_standard")).alias("chase_won"),
    )


def fit(states: DataFrame, path: str) -> PipelineModel:
    """Learn from ``states`` and store the model at ``path``."""
    columns = ", ".join(f"CAST({sql} AS DOUBLE) AS f_{name}" for name, sql in FEATURES.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50),
    ]
    learnt = states.where(F.col("chase_won").isNotNull()).withColumn("label", F.col("chase_won").cast("double"))
    Pipeline(stages=stages).fit(learnt).write().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, states: DataFrame) -> DataFrame:
    """``states`` with ``win_probability``, the chance of the chasing side before the ball."""
    scored = model.transform(states).withColumn("win_probability", vector_to_array("probability")[1])
    return scored.select(*states.columns, "win_probability")


def latest_season_chances(matches: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Score the latest season's chases with a model learnt from all others and stored at ``path``.

    Without earlier chases to learn from, every chance is one half.
    """
    states = chase_states(matches, deliveries)
    latest = matches.agg(F.max(F.struct("season_start_year", "season_standard")).alias("latest"))
    marked = states.join(F.broadcast(latest)).withColumn("scored", F.col("season").eqNullSafe(F.col("latest"))).checkpoint()
    past, now = marked.where("not scored"), marked.where("scored").drop("latest", "scored")
    chances = now.withColumn("win_probability", F.lit(0.5)) if past.isEmpty() else score(fit(past, path), now)
    return chances.drop("season")
