"""Ratings, chances and suggested aliases against exact solutions and known answers."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from creaseflow.operators import alias_suggestions, chase, ratings
from creaseflow.plans import jobs
from creaseflow.plans.layers import Layers
from creaseflow.session import ensure_checkpoint_dir
from helpers import matches


def test_ratings_solve_the_equations(spark, data_dir):
    got = {(r.role, r.player): r for r in jobs.opponent_adjusted_ratings(spark, f"{data_dir}/sf0.001").collect()}
    rows = Layers(spark, f"{data_dir}/sf0.001").raw_deliveries.distinct().where("batter is not null and coalesce(extras_type, '') <> 'wides'").collect()
    names = sorted({("batter", r.batter) for r in rows} | {("bowler", r.bowler) for r in rows})
    place = {n: i for i, n in enumerate(names)}
    mean = np.mean([r.batsman_runs for r in rows])
    left, right = 100.0 * np.eye(len(names)), np.zeros(len(names))
    for r in rows:
        pair = [place["batter", r.batter], place["bowler", r.bowler]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += r.batsman_runs - mean
    exact = mean + np.linalg.solve(left, right)
    assert set(got) == set(names)
    for name, i in place.items():
        own = [r.batsman_runs for r in rows if getattr(r, name[0]) == name[1]]
        assert (got[name].balls, got[name].runs_per_ball) == (len(own), pytest.approx(np.mean(own)))
        assert got[name].adjusted_runs_per_ball == pytest.approx(exact[i], rel=1e-5)


def test_ratings_of_nothing(spark, data_dir):
    ensure_checkpoint_dir(spark)
    assert ratings.opponent_adjusted_ratings(Layers(spark, f"{data_dir}/sf0.001").raw_deliveries.limit(0)).count() == 0


def test_chances_beat_the_average_and_use_only_the_past(spark, data_dir, scratch):
    layers = Layers(spark, f"{data_dir}/sf0.01")
    scored = chase.latest_season_chances(layers.clean_matches, layers.clean_deliveries, f"{scratch}/model").cache()
    states = chase.chase_states(layers.clean_matches, layers.clean_deliveries).cache()
    latest = states.agg(F.max("season")).first()[0].season_standard
    share = states.where(F.col("season.season_standard") != latest).agg(F.avg(F.col("chase_won").cast("int"))).first()[0]
    won = F.col("chase_won").cast("int")
    error, plain = scored.agg(F.avg((F.col("win_probability") - won) ** 2), F.avg((F.lit(share) - won) ** 2)).first()
    assert error <= 0.8 * plain
    assert scored.count() == states.where(F.col("season.season_standard") == latest).count()
    # the stored model gives the same chances, one innings is followed ball by ball
    again = chase.score(PipelineModel.load(f"{scratch}/model"), scored.drop("win_probability"))
    assert again.exceptAll(scored.select(*again.columns)).isEmpty()
    match = scored.first().match_id
    runs = balls = wickets = 0
    target = layers.clean_matches.where(F.col("match_id") == match).first()
    for ball in layers.clean_deliveries.where((F.col("match_id") == match) & (F.col("inning") == 2)).orderBy("over", "ball").collect():
        row = scored.where((F.col("match_id") == match) & (F.col("over") == ball.over) & (F.col("ball") == ball.ball)).first() if balls < 5 else None
        if row:
            assert (row.runs_needed, row.balls_left, row.wickets_left) == (target.target_runs - runs, 6 * target.target_overs - balls, 10 - wickets)
        runs, balls, wickets = runs + ball.total_runs, balls + ball.legal_ball, wickets + ball.is_wicket


def test_suggested_aliases_match_the_cleaning_map(spark, data_dir):
    layers = Layers(spark, f"{data_dir}/sf0.01")
    standard = {(r.field, r.raw_value): r.standard_value for r in layers.label_aliases.collect()}
    names = [(r.field, r.spelling) for r in alias_suggestions.spellings(layers.raw_matches).collect()]
    right = {(f, *sorted((a, b))) for f, a in names for g, b in names if f == g and a != b and standard.get((f, a), a) == standard.get((f, b), b)}
    found = {(r.field, r.spelling_1, r.spelling_2) for r in alias_suggestions.suggest_label_aliases(layers.raw_matches).collect()}
    assert len(right) >= 10 and len(found & right) >= 0.8 * len(right) and len(found & right) >= 0.5 * len(found)


def test_case_and_space_never_separate_spellings(spark):
    # made-up spellings
    rows = [dict(team1="Red  Kites", venue="City Park"), dict(id=2, team1="red kites", venue="CITYPARK "), dict(id=2, team1="Red  Kites", venue="…"),
            dict(id=3, team1="Redkites", venue="Hill Oval"), dict(id=4, team1="Greens", venue="Mill Oval"), dict(id=5, team1="Greens", venue=" …")]
    found = alias_suggestions.suggest_label_aliases(matches(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        ("team", "Red  Kites", "Redkites", 2, 1), ("team", "Red  Kites", "red kites", 2, 1), ("team", "Redkites", "red kites", 1, 1),
        ("venue", "CITYPARK ", "City Park", 1, 1), ("venue", " …", "…", 1, 1)}
