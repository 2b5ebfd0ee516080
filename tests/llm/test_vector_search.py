"""Nearest vectors and hard negatives against plain searches of all pairs (vectors made up for the tests)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseflow.llm import blocks, hard_negatives, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, many copies of one vector, lengths from 0.01 to 100, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 24))
    rows = [centres[i % 6] + 0.3 * rng.standard_normal(24) for i in range(500)]
    rows = [v * 10 ** rng.uniform(-2, 2) if i % 9 == 0 else v for i, v in enumerate(rows)]
    rows += [rows[7]] * 120
    made = [(i, [float(np.float32(x)) for x in v], i % 5, "x") for i, v in enumerate(rows)]
    odd = [
        (1000, None, 1, "x"), (1020, [0.0] * 24, 1, "x"), (1040, [1.0, None] * 12, 1, "x"), (1060, [float("nan")] * 24, 1, "x"),
        (1080, [float("inf")] * 24, 1, "x"), (None, made[1][1], 1, "x"), made[20], (1100, [1.0, 2.0], 1, "x"),
        (1120, [3.0, 1.0], 1, "x"), (1140, [1.0] * 24, None, "x"), (1160, [], 2, "x"),
    ]
    return spark.createDataFrame(made + odd, SCHEMA)


def by_id(rows):
    return {r["vec_id"]: (np.array(r["embedding"], dtype=np.float64), r["label"]) for r in rows if r["vec_id"] is not None}


def usable(v):
    return v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all())


def test_nearest_equals_search_of_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(blocks.meetings, "__defaults__", (100,))  # several blocks of queries and of rows
    found = {}
    for r in vector_search.nearest(vectors, F.col("vec_id") % 4 == 0, k=7).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    rows = by_id(r for r in vectors.collect() if usable(r["embedding"]) and any(r["embedding"]))
    assert set(found) == {i for i in rows if i % 4 == 0}
    for q, got in found.items():
        scores = [(-float((rows[q][0] * v).sum()), i) for i, (v, _) in rows.items() if i != q and len(v) == len(rows[q][0])]
        assert [got[k] for k in sorted(got)] == [(i, pytest.approx(-s, rel=1e-12)) for s, i in sorted(scores)[:7]]
        assert sorted(got) == list(range(1, min(7, len(scores)) + 1))


def test_hard_negatives_equal_search_of_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(blocks.meetings, "__defaults__", (150,))
    found = sorted(map(tuple, hard_negatives.mine(vectors, F.col("vec_id") % 6 == 0, positives=3, negatives=4).collect()))
    kept = by_id(r for r in vectors.collect() if usable(r["embedding"]) and r["label"] is not None)
    rows = {i: (np.floor(256 * v).astype(np.int64), label) for i, (v, label) in kept.items()}
    wanted = []
    for a, (v, label) in rows.items():
        if a % 6:
            continue
        scored = sorted((-int(v @ w), i, other) for i, (w, other) in rows.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:3]:
            fits = [(i, -s) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            wanted += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits[:4], 1)]
    assert found == sorted(wanted) and len(wanted) > 300


def test_scores_beyond_doubles_are_exact(spark):
    big = [300_000.0, 1.0, 200_001.0]
    rows = [(i, [x + i for x in big], label, "x") for i, label in enumerate([1, 1, 2, 2])]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, high_percent=200).collect()
    scores = {i: sum(256 * int(a) * 256 * int(b) for a, b in zip(rows[0][1], rows[i][1], strict=True)) for i in range(4)}
    assert {r["negative_id"]: r["negative_score"] for r in got} == {2: scores[2], 3: scores[3]}


def test_empty_tables_give_nothing(vectors):
    none = vectors.limit(0)
    assert vector_search.nearest(none, F.col("vec_id") % 4 == 0).count() == 0
    assert hard_negatives.mine(none, F.col("vec_id") % 4 == 0).count() == 0
