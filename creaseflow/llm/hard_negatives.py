"""Hard negatives for contrastive training, by angular triangle filtering.

For an anchor, the nearest rows of its own label are positives; a hard negative is a
row of another label whose score comes close to that of a positive without passing it.

Vectors are turned into whole numbers, so that scores are exact.  Each row stores its
angles to a few reference directions.  The angle between two vectors lies between the
difference and the sum of their angles to any reference; that gives an interval for
their cosine and, multiplied by the lengths, for their score.  Rows of similar angles
form windows, and only windows whose interval (widened for rounding) overlaps the
scores an anchor looks for are scored.

Defined results: rows without id or label take no part, nor do vectors that are null,
empty or hold a null or non-finite component, or whose whole-number form is 2**31 long
or longer (their scores might not fit a long); of rows that share an id one counts,
the smallest by vector and label; only vectors of equal length are compared; an anchor
without positives, or a positive without negatives in its range, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.blocks import Best, as_lists, matrix, meetings, one_per_id, ranked, usable_vector, whole_cells
from creaseflow.llm.common import cut

#: A component x becomes floor(STEPS * x).
STEPS = 256
REFERENCES = 8
#: Rows read to choose the reference directions; they speed the search up and change no result.
SAMPLE = 1_000
WINDOW = 256
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _references(rows: DataFrame) -> dict[int, np.ndarray]:
    """By vector length, directions that lie far apart, each taken from a sampled row."""
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    by_size: dict[int, list[np.ndarray]] = {}
    for vector in sample:
        v = np.asarray(vector, dtype=np.float64)
        if length := np.linalg.norm(v):
            by_size.setdefault(len(v), []).append(v / length)
    found = {}
    for size, vectors in by_size.items():
        units = np.stack(vectors)
        closest, chosen = np.full(len(units), -1.0), [0]
        for _ in range(REFERENCES - 1):
            closest = np.maximum(closest, units @ units[chosen[-1]])
            chosen.append(int(closest.argmin()))
        found[size] = units[chosen]
    return found


def _with_angles(rows: DataFrame) -> DataFrame:
    """``id``, ``label``, ``whole`` (the vector in whole numbers), ``length``, ``angles``, ``size``."""
    references = _references(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths()
            for size in pc.unique(sizes).to_pylist():
                alike = pa.Table.from_batches([batch]).filter(pc.equal(sizes, size))
                whole = np.floor(STEPS * matrix(alike, "vector").astype(np.float64))
                length = np.linalg.norm(whole, axis=1)
                fits = length < 2**31
                alike, whole, length = alike.filter(pa.array(fits)), whole[fits], length[fits]
                cosines = whole @ references.get(size, np.zeros((0, size))).T / np.where(length > 0, length, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [*(alike.column(c).combine_chunks() for c in ("id", "label")), as_lists(whole.astype(np.int32)),
                     pa.array(length), as_lists(angles), pa.array(np.full(len(length), size, dtype=np.int64))],
                    names=["id", "label", "whole", "length", "angles", "size"],
                )

    return rows.mapInArrow(run, "id long, label string, whole array<int>, length double, angles array<double>, size long")


def _bounds(angles: np.ndarray, lengths: np.ndarray, of: np.ndarray, length: np.ndarray, starts: np.ndarray):
    """Lowest and highest score of each query (``angles``, ``lengths``) with the rows of each window."""
    near = np.zeros((len(angles), len(starts)))
    far = np.full((len(angles), len(starts)), np.pi)
    for k in range(angles.shape[1]):
        own = angles[:, k, None]
        low, high = np.minimum.reduceat(of[:, k], starts), np.maximum.reduceat(of[:, k], starts)
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    short, long = np.minimum.reduceat(length, starts), np.maximum.reduceat(length, starts)
    highest, lowest = np.cos(near), np.cos(far)
    highest *= np.where(highest > 0, long, short) * lengths[:, None]
    lowest *= np.where(lowest > 0, short, long) * lengths[:, None]
    slack = 1e-6 * long * lengths[:, None] + 1
    return lowest - slack, highest + slack


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products in whole numbers; ``exact`` if doubles hold every sum."""
    if exact:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _mine(queries: pa.Table, rows: pa.Table, k: int, same_label: bool) -> tuple[np.ndarray, list[int], list[int]]:
    """The best ``k`` of one cell's rows for each query, within the scores and labels that it asks for."""
    angles, nearest = matrix(rows, "angles"), np.zeros(rows.num_rows, dtype=np.int64)
    if angles.shape[1]:
        nearest = angles.argmin(axis=1)
    both = pa.concat_arrays([*queries.column("label").chunks, *rows.column("label").chunks])
    codes = both.dictionary_encode().indices.to_numpy()
    asked, labels = codes[: queries.num_rows], codes[queries.num_rows :]
    order = np.lexsort((angles.min(axis=1, initial=np.pi), nearest, labels))
    angles, labels, ids = angles[order], labels[order], rows.column("id").to_numpy()[order]
    whole, length = matrix(rows, "whole")[order], rows.column("length").to_numpy()[order]
    first = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
    starts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(first, [*first[1:], len(ids)], strict=True)])

    own, vectors, lengths = queries.column("id").to_numpy(), matrix(queries, "whole"), queries.column("length").to_numpy()
    low, high = queries.column("low").to_numpy(), queries.column("high").to_numpy()
    lowest, highest = _bounds(matrix(queries, "angles"), lengths, angles, length, starts)
    best = Best(len(own), k, np.int64)
    for w, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
        fits = (asked == labels[start]) == same_label
        chosen = np.flatnonzero(fits & (highest[:, w] >= np.maximum(low, best.least)) & (lowest[:, w] <= high))
        if not len(chosen):
            continue
        exact = lengths[chosen].max() * length[start:end].max() < 2**52
        scores = _products(vectors[chosen], whole[start:end], exact)
        wanted = (scores >= np.maximum(low, best.least)[chosen, None]) & (scores <= high[chosen, None])
        query, row = np.nonzero(wanted & (own[chosen, None] != ids[start:end]))
        best.offer(chosen[query], ids[start + row], scores[query, row])
    return best.rows()


def _best(queries: DataFrame, rows: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
    """``keys``, ``id``, ``score``, ``rank``: the best ``k`` rows for each query row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asking, others in whole_cells(batches):
            query, ids, scores = _mine(asking, others, k, same_label)
            owners = [pa.array(asking.column(c).to_numpy()[query], pa.int64()) for c in keys]
            yield pa.RecordBatch.from_arrays([*owners, pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], names=names)

    names = [*keys, "id", "score"]
    found = meetings(queries, rows, "size").mapInArrow(run, ", ".join(f"{n} long" for n in names))
    return ranked(found, keys, k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Anchors are the rows where ``is_anchor`` holds, a condition on the id.  Each has
    up to ``positives`` positives, and each of those up to ``negatives`` negatives,
    whose scores are at least ``low_percent`` and at most ``high_percent`` of the
    positive's.
    """
    chosen = vectors.where(usable_vector(F.col(vector_column))).select(
        F.col(id_column).alias("own"), F.col(vector_column).alias("vector"),
        F.col(label_column).cast("string").alias("label"), is_anchor.alias("anchor"),
    )
    single = cut(one_per_id(chosen, "own", ["vector", "label", "anchor"]))
    rows = cut(_with_angles(single.drop("anchor")))
    anchors = rows.join(single.where("anchor").select("id"), "id", "left_semi").withColumn("anchor_id", F.col("id"))

    anything = anchors.withColumns({"low": F.lit(int(LOWEST)), "high": F.lit(int(HIGHEST))})
    near = cut(_best(anything, rows, ["anchor_id"], positives, same_label=True))
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # The limits in whole numbers, from hundreds and the rest so that no product leaves the range of a long.
    rest = F.pmod("positive_score", F.lit(100))
    hundreds = F.expr("(positive_score - pmod(positive_score, 100)) div 100")
    wanted = near.withColumns({
        "low": low_percent * hundreds + F.ceil(low_percent * rest / 100),
        "high": high_percent * hundreds + F.floor(high_percent * rest / 100),
    })
    close = _best(anchors.join(wanted, "anchor_id"), rows, ["anchor_id", "positive_id", "positive_score"], negatives, same_label=False)
    return close.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
