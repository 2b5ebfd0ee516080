"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the character n-grams that tell toxic from other
examples.  A text's score is the vote of the ``NEIGHBOURS`` examples with the
highest cosine, weighted by it and by how many documents an example stands for,
so scores are shares of toxic documents among like ones.  The nearest examples'
ids are returned as evidence.

The search is exact.  The inverted index keeps each n-gram's weights in blocks of
examples with the block's maximum; a text's own weights times these maxima bound
every cosine in a block, and blocks are opened in order of their bounds until the
next cannot change the result.

``fit`` learns from at most about ``SAMPLE_DOCS`` documents of each label, chosen
by a hash; ``predict`` reads every text in full.

Defined results: a text that shares no n-gram with any example, such as a null or
empty one, gets the share of toxic documents among all labelled ones; without
any labelled document every score is 0.  With too few examples to tell which n-grams
matter, every text gets that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.common import cut
from creaseflow.llm.language import grams

SAMPLE_DOCS = 2000
FEATURES = 2000
GRAM = 5
NEIGHBOURS = 25
BLOCK = 64
#: Weight of the overall share of toxic documents in every vote.
PRIOR_WEIGHT = 0.5
#: Least log-likelihood ratio of an n-gram between the labels (chance exceeds it once in some 10,000 n-grams).
MIN_RATIO = 15.0


@dataclass(frozen=True)
class Examples:
    """The inverted index: sorted n-grams, their rarity, weights by n-gram and example, and block maxima."""

    features: np.ndarray
    rarity: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    ids: np.ndarray
    share: float

    def vector(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known n-grams among ``hashes`` and their weights, as a unit vector."""
        if not len(self.features):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        found, counts = np.unique(at[self.features[at] == hashes], return_counts=True)
        weights = (1 + np.log(counts)) * self.rarity[found]
        return found, (weights / (np.linalg.norm(weights) or 1)).astype(np.float32)

    def nearest(self, hashes: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest positive cosines, and these."""
        found, weights = self.vector(hashes)
        best, cosines = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
        if not len(found):
            return best, cosines
        bounds = weights @ self.maxima[found]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) == k and bounds[block] < cosines[-1]):
                break
            first = block * BLOCK
            own = weights @ self.weights[found, first : first + BLOCK]
            cosines, best = np.r_[cosines, own], np.r_[best, np.arange(first, first + len(own))]
            order = np.lexsort((best, -cosines))[:k]
            order = order[cosines[order] > 0]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def score(self, hashes: np.ndarray) -> tuple[float, list[int]]:
        """The share of toxic documents among those like the text, and the nearest examples' ids."""
        best, cosines = self.nearest(hashes)
        votes = cosines * self.stands_for[best]
        score = (votes @ self.toxic[best] + PRIOR_WEIGHT * self.share) / (votes.sum() + PRIOR_WEIGHT)
        return float(min(max(score, 0.0), 1.0)), self.ids[best[:3]].tolist()


def _ratio(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> np.ndarray:
    """Log-likelihood ratio of being in ``a`` of ``n_a`` and ``b`` of ``n_b`` documents against one common share."""

    def fit_of(hits: np.ndarray, n: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return hits * np.log(share) + (n - hits) * np.log(1 - share)

    common = (a + b) / (n_a + n_b)
    return 2 * (fit_of(a, n_a, a / n_a) + fit_of(b, n_b, b / n_b) - fit_of(a, n_a, common) - fit_of(b, n_b, common))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Examples:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) whose id has a label in ``labels`` (``doc_id``, ``toxic``).

    ``toxic`` is 0 or 1; other labels are ignored, and of several for one id the higher
    counts.  Only the texts of the sample are fetched.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = cut(docs.select("doc_id").join(known, "doc_id").groupBy("doc_id", "toxic").agg(F.count("*").alias("docs")))
    sizes = {r["toxic"]: r["docs"] for r in known.groupBy("toxic").agg(F.sum("docs").alias("docs")).collect()}
    total = sum(sizes.values())
    empty = np.zeros(0)
    if len(sizes) < 2:
        share = float(sizes.get(1, 0) / max(total, 1))
        return Examples(empty.astype(np.uint64), empty, np.zeros((0, 0)), np.zeros((0, 0)), empty, empty, empty, share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, sample_docs / sizes[1]).otherwise(sample_docs / sizes[0])
    sampled = known.where(draw < share).select("doc_id", "toxic")  # about twice sample_docs rows at any size
    chosen = cut(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sampled), "doc_id"))
    taken = {r["toxic"]: r["docs"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("docs")).collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, own in batch.groupby("toxic"):
                found = np.concatenate([np.unique(grams([t], GRAM)[0]) for t in own["text"]])
                found, n = np.unique(found, return_counts=True)
                yield pd.DataFrame({"gram": found.view(np.int64), "toxic": n * toxic, "other": n * (1 - toxic)})

    counts = chosen.mapInPandas(count, "gram long, toxic long, other long").groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic + other >= 4").toPandas()
    n_toxic, n_other = taken.get(1, 0), taken.get(0, 0)
    ratio = _ratio(counts["toxic"].to_numpy(), counts["other"].to_numpy(), max(n_toxic, 1), max(n_other, 1))
    counts = counts[ratio >= MIN_RATIO].assign(ratio=ratio[ratio >= MIN_RATIO]).nlargest(FEATURES, "ratio")
    counts["key"] = counts["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    counts = counts.sort_values("key")
    features = counts["key"].to_numpy(dtype=np.uint64)
    if not len(features):
        return Examples(features, empty, np.zeros((0, 0)), np.zeros((0, 0)), empty, empty, empty, sizes[1] / total)
    rarity = np.log((n_toxic + n_other + 1) / (counts["toxic"] + counts["other"]).to_numpy(dtype=float))
    model = Examples(features, rarity, np.zeros((0, 0)), np.zeros((0, 0)), empty, empty, empty, sizes[1] / total)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.vector(grams([t], GRAM)[0]) for t in batch["text"]]
            yield batch[["doc_id", "toxic"]].assign(at=[a.tolist() for a, _ in found], weight=[w.tolist() for _, w in found])

    rows = chosen.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text")
    rows = rows.mapInPandas(vectors, "doc_id long, toxic int, at array<long>, weight array<float>").where("size(at) > 0")
    rows = rows.toPandas()  # bounded by the sample
    rows["first"] = [int(a[0]) for a in rows["at"]]
    rows = rows.sort_values(["toxic", "first", "doc_id"])  # like examples share blocks, which keeps the bounds tight
    weights = np.zeros((len(features), -(-max(len(rows), 1) // BLOCK) * BLOCK), dtype=np.float32)
    for i, (at, own) in enumerate(zip(rows["at"], rows["weight"], strict=True)):
        weights[np.asarray(at, dtype=np.int64), i] = own
    toxic = np.pad(rows["toxic"].to_numpy(dtype=np.float32), (0, weights.shape[1] - len(rows)))
    other = (sizes[0] / max(n_other, 1)) / (sizes[1] / max(n_toxic, 1))
    stands_for = np.where(toxic == 1, 1.0, other)
    ids = np.pad(rows["doc_id"].fillna(-1).to_numpy(dtype=np.int64), (0, weights.shape[1] - len(rows)))
    maxima = weights.reshape(len(features), -1, BLOCK).max(axis=2)
    return Examples(features, rarity, weights, maxima, toxic, stands_for.astype(np.float32), ids, sizes[1] / total)


def predict(docs: DataFrame, model: Examples) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FEATURES and SAMPLE_DOCS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = shared.value
        for batch in batches:
            found = [examples.score(grams([t or ""], GRAM)[0]) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in found], "evidence": [e for _, e in found]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, score double, evidence array<long>")
