"""Language identification by n-gram filters with one bit per language.

A Bloom filter per language holds the character n-grams common in it.  The
filters lie side by side, bit-sliced: a slot has a bit for every language in as
many 64-bit masks as they need, so one lookup a mask returns all languages that
contain an n-gram.  A
text's n-grams are counted per language bit, each count is corrected for the hits
that the filter's fill makes by chance, and the highest count decides.

``fit`` learns from at most about ``SAMPLE_DOCS`` documents per language, chosen
by a hash of their ids; ``predict`` reads every text in full.

Defined results: a null text, one without letters, or any text when nothing was
learned, is ``und`` with score 0.  Rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_DOCS = 2000
GRAM = 4
SLOTS = 1 << 18
#: An n-gram belongs to a language if at least this share of its sampled documents has it.
MIN_SHARE = 0.01
#: Languages of one mask.
BITS = 64


@dataclass(frozen=True)
class LanguageFilters:
    """Names by bit, two tables of masks (a row for every ``BITS`` languages), and each language's rate of chance hits."""

    names: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray


def grams(texts: list[str], size: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all n-grams of the lower-cased texts, and where each text's begin.

    Every text is framed by spaces, so even one letter has an n-gram.
    """
    framed = [" " * (size - 1) + t.lower() + " " for t in texts]
    points = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    sizes = np.array([len(t) for t in framed])
    hashes = np.zeros(len(points) - size + 1, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x100000001B3) + points[i : len(points) - size + 1 + i]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    return hashes, starts


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(46)).astype(np.int64), (hashes >> np.uint64(28) & np.uint64(SLOTS - 1)).astype(np.int64)


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Learn the filters from rows with ``doc_id``, ``text`` and a non-null ``lang``."""
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("docs")).orderBy("lang").collect()
    names = tuple(r["lang"] for r in sizes)
    sampled = {r["lang"]: min(r["docs"], sample_docs) for r in sizes}
    by_lang = lambda values: F.coalesce(*(F.when(F.col("lang") == n, F.lit(v)) for n, v in values.items()), F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    chosen = draw < by_lang({r["lang"]: 1_000_000 * sampled[r["lang"]] / r["docs"] for r in sizes})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                per_text = [np.unique(grams([t])[0]) for t in own["text"]]
                found, n = np.unique(np.concatenate(per_text), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "docs": n})

    counts = docs.where(chosen).mapInPandas(count, "lang string, gram long, docs long")
    least = by_lang({name: max(1.0, MIN_SHARE * n) for name, n in sampled.items()})
    common = counts.groupBy("lang", "gram").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    learned = common.select("lang", "gram").toPandas()  # bounded by the sample
    masks = np.zeros((2, -(-len(names) // BITS), SLOTS), dtype=np.uint64)
    for bit, name in enumerate(names):
        own = learned.loc[learned["lang"] == name, "gram"].to_numpy(dtype=np.int64).view(np.uint64)
        for table, slots in zip(masks, _slots(own), strict=True):
            table[bit // BITS, np.unique(slots)] |= np.uint64(1 << bit % BITS)
    filled = [[((table[bit // BITS] >> np.uint64(bit % BITS)) & np.uint64(1)).mean() for table in masks] for bit in range(len(names))]
    return LanguageFilters(names, masks, np.array([a * b for a, b in filled]))


def classify(texts: list[str], model: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """The language of each text and the winner's share of all languages' corrected counts."""
    hashes, starts = grams(texts)
    first, second = _slots(hashes)
    total = np.diff(np.r_[starts, len(hashes)])
    counts = np.empty((len(model.names), len(texts)))
    for bit, chance in enumerate(model.chance):
        if bit % BITS == 0:
            masks = model.masks[0, bit // BITS][first] & model.masks[1, bit // BITS][second]
        hits = np.add.reduceat((masks >> np.uint64(bit % BITS) & np.uint64(1)).astype(np.int32), starts)
        counts[bit] = np.clip((hits - total * chance) / (1 - min(chance, 0.999)), 0, None)
    best, every = counts.argmax(axis=0), counts.sum(axis=0)
    scores = np.divide(counts.max(axis=0), every, out=np.zeros(len(texts)), where=every > 0)
    return [model.names[i] for i in best], scores


def predict(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by SLOTS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters = shared.value
        for batch in batches:
            known = batch["has_letter"].to_numpy(dtype=bool) & bool(filters.names)
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            rows = np.flatnonzero(known)
            for i in range(0, len(rows), 100):
                part = rows[i : i + 100]
                names[part], scores[part] = classify(batch["text"].iloc[part].tolist(), filters)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("has_letter")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter)
    return rows.mapInPandas(run, "doc_id long, lang_pred string, score double")
