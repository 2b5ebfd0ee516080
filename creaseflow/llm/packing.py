"""Best-fit packing of documents into training sequences of fixed capacity.

Documents become pieces: one longer than the capacity is cut into full pieces,
its first piece holding what is left over.  Pieces then find sequences by best
fit, the largest first, in bulk-synchronous supersteps:

1. Spark range-sorts the pieces: it counts them per size and numbers those of one
   size, so a piece is known by its size and rank.
2. Each superstep takes the largest size left and sweeps to its successor, the
   smallest gap that holds it.  All pieces of that size and all sequences with
   that gap are matched at once; the ranks say which piece gets which sequence.
3. The gaps shrink, new sequences open for what no gap holds, and the next
   superstep begins.

Pieces of one size are alike, and so are sequences with one history, so the
supersteps work on runs of them: their state depends on the capacity, not on the
number of documents.  Spark then gives every piece its place from the runs.

Defined results: a null text counts as empty, and an empty document is a piece
with its end id alone.  Repeated rows and null ids are packed like any others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.llm.common import cut, hinted
from creaseflow.llm.tokens import END_ID, encoder, tokenizer_path

CAPACITY = 1024


def cut_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every whole document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``place``.

    ``place`` counts the pieces of one length within a task.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen = encoder(path).encode, Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist()), strict=True):
                ids = np.append(np.frombuffer(ids, dtype="<u2"), END_ID).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), seen[b - a]))
                    seen[b - a] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "place"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, place long"
    )


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each size go: rows of (size, first, last, each, sequence, offset).

    Pieces ``first`` to ``last`` of that size fill sequences from number
    ``sequence`` on, ``each`` to a sequence, from ``offset`` in it.
    """
    runs, opened = [], 0
    gaps: list[int] = []  # in order of size
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence and number of sequences
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                gap, each = capacity, capacity // size
                first, number = opened, -(-left // each)
                opened += number
            else:
                gap, each = gaps[at], gaps[at] // size
                first, number = free[gap].pop()
                if not free[gap]:
                    gaps.pop(at)
            full = min(number, left // each)
            rest = left - full * each if full < number else 0
            used = [(first, full, each), (first + full, 1 if rest else 0, rest)]
            for sequence, n, pieces in used:
                if n:
                    runs.append((size, rank, rank + n * pieces - 1, pieces, sequence, capacity - gap))
                    rank, left = rank + n * pieces, left - n * pieces
            touched = full + (1 if rest else 0)
            for sequence, n, room in [
                *((sequence, n, gap - pieces * size) for sequence, n, pieces in used),
                (first + touched, number - touched, gap),
            ]:
                if n and room:
                    if not free[room]:
                        insort(gaps, room)
                    free[room].append((sequence, n))
    return runs


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and in its training sequence.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.
    """
    spark = docs.sparkSession
    task = F.shiftright(F.monotonically_increasing_id(), 33)
    pieces = cut(cut_documents(docs, capacity, tokenizer).withColumn("task", task))
    counts = cut(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # up to capacity
    runs = spark.createDataFrame(
        best_fit(totals, capacity), "length long, first long, last long, each long, sequence long, at long"
    )
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    earlier = counts.select("length", "task", earlier.alias("earlier"))
    ranked = pieces.join(hinted(earlier, counts.count()), ["length", "task"]).withColumn(
        "rank", F.col("place") + F.col("earlier")
    )
    within = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(runs), "length")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
            (F.col("at") + within % F.col("each") * F.col("length")).alias("offset"),
        )
    )
