"""A stated set of queries against all rows, in blocks.

Queries and rows are dealt into blocks by a hash of their ids, and every query
block meets every row block in a cell of its own.  A cell never holds more than
about two blocks of rows, however the data grow or repeat, so any number of tasks
can share the work and a lost one is done again alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, of queries as well as of searched rows.
BLOCK = 16_384


def usable_vector(vector: Column) -> Column:
    """True for a vector with at least one component, none of them null, infinite or not a number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def meetings(queries: DataFrame, rows: DataFrame, size: str, block: int = BLOCK) -> DataFrame:
    """Both tables by ``cell``, queries (``is_row`` false) before rows.

    Both need a column ``id``; a column that one of them lacks is null there.
    Only queries and rows with the same value of ``size`` meet.  Queries and rows
    are counted first.
    """
    n_queries, n_rows = (max(1, -(-df.count() // block)) for df in (queries, rows))
    own = F.xxhash64("id")
    q, r = F.pmod(own, F.lit(n_queries)), F.pmod(own, F.lit(n_rows))

    def cell(q: Column, r: Column) -> Column:
        return ((F.col(size) * n_queries + q) * n_rows + r).alias("cell")

    every_r, every_q = F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))
    dealt_queries = queries.select("*", F.lit(False).alias("is_row"), every_r.alias("r")).withColumn("cell", cell(q, F.col("r")))
    dealt_rows = rows.select("*", F.lit(True).alias("is_row"), every_q.alias("q")).withColumn("cell", cell(F.col("q"), r))
    met = dealt_queries.drop("r").unionByName(dealt_rows.drop("q"), allowMissingColumns=True)
    return met.repartition("cell").sortWithinPartitions("cell", "is_row")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The queries and the rows of each cell; cells without either are left out."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else []
        for start, end in zip(starts, [*starts[1:], len(cells)], strict=True):
            if parts and parts[-1].column("cell")[0].as_py() != cells[start]:
                yield from _split(parts)
                parts = []
            parts.append(batch.slice(start, end - start))
    if parts:
        yield from _split(parts)


def _split(parts: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    table = pa.Table.from_batches(parts).combine_chunks()
    n_queries = table.num_rows - int(table.column("is_row").to_numpy().sum())
    if 0 < n_queries < table.num_rows:
        yield table.slice(0, n_queries), table.slice(n_queries)


def matrix(table: pa.Table, name: str) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    flat = table.column(name).combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of arrays, one for each of its rows."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


class Best:
    """The ``k`` highest scores of each query, ties to the smaller id: one heap per query."""

    def __init__(self, queries: int, k: int, dtype: type) -> None:
        self.k = k
        self.heaps: list[list[tuple]] = [[] for _ in range(queries)]
        #: What a score must reach to enter a query's heap.
        self.least = np.full(queries, -np.inf if dtype is np.float64 else np.iinfo(dtype).min, dtype=dtype)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = scores >= self.least[query]
        query, ids, scores = query[keep], ids[keep], scores[keep]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k  # no more than k of one query can enter
        for q, i, s in zip(query[top].tolist(), ids[top].tolist(), scores[top].tolist(), strict=True):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heapq.heappush(heap, (s, -i))
            else:
                heapq.heappushpop(heap, (s, -i))
            if len(heap) == self.k:
                self.least[q] = heap[0][0]

    def rows(self) -> tuple[np.ndarray, list[int], list]:
        """Query number, id and score of all that are held."""
        held = [(q, -i, s) for q, heap in enumerate(self.heaps) for s, i in heap]
        query, ids, scores = zip(*held, strict=True) if held else ((), (), ())
        return np.array(query, dtype=np.int64), list(ids), list(scores)


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` rows of each key over all cells, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def one_per_id(rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """``id`` and ``columns``, one row per id: the smallest of rows that share it; rows without an id are left out."""
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in [id_column, *columns]))
    least = F.min(F.struct(*columns)).alias("least")
    return rows.where(known).groupBy(F.col(id_column).cast("long").alias("id")).agg(least).select("id", "least.*")
