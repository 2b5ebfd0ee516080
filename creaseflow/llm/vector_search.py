"""Nearest neighbours by inner product: a block matrix join with bounded 8-bit products.

Every vector is written as whole numbers from -127 to 127 times a scale of its own.
The product of two such code matrices gives a tile of approximate scores; the parts
of the vectors that the codes miss bound the error of each score (Cauchy-Schwarz).
Pairs whose highest possible score can't enter the query's heap are done with; the
others are scored on the original vectors in double precision.  Nothing is left out
that could be among the nearest, so the result equals a search of all pairs.

Defined results: vectors that are null, empty, all zero or hold a null or non-finite
component take no part, nor do rows without an id; of rows that share an id one
counts, that with the smallest vector; only vectors of equal length are compared; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.blocks import Best, matrix, meetings, one_per_id, ranked, usable_vector, whole_cells
from creaseflow.llm.common import cut

LEVELS = 127
#: Queries and rows of one tile of products.
TILE = (1024, 4096)
#: Pairs scored on the original vectors at a time.
PAIRS = 65_536


class _Coded:
    """Vectors as 8-bit codes, with what is needed to bound the error."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(np.float64)
        self.scale = np.abs(self.vectors).max(axis=1) / LEVELS
        codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8)
        known = codes * self.scale[:, None]
        self.missed = np.linalg.norm(self.vectors - known, axis=1)
        self.known = np.linalg.norm(known, axis=1)
        self.length = np.linalg.norm(self.vectors, axis=1)
        # Sums of 8-bit products are whole numbers that a float holds exactly, so the fast float product serves.
        exact = vectors.shape[1] * LEVELS**2 < 2**24
        self.codes = codes.astype(np.float32 if exact else np.float64)


def _search(queries: pa.Table, rows: pa.Table, k: int) -> tuple[np.ndarray, list[int], list[float]]:
    """The nearest ``k`` of one cell's rows for each of its queries."""
    own, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
    q, r = _Coded(matrix(queries, "vector")), _Coded(matrix(rows, "vector"))
    best = Best(len(own), k, np.float64)
    unit = r.length.max()  # keeps single precision away from its limits
    scale = (r.scale / unit).astype(np.float32)
    # Highest error of a score, in units of the query's scale: known part x missed part, both ways, and rounding.
    query_side = np.stack([q.known / q.scale, q.missed / q.scale], axis=1).astype(np.float32)
    row_side = np.stack([(r.missed + 4e-6 * r.length) / unit + 1e-30, r.length / unit], axis=0).astype(np.float32)
    for a in range(0, len(own), TILE[0]):
        qs = slice(a, a + TILE[0])
        for b in range(0, len(ids), TILE[1]):
            rs = slice(b, b + TILE[1])
            score = (q.codes[qs] @ r.codes[rs].T).astype(np.float32, copy=False)
            score *= scale[rs]
            error = query_side[qs] @ row_side[:, rs]
            least = best.least[qs] / (q.scale[qs] * unit)
            if score.shape[1] > k:  # one more than k, as the query itself may be among them
                sure = np.partition(score - error, -k - 1, axis=1)[:, -k - 1]
                least = np.maximum(least, sure)
            score += error
            near, at = np.nonzero(score >= least[:, None].astype(np.float32))
            for i in range(0, len(near), PAIRS):
                query, row = near[i : i + PAIRS] + a, at[i : i + PAIRS] + b
                other = own[query] != ids[row]
                query, row = query[other], row[other]
                best.offer(query, ids[row], (q.vectors[query] * r.vectors[row]).sum(axis=1))
    return best.rows()


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` rows nearest to each query row.

    Queries are the rows where ``is_query`` holds, a condition on the id; a query is
    never its own neighbour.
    """
    usable = vectors.where(usable_vector(F.col(vector_column)) & F.exists(vector_column, lambda x: x != 0))
    chosen = usable.select(F.col(id_column).alias("own"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = cut(one_per_id(chosen, "own", ["vector", "asks"]).withColumn("size", F.size("vector").cast("long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, others in whole_cells(batches):
            query, ids, scores = _search(queries, others, k)
            owners = queries.column("id").to_numpy()[query]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
                names=["query_id", "id", "score"],
            )

    met = meetings(rows.where("asks").drop("asks"), rows.drop("asks"), "size")
    found = met.mapInArrow(run, "query_id long, id long, score double")
    return ranked(found, ["query_id"], k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
