"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set.  Fingerprints within ``MAX_DISTANCE`` bits are linked, and
linked documents form components.

Two fingerprints that close agree on at least two of ``MAX_DISTANCE + 2`` equal
blocks of bits, so each is dealt out once for every pair of blocks and compared
with those of the same block values.  The comparison works on bit planes: plane
*k* holds bit *k* of all fingerprints of a partition, so one XOR compares that
bit for 64 pairs, carry-save counters add up the distances of all pairs at once,
and a run is abandoned as soon as every distance exceeds the radius.

Defined results: null and wordless texts get fingerprint zero and are linked like
any other; a null id stays in the result and never names a component unless all
ids of its component are null; repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.common import cut, text_key
from creaseflow.llm.components import Forest, connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
#: Distinct fingerprints of one block value that are compared in one task; more are split.
MAX_GROUP = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes: only A-Z, and ASCII white space
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(42))), dtype=np.uint64).astype(">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (of the text), ``bits``: each document's fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [_signed(fingerprint(t, shingle_words)) for t in batch["text"]]
            yield batch[["doc_id", "key"]].assign(bits=np.array(bits, dtype=np.int64))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]), docs["text"].alias("text"))
    return rows.mapInPandas(run, "doc_id long, key long, bits long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Row *k* holds bit *k* of all values, packed 64 to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype=np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes with every value moved ``by`` places down."""
    words, bits = divmod(by, 64)
    moved = np.zeros_like(planes)
    kept = planes.shape[1] - words
    moved[:, :kept] = planes[:, words:]
    if bits:
        upper = np.zeros_like(moved)
        upper[:, :-1] = moved[:, 1:]
        moved = (moved >> np.uint64(bits)) | (upper << np.uint64(64 - bits))
    return moved


def _near(planes: np.ndarray, other: np.ndarray, radius: int) -> np.ndarray:
    """Words whose bit is set where the two values differ in at most ``radius`` bits."""
    counters = [np.zeros(planes.shape[1], dtype=np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(planes.shape[1], dtype=np.uint64)
    for k in range(BITS):
        carry = planes[k] ^ other[k]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if k % 8 == 7:
            over |= _above(counters, radius)
            if (over == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
                break
    return ~(over | _above(counters, radius))


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the counters, read as binary numbers, exceed ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            equal &= counters[i]
        else:
            above |= equal & counters[i]
            equal &= ~counters[i]
    return above


def near_pairs(groups: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of one group (sorted by it) whose values differ in at most ``radius`` bits."""
    sizes = np.diff(np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]))
    room = np.repeat(sizes, sizes) - (np.arange(len(groups)) - np.repeat(np.r_[0, np.cumsum(sizes)[:-1]], sizes))
    rows = np.arange(len(groups))
    step, planes = 1, None
    while True:
        active = room > step
        if not active.any():
            return
        if planes is None or active.mean() < 0.5:  # keep only the groups that still have pairs this far apart
            longer = np.repeat(sizes, sizes) > step
            groups, values, room, rows = groups[longer], values[longer], room[longer], rows[longer]
            sizes = sizes[sizes > step]
            active, planes = room > step, _planes(values)
        near = _near(planes, _shifted(planes, step), radius)
        found = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")[: len(values)].astype(bool) & active)
        if len(found):
            yield rows[found], rows[found + step]
        step += 1


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a``, ``b``: enough links between close values of ``bits`` to connect all that are close.

    Each task returns links that join two sets not yet joined in it, so a group
    of any size gives fewer links than it has members.
    """
    n_blocks = max_distance + 2
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    keys = [
        F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(_signed(m | n))).alias("value"))
        for i, (m, n) in enumerate(combinations(masks, 2))
    ]
    dealt = distinct.select("bits", F.inline(F.array(*keys)))
    shared = cut(dealt.groupBy("pair", "value").agg(F.count("*").alias("size")).where("size > 1"))
    parts = F.ceil(F.col("size") / MAX_GROUP).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    # A large group is cut into parts, and each pair of parts meets in a task of its own.
    met = (
        dealt.join(shared, ["pair", "value"])
        .withColumn("parts", parts)
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bits", F.xxhash64("pair", "value", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
                whole = rest["meeting"].to_numpy() != rest["meeting"].iloc[-1]
                ready, rest = rest[whole], rest[~whole]
            else:
                ready = rest
            if ready is None or len(ready) == 0:
                continue
            meeting, bits = ready["meeting"].to_numpy(), ready["bits"].to_numpy()
            forest, out = Forest(), []
            for left, right in near_pairs(meeting, bits.view(np.uint64), max_distance):
                for a, b in zip(bits[left].tolist(), bits[right].tolist(), strict=True):
                    if forest.join(a, b):
                        out.append((a, b))
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(run, "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The non-empty batches, then None."""
    for batch in batches:
        if len(batch):
            yield batch
    yield None


def _placed(own: DataFrame, max_distance: int) -> DataFrame:
    """``bits``, ``component`` (its smallest fingerprint), ``first``: the document that stands for a fingerprint.

    That is the one with the smallest id, then text hash; documents without an id come last.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = cut(own.groupBy("bits").agg(F.min(place).alias("first")))
    joined = connected_components(links(first.select("bits"), max_distance))
    return first.join(joined, first["bits"] == joined["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``.

    ``component_id`` is the smallest id reachable through links.
    """
    own = cut(fingerprints(docs, shingle_words))
    placed = _placed(own, max_distance)
    named = placed.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    by_bits = placed.join(named, "component").select("bits", "component_id")
    return own.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with exactly one row of every component: the one with the smallest id, then text hash.

    Ids may be missing or repeat; a document without an id stays if no other of its component has one.
    """
    placed = _placed(cut(fingerprints(docs, shingle_words)), max_distance)
    kept = placed.groupBy("component").agg(F.min("first").alias("kept")).select("kept.doc_id", "kept.key")
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"),
        docs["doc_id"].cast("long").alias("own_id"), text_key(docs["text"]).alias("own_key"),
    )
    same = rows["own_id"].eqNullSafe(kept["doc_id"]) & (rows["own_key"] == kept["key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_key"]).select("doc.*")
