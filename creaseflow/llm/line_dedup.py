"""Removing lines that repeat across a corpus, exactly or nearly.

Lines of at least ``MIN_WORDS`` words are compared by their character shingles.
MinHash signatures put similar lines into common bands with high recall; lines
that share a band are compared by the exact Jaccard similarity of their shingles;
those at ``SIMILARITY`` or more are linked, and of each connected group the line
in the document with the smallest id stays.  Shorter lines are grouped only with
exact repeats.

The more lines a corpus has, the more of them share a band by chance.  So a band's
lines first meet as parities, about a bit for each character, which show that most
of them differ too much.  Only texts of lines that may resemble another are
sent on and compared.

A band's lines pass one by one.  Each is compared with every group of lines linked
so far, member by member until one resembles it, and joins all groups it resembles.
Only pairs that are connected already go uncompared, so a large group of like lines
costs few comparisons and chains of edited copies stay whole.  Bands with the same
lines are compared once, and large bands are split over several tasks.

Defined results: null texts stay null; blank lines are never removed; a
document may lose all its lines and is then empty; a row that repeats both id and
text is treated like the row it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.common import cut, hinted, let, text_key
from creaseflow.llm.components import connected_components

MIN_WORDS = 5
SIMILARITY = 0.8
#: Characters of a shingle; short ones let lines of ordinary length differ by a word.
SHINGLE = 5
#: Bits of a line's sketch, and shingles that only one of two like lines has, at most, for each of the shorter line's.
SKETCH_BITS = 2048
MOST_DIFFERENT = 1 / SIMILARITY - 1 + 1e-9
#: Bits of a short line's parities.
LEAST_BITS = 64
BANDS = 8
ROWS = 4
#: Lines of one band that are compared in one task; more are split into parts that meet in pairs.
MAX_GROUP = 1024
#: Line hashes up to which they are broadcast to find their lines; beyond it all lines are shuffled.
BROADCAST_LINES = 2_000_000

_LONG_LINE = f"(?:[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]+){{{MIN_WORDS - 1}}}[^\\x20\\x09-\\x0D]"
_NOT_BLANK = "[^\\x20\\x09-\\x0D]"
_BAND_NAMES = [f"band_{i}" for i in range(BANDS)]


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (of the text), ``at``, ``line`` (hash), ``words`` (the line) of all lines that are not blank."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]), docs["text"].alias("text"))
    placed = texts.select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("at", "words"))
    placed = placed.where(F.col("words").rlike(_NOT_BLANK)).withColumn("words", F.trim("words"))
    long = F.col("words").rlike(_LONG_LINE).alias("long")
    return placed.select("doc_id", "key", "at", F.xxhash64("words").alias("line"), long, "words")


def _points(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all lines, each at least a shingle long, and where each line ends."""
    padded = [x.ljust(SHINGLE) for x in lines]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.r_[points, np.zeros(SHINGLE, dtype=np.uint32)].astype(np.uint64), np.cumsum([len(x) for x in padded], dtype=np.int64)


def _rolled(points: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the shingle that begins at each point."""
    hashes = np.zeros(len(points) - SHINGLE + 1, dtype=np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * np.uint64(0x100000001B3) + points[i : len(points) - SHINGLE + 1 + i]
    return hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def signatures(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` band values for each line."""
    points, ends = _points(lines)
    # Every line's first shingle, and the first that runs beyond its end.
    bounds = np.stack([np.r_[0, ends[:-1]], ends - SHINGLE + 1], axis=1).ravel()
    hashes = _rolled(points).astype(np.uint32)
    draws = np.random.default_rng(7).integers(1, 1 << 31, size=(BANDS * ROWS, 2), dtype=np.uint32)
    bands = np.zeros((len(lines), BANDS), dtype=np.uint64)
    for i, (factor, shift) in enumerate(draws):
        least = np.minimum.reduceat(hashes * (factor * np.uint32(2) + np.uint32(1)) ^ shift, bounds)[::2]
        band = i // ROWS
        bands[:, band] = (bands[:, band] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    return bands.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lines = batch.pop("words").tolist()
        parts = [signatures(lines[i : i + 100]) for i in range(0, len(lines), 100)]  # parts fit the processor's cache
        bands = np.concatenate(parts) if parts else np.zeros((0, BANDS), dtype=np.int64)
        yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(bands, columns=_BAND_NAMES)], axis=1)


def shingles(line: str) -> np.ndarray:
    """The line's different character shingles, each as a 64-bit hash, in order; a shorter line is one shingle."""
    points = np.frombuffer(line.ljust(SHINGLE).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    hashes = np.zeros(len(points) - SHINGLE + 1, dtype=np.uint64)
    for i in range(SHINGLE):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + points[i : len(hashes) + i]
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles have a Jaccard similarity of at least ``SIMILARITY``."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common >= SIMILARITY * (len(both) - common)


def sketches(lines: list[str]) -> list[int]:
    """For each line the set of its shingles' ``SKETCH_BITS``-bit hashes, as one whole number."""
    points, ends = _points(lines)
    hashes = _rolled(points) % np.uint64(SKETCH_BITS)
    sizes = np.diff(ends, prepend=0)
    own = np.repeat(np.arange(len(lines)), sizes - SHINGLE + 1)
    skipped = np.arange(len(lines)) * (SHINGLE - 1)  # windows that run beyond a line's end are no shingles
    marked = np.zeros((len(lines), SKETCH_BITS), dtype=bool)
    marked[own, hashes[np.arange(len(own)) + skipped[own]]] = True
    return [int.from_bytes(row, "little") for row in np.packbits(marked, axis=1)]


def parities(lines: list[str]) -> list[bytes]:
    """For each line bits that tell whether an odd number of its different shingles fall on them.

    The number of bits is a power of two near the number of shingles.
    """
    points, ends = _points(lines)
    counts = np.diff(ends, prepend=0) - SHINGLE + 1
    own = np.repeat(np.arange(len(lines), dtype=np.uint64), counts)
    hashes = _rolled(points)[np.arange(len(own)) + own.astype(np.int64) * (SHINGLE - 1)]
    each = np.sort(own << np.uint64(32) | hashes)
    each = each[np.r_[True, each[1:] != each[:-1]]]
    own, hashes = (each >> np.uint64(32)).astype(np.int64), (each & np.uint64(0xFFFFFFFF)).astype(np.int64)
    bits = 1 << np.ceil(np.log2(np.maximum(counts * 0.75, LEAST_BITS))).astype(np.int64)
    until = np.cumsum(bits)
    odd = np.bincount((until - bits)[own] + (hashes & (bits - 1)[own]), minlength=until[-1]) & 1
    packed = np.packbits(odd.astype(bool), bitorder="little").tobytes()
    return [packed[end - size : end] for end, size in zip((until // 8).tolist(), (bits // 8).tolist(), strict=True)]


def may_be_alike(a: tuple[int, int, int], b: tuple[int, int, int]) -> bool:
    """False only for lines that are not ``alike``; each is given by its number of shingles, its bits and their number.

    Every bit in which the parities differ stands for a shingle of its own that only one
    line has.  Parities of more bits are folded to as many as the other's.
    """
    (most_a, odd_a, bits_a), (most_b, odd_b, bits_b) = (a, b) if a[2] <= b[2] else (b, a)
    while bits_b > bits_a:
        bits_b //= 2
        odd_b = odd_b >> bits_b ^ odd_b & (1 << bits_b) - 1
    return (odd_a ^ odd_b).bit_count() <= MOST_DIFFERENT * min(most_a, most_b)


def _with_parities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.drop_duplicates("line")
        lines = batch["words"].tolist()
        odd = [x for i in range(0, len(lines), 100) for x in parities(lines[i : i + 100])]
        yield pd.DataFrame({"line": batch["line"].to_numpy(), "most": [max(len(x) - SHINGLE, 0) + 1 for x in lines], "odd": odd})


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each meeting in groups outside of which they resemble none; a line alone is left out.

    The rows come in order of meetings.  Groups of the same lines get the same number.
    """
    meeting, groups = None, []

    def gathered() -> list[tuple[int, int]]:
        found = []
        for group in groups:
            if len(group) > 1:
                keys = sorted(key for key, _ in group)
                number = int.from_bytes(blake2b(np.array(keys, dtype=np.int64).tobytes(), digest_size=8).digest(), "little", signed=True)
                found += [(number, key) for key in keys]
        return found

    for batch in batches:
        found = []
        for own, key, most, odd in zip(*(batch[x].tolist() for x in ["meeting", "line", "most", "odd"]), strict=True):
            if own != meeting:
                found += gathered()
                meeting, groups = own, []
            line = (most, int.from_bytes(odd, "little"), 8 * len(odd))
            joined, apart = [(key, line)], []
            for group in groups:
                if any(may_be_alike(line, other) for _, other in group):
                    joined += group
                else:
                    apart.append(group)
            groups = [joined, *apart]
        yield pd.DataFrame(found, columns=["meeting", "line"], dtype="int64")
    yield pd.DataFrame(gathered(), columns=["meeting", "line"], dtype="int64")


class Line:
    """A line with what tells cheaply that others differ too much, and its shingles once they are needed."""

    def __init__(self, key: int, words: str, sketch: int) -> None:
        self.key, self.words, self.sketch = key, words, sketch
        self.most = max(len(words) - SHINGLE, 0) + 1

    @cached_property
    def shingles(self) -> np.ndarray:
        return shingles(self.words)

    def like(self, other: Line) -> bool:
        """As ``alike`` of both lines' shingles.

        Every bit in which the sketches differ stands for a shingle of its own that only
        one line has, so too many of them rule the pair out without a look at the texts.
        """
        if (self.sketch ^ other.sketch).bit_count() > MOST_DIFFERENT * min(self.most, other.most):
            return False
        return alike(self.shingles, other.shingles)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect all like lines of a meeting; the rows come in order of meetings."""
    meeting, groups = None, []
    for batch in batches:
        found = []
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            texts = part["words"].tolist()
            for own, key, words, sketch in zip(part["meeting"].tolist(), part["line"].tolist(), texts, sketches(texts), strict=True):
                if own != meeting:
                    meeting, groups = own, []
                line = Line(key, words, sketch)
                joined, apart = [line], []
                for group in groups:
                    like = next((other for other in group if line.like(other)), None)
                    if like is None:
                        apart.append(group)
                    else:
                        found.append((key, like.key))
                        joined += group
                groups = [joined, *apart]
        yield pd.DataFrame(found, columns=["line", "like"], dtype="int64")


def _links(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``line``, ``like``: links between different lines that connect all that are similar enough."""
    members = distinct.where("long").select("line", F.explode(F.array(*(F.col(x) for x in _BAND_NAMES))).alias("band"))
    members = members.where("band is not null").repartition("band")  # one shuffle serves the groups and the join
    content = [F.min("line").alias("first"), F.max("line").alias("last"), F.bit_xor(F.xxhash64("line")).alias("all")]
    shared = members.groupBy("band").agg(F.count("*").alias("size"), *content).where("size > 1")
    # Close copies share several bands with the same lines; one of these is enough.
    different = shared.groupBy("size", "first", "last", "all").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("size") / MAX_GROUP).cast("int").alias("parts")
    met = cut(members.join(different, "band").select("band", "line", parts))
    # A large band is cut into parts, and each pair of parts meets in a task of its own.
    dealt = (
        met.withColumn("part", F.pmod(F.xxhash64("line"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("line", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    )
    odd = _texts(lines, met).mapInPandas(_with_parities, "line long, most long, odd binary").dropDuplicates(["line"])
    near = cut(_meet(dealt, odd).mapInPandas(_gather, "meeting long, line long").distinct())
    return _meet(near, _texts(lines, near).dropDuplicates(["line"])).mapInPandas(_compare, "line long, like long")


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line``, ``words`` of all copies of the wanted lines."""
    wanted = cut(wanted.select("line").distinct())
    return lines.select("line", "words").join(F.broadcast(wanted) if wanted.count() <= BROADCAST_LINES else wanted, "line")


def _meet(dealt: DataFrame, known: DataFrame) -> DataFrame:
    """What is known of the lines of each meeting, in order of meetings."""
    met = dealt.join(known, "line").select("meeting", *known.columns)
    return met.repartition("meeting").sortWithinPartitions("meeting", "line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``removed``: the numbers of the lines to remove from each document that has any."""
    lines = _lines(docs)
    signed = lines.select("line", "long", "words").mapInPandas(_signed, ", ".join(["line long, long boolean", *(f"{x} long" for x in _BAND_NAMES)]))
    distinct = cut(signed.groupBy("line").agg(F.count("*").alias("n"), *(F.min(x).alias(x) for x in ["long", *_BAND_NAMES])))
    joined = connected_components(_links(lines, distinct))
    groups = distinct.select("line", "n").join(joined, distinct["line"] == joined["node"], "left")
    groups = cut(groups.where("n > 1 or node is not null").select("line", F.coalesce("component", "line").alias("component")))
    few = groups.count() <= BROADCAST_LINES
    marked = cut(lines.select("doc_id", "key", "at", "line").join(F.broadcast(groups) if few else groups, "line"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "at")
    kept = marked.groupBy("component").agg(F.min(place).alias("kept"))
    kept = F.broadcast(kept) if few else kept
    removed = marked.join(kept, "component").where(~place.eqNullSafe(F.col("kept")))
    return removed.groupBy("doc_id", "key").agg(F.collect_set("at").alias("removed"))


def _without(text: Column, removed: Column) -> Column:
    """The text without the numbered lines."""
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(kept(lines), lambda i: F.get(lines, i)), "\n"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_removed``, their number, as a last column."""
    found = cut(repeated_lines(docs.select("doc_id", "text")))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("key").alias("found_key"), "removed")
    named = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    same = named["doc_id"].cast("long").eqNullSafe(F.col("found_id")) & (F.xxhash64(named["text"]) == F.col("found_key"))
    joined = docs.alias("doc").join(hinted(found, found.count()).alias("found"), same, "left")
    removed = F.col("found.removed")
    text = F.when(removed.isNull(), named["text"]).otherwise(_without(named["text"], removed))
    return joined.select(
        *(text.alias(c) if c == "text" else column.alias(c) for c, column in named.items()),
        F.coalesce(F.size(removed), F.lit(0)).alias("n_removed"),
    )
