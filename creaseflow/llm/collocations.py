"""Phrases whose words stand together more often than their parts suggest.

Texts are split into pieces at punctuation and line ends, pieces into words.  Each
word is counted only as the start of the longest window, with the following words as
further columns and an empty word beyond a piece's end.  Every shorter phrase is a
prefix of such windows, so one ROLLUP over the counted windows gives the counts of
all phrases; no shorter windows are ever made.

Most windows of a corpus occur once, so their shuffle decides the cost.  Each task
counts the windows of its texts and sends them as sorted lines of text, many to a row, which
takes about a third of the room of a row for each window.

A phrase is scored by its weakest cut: how often it occurs, squared, against the
product of the counts of its two parts.  Phrases that mostly occur inside a longer
one are dropped.

Defined results: a null text has no words; documents without a language form the
group ``und``; a repeated document counts each time; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.llm.common import cut

PIECE_END = r"[.,;:!?\x0A-\x0D]"
MIN_COUNT = 10
MAX_WORDS = 3
#: A phrase is dropped if a longer one around it has at least this share of its occurrences, in percent.
CONTAINED_PERCENT = 50
TOP = 2_000
#: Bytes of text whose windows are counted together in a task.
CHUNK = 4 << 20
#: Groups that windows are dealt into by their first word; those of one word go to ``SPREAD`` groups, by the second.
PARTS, SPREAD = 4096, 16


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``CHUNK`` bytes of text, whole texts each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes, dtype=np.int64) // CHUNK
        starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]]) if len(chunk) else []
        for start, end in zip(starts, [*starts[1:], len(chunk)], strict=True):
            yield batch.slice(start, end - start)


def _windows(batch: pa.RecordBatch, size: int) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """All words, and for each word of the texts its language and the codes of its window."""
    text = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
    marked = pc.binary_join_element_wise(pc.replace_substring_regex(text, PIECE_END, " \n "), "\n", " ")
    split = pc.split_pattern_regex(marked, "[ \t]+")
    coded = split.flatten().dictionary_encode()
    words, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    lang = np.repeat(np.arange(len(batch)), split.value_lengths().to_numpy())
    real = code != words.index("").as_py()
    code, lang = code[real], lang[real]
    end = words.index("\n").as_py()
    columns, ended = [code], code == end
    for k in range(1, size):
        following = np.r_[code[k:], np.full(min(k, len(code)), end)]
        ended = ended | (following == end)
        columns.append(np.where(ended, end, following))
    starts = code != end
    return pc.if_else(pc.equal(words, "\n"), "", words), lang[starts], [c[starts] for c in columns]


def _count(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """One row for each language and part: its windows as lines of their words and count."""
    words, row, columns = _windows(batch, size)
    langs = batch.column("lang").dictionary_encode()
    lang = langs.indices.to_numpy()[row].astype(np.int64)
    hashed = np.array([crc32(w) for w in words.cast(pa.binary()).to_pylist()], dtype=np.int64)
    part = (hashed[columns[0]] + hashed[columns[1]] % SPREAD) % PARTS
    group = key = lang * PARTS + part
    for column in columns:
        key = key * len(words) + column
        if column is not columns[-1]:
            key = np.unique(key, return_inverse=True)[1]
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    lines = pc.binary_join_element_wise(*(words.take(pa.array(c[at])) for c in columns), pa.array(counts).cast(pa.string()), " ")
    first = np.flatnonzero(np.r_[True, np.diff(group[at]) != 0]) if len(at) else np.zeros(0, dtype=np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays(np.r_[first, len(at)].astype(np.int32), lines), "\n")
    at = at[first]
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at])), pa.array(part[at]), joined], names=["lang", "part", "windows"])


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` (its words), ``n_words``, ``a``: phrases found at least ``min_count`` times.

    The row with no words holds the number of all words of the language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield _count(chunk, max_words)

    names = [f"w{k + 1}" for k in range(max_words)]
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sent = texts.mapInArrow(run, "lang string, part long, windows string").repartition("lang", "part")
    line = F.split("line", " ")
    windows = sent.select("lang", "part", F.explode(F.split("windows", "\n")).alias("line")).select(
        "lang", "part", *(line[k].alias(n) for k, n in enumerate(names)), line[max_words].cast("long").alias("n")
    )
    # All windows with the same first two words are in one partition, so these sums shuffle nothing.
    counted = windows.groupBy("lang", "part", *names).agg(F.sum("n").alias("n"))
    for k in reversed(range(1, max_words)):
        # What is too rare to be a phrase counts for its prefixes only.
        of_prefix = F.sum("n").over(Window.partitionBy("lang", "part", *names[: k + 1]))
        counted = counted.withColumn(f"often{k}", (of_prefix if k < max_words - 1 else F.col("n")) >= min_count)
    frequent = [F.when(F.col(f"often{k}"), F.col(names[k])).otherwise("").alias(names[k]) for k in range(1, max_words)]
    summed = counted.select("lang", "w1", *frequent, "n").rollup("lang", *names).agg(F.sum("n").alias("a"), F.grouping_id().alias("level"))
    # At level 2**k - 1 the last k words are summed over; a prefix that ends in an empty word is no phrase.
    n_words = max_words - F.bit_count("level")
    last = F.element_at(F.array(F.lit("-"), *names), (F.col("n_words") + 1).cast("int"))
    phrases = summed.where(F.col("level") < 2**max_words).withColumn("n_words", n_words).where(last != "")
    return phrases.where((F.col("a") >= min_count) | (F.col("n_words") == 0)).select(
        "lang", F.slice(F.array(*names), F.lit(1), F.col("n_words")).alias("phrase"), "n_words", "a"
    )


def _exact_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def _first(phrases: DataFrame, keys: list, top: int) -> DataFrame:
    """The ``top`` phrases of each group, with their ``rank``; used on parts of a language first, as one may hold most phrases."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def mine(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT, top: int = TOP,
) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``: each language's ``top`` phrases.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its lowest-scoring cut
    and ``n`` all words of the language.
    """
    counts = cut(phrase_counts(docs, max_words, min_count))
    candidates = counts.where("n_words >= 2")
    parts = counts.where(F.col("n_words").between(1, max_words - 1)).select("lang", "phrase", F.col("a").alias("part"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    halves = cuts.withColumns({
        "left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.col("n_words")),
    })
    left = parts.withColumnsRenamed({"phrase": "left", "part": "l"})
    right = parts.withColumnsRenamed({"phrase": "right", "part": "r"})
    scored = halves.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    score = _exact_score(F.col("a"), F.col("l"), F.col("r"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.sequence(F.lit(1), F.col("n_words") - F.col("inner") + 1)
    inside = (
        candidates.where("n_words > 2")
        .select("*", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("inner"))
        .select("*", F.explode(starts).alias("start"))
        .groupBy("lang", F.slice("phrase", F.col("start"), F.col("inner")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True))
    )
    named = kept.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.*")
    best = _first(_first(named, ["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], top), ["lang"], top)
    totals = counts.where("n_words = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
