"""Benchmark decontamination by a prefix-filtered containment join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words (a
shorter item is one window).  A window can only lie in a document that has the
window's rarest word, so that word alone, its necessary prefix in rarity order,
is matched with the documents' words.  Rarity is counted in two steps: the
benchmark's own counts name a few words per window, and the documents' counts
choose among them, so one pass over the documents' words both counts and places
them.  A match puts the window at one exact position, must fit between the first
and last word, and is then compared word for word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.  Everything runs in built-in Spark functions.

Defined results: null and empty texts have no words and are clean; items without
words are ignored; an item with a null id still marks words as hit but is not
listed; repeated documents are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.common import cut, hinted, let, text_key

WINDOW_WORDS = 13
#: Words per window whose places in the documents are looked up before the rarest is chosen.
RARE_WORDS = 3
#: A document is contaminated if at least one in this many of its words is hit.
WORDS_PER_HIT = 20

_SEPARATORS = "".join(
    c for c in map(chr, range(128)) if c not in string.ascii_letters + string.digits
)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text as an array (none for null)."""
    plain = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame) -> DataFrame:
    """``window`` (words), ``item_id``: every distinct window of every item."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(items["text"]).alias("words"))
    length = F.least(F.lit(WINDOW_WORDS), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        words.where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
        .distinct()
    )


def _placed_words(docs: DataFrame) -> DataFrame:
    """One row per word: the text's key, its number of words, position and word."""
    texts = docs.select(text_key(docs["text"]), words_of(docs["text"]).alias("words"))
    return texts.select("key", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))


def _rare_words(windows: DataFrame) -> DataFrame:
    """``window``, ``word``, ``shift``: the few words of each window that are rarest in the benchmark.

    Ties go to longer words, which are rarer in any language.
    """
    placed = windows.select("window").distinct().select("window", F.posexplode("window").alias("shift", "word"))
    counts = placed.groupBy("word").agg(F.count("*").alias("frequency"))
    ranked = placed.join(counts, "word").groupBy("window").agg(
        F.array_sort(F.collect_set(F.struct("frequency", (-F.length("word")).alias("length"), "word", "shift"))).alias("ranked")
    )
    return ranked.select("window", F.inline(F.slice("ranked", 1, RARE_WORDS))).select("window", "word", "shift")


def _candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key``, ``places``: where windows may start in each text, with the windows."""
    rare = cut(_rare_words(windows))
    vocabulary = rare.select("word").distinct()
    placed = cut(_placed_words(docs).join(hinted(vocabulary, rare.count()), "word"))
    counts = placed.groupBy("word").agg(F.count("*").alias("frequency"))
    prefixes = cut(
        rare.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "word", "shift")).alias("rarest"))
        .where("rarest.frequency > 0")
        .select("window", "rarest.word", "rarest.shift")
    )
    first = F.col("at") - F.col("shift")
    return (
        placed.join(hinted(prefixes, prefixes.count()), "word")
        .where((first >= 0) & (first + F.size("window") <= F.col("n_words")))
        .groupBy("key")
        .agg(F.collect_set(F.struct(first.alias("first"), "window")).alias("places"))
    )


def _checked(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document, its text's key, word counts and the windows that occur in it, after exact comparison."""
    places = cut(_candidates(docs, windows))
    texts = docs.select("doc_id", text_key(docs["text"]), docs["text"].alias("text"))
    possible = F.coalesce("places", F.array().cast(places.schema["places"].dataType))

    def compare(words: Column) -> Column:
        found = F.filter(possible, lambda p: F.slice(words, p["first"] + 1, F.size(p["window"])) == p["window"])
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    # Words are cut after the join, so that plain texts are shuffled.
    compared = texts.join(places, "key", "left").select("doc_id", "key", let(words_of(F.col("text")), compare).alias("x"))
    compared = compared.select("doc_id", "key", "x.n_words", "x.found")
    hit = F.flatten(F.transform("found", lambda p: F.sequence(p["first"], p["first"] + F.size(p["window"]) - 1)))
    n_hit = F.size(F.array_distinct(hit)).cast("long")
    return compared.select(
        "doc_id", "key", "n_words", n_hit.alias("n_hit"),
        F.array_distinct(F.transform("found", lambda p: p["window"])).alias("windows"),
    )


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted as text), ``contaminated``.

    ``n_hit`` counts the document's words inside any occurrence of a window; a
    document is contaminated if that is at least one word in ``WORDS_PER_HIT``.
    """
    windows = cut(item_windows(items))
    checked = cut(_checked(docs, windows))
    listed = (
        checked.where("n_hit > 0")
        .select("key", F.explode("windows").alias("window"))
        .distinct()
        .join(windows, "window")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return checked.join(listed, "key", "left").select(
        "doc_id", "n_words", "n_hit",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        _contaminated().alias("contaminated"),
    )


def keep_clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    checked = _checked(docs.select("doc_id", "text"), cut(item_windows(items)))
    bad = cut(checked.where(_contaminated()).select("key").distinct())
    return docs.join(hinted(bad, bad.count()), text_key(docs["text"]) == bad["key"], "left_anti")
