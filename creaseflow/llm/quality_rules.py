"""Quality rules: a table of thresholds compiled into one Spark projection.

``RULES`` bounds ratios of length, symbols, stop words and repeated lines.
``with_quality`` turns the table into a single expression of built-in functions
over each whole text: no user functions, no shuffle.

Defined results: a null or empty text has no words and fails the base rules, as
does any text of fewer than ``MIN_WORDS`` words.  Rows are judged one by one, so
repeated rows, null ids and other columns have no influence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.common import WHITE_SPACE, let

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "it", "that", "for", "was", "on", "with", "as", "be", "at", "by", "are",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "dem", "des", "im", "ein", "eine", "auf", "für",
    "le", "la", "les", "de", "et", "un", "une", "du", "en", "que", "qui", "dans", "pour", "est", "par", "sur", "pas",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como", "no",
]


@dataclass(frozen=True)
class Rule:
    """``low <= numerator / denominator <= high``; a bound of None is open."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", high=0.6),
)


def _words_in_repeated_windows(words: Column) -> Column:
    """Words inside windows that occur twice or more; windows are compared by a 64-bit hash."""
    size = F.size(words)
    hashes = F.when(
        size >= WINDOW_WORDS,
        F.transform(F.sequence(F.lit(1), size - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    def starts_of_repeats(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["hash"] == x["hash"], F.lit(False))
        repeats = F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(repeats, lambda x: x["at"]))

    def count(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            let(let(ranked, starts_of_repeats), covered)
        )

    return let(hashes, count)


def measures(text: Column) -> Column:
    """A struct of whole-text counts; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    word_counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("word_chars"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _words_in_repeated_windows(w).alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    n_symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return let(
        F.struct(word_counts.alias("words"), line_counts.alias("lines")),
        lambda x: F.struct(
            *(x["words"][n].alias(n) for n in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")),
            *(x["lines"][n].alias(n) for n in ("n_lines", "n_dup_lines")),
            n_symbols.cast("long").alias("n_symbols"),
        ),
    )


def verdict(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``counts`` with ``base_failed``, ``failed_rules`` (names) and ``kept``."""
    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    checks = []
    for rule in rules:
        value, over = counts[rule.numerator], counts[rule.denominator]
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low * over)
        if rule.high is not None:
            broken = broken | (value > rule.high * over)
        checks.append(F.when(broken, F.lit(rule.name)))
    failed = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")
    return let(
        F.struct(*(counts[n].alias(n) for n in names), base_failed.alias("base_failed"), failed.alias("failed_rules")),
        lambda x: F.struct(
            *(x[n].alias(n) for n in (*names, "base_failed", "failed_rules")),
            (~x["base_failed"] & (F.size(x["failed_rules"]) == 0)).alias("kept"),
        ),
    )


def quality(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Counts and verdict of a text as one struct column."""
    return let(measures(text), lambda counts: verdict(counts, rules))


def score_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``failed_rules`` and ``kept``."""
    return docs.select(docs["doc_id"], quality(docs["text"], rules).alias("quality")).select("doc_id", "quality.*")


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.where(quality(docs["text"], rules)["kept"])
