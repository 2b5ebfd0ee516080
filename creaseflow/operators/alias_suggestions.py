"""Spellings that probably name the same team or ground, as candidates for the alias table.

Two spellings go together if they are equal but for case and white space, or if every
word of the shorter one has a counterpart in the longer: the same word, one that
differs by a letter in four at most but begins alike, or an abbreviation without vowels.  Only
spellings that share the start of one of their rarest words, or all their letters, are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word may differ from its counterpart in one letter out of this many.
LETTERS_PER_CHANGE = 4
#: Rarest words of a spelling by which it is looked up, and letters of them that must agree.
RARE_WORDS, PREFIX = 2, 3


def spellings(raw_matches: DataFrame) -> DataFrame:
    """``field``, ``spelling``, ``matches``: how many matches use each spelling of a team or venue."""
    named = F.array(*(F.struct(F.lit(field).alias("field"), F.col(c).alias("spelling"))
                      for field, c in (("team", "team1"), ("team", "team2"), ("venue", "venue"))))
    rows = raw_matches.select("id", F.inline(named)).where("spelling is not null")
    return rows.groupBy("field", "spelling").agg(F.countDistinct("id").alias("matches"))


def _counterpart(word: Column, other: Column) -> Column:
    changes = F.floor(F.greatest(F.length(word), F.length(other)) / LETTERS_PER_CHANGE)
    first_longer = F.length(word) > F.length(other)
    short, long = F.when(first_longer, other).otherwise(word), F.when(first_longer, word).otherwise(other)
    letters = F.concat(F.lit("^"), F.regexp_replace(short, r"(\p{L})", "$1.*"))
    close = (F.levenshtein(word, other) <= changes) & (F.left(word, F.lit(1)) == F.left(other, F.lit(1)))
    return close | (short.rlike(r"^[\p{L}&&[^aeiou]]{2,}$") & F.regexp_like(long, letters))


def suggest_label_aliases(raw_matches: DataFrame) -> DataFrame:
    """``field``, ``spelling_1``, ``spelling_2``, ``matches_1``, ``matches_2``: each pair once, in code-point order."""
    lower = F.lower("spelling")
    known = spellings(raw_matches).withColumns({
        "letters": F.regexp_replace(lower, r"[\s\p{Z}]+", ""),
        "words": F.array_distinct(F.array_remove(F.split(lower, r"[^\p{L}\p{N}]+"), "")),
    })
    words = known.select("field", "spelling", F.explode("words").alias("word"))
    use = words.groupBy("field", "word").agg(F.count("*").alias("uses"))
    by_use = words.join(use, ["field", "word"]).groupBy("field", "spelling").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("uses", "word"))), 1, RARE_WORDS).alias("rare"))
    keys = known.join(by_use, ["field", "spelling"], "left").select(
        "field", "spelling", "matches", "letters", "words",
        F.explode(F.array_distinct(F.concat(
            F.array(F.concat(F.lit("="), "letters")),
            F.coalesce(F.transform("rare", lambda r: F.substring(r["word"], 1, PREFIX)), F.array().cast("array<string>")),
        ))).alias("key"))
    first, second = (keys.select("field", "key", *(F.col(c).alias(f"{c}_{i}") for c in ("spelling", "matches", "letters", "words")))
                     for i in (1, 2))
    met = first.join(second, ["field", "key"]).where("spelling_1 < spelling_2")
    fewer = F.when(F.size("words_1") <= F.size("words_2"), F.col("words_1")).otherwise(F.col("words_2"))
    more = F.when(F.size("words_1") <= F.size("words_2"), F.col("words_2")).otherwise(F.col("words_1"))
    alike = (F.size(fewer) > 0) & F.forall(fewer, lambda w: F.exists(more, lambda o: _counterpart(w, o)))
    same = met.where((F.col("letters_1") == F.col("letters_2")) | alike)
    return same.select("field", "spelling_1", "spelling_2", "matches_1", "matches_2").distinct()
