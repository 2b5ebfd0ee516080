"""Phrases against a plain count of every phrase (texts made up for the test)."""

import random
import re
from collections import Counter

import pytest

from creaseflow.llm import collocations


def plain(docs, min_count, max_words, top):
    """The phrases of ``mine``, counted one by one."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in around):
                continue
            cuts = [(1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("max_words", [3, 4])
def test_phrases_equal_a_plain_count(spark, max_words):
    rng = random.Random(5)
    words = ["New", "york", "state", "of", "the", "ART", "École", "a b", "\U0001f600", "￮", "x" * 300]
    texts = []
    for i in range(400):
        parts = [rng.choice(words) if rng.random() < 0.7 else "new york state" for _ in range(rng.randint(0, 14))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for p in parts)
        texts.append((rng.choice(["en", "de", None]), text))
    texts += [("en", None), ("fr", ""), ("en", "same words again and again " * 200), (None, "...!")] + [texts[0]] * 30
    docs = spark.createDataFrame([(1, t, lang, 2) for lang, t in texts], "n long, text string, lang string, w1 int")
    got = collocations.mine(docs, max_words=max_words, min_count=5, top=40)
    assert sorted(map(tuple, got.collect())) == plain(texts, 5, max_words, 40)
    assert collocations.mine(docs.limit(0)).count() == 0


def test_counts_beyond_64_bits(spark):
    big = spark.range(1).select(collocations._exact_score(*(collocations.F.lit(n) for n in (10**12, 10**12 + 1, 10**12 + 7))))
    assert big.first()[0] == 10**30 // ((10**12 + 1) * (10**12 + 7))
