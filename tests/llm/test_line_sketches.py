"""Sketches of lines only rule out pairs that the exact comparison would refuse too."""

import random

import pandas as pd

from creaseflow.llm import line_dedup
from creaseflow.llm.components import Forest


def made_up_lines():
    """Lines of 0 to 4,000 characters, each with copies in which some characters are changed."""
    draw = random.Random(5)
    lines = ["", "a", "abcd", "abcde", "a" * 3000, "ab" * 40, "é　東京 \U0001f600" * 9]
    for size in (6, 20, 60, 200, 900, 4000):
        for _ in range(4):
            line = "".join(draw.choices("abcdefgh é東", k=size))
            for changes in (0, 1, 2, size // 50, size // 40, size // 20):
                copy = list(line)
                for at in draw.sample(range(size), changes):
                    copy[at] = draw.choice("xyz")
                lines.append("".join(copy) + "!" * (changes % 2))
    return list(dict.fromkeys(lines))


def test_sketches_lose_no_pair():
    texts = made_up_lines()
    lines = [line_dedup.Line(i, *x) for i, x in enumerate(zip(texts, line_dedup.sketches(texts), strict=True))]
    pairs = [(a, b) for a in lines for b in lines if a.key < b.key]
    exact = {(a.key, b.key) for a, b in pairs if line_dedup.alike(line_dedup.shingles(a.words), line_dedup.shingles(b.words))}
    assert len(exact) > 50  # the made-up lines do hold like pairs
    assert {(a.key, b.key) for a, b in pairs if a.like(b)} == exact


def test_a_bands_links_connect_all_like_lines():
    texts = made_up_lines()
    meeting = pd.DataFrame({"meeting": 1, "line": range(len(texts)), "words": texts})
    apart = pd.DataFrame({"meeting": 2, "line": range(1000, 1000 + len(texts)), "words": texts})
    found, wanted = Forest(), Forest()
    for links in line_dedup._compare(iter([meeting[:50], pd.concat([meeting[50:], apart])])):
        for a, b in links.itertuples(index=False):
            assert (a < 1000) == (b < 1000)
            found.join(a, b)
    sets = [line_dedup.shingles(x) for x in texts]
    for i, a in enumerate(sets):
        for j in range(i):
            if line_dedup.alike(a, sets[j]):
                wanted.join(i, j)
    assert [found.find(i) for i in range(len(texts))] == [wanted.find(i) for i in range(len(texts))]


def shingle_texts(line):
    return {line[i : i + 5] for i in range(max(len(line) - 5, 0) + 1)}


def test_hashed_shingles_are_compared_like_texts():
    texts = made_up_lines()
    hashed, plain = [line_dedup.shingles(x) for x in texts], [shingle_texts(x) for x in texts]
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            assert line_dedup.alike(hashed[i], hashed[j]) == (5 * len(a & b) >= 4 * len(a | b))


def test_parities_lose_no_pair_and_keep_strangers_apart():
    texts = made_up_lines()
    odd = [(max(len(x) - 5, 0) + 1, int.from_bytes(bits, "little"), 8 * len(bits)) for x, bits in zip(texts, line_dedup.parities(texts), strict=True)]
    plain = [shingle_texts(x) for x in texts]
    passed = []
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            passed.append(line_dedup.may_be_alike(odd[i], odd[j]))
            assert passed[-1] or 5 * len(a & b) < 4 * len(a | b)
    assert sum(passed) < len(passed) / 20


def test_texts_are_sent_only_for_lines_that_may_be_alike():
    """Of a band's lines only those that resemble another go on to the comparison of texts."""
    texts = [x for x in made_up_lines() if len(x) > 800]
    met = next(line_dedup._with_parities(iter([pd.DataFrame({"line": range(len(texts)), "words": texts})])))
    alone = met.iloc[[0]].assign(meeting=3)
    twice = pd.concat([met.assign(meeting=1), met.assign(meeting=2), alone])
    gathered = pd.concat(line_dedup._gather(iter([twice[:20], twice[20:]])))
    plain, groups = [shingle_texts(x) for x in texts], Forest()
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            if 5 * len(a & b) >= 4 * len(a | b):
                groups.join(i, j)
    assert set(groups.parent) <= set(gathered["line"])
    sizes = gathered.drop_duplicates().groupby("meeting").size()
    assert len(sizes) > 5 and sizes.max() < 10  # the same groups of both meetings have one number
