"""Every text operator against a plain re-computation on small, odd rows."""

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creaseflow.llm import (
    components,
    decontamination,
    html_text,
    language,
    line_dedup,
    packing,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from creaseflow.llm.tokens import encoder, tokenizer_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def same(a, b):
    return sorted(map(str, a)) == sorted(map(str, b))


def test_quality_counts(odd_docs, no_docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered.update(range(i, i + 8) if often[w] > 1 else ())
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    got = quality_rules.score_documents(odd_docs).collect()
    fields = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert same([tuple(r[f] for f in fields) for r in got], [(r.doc_id, *plain(r.text)) for r in odd_docs.collect()])
    kept = {r.doc_id for r in got if r.kept}
    assert {1, 2} <= kept and not kept & {3, 4, 5, 6, 8, 9, 10}
    good = quality_rules.keep_good_documents(odd_docs)
    assert good.columns == odd_docs.columns and good.count() == sum(r.kept for r in got)
    assert quality_rules.score_documents(no_docs).count() == 0


def test_packing_is_best_fit_and_gapless(odd_docs, no_docs, tokenizer):
    pieces = packing.pack_documents(odd_docs, capacity=64).toPandas()
    ids = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd_docs.collect()]
    assert pieces["length"].sum() == sum(map(len, ids)) and pieces["length"].max() <= 64
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered["offset"] == ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]).all()
    assert ordered.groupby("sequence_id")["length"].sum().max() <= 64
    gaps, opened = [], 0
    for size in sorted(pieces["length"], reverse=True):
        at = bisect_left(gaps, size)
        gap = gaps.pop(at) if at < len(gaps) else 64
        opened += gap == 64
        insort(gaps, gap - size)
    assert pieces["sequence_id"].nunique() == opened
    long = [x for r, x in zip(odd_docs.collect(), ids, strict=True) if r.doc_id == 8][0]
    own = pieces[pieces["doc_id"] == 8].sort_values("piece")
    assert own["length"].iloc[0] == (len(long) % 64 or 64) and set(own["length"].iloc[1:]) == {64}
    sums = [zlib.crc32(np.array(long[a : a + n], "<u4").tobytes()) for a, n in zip(own["start"], own["length"], strict=True)]
    assert own["ids_crc32"].tolist() == sums
    assert packing.pack_documents(no_docs).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(odd_docs, no_docs):
    rows = odd_docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    forest = components.Forest()
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                forest.join(i, j)
    first = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            first[forest.find(i)] = min(r.doc_id, first.get(forest.find(i), r.doc_id))
    expected = [(r.doc_id, f"{prints[i]:016x}", first.get(forest.find(i))) for i, r in enumerate(rows)]
    assert same([tuple(r) for r in simhash.near_duplicates(odd_docs).collect()], expected)
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and same([r.doc_id for r in kept.collect()], set(first.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    draw = np.random.default_rng(radius)
    base = draw.integers(0, 1 << 63, 5, dtype=np.uint64)
    flips = [sum(1 << b for b in set(draw.integers(0, 64, i % 7).tolist())) for i in range(300)]
    values = np.array([int(base[i % 5]) ^ flip for i, flip in enumerate(flips)], dtype=np.uint64)
    groups = np.sort(draw.integers(0, 9, 300))
    got = {(int(a), int(b)) for left, right in simhash.near_pairs(groups, values, radius) for a, b in zip(left, right, strict=True)}
    near = lambda a, b: groups[a] == groups[b] and int(values[a] ^ values[b]).bit_count() <= radius
    assert got == {(a, b) for a in range(300) for b in range(a + 1, 300) if near(a, b)}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (5, 4)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_token_files_round_trip(odd_docs, no_docs, tokenizer, scratch):
    index = token_files.write_token_files(odd_docs, scratch, length=32)
    got = token_files.checksums(index).toPandas().sort_values("start")
    assert (got["start"] == got["n_tokens"].cumsum() - got["n_tokens"]).all()
    ids = got["doc_id"].fillna(-1).tolist()
    assert ids == sorted(ids)
    expected = []
    for r in odd_docs.collect():
        tokens = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((r.doc_id or -1, len(tokens), zlib.crc32(tokens.tobytes())))
    assert same([(int(a), int(b), int(c)) for a, b, c in zip(ids, got["n_tokens"], got["ids_crc32"], strict=True)], expected)
    assert token_files.checksums(token_files.write_token_files(no_docs, scratch)).count() == 0


def test_main_text_of_pages(spark):
    # A page made up for the test.
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><nav><ul><li><a href="/x">menu</a></ul></nav>
    <div class="cookie notice">We use cookies.</div><article><h1>Title &amp; more</h1><p>First  <b>bold</b>
    words&nbsp;here, long enough to matter.<p>Second &lt;block&gt;.<script>var t="</p>";</script></p>
    <form><input name=q>search</form></article><div id="comments"><p>A reader's words.</p></div><footer>&copy; us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "a < b <p>only text")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(rows).collect()}
    text = "Title & more\n\nFirst bold words here, long enough to matter.\n\nSecond <block>."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("a < b\n\nonly text", 16)}


def test_contamination(spark, odd_docs, no_docs):
    items = [(1, "THE brown fox, and a lazy dog of the old town is on its way!"), (2, "one"), (None, "five more friends"), (3, None), (4, "no such words"), (5, "One")]
    items = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for r in items.collect():
        own = words(r.text)
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).update([] if r.item_id is None else [str(r.item_id)])
    expected = []
    for r in odd_docs.collect():
        own, hit, found = words(r.text), set(), set()
        for w, ids in windows.items():
            for i in range(len(own) - len(w) + 1):
                if tuple(own[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found |= ids
        expected.append((r.doc_id, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    got = decontamination.find_contamination(odd_docs, items)
    assert same([tuple(r) for r in got.collect()], expected)
    clean = decontamination.keep_clean_documents(odd_docs, items)
    assert clean.columns == odd_docs.columns and clean.count() == sum(not x[4] for x in expected)
    assert decontamination.find_contamination(no_docs, items).count() == 0
    assert decontamination.find_contamination(odd_docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_languages_on_held_out_documents(spark, data_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.where(~held))
    found = language.predict(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    got = {r.doc_id: r.lang_pred for r in language.predict(odd_docs, model).collect()}
    assert {got[i] for i in (3, 4, 6)} == {"und"} and got[1] == "en"
    nothing = language.predict(odd_docs, language.fit(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_toxicity_on_held_out_documents(spark, data_dir, odd_docs):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.fit(docs.where(~held), labels)
    found = toxicity.predict(docs.where(held), model).join(labels, "doc_id")
    assert found.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.predict(odd_docs, model).collect())
    hashes = toxicity.grams([docs.first()["text"]], toxicity.GRAM)[0]
    at, weights = model.vector(hashes)
    cosines = weights @ model.weights[at]  # all examples, without blocks
    assert np.allclose(np.sort(cosines)[::-1][:25].clip(0), np.pad(model.nearest(hashes)[1], (0, 25))[:25], atol=1e-6)
    assert {r.score for r in toxicity.predict(odd_docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}


def test_few_labels_give_every_text_their_share(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (5, 1), (8, None), (99, 1)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)  # document 1 stands there twice
    assert [r.score for r in toxicity.predict(odd_docs, model).collect()] == [pytest.approx(3 / 5)] * odd_docs.count()


def test_counts_follow_edits(odd_docs, no_docs, tokenizer):
    encode = encoder(tokenizer_path())
    draw = np.random.default_rng(3)
    texts = [(r.text or "")[:3000] for r in odd_docs.collect()] + ["  a  b ", "don't", "x\n\n\n y", "abc   "]
    for text in texts * 5:
        cuts = sorted(draw.integers(0, len(text) + 1, 2 * draw.integers(0, 4)).tolist())
        edits = [(a, b, str(draw.choice(["", " ", "x", "\n", "'s", " foo bar"]))) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
        counted = token_counts.CountedText(text, encode.count)
        assert counted.total == len(tokenizer.encode(text, add_special_tokens=False).ids)
        counted.apply(edits)
        parts, at = [], 0
        for a, b, new in edits:
            parts, at = [*parts, text[at:a], new], b
        assert counted.total == len(tokenizer.encode("".join(parts) + text[at:], add_special_tokens=False).ids)
    assert token_counts.count_tokens(odd_docs).count() == odd_docs.count()
    assert token_counts.count_tokens(no_docs).count() == 0


def test_repeated_lines(spark, no_docs):
    line = "this long line of many words stands in more than one of the documents"
    near = line[:-1] + "t"
    rows = [(2, f"{line}\nshort line"), (1, f"own words that nobody else has written\n{near}"), (3, None), (4, ""), (5, line), (None, line), (6, f"{line}\n{line}\n\n  \nshort line\n\n  ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[1][1], 0), 2: ("short line", 1), 3: (None, 0), 4: ("", 0), 5: ("", 1), None: ("", 1), 6: ("\n  \n\n  ", 3)}
    assert line_dedup.remove_repeated_lines(no_docs).columns == [*no_docs.columns, "n_removed"]
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("max_group", [1024, 20])
def test_chains_of_edited_lines_keep_one(spark, monkeypatch, max_group):
    monkeypatch.setattr(line_dedup, "MAX_GROUP", max_group)
    draw = np.random.default_rng(5)
    lines = []
    for group in range(4):  # every line changes one word of an earlier one of its group
        copies = [[f"w{group}{x}" for x in draw.integers(1000, 9999, 40)]]
        for _ in range(79):
            copy = list(copies[draw.integers(0, len(copies))])
            copy[draw.integers(0, 40)] = f"w{group}{draw.integers(1000, 9999)}"
            copies.append(copy)
        lines += [" ".join(x) for x in copies]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = [r.doc_id for r in line_dedup.remove_repeated_lines(docs).where("n_removed = 0").collect()]
    assert sorted(kept) == [0, 80, 160, 240]


def test_lines_that_differ_by_one_word(spark):
    lines = [
        "the committee will publish its full report on the state of the canal before the end of next month",
        "the committee will publish its full report on the state of the roads before the end of next month",
        "the committee will never again meet in the old town hall, as its roof has been leaking since the spring",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0}
