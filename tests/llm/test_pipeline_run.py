"""The corpus pipeline from documents to packed sequences (documents made up for the test)."""

import random

import corpus_pipeline


def test_all_stages_keep_clean_documents(spark, scratch):
    rng = random.Random(2)
    common = "the of and a to in is that it was for on are with as his they at be this have from or one had by".split()
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "mer", "tis", "ron", "vel")]

    def text(n=80):
        return "\n".join(" ".join(rng.choice(common if rng.random() < 0.45 else words) for _ in range(16)) + "." for _ in range(n // 16))

    clean, leaked, line = [text() for _ in range(12)], text(), text(16)
    passage = " ".join(leaked.replace("\n", " ").split()[5:60])
    rows = [(i, t) for i, t in enumerate(clean)] + [(20, clean[3]), (21, leaked), (22, "#### |||| " * 40), (23, None), (24, "")]
    rows += [(30 + i, f"{text()}\n{line}") for i in range(2)]
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), -1) for i, t in rows], "doc_id long, text string, lang string, n_chars long, n_removed int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("item-1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    # Document 20 repeats another line by line, so nothing but its end is left.
    assert {r.doc_id for r in packed.where("length > 1").select("doc_id").distinct().collect()} == {*range(12), 30, 31}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
