"""Documents with missing or repeated ids are kept like any other."""

from creaseflow.llm import simhash


def test_every_group_keeps_one_row(spark):
    a, b, c, d = (" ".join(f"{x}{i * i}" for i in range(30)) for x in "abcd")
    rows = [(None, a, 1), (None, b, 2), (None, b, 2), (7, c, 3), (7, d, 4), (8, d, 5), (None, d, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.key for r in kept.collect()) == [1, 2, 3, 4]
