"""More languages than one mask holds. The languages are made up for the test."""

from creaseflow.llm import language


def test_every_language_is_told_apart(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [[f"{letters[i % 26]}{letters[i // 26]}{x}{letters[i % 26]}" for x in "aeiouy"] for i in range(130)]
    rows = [(2 * i + j, " ".join(own[j:] + own[:j]), f"l{i:03}") for i, own in enumerate(words) for j in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, language.fit(docs)).collect()}
    assert got == {doc_id: lang for doc_id, _, lang in rows}
