import pytest

# Rows made up for the tests: nulls, empty texts, repeated rows, ties, odd white space and a clashing column.
WORDS = "the brown fox and a lazy dog of the old town is on its way to the sea with five more friends today".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = " ".join(WORDS)
    near = base.replace("lazy", "tired")
    rows = [
        (1, base, "x"), (1, base, "x"), (2, near, None), (3, None, "x"), (4, "", "x"), (None, base, "y"),
        (5, "one", "x"), (6, " \t\n ", "x"), (7, "A  b\n\nA  b\r\n#$ École ÉCOLE", "x"), (8, (base + ".\n") * 400, "x"),
        (9, "word " * 60, "x"), (10, "x" * 50_000, "x"), (11, f"{base}\nsomething else entirely stands on this line", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
