import pytest

DDL = "doc_id long, text string, source string, n_chars long, size string, node string, kept string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a corpus from (doc_id, text, source) with further columns whose names clash with results."""

    def build(rows):
        return spark.createDataFrame([(i, t, s, len(t or ""), "x", "y", "z") for i, t, s in rows], DDL)

    return build


@pytest.fixture(scope="session")
def odd(corpus):
    """Nulls, empty and very long texts, repeated rows and repeated ids, all made up."""
    long = " ".join(f"w{i % 977}" for i in range(20_000))
    rows = [(1, "a b c " * 30, "s1"), (1, "a b c " * 30, "s1"), (1, "another text", "s2"), (2, None, None), (3, "", "s1"),
            (None, "no id here, but a text", "s3"), (None, None, None), (7, long, "s1"), (8, "  \t\n ", "s2"), (9, "é😀ß" * 50, "s2")]
    return corpus(rows)
