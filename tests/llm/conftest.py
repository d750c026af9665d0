import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeated rows, ties, empty and very long texts, and a clashing column."""
    line = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, line + " one", "en", "a", 5),
        (2, "Other start " + line, "en", "a", 5),
        (2, "Other start " + line, "en", "a", 5),
        (3, None, None, None, None),
        (4, "", "en", "b", 0),
        (5, "  \n\t ", "de", None, 5),
        (6, "one", "de", "b", 3),
        (7, "ab " * 40_000, "en", "b", 120_000),
        (None, "No id here but a few words", None, "a", 1),
        (8, "été\x1fß 漢字 😀 don't  stop\n\nnow " * 9, "fr", "c", 2),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
