import pytest

from claimscope.session import share_package

DOCUMENT = "doc_id long, text string, lang string, source string, score double, copy int"


@pytest.fixture(scope="session")
def corpus(spark):
    """A session whose executors can import the package."""
    share_package(spark)
    return spark


@pytest.fixture(scope="session")
def odd_documents(corpus):
    """Made-up rows: null, empty, wordless, very long, tied and repeated ones, with clashing column names."""
    long_text = "the quick brown fox jumps over the lazy dog again " * 4000
    rows = [(1, None, "en", "a", 0.0, 7), (2, "", None, None, 0.0, 7), (3, "?! ...", "en", "a", None, 7),
            (4, long_text, "en", "b", 1.0, None), (5, "one two three four five six", "en", "b", 1.0, 7),
            (5, "one two three four five six", "en", "b", 1.0, 7), (6, "one two three four five six", None, "b", 1.0, 7),
            (7, None, None, None, None, None), (8, "x", "en", "a", 0.5, 1), (9, "é" * 3000 + "漢字 🙂", "fr", "c", 0.5, 1)]
    return corpus.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="session")
def no_documents(corpus):
    return corpus.createDataFrame([], DOCUMENT)
