import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with columns whose names clash with results."""
    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, ids string, keep string, row string, score string, fills int"
        return spark.createDataFrame([(i, t, "en", "s", None, "x", "x", "x", "x", 1) for i, t in rows], schema)
    return make
