import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, keep string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` rows, with columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in rows], SCHEMA)

    return make
