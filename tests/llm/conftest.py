"""Small tables that the tests of this package share."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs."""

    def make(rows, extra=(), schema=DOCS):
        return spark.createDataFrame([(i, t, None, "made", None if t is None else len(t), *extra) for i, t in rows], schema)

    return make
