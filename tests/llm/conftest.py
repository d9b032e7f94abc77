"""Small tables and plain texts for the corpus operators; all of their content is made up."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, size int, word string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) or (id, text, source) rows; its last columns clash with names that operators use."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0, 1, 2, "x") for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
