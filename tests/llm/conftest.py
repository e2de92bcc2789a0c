"""Small document tables for the corpus operators, odd rows included."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, or from (doc_id, text, lang, source) tuples."""

    def make(rows):
        full = []
        for i, row in enumerate(rows):
            doc_id, text, lang, source = row if isinstance(row, tuple) else (i, row, "en", "a")
            full.append((doc_id, text, lang, source, None if text is None else len(text)))
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def documents(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")
