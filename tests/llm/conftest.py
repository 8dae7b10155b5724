import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def make_documents(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    def make(rows):
        full = [(*row, None, None)[:4] for row in rows]
        return spark.createDataFrame(
            [(*row, None if row[1] is None else len(row[1])) for row in full], DOCUMENT_SCHEMA)
    return make
