import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) rows, with a column that clashes with working names."""

    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, label string"
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows], schema)

    return build
