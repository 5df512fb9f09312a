import pytest


@pytest.fixture
def docs(spark):
    """Builds a table of documents, with a column that the operators do not know."""

    def build(*rows, schema="doc_id long, text string, source string, n_chars long, score string"):
        return spark.createDataFrame([(*row, *[None] * (5 - len(row))) for row in rows], schema)

    return build
