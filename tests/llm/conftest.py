import pytest


@pytest.fixture
def documents(spark):
    """Rows made up for the tests: (doc_id, text, source)."""

    def make(texts, source="web"):
        rows = [(number, text, source) for number, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)

    return make
