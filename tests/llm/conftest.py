import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Make a DataFrame of documents from (doc_id, text) rows."""
    return lambda rows, schema="doc_id long, text string": spark.createDataFrame(rows, schema)
