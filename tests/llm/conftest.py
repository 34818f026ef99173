"""The Spark session of the parent folder's tests, and small tables of made-up rows."""

import pytest


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
