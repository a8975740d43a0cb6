import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table; every value in these tests is made up."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
