import pytest


@pytest.fixture
def texts(spark):
    """Documents from (doc_id, text), with extra columns whose names operators also use."""
    def build(rows):
        return spark.createDataFrame([(*row, "s", 1) for row in rows], "doc_id long, text string, source string, size int")
    return build
