import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture
def documents(spark: SparkSession):
    """Build a documents table from (doc_id, text) pairs, with columns that no operator asks for."""
    def build(rows):
        return spark.createDataFrame([(doc_id, text, "x", "y") for doc_id, text in rows], DOCUMENTS)

    return build
