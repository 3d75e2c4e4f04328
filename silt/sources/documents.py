"""A document collection kept as a table of JSON lines, with upsert by document id.

Each row is one JSON document with a text ``id`` member.  An upsert replaces
the documents whose id appears in the batch and adds the others; it is a
merge on ``id`` that is published as the collection's next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silt.operators.merge import merge
from silt.sources.publish import publish


def as_documents(df: DataFrame, id_column: str) -> DataFrame:
    """Rows with an added text ``id`` taken from ``id_column``."""
    return df.select(F.col(id_column).cast("string").alias("id"), *df.columns)


def write_documents(df: DataFrame, table: str, id_column: str) -> None:
    """Replace the collection ``table`` (database.name) with one document per row."""
    publish(as_documents(df, id_column), table, fmt="json", options={"ignoreNullFields": "false"})


def read_documents(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the fields of ``schema`` from every document."""
    return spark.table(table).select(*schema.fieldNames())


def upsert_documents(spark: SparkSession, table: str, batch: DataFrame, id_column: str) -> None:
    """Replace documents with the same id as a batch row; add the rest."""
    merged = merge(spark.table(table), as_documents(batch, id_column), ["id"])
    publish(merged, table, fmt="json", options={"ignoreNullFields": "false"})
