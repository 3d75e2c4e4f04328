"""Named input tables of the data lake, stored as Parquet under one folder.

Each table is read lazily by name; column pruning and filters reach the
Parquet scan because nothing here materialises rows.  Reading a table also
applies the session settings every job relies on (UTC time zone, adaptive
execution), so a job gives the same instants, dates and hours whatever
session it is handed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silt.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``."""
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))
