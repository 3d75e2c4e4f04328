"""Catalog tables and views: managed tables, external tables over files, shared views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from silt.session import fresh_dir


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if missing, with its folder under the shared root by default.

    A database left to the default warehouse folder could meet table folders
    that an earlier application left behind, which a managed table refuses.
    """
    if spark.catalog.databaseExists(database):
        return
    where = location or fresh_dir(spark, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{where}'")


def register_external_table(spark: SparkSession, database: str, table: str, path: str,
                            schema_ddl: str, partition_by: Sequence[str] = (),
                            fmt: str = "parquet") -> str:
    """Drop any table of that name and register existing files as an external table.

    Partition folders already on disk are only visible after they are
    recovered, so that is done before the name is returned.  Dropping the
    table later leaves the files.
    """
    ensure_database(spark, database)
    name = f"{quote(database)}.{quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt}{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name


def save_managed_table(df: DataFrame, database: str, table: str) -> str:
    """Save ``df`` as a managed table, replacing any table of that name."""
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"{quote(database)}.{quote(table)}"
    df.write.mode("overwrite").saveAsTable(name)
    return name


def save_bucketed_table(df: DataFrame, database: str, table: str, keys: Sequence[str],
                        buckets: int) -> str:
    """Save ``df`` as a managed table hash-bucketed and sorted on ``keys``.

    Later joins and aggregations on those keys read each bucket as a ready
    partition, so the table side of them is never shuffled.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"{quote(database)}.{quote(table)}"
    (df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
     .saveAsTable(name))
    return name


def share_global_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as an application-wide view; other sessions read global_temp.name."""
    df.createOrReplaceGlobalTempView(name)
    global_db = df.sparkSession.conf.get("spark.sql.globalTempDatabase")
    return f"{global_db}.{quote(name)}"
