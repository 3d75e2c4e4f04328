"""Storage jobs over the page counts, retail lines and country lookup: formats, files, catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.session import fresh_dir
from silt.sources.catalog import (ensure_database, register_external_table, save_managed_table,
                                  share_global_view)
from silt.sources.files import read_files, write_files, write_parquet
from silt.plans.retail import RETAIL_DDL
from silt.sources.tables import read_table

# Declared page-count schema.
PAGE_COUNTS_DDL = "project STRING, article STRING, requests INT, bytes_served BIGINT"
LAKE_DB = "silt_lake"


def roundtrip(df: DataFrame, fmt: str, path: str, schema: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` in a format and read it back through the generic reader."""
    write_files(df, fmt, path)
    return read_files(df.sparkSession, fmt, path, schema, options)


def page_counts_orc_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page counts written as ORC and read back by format name, options and schema."""
    return roundtrip(read_table(spark, base_dir, "page_counts"), "orc",
                     fresh_dir(spark, "page-counts-orc"), PAGE_COUNTS_DDL, {"mergeSchema": "false"})


def page_counts_repartitioned_write(spark: SparkSession, base_dir: str, files: int = 8) -> DataFrame:
    """Page counts written as exactly ``files`` Parquet files, read back."""
    path = fresh_dir(spark, "page-counts-8")
    write_parquet(read_table(spark, base_dir, "page_counts"), path, files=files)
    return spark.read.parquet(path)


def page_counts_managed_table(spark: SparkSession, base_dir: str,
                              database: str = LAKE_DB, table: str = "page_counts") -> DataFrame:
    """Page counts saved as a managed catalog table and read back by name."""
    ensure_database(spark, database)
    name = save_managed_table(read_table(spark, base_dir, "page_counts"), database, table)
    return spark.table(name)


def retail_external_table(spark: SparkSession, base_dir: str, database: str = LAKE_DB,
                          table: str = "retail_by_country") -> DataFrame:
    """Rows per country from Country-partitioned retail files registered as a table."""
    path = fresh_dir(spark, "retail-by-country")
    write_parquet(read_table(spark, base_dir, "retail_lines"), path, partition_by=["Country"],
                  balance=True)
    name = register_external_table(spark, database, table, path, RETAIL_DDL, ["Country"])
    return spark.table(name).groupBy("Country").agg(F.count(F.lit(1)).alias("rows"))


def country_codes_global_view(spark: SparkSession, base_dir: str,
                              view: str = "country_codes") -> DataFrame:
    """The country lookup shared as a global view and read from a second session."""
    name = share_global_view(read_table(spark, base_dir, "country_codes"), view)
    return spark.newSession().table(name)


PAGE_COUNTS_SQL = "SELECT * FROM page_counts"
COUNTRY_CODES_SQL = "SELECT * FROM country_codes"
RETAIL_ROWS_BY_COUNTRY_SQL = """
SELECT Country, CAST(count(*) AS BIGINT) AS rows FROM retail_lines GROUP BY Country
"""


def run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log every job run with its time, to the second, and its caller; report the runs per caller."""
    log = fresh_dir(spark, "job-log")
    runs = read_table(spark, base_dir, "job_runs")
    (runs.select(F.date_trunc("second", "started").alias("at"), F.coalesce("caller", F.lit("notebook")).alias("caller"))
     .write.mode("append").parquet(log))
    return spark.read.parquet(log).groupBy("caller").agg(
        F.count("*").alias("runs"), F.min("at").alias("first_run"), F.max("at").alias("last_run"))


RUN_LOG_SQL = """
SELECT coalesce(caller, 'notebook') AS caller, count(*) AS runs, min(date_trunc('second', started)) AS first_run,
       max(date_trunc('second', started)) AS last_run
FROM job_runs GROUP BY 1
"""
