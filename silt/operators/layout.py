"""Physical layout jobs: date-partitioned ingest, compaction, clustering and profiling.

Each rewrite reads a table and writes it to a new location, so the source is
never overwritten while it is read.  Profiles (file counts and sizes, per-file
value ranges) are computed as distributed jobs over file metadata columns,
never by listing files on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions import times
from silt.operators.lookup import estimated_bytes
from silt.operators.lookup import maybe_broadcast
from silt.sources.files import read_json_lines, write_parquet

DEVICE_COLUMNS = ["time", "action", "file_no", "date", "deviceId"]
# Aimed size of one rewritten data file.
TARGET_FILE_BYTES = 512 * 1024 * 1024


def range_count(df: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of sorted ranges for a rewrite: enough for files near the target size."""
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimate = estimated_bytes(df)
    if estimate is None:
        return floor
    return max(floor, -(-estimate // target_file_bytes))


def add_date_and_device(events: DataFrame, seed: int | None = None, devices: int = 100) -> DataFrame:
    """UTC date of epoch-second ``time`` and a random device number 0..devices-1."""
    rand = F.rand(seed) if seed is not None else F.rand()
    return events.select(*events.columns, times.seconds_to_date(F.col("time")).alias("date"),
                         (rand * devices).cast("int").alias("deviceId"))


def ingest_devices(spark: SparkSession, json_dir: str, table_path: str,
                   write_tasks: int = 200, seed: int | None = None) -> DataFrame:
    """Read JSON device events (inferred types), add date and device, write by date.

    The random device number is drawn once, then stored: every later read
    sees the written values.  ``write_tasks`` round-robin partitions write the
    table, each one a file per date it holds.
    """
    events = read_json_lines(spark, json_dir)
    enriched = add_date_and_device(events, seed)
    write_parquet(enriched.repartition(write_tasks), table_path, partition_by=["date"])
    return read_device_table(spark, table_path)


def read_device_table(spark: SparkSession, path: str) -> DataFrame:
    schema = "time BIGINT, action STRING, file_no BIGINT, deviceId INT, date DATE"
    return spark.read.schema(schema).parquet(path).select(*DEVICE_COLUMNS)


def compact(df: DataFrame, path: str, partition_by: Sequence[str],
            max_rows_per_file: int = 1_000_000,
            target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite as few large files per partition, at most ``max_rows_per_file`` each.

    The rebalance hint lets adaptive execution size write tasks from runtime
    statistics: small partitions are coalesced up to the target size, and a
    partition value holding a large share of the rows is split over several
    tasks instead of one.
    """
    spark = df.sparkSession
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(target_file_bytes))
    try:
        balanced = df.hint("rebalance", *partition_by)
        write_parquet(balanced, path, partition_by=list(partition_by),
                      max_records_per_file=max_rows_per_file)
    finally:
        spark.conf.set(key, before)


def cluster_by_column(df: DataFrame, path: str, partition_by: Sequence[str], column: str,
                      ranges: int | None = None) -> None:
    """Rewrite so each file holds a narrow, sorted range of ``column`` per partition.

    Rows are range-partitioned on (partition columns, column) and sorted within
    tasks, so files of one partition cover value ranges that at most meet at
    their ends.  A hash of the row comes last in the ranges: a value with very
    many rows spreads over several files that hold it alone.
    """
    if column in partition_by:
        raise ValueError("cannot cluster on a partition column")
    n = ranges or range_count(df)
    keys = [*partition_by, column]
    clustered = df.repartitionByRange(n, *keys, F.xxhash64(*df.columns)).sortWithinPartitions(*keys)
    write_parquet(clustered, path, partition_by=list(partition_by))


def z_value(cols: Sequence[Column], bits: int = 10) -> Column:
    """Interleave the low ``bits`` bits of non-negative integer columns (Morton order)."""
    terms = []
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(c, b).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit, b * len(cols) + i))
    return reduce(lambda a, x: a.bitwiseOR(x), terms)


def cluster_zorder(df: DataFrame, path: str, partition_by: Sequence[str],
                   columns: Sequence[str], ranges: int | None = None, bits: int = 6) -> None:
    """Rewrite clustered on several columns at once along a Z-order curve.

    Each column is replaced by its quantile among ``2 ** bits`` within its
    partition, so a partition's rows spread evenly over the curve whatever the
    values' span or outliers.  The quantiles' bits are interleaved, and the rows
    are range-partitioned and sorted on the result, so lookups on any of the
    columns can skip files by their min/max statistics.
    """
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.groupBy(*[F.col(c).alias(f"_by_{c}") for c in partition_by]).agg(
        *[F.percentile_approx(c, steps).alias(f"_cuts_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in partition_by])

    def place(column: str) -> Column:
        return F.coalesce(F.size(F.filter(f"_cuts_{column}", lambda cut: cut < F.col(column))), F.lit(0))

    with_z = (df.join(maybe_broadcast(cuts), same, "left").withColumn("_z", z_value([place(c) for c in columns], bits))
              .select(*df.columns, "_z"))
    keys = [*partition_by, "_z"]
    n = ranges or range_count(df)
    out = with_z.repartitionByRange(n, *keys, F.xxhash64(*df.columns)).sortWithinPartitions(*keys).drop("_z")
    write_parquet(out, path, partition_by=list(partition_by))


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file: its path, row count and the min and max of ``column``."""
    return (df.select(F.col("_metadata.file_path").alias("file_path"), column)
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("min_value"),
                 F.max(column).alias("max_value")))


def files_bracketing(df: DataFrame, column: str, value) -> DataFrame:
    """Files whose min/max range of ``column`` holds ``value``: the ones a lookup opens."""
    return file_ranges(df, column).where(
        (F.col("min_value") <= F.lit(value)) & (F.col("max_value") >= F.lit(value)))


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Number and total bytes of data files under ``path``.

    Files whose names start with '_' or '.' (commit markers, checksums) are
    skipped by Spark's file listing.  Only the length column is read, so file
    contents are never loaded.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("length"))
    return files.agg(F.count(F.lit(1)).alias("files"),
                     F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def table_detail(spark: SparkSession, table: str) -> DataFrame:
    """Format, columns (partition columns last), partition columns, files and size."""
    cols = spark.catalog.listColumns(table)
    data_cols = [c.name for c in cols if not c.isPartition]
    part_cols = [c.name for c in cols if c.isPartition]
    location = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                .where(F.col("col_name") == "Location").first()["data_type"])
    provider = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                .where(F.col("col_name") == "Provider").first()["data_type"])
    stats = file_stats(spark, location)
    return stats.select(
        F.lit(provider.lower()).alias("format"),
        F.array(*[F.lit(c) for c in data_cols + part_cols]).alias("columns"),
        F.array(*[F.lit(c) for c in part_cols]).cast("array<string>").alias("partition_columns"),
        F.col("files").alias("num_files"), F.col("bytes").alias("size_in_bytes"))


def point_lookup(table: DataFrame, device: int, after) -> DataFrame:
    """Rows of one device after a date.

    The date test is on the partition column, so only later partitions are
    listed and read; the device test is pushed into the Parquet reader, where
    row-group statistics skip data that cannot match.
    """
    return table.where((F.col("date") > F.lit(after)) & (F.col("deviceId") == F.lit(device)))
