"""File readers, writers and file-system helpers.

Readers take a declared schema wherever the format allows: a declared schema
starts no inference job and pins column types, so partition values such as
'007' or an empty string are not re-typed on read.  File-system operations go
through Hadoop's FileSystem API, so the same code works for local folders and
cluster storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Parquet compression codecs that every Spark build can write.
PARQUET_CODECS = ("none", "uncompressed", "snappy", "gzip", "zstd")


def filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (local folder or cluster storage)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    fs, jpath = filesystem(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_files(spark: SparkSession, fmt: str, path: str | Sequence[str],
               schema: StructType | str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Generic reader: format name, options and schema are all parameters."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader.load(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: StructType | str | None = None, infer: bool = False,
                   **options) -> DataFrame:
    """Read delimited text: untyped (all strings), inferred, or by declared schema.

    With a declared schema no job runs until the data is used; inference costs
    a full pass over the files.
    """
    opts = {"sep": sep, "header": str(header).lower()}
    if schema is None and infer:
        opts["inferSchema"] = "true"
    opts.update({k: str(v) for k, v in options.items()})
    return read_files(spark, "csv", path, schema, opts)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    multiline: bool = False, **options) -> DataFrame:
    """Read JSON lines (or whole-file JSON with ``multiline``), typed or inferred."""
    opts = {"multiLine": str(multiline).lower(), "allowNonNumericNumbers": "true"}
    opts.update({k: str(v) for k, v in options.items()})
    return read_files(spark, "json", path, schema, opts)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def write_files(df: DataFrame, fmt: str, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None,
                options: Mapping[str, str] | None = None) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**{k: str(v) for k, v in options.items()})
    writer.save(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None,
                  compression: str | None = None, files: int | None = None,
                  max_records_per_file: int | None = None, balance: bool = False) -> None:
    """Write Parquet, optionally as exactly ``files`` output files.

    ``files`` repartitions round-robin before the write: the number of output
    files then follows the partition count whatever the shuffle settings, and
    every file receives rows when there are at least that many rows.

    ``balance`` (with ``partition_by``) rebalances rows by the partition
    columns first.  Otherwise every write task opens a file in every partition
    value it meets, which at scale is tasks times partitions small files;
    rebalanced, adaptive execution sizes the files and splits a partition value
    that holds a large share of the rows over several tasks.
    """
    if compression is not None and compression not in PARQUET_CODECS:
        raise ValueError(f"unsupported Parquet codec {compression!r}")
    if files is not None:
        df = df.repartition(files)
    elif balance and partition_by:
        df = df.hint("rebalance", *partition_by)
    opts = {}
    if compression is not None:
        opts["compression"] = compression
    if max_records_per_file is not None:
        opts["maxRecordsPerFile"] = str(max_records_per_file)
    write_files(df, "parquet", path, mode, partition_by, opts)
