"""Versioned tables as an append-only Parquet history.

Every load appends its rows under ``_version=<n>/_operation=<op>`` with a
``_loaded_at`` column.  An overwrite stores the whole new table; a merge
stores, for every key its batch touched, the table's rows with that key after
the merge.  Reading the table as of version n takes the last overwrite at or
before n and, for each key touched by merges after it, the rows of the latest
such merge.  Keys compare with ``=``, so null-key rows are never replaced.

Versions and operations are directory names, so the version list comes from
a file listing, and every as-of read prunes the partitions it does not need.
Touched keys are aggregated from the merge loads only (small next to the
table) and joined back behind a broadcast size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from silt.operators.lookup import maybe_broadcast
from silt.operators.merge import merge
from silt.session import fresh_dir
from silt.sources.files import filesystem, write_parquet

VERSION, OPERATION, LOADED_AT = "_version", "_operation", "_loaded_at"


class HistoryError(ValueError):
    """A load that would make the history inconsistent."""


def list_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(version, operation) of every stored load, from the folder names."""
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for vdir in fs.listStatus(jpath):
        name = vdir.getPath().getName()
        if not (vdir.isDirectory() and name.startswith(VERSION + "=")):
            continue
        for odir in fs.listStatus(vdir.getPath()):
            oname = odir.getPath().getName()
            if odir.isDirectory() and oname.startswith(OPERATION + "="):
                out.append((int(name.split("=", 1)[1]), oname.split("=", 1)[1]))
    return sorted(out)


def read_history(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    """All stored rows: the table's columns, then version, operation and load time."""
    schema = StructType([*data_schema.fields, StructField(LOADED_AT, TimestampType()),
                         StructField(VERSION, LongType()), StructField(OPERATION, StringType())])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*data_schema.fieldNames(), VERSION, OPERATION, LOADED_AT)


def _append(df: DataFrame, path: str, version: int, operation: str,
            loaded_at: dt.datetime) -> None:
    stamped = df.select(*df.columns, F.lit(loaded_at).cast("timestamp").alias(LOADED_AT),
                        F.lit(version).cast("bigint").alias(VERSION),
                        F.lit(operation).alias(OPERATION))
    write_parquet(stamped, path, mode="append", partition_by=[VERSION, OPERATION])


def _check_new_version(spark: SparkSession, path: str, version: int) -> None:
    latest = max((v for v, _ in list_versions(spark, path)), default=None)
    if latest is not None and version <= latest:
        raise HistoryError(f"version {version} isn't after version {latest}")


def record_overwrite(spark: SparkSession, path: str, df: DataFrame, version: int,
                     loaded_at: dt.datetime) -> None:
    """Store a full replacement of the table as a new version; empty loads are refused."""
    _check_new_version(spark, path, version)
    if df.limit(1).count() == 0:
        raise HistoryError("an overwrite with no rows would leave no version behind")
    _append(df, path, version, "overwrite", loaded_at)


def record_merge(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
                 version: int, loaded_at: dt.datetime) -> None:
    """Upsert ``source`` into the latest state and store the rows of its keys."""
    _check_new_version(spark, path, version)
    versions = list_versions(spark, path)
    if not versions:
        raise HistoryError("a merge needs an earlier overwrite")
    current = as_of(spark, path, versions[-1][0], keys, source.schema)
    merged = merge(current, source, keys)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    touched = maybe_broadcast(source.where(~null_key).select(*keys).distinct())
    stored = merged.join(touched, list(keys), "left_semi").unionByName(source.where(null_key))
    _append(stored.select(*source.columns), path, version, "merge", loaded_at)


def as_of(spark: SparkSession, path: str, version: int, keys: Sequence[str],
          data_schema: StructType) -> DataFrame:
    """The table as it was after load ``version``."""
    versions = [(v, op) for v, op in list_versions(spark, path) if v <= version]
    overwrites = [v for v, op in versions if op == "overwrite"]
    if not overwrites:
        raise HistoryError(f"no overwrite at or before version {version}")
    base = overwrites[-1]
    rows = (read_history(spark, path, data_schema)
            .where((F.col(VERSION) >= base) & (F.col(VERSION) <= version)))
    if not any(op == "merge" and v > base for v, op in versions):
        return rows.select(*data_schema.fieldNames())
    last = (rows.where(F.col(OPERATION) == "merge")
            .groupBy(*keys).agg(F.max(VERSION).alias("_last"))
            .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])))
    # A merge load is small beside the history whose size the optimizer goes by: write its keys to know.
    keys_path = fresh_dir(spark, "merged-keys")
    last.write.parquet(keys_path)
    last = maybe_broadcast(spark.read.schema(last.schema).parquet(keys_path))
    joined = rows.join(last, list(keys), "left")
    kept = joined.where(F.col("_last").isNull() | (F.col(VERSION) == F.col("_last")))
    return kept.select(*data_schema.fieldNames())


def summary(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    """One row per version: operation, load time and stored row count, newest first."""
    hist = read_history(spark, path, data_schema)
    return (hist.groupBy(VERSION, OPERATION, LOADED_AT).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col(VERSION).alias("version"), F.col(OPERATION).alias("operation"),
                    F.col(LOADED_AT).alias("loaded_at"), "rows")
            .orderBy(F.col("version").desc()))


def retain(spark: SparkSession, path: str, new_path: str, cutoff: int, keys: Sequence[str],
           data_schema: StructType, now: dt.datetime, override: bool = False,
           min_retention: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Write the history without loads superseded before ``cutoff`` to ``new_path``.

    The state at the cutoff becomes one overwrite load, stamped with the
    cutoff load's time; later loads are copied unchanged.  A retention window
    shorter than ``min_retention`` is refused unless ``override`` is set.
    Nothing is deleted: the old location stays as it was.
    """
    if list_versions(spark, new_path):
        raise HistoryError(f"{new_path} already holds a history")
    hist = read_history(spark, path, data_schema)
    micros = (hist.where(F.col(VERSION) == cutoff)
              .agg(F.unix_micros(F.max(LOADED_AT))).first()[0])
    if micros is None:
        raise HistoryError(f"version {cutoff} does not exist")
    stamp = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    if now - stamp < min_retention and not override:
        raise HistoryError(f"retention of {now - stamp} is under {min_retention}")
    _append(as_of(spark, path, cutoff, keys, data_schema), new_path, cutoff, "overwrite", stamp)
    later = hist.where(F.col(VERSION) > cutoff)
    write_parquet(later.select(*data_schema.fieldNames(), LOADED_AT, VERSION, OPERATION),
                  new_path, mode="append", partition_by=[VERSION, OPERATION])
    return read_history(spark, new_path, data_schema)


def quantity_diff(before: DataFrame, after: DataFrame, key: str, measure: str) -> DataFrame:
    """Per key: totals of ``measure`` in two table states and their difference.

    Each state is aggregated first; only the small aggregates are joined.
    """
    a = before.groupBy(key).agg(F.sum(measure).alias("_a"))
    b = after.groupBy(key).agg(F.sum(measure).alias("_b"))
    b = b.withColumnRenamed(key, "_key")
    j = a.join(b, a[key].eqNullSafe(b["_key"]), "full").withColumn(key, F.coalesce(key, "_key"))
    v0 = F.coalesce("_a", F.lit(0)).cast("bigint")
    v1 = F.coalesce("_b", F.lit(0)).cast("bigint")
    return j.select(key, v0.alias(f"{measure.lower()}_v0"), v1.alias(f"{measure.lower()}_v1"),
                    (v1 - v0).alias("delta"))
