"""A result that several reports share: computed once, kept on the executors, released afterwards."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from silt.session import fresh_dir


@contextmanager
def kept(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` at ``level`` from its first use until the block ends, also if it ends with an error.

    Partitions that don't fit in memory go to disk, and those of a lost executor are computed again.
    What is derived from ``df`` must be written or collected within the block; afterwards it would be
    computed from the start.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist(blocking=True)


def write_reports(df: DataFrame, reports: Mapping[str, Callable[[DataFrame], DataFrame]],
                  level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> dict[str, DataFrame]:
    """Write several reports over ``df``, which is computed once for all of them, and read them back."""
    spark, written = df.sparkSession, {}
    with kept(df, level):
        for name, report in reports.items():
            path = fresh_dir(spark, name)
            result = report(df)
            result.write.parquet(path)
            written[name] = spark.read.schema(result.schema).parquet(path)
    return written
