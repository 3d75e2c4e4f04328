"""Enrichment joins against small lookup tables.

A lookup is broadcast only after its size has been checked.  The planner's
size estimate (from file sizes) settles plainly tiny and plainly big inputs
without running anything; otherwise one distributed aggregate measures the
input exactly: its row count and the length of each row as JSON text, a close
stand-in for its in-memory size.  Beyond either bound the join is left to the
planner, which shuffles both sides (adaptive execution splits skewed
partitions).  The lookup is reduced to one row per key first, so an
enrichment never multiplies the rows it enriches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


# Stored (compressed) bytes can expand several times in memory; an input whose
# estimate exceeds this multiple of the byte bound is rejected without a probe.
ESTIMATE_SCREEN = 4
# An input estimated under this many bytes (a tenth of Spark's own automatic
# broadcast threshold) is accepted without a probe.
TINY_ESTIMATE = 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes; none for inputs whose size it doesn't know."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        unknown = int(str(df._jdf.sparkSession().sessionState().conf().defaultSizeInBytes()))
        return size if size < unknown else None
    except Exception:
        return None


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
             max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of data."""
    if max_rows <= 0:
        return False
    estimate = estimated_bytes(df)
    if estimate is not None and estimate > ESTIMATE_SCREEN * max_bytes:
        return False
    if (estimate is not None and estimate <= TINY_ESTIMATE and max_bytes >= TINY_ESTIMATE
            and max_rows >= DEFAULT_MAX_BROADCAST_ROWS):
        return True
    row_text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(row_text))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is within the bounds."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def one_row_per_key(lookup: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keep one deterministic row per key: the least value tuple."""
    if not values:
        return lookup.select(*keys).distinct()
    picked = F.min(F.struct(*[F.col(v) for v in values])).alias("_pick")
    return (lookup.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values]))


def lookup_join(df: DataFrame, lookup: DataFrame, left_on: str | Column, right_key: str,
                values: Sequence[str], max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                unique: bool = False) -> DataFrame:
    """Left-join ``values`` of ``lookup`` onto ``df`` by exact key equality.

    A miss (or a null key) gives nulls.  ``unique=True`` states that the lookup
    key is already unique and skips the reduction.
    """
    right = lookup.select(F.col(right_key).alias("_lk"), *values)
    if not unique:
        right = one_row_per_key(right, ["_lk"], list(values))
    right = maybe_broadcast(right, max_broadcast_rows)
    key = F.col(left_on) if isinstance(left_on, str) else left_on
    return df.join(right, key == F.col("_lk"), "left").drop("_lk")
