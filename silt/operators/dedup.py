"""Deduplication on exact rows, on a key, and on normalised keys.

Every form is one aggregation with a partial (map-side) phase: the copies of
a hot key collapse inside each task before the shuffle, so a key holding a
third of the rows costs one partial row per task rather than one huge group.
Exact-row deduplication groups on all columns and runs as a hash aggregate;
keeping a whole row per key needs a struct buffer, which Spark runs as a
sort-based aggregate that spills instead of failing.  The survivor of a group
is the least row under Spark's ordering of structs, so repeated runs keep
the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, keys: Sequence[Column | str],
                     count_as: str | None = None) -> DataFrame:
    """One full row per key value; null key parts compare equal.

    ``keys`` may be expressions; they become output columns in front of the
    original ones.  With ``count_as`` the group size is added as well.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    aggs = [F.min(F.struct(*[F.col(c) for c in df.columns])).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*key_cols).agg(*aggs)
    key_names = [c for c in grouped.columns if c not in ("_row", count_as)]
    return grouped.select(*key_names, *([count_as] if count_as else []),
                          *[F.col(f"_row.{c}").alias(c) for c in df.columns])


def dedup_normalized(df: DataFrame, key_exprs: Sequence[Column]) -> DataFrame:
    """Drop rows that agree on normalised key expressions; keep original spelling."""
    named = [e.alias(f"_k{i}") for i, e in enumerate(key_exprs)]
    kept = keep_one_per_key(df, named)
    return kept.select(*df.columns)
