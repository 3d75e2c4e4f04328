"""Upserts as DataFrame jobs: replace, accumulate, or update on a changed fingerprint.

``merge`` returns the table after a MERGE that updates matched rows and
inserts unmatched source rows; nothing is deleted, so target rows without a
match survive unchanged.  Keys compare with ``=`` by default (a null key
never matches, so null-key source rows are inserted on every merge) or
null-safely on request.  Like standard SQL, the merge fails when one target
row could be matched by several source rows.

The plan has no full outer join, which adaptive execution could not split when
a target key is hot:

* Updated target rows come from ``target LEFT JOIN source``.  When the source
  batch is small (its rows and bytes are checked against bounds) it is
  broadcast, so the target streams through a map-side hash join and is never
  shuffled; otherwise the join shuffles and adaptive execution splits skewed
  target partitions.
* Inserted rows are the source rows whose key matched nothing: the matched
  keys come from a semi-join of the target's key columns against the source's
  keys, reduced to distinct keys (at most the source's size) before the
  anti-join.
* Under ``=`` matching, target rows with a null key part bypass both joins:
  they cannot match, and would otherwise all hash to one partition.

Expressions refer to the target's and the source's columns through ``t(c)``
and ``s(c)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, is_small, maybe_broadcast
from silt.sources.publish import publish_partitions

_T = "_t_"
_S = "_s_"


def t(c: str) -> Column:
    """The target's value of column ``c`` inside merge expressions."""
    return F.col(_T + c)


def s(c: str) -> Column:
    """The source's value of column ``c`` inside merge expressions."""
    return F.col(_S + c)


class AmbiguousMergeError(ValueError):
    """Several source rows share one key, so a target row would match more than once."""


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _key_condition(keys: Sequence[str], null_safe: bool) -> Column:
    parts = [t(k).eqNullSafe(s(k)) if null_safe else t(k) == s(k) for k in keys]
    return reduce(lambda a, b: a & b, parts)


def _any_null(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def check_unique_source(source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> None:
    """Raise when two source rows share a key that can match."""
    src = source if null_safe else source.where(~_any_null([F.col(k) for k in keys]))
    dup = src.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise AmbiguousMergeError(f"several source rows share the key {dup[0].asDict()}")


def merge(target: DataFrame, source: DataFrame, on: Sequence[str], *,
          update: Mapping[str, Column] | None = None,
          insert: Mapping[str, Column] | None = None,
          condition: Column | None = None,
          null_safe: bool = False,
          check_source: bool = True,
          max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The target after merging ``source`` into it on the key columns ``on``.

    ``update`` maps target columns to new values for matched rows (default:
    every column from the source); columns not named keep the target value.
    ``condition`` restricts which matched rows are updated.  ``insert`` maps
    target columns to values for unmatched source rows (default: the source
    column of the same name, null when the source lacks it).  The result has
    the target's columns in the target's order.
    """
    keys = list(on)
    cols = target.columns
    if update is None:
        update = {c: s(c) for c in cols if c in source.columns}
    if insert is None:
        insert = {c: (s(c) if c in source.columns else F.lit(None)) for c in cols}
    if check_source:
        check_unique_source(source, keys, null_safe)

    tgt = _prefixed(target, _T)
    src = _prefixed(source, _S).withColumn("_s_hit", F.lit(True))
    src_keys = _prefixed(source.select(*keys), _S)
    small = max_broadcast_rows > 0 and is_small(source, max_broadcast_rows)
    if small:
        src, src_keys = F.broadcast(src), F.broadcast(src_keys)
    cond = _key_condition(keys, null_safe)
    matched = F.col("_s_hit").isNotNull()
    if condition is not None:
        matched = matched & F.coalesce(condition, F.lit(False))

    # Null keys match nothing and would all be shuffled to one task; a broadcast join shuffles none.
    bypass = None
    if not null_safe and not small:
        null_key = _any_null([t(k) for k in keys])
        bypass = tgt.where(null_key).select(*[t(c).alias(c) for c in cols])
        tgt = tgt.where(~null_key)

    merged = []
    for c in cols:
        new = update.get(c)
        merged.append((F.when(matched, new).otherwise(t(c)) if new is not None else t(c)).alias(c))
    updated = tgt.join(src, cond, "left").select(*merged)

    hits = (tgt.join(src_keys, cond, "left_semi")
            .select(*[t(k).alias("_h_" + k) for k in keys]).distinct())
    back = [F.col(_S + k).eqNullSafe(F.col("_h_" + k)) if null_safe
            else F.col(_S + k) == F.col("_h_" + k) for k in keys]
    fresh = src.join(hits, reduce(lambda a, b: a & b, back), "left_anti")
    typed = {c: insert.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in cols}
    result = updated.unionByName(fresh.select(*[typed[c] for c in cols]))
    return result.unionByName(bypass) if bypass is not None else result


def merge_into_partitions(spark: SparkSession, table: str, source: DataFrame, on: Sequence[str],
                          partition_col: str, null_safe: bool = False, **merge_kw) -> DataFrame:
    """Merge ``source`` into a partitioned catalog table, rewriting only touched partitions.

    The touched partitions are those holding target rows whose key the batch
    matches, plus those the batch's rows belong to (an update may move a row
    to another partition).  The keys of the whole table are scanned to find them;
    only they are read in full, merged, written once to new folders and switched
    over in the catalog.  Partition values are collected to the driver: their number
    is bounded by the table's partition count, never by its rows.
    """
    keys = list(on)
    target = spark.table(table)
    src_keys = source.select(*[F.col(k).alias(_S + k) for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(_S + k)) if null_safe else F.col(k) == F.col(_S + k)
                   for k in keys])
    hit = target.join(maybe_broadcast(src_keys), cond, "left_semi").select(partition_col)
    parts = [r[0] for r in hit.union(source.select(partition_col)).distinct().collect()]
    values = [p for p in parts if p is not None]
    touched = F.col(partition_col).isin(values)
    if len(values) < len(parts):
        touched = touched | F.col(partition_col).isNull()
    merged = merge(target.where(touched), source, keys, null_safe=null_safe, **merge_kw)
    publish_partitions(merged, table, partition_col, parts)
    return spark.table(table)
