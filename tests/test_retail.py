import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from silt.operators.merge import AmbiguousMergeError, merge, s, t
from silt.plans import retail as R

CASES = [
    (R.retail_agg_mapping, R.RETAIL_AGG_MAPPING_SQL),
    (R.retail_invoice_totals, R.RETAIL_INVOICE_TOTALS_SQL),
    (R.stock_price_stats, R.STOCK_PRICE_STATS_SQL),
    (R.retail_line_filter, R.RETAIL_LINE_FILTER_SQL),
    (R.customer_country_counts, R.CUSTOMER_COUNTRY_COUNTS_SQL),
    (R.country_order_totals, R.COUNTRY_ORDER_TOTALS_SQL),
    (R.retail_upsert, R.RETAIL_UPSERT_SQL),
    (R.incremental_counts, R.INCREMENTAL_COUNTS_SQL),
    (R.incremental_counts_null_safe, R.INCREMENTAL_COUNTS_NULL_SAFE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


SCHEMA = "k int, j string, v string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("bound", [0, 100])
def test_merge_null_keys_and_duplicate_targets(spark, bound):
    target = spark.createDataFrame(
        [(1, "a", "old"), (1, "a", "old2"), (None, "a", "nullkey"), (2, "b", "keep")], SCHEMA)
    source = spark.createDataFrame([(1, "a", "new"), (None, "a", "ins-null"), (3, "c", "ins")],
                                   SCHEMA)
    out = _rows(merge(target, source, ["k", "j"], max_broadcast_rows=bound))
    want = spark.createDataFrame([(1, "a", "new"), (1, "a", "new"), (None, "a", "nullkey"),
                                  (2, "b", "keep"), (None, "a", "ins-null"), (3, "c", "ins")],
                                 SCHEMA)
    assert out == _rows(want)
    # Null-safe: the null key now matches the target's null-key row.
    out = _rows(merge(target, source, ["k", "j"], null_safe=True, max_broadcast_rows=bound))
    assert (None, "a", "ins-null") in out and (None, "a", "nullkey") not in out
    assert len(out) == 5


@pytest.mark.parametrize("bound", [0, 100])
def test_merge_condition_and_expression(spark, bound):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    source = spark.createDataFrame([(1, "a", "x"), (2, "b", "z")], SCHEMA)
    out = merge(target, source, ["k"], update={"v": F.concat(t("v"), s("v"))},
                condition=t("v") != s("v"), max_broadcast_rows=bound)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", "x"), (2, "b", "yz")]


def test_merge_rejects_ambiguous_source(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "a", "p"), (1, "a", "q")], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        merge(target, source, ["k", "j"])


def test_upsert_is_idempotent(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/retail_lines.parquet")
    fixes = spark.read.parquet(f"{odd_dir}/retail_fixes.parquet")
    once = R.upsert_lines(lines, fixes)
    twice = R.upsert_lines(once, fixes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_total_change_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(R.retail_total_change_sql(spark, base), duck(base), R.RETAIL_TOTAL_CHANGE_SQL)


def test_size_check_bounds(spark, small_dir):
    from silt.operators.lookup import is_small
    events = spark.read.parquet(f"{small_dir}/activity_events.parquet")
    assert is_small(events)
    assert not is_small(events, max_rows=10)
    assert not is_small(events, max_bytes=1000)
    assert not is_small(events, max_rows=0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_country_revenue_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(R.retail_country_revenue(spark, base), duck(base), R.RETAIL_COUNTRY_REVENUE_SQL)


def test_bucketed_upsert_matches_sql(spark, odd_dir):
    assert_same(R.retail_upsert_bucketed(spark, odd_dir), duck(odd_dir), R.RETAIL_UPSERT_SQL)


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, small_dir):
    import glob
    import os

    from silt.operators.merge import merge_into_partitions
    from silt.session import fresh_dir, local_path
    from silt.sources.catalog import register_external_table
    from silt.sources.files import write_parquet
    # Made-up lines: country C moves its only row to B, so C must end up empty.
    rows = [(1, "x", "d", 1, "1/1/26 0:00", 1.0, 7, "A"), (2, "y", "d", 1, "1/1/26 0:00", 1.0, 7, "B"),
            (3, "z", "d", 1, "1/1/26 0:00", 1.0, 7, "C"), (None, "w", "d", 1, "1/1/26 0:00", 1.0, 7, "D")]
    lines = spark.createDataFrame(rows, R.RETAIL_DDL)
    fixes = spark.createDataFrame([(3, "z", "moved", 2, "1/2/26 0:00", 1.0, 7, "B"),
                                   (9, "n", "new", 1, "1/2/26 0:00", 1.0, 8, "E")], R.RETAIL_DDL)
    path = fresh_dir(spark, "parts")
    write_parquet(lines, path, partition_by=["Country"])
    name = register_external_table(spark, "silt_lake", "parts_check", path, R.RETAIL_DDL,
                                   ["Country"])
    untouched = {c: sorted(glob.glob(os.path.join(local_path(path), f"Country={c}", "*.parquet")))
                 for c in ("A", "D")}
    out = merge_into_partitions(spark, name, fixes, R.RETAIL_KEY, "Country")
    want = R.upsert_lines(lines, fixes)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    for c, files in untouched.items():
        used = {os.path.basename(f) for f in out.where(F.col("Country") == c).inputFiles()}
        assert used == {os.path.basename(f) for f in files}
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 4


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_partitioned_upsert_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(R.retail_upsert_partitioned(spark, base), duck(base), R.RETAIL_UPSERT_SQL)
