"""The physical plans keep their scale properties: pushdown, pruning, broadcasts, no full joins."""

from silt.operators.merge import merge
from silt.plans import activity, pages, retail


def plan(df) -> str:
    """The formatted physical plan, with scan metadata printed in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_hourly_activity_broadcasts_lookup_and_prunes_columns(spark, small_dir):
    text = plan(activity.hourly_activity(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    first_scan = text.split("ReadSchema:")[1].split("\n")[0]
    assert "Arrival_Time" in first_scan and "Device" not in first_scan


def test_top_articles_is_top_k_with_pushed_filters(spark, small_dir):
    text = plan(pages.top_articles(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(project,en)" in text


def test_line_filter_pushes_ranges_and_list(spark, small_dir):
    text = plan(retail.retail_line_filter(spark, small_dir))
    assert "LessThanOrEqual(Quantity,12)" in text and "In(StockCode" in text


def test_merge_never_plans_a_full_outer_join(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/retail_lines.parquet")
    fixes = spark.read.parquet(f"{small_dir}/retail_fixes.parquet")
    small = plan(merge(lines, fixes, retail.RETAIL_KEY))
    assert "FullOuter" not in small and "BroadcastHashJoin" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan(merge(lines, fixes, retail.RETAIL_KEY, max_broadcast_rows=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "FullOuter" not in large and "SortMergeJoin" in large


def test_reports_aggregate_map_side(spark, small_dir):
    text = plan(activity.user_activity_counts(spark, small_dir))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_merge_into_bucketed_table_shuffles_only_the_batch(spark, small_dir):
    from silt.sources.catalog import save_bucketed_table
    lines = spark.read.parquet(f"{small_dir}/retail_lines.parquet")
    fixes = spark.read.parquet(f"{small_dir}/retail_fixes.parquet")
    name = save_bucketed_table(lines, "silt_lake", "plan_bucketed", retail.RETAIL_KEY, 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(merge(spark.table(name), fixes, retail.RETAIL_KEY, max_broadcast_rows=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in text.splitlines()
                if line.startswith("Arguments: hashpartitioning(")]
    assert shuffles and all("_t_" not in line for line in shuffles)
