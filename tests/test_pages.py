import pytest
from oracle import assert_same, duck

from silt.plans import pages as P

CASES = [
    (P.top_articles, P.TOP_ARTICLES_SQL),
    (P.name_traffic, P.NAME_TRAFFIC_SQL),
    (P.article_like_filter, P.ARTICLE_LIKE_FILTER_SQL),
    (P.article_regex_filter, P.ARTICLE_REGEX_FILTER_SQL),
    (P.article_word_counts, P.ARTICLE_WORD_COUNTS_SQL),
    (P.distinct_articles, P.DISTINCT_ARTICLES_SQL),
    (P.project_list_sql, P.PROJECT_LIST_SQL),
    (P.page_counts_sql_on_path, P.PAGE_COUNTS_BY_PROJECT_SQL),
    (P.pageviews_by_date, P.PAGEVIEWS_BY_DATE_SQL),
    (P.pageviews_site_pivot, P.PAGEVIEWS_SITE_PIVOT_SQL),
    (P.site_request_stats, P.SITE_REQUEST_STATS_SQL),
    (P.site_totals_formatted, P.SITE_TOTALS_FORMATTED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def test_top_articles_order(spark, small_dir):
    rows = P.top_articles(spark, small_dir).collect()
    keys = [(-r.requests, r.article) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 10


def test_partition_counts_cover_every_partition(spark, small_dir):
    out = P.page_counts_partition_counts(spark, small_dir, 8).collect()
    assert sorted(r.partition_id for r in out) == list(range(8))
    total = spark.read.parquet(f"{small_dir}/page_counts.parquet").count()
    assert sum(r.rows for r in out) == total


def test_partition_counts_keep_empty_partitions(spark):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    out = P.partition_counts(df, 5).collect()
    assert len(out) == 5 and sum(r.rows for r in out) == 2
    assert sum(1 for r in out if r.rows == 0) == 3


def test_value_hash_is_spark_murmur_variant(spark):
    # Known Murmur3 x86_32 (seed 42, per-byte tail) value of the text '100000'.
    df = spark.createDataFrame([("100000",)], "article string")
    from pyspark.sql import functions as F
    got = df.select(F.abs(F.hash("article").cast("bigint"))).first()[0]
    assert got == 972882115


def test_random_sample_is_a_subset(spark, small_dir):
    sample = P.page_counts_random_sample(spark, small_dir, fraction=0.2)
    pages = spark.read.parquet(f"{small_dir}/page_counts.parquet")
    n, total = sample.count(), pages.count()
    assert sample.exceptAll(pages).count() == 0
    assert 0.1 * total < n < 0.3 * total
