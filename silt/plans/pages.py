"""Web traffic reports over hourly page counts and per-second page views.

All reports are single scans with filters pushed to Parquet, followed by hash
aggregates with map-side combining.  Several related totals are computed as
conditional aggregates in one pass and then unpivoted with ``stack``, rather
than as separate scans joined together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.functions import times
from silt.operators.cache import write_reports
from silt.sources.tables import read_table, table_path

# Noise pages left out of the top-article report.
NOISE_TITLES = ["Main_Page", "-"]
NOISE_PREFIX = "Special:"


def _en(spark: SparkSession, base_dir: str, project: str = "en") -> DataFrame:
    pc = read_table(spark, base_dir, "page_counts")
    return pc.where(F.col("project") == F.lit(project))


def _count_sum(cond: Column, value: str) -> tuple[Column, Column]:
    return (F.count_if(cond), F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint"))


def top_articles(spark: SparkSession, base_dir: str, project: str = "en", k: int = 10) -> DataFrame:
    """The k most requested articles of a project, noise pages excluded.

    Ordered by requests descending, then title by code point; Spark plans the
    sort plus limit as a top-k (TakeOrderedAndProject), never a full sort.
    """
    kept = (_en(spark, base_dir, project)
            .where(~F.col("article").isin(*NOISE_TITLES)
                   & ~F.col("article").startswith(NOISE_PREFIX)))
    return (kept.orderBy(F.col("requests").desc(), F.col("article").asc())
            .limit(k).select("project", "article", "requests"))


def name_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and requests of en titles ending in _Washington and starting with Martha_."""
    en = _en(spark, base_dir)
    suffix = F.col("article").endswith("_Washington")
    prefix = F.col("article").startswith("Martha_")
    s_n, s_r = _count_sum(suffix, "requests")
    p_n, p_r = _count_sum(prefix, "requests")
    one = en.agg(s_n.alias("s_n"), s_r.alias("s_r"), p_n.alias("p_n"), p_r.alias("p_r"))
    return one.select(F.expr(
        "stack(2, 'suffix', '_Washington', s_n, s_r, 'prefix', 'Martha_', p_n, p_r)"
        " AS (match, pattern, articles, requests)"))


def article_like_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wildcard matches with an escaped underscore against an unescaped one."""
    en = _en(spark, base_dir)
    patterns = ["Martha\\_%", "Martha_%", "%\\_Washington"]
    aggs = []
    for i, pat in enumerate(patterns):
        n, r = _count_sum(F.col("article").like(pat), "requests")
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    one = en.agg(*aggs)
    stack_args = ", ".join(
        f"'{p.replace(chr(92), chr(92) * 2)}', n{i}, r{i}" for i, p in enumerate(patterns))
    return one.select(F.expr(f"stack({len(patterns)}, {stack_args}) AS (pattern, rows, requests)"))


def article_regex_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project: titles with non-ASCII characters and titles with percent escapes."""
    pc = read_table(spark, base_dir, "page_counts")
    return pc.groupBy("project").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("article").rlike("[^\\x00-\\x7F]")).alias("non_ascii"),
        F.count_if(F.col("article").rlike("%[0-9A-Fa-f]{2}")).alias("percent_escaped"))


def article_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of en titles (split on '_'), with occurrences and summed requests."""
    words = (_en(spark, base_dir)
             .select(F.explode(F.split("article", "_")).alias("word"), "requests")
             .where(F.col("word") != ""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.sum("requests").cast("bigint").alias("requests"))


def article_value_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-negative Murmur3 (seed 42) hash of each distinct title.

    Spark's ``hash`` is Murmur3 x86 32-bit with seed 42 and mixes each tail
    byte as its own sign-extended block, which is the required variant.  The
    value is widened to bigint before ``abs`` so the smallest int stays exact.
    """
    pc = read_table(spark, base_dir, "page_counts")
    return (pc.select("article").distinct()
            .select("article", F.abs(F.hash("article").cast("bigint")).alias("hash_value")))


def distinct_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct titles, distinct whole rows and total rows, in one job.

    Rows are first grouped by all four columns (one shuffle, combined
    map-side); the three counts then come from that much smaller table.
    """
    pc = read_table(spark, base_dir, "page_counts")
    per_row = pc.groupBy(*pc.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.count_distinct("article").alias("distinct_articles"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.sum("n").alias("total_rows"))


def project_list_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct projects in SQL over a session view, sorted by code point."""
    read_table(spark, base_dir, "page_counts").createOrReplaceTempView("page_counts_view")
    return spark.sql("SELECT DISTINCT project FROM page_counts_view ORDER BY project")


def page_counts_sql_on_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and requests per project, querying the Parquet files by path in SQL."""
    path = table_path(base_dir, "page_counts").replace("`", "``")
    return spark.sql(
        "SELECT project, count(*) AS rows, sum(requests) AS requests "
        f"FROM parquet.`{path}` GROUP BY project")


def partition_counts(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition after spreading ``df`` round-robin over n partitions.

    Partitions that receive no row still appear, with 0 rows.
    """
    spark = df.sparkSession
    counts = (df.repartition(n).select(F.spark_partition_id().alias("partition_id"))
              .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(counts, "partition_id", "left")
            .select("partition_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def page_counts_partition_counts(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition of the page counts spread over n partitions."""
    return partition_counts(read_table(spark, base_dir, "page_counts"), n)


def page_counts_random_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                              seed: int = 42) -> DataFrame:
    """A Bernoulli sample of the page counts: each row kept with probability ``fraction``.

    The seed fixes the draw only for a fixed partitioning of the input; use a
    key-hash sample (``people_key_sample``) where the same rows must come back
    on every run.
    """
    return read_table(spark, base_dir, "page_counts").sample(fraction=fraction, seed=seed)


# ------------------------------------------------------------ page views

def _parsed_views(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = read_table(spark, base_dir, "page_views")
    return pv.withColumn("date", F.to_date(times.parse_timestamp_strict(F.col("timestamp"))))


def pageviews_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per site and UTC day, times parsed with one exact pattern."""
    pv = _parsed_views(spark, base_dir)
    return (pv.groupBy("site", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("requests").alias("requests"))
            .select("site", "date", F.year("date").alias("year"), F.month("date").alias("month"),
                    F.dayofyear("date").alias("day_of_year"), "rows", "requests"))


def pageviews_site_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests with one column per site (mobile, desktop)."""
    pv = _parsed_views(spark, base_dir).where(F.col("date").isNotNull())
    return (pv.groupBy("date").pivot("site", ["mobile", "desktop"]).agg(F.sum("requests"))
            .select("date", F.col("mobile").cast("bigint"), F.col("desktop").cast("bigint")))


def site_request_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: rows, non-null requests, total, mean, minimum and maximum."""
    pv = read_table(spark, base_dir, "page_views")
    return pv.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"), F.count("requests").alias("requests_count"),
        F.sum("requests").alias("total"), F.avg("requests").alias("mean"),
        F.min("requests").alias("min"), F.max("requests").alias("max"))


def site_totals_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean requests of mobile and desktop, also with thousands separators."""
    pv = read_table(spark, base_dir, "page_views")
    aggs = []
    for site in ("mobile", "desktop"):
        hit = F.col("site") == F.lit(site)
        aggs += [F.sum(F.when(hit, F.col("requests"))).alias(f"{site}_sum"),
                 F.count(F.when(hit, F.col("requests"))).alias(f"{site}_cnt")]
    one = pv.agg(*aggs)
    stacked = one.select(F.expr(
        "stack(2, 'mobile', mobile_sum, mobile_cnt, 'desktop', desktop_sum, desktop_cnt)"
        " AS (site, s, c)"))
    total = F.coalesce(F.col("s"), F.lit(0)).cast("bigint")
    mean = F.when(F.col("c") > 0, total / F.col("c"))
    return (stacked.select("site", total.alias("total"), mean.alias("mean"))
            .select("site", "total", "mean", F.format_number("total", 0).alias("total_text"),
                    F.format_number("mean", 2).alias("mean_text")))


# ------------------------------------- SQL stating each result, for tests

TOP_ARTICLES_SQL = """
SELECT project, article, requests FROM page_counts
WHERE project = 'en' AND article NOT IN ('Main_Page', '-') AND NOT starts_with(article, 'Special:')
ORDER BY requests DESC, article ASC LIMIT 10
"""

NAME_TRAFFIC_SQL = """
SELECT 'suffix' AS match, '_Washington' AS pattern,
       CAST(count(*) FILTER (WHERE ends_with(article, '_Washington')) AS BIGINT) AS articles,
       CAST(coalesce(sum(requests) FILTER (WHERE ends_with(article, '_Washington')), 0) AS BIGINT) AS requests
FROM page_counts WHERE project = 'en'
UNION ALL
SELECT 'prefix', 'Martha_',
       CAST(count(*) FILTER (WHERE starts_with(article, 'Martha_')) AS BIGINT),
       CAST(coalesce(sum(requests) FILTER (WHERE starts_with(article, 'Martha_')), 0) AS BIGINT)
FROM page_counts WHERE project = 'en'
"""

ARTICLE_LIKE_FILTER_SQL = """
SELECT p.pattern, CAST(count(c.article) AS BIGINT) AS rows,
       CAST(coalesce(sum(c.requests), 0) AS BIGINT) AS requests
FROM (VALUES ('Martha\\_%'), ('Martha_%'), ('%\\_Washington')) p(pattern)
LEFT JOIN (SELECT article, requests FROM page_counts WHERE project = 'en') c
  ON c.article LIKE p.pattern ESCAPE '\\'
GROUP BY p.pattern
"""

ARTICLE_REGEX_FILTER_SQL = """
SELECT project, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE regexp_matches(article, '[^\\x00-\\x7F]')) AS BIGINT) AS non_ascii,
       CAST(count(*) FILTER (WHERE regexp_matches(article, '%[0-9A-Fa-f]{2}')) AS BIGINT) AS percent_escaped
FROM page_counts GROUP BY project
"""

ARTICLE_WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(sum(requests) AS BIGINT) AS requests
FROM (SELECT unnest(string_split(article, '_')) AS word, requests
      FROM page_counts WHERE project = 'en')
WHERE word <> '' GROUP BY word
"""

DISTINCT_ARTICLES_SQL = """
SELECT CAST((SELECT count(DISTINCT article) FROM page_counts) AS BIGINT) AS distinct_articles,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM page_counts)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM page_counts) AS BIGINT) AS total_rows
"""

PROJECT_LIST_SQL = "SELECT DISTINCT project FROM page_counts ORDER BY project"

PAGE_COUNTS_BY_PROJECT_SQL = """
SELECT project, CAST(count(*) AS BIGINT) AS rows, CAST(sum(requests) AS BIGINT) AS requests
FROM page_counts GROUP BY project
"""

_PARSED_VIEWS_SQL = """
SELECT site, requests,
       CAST(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS DATE) AS date
FROM page_views
"""

PAGEVIEWS_BY_DATE_SQL = f"""
SELECT site, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(requests) AS BIGINT) AS requests
FROM ({_PARSED_VIEWS_SQL}) GROUP BY site, date
"""

PAGEVIEWS_SITE_PIVOT_SQL = f"""
SELECT date,
       CAST(sum(requests) FILTER (WHERE site = 'mobile') AS BIGINT) AS mobile,
       CAST(sum(requests) FILTER (WHERE site = 'desktop') AS BIGINT) AS desktop
FROM ({_PARSED_VIEWS_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

SITE_REQUEST_STATS_SQL = """
SELECT site, CAST(count(*) AS BIGINT) AS rows, CAST(count(requests) AS BIGINT) AS requests_count,
       CAST(sum(requests) AS BIGINT) AS total, avg(requests) AS mean,
       min(requests) AS min, max(requests) AS max
FROM page_views GROUP BY site
"""

SITE_TOTALS_FORMATTED_SQL = """
WITH t AS (
  SELECT s.site, CAST(coalesce(sum(v.requests), 0) AS BIGINT) AS total,
         count(v.requests) AS c
  FROM (VALUES ('mobile'), ('desktop')) s(site)
  LEFT JOIN page_views v ON v.site = s.site
  GROUP BY s.site)
SELECT site, total, CASE WHEN c > 0 THEN total / c END AS mean,
       format('{:,d}', total) AS total_text,
       CASE WHEN c > 0 THEN format('{:,.2f}', total / c) END AS mean_text
FROM t
"""


def page_counts_sorted_partitions(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """Rank page counts by requests within each of ``partitions``, with each partition's ends.

    Sorting within partitions needs no shuffle of its own, but gives no ranking of the whole table:
    the first requests differ from partition to partition.
    """
    place = F.pmod(F.xxhash64("project", "article", F.monotonically_increasing_id()), F.lit(partitions)).cast("int")
    counts = read_table(spark, base_dir, "page_counts").withColumn("partition_id", place)
    own = Window.partitionBy("partition_id")
    ranked = own.orderBy(F.desc("requests"))
    return counts.select("partition_id", F.row_number().over(ranked).cast("long").alias("position"), "project", "article", "requests",
                         "bytes_served", F.max("requests").over(own).alias("first_requests"), F.min("requests").over(own).alias("last_requests"))


def page_traffic_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and requests per project and per title length, from one shared copy of the cleaned page counts.

    Noise titles and repeated rows are removed once; the result is kept on the executors until both reports
    are written.
    """
    noise = F.col("article").isin(NOISE_TITLES) | F.col("article").startswith(NOISE_PREFIX)
    clean = read_table(spark, base_dir, "page_counts").where(~noise).distinct()

    def by(group: Column) -> Callable[[DataFrame], DataFrame]:
        return lambda pages: pages.groupBy(group.cast("string").alias("group")).agg(
            F.count(F.lit(1)).alias("articles"), F.sum("requests").alias("requests"))

    reports = write_reports(clean, {"project": by(F.col("project")), "title_length": by(F.floor(F.char_length("article") / 10) * 10)})
    return reduce(DataFrame.union, [report.select(F.lit(name).alias("report"), "*") for name, report in reports.items()])


_CLEAN_PAGES = "SELECT DISTINCT * FROM page_counts WHERE article NOT IN ('Main_Page', '-') AND NOT starts_with(article, 'Special:')"
PAGE_TRAFFIC_REPORTS_SQL = f"""
SELECT 'project' AS report, project AS "group", count(*) AS articles, CAST(sum(requests) AS BIGINT) AS requests FROM ({_CLEAN_PAGES}) GROUP BY project
UNION ALL
SELECT 'title_length', CAST(length(article) // 10 * 10 AS VARCHAR), count(*), CAST(sum(requests) AS BIGINT)
FROM ({_CLEAN_PAGES}) GROUP BY length(article) // 10
"""
