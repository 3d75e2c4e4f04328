"""Retail invoice lines: reports, upserts and incrementally maintained counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.operators.exact import exact_sums
from silt.operators.lookup import lookup_join
from silt.operators.merge import merge, merge_into_partitions, s, t
from silt.session import fresh_dir
from silt.sources.catalog import register_external_table, save_bucketed_table
from silt.sources.files import write_parquet
from silt.sources.publish import publish
from silt.sources.tables import read_table

RETAIL_KEY = ["InvoiceNo", "StockCode"]
COUNT_KEY = ["CustomerID", "Country"]
# Declared retail line schema, Country last as in the table.
RETAIL_DDL = ("InvoiceNo BIGINT, StockCode STRING, Description STRING, Quantity INT, "
              "InvoiceDate STRING, UnitPrice DOUBLE, CustomerID BIGINT, Country STRING")

# The per-country aggregate mapping of the retail report: column -> function.
RETAIL_AGG_SPEC = {"Quantity": "sum", "UnitPrice": "avg", "InvoiceNo": "count",
                   "InvoiceDate": "max"}


def agg_by_spec(df: DataFrame, keys: list[str], spec: Mapping[str, str]) -> DataFrame:
    """Aggregate with a column-to-function mapping; outputs are named function_column."""
    exprs = [F.call_function(fn, F.col(col)).alias(f"{fn}_{col}") for col, fn in spec.items()]
    return df.groupBy(*keys).agg(*exprs)


def retail_agg_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: summed quantity, mean price, invoice count and latest date text."""
    lines = read_table(spark, base_dir, "retail_lines")
    out = agg_by_spec(lines, ["Country"], RETAIL_AGG_SPEC)
    return out.withColumn("sum_Quantity", F.col("sum_Quantity").cast("bigint"))


def retail_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per invoice: lines, items, amount and distinct known customers.

    The distinct customer count is a two-level aggregation: (invoice,
    customer) pairs first, then per invoice, so no group is held in memory.
    """
    lines = read_table(spark, base_dir, "retail_lines")
    per_pair = lines.groupBy("InvoiceNo", "CustomerID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("q"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("a"))
    return per_pair.groupBy("InvoiceNo").agg(
        F.sum("n").alias("lines"), F.sum("q").cast("bigint").alias("items"),
        F.sum("a").alias("amount"), F.count("CustomerID").alias("customers"))


def stock_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock code: line count and mean, minimum and maximum unit price."""
    lines = read_table(spark, base_dir, "retail_lines")
    return lines.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("UnitPrice").alias("mean_price"),
        F.min("UnitPrice").alias("min_price"), F.max("UnitPrice").alias("max_price"))


def retail_line_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with quantity 1-12, price 0.5-5.0 and one of a few stock codes.

    Range and list predicates on plain columns reach the Parquet reader as
    pushed filters.
    """
    lines = read_table(spark, base_dir, "retail_lines")
    return lines.where(F.col("Quantity").between(1, 12)
                       & F.col("UnitPrice").between(0.5, 5.0)
                       & F.col("StockCode").isin("POST", "M", "DOT", "84001", "84002"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Rows per (CustomerID, Country); a null customer is a group of its own."""
    return lines.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("total_orders"))


def customer_country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines per customer and country, null customers included."""
    return line_counts(read_table(spark, base_dir, "retail_lines"))


def country_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored customer-country counts rolled up to countries."""
    counts = customer_country_counts(spark, base_dir)
    return (counts.groupBy("Country")
            .agg(F.sum("total_orders").alias("total_orders"),
                 F.count("CustomerID").alias("customers"))
            .orderBy(F.col("total_orders").desc(), F.col("Country").asc()))


def upsert_lines(target: DataFrame, fixes: DataFrame, **kw) -> DataFrame:
    """Replace target lines matched on (InvoiceNo, StockCode); insert the rest."""
    return merge(target, fixes, RETAIL_KEY, **kw)


def accumulate_counts(stored: DataFrame, batch_counts: DataFrame, null_safe: bool = False,
                      **kw) -> DataFrame:
    """Add a batch's per-group counts to stored counts; insert new groups."""
    return merge(stored, batch_counts, COUNT_KEY, null_safe=null_safe,
                 update={"total_orders": t("total_orders") + s("total_orders")}, **kw)


def retail_upsert_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail lines after the fix batch is upserted (not written anywhere)."""
    return upsert_lines(read_table(spark, base_dir, "retail_lines"),
                        read_table(spark, base_dir, "retail_fixes"))


def upsert_table(spark: SparkSession, table: str, fixes: DataFrame) -> DataFrame:
    """Upsert ``fixes`` into a catalog table; readers see it before or after, never in between."""
    publish(upsert_lines(spark.table(table), fixes), table)
    return spark.table(table)


def retail_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the retail lines as a table, upsert the fix batch into it, read it back."""
    publish(read_table(spark, base_dir, "retail_lines"), "silt_lake.retail")
    return upsert_table(spark, "silt_lake.retail", read_table(spark, base_dir, "retail_fixes"))


def upsert_bucketed_table(spark: SparkSession, table: str, fixes: DataFrame,
                          buckets: int) -> DataFrame:
    """Upsert into a catalog table bucketed on (InvoiceNo, StockCode).

    The merge's joins read the table's buckets in place, so only the fix batch
    is shuffled, however large the table.  The result is staged to files, then
    saved over the table with the same bucketing.
    """
    database, name = table.replace("`", "").split(".", 1)
    merged = upsert_lines(spark.table(table), fixes)
    stage = fresh_dir(spark, "retail-stage")
    write_parquet(merged, stage)
    save_bucketed_table(spark.read.parquet(stage), database, name, RETAIL_KEY, buckets)
    return spark.table(table)


def retail_upsert_bucketed(spark: SparkSession, base_dir: str, buckets: int = 8) -> DataFrame:
    """The retail upsert against a table bucketed on its merge key."""
    table = save_bucketed_table(read_table(spark, base_dir, "retail_lines"), "silt_lake",
                                "retail_bucketed", RETAIL_KEY, buckets)
    return upsert_bucketed_table(spark, table, read_table(spark, base_dir, "retail_fixes"),
                                 buckets)


def retail_upsert_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail upsert against a Country-partitioned table, rewriting only the
    partitions that the fix batch touches."""
    lines = read_table(spark, base_dir, "retail_lines")
    path = fresh_dir(spark, "retail-by-country")
    write_parquet(lines, path, partition_by=["Country"], balance=True)
    name = register_external_table(spark, "silt_lake", "retail_partitioned", path, RETAIL_DDL,
                                   ["Country"])
    return merge_into_partitions(spark, name, read_table(spark, base_dir, "retail_fixes"), RETAIL_KEY, "Country")


def refresh_counts(spark: SparkSession, detail_path: str, counts_table: str, batch: DataFrame,
                   null_safe: bool = False) -> DataFrame:
    """Append a batch to the detail table and fold its counts into the stored counts.

    Only the batch is aggregated; the detail table is never recounted.  The
    merged counts replace the stored counts table.
    """
    write_parquet(batch, detail_path, mode="append")
    publish(accumulate_counts(spark.table(counts_table), line_counts(batch), null_safe=null_safe), counts_table)
    return spark.table(counts_table)


def _incremental(spark: SparkSession, base_dir: str, null_safe: bool) -> DataFrame:
    detail, counts = fresh_dir(spark, "retail-detail"), "silt_lake.retail_counts"
    write_parquet(read_table(spark, base_dir, "retail_lines"), detail)
    publish(line_counts(spark.read.parquet(detail)), counts)
    return refresh_counts(spark, detail, counts, read_table(spark, base_dir, "retail_fixes"),
                          null_safe=null_safe)


def incremental_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and country counts kept in step with a daily batch ('=' keys)."""
    return _incremental(spark, base_dir, null_safe=False)


def incremental_counts_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same additive merge with null customers matched null-safely."""
    return _incremental(spark, base_dir, null_safe=True)


# ------------------------------------- SQL stating each result, for tests

RETAIL_AGG_MAPPING_SQL = """
SELECT Country, CAST(sum(Quantity) AS BIGINT) AS sum_Quantity, avg(UnitPrice) AS avg_UnitPrice,
       CAST(count(InvoiceNo) AS BIGINT) AS count_InvoiceNo, max(InvoiceDate) AS max_InvoiceDate
FROM retail_lines GROUP BY Country
"""

RETAIL_INVOICE_TOTALS_SQL = """
SELECT InvoiceNo, CAST(count(*) AS BIGINT) AS lines, CAST(sum(Quantity) AS BIGINT) AS items,
       sum(Quantity * UnitPrice) AS amount, CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers
FROM retail_lines GROUP BY InvoiceNo
"""

STOCK_PRICE_STATS_SQL = """
SELECT StockCode, CAST(count(*) AS BIGINT) AS lines, avg(UnitPrice) AS mean_price,
       min(UnitPrice) AS min_price, max(UnitPrice) AS max_price
FROM retail_lines GROUP BY StockCode
"""

RETAIL_LINE_FILTER_SQL = """
SELECT * FROM retail_lines
WHERE Quantity BETWEEN 1 AND 12 AND UnitPrice BETWEEN 0.5 AND 5.0
  AND StockCode IN ('POST', 'M', 'DOT', '84001', '84002')
"""

CUSTOMER_COUNTRY_COUNTS_SQL = """
SELECT CustomerID, Country, CAST(count(*) AS BIGINT) AS total_orders
FROM retail_lines GROUP BY CustomerID, Country
"""

COUNTRY_ORDER_TOTALS_SQL = """
SELECT Country, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers
FROM retail_lines GROUP BY Country ORDER BY total_orders DESC, Country ASC
"""

RETAIL_UPSERT_SQL = """
SELECT coalesce(f.InvoiceNo, l.InvoiceNo) AS InvoiceNo, coalesce(f.StockCode, l.StockCode) AS StockCode,
       CASE WHEN f.InvoiceNo IS NULL THEN l.Description ELSE f.Description END AS Description,
       CASE WHEN f.InvoiceNo IS NULL THEN l.Quantity ELSE f.Quantity END AS Quantity,
       CASE WHEN f.InvoiceNo IS NULL THEN l.InvoiceDate ELSE f.InvoiceDate END AS InvoiceDate,
       CASE WHEN f.InvoiceNo IS NULL THEN l.UnitPrice ELSE f.UnitPrice END AS UnitPrice,
       CASE WHEN f.InvoiceNo IS NULL THEN l.CustomerID ELSE f.CustomerID END AS CustomerID,
       CASE WHEN f.InvoiceNo IS NULL THEN l.Country ELSE f.Country END AS Country
FROM retail_lines l LEFT JOIN retail_fixes f
  ON l.InvoiceNo = f.InvoiceNo AND l.StockCode = f.StockCode
UNION ALL
SELECT f.* FROM retail_fixes f
WHERE NOT EXISTS (SELECT 1 FROM retail_lines l
                  WHERE l.InvoiceNo = f.InvoiceNo AND l.StockCode = f.StockCode)
"""

INCREMENTAL_COUNTS_SQL = """
WITH a AS (SELECT CustomerID, Country, count(*) AS n FROM retail_lines GROUP BY 1, 2),
     b AS (SELECT CustomerID, Country, count(*) AS n FROM retail_fixes GROUP BY 1, 2)
SELECT a.CustomerID, a.Country,
       CAST(a.n + coalesce(b.n, 0) AS BIGINT) AS total_orders
FROM a LEFT JOIN b ON a.CustomerID = b.CustomerID AND a.Country = b.Country
UNION ALL
SELECT b.CustomerID, b.Country, CAST(b.n AS BIGINT)
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.CustomerID = b.CustomerID AND a.Country = b.Country)
"""

INCREMENTAL_COUNTS_NULL_SAFE_SQL = """
SELECT CustomerID, Country, CAST(count(*) AS BIGINT) AS total_orders
FROM (SELECT CustomerID, Country FROM retail_lines
      UNION ALL SELECT CustomerID, Country FROM retail_fixes)
GROUP BY CustomerID, Country
"""


def retail_total_change_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total quantity before and after the fix-batch upsert, and the change, in one SQL
    statement whose difference is a scalar subquery over two views."""
    read_table(spark, base_dir, "retail_lines").createOrReplaceTempView("retail_before")
    retail_upsert_result(spark, base_dir).createOrReplaceTempView("retail_after")
    return spark.sql(
        "SELECT (SELECT sum(Quantity) FROM retail_before) AS quantity_before, "
        "(SELECT sum(Quantity) FROM retail_after) AS quantity_after, "
        "(SELECT sum(Quantity) FROM retail_after) - (SELECT sum(Quantity) FROM retail_before) "
        "AS quantity_change")


RETAIL_TOTAL_CHANGE_SQL = """
WITH after AS (""" + RETAIL_UPSERT_SQL + """)
SELECT CAST((SELECT sum(Quantity) FROM retail_lines) AS BIGINT) AS quantity_before,
       CAST((SELECT sum(Quantity) FROM after) AS BIGINT) AS quantity_after,
       CAST((SELECT sum(Quantity) FROM after) - (SELECT sum(Quantity) FROM retail_lines) AS BIGINT)
         AS quantity_change
"""


def retail_country_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the largest revenue (quantity times unit price), with their
    invoices and lines; ties broken by country name."""
    lines = read_table(spark, base_dir, "retail_lines")
    per_invoice = lines.groupBy("Country", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("r"))
    per_country = per_invoice.groupBy("Country").agg(
        F.sum("r").alias("revenue"), F.count("InvoiceNo").alias("invoices"),
        F.sum("n").alias("lines"))
    return (per_country.orderBy(F.col("revenue").desc(), F.col("Country").asc()).limit(k)
            .select("Country", "revenue", "invoices", "lines"))


RETAIL_COUNTRY_REVENUE_SQL = """
SELECT Country, sum(Quantity * UnitPrice) AS revenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines
FROM retail_lines GROUP BY Country ORDER BY revenue DESC, Country ASC LIMIT 10
"""


def retail_exact_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per country, and in total under a null Country, equal to the last bit on every run.

    The total is rounded from the exact sum of all lines, not added up from the countries.
    """
    lines = read_table(spark, base_dir, "retail_lines")
    countries = exact_sums(lines, "UnitPrice", "Quantity", ["Country"])
    total = exact_sums(lines, "UnitPrice", "Quantity").select(F.lit(None).cast("string").alias("Country"), "*")
    return countries.union(total).toDF("Country", "lines", "revenue")


# One or two digits for month, day and hour; two for minute and year.
INVOICE_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}$"


def invoice_time(text: Column) -> Column:
    """The time in an InvoiceDate such as 3/9/26 8:05; null for other forms and for dates that don't exist."""
    return F.when(text.rlike(INVOICE_DATE), F.try_to_timestamp(text, F.lit("M/d/yy H:mm")))


def publish_checked(lines: DataFrame, table: str) -> bool:
    """Publish a load of retail lines if it is sound; otherwise readers keep what they have.

    Sound means that no stock code, quantity or country is missing and that the load has at least half as
    many rows as the table now: a load cut short must not replace a whole one.
    """
    spark = lines.sparkSession
    present = spark.table(table).count() if spark.catalog.tableExists(table) else 0

    def is_sound(written: DataFrame) -> bool:
        missing = F.col("StockCode").isNull() | F.col("Quantity").isNull() | F.col("Country").isNull()
        rows, holes = written.agg(F.count(F.lit(1)), F.count_if(missing)).first()
        return holes == 0 and 2 * rows >= present

    return publish(lines, table, accept=is_sound) is not None


class UnbalancedLoadError(RuntimeError):
    """The tables that a load wrote don't add up to its input."""


def nightly_load(spark: SparkSession, fixes: DataFrame, codes: DataFrame, detail: str, quarantine: str, revenue: str) -> DataFrame:
    """Apply a correction batch to the ``detail`` table, then publish its unusable lines and the revenue report.

    A line is unusable without an invoice number or with an InvoiceDate that is no real time.  It stays in
    the detail table, goes unchanged to the ``quarantine`` table and counts nowhere in ``revenue``: one row
    per day and country code, lines of unknown countries together.  The report becomes visible only if its
    lines and the quarantine add up to the detail table.  All three are catalog tables (database.name).
    """
    lines = upsert_table(spark, detail, fixes)
    timed = lines.withColumn("_day", F.to_date(invoice_time(F.col("InvoiceDate"))))
    usable = F.col("InvoiceNo").isNotNull() & F.col("_day").isNotNull()
    publish(timed.where(~usable).drop("_day"), quarantine)
    coded = lookup_join(timed.where(usable), codes.select("EnglishShortName", F.col("alpha3Code").alias("countryCode3")),
                        "Country", "EnglishShortName", ["countryCode3"])
    # One row per invoice first, so that counting invoices holds no set in memory.
    invoices = coded.groupBy(F.col("_day").alias("day"), "countryCode3", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("items"), F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"))
    report = invoices.groupBy("day", "countryCode3").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("lines"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))

    def adds_up(written: DataFrame) -> bool:
        return (written.agg(F.sum("lines")).first()[0] or 0) + spark.table(quarantine).count() == spark.table(detail).count()

    if publish(report, revenue, accept=adds_up) is None:
        raise UnbalancedLoadError(f"{revenue} and {quarantine} don't add up to {detail}")
    return spark.table(revenue)


def retail_nightly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per day and country after the nightly run over the retail lines and their correction batch."""
    publish(read_table(spark, base_dir, "retail_lines"), "silt_lake.retail_detail")
    return nightly_load(spark, read_table(spark, base_dir, "retail_fixes"), read_table(spark, base_dir, "country_codes"),
                        "silt_lake.retail_detail", "silt_lake.retail_quarantine", "silt_lake.retail_revenue")


RETAIL_NIGHTLY_LOAD_SQL = f"""
WITH detail AS ({RETAIL_UPSERT_SQL}),
timed AS (SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}')
                         THEN CAST(try_strptime(regexp_replace(InvoiceDate, '/([0-9][0-9]) ', '/20\\1 '), '%m/%d/%Y %H:%M') AS DATE) END AS day FROM detail)
SELECT day, alpha3Code AS countryCode3, count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(Quantity) AS BIGINT) AS items, sum(Quantity * UnitPrice) AS revenue
FROM timed LEFT JOIN country_codes ON EnglishShortName = Country
WHERE InvoiceNo IS NOT NULL AND day IS NOT NULL GROUP BY day, alpha3Code
"""
