"""Phone-sensor activity events: decoding, enrichment and reports.

The silver transform (``to_silver``) and the gold aggregate (``to_gold``) are
plain DataFrame functions, so the batch queries here and the streaming
pipeline in ``silt.streaming.medallion`` share one definition.

Scale notes.  The country lookup is tiny and is broadcast behind a size check,
so enrichment is a map-side hash join with no shuffle of the event table.
Every report is a hash aggregate with a partial (map-side) phase: one user
holding a tenth of all rows only produces one partial row per task, never a
hot reduce partition.  Reports that need a lookup aggregate first and join the
small aggregated result afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from silt.functions import times
from silt.functions.schemas import EVENT_SCHEMA
from silt.functions.text import md5_bucket
from silt.operators.lookup import lookup_join, maybe_broadcast
from silt.sources.schema import conform
from silt.sources.tables import read_table

SILVER_COLUMNS = ["country", "Arrival_Time", "Creation_Time", "Device", "Index", "Model",
                  "User", "gt", "x", "y", "z", "city", "countryCode3"]
GOLD_COLUMNS = ["gt", "countryCode3", "window_start", "hour", "count"]


# ---------------------------------------------------------------- transforms

def flatten_location(events: DataFrame) -> DataFrame:
    """Lift geolocation.city and geolocation.country to top-level columns."""
    others = [c for c in events.columns if c != "geolocation"]
    return events.select(*others, F.col("geolocation.city").alias("city"),
                         F.col("geolocation.country").alias("country"))


def to_silver(events: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Decode epoch times, flatten location and add the three-letter country code.

    Arrival_Time (epoch ms) is cut to the whole second; Creation_Time (epoch ns)
    to the microsecond, both by integer arithmetic.  The code comes from an exact,
    case-sensitive match of the country text against EnglishShortName.
    """
    decoded = events.select(
        F.col("geolocation.country").alias("country"),
        times.millis_to_second_timestamp(F.col("Arrival_Time")).alias("Arrival_Time"),
        times.nanos_to_timestamp(F.col("Creation_Time")).alias("Creation_Time"),
        "Device", "Index", "Model", "User", "gt", "x", "y", "z",
        F.col("geolocation.city").alias("city"))
    # The lookup's EnglishShortName is unique, so no per-key reduction is needed.
    enriched = lookup_join(decoded, country_codes, "country", "EnglishShortName",
                           ["alpha3Code"], unique=True)
    return enriched.withColumnRenamed("alpha3Code", "countryCode3").select(*SILVER_COLUMNS)


def to_gold(silver: DataFrame) -> DataFrame:
    """Count silver rows per UTC hour window of arrival, activity and country code."""
    return (silver
            .groupBy("gt", "countryCode3",
                     F.date_trunc("hour", F.col("Arrival_Time")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("gt", "countryCode3", "window_start",
                    F.hour("window_start").alias("hour"), "count"))


# ------------------------------------------------------------------- queries

def activity_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity event decoded, flattened and enriched with its country code."""
    return to_silver(read_table(spark, base_dir, "activity_events"),
                     read_table(spark, base_dir, "country_codes"))


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold table in batch form: events per arrival hour, activity and country code."""
    return to_gold(activity_silver(spark, base_dir))


def activity_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity events with the nested location lifted to city and country."""
    return flatten_location(read_table(spark, base_dir, "activity_events"))


def activity_epoch_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact instants from epoch milliseconds and nanoseconds."""
    ev = read_table(spark, base_dir, "activity_events")
    arrival = times.millis_to_timestamp(F.col("Arrival_Time"))
    return ev.select(
        "id",
        arrival.alias("arrival_ts"),
        times.millis_to_second_timestamp(F.col("Arrival_Time")).alias("arrival_ts_cut"),
        times.nanos_to_timestamp(F.col("Creation_Time")).alias("creation_ts"),
        F.to_date(arrival).alias("arrival_date"))


def activity_null_nan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone model: null and NaN readings, null location and null activity."""
    ev = read_table(spark, base_dir, "activity_events")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for axis in ("x", "y", "z"):
        aggs.append(F.count_if(F.col(axis).isNull()).alias(f"{axis}_null"))
        aggs.append(F.count_if(F.col(axis).isNotNull() & F.isnan(axis)).alias(f"{axis}_nan"))
    aggs.append(F.count_if(F.col("geolocation").isNull()).alias("geo_null"))
    aggs.append(F.count_if(F.col("gt").isNull()).alias("gt_null"))
    return ev.groupBy("Model").agg(*aggs)


def activity_dedup_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id: redelivered copies are identical, keep one."""
    ev = read_table(spark, base_dir, "activity_events")
    return ev.distinct()


def user_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per user and activity with mean x acceleration and arrival span."""
    ev = read_table(spark, base_dir, "activity_events")
    clean_x = F.when(~F.isnan("x"), F.col("x"))
    return ev.groupBy("User", "gt").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(clean_x).alias("mean_x"),
        F.min("Arrival_Time").alias("first_arrival"),
        F.max("Arrival_Time").alias("last_arrival"))


def daily_activity_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: distinct activities (null is one value), users and events.

    Each distinct count is its own two-level aggregation, (day, gt) and
    (day, User), both combined map-side, joined on day at the end.
    """
    ev = read_table(spark, base_dir, "activity_events")
    day = F.to_date(times.millis_to_timestamp(F.col("Arrival_Time"))).alias("day")
    per_kind = ev.groupBy(day, "gt").agg(F.count(F.lit(1)).alias("n"))
    kinds = per_kind.groupBy("day").agg(F.count(F.lit(1)).alias("kinds"),
                                        F.sum("n").alias("events"))
    users = (ev.select(day, "User").distinct()
             .groupBy("day").agg(F.count(F.lit(1)).alias("users")))
    return kinds.join(users, "day").select("day", "kinds", "users", "events")


def country_lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event countries with no exact lookup match, their counts, and a loose match flag."""
    ev = read_table(spark, base_dir, "activity_events")
    codes = read_table(spark, base_dir, "country_codes")
    per_country = (ev.select(F.col("geolocation.country").alias("country"))
                   .where(F.col("country").isNotNull())
                   .groupBy("country").agg(F.count(F.lit(1)).alias("events")))
    exact = codes.select(F.col("EnglishShortName").alias("country")).distinct()
    misses = per_country.join(maybe_broadcast(exact), "country", "left_anti")
    loose = (codes.select(F.lower(F.trim("EnglishShortName")).alias("_norm")).distinct()
             .withColumn("lookup_ci_match", F.lit(True)))
    return (lookup_join(misses.withColumn("_n", F.lower(F.trim("country"))), loose,
                        "_n", "_norm", ["lookup_ci_match"], unique=True)
            .select("country", "events",
                    F.coalesce("lookup_ci_match", F.lit(False)).alias("lookup_ci_match")))


def country_codes_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country lookup row serialised as one JSON object."""
    codes = read_table(spark, base_dir, "country_codes")
    return codes.select("EnglishShortName",
                        F.to_json(F.struct("EnglishShortName", "alpha2Code", "alpha3Code",
                                           "numericCode")).alias("body"))


# ------------------------------------- SQL stating each result, for tests

# Times are computed as UTC wall-clock TIMESTAMPs, which no session time zone
# affects, and returned as TIMESTAMPTZ instants like the tables' own columns.
_UTC_SILVER_SQL = """
SELECT e.geolocation.country AS country,
       make_timestamp((e.Arrival_Time // 1000) * 1000000) AS Arrival_Time,
       make_timestamp(e.Creation_Time // 1000) AS Creation_Time,
       e.Device, e."Index", e.Model, e."User", e.gt, e.x, e.y, e.z,
       e.geolocation.city AS city, c.alpha3Code AS countryCode3
FROM activity_events e
LEFT JOIN country_codes c ON c.EnglishShortName = e.geolocation.country
"""

ACTIVITY_SILVER_SQL = f"""
SELECT country, timezone('UTC', Arrival_Time) AS Arrival_Time,
       timezone('UTC', Creation_Time) AS Creation_Time, Device, "Index", Model, "User", gt,
       x, y, z, city, countryCode3
FROM ({_UTC_SILVER_SQL})
"""

HOURLY_ACTIVITY_SQL = f"""
WITH silver AS ({_UTC_SILVER_SQL})
SELECT gt, countryCode3, timezone('UTC', date_trunc('hour', Arrival_Time)) AS window_start,
       CAST(hour(Arrival_Time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS count
FROM silver GROUP BY gt, countryCode3, date_trunc('hour', Arrival_Time), hour(Arrival_Time)
"""

ACTIVITY_FLATTEN_SQL = """
SELECT Arrival_Time, Creation_Time, Device, "Index", Model, "User", gt, id, x, y, z,
       geolocation.city AS city, geolocation.country AS country
FROM activity_events
"""

ACTIVITY_EPOCH_TIMES_SQL = """
SELECT id, timezone('UTC', make_timestamp(Arrival_Time * 1000)) AS arrival_ts,
       timezone('UTC', make_timestamp((Arrival_Time // 1000) * 1000000)) AS arrival_ts_cut,
       timezone('UTC', make_timestamp(Creation_Time // 1000)) AS creation_ts,
       CAST(make_timestamp(Arrival_Time * 1000) AS DATE) AS arrival_date
FROM activity_events
"""

ACTIVITY_NULL_NAN_COUNTS_SQL = """
SELECT Model, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS x_null,
  CAST(count(*) FILTER (WHERE isnan(x)) AS BIGINT) AS x_nan,
  CAST(count(*) FILTER (WHERE y IS NULL) AS BIGINT) AS y_null,
  CAST(count(*) FILTER (WHERE isnan(y)) AS BIGINT) AS y_nan,
  CAST(count(*) FILTER (WHERE z IS NULL) AS BIGINT) AS z_null,
  CAST(count(*) FILTER (WHERE isnan(z)) AS BIGINT) AS z_nan,
  CAST(count(*) FILTER (WHERE geolocation IS NULL) AS BIGINT) AS geo_null,
  CAST(count(*) FILTER (WHERE gt IS NULL) AS BIGINT) AS gt_null
FROM activity_events GROUP BY Model
"""

ACTIVITY_DEDUP_REDELIVERED_SQL = "SELECT DISTINCT * FROM activity_events"

USER_ACTIVITY_COUNTS_SQL = """
SELECT "User", gt, CAST(count(*) AS BIGINT) AS events,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean_x,
       min(Arrival_Time) AS first_arrival, max(Arrival_Time) AS last_arrival
FROM activity_events GROUP BY "User", gt
"""

DAILY_ACTIVITY_KINDS_SQL = """
SELECT CAST(make_timestamp(Arrival_Time * 1000) AS DATE) AS day,
       CAST(count(DISTINCT gt) + max(CASE WHEN gt IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS kinds,
       CAST(count(DISTINCT "User") AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS events
FROM activity_events GROUP BY 1
"""

COUNTRY_LOOKUP_MISSES_SQL = """
SELECT e.country, CAST(count(*) AS BIGINT) AS events,
       bool_or(EXISTS (SELECT 1 FROM country_codes c
                       WHERE lower(trim(c.EnglishShortName)) = lower(trim(e.country)))) AS lookup_ci_match
FROM (SELECT geolocation.country AS country FROM activity_events
      WHERE geolocation.country IS NOT NULL) e
WHERE e.country NOT IN (SELECT EnglishShortName FROM country_codes)
GROUP BY e.country
"""


def activity_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity events bound by name to the declared event schema (order and types)."""
    return conform(read_table(spark, base_dir, "activity_events"), EVENT_SCHEMA)


def activity_key_sample(spark: SparkSession, base_dir: str, percent: int = 10) -> DataFrame:
    """Repeatable sample of activity events: MD5 bucket of the event id below ``percent``.

    Redelivered copies share an id, so they are kept or dropped together.
    """
    ev = read_table(spark, base_dir, "activity_events")
    return ev.withColumn("bucket", md5_bucket(F.col("id"))).where(F.col("bucket") < percent)


ACTIVITY_CONFORMED_SQL = "SELECT * FROM activity_events"

ACTIVITY_KEY_SAMPLE_SQL = """
SELECT * FROM (SELECT *, CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)
                           AS bucket FROM activity_events)
WHERE bucket < 10
"""


def activity_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation day and phone model: events, events arriving over an hour late, and
    the largest delay in seconds -- the figures that size a stream's watermark.

    The delay is arrival (epoch ms) minus creation (epoch ns), both in whole
    milliseconds by integer division.
    """
    ev = read_table(spark, base_dir, "activity_events")
    delay_ms = F.col("Arrival_Time") - times.floor_div(F.col("Creation_Time"), 1_000_000)
    day = F.to_date(times.nanos_to_timestamp(F.col("Creation_Time"))).alias("day")
    return ev.groupBy(day, "Model").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay_ms > 3_600_000).alias("late_events"),
        F.floor(F.max(delay_ms) / 1000).cast("bigint").alias("max_delay_s"))


ACTIVITY_LATE_ARRIVALS_SQL = """
SELECT CAST(make_timestamp(Creation_Time // 1000) AS DATE) AS day, Model,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE Arrival_Time - Creation_Time // 1000000 > 3600000) AS BIGINT)
         AS late_events,
       CAST(floor(max(Arrival_Time - Creation_Time // 1000000) / 1000) AS BIGINT) AS max_delay_s
FROM activity_events GROUP BY 1, 2
"""


def activity_sessions(spark: SparkSession, base_dir: str, pause: str = "30 minutes") -> DataFrame:
    """Sessions of each user: a new one starts after more than ``pause`` without an event.

    Events are first put into runs within each user and day, so that no task has to order all events of
    a busy user.  Then runs of one user that meet across midnight are joined, which takes a few rows a day.
    """
    events = (read_table(spark, base_dir, "activity_events").select("id", "User", "gt", F.expr(
        "timestamp_micros(Creation_Time div 1000)").alias("at")).distinct().withColumn("day", F.to_date("at")))

    def numbered(df: DataFrame, own: WindowSpec, start: str, before: Column, name: str) -> DataFrame:
        """Count up ``name`` wherever ``start`` is more than the pause after the time ``before``."""
        begins = F.coalesce(F.col(start) > before + F.expr(f"INTERVAL {pause}"), F.lit(True))
        return df.withColumn("_begins", begins.cast("int")).withColumn(name, F.sum("_begins").over(own)).drop("_begins")

    within_day = Window.partitionBy("User", "day").orderBy("at", "id")
    runs = (numbered(events, within_day, "at", F.lag("at").over(within_day), "run").groupBy("User", "day", "run", "gt")
            .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("events"))
            .groupBy("User", "day", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"),
                                               F.collect_list("gt").alias("kinds")))
    of_user = Window.partitionBy("User").orderBy("start", "day", "run")
    return (numbered(runs, of_user, "start", F.lag("end").over(of_user), "session").groupBy("User", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("kinds")))).cast("long").alias("kinds")).drop("session"))


ACTIVITY_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT id, "User", gt, make_timestamp(Creation_Time // 1000) AS moment FROM activity_events),
marked AS (SELECT *, CASE WHEN moment <= lag(moment) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM events WINDOW w AS (PARTITION BY "User" ORDER BY moment, id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY "User" ORDER BY moment, id) AS session FROM marked)
SELECT "User", timezone('UTC', min(moment)) AS session_start, timezone('UTC', max(moment)) AS session_end, count(*) AS events, count(DISTINCT gt) AS kinds
FROM numbered GROUP BY "User", session
"""


def activity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly features of the sensor readings of each user, labelled with the most frequent activity.

    Redelivered copies count once, and readings with a missing axis not at all.  Of activities that are
    equally frequent the first in order is the label.  All figures of an hour come from one aggregation,
    which every task begins on its own rows: a busy user costs a task one row an hour.
    """
    axes = ["x", "y", "z"]
    usable = reduce(lambda a, b: a & b, [F.col(axis).isNotNull() & ~F.isnan(axis) for axis in axes])
    readings = (read_table(spark, base_dir, "activity_events").where(usable)
                .select("id", "User", "gt", times.nanos_to_timestamp(F.col("Creation_Time")).alias("at"), *axes).distinct())
    norm = F.sqrt(sum((F.col(axis) * F.col(axis) for axis in axes), F.lit(0.0)))
    return readings.groupBy("User", F.date_trunc("hour", "at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(axis).alias(f"mean_{axis}") for axis in axes],
        *[F.stddev_pop(axis).alias(f"std_{axis}") for axis in axes], F.avg(norm).alias("mean_norm"), F.mode("gt", True).alias("label"))


ACTIVITY_FEATURES_SQL = """
WITH readings AS (SELECT DISTINCT ON (id) id, "User", gt, date_trunc('hour', make_timestamp(Creation_Time // 1000)) AS hour, x, y, z
                  FROM activity_events WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) AND z IS NOT NULL AND NOT isnan(z)),
labels AS (SELECT "User", hour, gt FROM readings WHERE gt IS NOT NULL GROUP BY "User", hour, gt
           QUALIFY row_number() OVER (PARTITION BY "User", hour ORDER BY count(*) DESC, gt) = 1)
SELECT "User", timezone('UTC', hour) AS window_start, count(*) AS readings, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       stddev_pop(x) AS std_x, stddev_pop(y) AS std_y, stddev_pop(z) AS std_z, avg(sqrt(x * x + y * y + z * z)) AS mean_norm, any_value(labels.gt) AS label
FROM readings LEFT JOIN labels USING ("User", hour) GROUP BY "User", hour
"""


def country_activity_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every hour of every country departs from the country's usual activity, in standard deviations.

    Hours without an event give no row and don't enter the mean.  Events of unknown countries are scored
    together.  The score is null where all hours are alike.  By then a country has one row an hour, which
    is all that a task holds of it.
    """
    hours = hourly_activity(spark, base_dir).groupBy("countryCode3", "window_start").agg(F.sum("count").alias("events"))
    country = Window.partitionBy("countryCode3")
    usual, alike = F.avg("events").over(country), F.min("events").over(country) == F.max("events").over(country)
    return hours.select("countryCode3", "window_start", "events", usual.alias("usual"),
                        F.when(~alike, (F.col("events") - usual) / F.stddev_pop("events").over(country)).alias("score"))


COUNTRY_ACTIVITY_DEVIATION_SQL = f"""
WITH hours AS (SELECT countryCode3, window_start, CAST(sum(count) AS BIGINT) AS events FROM ({HOURLY_ACTIVITY_SQL}) GROUP BY 1, 2)
SELECT countryCode3, window_start, events, avg(events) OVER c AS usual, (events - avg(events) OVER c) / nullif(stddev_pop(events) OVER c, 0) AS score
FROM hours WINDOW c AS (PARTITION BY countryCode3)
"""
