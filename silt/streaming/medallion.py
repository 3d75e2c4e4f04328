"""Bronze, silver and gold tables fed by streams of activity JSON files.

* Bronze reads landed JSON-lines files with the declared event schema, one
  file per trigger, and appends the raw rows to Parquet.  Broken lines go to a
  quarantine partition of the same table, with their text and file: each batch
  is committed to both at once.
* Silver streams from bronze (and, when given, from a backfill folder that
  batch loads append to), decodes and enriches each row with the same
  ``to_silver`` transform as the batch job, the country lookup joined as a
  static table, and appends to Parquet.
* Gold streams from silver and keeps the full hourly aggregate in a catalog
  table, published anew on every trigger.

Batch backfills never write into bronze's folder: files there that the sink
did not commit are invisible to readers.  They land in their own folder,
which silver reads as a second stream.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from silt.functions.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from silt.plans.activity import to_gold, to_silver
from silt.sources.files import filesystem
from silt.sources.publish import current
from silt.streaming.landing import GOOD, checked_file_stream
from silt.streaming.sinks import append_to_parquet, complete_to_table, run_to_completion


@dataclass(frozen=True)
class Tiers:
    """Places of one pipeline: folders for bronze, silver and backfills, a catalog table for gold,
    and one checkpoint per query."""
    root: str
    database: str = "silt_lake"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """The gold table's name, after the last part of the root."""
        return f"{self.database}.{re.sub('[^0-9A-Za-z]', '_', self.root.rstrip('/').rsplit('/', 1)[-1])}_gold"

    @property
    def backfill(self) -> str:
        return f"{self.root}/backfill"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def json_file_stream(spark: SparkSession, landing: str, schema: StructType = EVENT_SCHEMA,
                     files_per_trigger: int = 1) -> DataFrame:
    """Landed JSON-lines files as a stream, a bounded number of files per trigger."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("allowNonNumericNumbers", "true").json(landing))


def start_bronze(spark: SparkSession, landing: str, tiers: Tiers, available_now: bool = True,
                 files_per_trigger: int = 1, interval: str | None = None) -> StreamingQuery:
    """Landed rows appended to bronze and broken lines to its quarantine, ``files_per_trigger`` files per micro-batch."""
    lines = checked_file_stream(spark, landing, EVENT_SCHEMA, files_per_trigger)
    return append_to_parquet(lines, tiers.bronze, tiers.checkpoint("bronze"), "bronze",
                             available_now, interval, partition_by=["target"])


def bronze_stream(spark: SparkSession, tiers: Tiers) -> DataFrame:
    """The good rows of bronze; the quarantine's files are not read."""
    rows = spark.readStream.schema(StructType([*EVENT_SCHEMA.fields]).add("target", "string")).parquet(tiers.bronze)
    return rows.where(F.col("target") == GOOD).drop("target")


def start_silver(spark: SparkSession, tiers: Tiers, country_codes: DataFrame,
                 with_backfill: bool = False, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    events = bronze_stream(spark, tiers)
    if with_backfill:
        events = events.unionByName(spark.readStream.schema(EVENT_SCHEMA).parquet(tiers.backfill))
    return append_to_parquet(to_silver(events, country_codes), tiers.silver,
                             tiers.checkpoint("silver"), "silver", available_now, interval)


def silver_stream(spark: SparkSession, tiers: Tiers) -> DataFrame:
    return spark.readStream.schema(SILVER_SCHEMA).parquet(tiers.silver)


def start_gold(spark: SparkSession, tiers: Tiers, available_now: bool = True,
               interval: str | None = None) -> StreamingQuery:
    return complete_to_table(to_gold(silver_stream(spark, tiers)), tiers.gold,
                               tiers.checkpoint("gold"), "gold", available_now, interval)


def run_pipeline(spark: SparkSession, landing: str, country_codes: DataFrame, tiers: Tiers,
                 files_per_trigger: int = 1) -> DataFrame:
    """Process every landed file through bronze, silver and gold; return gold.

    Each tier runs as an available-now query: it takes everything new since its
    checkpoint and stops, so calling this again after more files land (or a
    backfill load) continues exactly where the last run ended.
    """
    ensure_folder(spark, tiers.backfill)
    run_to_completion(start_bronze(spark, landing, tiers, files_per_trigger=files_per_trigger))
    run_to_completion(start_silver(spark, tiers, country_codes, with_backfill=True))
    run_to_completion(start_gold(spark, tiers))
    return current(spark, tiers.gold)


def start_pipeline(spark: SparkSession, landing: str, country_codes: DataFrame, tiers: Tiers,
                   interval: str = "1 minute", files_per_trigger: int = 1) -> list[StreamingQuery]:
    """Start bronze, silver and gold as continuously running queries.

    Each query triggers on the given processing-time interval.  Backfill loads
    appended with ``append_backfill`` while they run reach silver and gold on
    the next triggers.  Returns the queries (bronze, silver, gold); stop them
    with ``StreamingQuery.stop``.
    """
    ensure_folder(spark, tiers.backfill)
    bronze = start_bronze(spark, landing, tiers, available_now=False, files_per_trigger=files_per_trigger,
                          interval=interval)
    ensure_folder(spark, tiers.bronze)
    silver = start_silver(spark, tiers, country_codes, with_backfill=True, available_now=False,
                          interval=interval)
    ensure_folder(spark, tiers.silver)
    gold = start_gold(spark, tiers, available_now=False, interval=interval)
    return [bronze, silver, gold]


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything available, upstream queries first."""
    for q in queries:
        q.processAllAvailable()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder so that a stream can watch it before the first load."""
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def append_backfill(batch: DataFrame, tiers: Tiers) -> None:
    """Land one historical batch where the running silver stream picks it up."""
    batch.select(*EVENT_SCHEMA.fieldNames()).write.mode("append").parquet(tiers.backfill)


def hour_of_day_sql(spark: SparkSession, tiers: Tiers, view: str = "silver_events") -> DataFrame:
    """Events per activity and UTC hour of day over the silver stream, in SQL."""
    silver_stream(spark, tiers).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT gt, CAST(hour(Arrival_Time) AS INT) AS hour, count(*) AS total_events "
        f"FROM {view} GROUP BY gt, hour(Arrival_Time) ORDER BY hour, gt NULLS FIRST")


def copy_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                renames: dict[str, str] | None = None, files_per_trigger: int = 1,
                available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Stream landed JSON files to a Parquet folder, renaming columns on the way.

    Started again with the same checkpoint and folder, it takes only files it
    has not committed yet, including files that landed while it was stopped.
    A stop in the middle of a micro-batch leaves no visible rows behind: the
    folder's readers follow the sink's commit log.
    """
    raw = json_file_stream(spark, landing, files_per_trigger=files_per_trigger)
    if renames:
        raw = raw.withColumnsRenamed(renames)
    return append_to_parquet(raw, sink, checkpoint, "activity_copy", available_now, interval)
