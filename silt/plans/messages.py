"""Broker message jobs over stored envelopes: quarantine and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silt.plans.activity import activity_silver
from silt.session import fresh_dir
from silt.sources.files import write_parquet
from silt.sources.tables import read_table
from silt.streaming import messages as M


def quarantine(envelopes: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Write decodable messages to the events table and the rest, raw, to quarantine.

    Returns the status of every message (partition, sequenceNumber, status,
    raw_body), read from the two written tables, which together hold every
    message once.
    """
    spark = envelopes.sparkSession
    good, bad = M.split_messages(envelopes)
    write_parquet(good, events_path)
    write_parquet(bad, quarantine_path)
    decoded = spark.read.schema(good.schema).parquet(events_path)
    corrupt = spark.read.schema(bad.schema).parquet(quarantine_path)
    return (decoded.selectExpr("partition", "sequenceNumber", "'ok' AS status", "CAST(NULL AS STRING) AS raw_body")
            .union(corrupt.selectExpr("partition", "sequenceNumber", "'corrupt' AS status", "raw_body")))


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the stored messages into decoded events and a quarantine of bad bodies."""
    root = fresh_dir(spark, "messages")
    return quarantine(read_table(spark, base_dir, "activity_messages"),
                      f"{root}/events", f"{root}/quarantine")


def publish(df: DataFrame, sink_format: str, path: str) -> DataFrame:
    """Write one JSON message body per row to the named sink and return the bodies."""
    bodies = M.encode_rows(df)
    bodies.write.mode("overwrite").format(sink_format).save(path)
    return df.sparkSession.read.format(sink_format).load(path)


def message_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver activity rows published as JSON message bodies (Parquet sink)."""
    return publish(activity_silver(spark, base_dir), "parquet",
                   fresh_dir(spark, "published-messages"))


_STATUS = ("CASE WHEN json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT' "
           "THEN 'ok' ELSE 'corrupt' END")

MESSAGE_QUARANTINE_SQL = f"""
SELECT "partition", sequenceNumber, {_STATUS} AS status,
       CASE WHEN {_STATUS} = 'corrupt' THEN decode(body) END AS raw_body
FROM activity_messages
"""
