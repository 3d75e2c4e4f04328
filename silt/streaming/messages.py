"""Broker messages: envelopes with a binary JSON body, decoded the same way in batch and stream.

An envelope has ``partition``, ``sequenceNumber``, ``offset``, ``enqueuedTime``
and ``body``.  Decoding parses the body as UTF-8 JSON with a declared schema.
A body that is not exactly one JSON object (empty, truncated, plain text,
invalid UTF-8) decodes to nulls in every field: the parser's corrupt-record
column flags it, so a truncated body never yields a partial row.

Start positions (an enqueue time, or a sequence number, inclusive or
exclusive, in every partition) are plain filters on the envelope stream;
the rate limit is the file source's files-per-trigger setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from silt.functions.schemas import BODY_SCHEMA, ENVELOPE_SCHEMA
from silt.session import fresh_dir
from silt.sources.tables import table_path
from silt.streaming.sinks import append_to_parquet, latest_to_table, run_to_completion

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def body_text(body: Column) -> Column:
    """The body as text, or null when its bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(body.cast("string")), body.cast("string"))


def is_one_object(text: Column) -> Column:
    """True for text that is exactly one JSON object, with nothing but white space around it.

    The reader alone takes the first value of a text and forgives quotes and what follows.  Put into
    an array before a second element, one value makes two elements and anything else doesn't.
    """
    array = F.concat(F.lit("["), text, F.lit(",0]"))
    return F.coalesce(text.rlike(r"(?s)^[ \t\r\n]*[{].*[}][ \t\r\n]*$") & (F.json_array_length(array) == 2)
                      & F.try_parse_json(text).isNotNull(), F.lit(False))


def decode_body(body: Column, schema: StructType = BODY_SCHEMA) -> tuple[Column, Column]:
    """(decoded struct or null, is_object flag) for a binary JSON body.

    A field of another type than the schema's is null by itself.
    """
    text = body_text(body)
    ok = is_one_object(text)
    return F.when(ok, F.from_json(text, schema, JSON_OPTIONS)), ok


def decode_messages(envelopes: DataFrame, schema: StructType = BODY_SCHEMA) -> DataFrame:
    """Envelope columns plus the decoded body fields, location flattened."""
    decoded, _ = decode_body(F.col("body"), schema)
    fields = [f.name for f in schema.fields if f.name != "geolocation"]
    geo = [f.name for f in schema["geolocation"].dataType.fields]
    return (envelopes.select("partition", "sequenceNumber", "enqueuedTime", decoded.alias("_m"))
            .select("partition", "sequenceNumber", "enqueuedTime",
                    *[F.col(f"_m.{f}").alias(f) for f in fields],
                    *[F.col(f"_m.geolocation.{g}").alias(g) for g in geo]))


def classify_messages(envelopes: DataFrame) -> DataFrame:
    """partition, sequenceNumber, status ('ok' or 'corrupt') and raw text of corrupt bodies."""
    _, ok = decode_body(F.col("body"))
    return envelopes.select(
        "partition", "sequenceNumber",
        F.when(ok, "ok").otherwise("corrupt").alias("status"),
        F.when(~ok, F.col("body").cast("string")).alias("raw_body"))


def split_messages(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded good messages, quarantined corrupt envelopes with their raw text)."""
    decoded, ok = decode_body(F.col("body"))
    flagged = envelopes.withColumn("_ok", ok)
    good = decode_messages(flagged.where("_ok").drop("_ok"))
    bad = (flagged.where(~F.col("_ok"))
           .select("partition", "sequenceNumber", "offset", "enqueuedTime",
                   F.col("body").cast("string").alias("raw_body")))
    return good, bad


def from_enqueued_time(envelopes: DataFrame, start) -> DataFrame:
    """Messages enqueued at or after ``start`` (inclusive), in every partition."""
    return envelopes.where(F.col("enqueuedTime") >= F.lit(start).cast("timestamp"))


def from_sequence(envelopes: DataFrame, sequence: int, inclusive: bool = False) -> DataFrame:
    """Messages after a sequence number in every partition (inclusive on request)."""
    c = F.col("sequenceNumber")
    return envelopes.where(c >= sequence if inclusive else c > sequence)


def message_ids(envelopes: DataFrame) -> DataFrame:
    """partition, sequenceNumber, enqueuedTime and the body's id text."""
    decoded, _ = decode_body(F.col("body"))
    return envelopes.select("partition", "sequenceNumber", "enqueuedTime",
                            decoded["id"].alias("id"))


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes landed as Parquet files, read as a stream with a per-trigger limit."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def encode_rows(df: DataFrame) -> DataFrame:
    """One binary JSON body per row, one member per column.

    Timestamps are written as ISO-8601 text with zone and full microseconds and
    NaN as the string "NaN", which Spark's JSON reader turns back into NaN, so
    decoding with the same schema is exact.
    """
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    return df.select(F.to_json(F.struct(*df.columns), opts).cast("binary").alias("body"))


def decode_rows(bodies: DataFrame, schema: StructType) -> DataFrame:
    """Inverse of ``encode_rows``."""
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "allowNonNumericNumbers": "true"}
    return (bodies.select(F.from_json(F.col("body").cast("string"), schema, opts).alias("_r"))
            .select("_r.*"))


def device_state_query(envelopes: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    """Keep the latest reading of every device in a catalog table (database.name).

    The reading with the largest Creation_Time wins, whatever the order of arrival; on a tie the larger
    partition, then the larger sequence number.  It is taken whole: its null fields stay null.  Messages
    without Device or Creation_Time are skipped.
    """
    readings = decode_messages(envelopes).where("Device IS NOT NULL AND Creation_Time IS NOT NULL").select(
        "Device", "Creation_Time", "User", "gt", "x", "y", "z", "city", "country", "partition", "sequenceNumber")
    return latest_to_table(readings, table, ["Device"], ["Creation_Time", "partition", "sequenceNumber"], checkpoint,
                           "device_state", available_now, interval)


def publish_stream(stream: DataFrame, sink: str, checkpoint: str, name: str = "publish",
                   available_now: bool = True):
    """Publish every row of a stream as a binary JSON message body to a Parquet sink."""
    return append_to_parquet(encode_rows(stream), sink, checkpoint, name, available_now)


def in_span(envelopes: DataFrame, column: str, first, last) -> DataFrame:
    """Messages whose ``column`` (a time or a sequence number) is from ``first`` to ``last``, both included."""
    return envelopes.where(F.col(column).between(F.lit(first), F.lit(last)))


def replay_span(spark: SparkSession, landing: str, span: str, column: str, first, last, root: str) -> DataFrame:
    """Replay the stored messages of one span as a stream that ends by itself, unchanged and named ``span``."""
    stream = in_span(envelope_stream(spark, landing), column, first, last)
    run_to_completion(append_to_parquet(stream.select(F.lit(span).alias("span"), "*"), f"{root}/table", f"{root}/_checkpoint", span))
    return spark.read.parquet(f"{root}/table")


TIME_SPAN = (dt.datetime(2026, 3, 9, 6, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 10, 6, tzinfo=dt.timezone.utc))
SEQUENCE_SPAN = (20, 199)


def message_replay_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay one day of messages by time, and a run of messages by sequence number in every partition."""
    # A pattern, since a stream's plain path must be a folder and a table may be one file.
    landing = table_path(base_dir, "activity_message[s]")
    by_time = replay_span(spark, landing, "time", "enqueuedTime", *TIME_SPAN, fresh_dir(spark, "replay-time"))
    by_number = replay_span(spark, landing, "sequence", "sequenceNumber", *SEQUENCE_SPAN, fresh_dir(spark, "replay-sequence"))
    columns = ["span", "partition", "sequenceNumber", "offset", "enqueuedTime", "body"]
    return by_time.select(columns).union(by_number.select(columns))


MESSAGE_REPLAY_SPAN_SQL = """
SELECT 'time' AS span, "partition", sequenceNumber, "offset", enqueuedTime, body FROM activity_messages
WHERE enqueuedTime BETWEEN TIMESTAMPTZ '2026-03-09 06:00:00+00' AND TIMESTAMPTZ '2026-03-10 06:00:00+00'
UNION ALL
SELECT 'sequence', "partition", sequenceNumber, "offset", enqueuedTime, body FROM activity_messages
WHERE sequenceNumber BETWEEN 20 AND 199
"""
