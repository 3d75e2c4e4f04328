"""Web archives (WARC) written and read back by Spark.

Writing: each page is a record, and the records of a task form archives, written by the text writer
with the blank lines that end a record as its line end.  Of pages with equal payloads one is a
``response``; the others are ``revisit`` records, which hold headers only.

Reading: archives are split at every occurrence of the magic that begins a record, so one archive
can be read by many tasks.  The magic can also stand inside a payload.  Each candidate's header says
where its successor begins; following these from the start of the file, by pointer jumping, reaches
the real records, and all that isn't reached belongs to the payload before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.tables import saved
from silt.operators.lookup import maybe_broadcast
from silt.session import fresh_dir
from silt.sources.tables import read_table

MAGIC = "WARC/1."
LINE, BLANK = "\r\n", "\r\n\r\n"
RECORDS_PER_FILE = 50_000
BASE_32_DIGITS, BASE_32_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives state it."""
    fives = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*fives), BASE_32_DIGITS, BASE_32_LETTERS)


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` to archives in ``folder``.

    A null html is an empty payload.  Of rows with equal payloads, the smallest page_id is the response.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", digest(F.col("html").cast("binary")))
    repeated = saved(pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
                     .where("pages > 1").select("digest", "first"), "repeated")
    revisit = F.col("page_id") != F.col("first")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    fields = F.concat_ws(
        LINE, F.concat(F.lit(MAGIC + "0")),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.format_string("WARC-Record-ID: <urn:page:%s>", F.col("page_id").cast("string")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(revisit, F.concat(
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest{LINE}WARC-Refers-To: <urn:page:"),
            F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    (pages.join(maybe_broadcast(repeated), "digest", "left").select(F.concat(fields, F.lit(BLANK), block))
     .write.option("lineSep", BLANK).option("maxRecordsPerFile", records_per_file).text(folder))


def field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{name}: *(.*?) *\r?$", 1)


def reached(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted ``offsets`` the chain of successors reaches from offset 0."""
    count = len(offsets)
    jump = np.searchsorted(offsets, successors)
    jump = np.where((jump < count) & (np.append(offsets, -1)[jump] == successors), jump, count)
    jump = np.append(np.maximum(jump, np.arange(count) + 1), count)
    real = np.zeros(count + 1, bool)
    real[0] = count > 0 and offsets[0] == 0
    while True:
        more = real.copy()
        more[jump[real]] = True
        if (more == real).all():
            return real[:-1]
        real, jump = more, jump[jump]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: their header as ``head`` and their ``block`` of bytes.

    A file that doesn't begin with a record has none.
    """
    head = F.substring_index("value", BLANK, 1)
    stated = F.coalesce(field(head, "Content-Length").try_cast("bigint"), F.lit(0))
    # Written once: the numbers depend on how files are split, which differs between reads when executors come or go.
    chunks = saved(spark.read.option("lineSep", MAGIC).text(folder)
                   .select(F.monotonically_increasing_id().alias("chunk"), F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.file_block_start").alias("split"), F.octet_length("value").alias("bytes"),
                           (F.octet_length(head) + stated).alias("reach"), "value"), "chunks", "zstd")
    before = Window.partitionBy("file").orderBy("split", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunks.drop("value")
    candidates = (sizes.withColumn("offset", F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(before), F.lit(0)) - len(MAGIC))
                  .select("chunk", "file", "offset", (F.col("offset") + len(MAGIC) + F.col("reach") + 2 * len(BLANK)).alias("successor")))

    def owners(table: pa.Table) -> pa.Table:
        """Chunks of the records that are in several, with the first chunk of each."""
        table = table.sort_by("offset")
        chunk, offset, successor = (table.column(name).to_numpy() for name in ("chunk", "offset", "successor"))
        preamble = offset < 0
        real = np.concatenate((np.zeros(preamble.sum(), bool), reached(offset[~preamble], successor[~preamble])))
        owner = np.cumsum(real)
        several = (np.bincount(owner, minlength=1)[owner] > 1) | (owner == 0)
        first = np.append(-1, chunk[real])[owner]
        return pa.table({"chunk": chunk[several], "owner": first[several]})

    joined = saved(candidates.groupBy("file").applyInArrow(owners, "chunk long, owner long"), "owners")
    chunks = chunks.select("chunk", "value").join(maybe_broadcast(joined), "chunk", "left")
    whole = chunks.where("owner IS NULL").select("value")
    parts = chunks.where("owner >= 0").groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("chunk", "value"))).alias("parts"))
    return (whole.union(parts.select(F.array_join("parts.value", MAGIC)))
            .select(head.alias("head"), "value", stated.cast("int").alias("length"))
            .select("head", F.expr(f"substring(CAST(value AS BINARY), octet_length(head) + {len(BLANK) + 1}, length)").alias("block")))


def archived_pages(records: DataFrame) -> DataFrame:
    """What the records say of each page: its payload's size and digest, and what it revisits.

    Size and digest of a response are taken from the payload as read, those of a revisit from its header.
    """
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    payload = F.expr(f"substring(block, octet_length(http) + {len(BLANK) + 1})")
    page = r"<urn:page:(-?\d+)>"
    revisit = F.col("record_type") == "revisit"
    return (records.select("head", "block", http.alias("http"), field(F.col("head"), "WARC-Type").alias("record_type"))
            .select(F.regexp_extract("head", "WARC-Record-ID: " + page, 1).try_cast("bigint").alias("page_id"),
                    F.when(revisit, field(F.col("http"), "Content-Length").try_cast("bigint"))
                    .otherwise(F.octet_length(payload)).alias("payload_bytes"),
                    F.when(revisit, F.regexp_extract("head", "WARC-Payload-Digest: sha1:([A-Z2-7]+)", 1))
                    .otherwise(digest(payload)).alias("payload_digest"),
                    "record_type",
                    F.regexp_extract("head", "WARC-Refers-To: " + page, 1).try_cast("bigint").alias("refers_to")))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table and report every page as the archives hold it."""
    archives = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return archived_pages(read_archives(spark, archives))
