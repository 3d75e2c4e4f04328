"""Written intermediate tables and connected components for jobs in several steps."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silt.session import fresh_dir, setting
from silt.sources.files import delete_path

# Removes the shuffle files of a query as soon as it has ended.  Otherwise they stay until the driver happens
# to collect garbage, and those of many steps fill the disks.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that ``saved`` wrote since the innermost running ``saved_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


# Rows and bytes that a Python step gets at once.  Texts can be long, and batches are held several times over.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 1000, 16_000_000


def texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The columns that a Python step reads, to arrive in small batches."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)
    return docs.select(*columns)


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so losing an executor costs
    the tasks that it ran and not the steps before them.
    """
    folder = fresh_dir(df.sparkSession, name)
    if (written := _written.get()) is not None:
        written.append(folder)
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def saved_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Save what ``build`` returns, then delete the tables that were saved on the way to it."""
    written: list[str] = []
    before = _written.set(written)
    try:
        df = build()
    finally:
        _written.reset(before)
    result = saved(df, name)
    for folder in written:
        delete_path(df.sparkSession, folder)
    return result


def components(edges: DataFrame) -> DataFrame:
    """The smallest ``node`` (as ``root``) that each node of the undirected ``edges`` (a, b) can reach.

    Alternates two steps: every node ties its larger neighbours, then its smaller ones, to the
    smallest node it knows.  Each is a minimum per node, combined before the shuffle, and a join,
    so a node with very many neighbours isn't gathered in one task.  Stops once nothing changes,
    when every component is a star around its smallest node.
    """
    edges = saved(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.min("b").alias("least")), "least")
        edges = saved(both.join(least, "a").where("b > a").selectExpr("b AS a", "least(a, least) AS b")
                      .distinct(), "edges")
        least = saved(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
        tied = edges.join(least, "a")
        edges = saved(tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                      .where("a <> b").distinct(), "edges")
