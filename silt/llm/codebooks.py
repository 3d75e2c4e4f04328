"""Short codes for vectors: a codebook for every part of a vector, learnt with ball k-means.

The parts that have an entry of the codebook as their nearest form a ball around it.  An entry can
take a part from a ball only if it is within twice the ball's radius of the ball's own entry, which
leaves few neighbours.  Half the distance to the nearest neighbour bounds the ball's stable core,
whose parts need no further look.  Around the core lie rings, one for each further neighbour, and a
part is compared only with the neighbours up to its own ring.  All is done on whole numbers, so these
bounds are exact, ties included, and codes don't depend on how the vectors are split over tasks.

Only codebooks go to the tasks, and sums per entry come back: both have a fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.tables import saved
from silt.llm.topk import whole_components
from silt.operators.lookup import maybe_broadcast
from silt.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
LARGEST_LONG = 2**63 - 1


def nearest(points: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; the lower index wins ties.

    ``own`` is the ball in which each point is now; any will do, but a near one saves work.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    distance = ((points - entries[own]) ** 2).sum(axis=1)
    ring = np.ones(len(points), np.int64)
    members_of = np.argsort(own, kind="stable")
    ends = np.searchsorted(own[members_of], np.arange(len(entries) + 1))
    for ball, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        members = members_of[start:end]
        if len(members):
            radius = distance[members].max()
            neighbours = between[ball, :np.searchsorted(between[ball], 4 * radius, "right")]
            ring[members] = np.searchsorted(neighbours, 4 * distance[members], "right")
    loose = np.flatnonzero(ring > 1)
    if len(loose):
        counts = ring[loose]
        first = np.cumsum(counts) - counts
        point = np.repeat(loose, counts)
        entry = order[own[point], np.arange(len(point)) - np.repeat(first, counts)]
        apart = ((points[point] - entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(apart * len(entries) + entry, first)
        own = own.copy()
        own[loose], distance[loose] = best % len(entries), best // len(entries)
    return own, distance


class Codebooks:
    """Entries of every part, for vectors of one length."""

    def __init__(self, vectors: list[list[int]], parts: int):
        width = len(vectors[0]) if vectors else 0
        ends = [width * part // parts for part in range(parts + 1)]
        self.ranges = list(zip(ends[:-1], ends[1:]))
        self.entries = [[vector[start:end] for vector in vectors] for start, end in self.ranges]

    def updated(self, sums: dict[tuple[int, int], tuple[int, list[int]]]) -> None:
        """Move each entry that has parts to their mean, rounded down."""
        for (part, entry), (count, total) in sums.items():
            self.entries[part][entry] = [int(value) // count for value in total]

    def digest(self) -> str:
        values = (str(value) for part in self.entries for entry in part for value in entry)
        return hashlib.sha256(",".join(values).encode()).hexdigest()


def components(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def coded(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Assign every part anew, starting from the ball in which its last code puts it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [np.array(part, object).reshape(len(part), -1) for part in books.entries]
        largest = max((abs(value) for part in entries for value in part.flat), default=0)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, codes = components(batch.column("vector")), batch.column("code")
            old = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(vectors), -1)
            new, errors = np.zeros((len(vectors), len(entries)), np.uint8), 0
            extent = 2 * max(largest, abs(int(vectors.max(initial=0))), abs(int(vectors.min(initial=0))))
            # Python's own whole numbers where 64 bits could overflow.
            kind = np.int64 if 4 * extent**2 * vectors.shape[1] * ENTRIES < 2**62 else object
            for part, (start, end) in enumerate(books.ranges):
                new[:, part], distance = nearest(vectors[:, start:end].astype(kind), entries[part].astype(kind), old[:, part].astype(np.int64))
                errors = errors + distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), pa.array([row.tobytes() for row in new], pa.binary()),
                 pa.array([min(int(error), LARGEST_LONG) for error in errors], pa.int64())], ["vec_id", "label", "vector", "code", "error"])

    return rows.select("vec_id", "label", "vector", "code").mapInArrow(
        scan, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, vector array<long>, code binary, error long")


def entry_sums(rows: DataFrame, books: Codebooks) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Count and component sums of the parts of every entry, summed in each task first."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.full((ENTRIES, end - start), 0, object) for start, end in books.ranges]
        counts = np.zeros((len(sums), ENTRIES), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = components(batch.column("vector"))
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(vectors), -1)
            kind = np.int64 if abs(int(vectors.max(initial=0))) + abs(int(vectors.min(initial=0))) < 2**40 else object
            for part, (start, end) in enumerate(books.ranges):
                total = np.full(sums[part].shape, 0, kind)
                np.add.at(total, codes[:, part], vectors[:, start:end].astype(kind))
                sums[part] += total
                counts[part] += np.bincount(codes[:, part], minlength=ENTRIES)
        found = [(part, entry, place, int(counts[part, entry]), Decimal(int(value)))
                 for part, total in enumerate(sums) for entry in np.flatnonzero(counts[part]).tolist() for place, value in enumerate(total[entry])]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38, 0)]
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["part", "entry", "place", "n", "total"])

    summed = (rows.select("vector", "code").mapInArrow(scan, "part int, entry int, place int, n long, total decimal(38,0)")
              .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    found: dict[tuple[int, int], tuple[int, list[int]]] = {}
    for row in summed.orderBy("part", "entry", "place").collect():
        found.setdefault((row.part, row.entry), (row.n, []))[1].append(int(row.total))
    return found


def compressed(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors and the codebooks behind them.

    Takes ``vec_id``, ``vector`` (whole numbers) and ``label``; other columns are ignored.  Rows
    without a vector take no part, nor do those whose vector is of another length than most.  Each
    part's codebook starts as that part of the vectors with the smallest ids; equal ids go by their
    vectors, and rows without an id come last.  ``rounds`` times each entry moves to the mean of its
    parts; entries without any stay.  Returns vec_id, label, vector, code (one byte a part) and error
    (squared distance to the entries, at most the largest 64-bit number).  An empty table gives an
    empty result.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), "label", F.col("vector").cast("array<long>"), F.size("vector").alias("width")).dropna(subset=["vector"])
    common = whole.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    whole = whole.where(F.col("width") == (common.width if common else 0)).drop("width")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    books = Codebooks([row.vector for row in first], parts)
    rows = whole.withColumn("code", F.unhex(F.lit("00" * parts)))
    for _ in range(rounds if first else 0):
        rows = saved(coded(rows, books), "codes")
        books.updated(entry_sums(rows, books))
    return coded(rows, books), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of each label and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", whole_components(F.col("embedding")).alias("vector"))
    codes, books = compressed(vectors)
    codes = saved(codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    labels = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    return (codes.join(maybe_broadcast(labels), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
