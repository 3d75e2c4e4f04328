"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are stored in blocks.  Each block keeps, per dimension, its vectors sorted by that
component.  A query reads the lists from the end that suits the sign of its own component, in
steps, and scores every vector it meets in full.  What it has not met can't beat the bound that the
current depth of the lists gives, so it stops once its kth best score exceeds that bound.  The best
of every block are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.tables import saved
from silt.sources.tables import read_table

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
BLOCK_VECTORS = 8192
GROUP_QUERIES = 16384
# Components below this keep inner products of up to 8192 dimensions exact in floating point.
EXACT = 2**20
FIRST_DEPTH = 64


def whole_components(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null for a vector with null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


class Block:
    """Vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, ties to smaller ids, without the vector ``own`` itself."""
        count, used = len(self.ids), np.flatnonzero(query)
        down = query[used] > 0
        met = np.zeros(count, bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        seen, depth = 0, FIRST_DEPTH
        while True:
            depth = min(depth, count)
            fresh = np.zeros(count, bool)
            if len(used):
                fresh[self.lists[count - depth:count - seen, used[down]]] = True
                fresh[self.lists[seen:depth, used[~down]]] = True
            else:
                fresh[:] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh)
            new = new[self.ids[new] != own]
            ids, scores = np.append(ids, self.ids[new]), np.append(scores, self.vectors[new] @ query)
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            edge = np.where(down, self.sorted[count - depth, used], self.sorted[depth - 1, used])
            # An unseen vector can equal the bound and win its tie by a smaller id.
            if met.all() or len(ids) == k and scores[-1] > edge @ query[used]:
                return ids, scores
            seen, depth = depth, 2 * depth


def rows_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of vectors of one length."""
    ids = table.column("vec_id").to_numpy()
    lists = table.column("vector").combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1).astype(np.float64 if np.abs(flat).max(initial=0) < EXACT else object)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but itself.

    Both tables have ``vec_id`` and ``vector``, whole numbers; other columns are ignored.  Rows with
    a null in either take no part, and vectors meet only queries of their own length.  Ties go to
    the smaller vec_id.  With fewer than ``k`` others, a query gets all of them.  Returns query_id,
    rank from 1, vec_id and score; nothing for empty tables.
    """
    def part(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        count = rows.count() // size + 1
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")), count

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            block, (query_ids, query_vectors) = Block(*rows_of(left)), rows_of(right)
            for own, query in zip(query_ids.tolist(), query_vectors):
                found += [(own, *row) for row in zip(*(side.tolist() for side in block.nearest(query, own, k)))]
        columns = list(zip(*found)) or [[]] * 3
        return pa.table({name: pa.array([int(x) for x in column], pa.int64())
                         for name, column in zip(("query_id", "vec_id", "score"), columns)})

    shape = ["vec_id", "vector", F.size("vector").alias("width")]
    vectors, blocks = part(vectors.dropna(subset=["vec_id", "vector"]).select(*shape), "block", BLOCK_VECTORS)
    queries, groups = part(queries.dropna(subset=["vec_id", "vector"]).select(*shape).distinct(), "share", GROUP_QUERIES)
    keys = ["block", "share", "width"]
    best = (vectors.withColumn("share", everywhere(groups)).groupBy(*keys)
            .cogroup(queries.withColumn("block", everywhere(blocks)).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    vectors = saved(read_table(spark, folder, "embeddings")
                    .select("vec_id", whole_components(F.col("embedding")).alias("vector")).dropna(), "vectors")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
