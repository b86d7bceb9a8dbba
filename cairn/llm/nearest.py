"""Exact nearest neighbours by largest inner product, in blocks.

Queries and candidates are dealt by hash into blocks of bounded size, and each pair of
blocks is one task's tile. Vectors are rounded to 8-bit integers; the integer products
of a tile, with bounds on the rounding errors, show which pairs can still be among the
best. Only those are computed again in double precision and kept in a heap per query.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.tables import new_location, read_table, write_and_reload

#: Queries and candidates in a tile, about, and candidates multiplied at a time.
QUERIES, CANDIDATES, STRIP = 4096, 8192, 1024
#: Components whose integer products add up exactly in single precision.
EXACT = 1024


class Rounded:
    """Vectors as 8-bit integers with a scale, and the lengths of the rounded part and of the error."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.whole = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.length = np.sqrt((near ** 2).sum(axis=1))
        self.error = np.sqrt(((vectors - near) ** 2).sum(axis=1))

    def __getitem__(self, rows: slice) -> "Rounded":
        part = object.__new__(Rounded)
        for name, values in vars(self).items():
            setattr(part, name, values[rows])
        return part


def product_bounds(a: Rounded, b: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of each pair."""
    product = np.zeros((len(a.whole), len(b.whole)))
    for at in range(0, a.whole.shape[1], EXACT):
        product += a.whole[:, at:at + EXACT].astype(np.float32) @ b.whole[:, at:at + EXACT].astype(np.float32).T
    product *= a.scale[:, None]
    product *= b.scale
    slack = np.outer(a.error, b.length + b.error) + np.outer(a.length, b.error)
    slack += 1e-12 * np.outer(a.length + a.error, b.length + b.error)
    return product - slack, product + slack


def best_in_tile(k: int):
    """The ``k`` nearest candidates of a tile for each of its queries."""

    def vectors_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1).astype(np.float64)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            (asked, q), (ids, c) = vectors_of(queries), vectors_of(candidates)
            heaps, least = [[] for _ in asked], np.full(len(asked), -np.inf)
            q_round, c_round = Rounded(q), Rounded(c)
            for at in range(0, len(ids), STRIP):
                low, high = product_bounds(q_round, c_round[at:at + STRIP])
                same = asked[:, None] == ids[at:at + STRIP]
                low[same] = high[same] = -np.inf
                bound = least if low.shape[1] < k else np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
                pairs = np.argwhere((high >= bound[:, None]) & ~same)
                for some in np.array_split(pairs, len(pairs) // 65536 + 1):
                    scores = (q[some[:, 0]] * c[some[:, 1] + at]).sum(axis=1)
                    for i, vec_id, score in zip(some[:, 0].tolist(), ids[some[:, 1] + at].tolist(), scores.tolist()):
                        if len(heaps[i]) < k:
                            heappush(heaps[i], (score, -vec_id))
                        else:
                            heappushpop(heaps[i], (score, -vec_id))
                least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
            found = [(query, -negated, score) for query, heap in zip(asked.tolist(), heaps) for score, negated in heap]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``dims`` of each vector that can be compared.

    Left out: NULL keys, vectors that are NULL, empty or zero, and those with a NULL or
    non-finite component. Rows that repeat a key count once, with the smallest vector."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dims", F.size("embedding")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, nearest first.

    Both tables hold ``vec_id`` and ``embedding``. A query's own key is no candidate, and
    only vectors of the same length are compared. Ties go to the smaller key. Empty tables
    give no rows; a query without candidates has none."""
    spark = vectors.sparkSession
    candidates = write_and_reload(usable_vectors(vectors), new_location(spark, "candidates"))
    asked = write_and_reload(usable_vectors(queries), new_location(spark, "queries"))
    blocks, shares = -(-asked.count() // QUERIES) or 1, -(-candidates.count() // CANDIDATES) or 1
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = asked.select("vec_id", "embedding", "dims", deal(blocks).alias("block"), every(shares).alias("share"))
    right = candidates.select("vec_id", "embedding", "dims", every(blocks).alias("block"), deal(shares).alias("share"))
    tile = ["dims", "block", "share"]
    best = (left.groupBy(*tile).cogroup(right.groupBy(*tile))
            .applyInArrow(best_in_tile(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
