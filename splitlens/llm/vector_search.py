"""Largest-inner-product search with vantage-point trees.

One more coordinate makes all vectors equally long, so that the largest inner
product becomes the smallest distance. The vectors are dealt to shards, and each
shard builds a tree: a vantage point splits the rest into a near and a far
half. A search skips a half when the triangle inequality rules it out. ``relax``
below one skips more and may miss neighbours; one restores the exact search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
SHARD_ROWS = (1_024, 16_384)
QUERY_BLOCK = 8_192


@dataclass
class Node:
    rows: np.ndarray | None = None  # of a leaf
    centre: int = 0
    radius: float = 0.0
    near: "Node | None" = None
    far: "Node | None" = None


def build(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    if len(rows) <= LEAF:
        return Node(rows=rows)
    centre = int(rng.choice(rows))
    distance = np.linalg.norm(points[rows] - points[centre], axis=1)
    half = len(rows) // 2
    order = np.argpartition(distance, half)
    return Node(None, centre, float(distance[order[half]]), build(points, rows[order[:half]], rng), build(points, rows[order[half:]], rng))


class Search:
    """The ``k`` best rows of one shard for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int, relax: float):
        self.ids, self.vectors, self.k, self.relax = ids, vectors, k, relax
        self.longest = longest
        rest = np.sqrt(np.maximum(longest**2 - np.sum(vectors**2, axis=1), 0))
        self.points = np.column_stack([vectors, rest])
        self.root = build(self.points, np.arange(len(ids)), np.random.default_rng(11))

    def run(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and inner products, best first, ties by id."""
        self.query_ids, self.queries = query_ids, queries
        self.asked = np.column_stack([queries, np.zeros(len(queries))])
        self.square = np.sum(queries**2, axis=1) + self.longest**2
        self.best = np.full((len(queries), self.k), -np.inf)
        self.found = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        everyone = np.arange(len(queries))
        self.descend(self.root, everyone)
        self.visit(self.root, everyone)
        return np.where(np.isinf(self.best), -1, self.found), self.best

    def gap(self, node: Node, who: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.asked[who] - self.points[node.centre], axis=1) - node.radius

    def descend(self, node: Node, who: np.ndarray) -> None:
        """Look into each query's own leaf first, for a good bound early on."""
        while node.rows is None and len(who):
            inside = self.gap(node, who) <= 0
            self.descend(node.near, who[inside])
            node, who = node.far, who[~inside]
        if len(who):
            self.compare(node.rows, who)

    def visit(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.rows is not None:
            self.compare(node.rows, who)
            return
        gap = self.gap(node, who)
        for child, side in ((node.near, gap), (node.far, -gap)):
            reach = np.sqrt(np.maximum(self.square[who] - 2 * self.best[who, -1], 0))
            self.visit(child, who[side <= self.relax * reach * (1 + 1e-9) + 1e-9])

    def compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        score = np.einsum("qd,rd->qr", self.queries[who], self.vectors[rows], optimize=True)
        ids = np.broadcast_to(self.ids[rows], score.shape)
        score = np.where(ids == self.query_ids[who, None], -np.inf, score)
        better = score.max(axis=1) >= self.best[who, -1]
        who, score, ids = who[better], score[better], ids[better]
        new = np.where((self.found[who][:, :, None] == ids[:, None, :]).any(axis=1), -np.inf, score)
        score, ids = np.hstack([self.best[who], new]), np.hstack([self.found[who], ids])
        order = np.lexsort((ids, -score), axis=1)[:, :self.k]
        self.best[who], self.found[who] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)


def usable(vector: Column) -> Column:
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & real & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``is_query`` picks,
    the ``k`` rows with other ids and the largest inner product, or all of them
    if there are fewer; ties go to the smaller id.

    Null and all-zero vectors, those with null or non-finite parts, rows
    without an id and vectors of another length than most take no part. Of rows
    that repeat an id, one counts. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(embedding)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"), is_query.alias("asks"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    n, asked, longest, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm), F.mode(F.size("vector"))).first()
    rows = rows.where(F.size("vector") == (width or 0)).dropDuplicates(["vec_id"])
    shards = max(1, -(-n // SHARD_ROWS[1]), min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // SHARD_ROWS[0]))
    blocks = max(1, -(-asked // QUERY_BLOCK))
    spread = F.xxhash64("vec_id")
    # Every shard meets every block of queries once.
    data = rows.select("vec_id", "vector", F.pmod(spread, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.where("asks").select("vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(spread, F.lit(blocks)).cast("int").alias("block"))

    def table(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = part.column("vector").combine_chunks().flatten().to_numpy()
        return part.column("vec_id").to_numpy(), flat.reshape(part.num_rows, -1) if part.num_rows else np.zeros((0, width))

    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        (ids, vectors), (query_ids, asked) = table(data), table(queries)
        found, score = (np.zeros((0, k)),) * 2
        if len(ids) and len(query_ids):
            found, score = Search(ids, vectors, longest, k, relax).run(query_ids, asked)
        real = found >= 0 if not len(found) else np.isfinite(score)
        return pa.table({"query_id": pa.array(np.repeat(query_ids, real.sum(axis=1)), pa.int64()), "vec_id": pa.array(found[real].astype(np.int64)), "score": pa.array(score[real].astype(float))})

    hits = data.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
