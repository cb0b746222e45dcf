"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.runtime import materialize


LINKS_PER_TASK = 250_000


def local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one task: its components as stars around
    their smallest nodes, which connect the same nodes with fewer links."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    links = np.array([(x, root(x)) for x in list(parent) if root(x) != x], np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs).

    ``component`` is the smallest node that can be reached. Every task first
    reduces its links by union-find. With more than one task, stars are then
    merged: every node is
    linked to its smallest neighbour, first by its larger neighbours and then
    by its smaller ones, until nothing changes. The links never become more,
    and the rounds grow with the logarithm of the longest path.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    tasks = max(1, -(-links.count() // LINKS_PER_TASK))
    links = materialize(links.repartition(tasks).mapInArrow(local_forest, "u bigint, v bigint"))

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = state(links)
    while tasks > 1:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        links = materialize(wide.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                            .union(low.select("u", "m")).distinct())
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
