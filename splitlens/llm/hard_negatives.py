"""Hard negatives: rows of other labels that score almost as high as a positive.

Each vector is cut into segments, and of each segment the mean and the deviation
are stored. The product of two means, plus or minus that of the deviations,
bounds a segment's part of the inner product. Pairs that the bounds of a few long
segments cannot rule out are tried with more and shorter ones; only what is left
is scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.llm.whitening import finite
from splitlens.runtime import materialize

SEGMENTS = (1, 4, 16)
SHARD_ROWS = 8_192
ANCHOR_BLOCK = 2_048
PAIRS_AT_ONCE = 2**20
ROUNDING = 1e-9


@dataclass
class Vectors:
    """Vectors in the order of their ids, with their segments' summaries: one
    pair of matrices, means and deviations, for each number of segments."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, part: pa.Table) -> "Vectors":
        part = part.sort_by("id")
        values = part.column("vector").combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
        summaries = []
        for count in SEGMENTS:
            if count <= values.shape[1]:
                starts = np.arange(count) * values.shape[1] // count
                length = np.diff(np.append(starts, values.shape[1]))
                mean = np.add.reduceat(values, starts, axis=1) / length
                rest = values - np.repeat(mean, length, axis=1)
                summaries.append((mean * np.sqrt(length), np.sqrt(np.add.reduceat(rest**2, starts, axis=1))))
        return cls(part.column("id").to_numpy(), part.column("label").to_numpy(), values, summaries)

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], [(m[rows], d[rows]) for m, d in self.summaries])


def best_in_bands(anchors: Vectors, rows: Vectors, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores, ``(anchor, band, k)``, of the ``k`` best rows whose label
    is the anchor's (``same``) or another one and whose score lies in the band.
    Best first, ties by smaller id; a score of minus infinity is no row."""
    best = np.full((*low.shape, k), -np.inf)
    found = np.full(best.shape, np.iinfo(np.int64).max)
    step = max(PAIRS_AT_ONCE // max(len(anchors.ids), 1), 1)
    for at in range(0, len(rows.ids), step):
        part = rows.take(slice(at, at + step))
        open_ = ((anchors.labels[:, None] == part.labels) == same) & (anchors.ids[:, None] != part.ids)
        least = np.maximum(low, best[:, :, -1])
        for level in range(len(part.summaries)):
            (mean, spread), (means, spreads) = anchors.summaries[level], part.summaries[level]
            middle, slack = mean @ means.T, spread @ spreads.T
            slack += ROUNDING * (np.abs(middle) + slack + 1)
            upper, lower = middle + slack, middle - slack
            open_ &= np.any([(upper >= least[:, b, None]) & (lower <= high[:, b, None]) for b in range(low.shape[1])], axis=0)
            left = open_.any(axis=0)
            if not left.all():
                part, open_ = part.take(left), open_[:, left]
        if not len(part.ids):
            continue
        score = np.where(open_, anchors.values @ part.values.T, -np.inf)
        for band in range(low.shape[1]):
            inside = np.where((score >= least[:, band, None]) & (score <= high[:, band, None]), score, -np.inf)
            who = np.flatnonzero(inside.max(axis=1) > -np.inf)
            inside = inside[who]
            for _ in range(k):
                # The first of equal scores has the smallest id.
                top = inside.argmax(axis=1)
                value = inside[np.arange(len(who)), top]
                inside[np.arange(len(who)), top] = -np.inf
                scores = np.column_stack([best[who, band], value])
                ids = np.column_stack([found[who, band], part.ids[top]])
                order = np.lexsort((ids, -scores), axis=1)[:, :k]
                best[who, band], found[who, band] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
    return found, best


def search(rows: DataFrame, anchors: DataFrame, same: bool, k: int, count: int, asked: int) -> DataFrame:
    """``anchor_id, band, id, score, rank``: the ``k`` best rows in each of the
    anchors' ``bands``. Every shard of rows meets every block of anchors once."""
    shards, blocks = max(1, -(-count // SHARD_ROWS)), max(1, -(-asked // ANCHOR_BLOCK))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    rows = rows.select("id", "label", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))
    anchors = anchors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "bands")], F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), block.alias("block"))

    def compare(part: pa.Table, asks: pa.Table) -> pa.Table:
        if not part.num_rows or not asks.num_rows:
            return pa.table({"anchor_id": pa.array([], pa.int64()), "band": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asks = asks.sort_by("id")
        bands = asks.column("bands").to_pylist()
        edges = np.full((2, len(bands), max(map(len, bands))), np.inf)
        edges[1] = -np.inf
        for i, own in enumerate(bands):
            for b, band in enumerate(own):
                edges[:, i, b] = band["low"], band["high"]
        ids, scores = best_in_bands(Vectors.of(asks), Vectors.of(part), same, *edges, k)
        who, band, place = np.nonzero(scores > -np.inf)
        return pa.table({"anchor_id": asks.column("id").to_numpy()[who], "band": band.astype(np.int32), "id": ids[who, band, place], "score": scores[who, band, place]})

    hits = rows.groupBy("shard", "block").cogroup(anchors.groupBy("shard", "block")).applyInArrow(compare, "anchor_id bigint, band int, id bigint, score double")
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
                   vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` rows of its label with the
    largest inner products. The negatives of each are the best ``negatives``
    rows of other labels whose score is between ``band[0]`` and ``band[1]``
    percent of the positive's. Ties go to the smaller id.

    Rows without an id or label take no part, nor do vectors that are null,
    empty, hold null or non-finite entries or have another length than most. Of
    rows that repeat an id one counts, the one with the smallest label and
    vector. An anchor without positives or negatives gives no rows.
    """
    usable = finite(F.col(f"`{vector}`")) & F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull()
    data = rows.where(usable).select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("bigint").alias("label"),
                                     F.col(f"`{vector}`").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    width = data.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    data = data.where(F.size("vector") == width).groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("id", "r.*")
    data = materialize(data)
    count, asked = data.agg(F.count("*"), F.count_if("asks")).first()
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    anchors = data.where("asks").drop("asks")
    near = materialize(search(data, anchors.withColumn("bands", everything), True, positives, count, asked))

    # Bands stand in the order of the positives' ranks.
    bands = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", (F.col("score") * band[0] / 100).alias("low"), (F.col("score") * band[1] / 100).alias("high")))).alias("bands"))
    asks = anchors.join(bands.withColumnRenamed("anchor_id", "id"), "id")
    far = search(data, asks, False, negatives, count, asked)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor_id", "band"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
