"""Whitening of embeddings: uncorrelated leading components of equal variance.

The covariance matrix is never built. Its products with a few directions are
sums over all centred vectors, made by Spark tasks from blocks of packed vectors,
and the leading components come from those products alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.llm.eigenpairs import leading_pairs
from splitlens.runtime import materialize

BLOCK_VALUES = 2**20


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & whole, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def packed(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors as ``block``, binary matrices of doubles of up to 8 MB."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0), width)
            step = max(BLOCK_VALUES // width, 1)
            for at in range(0, len(rows), step):
                yield pa.RecordBatch.from_arrays([pa.array([rows[at:at + step].tobytes()], pa.binary())], ["block"])

    return vectors.mapInArrow(pack, "block binary")


def summed(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all blocks of ``part(block)``, an array of the given shape.
    Tasks add up their own blocks and Spark adds up the tasks."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column(0):
                total += part(np.frombuffer(block.as_buffer(), float).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = blocks.mapInArrow(work, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(shape)
    for place, value in sums.collect():
        out.flat[place] = value
    return out


@dataclass
class Whitening:
    """``axes`` holds the components as columns and ``values`` their variances,
    falling; ``total`` is the variance over all dimensions of the ``n`` vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    total: float

    def apply(self, rows: DataFrame, vector: str) -> DataFrame:
        """``row``, a struct of all columns as they were, and ``whitened``, one
        value for each component; null for vectors that the fit leaves out."""
        width, mean, turn = len(self.mean), self.mean, self.axes / np.sqrt(self.values)
        usable = finite(F.col(f"`{vector}`")) & (F.size(f"`{vector}`") == width)
        rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.when(usable, F.col(f"`{vector}`").cast("array<double>")).alias("vector"))
        schema = T.StructType([rows.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType()))])

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("vector")
                found = (matrix(column.drop_null(), width) - mean) @ turn if width else np.zeros((0, 0))
                ends = np.append(0, np.cumsum(column.is_valid().to_numpy(zero_copy_only=False) * turn.shape[1]))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()), mask=column.is_null())
                yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "whitened"])

        return rows.mapInArrow(work, schema)


def fit_whitening(rows: DataFrame, vector: str, components: int = 8) -> Whitening:
    """The leading ``components`` of all vectors in ``rows``.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are those of another length than most. Repeated rows count each
    time. Components without variance are not returned, so equal vectors have
    none; a table without vectors gives ``n`` 0 and no components.
    """
    vectors = rows.where(finite(F.col(f"`{vector}`"))).select(F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    width = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    if not width:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    blocks = materialize(packed(vectors.where(F.size("vector") == width), width))
    first = summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x))[None], (1, width + 1))[0]
    n, mean = int(first[-1]), first[:-1] / first[-1]
    # What rounding left in the mean shows in the mean of the centred vectors.
    second = summed(blocks, width, lambda x: np.stack([(x - mean).sum(axis=0), ((x - mean)**2).sum(axis=0)]), (2, width)) / n
    mean = mean + second[0]

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)
        return summed(blocks, width, part, directions.shape) / n

    values, axes = leading_pairs(product, width, components)
    return Whitening(n, mean, values, axes, float(second[1].sum()))
