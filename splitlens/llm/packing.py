"""Packing documents into fixed-length training sequences along a Hilbert curve.

Each document becomes a vector: the mean of a hashed code per word, which is
its bag of words projected to a few dimensions. The position of that vector on
a Hilbert curve orders the documents, so similar ones become neighbours. The
curve is cut into ranges of equal document counts, one per task, and every task
fills its sequences one after another. Only the last sequence of a range has
room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.encoding import text_encoder
from splitlens.llm.words import Words, find_words, sum_by_document, text_slices

DIMENSIONS = 4
BITS = 12  # per dimension
TIE_BITS = 15  # spread documents that share a place on the curve
LEAST_RANGE_BYTES = 1 << 20


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points of shape ``(n, d)``.

    Every level of the curve is a cube that is reflected and turned; from the
    highest bit down, the turns met so far are undone, and the Gray code of
    the remaining bits is the place.
    """
    x = points.astype(np.uint64).T.copy()
    one, dims = np.uint64(1), len(x)
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        low = bit - one
        for i in range(dims):
            high = (x[i] & bit) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        flip ^= np.where(x[-1] & bit, bit - one, np.uint64(0))
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            place = (place << one) | ((x[i] >> np.uint64(level)) & one)
    return place


def curve_places(words: Words) -> np.ndarray:
    """Place of each document on the curve; texts without words share one."""
    codes = words.hashes(lower=True).view(np.uint8).reshape(-1, 8)
    count = np.maximum(words.counts, 1)
    points = []
    for i in range(DIMENSIONS):
        mean = sum_by_document(codes[:, i], words.first) / count - 127.5 * (words.counts > 0)
        points.append(np.floor((1 << BITS) / (1 + np.exp(-mean / 8))))
    return hilbert_index(np.minimum(np.stack(points, axis=1), (1 << BITS) - 1), BITS)


def curve_keys(batch: pa.RecordBatch) -> np.ndarray:
    place = curve_places(find_words(batch.column("text"))).astype(np.int64)
    return (place << TIE_BITS) | batch.column("tie").to_numpy(zero_copy_only=False).astype(np.int64)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> pa.Array:
    """Each document's ids and ``end_id`` as little-endian 32-bit integers."""
    data = np.insert(ids, bounds[1:], end_id).astype("<u4")
    at = (4 * (bounds + np.arange(len(bounds)))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens:
    ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids and ``end_id``; null and empty texts have just
    that id. ``ids`` holds a piece's ids as little-endian 32-bit integers,
    ``start`` counts the document's ids before it and ``offset`` those before
    it in its sequence. Repeated rows are packed as separate documents, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       (F.xxhash64(F.col(doc_id)).bitwiseAND((1 << TIE_BITS) - 1)).cast("int").alias("tie"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(curve_keys(batch))], ["place"])

    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    found = rows.mapInArrow(keys, "place bigint").agg(F.percentile_approx("place", shares, 20 * ranges)).first()[0] or []
    fewer = -(-ranges * LEAST_RANGE_BYTES // max(size, 1))
    cuts = np.array(found[fewer - 1::fewer], np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in text_slices(batches):
            key = curve_keys(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(cuts, key).astype(np.int32)), pa.array(key), batch.column("doc_id"),
                 with_end(*encoder.encode(batch.column("text")), end_id)],
                ["range", "place", "doc_id", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequence, used = -1, 0, 0
        for batch in batches:
            out = []
            for at, name, ids in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if at != current:
                    current, sequence, used = at, 0, 0
                start, total = 0, len(ids) // 4
                while start < total:
                    if used == length:
                        sequence, used = sequence + 1, 0
                    size = min(length - used, total - start)
                    out.append((name, start, ids[4 * start:4 * (start + size)], total, (at << 32) + sequence, used))
                    start, used = start + size, used + size
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (batch.schema.types[2], pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    encoded = rows.mapInArrow(encode, f"range int, place bigint, doc_id {id_type}, ids binary")
    # Each range is a task of its own; hashed to tasks, some would share one and others stay idle.
    ordered = encoded.repartitionById(len(cuts) + 1, "range").sortWithinPartitions("range", "place", "doc_id")
    return ordered.mapInArrow(fill, f"doc_id {id_type}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
