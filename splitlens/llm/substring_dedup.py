"""Removing passages that occur more than once in a corpus.

A passage counts as repeated if a window of ``length`` words starts at two
places, in one document or two. Every document is cut into blocks of about half
a window, its anchors. Any window holds at least one whole anchor of its own
document, so wherever the same window starts elsewhere, a rolling block there
hits that anchor. The job has two exchanges of fingerprints:

1. Every rolling block is compared with the anchors of all documents. This
   leaves a small set of places that may be repeated.
2. The full windows around the hits are compared with each other, and runs of
   repeated windows grow into the longest exact repeats.

Occurrences are counted and never paired, so a passage in a million documents
costs a million fingerprints. Fingerprints travel in packed arrays, one row
for each slice of text and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from splitlens.llm.words import BASE, SPACE, Words, covered, find_words, mix, sum_by_document, text_slices

BUCKET_BYTES = 8 << 20
SENT = "bucket int, owners binary, codes binary, extra binary"
FOUND = "part int, owners binary, marks binary"


def packed(bucket: np.ndarray, columns: Sequence[np.ndarray], ddl: str) -> pa.Table:
    """One row per bucket that holds its values of every column as bytes."""
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(bucket))
    names = [x.split()[0] for x in ddl.split(", ")]
    out = [pa.array(bucket[starts], pa.int32())]
    for values in (x[order] for x in columns):
        out.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends) if b > a], pa.binary()))
    return pa.Table.from_arrays(out, names)


def unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in table.column(column).to_pylist())])


def repeated(codes: np.ndarray) -> np.ndarray:
    """Which codes occur more than once."""
    order = np.argsort(codes)
    same = np.concatenate([[False], np.diff(codes[order]) == 0, [False]])
    out = np.zeros(len(codes), bool)
    out[order] = same[1:] | same[:-1]
    return out


def among(values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``sought``."""
    if not len(sought):
        return np.zeros(len(values), bool)
    return sought[np.minimum(np.searchsorted(sought, values), len(sought) - 1)] == values


def of_owner(owners: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One code for a document and a 32-bit block code."""
    return mix(owners.astype(np.uint64) + codes.astype(np.uint64) * np.uint64(BASE))


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words with one space between them."""
    chosen = np.flatnonzero(keep)
    doc = words.doc_of_word()[chosen]
    space_after = np.append(np.diff(doc) == 0, False)[:len(chosen)]
    change = np.zeros(len(words.data) + 2, np.int8)
    np.add.at(change, words.starts[chosen], 1)
    np.add.at(change, words.ends[chosen] + space_after, -1)
    used = np.cumsum(change[:len(words.data)], dtype=np.int8) > 0
    data = np.where(SPACE[words.data], np.uint8(32), words.data)[used]
    bounds = np.concatenate([[0], np.cumsum(used)])[words.bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())


def remove_repeats(docs: DataFrame, length: int = 35, carry: Sequence[str] = ("doc_id",), doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``row`` (the ``carry`` columns), ``n_words``, ``n_removed`` and ``kept``
    (the words that stay, joined by single spaces) for every row.

    All copies of a repeated passage go, the first one too. Rows that repeat
    each other are documents of their own, so they lose every window. Null and
    empty texts and texts shorter than ``length`` words lose nothing, and an
    empty table gives no rows.
    """
    if length < 2:
        raise ValueError("a window needs at least two words")
    spark, block = docs.sparkSession, (length + 1) // 2
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("owner"))
    rows = rows.withColumn("part", F.pmod("owner", F.lit(parts)).cast("int"))

    def bucket_of(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(32)) % np.uint64(parts)

    def rolling_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            at, codes = words.windows(words.hashes(), block)
            doc = words.doc_of_word()[at]
            anchor = (at - words.first[doc]) % block == 0
            yield from packed(bucket_of(codes), [batch.column("owner").to_numpy()[doc], codes.astype(np.uint32), anchor], SENT).to_batches()

    def anchor_hits(sent: pa.Table) -> pa.Table:
        codes = unpacked(sent, "codes", np.uint32)
        hit = np.flatnonzero(among(codes, np.unique(codes[unpacked(sent, "extra", bool)])))
        hit = hit[repeated(codes[hit])]
        owners = unpacked(sent, "owners", np.int64)[hit]
        return packed(owners % parts, [owners, codes[hit]], FOUND)

    def windows_at_hits(texts: pa.Table, found: pa.Table) -> pa.Table:
        owners = unpacked(found, "owners", np.int64)
        sought = np.unique(of_owner(owners, unpacked(found, "marks", np.uint32)))
        texts = texts.filter(pa.array(among(texts.column("owner").to_numpy(), np.unique(owners))))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32))]
        for batch in text_slices(texts.select(["text", "owner"]).to_batches()):
            words = find_words(batch.column("text"))
            hashes, owner = words.hashes(), batch.column("owner").to_numpy()[words.doc_of_word()]
            at, codes = words.windows(hashes, block)
            hits = np.zeros(len(hashes) + 1, np.int64)
            hits[1 + at[among(of_owner(owner[at], codes.astype(np.uint32)), sought)]] = 1
            hits = np.cumsum(hits)
            at, codes = words.windows(hashes, length)
            near = hits[at + length - block + 1] > hits[at]
            at = at[near]
            out.append((owner[at], codes[near], (at - words.first[words.doc_of_word()[at]]).astype(np.uint32)))
        owners, codes, places = map(np.concatenate, zip(*out))
        return packed(bucket_of(codes), [owners, codes, places], SENT)

    def repeated_windows(sent: pa.Table) -> pa.Table:
        again = repeated(unpacked(sent, "codes", np.uint64))
        owners = unpacked(sent, "owners", np.int64)[again]
        return packed(owners % parts, [owners, unpacked(sent, "extra", np.uint32)[again]], FOUND)

    def cut_out(texts: pa.Table, found: pa.Table) -> pa.Table:
        owners, places = unpacked(found, "owners", np.int64), unpacked(found, "marks", np.uint32)
        order = np.argsort(owners)
        owners, places = owners[order], places[order].astype(np.int64)
        out = []
        for batch in text_slices(texts.to_batches()):
            words, owner = find_words(batch.column("text")), batch.column("owner").to_numpy()
            a, b = np.searchsorted(owners, owner), np.searchsorted(owners, owner, side="right")
            starts = [first + places[i:j] for first, i, j in zip(words.first, a, b) if j > i]
            gone = covered(len(words.starts), np.concatenate([np.zeros(0, np.int64), *starts]), length)
            out.append(pa.RecordBatch.from_arrays([batch.column("row"), pa.array(words.counts), pa.array(sum_by_document(gone, words.first)), joined_words(words, ~gone)],
                                                  ["row", "n_words", "n_removed", "kept"]))
        return pa.Table.from_batches(out) if out else result.slice(0, 0)

    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("n_words bigint, n_removed bigint, kept string")])
    result = to_arrow_schema(schema).empty_table()
    blocks = rows.select("text", "owner").mapInArrow(rolling_blocks, SENT)
    hits = blocks.groupBy("bucket").applyInArrow(anchor_hits, FOUND)
    windows = rows.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(windows_at_hits, SENT)
    repeats = windows.groupBy("bucket").applyInArrow(repeated_windows, FOUND)
    return rows.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(cut_out, schema)
