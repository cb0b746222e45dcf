"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All of these are ASCII, so UTF-8 text is
split correctly on its bytes. Nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240607)
BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODE = BYTE_CODE.copy()
LOWER_CODE[65:91] = BYTE_CODE[97:123]

# An odd base has an inverse modulo 2^64, which turns differences of one
# running sum into position-independent hashes of any segment.
BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < n:
        base = BASE if kind == "up" else pow(BASE, -1, 2**64)
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def segment_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for every segment, in one pass."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table("up", len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table("down", len(codes) + 1)[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of documents.

    ``data`` holds the text bytes of all documents, ``bounds`` each document's
    first byte (plus the end), ``starts``/``ends`` the byte range of each word
    and ``first`` each document's first word (plus the end).
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return segment_hashes((LOWER_CODE if lower else BYTE_CODE)[self.data], self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words inside a document."""
        doc_end = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(hashes)) + size <= doc_end)
        return at, segment_hashes(hashes, at, at + size)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and each row's bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and len(column) else np.zeros(0, np.uint8)
    return data, bounds - bounds[0] if len(column) else np.zeros(1, np.int64)


def find_words(column) -> Words:
    data, bounds = text_bytes(column)
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words from ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0


def sum_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values from each bound to the next."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values, dtype=np.result_type(values.dtype, np.int64))])
    return total[first[1:]] - total[first[:-1]]


def words_by_slice(texts) -> list[tuple[int, Words]]:
    """The words of a text column in slices, each with its first row."""
    out, row = [], 0
    for batch in text_slices(iter([pa.record_batch([texts], ["text"])])):
        out.append((row, find_words(batch.column("text"))))
        row += batch.num_rows
    return out


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text, so that the
    working arrays stay small; a longer document makes a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
