"""Quality rules: fixed base rules and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word n-grams (one and two
words) and character n-grams (three bytes). A feature is the share of a
document's n-grams that falls into a bucket, so long and short texts compare.
It is fitted on a bounded sample of labelled documents, its output is turned
into a probability on examples it has not seen, and the same fixed threshold
applies to every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from splitlens.llm.labelled import labelled_sample, share_of_ones
from splitlens.llm.rows import per_text
from splitlens.llm.words import BYTE_CODE, SPACE, Words, covered, find_words, mix, segment_hashes, sum_by_document, words_by_slice

BUCKET_BITS = 15
KINDS = 3  # single words, pairs of words, three bytes
SAMPLE_PER_CLASS = 1_500
KEEP_ABOVE = 0.5
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def gram_buckets(words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of n-gram: the bucket at each place and each document's first
    and last place."""
    hashes, shift = words.hashes(), np.uint64(64 - BUCKET_BITS)
    size = np.int64(1) << BUCKET_BITS
    single = (hashes >> shift).astype(np.int64)
    pair = (mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> shift).astype(np.int64) + size
    data = words.data.astype(np.uint32)
    three = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    chars = ((three * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64) + 2 * size
    out = []
    for codes, bounds, length in ((single, words.first, 1), (pair, words.first, 2), (chars, words.bounds, 3)):
        out.append((codes, bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1])))
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def probability(self, words: Words) -> np.ndarray:
        """Calibrated probability that each document is good."""
        score = np.full(len(words.counts), self.bias)
        for codes, a, b in gram_buckets(words):
            total = np.concatenate([[0.0], np.cumsum(self.weights[codes])])
            a, b = np.minimum(a, len(codes)), np.minimum(b, len(codes))
            score += (total[b] - total[a]) / np.maximum(b - a, 1)
        return sigmoid(self.scale * score + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def calibration(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve from scores to probabilities."""
    scale, shift = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(scale * score + shift)
        slope, d = np.maximum(p * (1 - p), 1e-9), p - label
        a = np.array([[np.sum(slope * score**2) + 1e-2, np.sum(slope * score)], [np.sum(slope * score), np.sum(slope) + 1e-2]])
        step = np.linalg.solve(a, [np.sum(d * score) + 1e-2 * (scale - 1), np.sum(d) + 1e-2 * shift])
        scale, shift = scale - np.clip(step[0], -1, 1), shift - np.clip(step[1], -1, 1)
    return float(scale), float(shift)


def fit_quality(texts: pa.Array, label: np.ndarray, good_share: float = 0.5, steps: int = 80, rate: float = 0.3) -> QualityModel:
    """Fit on four fifths of the examples and calibrate on the rest.

    The examples of either label may be about equally many; ``good_share`` is
    the share of good documents that the probabilities should reflect. With
    one class only, the model returns that class for every text.
    """
    label = np.asarray(label, float)
    model = QualityModel(np.zeros(KINDS << BUCKET_BITS), 0.0)
    if len(set(label)) < 2:
        model.bias = 5.0 if len(label) == 0 or label[0] else -5.0
        return model
    codes, values, docs = [], [], []
    for row, words in words_by_slice(texts):
        for bucket, a, b in gram_buckets(words):
            for i, (x, y) in enumerate(zip(a, b), row):
                found, n = np.unique(bucket[x:y], return_counts=True)
                codes.append(found.astype(np.int32))
                values.append((n / max(y - x, 1)).astype(np.float32))
                docs.append(np.full(len(found), i, np.int32))
    codes, values, docs = np.concatenate(codes), np.concatenate(values), np.concatenate(docs)
    test = np.arange(len(label)) % 5 == 4
    share = np.where(label == 1, 0.5 / max(np.sum(label[~test]), 1), 0.5 / max(np.sum(1 - label[~test]), 1)) * ~test
    size = np.sqrt(np.bincount(codes, values**2, len(model.weights)) / len(label)) + 1e-4
    scaled = (values / size[codes]).astype(np.float32)
    del values
    weights, mean, spread = np.zeros(len(size)), np.zeros(len(size)), np.zeros(len(size))
    bias = 0.0
    for t in range(1, steps + 1):
        score = np.bincount(docs, scaled * weights[codes], len(label)) + bias
        d = (sigmoid(score) - label) * share
        slope = np.bincount(codes, scaled * d[docs], len(size)) + 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= rate * 0.02 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-6)
        bias -= rate * np.sum(d)
    model.weights, model.bias = weights / size, float(bias)
    score = np.bincount(docs, scaled * weights[codes], len(label)) + bias
    if len(set(label[test])) == 2:
        model.scale, model.shift = calibration(score[test], label[test])
    share, seen = np.clip([good_share, label[test].mean()], 0.01, 0.99)
    model.shift += float(np.log(share / (1 - share)) - np.log(seen / (1 - seen)))
    return model


def fitted(sample: DataFrame, good_share: float) -> QualityModel:
    """The model of a bounded sample of ``label, text``. One task fits it, so the
    driver holds neither the texts nor their n-grams."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("text", pa.string())]))
        model = fit_quality(rows.column("text").combine_chunks(), rows.column("label").to_numpy(), good_share)
        numbers = pa.array([[model.bias, model.scale, model.shift]])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), numbers], ["weights", "numbers"])

    row = sample.coalesce(1).mapInArrow(work, "weights binary, numbers array<double>").first()
    if row is None:  # no task for an empty sample
        return fit_quality(pa.array([], pa.string()), np.zeros(0))
    return QualityModel(np.frombuffer(row.weights), *row.numbers)


def base_measures(words: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, for each document."""
    data, bounds = words.data, words.bounds
    doc, n = words.doc_of_word(), len(words.starts)
    solid = ~SPACE[data]
    newline = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], newline + 1]))
    first = first[first < len(data)]
    last = np.minimum(np.append(first[1:], len(data)), np.append(newline, len(data))[np.searchsorted(newline, first)])
    count = np.concatenate([[0], np.cumsum(solid)])
    real = count[last] > count[first]
    first, last = first[real], last[real]
    line_doc = np.searchsorted(bounds, first, side="right") - 1
    line = segment_hashes(BYTE_CODE[data], first, last) + mix(line_doc.astype(np.uint64))
    _, lead = np.unique(line, return_index=True)
    repeated = np.ones(len(line), bool)
    repeated[lead] = False
    at, window = words.windows(words.hashes(), 5)
    window = window + mix(doc[at].astype(np.uint64))
    _, inverse, times = np.unique(window, return_inverse=True, return_counts=True)
    twice = covered(n, at[times[inverse] > 1], 5) if n else np.zeros(0, bool)
    return {
        "n_words": words.counts,
        "word_chars": sum_by_document(solid & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": sum_by_document(SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_doc[repeated], minlength=len(words.counts)),
        "n_repeat_words": sum_by_document(twice, words.first),
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ("doc_id",), doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality", per_class: int = SAMPLE_PER_CLASS,
                  keep_above: float = KEEP_ABOVE) -> DataFrame:
    """``row`` (the ``carry`` columns), the measures of the fixed rules,
    ``base_failed``, ``quality`` (a probability) and ``kept``, for every row.

    A text with fewer than 10 words, or with over a fifth of its words in
    repeated 5-word windows, fails the fixed rules; null and empty texts do.
    The rest are kept if their probability of being good is at least
    ``keep_above``. Labels other than 0 and 1 are not used, and without labels
    of both kinds the fixed rules decide alone. Repeated rows get equal
    verdicts and an empty table gives none.
    """
    model = fitted(labelled_sample(docs, labels, label, per_class, doc_id, text), share_of_ones(labels, label))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(column: pa.Array) -> list:
        words = find_words(column)
        found = base_measures(words)
        failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
        quality = shared.value.probability(words)
        return [*(found[k].astype(np.int64) for k in MEASURES), failed, quality, ~failed & (quality >= keep_above)]

    return per_text(docs, text, carry, ", ".join(f"{k} bigint" for k in MEASURES) + ", base_failed boolean, quality double, kept boolean", lambda: measure)
