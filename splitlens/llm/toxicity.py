"""Toxicity scores from a small bidirectional recurrent network.

A document is read in overlapping windows of words, every word at least once.
Each word has four word inputs and four character inputs: how strongly its
bucket (for characters, the buckets of its byte triples) goes with toxic
examples, and fixed random codes of the same buckets. A gated recurrent layer
runs over a window in both directions, attention picks the places that count,
and the document's score is that of its most toxic window.

Windows of one document are not labelled, so training alternates: the current
network picks each example's most toxic window, then learns from those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from splitlens.llm.labelled import labelled_sample, share_of_ones
from splitlens.llm.quality import calibration, sigmoid
from splitlens.llm.rows import per_text
from splitlens.llm.words import Words, find_words, words_by_slice

WINDOW, STRIDE = 32, 16
BUCKET_BITS = 16
HIDDEN = 6
INPUTS = 8
SAMPLE_PER_CLASS = 1_500
BATCH = 2_048
TOXIC_FROM = 0.3


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and of the byte triple at each byte."""
    word = (words.hashes(lower=True) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    data = np.append(words.data, [32, 32]).astype(np.uint32)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    triple = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]).astype(np.uint32)
    return word, ((triple * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window, -1 past the document's end, and the
    document of each window. A text without words has one empty window."""
    n = words.counts
    count = np.maximum(1, -(-(n - STRIDE) // STRIDE))
    doc = np.repeat(np.arange(len(n)), count)
    start = STRIDE * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < n[doc][:, None], words.first[doc][:, None] + at, -1), doc


@dataclass
class Network:
    """``word`` and ``char`` hold four inputs per bucket, ``weights`` the rest."""

    word: np.ndarray
    char: np.ndarray
    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0

    def inputs(self, words: Words) -> np.ndarray:
        """Inputs of each word; the last row, all zero, stands for no word."""
        word, char = buckets(words)
        out = np.zeros((len(word) + 1, INPUTS), np.float32)
        out[:-1, :4] = self.word[word]
        length = (words.ends - words.starts).astype(np.float32)
        for i in range(4):
            total = np.concatenate([[0.0], np.cumsum(self.char[:, i][char], dtype=np.float64)])
            out[:-1, 4 + i] = (total[words.ends] - total[words.starts]) / length
        return out

    def forward(self, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window. ``x`` is ``(window, place, input)``, ``real``
        marks places with a word. ``keep`` gets what training needs."""
        w, h = self.weights, HIDDEN
        both = np.stack([x, x[:, ::-1]]).transpose(0, 2, 1, 3)
        mask = np.stack([real, real[:, ::-1]]).transpose(0, 2, 1)[..., None].astype(np.float32)
        given = np.matmul(both, w["in"][:, None]) + w["bias"][:, None, None]
        state = np.zeros((2, len(x), h), np.float32)
        states, steps = [], []
        for t in range(x.shape[1]):
            own = np.matmul(state, w["own"])
            gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, t, :, :2 * h] + own[..., :2 * h]))
            z, r = gates[..., :h], gates[..., h:]
            new = np.tanh(given[:, t, :, 2 * h:] + r * own[..., 2 * h:])
            before, state = state, mask[:, t] * (new + z * (state - new))
            states.append(state)
            if keep is not None:
                steps.append((before, own, z, r, new))
        states = np.stack(states, axis=1)
        seen = np.concatenate([states[0], states[1][::-1]], axis=-1)
        focus = np.where(real.T, seen @ w["focus"], -1e9)
        focus = np.exp(focus - focus.max(axis=0)) * real.T
        focus /= np.maximum(focus.sum(axis=0), 1e-9)
        value = seen @ w["value"]
        if keep is not None:
            keep.extend([both, mask, steps, seen, focus, value])
        return (focus * value).sum(axis=0) + w["out"][0]

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words = find_words(column)
        at, doc = windows_of(words)
        return sigmoid(self.scale * self.highest(self.inputs(words), at, doc)[0] + self.shift)

    def highest(self, inputs: np.ndarray, at: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's highest window logit, and which window that is."""
        if not len(doc):
            return np.zeros(0), np.zeros(0, np.int64)
        logit = np.concatenate([self.forward(inputs[at[i:i + BATCH]], at[i:i + BATCH] >= 0) for i in range(0, len(at), BATCH)])
        order = np.lexsort((logit, doc))
        last = order[np.append(np.flatnonzero(np.diff(doc)), len(doc) - 1)]
        return logit[last].astype(np.float64), last

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
        kept: list = []
        w, h = self.weights, HIDDEN
        logit = self.forward(x, real, kept)
        both, mask, steps, seen, focus, value = kept
        d = ((sigmoid(logit) - label) * share).astype(np.float32)
        d_value = focus * d
        d_focus = d_value * (value - (focus * value).sum(axis=0))
        out = {"out": np.array([d.sum()]), "value": np.einsum("tb,tbh->h", d_value, seen), "focus": np.einsum("tb,tbh->h", d_focus, seen),
               "in": np.zeros_like(w["in"]), "own": np.zeros_like(w["own"]), "bias": np.zeros_like(w["bias"])}
        d_seen = d_value[..., None] * w["value"] + d_focus[..., None] * w["focus"]
        d_states = np.stack([d_seen[..., :h], d_seen[::-1, :, h:]])
        back = np.zeros((2, len(x), h), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            before, own, z, r, new = steps[t]
            back = (back + d_states[:, t]) * mask[:, t]
            d_new = back * (1 - z) * (1 - new**2)
            d_z, d_r = back * (before - new) * z * (1 - z), d_new * own[..., 2 * h:] * r * (1 - r)
            given, held = np.concatenate([d_z, d_r, d_new], axis=-1), np.concatenate([d_z, d_r, d_new * r], axis=-1)
            out["in"] += np.matmul(both[:, t].transpose(0, 2, 1), given)
            out["bias"] += given.sum(axis=1)
            out["own"] += np.matmul(before.transpose(0, 2, 1), held)
            back = back * z + np.matmul(held, w["own"].transpose(0, 2, 1))
        return out


def leanings(slices: list[tuple[int, Words]], label: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
    """How much each word bucket and each byte bucket goes with toxic examples,
    from -1 to 1: its number of toxic documents among the ``known`` ones against
    the number expected, in standard deviations."""
    buckets_in_all = 1 << BUCKET_BITS
    size, toxic = np.zeros((2, buckets_in_all)), np.zeros((2, buckets_in_all))
    for row, words in slices:
        for i, (found, bounds) in enumerate(zip(buckets(words), (words.first, words.bounds))):
            for doc, (a, b) in enumerate(zip(bounds, bounds[1:]), row):
                if known[doc]:
                    own = np.unique(found[a:b])
                    size[i, own] += 1
                    toxic[i, own] += label[doc]
    return list(np.tanh((toxic - size * label.mean()) / np.sqrt(size * 0.25 + 4) / 4))


def fit_toxicity(texts: pa.Array, label: np.ndarray, toxic_share: float = 0.5, rounds: int = 6, rate: float = 0.02) -> Network:
    """Train on four fifths of the examples and calibrate on the rest, for
    documents of which ``toxic_share`` are toxic. Without examples of both
    labels every text gets about ``toxic_share``."""
    rng, label = np.random.default_rng(7), np.asarray(label, float)
    size = 1 << BUCKET_BITS
    word, char = (rng.normal(0, 0.3, (size, 4)).astype(np.float32) for _ in range(2))
    draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5 if len(shape) > 1 else 0.3, shape).astype(np.float32)
    net = Network(word, char, {"in": draw(2, INPUTS, 3 * HIDDEN), "own": draw(2, HIDDEN, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
                               "focus": draw(2 * HIDDEN), "value": draw(2 * HIDDEN), "out": np.zeros(1, np.float32)})
    prior = float(np.log(np.clip(toxic_share, 0.01, 0.99) / (1 - np.clip(toxic_share, 0.01, 0.99))))
    if len(set(label)) < 2:
        net.scale, net.shift = 0.0, prior
        return net
    test = np.arange(len(label)) % 5 == 4
    slices = words_by_slice(texts)
    word[:, 0], char[:, 0] = leanings(slices, label, ~test)
    inputs, at, doc, n = [], [], [], 0
    for row, words in slices:
        places, owner = windows_of(words)
        inputs.append(net.inputs(words)[:-1])
        at.append(np.where(places >= 0, places + n, -1))
        doc.append(owner + row)
        n += len(words.starts)
    inputs, at, doc = np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)]), np.concatenate(at), np.concatenate(doc)
    strongest = np.where(at >= 0, inputs[:, 0][at], 0).max(axis=1)
    order = np.lexsort((strongest, doc))
    chosen = order[np.append(np.flatnonzero(np.diff(doc)), len(doc) - 1)]
    t, (mean, spread) = 0, [{k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2)]
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    for turn in range(rounds):
        use = chosen[~test]
        for _ in range(4):
            for part in np.array_split(rng.permutation(use), max(1, len(use) // 128)):
                t += 1
                slope = net.gradients(inputs[at[part]], at[part] >= 0, label[doc[part]], weight[doc[part]] / len(part))
                for k, g in slope.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g**2
                    net.weights[k] -= (rate / (1 + turn) * (mean[k] / (1 - 0.9**t)) / (np.sqrt(spread[k] / (1 - 0.99**t)) + 1e-6)).astype(np.float32)
        logit, chosen = net.highest(inputs, at, doc)
    if len(set(label[test])) == 2:
        net.scale, net.shift = calibration(logit[test], label[test])
    seen = np.clip(label[test].mean(), 0.01, 0.99)
    net.shift += prior - float(np.log(seen / (1 - seen)))
    return net


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, carry: Sequence[str] = ("doc_id",),
                   doc_id: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = SAMPLE_PER_CLASS,
                   toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``row`` (the ``carry`` columns), ``score`` from 0 to 1 and ``predicted``
    (1 from ``toxic_from``) for every row.

    Only the text is an input of a score. ``usable`` restricts the rows of
    ``labels`` to learn from. Null and empty texts get the score of a window
    without words, repeated rows equal scores, and an empty table gives none.
    """
    learnt = labels if usable is None else labels.where(usable)
    sample = labelled_sample(docs, learnt, label, per_class, doc_id, text).toPandas()
    net = fit_toxicity(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(), share_of_ones(learnt, label))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def measure(column: pa.Array) -> list:
        score = shared.value.scores(column)
        return [score, (score >= toxic_from).astype(np.int32)]

    return per_text(docs, text, carry, "score double, predicted int", lambda: measure)
