"""Fingerprints against a plain winnowing loop."""

import random
import re

from pyspark.sql import functions as F

from splitlens.llm.winnowing import fingerprint, likeness


def test_smallest_hash_of_each_window_with_rightmost_ties(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in [*range(1, 30), 400]]
    texts += ["", None, " \n\t", "  lead and trail \r\n", "x " * 50, "no-break space é 漢字 \U0001f600"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    prints = {r.id: [tuple(p) for p in r.p] for r in docs.select("id", fingerprint(F.col("text"), 4, 5).alias("p")).collect()}
    # One window keeps one run; windows of one run keep every run's hash.
    every = {r.id: [p.hash for p in r.p] for r in docs.select("id", fingerprint(F.col("text"), 4, 1).alias("p")).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = [tuple(words[j:j + 4]) for j in range(max(len(words) - 3, min(len(words), 1)))]
        assert len(every[i]) == len(runs)
        assert len(set(zip(runs, every[i]))) == len(set(runs)) == len(set(every[i]))
        kept = set()
        for at in range(max(len(runs) - 4, min(len(runs), 1))):
            kept.add(min(range(at, min(at + 5, len(runs))), key=lambda j: (every[i][j] & 0xFFFFFFFF, -j)))
        assert prints[i] == [(every[i][j], j) for j in sorted(kept)]


def test_shared_passages_share_fingerprints(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for _ in range(50):
        shared = [word() for _ in range(10)]
        rows.append(tuple(" ".join([word() for _ in range(rng.randint(0, 40))] + shared + [word()]) for _ in range(2)))
    rows += [("", None), ("a b", "a b"), ("a b c d", "e f g h")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert all(0 < x < 1 for x in got[:50]) and got[50:] == [1.0, 1.0, 0.0]
