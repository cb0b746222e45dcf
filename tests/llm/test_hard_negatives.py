"""Hard negatives against all scores sorted."""

import numpy as np
from pyspark.sql import functions as F

from splitlens.llm.hard_negatives import hard_negatives


def plain(ids, labels, vectors, anchors):
    out = set()
    for a in anchors:
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(hard, 1)}
    return out


def test_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr("splitlens.llm.hard_negatives.SHARD_ROWS", 400)
    monkeypatch.setattr("splitlens.llm.hard_negatives.ANCHOR_BLOCK", 20)
    monkeypatch.setattr("splitlens.llm.hard_negatives.PAIRS_AT_ONCE", 1000)
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(1500, 17)) * 6 + rng.normal(size=(1500, 1)) * 3)
    vectors[200:500] = vectors[7]
    vectors[600:700] = 0
    labels = rng.integers(0, 4, 1500)
    labels[1499] = 9
    ids = rng.permutation(1500)
    rows = [(int(i), int(l), v.tolist(), "x") for i, l, v in zip(ids, labels, vectors)]
    odd = [(None, 1, [1.0] * 17, "x"), (5000, None, [1.0] * 17, "x"), (5010, 1, None, "x"), (5020, 1, [float("nan")] * 17, "x"), (5030, 1, [None] * 17, "x"), (5040, 2, [9.0], "x"), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, label int, vector array<double>, asks string")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = plain(ids, labels, vectors, [i for i in range(1500) if ids[i] % 10 == 0])
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 1000


def test_few_rows(spark):
    table = spark.createDataFrame([(1, 1, [2.0, 0.0]), (2, 1, [2.0, 1.0]), (3, 2, [1.0, 5.0])], "vec_id int, label int, vector array<float>")
    assert [tuple(r) for r in hard_negatives(table, F.lit(True)).orderBy("anchor_id").collect()] == [(1, 2, 1, 3, 4.0, 2.0)]
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
