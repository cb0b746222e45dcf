"""Shards, mixtures and vector search against brute-force versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitlens.llm.components import components
from splitlens.llm.mixing import mix_sources
from splitlens.llm.sharding import assign_shards
from splitlens.llm.vector_search import nearest


def smallest_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, at = (low + high) // 2, 1, 0
        for size in sizes:
            used, at = (used + 1, size) if at + size > middle else (used, at + size)
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


def test_shards_have_the_smallest_capacity(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 300) + str(i % 350)) for i in range(400)] + [(9, None), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = assign_shards(docs, shards=5).toPandas()
    assert len(got) == len(rows)
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("g"), (F.octet_length(F.coalesce("text", F.lit(""))) + 8).alias("size"))
    order = sorted(((r.g % 2**64, r.s) for r in keyed.groupBy("g").agg(F.sum("size").alias("s")).collect()))
    # Groups with one leading bit pattern stand in signed order.
    order.sort(key=lambda x: (x[0] >> 50, x[0] - 2**64 * (x[0] >= 2**63)))
    assert got.groupby("shard")["size"].sum().max() == smallest_capacity([s for _, s in order], 5)
    assert assign_shards(docs.limit(0)).count() == 0


def test_a_large_group_of_copies_gets_its_own_shard(spark):
    docs = spark.createDataFrame([(i, "copy" if i % 2 else f"text {i}") for i in range(600)], "doc_id bigint, text string")
    got = assign_shards(docs, shards=4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.drop(got[got.doc_id == 1].shard.iloc[0]).pipe(lambda s: s.max() < 1.1 * s.min())


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "word " * (i % 7), ["en", "de", None][i % 3], f"s{i % 4}", "clash") for i in range(3000)]
    return spark.createDataFrame(rows + rows[:2] + [(None, None, None, None, None)], "doc_id bigint, text string, lang string, source string, tokens string")


def test_budgets_follow_weights_and_pass_to_siblings(sources):
    levels = {"language": F.col("lang"), "origin": F.col("source")}
    got = mix_sources(sources, levels, {"en": 2.0, "de": 1.0, "": 1.0}, share=0.5, epochs=1, carry=sources.columns)
    tokens = {r.language: r.t for r in got.groupBy("language").agg(F.sum("tokens").alias("t")).collect()}
    total = 0.5 * 3 * sum(i % 7 for i in range(3000)) / 3
    assert abs(tokens["en"] - total / 2) < 30 and abs(tokens["de"] - total / 4) < 30
    assert got.count() == got.select("row.*").dropDuplicates(["doc_id"]).count() + got.where("row.doc_id < 2").count() // 2
    # A source that may be used twice but has too little leaves the rest to the others of its language.
    more = mix_sources(sources, levels, {"en/s0": 50.0}, share=1.0, epochs=2)
    used = {tuple(r)[:2]: (r.t, r.e) for r in more.groupBy("language", "origin").agg(F.sum("tokens").alias("t"), F.max("epoch").alias("e")).collect()}
    have = {tuple(r)[:2]: r[2] for r in mix_sources(sources, levels, {}, 1.0, 1).groupBy("language", "origin").agg(F.sum("tokens")).collect()}
    assert used["en", "s0"] == (2 * have["en", "s0"], 1)
    assert abs(sum(used["en", s][0] for s in ("s0", "s1", "s2", "s3")) - sum(have["en", s] for s in ("s0", "s1", "s2", "s3"))) < 40
    assert mix_sources(sources.limit(0), levels, {}).count() == 0


def test_vector_search_is_exact_and_relaxing_keeps_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (3000, 12)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[1000:1400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [None] * 12), (5080, [1.0]), (None, [1.0] * 12), (5100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    asks = F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False))
    got = {}
    for r in nearest(table, asks).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = {}
    for i in range(0, 3000, 20):
        score = vectors @ vectors[i]
        score[1000:1400] = score[7]
        score[i] = -np.inf
        want[i] = np.lexsort((np.arange(3000), -score))[:20].tolist()
    assert got == want
    loose = nearest(table, asks, relax=0.8).toPandas()
    hits = sum(v in want[q] for q, v in zip(loose.query_id, loose.vec_id))
    assert hits >= 0.9 * 20 * len(want)
    assert nearest(table.limit(0), asks).count() == 0


def test_components_with_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("splitlens.llm.components.LINKS_PER_TASK", 40)
    links = [(i, i + 1) for i in range(0, 150) if i % 50 != 49] + [(200, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: i // 50 * 50 for i in range(150)}, 200: 100}
