"""Near-duplicate documents from SuperMinHash signatures.

A document is the set of its 5-word shingles. Its signature has one slot per
position of a permutation. Every shingle draws its own permutation of the slots
and offers round number plus a random fraction, so lower rounds always win and
a document is finished as soon as all its slots are taken. Such correlated
ranks estimate similarity with less variance than independent hashes.

Slots are grouped into bands. Documents that agree on a band are candidates,
candidates are confirmed on their whole shingle sets, and confirmed links are
joined into groups. Equal sets are merged before all this, and documents are
compared with centres of their buckets, never all with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.llm.components import components
from splitlens.llm.words import BASE, Words, find_words, mix, segment_hashes, text_slices
from splitlens.runtime import materialize

SHINGLE = 5
SLOTS, BAND = 128, 4
PERCENT = 75
FIRST_BANDS = 4
SKETCHED = 1024  # shingles; larger sets go to their pairs as texts


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of every document, and each one's first
    code (plus the end). Fewer than five words make one shingle."""
    hashes = words.hashes(lower=True)
    at, codes = words.windows(hashes, SHINGLE)
    cuts = np.searchsorted(at, words.first)
    short = (words.counts > 0) & (words.counts < SHINGLE)
    whole = iter(segment_hashes(hashes, words.first[:-1][short], words.first[1:][short]))
    sets = [np.array([next(whole)]) if s else np.unique(codes[a:b]) for s, a, b in zip(short, cuts, cuts[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def signatures(codes: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of every set: ``(sets, slots)``.

    All sets advance one round at a time. In round ``j`` each shingle offers
    ``j`` and a fraction, packed into 64 bits, to the next slot of its own
    permutation, which is shuffled only as far as it is needed.
    """
    sets = len(first) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(sets * slots, empty)
    owner = np.repeat(np.arange(sets), np.diff(first))
    order = None
    for j in range(slots):
        if not len(codes):
            break
        draw = mix(codes + np.uint64((2 * j + 1) * BASE % 2**64))
        pick = j + (mix(draw + np.uint64(BASE)) % np.uint64(slots - j)).astype(np.int64)
        if j == 0:
            slot = pick
        else:
            each = np.arange(len(codes))
            slot = order[each, pick].copy()
            order[each, pick] = order[:, j]
            order[:, j] = slot
        np.minimum.at(out, owner * slots + slot, (np.uint64(j) << np.uint64(56)) | (draw >> np.uint64(8)))
        open_sets = (out.reshape(sets, slots) == empty).any(axis=1)
        stay = open_sets[owner]
        codes, owner = codes[stay], owner[stay]
        if j == 0:
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (len(codes), 1))
            order[np.arange(len(codes)), pick[stay]] = 0
            order[:, 0] = pick[stay]
        else:
            order = order[stay]
    return out.reshape(sets, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of every signature."""
    bands = signature.shape[1] // BAND
    codes = signature[:, :bands * BAND].reshape(-1)
    starts = np.arange(0, len(codes), BAND)
    keys = np.zeros(len(starts), np.uint64)
    for i in range(BAND):
        keys = mix(keys * np.uint64(BASE) + codes[starts + i])
    return mix(keys.reshape(-1, bands) + np.arange(bands, dtype=np.uint64))


def with_node(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id), F.col(text)).alias("node"))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit code of the set, and the band keys of each text."""
    for batch in text_slices(batches):
        codes, first = shingle_sets(find_words(batch.column("text")))
        one, two = (sum_by_set(mix(codes + np.uint64(i)), first) for i in (1, 2))
        keys = band_keys(signatures(codes, first)).view(np.int64)
        keys = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1]), pa.int32()), pa.array(keys.reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), pa.array(np.diff(first)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), keys],
                                         ["doc_id", "node", "n_shingles", "set1", "set2", "bands"])


def sum_by_set(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose whole sets are similar enough."""
    for batch in text_slices(batches, "text_a"):
        sets = []
        for side in ("text_a", "text_b"):
            codes, first = shingle_sets(find_words(batch.column(side)))
            sets.append([codes[i:j] for i, j in zip(first, first[1:])])
        linked = []
        for one, two in zip(*sets):
            both = len(np.intersect1d(one, two, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(one) + len(two) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with the different 16-bit ends of its shingles' codes, null for
    large sets."""
    for batch in text_slices(batches):
        codes, first = shingle_sets(find_words(batch.column("text")))
        ends = [np.unique((codes[i:j] & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)) if j - i <= SKETCHED else None for i, j in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("text"), pa.array(ends, pa.list_(pa.int16()))], ["node", "text", "sketch"])


def may_link(one: str, other: str) -> Column:
    """Whether two sets can be similar enough. Shared shingles have shared ends,
    and those whose ends coincide within a set are added, so that no link is lost."""
    n, m = F.col(f"{one}n_shingles"), F.col(f"{other}n_shingles")
    a, b = F.col(f"{one}sketch"), F.col(f"{other}sketch")
    both = F.size(F.array_intersect(a, b)) + F.least(n - F.size(a), m - F.size(b))
    return a.isNull() | b.isNull() | ((100 + PERCENT) * both >= PERCENT * (n + m))


def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and shingle, with the size of the text's set."""
    for batch in text_slices(batches):
        codes, first = shingle_sets(find_words(batch.column("text")))
        sizes = np.diff(first)
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(nodes, sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(codes.view(np.int64))], ["node", "n_shingles", "key"])


def band_buckets(classes: DataFrame) -> DataFrame:
    """``band, key, node, n_shingles, place``: documents that share a band with others."""
    bands = classes.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    return bands.join(shared, "key").withColumn("place", F.lit(1))


def rare_shingle_buckets(texts: DataFrame) -> DataFrame:
    """``key, node, n_shingles, place``: documents that share a rare shingle.

    Every document lists its shingles from the rarest to the most frequent. Two
    sets that are similar enough must meet before either list has passed 25 %:
    the rarest shingle that they share comes after all that one set has alone.
    So a passage that thousands of otherwise different documents contain brings
    few of them together. ``place`` is the shingle's place in the list.
    """
    shingles = materialize(texts.select("node", "text").mapInArrow(shingle_rows, "node bigint, n_shingles bigint, key bigint"))
    shared = shingles.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.coalesce("documents", F.lit(1)), "key"))
    listed = shingles.join(shared, "key", "left").withColumn("place", place).where("documents is not null")
    return listed.where(100 * (F.col("n_shingles") - F.col("place") + 1) >= PERCENT * F.col("n_shingles")).select("key", "node", "n_shingles", "place")


def unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their components, of buckets that may hold new links."""
    members = members.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    buckets = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(members.join(buckets.where("low < high").select("key"), "key", "left_semi"))


def centres_of(members: DataFrame, centres: int) -> DataFrame:
    """``key, centre``: up to ``centres`` members of every bucket, those of its
    smallest components first, as they have most others to be compared with."""
    part = F.pmod(F.xxhash64("node", "key"), F.lit(centres)).alias("part")
    heads = members.groupBy("key", "component", part).agg(
        F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node").alias("draw"), "node", "n_shingles", "place")).alias("head"))
    return heads.groupBy("key", "part").agg(F.min(F.struct("size", "head", "component")).alias("least")).select(
        "key", F.struct("least.head.node", "least.head.n_shingles", "least.head.place", "least.component").alias("centre"))


def compare(members: DataFrame, centres: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: confirmed links between the members of buckets and their centres.

    If a bucket's shingle is the first that two sets share, they have no more in
    common than what follows it in both lists. Pairs for which that is too
    little are left out; if they are similar, an earlier shingle's bucket has
    them. Sketches rule out nearly all other pairs without a link, so hardly
    more than the links leave the join, to be confirmed on the texts.
    """
    most = 1 + F.least(F.col("n_shingles") - F.col("place"), F.col("centre.n_shingles") - F.col("centre.place"))
    enough = (100 + PERCENT) * most >= PERCENT * (F.col("n_shingles") + F.col("centre.n_shingles"))
    sketch = texts.select("node", "sketch")
    centres = centres.join(sketch, F.col("centre.node") == F.col("node")).select("key", F.col("centre").withField("sketch", F.col("sketch")).alias("centre"))
    pairs = members.join(sketch, "node").join(centres, "key").where((F.col("component") != F.col("centre.component")) & enough & may_link("", "centre."))
    pairs = materialize(pairs.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    both = texts.select("node", "text").join(ends, "node").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))
    return both.select("a", "b", F.col("texts")[0].alias("text_a"), F.col("texts")[1].alias("text_b")).mapInArrow(confirm, "a bigint, b bigint")


def confirmed_groups(classes: DataFrame, rows: DataFrame) -> DataFrame:
    """``node, component`` of all documents with a confirmed link.

    Members of a band's bucket are compared with one centre, first in a few
    bands, which joins most copies, then in all. Documents of buckets that this
    leaves unsettled meet again in buckets of rare shingles. There every centre
    is compared with all members of other components and then leaves, until no
    bucket has two components: no link between documents that share a band is
    missed. Each turn takes four times as many centres as the one before.
    """
    buckets = materialize(band_buckets(classes))
    texts = rows.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "text").dropDuplicates(["node"])
    texts = materialize(texts.mapInArrow(sketches, "node bigint, text string, sketch array<smallint>"))
    groups = rows.sparkSession.createDataFrame([], "node bigint, component bigint")

    def turn(members: DataFrame, centres: int) -> DataFrame:
        nonlocal groups
        members = unsettled(members, groups)
        if members.isEmpty():
            return members
        chosen = materialize(centres_of(members, centres))
        groups = components(groups.toDF("a", "b").union(compare(members, chosen, texts)))
        gone = chosen.select("key", "centre.node")
        return members.join(gone, ["key", "node"], "left_anti")

    turn(buckets.where(F.col("band") < FIRST_BANDS), 1)
    rest = unsettled(turn(buckets, 1), groups)
    if rest.isEmpty():
        return groups
    members, centres = rare_shingle_buckets(texts.join(rest.select("node").distinct(), "node", "left_semi")), 1
    while not (members := turn(members, centres)).isEmpty():
        centres *= 4
    return groups


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, node, component`` for every row.

    Documents are linked if at least 75 % of their joint shingles are common
    to both; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row with that id. Null and empty texts have no shingles
    and stand alone. Repeated rows are linked with each other, an id that
    repeats over different texts is treated as separate documents, and an
    empty table gives no rows. ``node`` is a hash of id and text, and
    ``component`` is the same for all rows of a group and for no others, also
    where groups share an id.
    """
    rows = with_node(docs, doc_id, text)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    described = materialize(rows.mapInArrow(describe, f"doc_id {id_type}, node bigint, n_shingles bigint, set1 bigint, set2 bigint, bands array<bigint>"))
    classes = materialize(described.where("n_shingles > 0").groupBy("set1", "set2", "n_shingles")
                          .agg(F.min("node").alias("node"), F.min("doc_id").alias("least"), F.first("bands").alias("bands")))
    groups = classes.select("set1", "set2", "n_shingles", "node", "least").join(confirmed_groups(classes, rows), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("set1", "set2", "n_shingles", "component", "component_id")
    out = described.drop("bands").join(named, ["set1", "set2", "n_shingles"], "left")
    out = out.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"), "node",
                      F.coalesce("component", "node").alias("component"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group, as they were.

    The document with the smallest id stays. Of rows that repeat each other
    one stays, and documents without an id are groups of their own unless they
    are near-duplicates of others.
    """
    found = near_duplicates(docs, doc_id, text)
    stays = found.groupBy("component").agg(F.min_by("node", F.struct(~F.col("kept"), "node")).alias("node")).select("node").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.col(doc_id), F.col(text)).alias("node"))
    return rows.join(stays, "node").dropDuplicates(["node"]).select("row.*")
