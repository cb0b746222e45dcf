"""Even shards of a corpus by minimax contiguous partition.

Equal texts form one atomic group. The groups stand in a fixed order, and the
smallest capacity is searched with which cutting greedily along that order needs
no more shards than there are. A group larger than a fair share gets a shard of
its own first. All work on rows uses DataFrame functions only. The search runs
on running totals: the Spark driver holds a bounded number of them and asks for
finer ones only where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.runtime import materialize

ORDER_BITS = 14
COPY_PARTS = 64
CELLS = 20_000


class Cuts:
    """Greedy cuts over the running totals known so far. ``ends`` maps the
    running total after a group to the group's number, so a jump in the
    numbers shows that groups in between are not known yet."""

    def __init__(self, ends: dict[int, int], shards: int):
        ends = {0: 0, **ends}
        self.at, self.shards = sorted(ends), shards
        self.number = [ends[x] for x in self.at]

    def cut(self, capacity: int, hopeful: bool) -> list[int]:
        """Ends of the shards. Where unknown groups may end, a hopeful cut
        uses the full capacity, the other the last known end."""
        out, at = [], 0
        for _ in range(self.shards):
            i = bisect_right(self.at, at + capacity) - 1
            unknown = i + 1 < len(self.at) and self.number[i + 1] > self.number[i] + 1
            at = at + capacity if hopeful and unknown else max(self.at[i], at)
            out.append(min(at, self.at[-1]))
        return out

    def smallest(self, low: int, high: int, hopeful: bool) -> int:
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.cut(middle, hopeful)[-1] >= self.at[-1] else (middle + 1, high)
        return low


def shard_ends(groups: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Where to cut the running total ``upto`` of ``groups`` (with each group's
    ``number``) so that the largest shard is as small as possible."""
    known: dict[int, int] = {}
    areas = [(0, total)]
    while total:
        width = max(1, -(-sum(b - a for a, b in areas) // CELLS))
        inside = F.lit(False)
        for a, b in areas:
            inside = inside | F.col("upto").between(a, b)
        end = F.struct("upto", "number")
        for row in groups.where(inside).groupBy(F.floor(F.col("upto") / width)).agg(F.min(end).alias("a"), F.max(end).alias("b")).collect():
            known.update({row["a"]["upto"]: row["a"]["number"], row["b"]["upto"]: row["b"]["number"]})
        cuts = Cuts(known, shards)
        least = max(-(-total // shards), largest)
        low, high = (cuts.smallest(least, total, hopeful) for hopeful in (True, False))
        if low == high:
            return cuts.cut(low, False)
        areas = [(a, b) for a, b in zip(cuts.cut(low, False), cuts.cut(high, True)) if a < b] or [(0, total)]
    return [0] * shards


def assign_shards(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text", row_bytes: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's bytes and ``row_bytes``; null texts count as empty.
    Shards are about equally large, equal texts share one, and ``slot`` numbers
    the rows of a shard from 0 without gaps. Repeated rows get slots of their
    own, and an empty table gives no rows.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(value) + row_bytes).cast("long").alias("size"), F.crc32(value.cast("binary")).alias("text_crc32"),
                                   F.xxhash64(value).alias("group"), F.pmod(F.xxhash64(F.col(doc_id)), F.lit(COPY_PARTS)).alias("part")))
    # A group's copies are split into parts, so that no task gets a whole hot group.
    parts = rows.groupBy("group", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    groups = parts.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    rest = groups.agg(F.sum("bytes")).first()[0] or 0
    own: list[int] = []
    leading = [tuple(r) for r in groups.select("bytes", "group").orderBy(F.desc("bytes"), "group").limit(shards).collect()]
    for size, group in leading:
        if len(own) + 1 < shards and size * (shards - len(own)) > rest:
            own.append(group)
            rest -= size
    largest = next((size for size, group in leading if group not in own), 0)

    area = F.shiftrightunsigned("group", 64 - ORDER_BITS).cast("int")
    for i, group in enumerate(own):
        area = F.when(F.col("group") == group, (1 << ORDER_BITS) + i).otherwise(area)
    parts = parts.withColumn("area", area)
    first_part = (F.row_number().over(Window.partitionBy("area", "group").orderBy("part")) == 1).cast("long")
    parts = parts.withColumn("lead", first_part)
    sums = {"upto": "bytes", "number": "lead", "rows_upto": "rows"}
    before = Window.orderBy("area").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2 ** ORDER_BITS areas and one for each shard.
    areas = parts.groupBy("area").agg(*[F.sum(v).alias(v) for v in sums.values()])
    areas = areas.select("area", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{k}_before") for k, v in sums.items()])
    running = Window.partitionBy("area").orderBy("group", "part")
    placed = parts.join(F.broadcast(areas), "area").select("area", "group", "part", "rows", *[(F.sum(v).over(running) + F.col(f"{k}_before")).alias(k) for k, v in sums.items()])
    placed = materialize(placed)
    ends = placed.where(F.col("area") < 1 << ORDER_BITS).groupBy("group").agg(F.max("upto").alias("upto"), F.max("number").alias("number"))
    cuts = shard_ends(materialize(ends), rest, largest, shards - len(own))

    shard = F.lit(0)
    for end in cuts[:-1]:
        shard = shard + (F.col("end") > end).cast("int")
    shard = F.when(F.col("area") < 1 << ORDER_BITS, shard).otherwise(F.col("area") - (1 << ORDER_BITS) + len(cuts))
    group_end = placed.groupBy("group", "area").agg(F.max("upto").alias("end")).select("group", shard.cast("int").alias("shard"))
    placed = placed.join(group_end, "group").withColumn("from_row", F.col("rows_upto") - F.col("rows"))
    start = placed.groupBy("shard").agg(F.min("from_row").alias("shard_from"))
    placed = placed.join(F.broadcast(start), "shard").select("group", "part", "shard", (F.col("from_row") - F.col("shard_from")).alias("first_slot"))
    order = Window.partitionBy("group", "part").orderBy("doc_id")
    return rows.withColumn("nth", F.row_number().over(order) - 1).join(placed, ["group", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).cast("long").alias("slot"))
