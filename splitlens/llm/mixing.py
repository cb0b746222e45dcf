"""Mixing sources to target weights by hierarchical budgeting.

Sources hang in a tree, for example domain, language, source. A token budget is
handed down from the root by weight. A node that cannot use its share leaves
the rest to its siblings; only what a whole branch cannot use goes back to the
branches beside it. Each leaf then takes its budget as a prefix of its
documents in a seeded order, with a new order in every epoch. All steps use
DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.runtime import materialize

ORDER_BITS = 12


def words_in(text: Column) -> Column:
    """Tokens as white-space separated words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``given`` among its ``nodes`` by ``weight``, none
    above its ``capacity``, as ``budget``.

    In the order in which nodes fill up, ``level`` is the budget per weight if
    all nodes before this one are full; the true level is the highest of them.
    """
    family = Window.partitionBy(*parent)
    filling = family.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")), "name")
    full = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(weights > 0, (F.col("given") - full) / weights).otherwise(0.0)
    return nodes.withColumn("level", level).withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * F.greatest(F.max("level").over(family), F.lit(0.0)))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], total: float, epochs: int) -> DataFrame:
    """``tokens`` and ``budget`` of every leaf. ``weights`` has a weight for a
    node's path, such as ``"web/en"``; the others weigh 1."""
    table = F.create_map(*[F.lit(x) for pair in {**weights, "": 1.0}.items() for x in pair])
    given = leaves.select(F.lit("").alias("root")).distinct().withColumn("budget", F.lit(float(total)))
    for depth in range(1, len(levels) + 1):
        parent, path = ["root", *levels[:depth - 1]], F.concat_ws("/", *levels[:depth])
        nodes = leaves.withColumn("root", F.lit("")).groupBy(*parent, levels[depth - 1]).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumns({"capacity": F.col("tokens") * epochs, "weight": F.coalesce(table[path], F.lit(1.0)), "name": F.col(levels[depth - 1])})
        nodes = nodes.join(given.select(*parent, F.col("budget").alias("given")), parent)
        given = share_out(nodes, parent)
    return given.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], share: float = 1.0, epochs: int = 2,
                seed: int = 1, carry: Sequence[str] = ("doc_id",), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the ``carry`` columns), the ``levels``, ``tokens`` and ``epoch``
    for every document chosen, once for each epoch that uses it.

    ``share`` is the budget as a share of all tokens, and no document is used
    more than ``epochs`` times. A leaf's last document may exceed its budget by
    a part of itself. Null levels count as ``""``, rows without tokens are
    taken with the first document after them, repeated rows go together, and
    an empty table gives no rows.
    """
    names = list(levels)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()],
                       F.xxhash64(F.col(doc_id), F.lit(seed)).alias("draw"), words_in(F.col(text)).alias("tokens"))
    known = materialize(rows.drop("row"))
    leaves = materialize(known.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = leaf_budgets(leaves, names, weights, total, epochs).withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int"))
    plan = materialize(plan.withColumn("left", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))).drop("tokens", "budget"))

    # The order of the epoch that is used in part. Totals of a leaf's areas
    # show in which area its prefix ends; only that one is added up by row.
    place = F.xxhash64("draw", "whole")
    area = F.shiftrightunsigned(place, 64 - ORDER_BITS)
    placed = known.join(plan, names).select(*names, "left", "tokens", F.shiftrightunsigned(place, 1).alias("place"), area.alias("area"))
    totals = placed.groupBy(*names, "left", "area").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("area").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = totals.withColumn("before", before).where(F.col("before") < F.col("left")).groupBy(*names).agg(F.max_by(F.struct("area", "before"), "area").alias("last"))
    ending = placed.join(materialize(last), names).where(F.col("area") == F.col("last.area"))
    earlier = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    until = ending.withColumn("earlier", earlier + F.col("last.before")).where(F.col("earlier") < F.col("left")).groupBy(*names).agg(F.max("place").alias("until"))
    plan = materialize(plan.join(until, names, "left").select(*names, "whole", F.coalesce("until", F.lit(-1)).alias("until")))

    times = F.col("whole") + (F.shiftrightunsigned(place, 1) <= F.col("until")).cast("int")
    used = rows.join(plan, names).withColumn("times", times).where("times > 0")
    return used.select("row", *names, "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
