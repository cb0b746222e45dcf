"""How large and long an experiment must be to show a change."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.operators import attribution as A
from splitlens.sources.tables import Sources

MEASURES = ["active_days", "minutes", "messages", "payer", "revenue"]
# Normal quantiles of a two-sided 5% test plus 80% power.
REACH = 2.801585


def experiment_size_plan(sources: Sources, as_of: dt.date | None = None, arms: int = 2, most_weeks: int = 8) -> DataFrame:
    """Smallest relative change that an experiment of one to ``most_weeks`` weeks
    could detect, per measure, if users behave as in the weeks up to ``as_of``
    (default: the latest active day).

    The users of a period are those active in it; one without sessions, messages
    or payments counts with zeros. ``detectable_change`` is NULL where the mean is
    0 or there are fewer than two users.
    """
    if as_of is None:
        as_of = sources.table("active_users").agg(F.max("active_date")).first()[0] or dt.date(1970, 1, 1)
    start = as_of - dt.timedelta(days=7 * most_weeks - 1)

    def week(day: str):
        """How many weeks a period that ends with ``as_of`` needs to hold the day."""
        return (F.floor(F.datediff(F.lit(as_of), F.col(day)) / 7) + 1).cast("int").alias("week")

    def rows(name: str) -> DataFrame:
        return sources.scan(name, start, as_of).where(F.col("user_id") != "")

    # Each table becomes a few rows per user and week. What must be counted once
    # counts in the latest week that holds it, which is in every longer period.
    active = rows("active_users").select("user_id", "active_date").distinct().groupBy("user_id", week("active_date")).agg(F.count("*").alias("active_days"))
    spent = rows("sessions").groupBy("user_id", week("event_date")).agg(F.sum("duration").alias("ms"))
    sent = (rows("chat_sends").where(F.col("event_id").isNotNull()).groupBy("user_id", "event_id").agg(F.max("event_date").alias("day"))
            .groupBy("user_id", week("day")).agg(F.count("*").alias("messages")))
    paid = rows("purchases").where(F.col("type").isin(*A.PAID_TYPES)).select("user_id", week("event_date"), F.lit(1).alias("payer")).distinct()
    money = A.user_day_revenue(rows("purchases"), rows("ad_impressions")).groupBy("user_id", week("event_date")).agg(F.sum("total_revenue").alias("revenue"))
    acts = active
    for part in (spent, sent, paid, money):
        acts = acts.unionByName(part, allowMissingColumns=True)

    def period(weeks: int):
        total = lambda name, how=F.sum: F.coalesce(how(F.when(F.col("week") <= weeks, F.col(name))), F.lit(0))
        return F.struct(F.lit(weeks).alias("weeks"), total("active_days").cast("double").alias("active_days"), (total("ms") / 60000).alias("minutes"),
                        total("messages").cast("double").alias("messages"), total("payer", F.max).cast("double").alias("payer"), total("revenue").cast("double").alias("revenue"))

    users = acts.groupBy("user_id").agg(F.array(*[period(w) for w in range(1, most_weeks + 1)]).alias("p")).select(F.explode("p").alias("p")).select("p.*")
    found = users.where("active_days > 0").groupBy("weeks").agg(F.count("*").alias("users"), *[f(m).alias(f"{m}_{n}") for m in MEASURES for n, f in (("mean", F.avg), ("std", F.stddev_samp))])
    every = sources.spark.range(1, most_weeks + 1).select(F.col("id").cast("int").alias("weeks")).join(found, "weeks", "left").na.fill(0, ["users"])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_mean").alias("mean"), F.col(f"{m}_std").alias("std")) for m in MEASURES]))
    change = F.lit(REACH * math.sqrt(2 * arms)) * F.col("std") / F.sqrt("users") / F.abs("mean")
    return every.select("weeks", "users", each.alias("m")).select("weeks", "m.measure", "users", "m.mean", "m.std").withColumn(
        "detectable_change", F.when((F.col("mean") != 0) & (F.col("users") > 1), change))
