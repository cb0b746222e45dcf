"""A stored table of what each user did in each experiment phase.

It is the base for questions that no report answers: one row per phase and user,
with their arm, segment and activity before and after exposure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.operators import attribution as A
from splitlens.operators.metrics.common import active_days, chat_items, events, first_days, session_days
from splitlens.plans.exposed_users import WINDOW, daily_revenue, exposed_users, with_segment
from splitlens.plans.phases import PHASE, Phases

COUNTS = ["active_days", "minutes", "messages", "bots", "orders", "revenue", "active_days_before", "messages_before", "revenue_before"]


def phase_users(phases: Phases, days_before: int = 28) -> DataFrame:
    """One row per phase and user; counts run from the day of exposure to the
    phase's end, those named ``_before`` over the ``days_before`` days before it.
    Users without activity have zeros."""
    ctx = phases.ctx.starting(days_before)
    users = with_segment(exposed_users(phases), phases).join(first_days(ctx), "user_id", "left")
    chats = chat_items(ctx)
    orders = events(ctx, "purchases").where(F.col("type").isin(*A.PAID_TYPES)).groupBy("user_id", "event_date").agg(F.count_distinct("order_id").alias("orders"))
    acts = (active_days(ctx).where("alive").select("user_id", "event_date", F.lit(1).alias("active"))
            .unionByName(session_days(ctx), allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
            .unionByName(chats.groupBy("user_id", "event_date").agg(F.sum("e").alias("sent")), allowMissingColumns=True)
            .unionByName(daily_revenue(phases, days_before), allowMissingColumns=True))
    span = users.select(WINDOW, "user_id", "exposed_on", "end_date")
    after = F.col("event_date") >= F.col("exposed_on")

    def total(name: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(name)))

    near = F.col("event_date").between(F.date_sub("exposed_on", days_before), F.col("end_date"))
    done = span.join(acts, "user_id").where(near).groupBy(WINDOW, "user_id").agg(
        total("active", after).alias("active_days"), (total("ms", after) / 60000).alias("minutes"), total("sent", after).alias("messages"),
        total("orders", after).alias("orders"), total("revenue", after).cast("double").alias("revenue"),
        total("active", ~after).alias("active_days_before"), total("sent", ~after).alias("messages_before"), total("revenue", ~after).cast("double").alias("revenue_before"))
    bots = chats.where(F.col("prompt_id").isNotNull()).select("user_id", "event_date", "prompt_id").distinct()
    bots = span.join(bots, "user_id").where(near & after).groupBy(WINDOW, "user_id").agg(F.count_distinct("prompt_id").alias("bots"))
    rows = users.join(done, [WINDOW, "user_id"], "left").join(bots, [WINDOW, "user_id"], "left").na.fill(0, COUNTS)
    return phases.named(rows).select(
        *PHASE, "user_id", "variation_id", F.col("exposed_on").alias("exposure_date"), (F.size("arms") > 1).alias("multi_arm"),
        F.coalesce(F.col("first_day") == F.col("exposed_on"), F.lit(False)).alias("is_new"), "platform", "country", *COUNTS)


def store_phase_users(phases: Phases, path: str) -> DataFrame:
    """Replace the table at ``path``, with a folder per phase, and return it."""
    rows = phase_users(phases)
    rows.repartition(*PHASE, F.pmod(F.xxhash64("user_id"), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*PHASE).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
