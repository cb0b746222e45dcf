"""Engagement metrics: actions per acting user, per (experiment, arm, day).

All six share one shape: ``total_<key>`` distinct actions, ``unique_<key>_users``
users who acted, and ``<key>_ratio`` = r4(total / users), 0 without users. The
denominator is users who did the action, not all assigned users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.numeric import round_ratio
from splitlens.operators.context import Analysis
from splitlens.operators.metrics.common import (ARM_DAY, big, chat_items, daily_arm, events,
                                                in_window, user_arm)


def _acting(ctx: Analysis, key: str, per_user_day: DataFrame, att: DataFrame,
            by_day: bool) -> DataFrame:
    on = ["user_id", "event_date"] if by_day else ["user_id"]
    joined = att.join(per_user_day, on)
    if not by_day:
        joined = joined.where(in_window())
    out = (joined.groupBy(*ARM_DAY)
           .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users")))
    ratio = F.coalesce(round_ratio(F.col("n"), F.col("users"), 4), F.lit(0.0))
    return out.select(*ARM_DAY, big("n").alias(f"total_{key}"),
                      big("users").alias(f"unique_{key}_users"), ratio.alias(f"{key}_ratio"))


def _distinct_ids(df: DataFrame, col: str = "event_id") -> DataFrame:
    """Distinct non-NULL ``col`` values per user-day, keeping user-days whose
    rows all have a NULL ``col`` (with 0)."""
    return (df.groupBy("user_id", "event_date").agg(F.count_distinct(col).alias("n")))


def _chat_method(ctx: Analysis, method: str) -> DataFrame:
    """Distinct messages of one method per user-day, from the shared chat
    reduction."""
    return (chat_items(ctx).where(F.col("method") == method)
            .groupBy("user_id", "event_date").agg(F.sum("e").alias("n")))


def _app_action(ctx: Analysis, action: str) -> DataFrame:
    return _distinct_ids(events(ctx, "app_actions").where(F.col("action") == action))


def continue_(ctx: Analysis) -> DataFrame:
    """'continue' messages; arm of the day's earliest exposure."""
    return _acting(ctx, "continue", _chat_method(ctx, "continue"), daily_arm(ctx, "first"), True)


def conversation_reset(ctx: Analysis) -> DataFrame:
    """Conversation resets; arm of the day's latest exposure."""
    return _acting(ctx, "conversation_reset", _app_action(ctx, "conversation_reset"),
                   daily_arm(ctx, "last"), True)


def edit(ctx: Analysis) -> DataFrame:
    """Edited messages; lowest arm of the day."""
    return _acting(ctx, "edit", _chat_method(ctx, "edit"), daily_arm(ctx, "lowest"), True)


def follow(ctx: Analysis) -> DataFrame:
    """Bot follows; arm of the latest exposure day over all history."""
    return _acting(ctx, "follow", _app_action(ctx, "bot_follow"), user_arm(ctx, "last_date"),
                   False)


def new_conversation(ctx: Analysis) -> DataFrame:
    """Conversations with a message that day (new or not); a user exposed in
    two arms that day counts in both."""
    att = daily_arm(ctx, "all")
    users = chat_items(ctx).select("user_id", "event_date").distinct()
    convs = (events(ctx, "chat_sends").where(F.col("conversation_id").isNotNull())
             .select("user_id", "event_date", "conversation_id").distinct())
    base = ctx.reused(att.select("experiment_id", "variation_id", "user_id", "event_date"))
    n_users = (base.join(users, ["user_id", "event_date"]).groupBy(*ARM_DAY)
               .agg(F.count(F.lit(1)).alias("users")))
    n_convs = (base.join(convs, ["user_id", "event_date"]).groupBy(*ARM_DAY)
               .agg(F.count_distinct("conversation_id").alias("n")))
    out = n_users.join(n_convs, ARM_DAY, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    ratio = F.coalesce(round_ratio(F.col("n"), F.col("users"), 4), F.lit(0.0))
    return out.select(*ARM_DAY, big("n").alias("total_new_conversation"),
                      big("users").alias("unique_new_conversation_users"),
                      ratio.alias("new_conversation_ratio"))


def regen(ctx: Analysis) -> DataFrame:
    """Regenerated replies; arm of the latest exposure day over all history."""
    return _acting(ctx, "regen", _chat_method(ctx, "regenerate"), user_arm(ctx, "last_date"),
                   False)
