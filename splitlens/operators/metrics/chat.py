"""Chat and discovery metrics per (experiment, arm, day).

Entry-point and page filters are exact matches (case and spaces count); the
Explore tab is ``source = 'tag:Explore'`` by default. "New" users have their
earliest first visit on the row's day unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.numeric import round_ratio, round_ratio_int, rounded_units
from splitlens.operators.context import Analysis
from splitlens.operators.metrics.common import (ARM_DAY, big, chat_items, count_if, daily_arm, dbl,
                                                session_days, show_items, sum_if, user_arm,
                                                view_items, with_new_flag)

EXPLORE = "tag:Explore"


def _events_per_user_day(items: DataFrame, name: str = "n") -> DataFrame:
    """Distinct event ids per user-day (repeated rows count once) from a
    shared reduction's per-group counts ``e``."""
    return items.groupBy("user_id", "event_date").agg(F.sum("e").alias(name))


def click_rate(ctx: Analysis) -> DataFrame:
    """Bot clicks per card impression, counting clicks only on user-days that
    saw a card; new users here are first seen anywhere in the window."""
    att = with_new_flag(daily_arm(ctx, "first"), ctx, mode="window")
    shows = _events_per_user_day(show_items(ctx), "shows")
    clicks = _events_per_user_day(view_items(ctx), "clicks")
    joined = (att.join(shows, ["user_id", "event_date"])
              .join(clicks, ["user_id", "event_date"], "left")
              .withColumn("clicks", F.coalesce(F.col("clicks"), F.lit(0))))
    new = F.col("is_new")
    out = (joined.groupBy(*ARM_DAY)
           .agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"),
                sum_if(new, F.col("shows")).alias("new_shows"),
                sum_if(new, F.col("clicks")).alias("new_clicks")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("clicks"), F.col("shows"), 4).alias("click_ratio"),
                      big("clicks").alias("clicked_events"), big("shows").alias("showed_events"),
                      big("new_shows").alias("new_showed_events"),
                      big("new_clicks").alias("new_clicked_events"),
                      round_ratio(F.col("new_clicks"), F.col("new_shows"), 4)
                      .alias("new_user_click_ratio"))


def explore_start_chat_rate(ctx: Analysis, source: str = EXPLORE) -> DataFrame:
    """Share of users opening a bot from Explore who also chat from Explore
    the same day; a zero denominator gives 0."""
    att = with_new_flag(daily_arm(ctx, "lowest"), ctx)
    clicked = (view_items(ctx).where(F.col("source") == source)
               .select("user_id", "event_date").distinct())
    chatted = (chat_items(ctx).where(F.col("source") == source)
               .select("user_id", "event_date").distinct().withColumn("chat", F.lit(True)))
    joined = (att.join(clicked, ["user_id", "event_date"])
              .join(chatted, ["user_id", "event_date"], "left"))
    chat, new = F.coalesce(F.col("chat"), F.lit(False)), F.col("is_new")
    out = (joined.groupBy(*ARM_DAY)
           .agg(count_if(chat).alias("chat_users"), F.count(F.lit(1)).alias("clicked_users"),
                count_if(new).alias("new_clicked"), count_if(new & chat).alias("new_chat")))

    def rate(n, d):
        return F.coalesce(round_ratio(F.col(n), F.col(d), 4), F.lit(0.0))

    return out.select(*ARM_DAY, rate("chat_users", "clicked_users").alias("chat_start_rate"),
                      big("chat_users").alias("chat_users"),
                      big("clicked_users").alias("clicked_users"),
                      big("new_clicked").alias("new_clicked_users"),
                      big("new_chat").alias("new_chat_users"),
                      rate("new_chat", "new_clicked").alias("new_chat_start_rate"))


def _chat_depth(ctx: Analysis, source: str | None) -> DataFrame:
    """Explore chat counts per arm-day: rows, distinct events (E), users (U),
    bots (P), and E and U of new users."""
    att = ctx.reused(with_new_flag(daily_arm(ctx, "lowest"), ctx))
    chats = chat_items(ctx)
    if source is not None:
        chats = chats.where(F.col("source") == source)
    per_user = (chats.groupBy("user_id", "event_date")
                .agg(F.sum("rows").alias("rows"), F.sum("e").alias("e")))
    joined = att.join(per_user, ["user_id", "event_date"])
    new = F.col("is_new")
    counts = (joined.groupBy(*ARM_DAY)
              .agg(F.sum("rows").alias("rows"), F.sum("e").alias("e"),
                   F.count(F.lit(1)).alias("u"), sum_if(new, F.col("e")).alias("e_new"),
                   count_if(new).alias("u_new")))
    # Distinct bots per arm-day: reduce to (user, day, bot) first.
    bots = (chats.where(F.col("prompt_id").isNotNull())
            .select("user_id", "event_date", "prompt_id").distinct()
            .join(att.select("user_id", "event_date", "experiment_id", "variation_id"),
                  ["user_id", "event_date"])
            .groupBy(*ARM_DAY).agg(F.count_distinct("prompt_id").alias("p")))
    return (counts.join(bots, ARM_DAY, "left")
            .withColumn("p", F.coalesce(F.col("p"), F.lit(0))))


def avg_chat_rounds(ctx: Analysis, source: str | None = EXPLORE) -> DataFrame:
    """Chat depth per arm-day: messages per user, per bot and per user-bot,
    for all users and (with all users' bot count) for new users."""
    c = _chat_depth(ctx, source)
    e, u, p, en, un = (F.col(x) for x in ("e", "u", "p", "e_new", "u_new"))
    return c.select(*ARM_DAY, big("rows").alias("total_chat_rounds"), big("u").alias("unique_users"),
                    big("p").alias("chat_bots"),
                    round_ratio(e, u, 2).alias("chat_depth_user"),
                    round_ratio(e, p, 2).alias("chat_depth_bot"),
                    round_ratio_int(e, u * p, 4).alias("chat_depth_per_user_per_bot"),
                    round_ratio(en, un, 2).alias("chat_depth_user_new"),
                    round_ratio(en, p, 2).alias("chat_depth_bot_new"),
                    round_ratio_int(en, un * p, 4).alias("chat_depth_per_user_per_bot_new"))


def explore_avg_chat_rounds(ctx: Analysis, source: str | None = EXPLORE) -> DataFrame:
    """Narrow view of :func:`avg_chat_rounds`."""
    c = _chat_depth(ctx, source)
    e, u, p, en, un = (F.col(x) for x in ("e", "u", "p", "e_new", "u_new"))
    return c.select(*ARM_DAY, big("rows").alias("total_chat_rounds"), big("u").alias("unique_users"),
                    round_ratio(e, u, 2).alias("chat_depth_user"),
                    round_ratio(en, un, 2).alias("chat_depth_user_new"),
                    round_ratio_int(en, un * p, 4).alias("chat_depth_per_user_per_bot_new"))


def _distinct_items_per_user(ctx: Analysis, items: DataFrame, item: str, rule: str) -> DataFrame:
    att = with_new_flag(daily_arm(ctx, rule), ctx)
    per_user = (items.groupBy("user_id", "event_date")
                .agg(F.count_distinct(item).alias("items")))
    joined = att.join(per_user, ["user_id", "event_date"])
    new = F.col("is_new")
    out = (joined.groupBy(*ARM_DAY)
           .agg(F.sum("items").alias("click"), F.count(F.lit(1)).alias("users"),
                sum_if(new, F.col("items")).alias("new_click"), count_if(new).alias("new_users")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("click"), F.col("users"), 4).alias("avg_bot_clicked"),
                      big("click").alias("total_click"), big("users").alias("total_user"),
                      big("new_click").alias("new_user_total_click"),
                      big("new_users").alias("new_user_total_user"),
                      round_ratio(F.col("new_click"), F.col("new_users"), 4)
                      .alias("new_user_avg_bot_clicked"))


def first_chat_bot(ctx: Analysis) -> DataFrame:
    """Distinct bots chatted with per chatting user (any entry point)."""
    return _distinct_items_per_user(ctx, chat_items(ctx), "prompt_id", "first")


def avg_click_bots(ctx: Analysis) -> DataFrame:
    """Distinct bots viewed per viewing user (any entry point)."""
    return _distinct_items_per_user(ctx, view_items(ctx), "bot_id", "first")


def avg_time_spent(ctx: Analysis) -> DataFrame:
    """Minutes in the app per user with a session; each user-day's minutes
    are rounded to 2 places before summing."""
    att = with_new_flag(daily_arm(ctx, "lowest"), ctx)
    per_user = session_days(ctx)
    # Minutes in hundredths, rounded half up: exact integers from here on.
    per_user = per_user.withColumn("cmin", rounded_units(F.col("ms"), F.lit(60000), 2))
    joined = att.join(per_user, ["user_id", "event_date"])
    new = F.col("is_new")
    out = (joined.groupBy(*ARM_DAY)
           .agg(F.sum("cmin").alias("cmin"), F.count(F.lit(1)).alias("users"),
                sum_if(new, F.col("cmin")).alias("new_cmin"), count_if(new).alias("new_users")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("cmin"), F.col("users") * 100, 2)
                      .alias("avg_time_spent_minutes"),
                      (dbl("cmin") / F.lit(100.0)).alias("total_time_minutes"),
                      big("users").alias("unique_users"),
                      (dbl("new_cmin") / F.lit(100.0)).alias("new_user_total_time_minutes"),
                      big("new_users").alias("new_user_count"),
                      round_ratio(F.col("new_cmin"), F.col("new_users") * 100, 2)
                      .alias("new_user_avg_time_spent_minutes"))


def explore_click_rate(ctx: Analysis, source: str = EXPLORE, page: str = "home",
                       tab: str = "Explore", after_exposure: bool = False) -> DataFrame:
    """Explore clicks per Explore card impression of every ever-assigned user,
    for every day of the window and every arm with attributed users.

    By default a user's events count from the window start, even before their
    first exposure; ``after_exposure`` counts only events on or after the
    user's earliest exposure day (the per-user counts of users stay as they
    are)."""
    rule = "first_date_with_day" if after_exposure else "first_date"
    att = ctx.reused(with_new_flag(user_arm(ctx, rule), ctx, mode="window"))
    sizes = (att.groupBy("experiment_id", "variation_id", "start_date", "end_date")
             .agg(F.count(F.lit(1)).alias("users"), count_if(F.col("is_new")).alias("new_users")))
    # Arms x days of the window: arms are few and windows are short.
    spine = sizes.withColumn("event_date",
                             F.explode(F.sequence(F.col("start_date"), F.col("end_date"))))
    shows = _events_per_user_day(
        show_items(ctx).where((F.col("current_page") == page) & (F.col("tab_name") == tab)),
        "shows")
    clicks = _events_per_user_day(view_items(ctx).where(F.col("source") == source), "clicks")
    # Shows and clicks only add up per arm-day, so they are stacked rather
    # than full-joined: one shuffle fewer, and users in no experiment drop
    # out at the single join below.
    zero = F.lit(0).cast("long")
    acts = (shows.select("user_id", "event_date", "shows", zero.alias("clicks"))
            .unionByName(clicks.select("user_id", "event_date", zero.alias("shows"), "clicks")))
    joined = att.join(acts, "user_id").where(
        F.col("event_date").between(F.col("start_date"), F.col("end_date")))
    if after_exposure:
        joined = joined.where(F.col("event_date") >= F.col("exposed_on"))
    new = F.col("is_new")
    daily = (joined.groupBy(*ARM_DAY)
             .agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"),
                  sum_if(new, F.col("shows")).alias("new_shows"),
                  sum_if(new, F.col("clicks")).alias("new_clicks")))
    out = spine.join(daily, ARM_DAY, "left").na.fill(0, ["shows", "clicks", "new_shows",
                                                         "new_clicks"])
    return out.select(*ARM_DAY,
                      round_ratio(F.col("clicks"), F.col("shows"), 4).alias("click_rate"),
                      big("clicks").alias("total_clicks"), big("shows").alias("total_shows"),
                      big("users").alias("show_users"),
                      round_ratio(F.col("shows"), F.col("users"), 4).alias("avg_shows_per_user"),
                      big("new_users").alias("new_user_show_users"),
                      round_ratio(F.col("new_shows"), F.col("new_users"), 4)
                      .alias("avg_shows_per_new_user"),
                      round_ratio(F.col("new_clicks"), F.col("new_shows"), 4)
                      .alias("click_rate_new_user"))


def show_click_rate(ctx: Analysis) -> DataFrame:
    """:func:`explore_click_rate` without the two event totals."""
    return explore_click_rate(ctx).drop("total_clicks", "total_shows")
