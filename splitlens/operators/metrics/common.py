"""Shared building blocks of the metric builders.

Every metric works at three grains:

1. events are reduced to one row per user-day (or per user-day-item when a
   distinct count across users is needed) *before* any join, so a user with a
   huge event stream contributes one row per day to the shuffle that follows;
2. that reduced table is joined to the attribution on user (and day); where
   several metrics share them, both are stored parted by user, so that the joins
   move no rows;
3. the result is aggregated per experiment, arm and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.operators import attribution as A
from splitlens.operators.context import MAX_LOOKAHEAD_DAYS, Analysis
from splitlens.runtime import parted_by

ARM_DAY = ["experiment_id", "variation_id", "event_date"]
PAID_TYPES = A.PAID_TYPES
MONEY = "decimal(28,6)"


def windows(ctx: Analysis) -> DataFrame:
    return ctx.bcast_windows()


def attach_window(df: DataFrame, ctx: Analysis) -> DataFrame:
    return df.join(ctx.bcast_windows(), "experiment_id")


def in_window(col: str = "event_date") -> Column:
    return F.col(col).between(F.col("start_date"), F.col("end_date"))


def daily_arm(ctx: Analysis, rule: str) -> DataFrame:
    """Daily attribution restricted to window days, with the window attached.

    ``rule`` is one of ``first`` (earliest timestamp of the day), ``last``
    (latest timestamp), ``lowest`` (lowest arm), ``all`` (every arm exposed).
    An analysis of several metrics also keeps each user's ``first_day``, which
    many of them need, with the rules of one arm a day.
    """
    builders = {
        "first": A.assign_daily_first,
        "last": A.assign_daily_last,
        "lowest": A.assign_daily_lowest,
        "all": A.assign_daily_all,
    }

    def build(assign):
        # Only days inside a window are kept below, so the scan is cut to them.
        asg = ctx.exposures().where(F.col("event_date").between(F.lit(ctx.first_day), F.lit(ctx.last_day)))
        return attach_window(assign(asg, ctx.windows), ctx).where(in_window())

    if ctx.shared and rule != "all":
        every = ctx.memo("daily rules", lambda: build(A.assign_daily_rules).join(first_days(ctx), "user_id", "left"))
        return _by_rule(every, rule, "event_date", "first_day")
    return ctx.memo(("daily", rule), lambda: build(builders[rule]))


def _by_rule(arms: DataFrame, rule: str, *more: str) -> DataFrame:
    """The attribution by one ``rule`` from a table with a column per rule."""
    return arms.where(F.col(rule).isNotNull()).select(
        "experiment_id", "user_id", F.col(rule).alias("variation_id"), *more, "start_date", "end_date")


def user_arm(ctx: Analysis, rule: str) -> DataFrame:
    """Per-user attribution over all history, with the window attached.

    ``first`` (earliest timestamp; ``first_with_ts`` adds it as ``first_ts``),
    ``first_date`` (earliest day; ``first_date_with_day`` adds it as
    ``exposed_on``),
    ``last_date`` (latest day, even after the window).
    """
    builders = {
        "first": lambda a, w: A.assign_first(a, w),
        "first_with_ts": lambda a, w: A.assign_first(a, w, with_first_ts=True),
        "first_date": lambda a, w: A.assign_first_date(a, w),
        "first_date_with_day": lambda a, w: A.assign_first_date(a, w, with_first_day=True),
        "last_date": lambda a, w: A.assign_last_date(a, w),
        "first_date_to_end": lambda a, w: A.assign_first_date(a, w, until=F.col("end_date")),
        "first_date_in_window": lambda a, w: A.assign_first_date(
            a, w, since=F.col("start_date"), until=F.col("end_date")),
        "first_before_day2": lambda a, w: A.assign_first(
            a, w, before=F.date_add(F.col("start_date"), 1).cast("timestamp_ntz")),
    }

    def build():
        asg = ctx.exposures()
        return attach_window(builders[rule](asg, ctx.windows), ctx)

    if ctx.shared and not rule.startswith(("first_with", "first_date_with")):
        every = ctx.memo("user rules", lambda: attach_window(A.assign_user_rules(ctx.exposures(), ctx.windows), ctx))
        return _by_rule(every, rule)
    return ctx.memo(("user", rule), build)


def first_days(ctx: Analysis) -> DataFrame:
    """Per user, the day of the earliest first visit."""
    return ctx.log_memo("first_days",
                        lambda: A.first_visit_days(ctx.sources.table("first_visits")))


def with_first_day(df: DataFrame, ctx: Analysis) -> DataFrame:
    """Add ``first_day`` (NULL without a first visit) unless ``df`` has it."""
    return df if "first_day" in df.columns else df.join(first_days(ctx), "user_id", "left")


def with_new_flag(df: DataFrame, ctx: Analysis, mode: str = "day") -> DataFrame:
    """Add ``is_new`` (see :func:`attribution.flag_new_users`)."""
    out = with_first_day(df, ctx)
    if mode == "day":
        flag = F.col("first_day") == F.col("event_date")
    else:
        flag = F.col("first_day").between(F.col("start_date"), F.col("end_date"))
    return out.withColumn("is_new", F.coalesce(flag, F.lit(False))).drop("first_day")


def events(ctx: Analysis, name: str, lookahead_days: int = 0) -> DataFrame:
    """Rows of an event table with a user, cut to the analysed date range."""
    return ctx.by_user(ctx.scan(name, lookahead_days).where(F.col("user_id").isNotNull()))


def paid_orders(ctx: Analysis, lookahead_days: int = 0, types=PAID_TYPES) -> DataFrame:
    return events(ctx, "purchases", lookahead_days).where(F.col("type").isin(*types))


def user_days(ctx: Analysis, name: str, lookahead_days: int = 0) -> DataFrame:
    """Distinct (user_id, event_date) of an event table."""
    return events(ctx, name, lookahead_days).select("user_id", "event_date").distinct()


# ------------------------------------------------ shared event reductions
#
# Several metrics read the same large event table. Each table is reduced once
# per analysis to the coarsest grain that still answers every one of them, so
# a shared analysis (a category or full report) materialises the reduction and
# scans each large table once instead of once per metric. A single metric
# reads the same reduction lazily: its filters on grouping columns (a method,
# an entry point, a page, a date bound) are pushed below the aggregate to the
# parquet scan. Event ids are counted distinct within each group; every id
# belongs to exactly one group (repeated rows are copies), so summing the
# per-group counts gives distinct ids per user-day.

def chat_items(ctx: Analysis) -> DataFrame:
    """``chat_sends`` per (user_id, event_date, prompt_id, source, method):
    ``rows`` (rows, repeats included) and ``e`` (distinct event ids)."""
    def build():
        key = ["user_id", "event_date", "prompt_id", "source", "method"]
        sent = ctx.scan("chat_sends").where(F.col("user_id").isNotNull())
        if ctx.shared:
            # Events are counted by user and day before a user's days come together,
            # as a load-test account may have sent a tenth of all messages.
            sent = parted_by(sent, "user_id", "event_date")
        return (sent.groupBy(*key, "event_id").agg(F.count("event_id").alias("rows"))
                .groupBy(*key).agg(F.sum("rows").alias("rows"), F.count("event_id").alias("e")))
    return ctx.log_memo(("items", "chat_sends"), build)


def view_items(ctx: Analysis) -> DataFrame:
    """``bot_views`` per (user_id, event_date, bot_id, source): distinct event
    ids ``e``."""
    def build():
        return (events(ctx, "bot_views").groupBy("user_id", "event_date", "bot_id", "source")
                .agg(F.count_distinct("event_id").alias("e")))
    return ctx.log_memo(("items", "bot_views"), build)


def show_items(ctx: Analysis) -> DataFrame:
    """``card_shows`` per (user_id, event_date, current_page, tab_name):
    distinct event ids ``e``."""
    def build():
        return (events(ctx, "card_shows")
                .groupBy("user_id", "event_date", "current_page", "tab_name")
                .agg(F.count_distinct("event_id").alias("e")))
    return ctx.log_memo(("items", "card_shows"), build)


def session_days(ctx: Analysis) -> DataFrame:
    """``sessions`` per (user_id, event_date): ``ms``, the summed duration
    (NULL durations add 0)."""
    def build():
        return (events(ctx, "sessions").groupBy("user_id", "event_date")
                .agg(F.coalesce(F.sum("duration"), F.lit(0)).alias("ms")))
    return ctx.log_memo(("items", "sessions"), build)


def active_days(ctx: Analysis, lookahead_days: int = 0) -> DataFrame:
    """``active_users`` per (user_id, event_date) up to the last window day
    plus ``lookahead_days``: ``alive`` when a row of the day has
    ``keep_alive_flag = 1``.

    The shared reduction covers the longest look-ahead of the standard metrics
    or a longer one that is asked for; each caller cuts it to its own range.
    """
    reach = max(MAX_LOOKAHEAD_DAYS, lookahead_days)

    def build():
        return (events(ctx, "active_users", reach)
                .groupBy("user_id", F.col("active_date").alias("event_date"))
                .agg(F.coalesce(F.max(F.col("keep_alive_flag") == 1), F.lit(False))
                     .alias("alive")))
    end = ctx.last_day + dt.timedelta(days=lookahead_days)
    return ctx.log_memo(("items", "active_users", reach), build).where(F.col("event_date") <= F.lit(end))


def revenue_days(ctx: Analysis) -> DataFrame:
    """Revenue per (user_id, event_date) from orders and ads."""
    def build():
        rows = (ctx.scan(name).where(F.col("user_id").isNotNull()) for name in ("purchases", "ad_impressions"))
        return A.user_day_revenue(*rows).select("user_id", "event_date", "total_revenue")
    return ctx.log_memo(("items", "revenue"), build)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def money_sum(col: Column) -> Column:
    """Exact decimal sum where NULL adds 0 (0 over no rows)."""
    return F.coalesce(F.sum(col.cast(MONEY)), F.lit(0).cast(MONEY))


def dbl(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("double")


def big(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("long")
