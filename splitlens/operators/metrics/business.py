"""Revenue and conversion metrics per (experiment, arm, day).

Paid orders are ``purchases`` rows of type exactly 'subscription' or
'currency'; repeated rows count each time and NULL revenue adds 0. Ratios are
rounded half up with exact integer arithmetic (``functions.numeric``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.numeric import WIDE, round_ratio, round_ratio_int, unscaled
from splitlens.operators import attribution as A
from splitlens.operators.context import Analysis
from splitlens.operators.metrics.common import (ARM_DAY, MONEY, big, count_if, daily_arm, dbl,
                                                events, in_window, money_sum, paid_orders,
                                                session_days, user_arm, with_first_day)


def _order_days(ctx: Analysis, lookahead_days: int = 0, types=A.PAID_TYPES) -> DataFrame:
    """Paid orders reduced to (user_id, order_date): revenue sum and row count."""
    return (paid_orders(ctx, lookahead_days, types)
            .groupBy("user_id", F.col("event_date").alias("order_date"))
            .agg(money_sum(F.col("revenue")).alias("rev"), F.count(F.lit(1)).alias("cnt")))


def aov(ctx: Analysis) -> DataFrame:
    """Average order value per arm-day for users from their first in-window
    exposure to that arm onward; a user in two arms counts in both."""
    ts = F.col("timestamp_assigned")
    inside = (ts >= F.lit(str(ctx.first_day)).cast("timestamp_ntz")) & (ts < F.lit(str(ctx.last_day + dt.timedelta(days=1))).cast("timestamp_ntz"))
    exposure = A.assign_arm_exposure(ctx.exposures().where(inside), ctx.windows)
    exposure = exposure.join(ctx.bcast_windows(), "experiment_id")
    orders = _order_days(ctx)
    joined = (exposure.join(orders, "user_id")
              .where(F.col("order_date").between(F.col("start_date"), F.col("end_date"))
                     & (F.col("order_date") >= F.col("first_date"))))
    out = (joined.groupBy("experiment_id", "variation_id", F.col("order_date").alias("event_date"))
           .agg(F.sum("rev").alias("rev"), F.sum("cnt").alias("cnt")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("rev"), F.col("cnt"), 2, num_scale=6).alias("aov"),
                      dbl("rev").alias("total_revenue"),
                      big("cnt").alias("total_order_cnt"))


def arpu(ctx: Analysis) -> DataFrame:
    """Revenue per active user; the day's whole-app ad revenue is shared
    among arms by their share of the experiment's active users."""
    att = daily_arm(ctx, "lowest")
    sess = session_days(ctx).select("user_id", "event_date", F.lit(True).alias("active"))
    orders = _order_days(ctx).withColumnRenamed("order_date", "event_date")
    per_user = (att.join(sess, ["user_id", "event_date"], "left")
                .join(orders, ["user_id", "event_date"], "left"))
    arm_day = (per_user.groupBy(*ARM_DAY)
               .agg(count_if(F.col("active")).alias("active_users"),
                    money_sum(F.col("rev")).alias("purchase_revenue")))
    # One row per day: bounded by the calendar, so broadcasting it is safe.
    ads = (ctx.scan("ad_impressions").groupBy("event_date")
           .agg(money_sum(F.col("ad_revenue")).alias("ad_day")))
    arm_day = arm_day.where(F.col("active_users") > 0)
    per_day = Window.partitionBy("experiment_id", "event_date")
    out = (arm_day.withColumn("exp_active", F.sum("active_users").over(per_day))
           .join(F.broadcast(ads), "event_date", "left")
           .withColumn("ad_day", F.coalesce(F.col("ad_day"), F.lit(0).cast(MONEY))))
    a, t = F.col("active_users"), F.col("exp_active")
    # arpu = (P + A*a/T) / a = (P*T + A*a) / (T*a), all in millionths.
    x = unscaled(F.col("purchase_revenue"), 6) * t + unscaled(F.col("ad_day"), 6) * a
    y = F.lit(10 ** 6).cast(WIDE) * t * a
    total = dbl("purchase_revenue") + dbl("ad_day") * a / t
    return out.select(*ARM_DAY, round_ratio_int(x, y, 4).alias("arpu"),
                      total.alias("total_revenue"), big("active_users").alias("active_users"))


def arppu(ctx: Analysis) -> DataFrame:
    """Revenue per paying user, each user in the arm of their latest exposure
    day; active users are those with a paid order row that day."""
    att = user_arm(ctx, "last_date")
    orders = (paid_orders(ctx).groupBy("user_id", "event_date")
              .agg(money_sum(F.when(F.col("type") == "subscription", F.col("revenue")))
                   .alias("sub"),
                   money_sum(F.when(F.col("type") == "currency", F.col("revenue")))
                   .alias("cur")))
    joined = att.join(orders, "user_id").where(in_window())
    out = (joined.groupBy(*ARM_DAY)
           .agg(F.count(F.lit(1)).alias("active_users"),
                count_if((F.col("sub") + F.col("cur")) > 0).alias("paying_users"),
                F.sum(F.col("sub") + F.col("cur")).alias("rev"),
                F.sum("sub").alias("sub"), F.sum("cur").alias("cur")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("rev"), F.col("paying_users"), 4, num_scale=6)
                      .alias("arppu"),
                      dbl("rev").alias("total_revenue"),
                      dbl("sub").alias("total_subscribe_revenue"),
                      dbl("cur").alias("total_order_revenue"),
                      big("active_users").alias("active_users"),
                      big("paying_users").alias("paying_users"))


def payment_rate_all(ctx: Analysis) -> DataFrame:
    """Share of active (session that day) attributed users with a paid order."""
    att = daily_arm(ctx, "lowest")
    sess = session_days(ctx).select("user_id", "event_date")
    payers = (paid_orders(ctx).select("user_id", "event_date").distinct()
              .withColumn("paid", F.lit(True)))
    joined = (att.join(sess, ["user_id", "event_date"], "left_semi")
              .join(payers, ["user_id", "event_date"], "left"))
    out = (joined.groupBy(*ARM_DAY)
           .agg(count_if(F.col("paid")).alias("paying_users"),
                F.count(F.lit(1)).alias("active_users")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("paying_users"), F.col("active_users"), 4)
                      .alias("payment_rate_all"),
                      big("paying_users").alias("paying_users"),
                      big("active_users").alias("active_users"))


def payment_rate_new(ctx: Analysis, first_days_only: bool = True) -> DataFrame:
    """Share of new users (a first visit that day) exposed that day who pay
    the same day; with ``first_days_only`` payers count only for the window's
    first four days."""
    exposed = daily_arm(ctx, "all")
    new_days = (ctx.by_user(ctx.sources.table("first_visits"))
                .where(F.col("user_id").isNotNull() & F.col("first_visit_date").isNotNull())
                .select("user_id", F.to_date("first_visit_date").alias("event_date"))
                .distinct())
    payers = (paid_orders(ctx).select("user_id", "event_date").distinct()
              .withColumn("paid", F.lit(True)))
    joined = (exposed.join(new_days, ["user_id", "event_date"], "left_semi")
              .join(payers, ["user_id", "event_date"], "left"))
    counted = F.col("paid")
    if first_days_only:
        counted = counted & (F.col("event_date") <= F.date_add(F.col("start_date"), 3))
    out = (joined.groupBy(*ARM_DAY)
           .agg(count_if(counted).alias("pay_user_day1"), F.count(F.lit(1)).alias("dnu")))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("pay_user_day1"), F.col("dnu"), 4).alias("pay_rate_day1"),
                      big("pay_user_day1").alias("pay_user_day1"), big("dnu").alias("dnu"))


def _new_day_orders(ctx: Analysis, types) -> DataFrame:
    """Orders of each day's new-user cohort on [d, d+1] and [d, d+3]."""
    att = daily_arm(ctx, "lowest")
    cohort = with_first_day(att, ctx).where(F.col("first_day") == F.col("event_date"))
    orders = _order_days(ctx, lookahead_days=3, types=types)
    joined = (cohort.join(orders, "user_id")
              .where(F.col("order_date").between(F.col("event_date"),
                                                 F.date_add(F.col("event_date"), 3))))
    day1 = F.col("order_date") <= F.date_add(F.col("event_date"), 1)
    zero = F.lit(0).cast(MONEY)
    return (joined.groupBy(*ARM_DAY)
            .agg(F.coalesce(F.sum(F.when(day1, F.col("rev"))), zero).alias("rev1"),
                 F.coalesce(F.sum(F.when(day1, F.col("cnt"))), F.lit(0)).alias("cnt1"),
                 F.sum("rev").alias("rev3"), F.sum("cnt").alias("cnt3")))


def aov_new_day(ctx: Analysis) -> DataFrame:
    """Average order value of each day's new users over their first two and
    first four days (which may pass the window's end)."""
    out = _new_day_orders(ctx, A.PAID_TYPES)
    return out.select(*ARM_DAY,
                      round_ratio(F.col("rev1"), F.col("cnt1"), 2, num_scale=6).alias("aov_day1"),
                      dbl("rev1").alias("revenue_day1"), big("cnt1").alias("order_cnt_day1"),
                      round_ratio(F.col("rev3"), F.col("cnt3"), 2, num_scale=6).alias("aov_day3"),
                      dbl("rev3").alias("revenue_day3"), big("cnt3").alias("order_cnt_day3"))


def subscribe_new_day_aov(ctx: Analysis) -> DataFrame:
    """As :func:`aov_new_day` with subscription orders only."""
    out = _new_day_orders(ctx, ("subscription",))
    return out.select(*ARM_DAY,
                      round_ratio(F.col("rev1"), F.col("cnt1"), 2, num_scale=6)
                      .alias("aov_subscribe_day1"),
                      dbl("rev1").alias("subscribe_revenue_day1"),
                      big("cnt1").alias("subscribe_order_cnt_day1"),
                      round_ratio(F.col("rev3"), F.col("cnt3"), 2, num_scale=6)
                      .alias("aov_subscribe_day3"),
                      dbl("rev3").alias("subscribe_revenue_day3"),
                      big("cnt3").alias("subscribe_order_cnt_day3"))


# Store notification types: subscription starts and cancels per store.
APPLE_STARTS = ("SUBSCRIBED", "DID_RENEW")
APPLE_CANCELS = ("DID_CHANGE_RENEWAL_STATUS",)
GOOGLE_STARTS = ("4", "2")
GOOGLE_CANCELS = ("3",)


def _notice(apple: tuple[str, ...], google: tuple[str, ...]) -> Column:
    store, kind = F.col("store"), F.col("notification_type")
    return ((store == "apple") & kind.isin(*apple)) | ((store == "google") & kind.isin(*google))


def start_notice() -> Column:
    """Whether a store notice starts a subscription."""
    return _notice(APPLE_STARTS, GOOGLE_STARTS)


def cancel_notice() -> Column:
    """Whether a store notice cancels a subscription."""
    return _notice(APPLE_CANCELS, GOOGLE_CANCELS)


def cancel_sub_day(ctx: Analysis, horizon_days: int = 0) -> DataFrame:
    """Share of subscribers starting on d who cancel, per arm, day and the
    user's country that day (from ``active_users``).

    With the default ``horizon_days=0`` only cancels dated d match; a larger
    horizon matches cancels on [d, d + horizon_days].
    """
    att = daily_arm(ctx, "lowest")
    notices = (ctx.by_user(ctx.scan("store_notices", lookahead_days=horizon_days))
               .withColumn("event_date", F.to_date("sub_date")))
    starts = (notices.where(start_notice() & (F.col("event_date") <= F.lit(ctx.last_day)))
              .select("user_id", "order_id", "event_date").distinct())
    cancels = (notices.where(cancel_notice())
               .select("user_id", "order_id", F.col("event_date").alias("cancel_date"))
               .distinct())
    matched = starts.join(cancels, ["user_id", "order_id"], "left")
    hit = F.col("cancel_date").between(F.col("event_date"),
                                       F.date_add(F.col("event_date"), horizon_days))
    starters = (matched.groupBy("user_id", "event_date")
                .agg(F.max(F.coalesce(hit, F.lit(False))).alias("cancelled")))
    geo = (events(ctx, "active_users").where(F.col("country").isNotNull())
           .select("user_id", F.col("active_date").alias("event_date"), "country").distinct())
    joined = (att.join(starters, ["user_id", "event_date"])
              .join(geo, ["user_id", "event_date"]))
    out = (joined.groupBy(*ARM_DAY, "country")
           .agg(count_if(F.col("cancelled")).alias("unsub"), F.count(F.lit(1)).alias("subs")))
    return out.select(*ARM_DAY, "country",
                      round_ratio(F.col("unsub"), F.col("subs"), 4).alias("unsub_rate_day3"),
                      big("unsub").alias("unsub_in3d"), big("subs").alias("total_subs"))


def payer_ltv(ctx: Analysis) -> DataFrame:
    """Revenue per payer and purchase rate among purchasers per arm-day;
    revenue sums distinct (user, amount) pairs of paid rows."""
    att = daily_arm(ctx, "lowest")
    rows = events(ctx, "purchases")
    paid = F.col("type").isin(*A.PAID_TYPES)
    buyers = (rows.groupBy("user_id", "event_date")
              .agg(F.max(F.coalesce(paid, F.lit(False))).alias("payer")))
    pair_rev = (rows.where(paid).select("user_id", "event_date", "revenue").distinct()
                .groupBy("user_id", "event_date").agg(money_sum(F.col("revenue")).alias("rev")))
    joined = (att.join(buyers, ["user_id", "event_date"])
              .join(pair_rev, ["user_id", "event_date"], "left"))
    out = (joined.groupBy(*ARM_DAY)
           .agg(F.count(F.lit(1)).alias("users"), count_if(F.col("payer")).alias("payers"),
                money_sum(F.col("rev")).alias("rev")))
    ltv = round_ratio(F.col("rev"), F.col("payers"), 4, num_scale=6)
    return out.select(*ARM_DAY, big("users").alias("total_users"), big("users").alias("all_users"),
                      big("payers").alias("paying_users"), dbl("rev").alias("revenue"),
                      ltv.alias("LTV_experiment"), ltv.alias("LTV7"),
                      round_ratio(F.col("payers"), F.col("users"), 4).alias("purchase_rate"))
