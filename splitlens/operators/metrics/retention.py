"""Retention, cumulative and fixed-cohort metrics.

Retention looks past the window's end (up to ``d + 15``), so its scans are
extended by the look-ahead. Running totals never join users x days: each user
is counted once on the day they enter (first active, first session), daily
counts are summed with a running window over the arm's few days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.numeric import round_ratio, round_ratio_int
from splitlens.operators import attribution as A
from splitlens.operators.context import Analysis
from splitlens.operators.metrics.common import (ARM_DAY, MONEY, active_days, big, count_if, dbl,
                                                in_window, revenue_days, session_days, user_arm)

RETENTION_DAYS = (1, 3, 7, 15)


def _real_user(col: str = "user_id") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def _retained_days(ctx: Analysis, lookahead: int) -> DataFrame:
    """Distinct (user_id, event_date) with a ``keep_alive_flag = 1`` row."""
    return (active_days(ctx, lookahead).where(_real_user() & F.col("alive"))
            .select("user_id", "event_date"))


def _retention(ctx: Analysis, base: DataFrame, n: int, base_name: str,
               data_end=None) -> DataFrame:
    alive = _retained_days(ctx, n)
    later = (alive.withColumnRenamed("event_date", "back_date")
             .withColumn("back", F.lit(True)))
    joined = (base.withColumn("back_date", F.date_add(F.col("event_date"), n))
              .join(later, ["user_id", "back_date"], "left"))
    out = (joined.groupBy(*ARM_DAY)
           .agg(count_if(F.col("back")).alias("kept"), F.count(F.lit(1)).alias("base")))
    rate, kept = round_ratio(F.col("kept"), F.col("base"), 4), big("kept")
    if data_end is not None:
        # Day d + n lies past the data: not yet observable, so unknown.
        mature = F.date_add(F.col("event_date"), n) <= F.lit(data_end).cast("date")
        rate, kept = F.when(mature, rate), F.when(mature, kept)
    return out.select(*ARM_DAY, rate.alias(f"d{n}_retention_rate"),
                      kept.alias(f"d{n}_retained_users"), big("base").alias(base_name))


def _first_arm(ctx: Analysis, after_exposure: bool = False) -> DataFrame:
    """Arm of each user's earliest exposure; with ``after_exposure`` also
    ``exposed_on``, the day of that exposure."""
    if after_exposure:
        return (user_arm(ctx, "first_with_ts").where(_real_user())
                .withColumn("exposed_on", F.to_date("first_ts")).drop("first_ts"))
    return user_arm(ctx, "first").where(_real_user())


def _since_exposure(after_exposure: bool) -> Column:
    return F.col("event_date") >= F.col("exposed_on") if after_exposure else F.lit(True)


def all_retention(ctx: Analysis, n: int, after_exposure: bool = False,
                  data_end=None) -> DataFrame:
    """Day-n retention of users active (flag 1) on d, per arm and day.

    By default a user's active days count from the window start even before
    their first exposure, and a day whose d + n lies past the data reads as
    not retained. ``after_exposure`` counts only days on or after the user's
    first exposure; ``data_end`` (the last day with data) makes the rate and
    retained count NULL where d + n is after it.
    """
    base = (_first_arm(ctx, after_exposure).join(_retained_days(ctx, 0), "user_id")
            .where(in_window() & _since_exposure(after_exposure))
            .select("experiment_id", "variation_id", "user_id", "event_date"))
    return _retention(ctx, base, n, "active_users", data_end)


def new_retention(ctx: Analysis, n: int, after_exposure: bool = False,
                  data_end=None) -> DataFrame:
    """Day-n retention of users whose first visit falls on d (options as in
    :func:`all_retention`)."""
    firsts = A.first_visit_days(ctx.by_user(ctx.sources.table("first_visits")).where(_real_user()))
    base = (_first_arm(ctx, after_exposure).join(firsts, "user_id")
            .withColumnRenamed("first_day", "event_date")
            .where(in_window() & _since_exposure(after_exposure))
            .select("experiment_id", "variation_id", "user_id", "event_date"))
    return _retention(ctx, base, n, "new_users", data_end)


def _running(df: DataFrame, cols: list[str]) -> DataFrame:
    """Running sums of ``cols`` per (experiment, arm) in date order."""
    w = (Window.partitionBy("experiment_id", "variation_id").orderBy("event_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in cols:
        df = df.withColumn(c, F.sum(c).over(w))
    return df


def cumulative_retention(ctx: Analysis) -> DataFrame:
    """Share of attributed users seen so far (first active day, clamped to
    the window start) who have come back on a second distinct day.

    All logged activity counts, so an experiment's rows do not depend on the
    windows of others in the same analysis."""
    days = (ctx.by_user(ctx.sources.table("active_users")).where(_real_user() & F.col("active_date").isNotNull())
            .select("user_id", F.col("active_date").alias("d")).distinct())
    # Two earliest active days per user; the rank filter lets Spark keep only
    # two rows per user before the shuffle.
    rn = F.row_number().over(Window.partitionBy("user_id").orderBy("d"))
    firsts = (days.withColumn("rn", rn).where(F.col("rn") <= 2)
              .groupBy("user_id")
              .agg(F.min("d").alias("f1"),
                   F.max(F.when(F.col("rn") == 2, F.col("d"))).alias("f2")))
    users = _first_arm(ctx).join(firsts, "user_id")
    s = F.col("start_date")
    users = ctx.reused(users.withColumn("f1", F.greatest("f1", s))
                       .withColumn("f2", F.when(F.col("f2").isNotNull(), F.greatest("f2", s))))
    reg = (users.groupBy("experiment_id", "variation_id", F.col("f1").alias("event_date"))
           .agg(F.count(F.lit(1)).alias("reg")))
    ret = (users.where(F.col("f2").isNotNull())
           .groupBy("experiment_id", "variation_id", F.col("f2").alias("event_date"))
           .agg(F.count(F.lit(1)).alias("ret")))
    arms = users.select("experiment_id", "variation_id", "start_date", "end_date").distinct()
    spine = arms.withColumn("event_date", F.explode(F.sequence(F.col("start_date"),
                                                               F.col("end_date"))))
    daily = (spine.join(reg, ARM_DAY, "left").join(ret, ARM_DAY, "left")
             .na.fill(0, ["reg", "ret"]))
    out = _running(daily, ["reg", "ret"])
    return out.select(*ARM_DAY,
                      round_ratio(F.col("ret"), F.col("reg"), 4).alias("cumulative_retention_rate"),
                      big("ret").alias("cumulative_retained_users"),
                      big("reg").alias("cumulative_registered_users"))


def _first_session_counts(joined: DataFrame) -> DataFrame:
    """Users per (experiment, arm, day of their first in-window session)."""
    return (joined.groupBy("experiment_id", "variation_id", "user_id")
            .agg(F.min("event_date").alias("event_date"))
            .groupBy(*ARM_DAY).agg(F.count(F.lit(1)).alias("new_users")))


def cumulative_ltv(ctx: Analysis) -> DataFrame:
    """Running revenue per user with a session so far in the window; revenue
    counts only on user-days with a session."""
    att = user_arm(ctx, "first_date_to_end")
    sess = session_days(ctx).select("user_id", "event_date")
    joined = ctx.reused(att.join(sess, "user_id").where(in_window())
                        .join(revenue_days(ctx), ["user_id", "event_date"], "left"))
    daily = (joined.groupBy(*ARM_DAY)
             .agg(F.coalesce(F.sum("total_revenue"), F.lit(0).cast(MONEY)).alias("rev")))
    daily = (daily.join(_first_session_counts(joined), ARM_DAY, "left")
             .na.fill(0, ["new_users"]))
    out = _running(daily, ["rev", "new_users"])
    return out.select(*ARM_DAY,
                      round_ratio(F.col("rev"), F.col("new_users"), 4, num_scale=6)
                      .alias("cumulative_ltv"),
                      dbl("rev").alias("cumulative_revenue"), big("new_users").alias("cumulative_users"))


def cumulative_lt(ctx: Analysis) -> DataFrame:
    """Running minutes in the app per user seen so far in the window."""
    att = user_arm(ctx, "first_date_in_window")
    sess = session_days(ctx)
    joined = ctx.reused(att.join(sess, "user_id").where(in_window()))
    daily = joined.groupBy(*ARM_DAY).agg(F.sum("ms").alias("ms"))
    daily = (daily.join(_first_session_counts(joined), ARM_DAY, "left")
             .na.fill(0, ["new_users"]))
    out = _running(daily, ["ms", "new_users"])
    return out.select(*ARM_DAY,
                      round_ratio_int(F.col("ms"), F.col("new_users") * 60000, 2)
                      .alias("cumulative_lt"),
                      (dbl("ms") / F.lit(60000.0)).alias("cumulative_time_minutes"),
                      big("new_users").alias("cumulative_users"))


def _cohort_columns(df: DataFrame) -> list[Column]:
    return [F.col("experiment_id"), F.col("variation_id"), F.col("event_date"),
            F.col("start_date").alias("register_date"),
            F.datediff(F.col("event_date"), F.col("start_date")).cast("int").alias("cohort_day")]


def cohort_arpu(ctx: Analysis) -> DataFrame:
    """Running revenue per member of the cohort assigned by the end of the
    window's first day, on each day a member has revenue rows."""
    cohort = ctx.reused(user_arm(ctx, "first_before_day2"))
    sizes = (cohort.groupBy("experiment_id", "variation_id")
             .agg(F.count(F.lit(1)).alias("members")))
    joined = cohort.join(revenue_days(ctx), "user_id").where(in_window())
    daily = (joined.groupBy(*ARM_DAY, "start_date")
             .agg(F.sum("total_revenue").alias("rev")))
    out = _running(daily, ["rev"]).join(sizes, ["experiment_id", "variation_id"])
    return out.select(*_cohort_columns(out),
                      round_ratio(F.col("rev"), F.col("members"), 4, num_scale=6).alias("ltv"),
                      dbl("rev").alias("total_revenue"), big("members").alias("active_users"))


def _first_day_cohort(ctx: Analysis) -> DataFrame:
    """Users active (any flag) on the window's first day, in their earliest
    exposure's arm."""
    active = (active_days(ctx).where(_real_user())
              .select("user_id", F.col("event_date").alias("d")))
    return ctx.reused(_first_arm(ctx).join(active, "user_id")
                      .where(F.col("d") == F.col("start_date")).drop("d"))


def cohort_retention_heatmap(ctx: Analysis) -> DataFrame:
    """Share of the first-day cohort active on each day of the window."""
    cohort = _first_day_cohort(ctx)
    sizes = (cohort.groupBy("experiment_id", "variation_id")
             .agg(F.count(F.lit(1)).alias("members")))
    active = active_days(ctx).where(_real_user()).select("user_id", "event_date")
    daily = (cohort.join(active, "user_id").where(in_window())
             .groupBy(*ARM_DAY, "start_date").agg(F.count(F.lit(1)).alias("kept")))
    out = daily.join(sizes, ["experiment_id", "variation_id"])
    return out.select(*_cohort_columns(out),
                      round_ratio(F.col("kept"), F.col("members"), 4).alias("retention_rate"),
                      big("kept").alias("retained_users"), big("members").alias("new_users"))


def cohort_time_spent_heatmap(ctx: Analysis) -> DataFrame:
    """Minutes in the app per first-day cohort member with a session, per day
    of the window (unrounded)."""
    cohort = _first_day_cohort(ctx)
    sess = session_days(ctx).where(_real_user())
    daily = (cohort.join(sess, "user_id").where(in_window())
             .groupBy(*ARM_DAY, "start_date")
             .agg(F.sum("ms").alias("ms"), F.count(F.lit(1)).alias("users")))
    minutes = dbl("ms") / F.lit(60000.0)
    return daily.select(*_cohort_columns(daily), (minutes / F.col("users")).alias(
        "avg_time_spent_minutes"), minutes.alias("total_time_spent"), big("users").alias(
        "active_users"))
