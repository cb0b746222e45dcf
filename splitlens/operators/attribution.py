"""Attribution: which arm each user (or user-day) belongs to.

Every rule is a grouped aggregate keyed by experiment and user (and day where
the rule is daily). Picking "the arm of the earliest exposure" is written as
``min(struct(order_key, arm))``, so ties go to the lowest arm in string order.
Every aggregate is combined map-side before the shuffle: a user with a huge
exposure log (a load-test account, say) costs one partial row per task, not
one task holding all of its rows. Rules over all history first reduce the log
to one row per user and arm with a hash aggregate, so the raw log is never
sorted.

Inputs are the exposure log ``assignments`` and the broadcast ``windows``; only
experiments named in ``windows`` (matched exactly, case and spaces count) are
attributed. Rows with a NULL user, NULL arm, or (for timestamp rules) NULL
timestamp are ignored; an empty user id is an ordinary id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["experiment_id", "user_id"]
DAY_KEY = ["experiment_id", "user_id", "event_date"]
DAILY_COLUMNS = ["experiment_id", "user_id", "variation_id", "event_date"]
EPOCH_NTZ = "1970-01-01 00:00:00"


def scoped(assignments: DataFrame, windows: DataFrame, need_ts: bool = False) -> DataFrame:
    """Exposure rows of the windowed experiments with ``start_date`` and
    ``end_date`` attached.

    Where several windows analyse one experiment, each has an ``experiment_id``
    of its own and names the experiment of the log in ``logged_as``; a row then
    appears once per window, under the window's id.
    """
    rows = assignments.where(F.col("user_id").isNotNull() & F.col("variation_id").isNotNull())
    if need_ts:
        rows = rows.where(F.col("timestamp_assigned").isNotNull())
    if "logged_as" in windows.columns:
        return (rows.withColumnRenamed("experiment_id", "logged_as")
                .join(F.broadcast(windows), "logged_as").drop("logged_as"))
    return rows.join(F.broadcast(windows), "experiment_id")


INDEX_KEY = ["experiment_id", "user_id", "variation_id", "event_date", "assigned_date"]


def exposure_index(assignments: DataFrame) -> DataFrame:
    """One row per experiment, user, arm, log day and day of exposure
    (``assigned_date``), with the first and last timestamp; both are NULL, like
    the day, for exposures without a timestamp. Rows without a user or arm are
    left out."""
    ts = F.col("timestamp_assigned")
    return (assignments.where(F.col("user_id").isNotNull() & F.col("variation_id").isNotNull())
            .withColumn("assigned_date", F.to_date(ts)).groupBy(*INDEX_KEY)
            .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))


def merged_index(parts: DataFrame) -> DataFrame:
    """One index from the rows of several."""
    return parts.groupBy(*INDEX_KEY).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def log_of(index: DataFrame) -> DataFrame:
    """An exposure log with the first and last exposure of each index row. Every
    rule of this module gives the same answer on it as on the whole log, since
    rules bound timestamps by whole days and pick the first or last."""
    ends = F.array_distinct(F.array("first_ts", "last_ts"))
    return index.select(*INDEX_KEY[:4], F.explode(ends).alias("timestamp_assigned"))


def compact_log(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """The exposure log of the windowed experiments, cut to the rows that
    attribution needs."""
    name = "logged_as" if "logged_as" in windows.columns else "experiment_id"
    named = windows.select(F.col(name).alias("experiment_id")).distinct()
    return log_of(exposure_index(assignments.join(F.broadcast(named), "experiment_id", "left_semi")))


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), ts)


def _pick(rows: DataFrame, keys: list[str], order: Column, order_as: str | None = None,
          per_arm_first: bool = True) -> DataFrame:
    """Per ``keys``, the arm with the smallest ``order`` (ties: lowest arm),
    with that smallest order value as column ``order_as`` when named.

    With ``per_arm_first`` the exposure log is first reduced to one row per
    key and arm with a hash aggregate of the (fixed-width) order value,
    combined map-side without a sort; the struct minimum, which Spark can
    only aggregate by sorting, then runs on those few rows per user. The
    minimum over arms of (smallest order in the arm, arm) equals the minimum
    over all rows. Rules keyed by day skip it: a user has few exposures per
    day and arm, so the extra shuffle would move almost as many rows as it
    saves sorting.
    """
    if per_arm_first:
        rows = (rows.groupBy(*keys, "variation_id").agg(F.min(order).alias("o")))
        order = F.col("o")
    best = F.min(F.struct(order.alias("o"), F.col("variation_id").alias("v"))).alias("best")
    out = rows.groupBy(*keys).agg(best)
    extra = [F.col("best.o").alias(order_as)] if order_as else []
    return out.select(*keys, F.col("best.v").alias("variation_id"), *extra)


def assign_first(assignments: DataFrame, windows: DataFrame,
                 before: Column | None = None, with_first_ts: bool = False) -> DataFrame:
    """Per user, the arm of the earliest ``timestamp_assigned`` over all
    history (or over rows with a timestamp before ``before``); with
    ``with_first_ts`` that earliest timestamp too, as ``first_ts``."""
    rows = scoped(assignments, windows, need_ts=True)
    if before is not None:
        rows = rows.where(F.col("timestamp_assigned") < before)
    return _pick(rows, KEY, F.col("timestamp_assigned"),
                 order_as="first_ts" if with_first_ts else None)


def assign_first_date(assignments: DataFrame, windows: DataFrame,
                      since: Column | None = None, until: Column | None = None,
                      with_first_day: bool = False) -> DataFrame:
    """Per user, the arm of the earliest exposure day, optionally only over
    rows with ``since <= event_date <= until``; with ``with_first_day`` that
    day too, as ``exposed_on``."""
    rows = scoped(assignments, windows)
    if since is not None:
        rows = rows.where(F.col("event_date") >= since)
    if until is not None:
        rows = rows.where(F.col("event_date") <= until)
    return _pick(rows, KEY, F.col("event_date"),
                 order_as="exposed_on" if with_first_day else None)


def assign_last_date(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """Per user, the arm of the latest exposure day over all history, even
    days after the window."""
    rows = scoped(assignments, windows)
    return _pick(rows, KEY, -F.unix_date(F.col("event_date")))


def assign_daily_first(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """Per user and exposure day, the arm of that day's earliest exposure."""
    rows = scoped(assignments, windows, need_ts=True)
    return _pick(rows, DAY_KEY, F.col("timestamp_assigned"),
                 per_arm_first=False).select(*DAILY_COLUMNS)


def assign_daily_last(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """Per user and exposure day, the arm of that day's latest exposure."""
    rows = scoped(assignments, windows, need_ts=True)
    return _pick(rows, DAY_KEY, -_micros(F.col("timestamp_assigned")),
                 per_arm_first=False).select(*DAILY_COLUMNS)


def assign_daily_lowest(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """Per user and exposure day, the lowest arm exposed that day."""
    rows = scoped(assignments, windows)
    return (rows.groupBy(*DAY_KEY).agg(F.min("variation_id").alias("variation_id"))
            .select(*DAILY_COLUMNS))


def _lowest(order: Column, every: bool = False) -> Column:
    """The arm with the smallest ``order``; rows without one count only with
    ``every``, and then come first."""
    picked = F.struct(order.alias("o"), F.col("variation_id").alias("v"))
    return F.min(picked if every else F.when(order.isNotNull(), picked))["v"]


def assign_daily_rules(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """The arms of :func:`assign_daily_first`, :func:`assign_daily_last` and
    :func:`assign_daily_lowest` as columns ``first``, ``last`` and ``lowest``, from
    one pass; NULL where a rule has no row for the user and day."""
    ts = F.col("timestamp_assigned")
    return (scoped(assignments, windows).groupBy(*DAY_KEY)
            .agg(_lowest(ts).alias("first"), _lowest(-_micros(ts)).alias("last"), F.min("variation_id").alias("lowest")))


def assign_user_rules(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """Each user's arm by every rule over all history, from one pass: ``first``,
    ``first_date`` and ``last_date`` as the functions named so give it; the first
    day's arm of the days up to the window's end (``first_date_to_end``) or inside
    the window (``first_date_in_window``), and the first arm before the window's
    second day (``first_before_day2``). NULL where a rule has no row for the user."""
    ts, day = F.col("timestamp_assigned"), F.col("event_date")
    start, end = F.col("start_date"), F.col("end_date")
    orders = {
        "first": ts,
        "first_date": day,
        "last_date": -F.unix_date(day),
        "first_date_to_end": F.when(day <= end, day),
        "first_date_in_window": F.when(day.between(start, end), day),
        "first_before_day2": F.when(ts < F.date_add(start, 1).cast("timestamp_ntz"), ts),
    }
    per_arm = (scoped(assignments, windows).groupBy(*KEY, "variation_id")
               .agg(*[F.min(order).alias(rule) for rule, order in orders.items()]))
    return per_arm.groupBy(*KEY).agg(*[_lowest(F.col(rule), every=rule in ("first_date", "last_date")).alias(rule) for rule in orders])


def assign_arm_exposure(assignments: DataFrame, windows: DataFrame) -> DataFrame:
    """Per user and arm, the first exposure between the window's first day
    00:00:00 and last day 23:59:59; a user may be in several arms."""
    rows = scoped(assignments, windows, need_ts=True)
    lo = F.col("start_date").cast("timestamp_ntz")
    hi = F.date_add(F.col("end_date"), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    rows = rows.where((F.col("timestamp_assigned") >= lo) & (F.col("timestamp_assigned") <= hi))
    return (rows.groupBy("experiment_id", "user_id", "variation_id")
            .agg(F.min("timestamp_assigned").alias("first_ts"))
            .withColumn("first_date", F.to_date("first_ts")))


def assign_daily_all(assignments: DataFrame, windows: DataFrame,
                     in_window: bool = False) -> DataFrame:
    """Every distinct (user, arm, day) exposure; with ``in_window`` only days
    inside the window."""
    rows = scoped(assignments, windows)
    if in_window:
        rows = rows.where(F.col("event_date").between(F.col("start_date"), F.col("end_date")))
    return rows.select(*DAILY_COLUMNS).distinct()


def first_visit_days(first_visits: DataFrame) -> DataFrame:
    """Per user, the date of the earliest non-NULL first visit."""
    return (first_visits.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.to_date(F.min("first_visit_date")).alias("first_day"))
            .where(F.col("first_day").isNotNull()))


def flag_new_users(rows: DataFrame, first_visits: DataFrame, mode: str = "day",
                   windows: DataFrame | None = None) -> DataFrame:
    """Add ``is_new`` to attributed user-day rows.

    ``mode='day'``: the user's first visit falls on the row's day.
    ``mode='window'``: it falls anywhere in the row's window (``windows`` is
    joined by experiment when the rows do not carry ``start_date``).
    Users with no first visit are not new. Rows are kept one for one.
    """
    firsts = first_visit_days(first_visits)
    out = rows.join(firsts, "user_id", "left")
    if mode == "day":
        flag = F.col("first_day") == F.col("event_date")
    elif mode == "window":
        if "start_date" not in rows.columns:
            if windows is None:
                raise ValueError("window mode needs windows")
            out = out.join(F.broadcast(windows.select("experiment_id", "start_date", "end_date")),
                           "experiment_id", "left")
        flag = F.col("first_day").between(F.col("start_date"), F.col("end_date"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.withColumn("is_new", F.coalesce(flag, F.lit(False))).drop("first_day")


PAID_TYPES = ("subscription", "currency")


def user_day_revenue(purchases: DataFrame, ad_impressions: DataFrame) -> DataFrame:
    """Subscription, currency and ad revenue per user-day (missing parts 0).

    Only paid kinds count (type exactly 'subscription' or 'currency'); repeated
    rows count each time and NULL revenue adds 0. Sums are exact decimals.
    """
    money = "decimal(28,6)"
    paid = (purchases.where(F.col("user_id").isNotNull() & F.col("type").isin(*PAID_TYPES))
            .select("user_id", "event_date",
                    F.when(F.col("type") == "subscription", F.col("revenue"))
                    .cast(money).alias("sub"),
                    F.when(F.col("type") == "currency", F.col("revenue"))
                    .cast(money).alias("cur"),
                    F.lit(None).cast(money).alias("ad")))
    ads = (ad_impressions.where(F.col("user_id").isNotNull())
           .select("user_id", "event_date",
                   F.lit(None).cast(money).alias("sub"),
                   F.lit(None).cast(money).alias("cur"),
                   F.col("ad_revenue").cast(money).alias("ad")))
    zero = F.lit(0).cast(money)
    out = (paid.unionByName(ads).groupBy("user_id", "event_date")
           .agg(F.coalesce(F.sum("sub"), zero).alias("subscribe_revenue"),
                F.coalesce(F.sum("cur"), zero).alias("currency_revenue"),
                F.coalesce(F.sum("ad"), zero).alias("ad_revenue")))
    return out.withColumn("total_revenue", F.col("subscribe_revenue")
                          + F.col("currency_revenue") + F.col("ad_revenue"))
