"""Reports on the users of each experiment phase, counted from their exposure on.

A user belongs to the arm of their earliest exposure inside the phase (ties: the
lowest arm) and counts from that day, ``exposed_on``, to the phase's end. Event
tables are reduced to one row per user and day before they meet the users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.probability import chi_square_tail, normal_two_sided
from splitlens.operators import attribution as A
from splitlens.operators.metrics.chat import EXPLORE
from splitlens.operators.metrics.common import active_days, chat_items, events, session_days, show_items, view_items
from splitlens.plans.phases import PHASE, Phases
from splitlens.runtime import materialize

WINDOW = "experiment_id"
ARM = [WINDOW, "variation_id"]


def exposed_users(phases: Phases) -> DataFrame:
    """One row per phase and user: their arm, ``arms`` (all they were exposed
    to), ``exposed_on`` and the phase's ``end_date``."""
    ctx = phases.ctx
    exposure = A.assign_arm_exposure(ctx.exposures(), ctx.windows).where(F.col("user_id") != "")
    users = exposure.groupBy(WINDOW, "user_id").agg(F.min(F.struct("first_ts", "variation_id")).alias("first"), F.collect_list("variation_id").alias("arms"))
    users = users.select(WINDOW, "user_id", F.col("first.variation_id").alias("variation_id"), "arms", F.to_date("first.first_ts").alias("exposed_on"))
    return users.join(ctx.bcast_windows().select(WINDOW, "end_date"), WINDOW)


def exposure_health_report(phases: Phases) -> DataFrame:
    """Users per arm against an even split over the listed arms, with the
    chi-square test's p-value per phase, and users seen in several arms."""
    seen = exposed_users(phases).select(WINDOW, F.explode("arms").alias("arm"), "variation_id", F.size("arms").alias("n"))
    own = F.col("arm") == F.col("variation_id")
    seen = seen.groupBy(WINDOW, F.col("arm").alias("variation_id")).agg(F.count_if(own).alias("users"), F.count_if(own & (F.col("n") > 1)).alias("multi_arm_users"))
    listed = phases.table.select(F.col("window_id").alias(WINDOW), F.explode("listed_arms").alias("variation_id"), F.lit(True).alias("listed"))
    arms = listed.join(seen, ARM, "full").na.fill(0, ["users", "multi_arm_users"]).na.fill(False, ["listed"])
    phase = Window.partitionBy(WINDOW)
    chosen = F.when(F.col("listed"), F.col("users"))
    count, total = F.count(chosen).over(phase), F.sum(chosen).over(phase)
    arms = arms.withColumn("count", count).withColumn("total", total).withColumn("expected_users", F.when(F.col("listed"), F.col("total") / F.col("count")))
    gap = F.col("users") - F.col("expected_users")
    value = F.sum(F.when(F.col("expected_users") > 0, gap * gap / F.col("expected_users"))).over(phase)
    tested = (F.col("count") >= 2) & (F.col("total") > 0)
    p = F.when(tested, F.round(chi_square_tail(F.col("value"), F.col("count") - 1), 6))
    out = phases.named(arms.withColumn("value", value).withColumn("srm_p_value", p))
    return out.select(*PHASE, "variation_id", "listed", "users", "multi_arm_users", "expected_users", "srm_p_value")


def daily_revenue(phases: Phases, days_before: int = 0) -> DataFrame:
    """Revenue per user and day of all phases, from ``days_before`` earlier on."""
    ctx = phases.ctx
    start = ctx.first_day - dt.timedelta(days=days_before)
    tables = [ctx.sources.scan(name, start, ctx.last_day) for name in ("purchases", "ad_impressions")]
    return A.user_day_revenue(*tables).select("user_id", "event_date", F.col("total_revenue").alias("revenue"))


def revenue_significance_report(phases: Phases, days_before: int = 28) -> DataFrame:
    """Revenue per user of each arm against the phase's lowest arm.

    What users spent in the ``days_before`` days before exposure explains a part
    of what they spend afterwards; that part is taken out before the test, which
    narrows the interval and leaves the expected difference as it is.
    """
    day, since = F.col("r.event_date"), F.col("u.exposed_on")
    near = (F.col("u.user_id") == F.col("r.user_id")) & day.between(F.date_sub(since, days_before), F.col("u.end_date"))
    joined = exposed_users(phases).alias("u").join(daily_revenue(phases, days_before).alias("r"), near, "left")
    spent = lambda when: F.coalesce(F.sum(F.when(when, F.col("r.revenue"))), F.lit(0)).cast("double")
    users = materialize(joined.groupBy("u.experiment_id", "u.variation_id", "u.user_id").agg(spent(day >= since).alias("y"), spent(day < since).alias("p")))

    # First pass: how revenue follows earlier revenue. Second: what is left.
    slope = F.when(F.var_pop("p") > 0, F.covar_pop("p", "y") / F.var_pop("p")).otherwise(F.lit(0.0))
    trend = users.groupBy(WINDOW).agg(slope.alias("theta"), F.avg("p").alias("mean_p"))
    left = F.col("y") - F.col("theta") * (F.col("p") - F.col("mean_p"))
    arms = (users.join(F.broadcast(trend), WINDOW).withColumn("a", left).groupBy(*ARM, "theta")
            .agg(F.count("*").alias("users"), F.avg("y").alias("mean"), F.avg("a").alias("left"), F.var_samp("a").alias("variance")))
    control = arms.groupBy(WINDOW).agg(F.min(F.struct("variation_id", "users", "mean", "left", "variance")).alias("c"))
    error = F.sqrt(F.col("variance") / F.col("users") + F.col("c.variance") / F.col("c.users"))
    out = (arms.join(control, WINDOW).where(F.col("variation_id") != F.col("c.variation_id"))
           .withColumn("difference", F.col("left") - F.col("c.left")).withColumn("std_error", error))
    return phases.named(out).select(
        *PHASE, F.col("c.variation_id").alias("control_arm"), "variation_id", F.col("c.users").alias("control_users"), "users",
        F.col("c.mean").alias("control_mean"), "mean", "theta", "difference", "std_error",
        (F.col("difference") - 1.96 * F.col("std_error")).alias("ci_low"), (F.col("difference") + 1.96 * F.col("std_error")).alias("ci_high"),
        F.when(F.col("std_error") > 0, F.round(normal_two_sided(F.col("difference") / F.col("std_error")), 6)).alias("p_value"))


FUNNEL = ["exposed", "card_shown", "bot_opened", "chatted", "paid"]


def explore_funnel(phases: Phases) -> DataFrame:
    """How many users of each arm go from exposure to an Explore card, a bot's
    page, a chat with that bot and a payment, each on the same day as the step
    before or later.

    A step is taken as early as it can be, which never closes a way to a later
    step; only the bot's page keeps a date per bot, as the chat must be with it.
    """
    ctx = phases.ctx
    users = exposed_users(phases).select(*ARM, "user_id", "exposed_on", "end_date")
    who = [WINDOW, "user_id"]

    def reach(before: DataFrame, since: str, days: DataFrame, name: str, extra: list[str] = [], on: list[str] = ["user_id"]) -> DataFrame:
        """Earliest of the user's ``days`` between ``since`` and the phase's end."""
        found = before.join(days.withColumnRenamed("event_date", name), on).where(F.col(name).between(F.col(since), F.col("end_date")))
        return found.groupBy(*who, "end_date", *extra).agg(F.min(name).alias(name))

    card = (F.col("current_page") == "home") & (F.col("tab_name") == "Explore")
    cards = show_items(ctx).where(card).select("user_id", "event_date").distinct()
    views = view_items(ctx).where((F.col("source") == EXPLORE)).select("user_id", "event_date", "bot_id")
    chats = chat_items(ctx).where((F.col("source") == EXPLORE) & F.col("prompt_id").isNotNull()).select("user_id", "event_date", F.col("prompt_id").alias("bot_id")).distinct()
    orders = events(ctx, "purchases").where(F.col("type").isin(*A.PAID_TYPES)).select("user_id", "event_date").distinct()

    shown = reach(users, "exposed_on", cards, "shown_on")
    opened = materialize(reach(shown, "shown_on", views, "opened_on", ["bot_id"]))
    chatted = materialize(reach(opened, "opened_on", chats, "chatted_on", on=["user_id", "bot_id"]))
    paid = reach(chatted, "chatted_on", orders, "paid_on")
    # Users per step: each step's users are stacked, and counted in their arm.
    steps = None
    for step, reached in enumerate([users, shown, opened.select(*who).distinct(), chatted, paid], 1):
        part = reached.select(*who, F.lit(step).alias("step"))
        steps = part if steps is None else steps.unionByName(part)
    furthest = steps.groupBy(*who).agg(F.max("step").alias("furthest"))
    arms = users.select(*ARM, "user_id").join(furthest, who).groupBy(*ARM).agg(*[F.count_if(F.col("furthest") >= i).alias(f"n{i}") for i in range(1, 6)])
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"), F.col(f"n{i}").alias("users"), (F.col(f"n{i - 1}") if i > 1 else F.lit(None).cast("long")).alias("before")) for i, name in enumerate(FUNNEL, 1)])
    return phases.named(arms.select(*ARM, "n1", F.explode(rows).alias("s"))).select(
        *PHASE, "variation_id", "s.step", "s.step_name", "s.users",
        F.when(F.col("s.before") > 0, F.col("s.users") / F.col("s.before")).alias("step_rate"), (F.col("s.users") / F.col("n1")).alias("total_rate"))


def with_segment(users: DataFrame, phases: Phases) -> DataFrame:
    """``users`` with ``platform``, that of their earliest first visit, and
    ``country``, that of their latest active day up to exposure; either can be
    'unknown'."""
    ctx = phases.ctx
    visits = ctx.sources.table("first_visits").where(F.col("first_visit_date").isNotNull() & F.col("platform").isNotNull())
    platform = visits.groupBy("user_id").agg(F.min(F.struct("first_visit_date", "platform")).alias("v")).select("user_id", F.col("v.platform").alias("platform"))
    places = (ctx.sources.scan("active_users", None, ctx.last_day).where(F.col("country").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("user_id", "active_date").agg(F.min("country").alias("country")))
    country = (users.select(WINDOW, "user_id", "exposed_on").join(places, "user_id").where(F.col("active_date") <= F.col("exposed_on"))
               .groupBy(WINDOW, "user_id").agg(F.max_by("country", "active_date").alias("country")))
    return users.join(platform, "user_id", "left").join(country, [WINDOW, "user_id"], "left").na.fill("unknown", ["platform", "country"])


def segment_report(phases: Phases) -> DataFrame:
    """Users, activity, payers and revenue of each arm by platform and country,
    with subtotals, where the column that is summed up is NULL."""
    ctx = phases.ctx
    users = exposed_users(phases).select(*ARM, "user_id", "exposed_on", "end_date")

    # What users did on each day, one column a measure, stacked and joined once.
    paid = events(ctx, "purchases").where(F.col("type").isin(*A.PAID_TYPES)).select("user_id", "event_date").distinct()
    acts = (active_days(ctx).where("alive").select("user_id", "event_date", F.lit(1).alias("active"))
            .unionByName(session_days(ctx), allowMissingColumns=True)
            .unionByName(paid.withColumn("paid", F.lit(1)), allowMissingColumns=True)
            .unionByName(daily_revenue(phases), allowMissingColumns=True))
    done = (users.join(acts, "user_id").where(F.col("event_date").between(F.col("exposed_on"), F.col("end_date"))).groupBy(WINDOW, "user_id")
            .agg(F.count("active").alias("active_days"), F.sum("ms").alias("ms"), F.max("paid").alias("payer"), F.sum("revenue").alias("revenue")))
    rows = with_segment(users, phases).join(done, [WINDOW, "user_id"], "left")
    keys = [F.col(c) for c in (*ARM, "platform", "country")]
    sets = [keys, keys[:3], [*keys[:2], keys[3]], keys[:2]]
    whole = lambda name: F.coalesce(F.sum(name), F.lit(0))
    out = rows.groupingSets(sets, *keys).agg(F.count("*").alias("users"), whole("active_days").alias("active_days"), (whole("ms") / 60000).alias("minutes"),
                                              F.count("payer").alias("payers"), whole("revenue").cast("double").alias("revenue"))
    return phases.named(out).select(*PHASE, "variation_id", "platform", "country", "users", "active_days", "minutes", "payers", "revenue",
                                    (F.col("payers") / F.col("users")).alias("payer_rate"), (F.col("revenue") / F.col("users")).alias("revenue_per_user"))


def experiment_interaction_report(phases: Phases) -> DataFrame:
    """Users and revenue that two experiments share, per pair of phases and arms.

    A user is shared when exposed in both phases before the earlier one ends, and
    counts from the later exposure to that end. Pairs are made within a user,
    whose phases and days with revenue are few, never between users.
    ``interaction`` is the revenue per user beyond what the two arms explain
    each by itself.
    """
    names = F.broadcast(phases.table.select(F.col("window_id").alias(WINDOW), F.col("experiment_id").alias("name"), "phase_idx"))
    users = exposed_users(phases).join(names, WINDOW)
    own = users.groupBy("user_id").agg(F.collect_list(F.struct("name", "phase_idx", F.col("variation_id").alias("arm"), "exposed_on", "end_date")).alias("phases"))
    spent = daily_revenue(phases).groupBy("user_id").agg(F.collect_list(F.struct("event_date", "revenue")).alias("days"))
    after = lambda a: F.filter("phases", lambda b: (b["name"] > a["name"]) & (F.greatest(a["exposed_on"], b["exposed_on"]) <= F.least(a["end_date"], b["end_date"])))
    both = F.flatten(F.transform("phases", lambda a: F.transform(after(a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = own.where(F.size("phases") > 1).join(spent, "user_id", "left").select("days", F.explode(both).alias("p")).select(
        "days", F.greatest("p.a.exposed_on", "p.b.exposed_on").alias("since"), F.least("p.a.end_date", "p.b.end_date").alias("until"),
        *[F.col(f"p.{side}.{c}").alias(f"{name}_{side}") for side in "ab" for c, name in (("name", "experiment"), ("phase_idx", "phase"), ("arm", "arm"))])
    inside = F.filter("days", lambda d: d["event_date"].between(F.col("since"), F.col("until")))
    zero = F.lit(0).cast("decimal(38,6)")
    money = F.coalesce(F.aggregate(inside, zero, lambda s, d: (s + d["revenue"]).cast("decimal(38,6)")), zero)
    both_phases = ["experiment_a", "phase_a", "experiment_b", "phase_b"]
    cells = pairs.withColumn("revenue", money).groupBy(*both_phases, "arm_a", "arm_b").agg(F.count("*").alias("users"), F.sum("revenue").cast("double").alias("revenue"))

    def over(column: str, *arms: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*both_phases, *arms))

    def each(*arms: str) -> Column:
        return over("revenue", *arms) / over("users", *arms)

    alone = F.col("revenue") / F.col("users")
    return cells.select("experiment_a", "phase_a", "arm_a", "experiment_b", "phase_b", "arm_b", "users",
                        (over("users", "arm_a") * over("users", "arm_b") / over("users")).alias("expected_users"), "revenue", alone.alias("revenue_per_user"),
                        (alone - each("arm_a") - each("arm_b") + each()).alias("interaction"))
