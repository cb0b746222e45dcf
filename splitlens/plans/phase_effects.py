"""How effects differ by time and by bot within each experiment phase.

Users, their arms and the day they count from are those of
``exposed_users``; the control is the phase's lowest arm with users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.operators.metrics.business import cancel_notice, start_notice
from splitlens.operators.metrics.common import active_days, chat_items, view_items
from splitlens.plans.exposed_users import ARM, WINDOW, daily_revenue, exposed_users
from splitlens.plans.phases import PHASE, Phases


def still_there(last_days: DataFrame) -> DataFrame:
    """``day_number`` and ``there`` per arm: how many rows of ``last_days``
    reach each day, counted from 0 to the arm's greatest ``last``."""
    ends = last_days.groupBy(*ARM, "last").agg(F.count("*").alias("n"))
    days = ends.groupBy(*ARM).agg(F.max("last").alias("most")).select(*ARM, F.explode(F.sequence(F.lit(0), F.col("most"))).alias("last"))
    later = Window.partitionBy(*ARM).orderBy(F.desc("last"))
    return days.join(ends, [*ARM, "last"], "left").select(*ARM, F.col("last").alias("day_number"), F.sum(F.coalesce("n", F.lit(0))).over(later).alias("there"))


def against_control(value: Column, *group: str) -> Column:
    """The value in the row of the group's control arm."""
    return F.max(F.when(F.col("variation_id") == F.col("control_arm"), value)).over(Window.partitionBy(*group))


def with_control(rows: DataFrame, users: DataFrame) -> DataFrame:
    control = users.groupBy(WINDOW).agg(F.min("variation_id").alias("control_arm"))
    return rows.join(F.broadcast(control), WINDOW)


def novelty_report(phases: Phases, as_of) -> DataFrame:
    """Activity, messages and revenue per user by days since exposure.

    A day counts only the users who could reach it before the phase or the data
    (``as_of``) ended, so late exposures do not lower later days.
    """
    ctx = phases.ctx
    until = F.least("end_date", F.lit(as_of).cast("date"))
    users = exposed_users(phases).select(*ARM, "user_id", "exposed_on", until.alias("until")).where("exposed_on <= until")
    reach = still_there(users.select(*ARM, F.datediff("until", "exposed_on").alias("last")))
    sent = chat_items(ctx).groupBy("user_id", "event_date").agg(F.sum("e").alias("sent"))
    acts = (active_days(ctx).where("alive").select("user_id", "event_date", F.lit(1).alias("active"))
            .unionByName(sent, allowMissingColumns=True).unionByName(daily_revenue(phases), allowMissingColumns=True))
    done = (users.join(acts, "user_id").where(F.col("event_date").between(F.col("exposed_on"), F.col("until")))
            .groupBy(*ARM, F.datediff("event_date", "exposed_on").alias("day_number"))
            .agg(F.count("active").alias("active_users"), F.sum("sent").alias("messages"), F.sum("revenue").cast("double").alias("revenue")))
    rows = reach.withColumnRenamed("there", "users").join(done, [*ARM, "day_number"], "left").na.fill(0, ["active_users", "messages", "revenue"])
    rates = {"active": ("active_rate", "active_users"), "messages": ("messages_per_user", "messages"), "revenue": ("revenue_per_user", "revenue")}
    rows = with_control(rows, users).withColumns({rate: F.col(total) / F.col("users") for rate, total in rates.values()})
    treated = F.col("variation_id") != F.col("control_arm")
    for name, (rate, _) in rates.items():
        base = against_control(F.col(rate), WINDOW, "day_number")
        rows = rows.withColumn(f"{name}_change", F.when(treated & (base != 0), F.col(rate) / base - 1))
    return phases.named(rows).select(*PHASE, "variation_id", "day_number", "users", "active_users", "messages", "revenue",
                                     *[rate for rate, _ in rates.values()], *[f"{name}_change" for name in rates])


def subscription_survival_report(phases: Phases) -> DataFrame:
    """Share of each arm's subscriptions not yet cancelled by days since their
    start (Kaplan-Meier): subscriptions still running count as far as the
    notices reach. Resent notices change nothing."""
    notices = phases.ctx.sources.table("store_notices").where(F.col("sub_date").isNotNull()).withColumn("day", F.to_date("sub_date"))
    key = ["user_id", "order_id"]
    last = notices.agg(F.max("day")).first()[0]
    starts = notices.where(start_notice()).groupBy(*key).agg(F.min("day").alias("start"))
    cancels = notices.where(cancel_notice()).select(*key, F.col("day").alias("cancel")).distinct()
    subs = starts.join(cancels, key, "left").groupBy(*key, "start").agg(F.min(F.when(F.col("cancel") >= F.col("start"), F.col("cancel"))).alias("cancel"))
    held = exposed_users(phases).join(subs, "user_id").where(F.col("start").between(F.col("exposed_on"), F.col("end_date"))).select(
        *ARM, F.datediff(F.coalesce("cancel", F.lit(last)), "start").alias("last"), F.col("cancel").isNotNull().alias("ended"))
    ended = held.where("ended").groupBy(*ARM, F.col("last").alias("day_number")).agg(F.count("*").alias("cancelled"))
    rows = still_there(held).withColumnRenamed("there", "at_risk").join(ended, [*ARM, "day_number"], "left").na.fill(0, ["cancelled"])
    so_far = Window.partitionBy(*ARM).orderBy("day_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far))
    return phases.named(rows).select(*PHASE, "variation_id", "day_number", "at_risk", "cancelled", "survival")


def bot_shift_report(phases: Phases) -> DataFrame:
    """Viewers, chatting users and messages per bot and arm, against control, for
    every bot that any of the phase's users viewed or wrote to."""
    ctx = phases.ctx
    users = exposed_users(phases).select(*ARM, "user_id", "exposed_on", "end_date")
    views = view_items(ctx).groupBy("user_id", "event_date", "bot_id").agg(F.lit(1).alias("viewed"))
    chats = chat_items(ctx).groupBy("user_id", "event_date", F.col("prompt_id").alias("bot_id")).agg(F.sum("e").alias("sent"))
    acts = views.unionByName(chats, allowMissingColumns=True).where(F.col("bot_id").isNotNull())
    per_user = (users.join(acts, "user_id").where(F.col("event_date").between(F.col("exposed_on"), F.col("end_date")))
                .groupBy(*ARM, "user_id", "bot_id").agg(F.max("viewed").alias("viewed"), F.sum("sent").alias("sent")))
    bots = per_user.groupBy(*ARM, "bot_id").agg(F.count("viewed").alias("viewers"), F.count("sent").alias("chatters"), F.coalesce(F.sum("sent"), F.lit(0)).alias("messages"))
    arms = users.groupBy(*ARM).agg(F.count("*").alias("users"))
    # Every bot of a phase in each of its few arms.
    rows = bots.select(WINDOW, "bot_id").distinct().join(F.broadcast(arms), WINDOW).join(bots, [*ARM, "bot_id"], "left").na.fill(0, ["viewers", "chatters", "messages"])
    written = rows.groupBy(*ARM).agg(F.sum("messages").alias("written"))
    rows = with_control(rows, users).join(F.broadcast(written), ARM)
    rows = rows.withColumn("chat_rate", F.col("chatters") / F.col("users")).withColumn("message_share", F.when(F.col("written") > 0, F.col("messages") / F.col("written")))
    treated = F.col("variation_id") != F.col("control_arm")
    for name in ("chat_rate", "message_share"):
        rows = rows.withColumn(f"{name}_change", F.when(treated, F.col(name) - against_control(F.col(name), WINDOW, "bot_id")))
    return phases.named(rows).select(*PHASE, "bot_id", "variation_id", "viewers", "chatters", "messages", "chat_rate", "message_share", "chat_rate_change", "message_share_change")
