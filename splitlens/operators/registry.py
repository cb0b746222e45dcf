"""Registry of the 36 metric keys and their projection to long metric rows.

Each entry names the builder, its category, and which of its columns are the
value, numerator and denominator. ``metric_rows`` projects any set of keys to
one long table keyed by (experiment, metric, arm, day, segment, cohort_day).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.operators.context import Analysis
from splitlens.operators.metrics import business as B
from splitlens.operators.metrics import chat as C
from splitlens.operators.metrics import engagement as E
from splitlens.operators.metrics import retention as R


@dataclass(frozen=True)
class MetricSpec:
    key: str
    category: str
    build: Callable[[Analysis], DataFrame]
    value: str
    numerator: str
    denominator: str
    segment: str | None = None
    cohort: bool = False


def _eng(key: str, build) -> MetricSpec:
    return MetricSpec(key, "engagement", build, f"{key}_ratio", f"total_{key}",
                      f"unique_{key}_users")


def _ret(prefix: str, n: int, build, base: str) -> MetricSpec:
    return MetricSpec(f"{prefix}_retention_d{n}", "retention", partial(build, n=n),
                      f"d{n}_retention_rate", f"d{n}_retained_users", base)


METRICS: dict[str, MetricSpec] = {m.key: m for m in [
    # business
    MetricSpec("aov", "business", B.aov, "aov", "total_revenue", "total_order_cnt"),
    MetricSpec("arpu", "business", B.arpu, "arpu", "total_revenue", "active_users"),
    MetricSpec("arppu", "business", B.arppu, "arppu", "total_revenue", "paying_users"),
    MetricSpec("payment_rate_all", "business", B.payment_rate_all, "payment_rate_all",
               "paying_users", "active_users"),
    MetricSpec("payment_rate_new", "business", B.payment_rate_new, "pay_rate_day1",
               "pay_user_day1", "dnu"),
    MetricSpec("aov_new_day", "business", B.aov_new_day, "aov_day1", "revenue_day1",
               "order_cnt_day1"),
    MetricSpec("subscribe_new_day_aov", "business", B.subscribe_new_day_aov,
               "aov_subscribe_day1", "subscribe_revenue_day1", "subscribe_order_cnt_day1"),
    MetricSpec("cancel_sub_day", "business", B.cancel_sub_day, "unsub_rate_day3", "unsub_in3d",
               "total_subs", segment="country"),
    MetricSpec("cumulative_ltv", "business", R.cumulative_ltv, "cumulative_ltv",
               "cumulative_revenue", "cumulative_users"),
    MetricSpec("cohort_arpu", "business", R.cohort_arpu, "ltv", "total_revenue", "active_users",
               cohort=True),
    # chat
    MetricSpec("click_rate", "chat", C.click_rate, "click_ratio", "clicked_events",
               "showed_events"),
    MetricSpec("explore_start_chat_rate", "chat", C.explore_start_chat_rate, "chat_start_rate",
               "chat_users", "clicked_users"),
    MetricSpec("avg_chat_rounds", "chat", C.avg_chat_rounds, "chat_depth_user",
               "total_chat_rounds", "unique_users"),
    MetricSpec("first_chat_bot", "chat", C.first_chat_bot, "avg_bot_clicked", "total_click",
               "total_user"),
    MetricSpec("avg_click_bots", "chat", C.avg_click_bots, "avg_bot_clicked", "total_click",
               "total_user"),
    MetricSpec("avg_time_spent", "chat", C.avg_time_spent, "avg_time_spent_minutes",
               "total_time_minutes", "unique_users"),
    MetricSpec("explore_click_rate", "chat", C.explore_click_rate, "click_rate", "total_clicks",
               "total_shows"),
    MetricSpec("explore_avg_chat_rounds", "chat", C.explore_avg_chat_rounds, "chat_depth_user",
               "total_chat_rounds", "unique_users"),
    MetricSpec("cohort_time_spent_heatmap", "chat", R.cohort_time_spent_heatmap,
               "avg_time_spent_minutes", "total_time_spent", "active_users", cohort=True),
    # engagement
    _eng("continue", E.continue_),
    _eng("conversation_reset", E.conversation_reset),
    _eng("edit", E.edit),
    _eng("follow", E.follow),
    _eng("new_conversation", E.new_conversation),
    _eng("regen", E.regen),
    MetricSpec("cumulative_lt", "engagement", R.cumulative_lt, "cumulative_lt",
               "cumulative_time_minutes", "cumulative_users"),
    # retention
    *[_ret("all", n, R.all_retention, "active_users") for n in R.RETENTION_DAYS],
    *[_ret("new", n, R.new_retention, "new_users") for n in R.RETENTION_DAYS],
    MetricSpec("cumulative_retention", "retention", R.cumulative_retention,
               "cumulative_retention_rate", "cumulative_retained_users",
               "cumulative_registered_users"),
    MetricSpec("cohort_retention_heatmap", "retention", R.cohort_retention_heatmap,
               "retention_rate", "retained_users", "new_users", cohort=True),
]}

CATEGORIES = ("business", "chat", "engagement", "retention")
HEATMAP_METRICS = ("cohort_arpu", "cohort_retention_heatmap", "cohort_time_spent_heatmap")
SNAPSHOT_METRICS = tuple(k for k in METRICS if k not in HEATMAP_METRICS)

METRIC_ROW_COLUMNS = ["experiment_id", "metric", "category", "variation_id", "event_date",
                      "segment", "cohort_day", "value", "numerator", "denominator"]


def metric_keys(category: str | None = None) -> list[str]:
    """Keys of one category (or all 36, in registry order)."""
    if category is None:
        return list(METRICS)
    if category not in CATEGORIES:
        raise ValueError(f"unknown category {category!r}; known: {CATEGORIES}")
    return [k for k, m in METRICS.items() if m.category == category]


def spec(key: str) -> MetricSpec:
    if key not in METRICS:
        raise ValueError(f"unknown metric {key!r}")
    return METRICS[key]


def build_metric(ctx: Analysis, key: str) -> DataFrame:
    """The metric's own output table."""
    return spec(key).build(ctx)


def project_rows(key: str, out: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Project one metric's output to the long metric-row layout (plus the
    ``extra`` columns of ``out``)."""
    m = spec(key)
    segment = F.col(m.segment) if m.segment else F.lit(None).cast("string")
    cohort = F.col("cohort_day") if m.cohort else F.lit(None).cast("int")
    return out.select(
        F.col("experiment_id"), F.lit(key).alias("metric"), F.lit(m.category).alias("category"),
        F.col("variation_id"), F.col("event_date"), segment.cast("string").alias("segment"),
        cohort.cast("int").alias("cohort_day"), F.col(m.value).cast("double").alias("value"),
        F.col(m.numerator).cast("double").alias("numerator"),
        F.col(m.denominator).cast("long").alias("denominator"), *[F.col(c) for c in extra])


def metric_rows(ctx: Analysis, keys: list[str] | None = None) -> DataFrame:
    """Long rows of every metric in ``keys`` (default all 36).

    Each metric is computed and materialised on its own and the small results
    are unioned: one plan per metric instead of one plan holding every
    metric's joins. The rows are few (one per arm and day), and statistics
    and trends read them several times, so materialising them keeps every
    later branch from scanning the event tables again.
    """
    keys = list(METRICS) if keys is None else keys
    from splitlens.runtime import materialize, run_each
    frames = []
    for key, frame, exc in run_each(keys, lambda k: materialize(project_rows(k, build_metric(ctx, k)))):
        if exc is not None:
            raise exc
        frames.append(frame)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
