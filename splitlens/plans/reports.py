"""Reports over one or many metrics of the analysed windows.

Multi-metric reports compute each metric's long rows separately and
materialise them (a parquet table in the checkpoint folder when the cluster
names one), so that summaries can record a metric that fails and go on, and the
statistics run as one grouped pass over a small union instead of one huge plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.operators.context import Analysis
from splitlens.operators.registry import (CATEGORIES, METRIC_ROW_COLUMNS, METRICS, build_metric,
                                          metric_keys, metric_rows, project_rows, spec)
from splitlens.plans import stats as S
from splitlens.plans import trends as TR
from splitlens.runtime import materialize, run_each

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["experiment_id", "metric", "category", "variation_id", "mean", "std", "n",
                  "total_numerator", "total_denominator", "ci_low", "ci_high", "status"]


def metric_rows_checked(ctx: Analysis, keys: list[str]) -> tuple[DataFrame | None, list[str]]:
    """Long rows of ``keys``, each metric computed and materialised on its
    own; returns the union of the metrics that succeeded and the failed keys."""
    frames, failed = [], []
    done = run_each(keys, lambda k: materialize(project_rows(k, build_metric(ctx, k))))
    for key, frame, exc in done:
        if exc is None:
            frames.append(frame)
        else:
            log.warning("metric %s failed: %s", key, exc)
            failed.append(key)
    if not frames:
        return None, failed
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, failed


def summarize(rows: DataFrame, seed=S.DEFAULT_SEED, draws: int = S.DEFAULT_DRAWS) -> DataFrame:
    """Arm summaries with credible intervals, status 'ok'."""
    summary = S.arm_summary(rows)
    ci = S.credible_interval(S.posterior_draws(summary, seed, draws))
    out = summary.join(ci, S.arm_of(summary)).withColumn("status", F.lit("ok"))
    if "category" not in out.columns:
        cats = F.create_map(*[x for k, m in METRICS.items() for x in (F.lit(k), F.lit(m.category))])
        out = out.withColumn("category", cats[F.col("metric")])
    return out.select(*REPORT_COLUMNS)


def _error_rows(ctx: Analysis, failed: list[str]) -> DataFrame:
    keys = F.array(*[F.lit(k) for k in failed])
    cats = F.create_map(*[x for k in failed for x in (F.lit(k), F.lit(spec(k).category))])
    rows = (ctx.windows.select("experiment_id").distinct()
            .withColumn("metric", F.explode(keys))
            .withColumn("category", cats[F.col("metric")]))
    nulls = {"variation_id": T.StringType(), "mean": T.DoubleType(), "std": T.DoubleType(),
             "n": T.LongType(), "total_numerator": T.DoubleType(),
             "total_denominator": T.DoubleType(), "ci_low": T.DoubleType(),
             "ci_high": T.DoubleType()}
    for name, kind in nulls.items():
        rows = rows.withColumn(name, F.lit(None).cast(kind))
    return rows.withColumn("status", F.lit("error")).select(*REPORT_COLUMNS)


def _empty_report(ctx: Analysis) -> DataFrame:
    return _error_rows(ctx, ["aov"]).where(F.lit(False))


def metrics_report(ctx: Analysis, keys: list[str], seed=S.DEFAULT_SEED) -> DataFrame:
    rows, failed = metric_rows_checked(ctx, keys)
    out = summarize(rows, seed) if rows is not None else _empty_report(ctx)
    if failed:
        out = out.unionByName(_error_rows(ctx, failed))
    return out


def category_report(ctx: Analysis, category: str, seed=S.DEFAULT_SEED) -> DataFrame:
    """Summaries with credible intervals for every metric of ``category``."""
    if category not in CATEGORIES:
        raise ValueError(f"unknown category {category!r}; known: {CATEGORIES}")
    return metrics_report(ctx, metric_keys(category), seed)


def full_report(ctx: Analysis, seed=S.DEFAULT_SEED) -> DataFrame:
    """Summaries for all 36 metrics; a failing metric gets an error row."""
    return metrics_report(ctx, metric_keys(None), seed)


def metric_bayesian_report(ctx: Analysis, metric: str, seed=S.DEFAULT_SEED,
                           control: str | None = None, draws: int = S.DEFAULT_DRAWS) -> DataFrame:
    """One metric from raw events to a verdict per treatment arm."""
    rows = metric_rows(ctx, [metric])
    return S.compare_arms(rows, seed, draws, control)


def all_verdicts_report(ctx: Analysis, category: str | None = None, seed=S.DEFAULT_SEED,
                        control: str | None = None, draws: int = S.DEFAULT_DRAWS) -> DataFrame:
    """Every metric of a category (or all 36) compared with control: one
    verdict row per experiment, metric and treatment arm, from one grouped
    pass over the metrics' materialised rows. A metric that fails raises its
    error, as its absence would look like a metric without rows
    (``full_report`` records failures and goes on)."""
    # Statistics read the rows several times: one small table serves them.
    return S.compare_arms(materialize(metric_rows(ctx, metric_keys(category))), seed, draws, control)


def metric_trend_report(ctx: Analysis, metric: str) -> DataFrame:
    """One metric as aligned daily series per arm (gaps NULL)."""
    rows = metric_rows(ctx, [metric])
    return TR.trend(rows).select(*TR.TREND_COLUMNS)


def all_metric_trends(ctx: Analysis, category: str | None = None) -> DataFrame:
    """Trends (numerator and denominator gaps filled with 0) of every metric
    of a category, or of all 36; a metric that fails is logged and left out."""
    rows, _ = metric_rows_checked(ctx, metric_keys(category))
    if rows is None:
        rows = ctx.spark.createDataFrame([], _row_schema())
    return TR.trend(materialize(rows), fill=0).select(
        "experiment_id", "metric", "category", "variation_id", "event_date", "value",
        "numerator", "denominator")


COHORT_VIEWS = {
    "revenue": ("cumulative_ltv", "cohort_arpu"),
    "time": ("cumulative_lt", "cohort_time_spent_heatmap"),
    "retention": ("cumulative_retention", "cohort_retention_heatmap"),
}


def cohort_report(ctx: Analysis, view: str) -> DataFrame:
    """A cumulative trend together with its cohort heatmap."""
    if view not in COHORT_VIEWS:
        raise ValueError(f"unknown view {view!r}; known: {sorted(COHORT_VIEWS)}")
    trend_key, heat_key = COHORT_VIEWS[view]
    t = TR.trend(metric_rows(ctx, [trend_key]))
    h = TR.cohort_heatmap(metric_rows(ctx, [heat_key]))
    t = t.select("experiment_id", F.lit("trend").alias("part"), "metric", "variation_id",
                 "event_date", F.lit(None).cast("int").alias("cohort_day"), "value")
    h = h.select("experiment_id", F.lit("heatmap").alias("part"), "metric", "variation_id",
                 F.lit(None).cast("date").alias("event_date"),
                 F.col("cohort_day").cast("int").alias("cohort_day"), "value")
    return t.unionByName(h)


def _row_schema() -> T.StructType:
    kinds = {"event_date": T.DateType(), "cohort_day": T.IntegerType(), "value": T.DoubleType(),
             "numerator": T.DoubleType(), "denominator": T.LongType()}
    return T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in METRIC_ROW_COLUMNS])
