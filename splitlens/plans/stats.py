"""Arm comparison: summaries, posterior draws, intervals, uplift and verdicts.

Everything is grouped by (experiment, metric, arm), and by phase where the rows
have one, so one job compares every arm of every metric of every experiment. The
sample of an arm is its list of metric rows (daily values, and country-days or
cohort days where a metric has them): each row counts as one observation,
whatever it stands for, and the mean is the plain average of those values, not
total numerator over total denominator.

Draw counts (default 1,000 per arm) are a parameter, never data-sized, so the
per-arm work below (draw pairing, ranking, density grid) is bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.draws import hashed_normal

DEFAULT_SEED = 42
DEFAULT_DRAWS = 1000


def group_of(rows: DataFrame) -> list[str]:
    """The columns that name one comparison of arms: experiment and metric, and
    the phase where the rows tell phases apart."""
    return ["experiment_id", *[c for c in rows.columns if c == "phase_idx"], "metric"]


def arm_of(rows: DataFrame) -> list[str]:
    return [*group_of(rows), "variation_id"]


def arm_summary(rows: DataFrame) -> DataFrame:
    """Per (experiment, metric, arm): mean, sample std (NULL for one value),
    count, numerator and denominator totals, and the values in date order.

    Rows with a NULL value or NULL arm are dropped, from the totals too.
    ``category`` is carried along when the rows have it.
    """
    keys = arm_of(rows) + (["category"] if "category" in rows.columns else [])
    kept = rows.where(F.col("value").isNotNull() & F.col("variation_id").isNotNull())
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("event_date"), F.col("segment"), F.col("cohort_day"), F.col("value"))))
    return (kept.groupBy(*keys)
            .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                 F.count(F.lit(1)).alias("n"),
                 F.sum("numerator").cast("double").alias("total_numerator"),
                 F.sum("denominator").cast("double").alias("total_denominator"),
                 ordered.alias("_ordered"))
            .withColumn("distribution", F.transform("_ordered", lambda x: x["value"]))
            .drop("_ordered"))


def posterior_draws(summary: DataFrame, seed=DEFAULT_SEED, draws: int = DEFAULT_DRAWS) -> DataFrame:
    """``draws`` reproducible draws per arm from Normal(mean, std / sqrt(n)).

    When std is NULL or 0 every draw equals the mean.
    """
    idx = F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw_idx")
    out = summary.select(*arm_of(summary), "mean", "std", "n", idx)
    z = hashed_normal(seed, F.col("experiment_id"), F.col("metric"), F.col("variation_id"),
                      F.col("draw_idx"))
    spread = F.col("std") / F.sqrt(F.col("n").cast("double"))
    draw = F.when(F.col("std").isNull() | (F.col("std") == 0), F.col("mean")) \
        .otherwise(F.col("mean") + z * spread)
    return out.select(*arm_of(out), F.col("draw_idx").cast("int").alias("draw_idx"), draw.alias("draw"))


def credible_interval(draws: DataFrame) -> DataFrame:
    """2.5th and 97.5th percentiles of each arm's draws (linear interpolation)."""
    q = F.percentile(F.col("draw"), F.array(F.lit(0.025), F.lit(0.975)))
    return (draws.groupBy(*arm_of(draws)).agg(q.alias("q"))
            .select(*arm_of(draws), F.col("q")[0].alias("ci_low"), F.col("q")[1].alias("ci_high")))


def _control(summary: DataFrame, control: str | None) -> DataFrame:
    """Control arm per (experiment, metric): the lowest arm unless given; no
    row for groups with fewer than two arms or without the given control."""
    group = group_of(summary)
    groups = (summary.groupBy(*group)
              .agg(F.min("variation_id").alias("lowest"), F.count(F.lit(1)).alias("arms"))
              .where(F.col("arms") >= 2))
    chosen = F.col("lowest") if control is None else F.lit(control)
    ctl = groups.select(*group, chosen.alias("control_arm"))
    present = summary.select(*group, F.col("variation_id").alias("control_arm"),
                             F.col("mean").alias("control_mean"),
                             F.col("total_numerator").alias("control_total_numerator"),
                             F.col("total_denominator").alias("control_total_denominator"))
    return ctl.join(present, group + ["control_arm"])


def relative_change(t: Column, c: Column) -> Column:
    return F.when(c == 0, F.lit(0.0)).otherwise((t - c) / c)


def uplift_draws(summary: DataFrame, draws: DataFrame, control: str | None = None) -> DataFrame:
    """Per treatment arm and draw index: (t - c) / c against the control's
    draw of the same index (0 when c is 0), with the point uplift."""
    group, arm = group_of(summary), arm_of(summary)
    ctl = _control(summary, control)
    arms = (summary.join(ctl, group).where(F.col("variation_id") != F.col("control_arm"))
            .select(*arm, "control_arm", "mean", "control_mean", "total_numerator",
                    "total_denominator", "control_total_numerator", "control_total_denominator"))
    c_draws = draws.select(*group, F.col("variation_id").alias("control_arm"), "draw_idx",
                           F.col("draw").alias("c"))
    paired = (arms.join(draws, arm).join(c_draws, group + ["control_arm", "draw_idx"]))
    return paired.select(
        *arm, "control_arm", "mean", "control_mean", "total_numerator", "total_denominator",
        "control_total_numerator", "control_total_denominator", "draw_idx",
        relative_change(F.col("mean"), F.col("control_mean")).alias("point_uplift"),
        relative_change(F.col("draw"), F.col("c")).alias("u"))


def _arm_facts(ud: DataFrame) -> list[str]:
    return [*arm_of(ud), "control_arm", "mean", "control_mean", "total_numerator", "total_denominator",
            "control_total_numerator", "control_total_denominator", "point_uplift"]


def uplift_stats(ud: DataFrame) -> DataFrame:
    """Per treatment arm: point uplift, draw-uplift interval at sorted
    positions floor(0.025 k) and floor(0.975 k), chance to win and risk."""
    facts = _arm_facts(ud)
    w = Window.partitionBy(*arm_of(ud)).orderBy("u")
    k = F.count(F.lit(1)).over(Window.partitionBy(*arm_of(ud)))
    ranked = ud.withColumn("pos", F.row_number().over(w) - 1).withColumn("k", k)
    lo_pos = F.floor(F.col("k") * F.lit(0.025))
    hi_pos = F.floor(F.col("k") * F.lit(0.975))
    out = (ranked.groupBy(*facts)
           .agg(F.min(F.when(F.col("pos") == lo_pos, F.col("u"))).alias("uplift_low"),
                F.min(F.when(F.col("pos") == hi_pos, F.col("u"))).alias("uplift_high"),
                F.avg(F.when(F.col("u") > 0, 1.0).otherwise(0.0)).alias("chance_to_win"),
                F.avg(F.when(F.col("u") < 0, 1.0).otherwise(0.0)).alias("risk_probability")))
    risk = F.round(F.col("risk_probability") * F.abs(F.col("mean") - F.col("control_mean")), 4)
    return out.withColumn("risk", risk).withColumnRenamed("point_uplift", "uplift")


def uplift(stats: DataFrame) -> DataFrame:
    return stats.select(*group_of(stats), "control_arm", "variation_id", "control_mean", "mean", "uplift",
                        "uplift_low", "uplift_high")


def win_risk(stats: DataFrame) -> DataFrame:
    return stats.select(*group_of(stats), "control_arm", "variation_id", "chance_to_win",
                        "risk_probability", "risk")


VERDICT_COLUMNS = ["control_arm", "variation_id", "control_mean",
                   "mean", "control_total_numerator", "control_total_denominator",
                   "total_numerator", "total_denominator", "uplift", "uplift_low", "uplift_high",
                   "chance_to_win", "risk", "verdict"]


def verdict_rule() -> Column:
    """'Won' when the uplift interval is above 0 and chance to win > 0.95,
    'Lost' when it is below 0 and chance < 0.05, else 'Not significant'."""
    return (F.when((F.col("uplift_low") > 0) & (F.col("chance_to_win") > 0.95), F.lit("Won"))
            .when((F.col("uplift_high") < 0) & (F.col("chance_to_win") < 0.05), F.lit("Lost"))
            .otherwise(F.lit("Not significant")))


def verdict(stats: DataFrame) -> DataFrame:
    """Add the verdict of :func:`verdict_rule`."""
    return stats.withColumn("verdict", verdict_rule()).select(*group_of(stats), *VERDICT_COLUMNS)


def compare_arms(rows: DataFrame, seed=DEFAULT_SEED, draws: int = DEFAULT_DRAWS,
                 control: str | None = None) -> DataFrame:
    """Metric rows to one verdict row per treatment arm."""
    summary = arm_summary(rows)
    d = posterior_draws(summary, seed, draws)
    return verdict(uplift_stats(uplift_draws(summary, d, control)))


def _kernel_sums(draws: pd.Series, grid: pd.Series, width: pd.Series) -> pd.Series:
    """Sum of the kernels of an arm's draws at each of its grid points."""
    return pd.Series([np.exp(-0.5 * ((g[:, None] - u) / w)**2).sum(axis=1) for u, g, w in zip(draws, grid, width)], dtype=object)


def uplift_density(ud: DataFrame) -> DataFrame:
    """Gaussian kernel density of each treatment arm's draw uplifts on an even
    grid between their 2.5th and 97.5th percentiles.

    Grid size max(80, min(200, 2k)); bandwidth 1.06 sigma k^(-1/5) with sigma
    the RMS deviation from the point uplift (1e-6 when 0); end points are 0.
    Arms with fewer than two draws have no rows.
    """
    facts = [*arm_of(ud), "control_arm"]
    q = F.percentile(F.col("u"), F.array(F.lit(0.025), F.lit(0.975)))
    per_arm = (ud.groupBy(*facts)
               .agg(F.count(F.lit(1)).alias("k"), q.alias("q"),
                    F.sort_array(F.collect_list("u")).alias("us"),
                    F.sqrt(F.avg(F.pow(F.col("u") - F.col("point_uplift"), 2))).alias("sigma"))
               .where(F.col("k") >= 2))
    m_points = F.greatest(F.lit(80), F.least(F.lit(200), F.col("k") * 2))
    bw = F.when(F.col("sigma") == 0, F.lit(1e-6)) \
        .otherwise(F.lit(1.06) * F.col("sigma") * F.pow(F.col("k").cast("double"), -0.2))
    # An arm's draws and grid are short arrays: their sums are made by NumPy.
    k, m, low, high = F.col("k"), F.col("m"), F.col("q")[0], F.col("q")[1]
    arms = per_arm.withColumn("m", m_points).withColumn("b", bw)
    grid = F.transform(F.sequence(F.lit(0), m - 1), lambda i: low + i * (high - low) / (m - 1))
    arms = arms.withColumn("grid", grid).withColumn("sums", F.pandas_udf(_kernel_sums, "array<double>")("us", "grid", "b"))
    dens = arms.select(*facts, "k", "b", "m", F.posexplode(F.arrays_zip("grid", "sums")).alias("point_idx", "p"))
    edge = (F.col("point_idx") == 0) | (F.col("point_idx") == m - 1)
    density = F.when(edge, F.lit(0.0)).otherwise(F.col("p.sums") / F.lit(math.sqrt(2 * math.pi)) / (k * F.col("b")))
    return dens.select(*group_of(dens), "control_arm", "variation_id",
                       F.col("point_idx").cast("int").alias("point_idx"), F.col("p.grid").alias("x"),
                       density.alias("density"))
