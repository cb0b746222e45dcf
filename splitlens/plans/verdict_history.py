"""What each metric's verdict was on every day of an experiment phase.

A day's verdict uses only the metric rows up to that day, so the history tells
from when on a decision could have been made and whether it would have held.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.draws import hashed_normal
from splitlens.operators.registry import metric_keys
from splitlens.plans import stats as S
from splitlens.plans.phases import PHASE, Phases
from splitlens.plans.reports import metric_rows_checked
from splitlens.runtime import materialize

HISTORY_SCHEMA = ("experiment_id string, phase_idx int, metric string, event_date date, control_arm string, variation_id string, "
                  "samples bigint, control_mean double, mean double, uplift double, uplift_low double, uplift_high double, "
                  "chance_to_win double, verdict string, settled_date date")


def summaries_by_day(rows: DataFrame) -> DataFrame:
    """Per arm and day: mean, ``spread`` of the mean and ``n`` of all values up to
    that day. Every arm has a row for each day on which any arm of its group has
    a value, from its own first value on."""
    group, arm = S.group_of(rows), S.arm_of(rows)
    kept = rows.where(F.col("value").isNotNull() & F.col("variation_id").isNotNull() & F.col("event_date").isNotNull())
    so_far = Window.partitionBy(*arm).orderBy("event_date")  # includes all rows of the day itself
    n, std = F.count("value").over(so_far), F.stddev_samp("value").over(so_far)
    now = F.struct(F.avg("value").over(so_far).alias("mean"), F.coalesce(std / F.sqrt(n), F.lit(0.0)).alias("spread"), n.alias("n"))
    own = kept.select(*arm, "event_date", now.alias("now")).dropDuplicates([*arm, "event_date"])
    days = kept.select(*group, "event_date").distinct().join(kept.select(*arm).distinct(), group)
    known = days.join(own, [*arm, "event_date"], "left").select(*arm, "event_date", F.last("now", ignorenulls=True).over(so_far).alias("now"))
    return known.where(F.col("now").isNotNull()).select(*arm, "event_date", "now.*")


def _uplifts(noise: pd.Series, control_noise: pd.Series, mean: pd.Series, spread: pd.Series,
             control_mean: pd.Series, control_spread: pd.Series) -> pd.DataFrame:
    """Interval and chance to win of each of an arm's days, from the arms' draws."""
    found = []
    for z, zc, m, s, cm, cs in zip(noise, control_noise, mean, spread, control_mean, control_spread):
        t, c = m[:, None] + s[:, None] * z, cm[:, None] + cs[:, None] * zc
        u = np.sort(np.divide(t - c, c, out=np.zeros_like(t), where=c != 0), axis=1)
        low, high = (int(u.shape[1] * q) for q in (0.025, 0.975))
        found.append((u[:, low], u[:, high], (u > 0).mean(axis=1)))
    return pd.DataFrame(found, columns=["uplift_low", "uplift_high", "chance_to_win"])


def daily_verdicts(rows: DataFrame, seed=S.DEFAULT_SEED, draws: int = S.DEFAULT_DRAWS) -> DataFrame:
    """Metric rows to one row per treatment arm and day, as ``compare_arms`` gives
    from the rows up to that day, against the arm that is the control over all.

    ``settled_date`` is the arm's first day from which the verdict stays as it is
    in the end. A day counts once both arms have values; an arm without a value on
    the day keeps its earlier ones.
    """
    group, arm = S.group_of(rows), S.arm_of(rows)
    days = materialize(summaries_by_day(rows))
    control = days.groupBy(*group).agg(F.min("variation_id").alias("control_arm"))
    base = days.join(control, group).where(F.col("variation_id") == F.col("control_arm")).select(
        *group, "control_arm", "event_date", F.col("mean").alias("control_mean"), F.col("spread").alias("control_spread"))
    both = days.join(base, [*group, "event_date"]).where(F.col("variation_id") != F.col("control_arm"))

    # An arm's draws are the same every day but for their mean and spread, so its
    # days are compared together. There are no more of them than the phase has.
    day = ["event_date", "n", "mean", "spread", "control_mean", "control_spread"]
    arms = both.groupBy(*arm, "control_arm").agg(F.sort_array(F.collect_list(F.struct(*day))).alias("d"))

    def noise(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(draws - 1)), lambda i: hashed_normal(seed, F.col("experiment_id"), F.col("metric"), F.col(name), i))

    compare = F.pandas_udf(_uplifts, "uplift_low array<double>, uplift_high array<double>, chance_to_win array<double>")
    arms = arms.withColumn("u", compare(noise("variation_id"), noise("control_arm"), *[F.col(f"d.{c}") for c in day[2:]]))
    each = F.explode(F.arrays_zip("d", "u.uplift_low", "u.uplift_high", "u.chance_to_win"))
    out = arms.select(*arm, "control_arm", each.alias("x")).select(*arm, "control_arm", "x.d.*", "x.uplift_low", "x.uplift_high", "x.chance_to_win")
    out = out.withColumn("uplift", S.relative_change(F.col("mean"), F.col("control_mean"))).withColumn("verdict", S.verdict_rule())

    whole = Window.partitionBy(*arm)
    final = F.max_by("verdict", "event_date").over(whole)
    other = F.max(F.when(F.col("verdict") != F.col("final"), F.col("event_date"))).over(whole)
    settled = F.min(F.when(F.col("other").isNull() | (F.col("event_date") > F.col("other")), F.col("event_date"))).over(whole)
    out = out.withColumn("final", final).withColumn("other", other).withColumn("settled_date", settled)
    return out.select(*group, "event_date", "control_arm", "variation_id", F.col("n").alias("samples"), "control_mean", "mean",
                      "uplift", "uplift_low", "uplift_high", "chance_to_win", "verdict", "settled_date")


def verdict_history_report(phases: Phases, keys: list[str] | None = None, seed=S.DEFAULT_SEED) -> DataFrame:
    """:func:`daily_verdicts` of every metric (or those of ``keys``) in every phase;
    a metric that fails is logged and left out."""
    rows, _ = metric_rows_checked(phases.ctx, metric_keys() if keys is None else keys)
    if rows is None:
        return phases.ctx.spark.createDataFrame([], HISTORY_SCHEMA)
    wanted = [*PHASE, "metric", "variation_id", "event_date", "value"]
    return daily_verdicts(materialize(phases.named(rows).select(*wanted)), seed)
