"""Analyses of every phase of every experiment in one run.

Phases of one experiment may overlap. Each is a window with an id of its own, so
that every metric treats it as if it were analysed alone; results name the
experiment and the phase's 0-based index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.operators.context import Analysis
from splitlens.operators.registry import METRICS, metric_keys, metric_rows
from splitlens.plans import stats as S
from splitlens.plans import trends as TR
from splitlens.plans.reports import COHORT_VIEWS, metric_rows_checked
from splitlens.runtime import materialize
from splitlens.sources.catalog import phase_windows
from splitlens.sources.tables import Sources

PHASE = ["experiment_id", "phase_idx"]


@dataclass
class Phases:
    """The analysis ``ctx`` of all phases, and ``table``: one row per phase with
    the ``window_id`` that stands for it in ``ctx``."""

    ctx: Analysis
    table: DataFrame

    @classmethod
    def build(cls, sources: Sources, as_of, shared: bool = False) -> "Phases":
        found = phase_windows(sources.table("experiments"), as_of)
        found = found.withColumn("window_id", F.concat_ws("#", "experiment_id", "phase_idx"))
        # One row per phase in the catalogue: small, and read by every report.
        table = sources.spark.createDataFrame(found.collect(), found.schema)
        windows = table.where(F.col("start_date") <= F.col("end_date")).select(
            F.col("window_id").alias("experiment_id"), "start_date", "end_date", F.col("experiment_id").alias("logged_as"))
        return cls(Analysis.build(sources, windows, shared), table)

    def named(self, rows: DataFrame, *columns: str) -> DataFrame:
        """``rows`` of the analysis with the experiment and phase in place of the
        window's id, and more ``columns`` of the phase where asked."""
        phases = self.table.select("window_id", *PHASE, *columns)
        return rows.withColumnRenamed("experiment_id", "window_id").join(F.broadcast(phases), "window_id").drop("window_id")


REPORT_COLUMNS = ["experiment_id", "phase_idx", "phase_name", "start_date", "end_date", "metric", "category",
                  "control_arm", "variation_id", "control_mean", "mean", "control_total_numerator",
                  "control_total_denominator", "total_numerator", "total_denominator", "uplift", "uplift_low",
                  "uplift_high", "chance_to_win", "risk", "verdict", "status"]


def phase_metric_report(phases: Phases, keys: list[str] | None = None, seed=S.DEFAULT_SEED) -> DataFrame:
    """Every metric (or those of ``keys``) of every phase, each treatment arm
    compared with control; a metric that fails gives one row per phase with
    status 'error', and the others go on."""
    keys = metric_keys() if keys is None else keys
    rows, failed = metric_rows_checked(phases.ctx, keys)
    facts = F.broadcast(phases.table.select(*PHASE, "phase_name", "start_date", "end_date"))
    category = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(METRICS[k].category))])[F.col("metric")]
    out = None
    if rows is not None:
        # Statistics read the rows several times: one small table serves them.
        compared = S.compare_arms(materialize(phases.named(rows)), seed)
        out = compared.join(facts, PHASE).withColumn("status", F.lit("ok"))
    if failed:
        errors = facts.withColumn("metric", F.explode(F.array(*map(F.lit, failed)))).withColumn("status", F.lit("error"))
        out = errors if out is None else out.unionByName(errors, allowMissingColumns=True)
    return out.withColumn("category", category).select(*[F.col(c) if c in {*out.columns, "category"} else F.lit(None).alias(c) for c in REPORT_COLUMNS])


def phase_cohort_views(phases: Phases) -> DataFrame:
    """The revenue, time and retention views of every phase: the cumulative trend
    per arm and date, and the cohort heatmap per arm and cohort day."""
    keys = [key for view in COHORT_VIEWS.values() for key in view]
    rows = materialize(phases.named(metric_rows(phases.ctx, keys)))
    view = F.create_map(*[F.lit(x) for name, pair in COHORT_VIEWS.items() for key in pair for x in (key, name)])[F.col("metric")]
    trends, heats = ([pair[i] for pair in COHORT_VIEWS.values()] for i in (0, 1))
    trend = TR.trend(rows.where(F.col("metric").isin(trends))).withColumn("part", F.lit("trend"))
    heat = TR.cohort_heatmap(rows.where(F.col("metric").isin(heats))).withColumn("part", F.lit("heatmap"))
    heat = heat.withColumn("cohort_day", F.col("cohort_day").cast("int"))
    out = trend.unionByName(heat, allowMissingColumns=True).withColumn("view", view)
    return (out.join(F.broadcast(phases.table.select(*PHASE, "start_date", "end_date")), PHASE)
            .select(*PHASE, "start_date", "end_date", "view", "part", "metric", "variation_id", "event_date",
                    "cohort_day", "value", "numerator", "denominator"))
