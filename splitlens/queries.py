"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one parquet file per raw table (``assignments.parquet``,
``sessions.parquet``, ...). Parameters a user would pass to the library
functions take these defaults here:

* ``as_of`` -- the end (23:59:59) of the last day in the exposure log, so a
  rerun on the same data gives the same answer;
* analysis windows -- the current phase of every catalogued experiment (an
  open phase ends at ``as_of``); the batch jobs use the running experiments;
* single-metric reports use the flagship metric ``aov`` (comparison) or
  ``arpu`` (trend); the category report uses ``business``.

Jobs that store tables write them under the session's shared folder
(``spark.checkpoint.dir``, else the warehouse folder), in a sub-folder tagged
by the input folder so that different inputs never mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.operators import attribution as A
from splitlens.operators.context import Analysis
from splitlens.operators.registry import HEATMAP_METRICS, build_metric, metric_rows
from splitlens.plans import exposed_users as EU
from splitlens.plans import jobs as J
from splitlens.plans import log_quality as LQ
from splitlens.plans import phase_effects as PE
from splitlens.plans import phases as PH
from splitlens.plans import reports as RP
from splitlens.plans import stats as S
from splitlens.plans import responders as RS
from splitlens.plans import size_plan as SP
from splitlens.plans import verdict_history as VH
from splitlens.plans.phase_users import store_phase_users
from splitlens.runtime import data_tag, materialize, run_folder, shared_root
from splitlens.sources import catalog as CAT
from splitlens.sources.tables import Sources, source_scan
from splitlens.streaming.exposure_index import follow_exposures, read_exposure_index

FLAGSHIP_METRIC = "aov"
TREND_METRIC = "arpu"
REPORT_CATEGORY = "business"
COHORT_VIEW = "revenue"
PHASE_INDEX = 1


def default_as_of(sources: Sources) -> dt.datetime:
    """End of the last day in the exposure log."""
    last = sources.table("assignments").agg(F.max("event_date")).first()[0]
    last = last or dt.date(1970, 1, 1)
    return dt.datetime.combine(last, dt.time(23, 59, 59))


def analysis(spark: SparkSession, data_dir: str, running_only: bool = False,
             shared: bool = False) -> Analysis:
    """Sources of ``data_dir`` with the default windows (``shared``: for
    jobs that compute several metrics)."""
    sources = Sources(spark, data_dir)
    as_of = default_as_of(sources)
    raw = sources.table("experiments")
    windows = (CAT.running_experiments(raw, as_of) if running_only
               else CAT.current_windows(raw, as_of))
    return Analysis.build(sources, windows.select("experiment_id", "start_date", "end_date"),
                          shared=shared)


def _metric(key: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return build_metric(analysis(spark, data_dir), key)
    run.__name__ = f"metric_{key}"
    run.__doc__ = f"The ``{key}`` metric for every catalogued experiment's current phase."
    return run


# ------------------------------------------------------------- catalogue

def experiment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return CAT.experiment_catalog(sources.table("experiments"), default_as_of(sources))


def running_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return CAT.running_experiments(sources.table("experiments"), default_as_of(sources))


def experiment_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return CAT.experiment_phases(sources.table("experiments"), default_as_of(sources).date())


def phase_window(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return CAT.phase_window(sources.table("experiments"), PHASE_INDEX,
                            default_as_of(sources).date())


def source_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated row of the exposure log."""
    return source_scan(spark, data_dir)


# ----------------------------------------------------------- attribution

def _attribution(rule):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        ctx = analysis(spark, data_dir)
        return rule(ctx.sources.table("assignments"), ctx.windows)
    run.__name__ = rule.__name__
    run.__doc__ = rule.__doc__
    return run


assign_first = _attribution(A.assign_first)
assign_first_date = _attribution(A.assign_first_date)
assign_last_date = _attribution(A.assign_last_date)
assign_daily_first = _attribution(A.assign_daily_first)
assign_daily_last = _attribution(A.assign_daily_last)
assign_daily_lowest = _attribution(A.assign_daily_lowest)
assign_daily_all = _attribution(A.assign_daily_all)


def assign_arm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = analysis(spark, data_dir)
    return A.assign_arm_exposure(ctx.sources.table("assignments"), ctx.windows)


def flag_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest-arm attribution flagged with first-visit-day newness."""
    ctx = analysis(spark, data_dir)
    rows = A.assign_daily_lowest(ctx.sources.table("assignments"), ctx.windows)
    out = A.flag_new_users(rows, ctx.sources.table("first_visits"), mode="day")
    return out.select("experiment_id", "user_id", "variation_id", "event_date", "is_new")


def user_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per user-day over the span of every analysis window."""
    ctx = analysis(spark, data_dir)
    return A.user_day_revenue(ctx.scan("purchases"), ctx.scan("ad_impressions")).select(
        "user_id", "event_date", F.col("subscribe_revenue").cast("double"),
        F.col("currency_revenue").cast("double"), F.col("ad_revenue").cast("double"),
        F.col("total_revenue").cast("double"))


# ---------------------------------------------------------------- metrics

aov = _metric("aov")
arpu = _metric("arpu")
arppu = _metric("arppu")
payment_rate_all = _metric("payment_rate_all")
payment_rate_new = _metric("payment_rate_new")
aov_new_day = _metric("aov_new_day")
subscribe_new_day_aov = _metric("subscribe_new_day_aov")
cancel_sub_day = _metric("cancel_sub_day")
cumulative_ltv = _metric("cumulative_ltv")
cohort_arpu = _metric("cohort_arpu")
click_rate = _metric("click_rate")
explore_start_chat_rate = _metric("explore_start_chat_rate")
avg_chat_rounds = _metric("avg_chat_rounds")
first_chat_bot = _metric("first_chat_bot")
avg_click_bots = _metric("avg_click_bots")
avg_time_spent = _metric("avg_time_spent")
explore_click_rate = _metric("explore_click_rate")
explore_avg_chat_rounds = _metric("explore_avg_chat_rounds")
cohort_time_spent_heatmap = _metric("cohort_time_spent_heatmap")
continue_ = _metric("continue")
conversation_reset = _metric("conversation_reset")
edit = _metric("edit")
follow = _metric("follow")
new_conversation = _metric("new_conversation")
regen = _metric("regen")
cumulative_lt = _metric("cumulative_lt")
all_retention_d1 = _metric("all_retention_d1")
all_retention_d3 = _metric("all_retention_d3")
all_retention_d7 = _metric("all_retention_d7")
all_retention_d15 = _metric("all_retention_d15")
new_retention_d1 = _metric("new_retention_d1")
new_retention_d3 = _metric("new_retention_d3")
new_retention_d7 = _metric("new_retention_d7")
new_retention_d15 = _metric("new_retention_d15")
cumulative_retention = _metric("cumulative_retention")
cohort_retention_heatmap = _metric("cohort_retention_heatmap")


def payer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    from splitlens.operators.metrics.business import payer_ltv as build
    return build(analysis(spark, data_dir))


def cancel_sub_3day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers cancelling within three days of the start (the
    cancel matched on user and order), per arm, start day and country."""
    from splitlens.operators.metrics.business import cancel_sub_day as build
    return build(analysis(spark, data_dir), horizon_days=3)


def payment_rate_new_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new users paying on their first day, per arm and day, on
    every day of the window (no first-four-days cap)."""
    from splitlens.operators.metrics.business import payment_rate_new as build
    return build(analysis(spark, data_dir), first_days_only=False)


def show_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from splitlens.operators.metrics.chat import show_click_rate as build
    return build(analysis(spark, data_dir))


# ------------------------------------------------------------ statistics

def metric_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows of all 36 metrics."""
    return metric_rows(analysis(spark, data_dir, shared=True))


def _all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows of all 36 metrics as one small stored table, because
    statistics read them several times."""
    return materialize(metric_rows(analysis(spark, data_dir, shared=True)))


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = S.arm_summary(_all_rows(spark, data_dir))
    return out.select("experiment_id", "metric", "variation_id", "mean", "std", "n",
                      "total_numerator", "total_denominator", "distribution")


def posterior_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.posterior_draws(S.arm_summary(_all_rows(spark, data_dir)))


def credible_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = S.arm_summary(_all_rows(spark, data_dir))
    return S.credible_interval(S.posterior_draws(summary))


def _uplift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = S.arm_summary(_all_rows(spark, data_dir))
    return S.uplift_stats(S.uplift_draws(summary, S.posterior_draws(summary)))


def uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.uplift(_uplift_stats(spark, data_dir))


def win_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.win_risk(_uplift_stats(spark, data_dir))


def verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.verdict(_uplift_stats(spark, data_dir))


def uplift_density(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = S.arm_summary(_all_rows(spark, data_dir))
    return S.uplift_density(S.uplift_draws(summary, S.posterior_draws(summary)))


# --------------------------------------------------------------- reports

def metric_bayesian_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.metric_bayesian_report(analysis(spark, data_dir), FLAGSHIP_METRIC)


def metric_bayesian_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of all 36 metrics for every catalogued experiment's current
    phase."""
    return RP.all_verdicts_report(analysis(spark, data_dir, shared=True))


def metric_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.metric_trend_report(analysis(spark, data_dir), TREND_METRIC)


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.cohort_report(analysis(spark, data_dir), COHORT_VIEW)


def cohort_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative trend and cohort heatmap of time."""
    return RP.cohort_report(analysis(spark, data_dir), "time")


def cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative trend and cohort heatmap of retention."""
    return RP.cohort_report(analysis(spark, data_dir), "retention")


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.category_report(analysis(spark, data_dir, shared=True), REPORT_CATEGORY)


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.full_report(analysis(spark, data_dir, shared=True))


def all_metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.all_metric_trends(analysis(spark, data_dir, shared=True))


# ------------------------------------------------------ reports by phase

def all_phases(spark: SparkSession, data_dir: str, shared: bool = False) -> PH.Phases:
    """Every phase of every experiment; an open one ends on the last logged day."""
    sources = Sources(spark, data_dir)
    return PH.Phases.build(sources, default_as_of(sources), shared)


def phase_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of all 36 metrics for every phase of every experiment."""
    return PH.phase_metric_report(all_phases(spark, data_dir, shared=True))


def phase_cohort_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return PH.phase_cohort_views(all_phases(spark, data_dir, shared=True))


def exposure_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EU.exposure_health_report(all_phases(spark, data_dir))


def revenue_significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EU.revenue_significance_report(all_phases(spark, data_dir))


def explore_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return EU.explore_funnel(all_phases(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EU.segment_report(all_phases(spark, data_dir))


def experiment_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EU.experiment_interaction_report(all_phases(spark, data_dir))


def novelty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PE.novelty_report(all_phases(spark, data_dir), default_as_of(Sources(spark, data_dir)).date())


def subscription_survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PE.subscription_survival_report(all_phases(spark, data_dir))


def bot_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PE.bot_shift_report(all_phases(spark, data_dir))


def verdict_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of all 36 metrics on every day of every phase."""
    return VH.verdict_history_report(all_phases(spark, data_dir, shared=True))


def responder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.responder_report(all_phases(spark, data_dir))


def experiment_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.experiment_size_plan(Sources(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return LQ.log_quality_report(Sources(spark, data_dir))


# ------------------------------------------------------------ batch jobs

def table_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the batch jobs of ``data_dir`` keep their tables."""
    return f"{shared_root(spark)}/splitlens-tables/{data_tag(data_dir)}"


def phase_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what each user did in each phase and return the table."""
    return store_phase_users(all_phases(spark, data_dir), f"{table_folder(spark, data_dir)}/phase-users")


def exposure_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new rows of the exposure log to the stored index and return it."""
    path = f"{table_folder(spark, data_dir)}/exposure-index"
    follow_exposures(spark, data_dir, path).awaitTermination()
    return read_exposure_index(spark, path)


def daily_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job and return the stored snapshot table."""
    folder = table_folder(spark, data_dir)
    as_of = default_as_of(Sources(spark, data_dir))
    J.daily_snapshot_job(spark, data_dir, f"{folder}/snapshots", as_of)
    return J.read_partitioned(spark, f"{folder}/snapshots", J.SNAPSHOT_SCHEMA)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshots as of the day before the last logged day, merge those
    as of the last day into them, and return the stored table."""
    path = f"{run_folder(spark, 'snapshot-upsert')}/snapshots"
    sources = Sources(spark, data_dir)
    as_of = default_as_of(sources)
    day_before = as_of - dt.timedelta(days=1)
    before, now = (CAT.running_experiments(sources.table("experiments"), day) for day in (day_before, as_of))
    both = Analysis.build(sources, before.unionByName(now), shared=True)
    J.daily_snapshot_job(spark, data_dir, path, day_before, run_time=day_before, within=both)
    updates, failed = J.snapshot_rows(both.at(now), run_time=as_of)
    if failed:
        raise RuntimeError(f"metrics without snapshots: {failed}")
    J.write_snapshots(spark, updates, path)
    return J.read_partitioned(spark, path, J.SNAPSHOT_SCHEMA)


def _stored_snapshots(spark: SparkSession, data_dir: str):
    """The snapshot table, brought up to date if the data folder has changed."""
    folder = table_folder(spark, data_dir)
    sources = Sources(spark, data_dir)
    as_of = default_as_of(sources)
    J.refresh_snapshots(spark, data_dir, f"{folder}/snapshots", as_of)
    windows = CAT.running_experiments(sources.table("experiments"), as_of)
    return J.read_partitioned(spark, f"{folder}/snapshots", J.SNAPSHOT_SCHEMA), windows, folder, as_of


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, windows, _, _ = _stored_snapshots(spark, data_dir)
    return J.snapshot_summary(snaps, windows)


def snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, windows, _, _ = _stored_snapshots(spark, data_dir)
    return J.snapshot_trend(snaps, windows)


def results_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bayesian and trend results from the stored snapshots."""
    _, _, folder, as_of = _stored_snapshots(spark, data_dir)
    J.results_publish_job(spark, data_dir, f"{folder}/snapshots", f"{folder}/results", as_of)
    out = J.read_partitioned(spark, f"{folder}/results", J.RESULT_SCHEMA)
    return out.where(F.col("query_type").isin("bayesian", "trend"))


def heatmap_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort heatmaps of the running experiments."""
    folder = table_folder(spark, data_dir)
    as_of = default_as_of(Sources(spark, data_dir))
    J.heatmap_publish_job(spark, data_dir, f"{folder}/results", as_of)
    out = J.read_partitioned(spark, f"{folder}/results", J.RESULT_SCHEMA)
    return out.where(F.col("query_type") == "heatmap")
