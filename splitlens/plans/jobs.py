"""Daily batch jobs: metric snapshots and published results.

``daily_snapshot_job`` computes every non-heatmap metric over the current
phase of each running experiment and upserts the rows into a snapshot table
partitioned by (experiment_id, metric). ``results_publish_job`` turns stored
snapshots into one 'bayesian' and one 'trend' result per experiment, metric
and window without reading events; ``heatmap_publish_job`` stores the three
cohort heatmaps. Results are replaced by key, so reruns are idempotent.

Writes are staged: the merged rows of the touched partitions are first written
to a new folder of this run, then swapped into the table with a dynamic
partition overwrite, so a table is never overwritten by a plan that still
reads it, and untouched partitions are left alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.operators.context import Analysis
from splitlens.operators.registry import (HEATMAP_METRICS, METRIC_ROW_COLUMNS, SNAPSHOT_METRICS,
                                          build_metric, project_rows, spec)
from splitlens.plans import stats as S
from splitlens.plans import trends as TR
from splitlens.runtime import materialize, run_each, run_folder
from splitlens.sources.catalog import running_experiments
from splitlens.sources.tables import TABLES, Sources, table_path

log = logging.getLogger(__name__)

SNAPSHOT_KEY = ["experiment_id", "metric", "variation_id", "event_date", "segment", "cohort_day",
                "start_date"]
SNAPSHOT_COLUMNS = METRIC_ROW_COLUMNS + ["start_date", "end_date", "updated_at", "result_json"]
SNAPSHOT_PARTITIONS = ["experiment_id", "metric"]
# Raised when metrics change their meaning, so that stored snapshots are redone.
SNAPSHOT_VERSION = 1

RESULT_KEY = ["query_type", "experiment_id", "metric", "category", "start_date", "end_date"]
RESULT_COLUMNS = ["query_type", "experiment_id", "metric", "category", "start_date", "end_date",
                  "result_json", "updated_at"]
RESULT_PARTITIONS = ["query_type", "experiment_id"]

_KINDS = {"event_date": T.DateType(), "cohort_day": T.IntegerType(), "value": T.DoubleType(),
          "numerator": T.DoubleType(), "denominator": T.LongType(), "start_date": T.DateType(),
          "end_date": T.DateType(), "updated_at": T.TimestampType()}
SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, _KINDS.get(c, T.StringType()))
                                for c in SNAPSHOT_COLUMNS])
RESULT_SCHEMA = T.StructType([T.StructField(c, _KINDS.get(c, T.StringType()))
                              for c in RESULT_COLUMNS])


# ---------------------------------------------------------------- table io

def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned table in the declared column order (empty when absent),
    without the blank rows that stand in emptied partitions."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("updated_at").isNotNull()).select(*schema.fieldNames())


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _replace_partitions(spark: SparkSession, merged: DataFrame, old: DataFrame, path: str,
                        partitions: list[str], kind: str) -> None:
    """Write ``merged`` in place of ``old``, the rows of the partitions to be
    replaced. A partition that has no rows any more gets one blank row, since
    a dynamic overwrite leaves partitions without new rows as they are."""
    emptied = old.select(*partitions).distinct().join(merged, partitions, "left_anti")
    merged = merged.unionByName(emptied, allowMissingColumns=True)
    staging = run_folder(spark, kind)
    merged.write.mode("overwrite").parquet(staging)
    # One task per table partition: each task keeps a single file open and
    # every touched partition is rewritten as one file.
    staged = spark.read.parquet(staging).select(*merged.columns).repartition(*partitions)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))
    _remove_own(spark, staging)


# ------------------------------------------------------------ snapshots

def snapshot_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``existing`` snapshot rows.

    Every update row wins over an existing row with the same key (NULL key
    parts equal each other); among updates of one key the latest
    ``updated_at`` wins. Other existing rows are kept unchanged.
    """
    cols = SNAPSHOT_COLUMNS
    latest = (updates.groupBy(*SNAPSHOT_KEY)
              .agg(F.max_by(F.struct(*[c for c in cols if c not in SNAPSHOT_KEY]),
                            F.col("updated_at")).alias("r"))
              .select(*SNAPSHOT_KEY, "r.*").select(*cols))
    kept = existing.join(latest, _null_safe_on(existing, latest, SNAPSHOT_KEY), "left_anti")
    return kept.select(*cols).unionByName(latest)


def write_snapshots(spark: SparkSession, updates: DataFrame, path: str,
                    recomputed: DataFrame | None = None) -> None:
    """Upsert ``updates`` into the snapshot table at ``path``, rewriting only
    the (experiment, metric) partitions they touch.

    ``recomputed`` names the (experiment_id, metric, start_date) whose rows are
    complete in ``updates``: their stored rows that no longer exist go.
    """
    existing = read_partitioned(spark, path, SNAPSHOT_SCHEMA)
    touched = updates.select(*SNAPSHOT_PARTITIONS)
    if recomputed is not None:
        touched = touched.union(recomputed.select(*SNAPSHOT_PARTITIONS))
    old = existing.join(touched.distinct(), SNAPSHOT_PARTITIONS, "left_semi")
    kept = old if recomputed is None else old.join(recomputed, [*SNAPSHOT_PARTITIONS, "start_date"], "left_anti")
    _replace_partitions(spark, snapshot_upsert(kept, updates), old, path, SNAPSHOT_PARTITIONS, "snapshots")


def snapshot_rows(ctx: Analysis, keys=SNAPSHOT_METRICS, run_time: dt.datetime | None = None
                  ) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Snapshot rows of ``keys`` for the analysed windows: metric rows with the
    window, run time and the metric's full output row as JSON. A NULL arm is
    stored as 'default'. Returns the rows and the (metric, error) failures."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    def one(key):
        out = build_metric(ctx, key)
        payload = F.to_json(F.struct(*[F.col(c) for c in out.columns]))
        return materialize(project_rows(key, out.withColumn("_json", payload), extra=["_json"]))

    frames, failed = [], []
    for key, frame, exc in run_each(keys, one):
        if exc is None:
            frames.append(frame)
        else:
            log.warning("snapshot of %s failed: %s", key, exc)
            failed.append((key, str(exc)))
    if not frames:
        return None, failed
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    rows = (rows.join(ctx.bcast_windows(), "experiment_id")
            .withColumn("variation_id", F.coalesce(F.col("variation_id"), F.lit("default")))
            .withColumn("updated_at", F.lit(str(run_time)).cast("timestamp"))
            .withColumnRenamed("_json", "result_json"))
    return rows.select(*SNAPSHOT_COLUMNS), failed


def daily_snapshot_job(spark: SparkSession, data_dir: str, snapshot_path: str, as_of,
                       run_time: dt.datetime | None = None, keys=SNAPSHOT_METRICS,
                       within: Analysis | None = None) -> DataFrame:
    """Snapshot every non-heatmap metric (or the metrics ``keys``) of each
    running experiment's current phase and upsert it; returns the
    per-metric run status. ``within`` is an analysis of these and other windows
    of the same folder, for jobs that read the logs once for several snapshots."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    keys = list(keys)
    sources = Sources(spark, data_dir)
    windows = running_experiments(sources.table("experiments"), as_of)
    ctx = within.at(windows) if within else Analysis.build(sources, windows, shared=True)
    rows, failed = snapshot_rows(ctx, keys, run_time)
    if rows is not None:
        done = F.array(*[F.lit(k) for k in keys if k not in dict(failed)])
        recomputed = ctx.windows.select("experiment_id", F.explode(done).alias("metric"), "start_date")
        write_snapshots(spark, rows, snapshot_path, recomputed)
    status = [(k, "ok", None) for k in keys if k not in dict(failed)]
    status += [(k, "error", msg) for k, msg in failed]
    return spark.createDataFrame(status, "metric string, status string, message string")


def input_files(spark: SparkSession, data_dir: str) -> list[tuple[str, str, int, int]]:
    """Table, path, size and time of every file of the raw tables."""
    jvm = spark.sparkContext._jvm
    files = []
    for name in TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            listed = fs.listFiles(path, True)
            while listed.hasNext():
                f = listed.next()
                files.append((name, f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(files)


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A checksum of the name, size and time of every file of the raw tables."""
    return hashlib.sha256(repr(input_files(spark, data_dir)).encode()).hexdigest()


def refresh_snapshots(spark: SparkSession, data_dir: str, snapshot_path: str, as_of) -> bool:
    """Run :func:`daily_snapshot_job` unless the stored snapshots were made from
    the same files as of the same moment; says whether it ran. The state is kept
    beside the table and written last, so a broken run is repeated."""
    state_path = f"{snapshot_path}-state"
    state = f"{SNAPSHOT_VERSION} {as_of} {input_state(spark, data_dir)}"
    if table_exists(spark, f"{state_path}/_SUCCESS") and spark.read.parquet(state_path).first()[0] == state:
        return False
    status = daily_snapshot_job(spark, data_dir, snapshot_path, as_of)
    if not status.where(F.col("status") != "ok").isEmpty():
        return True
    spark.createDataFrame([(state,)], "state string").write.mode("overwrite").parquet(state_path)
    return True


def _window_rows(snapshots: DataFrame, windows: DataFrame) -> DataFrame:
    w = windows.select("experiment_id", F.col("start_date").alias("_s"),
                       F.col("end_date").alias("_e"))
    return (snapshots.join(F.broadcast(w), "experiment_id")
            .where((F.col("start_date") == F.col("_s")) & (F.col("end_date") == F.col("_e"))
                   & F.col("event_date").between(F.col("_s"), F.col("_e")))
            .drop("_s", "_e"))


def snapshot_summary(snapshots: DataFrame, windows: DataFrame, seed=S.DEFAULT_SEED) -> DataFrame:
    """Per (metric, arm) summary with credible interval from stored rows of
    each window ('default' is an arm of its own); no event table is read."""
    rows = _window_rows(snapshots, windows)
    summary = S.arm_summary(rows)
    ci = S.credible_interval(S.posterior_draws(summary, seed))
    return summary.join(ci, S.arm_of(summary)).select(
        "experiment_id", "metric", "category", "variation_id", "mean", "std", "n",
        "total_numerator", "total_denominator", "ci_low", "ci_high")


def snapshot_trend(snapshots: DataFrame, windows: DataFrame) -> DataFrame:
    """Trend (gaps 0) of each metric from stored rows of each window."""
    rows = _window_rows(snapshots, windows)
    return TR.trend(rows, fill=0).select(
        "experiment_id", "metric", "category", "variation_id", "event_date", "value",
        "numerator", "denominator")


# ------------------------------------------------------------- results

def write_results(spark: SparkSession, new_rows: DataFrame, path: str,
                  recomputed: DataFrame | None = None) -> None:
    """Replace result rows by key; rows of other keys are kept.

    ``recomputed`` names the (query_type, experiment_id, start_date, end_date)
    whose results are complete in ``new_rows``: others stored for them go.
    """
    existing = read_partitioned(spark, path, RESULT_SCHEMA)
    touched = new_rows.select(*RESULT_PARTITIONS)
    if recomputed is not None:
        touched = touched.union(recomputed.select(*RESULT_PARTITIONS))
    old = existing.join(touched.distinct(), RESULT_PARTITIONS, "left_semi")
    other = old if recomputed is None else old.join(recomputed, [*RESULT_PARTITIONS, "start_date", "end_date"], "left_anti")
    kept = other.join(new_rows.select(*RESULT_KEY), _null_safe_on(other, new_rows, RESULT_KEY),
                    "left_anti")
    merged = kept.select(*RESULT_COLUMNS).unionByName(new_rows.select(*RESULT_COLUMNS))
    _replace_partitions(spark, merged, old, path, RESULT_PARTITIONS, "results")


def _with_window(df: DataFrame, windows: DataFrame) -> DataFrame:
    return df.join(F.broadcast(windows.select("experiment_id", "start_date", "end_date")),
                   "experiment_id")


def results_publish_job(spark: SparkSession, data_dir: str, snapshot_path: str,
                        results_path: str, as_of, seed=S.DEFAULT_SEED,
                        run_time: dt.datetime | None = None) -> None:
    """Write a 'bayesian' and a 'trend' result per experiment, metric and
    window from the stored snapshots (the catalogue gives the windows)."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    windows = running_experiments(Sources(spark, data_dir).table("experiments"), as_of)
    snaps = read_partitioned(spark, snapshot_path, SNAPSHOT_SCHEMA)
    group = ["experiment_id", "metric", "category"]
    summ = snapshot_summary(snaps, windows, seed)
    bayes = (summ.groupBy(*group)
             .agg(F.to_json(F.sort_array(F.collect_list(F.struct(
                 "variation_id", "mean", "std", "n", "total_numerator", "total_denominator",
                 "ci_low", "ci_high")))).alias("result_json"))
             .withColumn("query_type", F.lit("bayesian")))
    tr = snapshot_trend(snaps, windows)
    trend_json = (tr.groupBy(*group)
                  .agg(F.to_json(F.sort_array(F.collect_list(F.struct(
                      "variation_id", "event_date", "value", "numerator", "denominator"))))
                       .alias("result_json"))
                  .withColumn("query_type", F.lit("trend")))
    # Every metric with stored rows in the window gets both results, even when
    # all its values are NULL and the summary is empty.
    present = _window_rows(snaps, windows).select(*group).distinct()
    bayes = (present.join(bayes.drop("query_type"), group, "left")
             .withColumn("result_json", F.coalesce(F.col("result_json"), F.lit("[]")))
             .withColumn("query_type", F.lit("bayesian")))
    new_rows = (_with_window(bayes.unionByName(trend_json), windows)
                .withColumn("updated_at", F.lit(str(run_time)).cast("timestamp"))
                .select(*RESULT_COLUMNS))
    kinds = F.explode(F.array(F.lit("bayesian"), F.lit("trend"))).alias("query_type")
    recomputed = windows.select(kinds, "experiment_id", "start_date", "end_date")
    write_results(spark, materialize(new_rows), results_path, recomputed)


def heatmap_results(ctx: Analysis, run_time: dt.datetime) -> DataFrame:
    """One 'heatmap' result per window and cohort metric; a metric without
    rows gets an empty grid."""
    frames = []
    for key in HEATMAP_METRICS:
        grid = TR.cohort_heatmap(project_rows(key, build_metric(ctx, key)))
        frames.append(grid.groupBy("experiment_id", "metric")
                      .agg(F.to_json(F.sort_array(F.collect_list(F.struct(
                          "variation_id", "cohort_day", "value")))).alias("result_json")))
    grids = frames[0].unionByName(frames[1]).unionByName(frames[2])
    keys = F.array(*[F.lit(k) for k in HEATMAP_METRICS])
    cats = F.create_map(*[x for k in HEATMAP_METRICS for x in (F.lit(k), F.lit(spec(k).category))])
    base = (ctx.windows.withColumn("metric", F.explode(keys))
            .withColumn("category", cats[F.col("metric")]))
    return (base.join(grids, ["experiment_id", "metric"], "left")
            .withColumn("result_json", F.coalesce(F.col("result_json"), F.lit("[]")))
            .withColumn("query_type", F.lit("heatmap"))
            .withColumn("updated_at", F.lit(str(run_time)).cast("timestamp"))
            .select(*RESULT_COLUMNS))


def heatmap_publish_job(spark: SparkSession, data_dir: str, results_path: str, as_of,
                        run_time: dt.datetime | None = None) -> None:
    """Compute the three cohort heatmaps of each running experiment and
    replace their 'heatmap' results."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    sources = Sources(spark, data_dir)
    windows = running_experiments(sources.table("experiments"), as_of)
    ctx = Analysis.build(sources, windows)
    write_results(spark, materialize(heatmap_results(ctx, run_time)), results_path)


__all__ = ["daily_snapshot_job", "heatmap_publish_job", "results_publish_job", "snapshot_rows",
           "snapshot_summary", "snapshot_trend", "snapshot_upsert", "write_results",
           "write_snapshots"]
