"""Nightly refresh of the stored metric snapshots.

A refresh recomputes only the windows that new rows can touch and tells which
published numbers changed. What the snapshots were made from is kept beside the
table and written last: a run that stops early is repeated as a whole, and ends
with the same table and the same list of changes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.operators.context import MAX_LOOKAHEAD_DAYS, Analysis
from splitlens.operators.registry import SNAPSHOT_METRICS
from splitlens.plans import jobs as J
from splitlens.sources.catalog import running_experiments
from splitlens.sources.tables import TABLES, Sources, row_date, table_path

STATE = "version int, as_of date, metrics string, files array<struct<name string, path string, size bigint, time bigint>>"
NUMBERS = ["value", "numerator", "denominator"]
CHANGE_COLUMNS = [*J.SNAPSHOT_KEY, "change", *[f"{side}_{c}" for c in NUMBERS for side in ("old", "new")]]
SAME = 1e-9


def differs(old: Column, new: Column) -> Column:
    apart = F.abs(old - new) >= SAME * F.greatest(F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & F.coalesce(apart, F.lit(True))


def changed_numbers(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per snapshot key whose numbers were added, changed or removed."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*J.SNAPSHOT_KEY, F.struct(*NUMBERS).alias(name))

    # Grouping takes NULL parts of a key as equal, which a join would not.
    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
    both = both.groupBy(*J.SNAPSHOT_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    other = differs(F.col("old.value"), F.col("new.value"))
    for c in NUMBERS[1:]:
        other = other | differs(F.col(f"old.{c}"), F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(other, "changed")
    return both.select(*J.SNAPSHOT_KEY, change.alias("change"), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in NUMBERS for s in ("old", "new")]).where("change IS NOT NULL")


def first_new_day(spark: SparkSession, data_dir: str, before: tuple | None, now: tuple) -> dt.date | None:
    """The earliest row date that the snapshots of state ``before`` lack; None if
    that cannot be told, as when files were replaced, and all must be redone."""
    if before is None or before[0] != now[0] or before[2] != now[2] or before[1] > now[1]:
        return None
    known, files = set(before[3]), set(now[3])
    added: dict[str, list[str]] = {}
    for name, path, *_ in files - known:
        added.setdefault(name, []).append(path)
    if known - files or "experiments" in added:
        return None
    first = before[1] + dt.timedelta(days=1)
    for name, paths in added.items():
        rows = spark.read.schema(TABLES[name]).option("basePath", table_path(data_dir, name)).parquet(*paths)
        day, undated = rows.agg(F.min(row_date(name)), F.count_if(row_date(name).isNull())).first()
        if undated:
            return None
        first = min(first, day or first)
    return first


def touched_windows(sources: Sources, windows: DataFrame, first: dt.date | None) -> DataFrame:
    """The ``windows`` that rows from day ``first`` on can change: those whose
    metrics look as far as that day, and those with new exposures, since users are
    attributed over all history."""
    if first is None:
        return windows
    exposed = sources.scan("assignments", first, sources.until).select("experiment_id").distinct().withColumn("exposed", F.lit(True))
    near = F.date_add("end_date", MAX_LOOKAHEAD_DAYS) >= F.lit(first)
    return windows.join(exposed, "experiment_id", "left").where(near | F.col("exposed")).drop("exposed")


def snapshot_refresh_job(spark: SparkSession, data_dir: str, snapshot_path: str, as_of: dt.date,
                         keys: Collection[str] = SNAPSHOT_METRICS, run_time: dt.datetime | None = None) -> DataFrame:
    """Bring the snapshots at ``snapshot_path`` to the state of day ``as_of`` and
    return the numbers that changed (``CHANGE_COLUMNS``).

    Rows dated later than ``as_of`` are left for a later refresh. Windows that are
    no longer current keep their rows. Without new rows no event table is read. A
    metric that fails raises an error before anything is stored.
    """
    state_path = f"{snapshot_path}-refreshed"
    stored = spark.read.schema(STATE).parquet(state_path).first() if J.table_exists(spark, f"{state_path}/_SUCCESS") else None
    before = stored and (stored.version, stored.as_of, stored.metrics, [tuple(f) for f in stored.files])
    now = (J.SNAPSHOT_VERSION, as_of, ",".join(keys), J.input_files(spark, data_dir))
    existing = J.read_partitioned(spark, snapshot_path, J.SNAPSHOT_SCHEMA)
    nothing = changed_numbers(existing, existing).where(F.lit(False))
    if before == now:
        return nothing

    sources = Sources(spark, data_dir, until=as_of)
    windows = running_experiments(sources.table("experiments"), dt.datetime.combine(as_of, dt.time()))
    ctx = Analysis.build(sources, touched_windows(sources, windows, first_new_day(spark, data_dir, before, now)), shared=True)
    changes = nothing
    if not ctx.windows.isEmpty():
        rows, failed = J.snapshot_rows(ctx, keys, run_time)
        if failed:
            raise RuntimeError(f"metrics without snapshots: {failed}")
        redone = ctx.windows.select("experiment_id", F.explode(F.array(*map(F.lit, keys))).alias("metric"), "start_date")
        # Written before the table is touched, so that a repeated run finds it.
        path = f"{snapshot_path}-changes/{hashlib.sha256(repr((before, now)).encode()).hexdigest()[:16]}"
        if not J.table_exists(spark, f"{path}/_SUCCESS"):
            old = existing.join(redone, ["experiment_id", "metric", "start_date"], "left_semi")
            changed_numbers(old, rows).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        changes = spark.read.schema(nothing.schema).parquet(path)
        J.write_snapshots(spark, rows, snapshot_path, redone)
    spark.createDataFrame([now], STATE).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(state_path)
    return changes
