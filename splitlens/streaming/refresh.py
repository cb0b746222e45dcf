"""Refresh stored snapshots when new exposure files arrive.

Snapshots are a daily batch: every run recomputes each running experiment's
current phase, because late exposure and event rows can change any day of it.
The snapshot job is idempotent (rows are upserted by key and only touched
partitions are rewritten), so it can be driven by data instead of a clock.

``snapshot_refresh`` is a Structured Streaming query over the exposure log's
folder. Each micro-batch that brings new exposure files reruns the snapshot
job as of the end of the newest day logged so far. The stream's checkpoint
records which files have been seen: a restarted refresh resumes where it
stopped, a batch repeated after a failure rewrites the same partitions with
the same rows, and a run with no new files does nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from splitlens.plans import jobs as J
from splitlens.runtime import data_tag, shared_root
from splitlens.sources.tables import TABLES, read_table, table_path

log = logging.getLogger(__name__)


def newest_as_of(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    """End (23:59:59) of the newest day in the exposure log, None when empty."""
    last = read_table(spark, data_dir, "assignments").agg(F.max("event_date")).first()[0]
    return None if last is None else dt.datetime.combine(last, dt.time(23, 59, 59))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def snapshot_refresh(spark: SparkSession, data_dir: str, snapshot_path: str,
                     checkpoint_location: str | None = None, keys=J.SNAPSHOT_METRICS,
                     available_now: bool = True,
                     processing_time: str = "1 hour") -> StreamingQuery:
    """Start the refresh stream and return its query.

    ``data_dir/assignments.parquet`` must be a folder that new parquet files
    land in. With ``available_now`` the query processes the files present
    now and stops (for a scheduled run); otherwise it keeps running and
    checks for new files every ``processing_time``. ``checkpoint_location``
    defaults to a folder under the cluster's shared checkpoint folder, keyed
    by the snapshot table.
    """
    log_path = table_path(data_dir, "assignments")
    if not _is_folder(spark, log_path):
        raise ValueError(f"{log_path} must be a folder of parquet files to be streamed")
    if checkpoint_location is None:
        tag = data_tag(snapshot_path)
        checkpoint_location = f"{shared_root(spark)}/splitlens-streams/snapshots-{tag}"
    keys = list(keys)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        as_of = newest_as_of(spark, data_dir)
        if as_of is None:
            return
        status = J.daily_snapshot_job(spark, data_dir, snapshot_path, as_of, keys=keys)
        failed = status.where(F.col("status") != "ok").collect()
        for row in failed:
            log.warning("refresh %s: metric %s failed: %s", batch_id, row["metric"],
                        row["message"])

    writer = (spark.readStream.schema(TABLES["assignments"]).parquet(log_path)
              .writeStream.foreachBatch(refresh)
              .option("checkpointLocation", checkpoint_location)
              .queryName(f"snapshot-refresh-{data_tag(snapshot_path)}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
