"""A compact table of exposures that grows with the log.

The exposure log is read as a stream. Each micro-batch is reduced to one row per
experiment, user, arm, log day and day of exposure, with the first and last
timestamp, and stored as a part of its own, named by the batch. A batch that is
repeated after a failure replaces its own part, so nothing is lost or doubled,
and old log rows are never read again. Readers merge the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from splitlens.operators.attribution import exposure_index, merged_index
from splitlens.plans.jobs import table_exists
from splitlens.sources.tables import TABLES, table_path
from splitlens.streaming.refresh import _is_folder


def follow_exposures(spark: SparkSession, data_dir: str, index_path: str, available_now: bool = True,
                     processing_time: str = "10 minutes", files_per_batch: int = 1000) -> StreamingQuery:
    """Start the stream that keeps the index at ``index_path`` up to date.

    ``data_dir/assignments.parquet`` may be one file or a folder that files land
    in. With ``available_now`` the files present now are added and the stream
    stops; otherwise it looks for new ones every ``processing_time``.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        exposure_index(batch).write.mode("overwrite").parquet(f"{index_path}/parts/batch={batch_id}")

    log = spark.readStream.schema(TABLES["assignments"]).option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, "assignments")
    if not _is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        log, path = log.option("pathGlobFilter", name), folder
    writer = log.parquet(path).writeStream.foreachBatch(add).option("checkpointLocation", f"{index_path}/progress")
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def read_exposure_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index after all batches so far; ``attribution.log_of`` turns it into a
    log that every attribution rule reads."""
    parts = f"{index_path}/parts"
    if not table_exists(spark, parts):
        return exposure_index(spark.createDataFrame([], TABLES["assignments"]))
    return merged_index(spark.read.parquet(parts).drop("batch"))
