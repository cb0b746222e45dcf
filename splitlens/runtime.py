"""Session settings and materialisation helpers shared by every job."""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Dates and timestamps are interpreted in UTC,
# the adaptive planner re-plans joins and coalesces small shuffles at runtime,
# and concurrent metric jobs of one report share the executors fairly instead
# of queueing behind each other.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "splitlens", checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    ``checkpoint_dir`` is applied only when the cluster has not named one in
    ``spark.checkpoint.dir`` already.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes for itself.

    The checkpoint folder is preferred because the cluster declares it shared;
    otherwise the warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def data_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, to keep outputs of inputs apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for one run's staging output inside the shared root."""
    return f"{shared_root(spark)}/splitlens-staging/{kind}-{uuid.uuid4().hex}"


def join_in_place(spark: SparkSession) -> None:
    """Let joins by a key and further columns use frames parted by the key alone;
    by default Spark moves both sides of such a join again."""
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def key_partitions(spark: SparkSession) -> int:
    """Partitions of every frame that is parted by a key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parted_by(df: DataFrame, *key: str) -> DataFrame:
    """``df`` with all rows of a ``key`` in one partition. Frames parted by the
    same key are joined and grouped by it (and further columns) in place."""
    return df.repartition(key_partitions(df.sparkSession), *key)


def materialize(df: DataFrame, key: str | None = None) -> DataFrame:
    """Compute ``df`` now and cut its lineage where the cluster allows it.

    With a checkpoint folder the rows are written there as a parquet table
    and read back: the write survives executor loss, the table is columnar
    and compressed, and later readers get column pruning and filter pushdown
    (a reliable RDD checkpoint would store serialised rows and allow
    neither). Without a checkpoint folder the rows are persisted to memory
    and disk; a lost block is recomputed from lineage.

    With ``key`` the result stays parted by that column (see
    :func:`parted_by`): its table is bucketed by it.
    """
    if key is not None:
        df = parted_by(df, key)
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
    root = checkpoint_root(spark)
    if root:
        name = uuid.uuid4().hex
        path = f"{root.rstrip('/')}/splitlens-frames/{name}"
        if key is None:
            df.write.mode("errorifexists").parquet(path)
            return spark.read.parquet(path)
        # Only the catalogue knows a table's buckets. The frame needs its name no
        # longer once it is resolved; dropping an external table keeps its files.
        table = f"splitlens_frame_{name}"
        (df.write.mode("errorifexists").format("parquet").option("path", path)
         .bucketBy(key_partitions(spark), key).saveAsTable(table))
        out = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


# Metric jobs a multi-metric report runs at the same time. Each one is a
# handful of small stages after the shared reductions, so a few in flight
# keep the executors busy while the driver plans the next.
METRIC_PARALLELISM = 4


def run_each(keys, work, max_parallel: int = METRIC_PARALLELISM) -> list:
    """Run ``work(key)`` for every key, several Spark jobs at a time.

    Each call plans and runs its own jobs; submitting them from a few threads
    overlaps the driver-side planning of one with the execution of another.
    Each thread submits to its own scheduler pool, so under FAIR scheduling a
    long metric shares the executors with the short ones instead of holding
    them first-come first-served. Returns ``(key, result, error)`` in key
    order; a failure does not stop the others.
    """
    keys = list(keys)
    if not keys:
        return []
    workers = max(1, min(max_parallel, len(keys)))
    sc = SparkContext.getOrCreate() if workers > 1 else None

    def guarded(indexed):
        i, key = indexed
        if sc is not None:
            sc.setLocalProperty("spark.scheduler.pool", f"splitlens-{i % workers}")
        try:
            return key, work(key), None
        except Exception as exc:  # reported to the caller, the rest go on
            return key, None, exc
        finally:
            if sc is not None:
                sc.setLocalProperty("spark.scheduler.pool", None)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(guarded, enumerate(keys)))
