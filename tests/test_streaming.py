"""The streaming refresh keeps stored snapshots equal to a fresh batch run.

The exposure log of the smallest scale is split by day into an early and a
late file. The early file alone is streamed first; then the late file lands
and only it is read; then a run without new files changes nothing. After
each refresh the rows it wrote equal the snapshot rows computed directly from
the data present at that point.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from splitlens.operators.context import Analysis
from splitlens.plans import jobs as J
from splitlens.sources import Sources, running_experiments
from splitlens.streaming import snapshot_refresh
from splitlens.streaming.refresh import newest_as_of
from tests.conftest import RAW_TABLES, frame_diff

KEYS = ["aov", "continue", "all_retention_d1", "cumulative_ltv"]


def _input_rows(query) -> int:
    return sum(p["numInputRows"] for p in query.recentProgress)


def _direct(spark, data_dir):
    as_of = newest_as_of(spark, data_dir)
    sources = Sources(spark, data_dir)
    ctx = Analysis.build(sources, running_experiments(sources.table("experiments"), as_of),
                         shared=True)
    rows, failed = J.snapshot_rows(ctx, KEYS)
    assert not failed
    return rows.drop("updated_at").toPandas()


def _latest_stored(spark, path):
    stored = J.read_partitioned(spark, path, J.SNAPSHOT_SCHEMA)
    newest = stored.agg(F.max("updated_at")).first()[0]
    return stored.where(F.col("updated_at") == newest).drop("updated_at").toPandas()


def test_refresh_follows_new_exposure_files(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    data = tmp_path / "data"
    data.mkdir()
    for t in RAW_TABLES:
        if t != "assignments":
            shutil.copy(os.path.join(src, f"{t}.parquet"), data / f"{t}.parquet")
    log = pq.read_table(os.path.join(src, "assignments.parquet"))
    days = sorted(set(log.column("event_date").to_pylist()))
    cutoff = days[int(len(days) * 0.7)]
    early = log.filter(pc.less_equal(log["event_date"], cutoff))
    late = log.filter(pc.greater(log["event_date"], cutoff))
    assert early.num_rows and late.num_rows
    folder = data / "assignments.parquet"
    folder.mkdir()
    pq.write_table(early, folder / "part-0.parquet")

    snaps, stream = str(tmp_path / "snapshots"), str(tmp_path / "stream")

    query = snapshot_refresh(spark, str(data), snaps, stream, keys=KEYS)
    query.awaitTermination()
    assert _input_rows(query) == early.num_rows
    assert frame_diff(_latest_stored(spark, snaps), _direct(spark, str(data))) is None

    pq.write_table(late, folder / "part-1.parquet")
    query = snapshot_refresh(spark, str(data), snaps, stream, keys=KEYS)
    query.awaitTermination()
    assert _input_rows(query) == late.num_rows
    want = _direct(spark, str(data))
    assert len(want) > 0
    assert frame_diff(_latest_stored(spark, snaps), want) is None

    before = J.read_partitioned(spark, snaps, J.SNAPSHOT_SCHEMA).toPandas()
    query = snapshot_refresh(spark, str(data), snaps, stream, keys=KEYS)
    query.awaitTermination()
    assert _input_rows(query) == 0
    after = J.read_partitioned(spark, snaps, J.SNAPSHOT_SCHEMA).toPandas()
    assert frame_diff(after, before) is None


def test_refresh_needs_a_folder(spark, data_root, tmp_path):
    with pytest.raises(ValueError):
        snapshot_refresh(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "s"),
                         str(tmp_path / "c"))
