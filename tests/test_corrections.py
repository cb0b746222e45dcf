"""Cases that stored tables, windows and long experiments must get right."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from splitlens.functions.numeric import WIDE, round_ratio_int
from splitlens.operators.context import Analysis
from splitlens.operators.registry import build_metric
from splitlens.plans import jobs as J

DAY = dt.date(2026, 3, 2)
STARTED = dt.datetime(2026, 3, 5)


class MadeUpSources:
    """Tables that a test builds, read without date bounds."""

    def __init__(self, spark, **tables):
        self.spark, self.tables = spark, tables

    def table(self, name):
        return self.tables[name]

    def scan(self, name, start=None, end=None):
        return self.tables[name]


def test_cumulative_retention_does_not_depend_on_other_experiments(spark):
    ntz = "experiment_id string, user_id string, variation_id string, event_date date, timestamp_assigned timestamp_ntz"
    rows = [("e1", "u", "0", DAY, dt.datetime(2026, 3, 2, 1)), ("e1", "v", "1", DAY, dt.datetime(2026, 3, 2, 1)),
            ("e2", "w", "0", dt.date(2026, 4, 2), dt.datetime(2026, 4, 2, 1))]
    seen = [("u", DAY, 1, "DE"), ("v", dt.date(2026, 4, 1), 1, "DE"), ("w", dt.date(2026, 4, 3), 1, "DE")]
    sources = MadeUpSources(spark, assignments=spark.createDataFrame(rows, ntz),
                            active_users=spark.createDataFrame(seen, "user_id string, active_date date, keep_alive_flag int, country string"))
    windows = spark.createDataFrame([("e1", DAY, dt.date(2026, 3, 4)), ("e2", dt.date(2026, 4, 1), dt.date(2026, 4, 4))],
                                    "experiment_id string, start_date date, end_date date")
    def rows_of(w):
        out = build_metric(Analysis.build(sources, w), "cumulative_retention").where("experiment_id = 'e1'")
        return sorted(map(str, out.collect()))
    alone, beside = rows_of(windows.where("experiment_id = 'e1'")), rows_of(windows)
    assert alone == beside and len(alone) == 6


def test_large_experiments_do_not_overflow(spark):
    t, a = (F.lit(x).cast("long") for x in (6_000_000_000, 3_000_000_000))
    y = F.lit(10**6).cast(WIDE) * t * a
    assert spark.range(1).select(round_ratio_int(y * 2, y, 4)).first()[0] == 2.0


def snapshot(spark, arms, run_time):
    row = {"experiment_id": "e", "metric": "aov", "category": "business", "event_date": DAY, "value": 1.0,
           "start_date": DAY, "end_date": DAY, "updated_at": run_time}
    return spark.createDataFrame([tuple((row | {"variation_id": a}).get(c) for c in J.SNAPSHOT_COLUMNS) for a in arms], J.SNAPSHOT_SCHEMA)


def test_rows_that_vanished_leave_the_snapshot(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    window = spark.createDataFrame([("e", "aov", DAY)], "experiment_id string, metric string, start_date date")
    def stored():
        return sorted(r.variation_id for r in J.read_partitioned(spark, path, J.SNAPSHOT_SCHEMA).collect())
    J.write_snapshots(spark, snapshot(spark, ["0", "1"], STARTED), path, window)
    J.write_snapshots(spark, snapshot(spark, ["1"], STARTED), path, window)
    assert stored() == ["1"]
    J.write_snapshots(spark, snapshot(spark, [], STARTED), path, window)
    assert stored() == []
    J.write_snapshots(spark, snapshot(spark, ["2"], STARTED), path, window)
    assert stored() == ["2"]


def test_open_windows_end_on_the_same_day_in_every_time_zone():
    code = """
import datetime as dt
from splitlens.runtime import build_session
from splitlens.sources.catalog import current_windows
spark = build_session("local[1]", 1)
raw = spark.sql('''SELECT 'e' name, 'running' status, '' dateCreated, array('') tags, array(named_struct('key', '0')) variations,
  array(named_struct('name', '', 'dateStarted', '2026-04-01T00:00:00Z', 'dateEnded', '')) phases''')
print("END", current_windows(raw, dt.datetime(2026, 4, 30, 23, 59, 59)).first()["end_date"])
"""
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "America/Los_Angeles", "PYTHONPATH": os.getcwd()}, capture_output=True, text=True)
    assert "END 2026-04-30" in done.stdout, done.stderr[-2000:]
