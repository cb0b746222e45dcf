"""Batch jobs: idempotent upserts, results replaced by key, failure isolation."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from splitlens.operators import registry
from splitlens.operators.context import Analysis
from splitlens.plans import jobs as J
from splitlens.plans import reports as RP
from splitlens.sources.catalog import running_experiments
from splitlens.sources.tables import Sources
from tests.test_hand_worked import case_dir

__all__ = ["case_dir"]

AS_OF = dt.datetime(2026, 1, 6, 23, 59, 59)
T0, T1 = dt.datetime(2026, 1, 7, 1), dt.datetime(2026, 1, 7, 2)


def _snap(spark, rows):
    return spark.createDataFrame(rows, J.SNAPSHOT_SCHEMA)


def _row(arm, day, segment, value, updated):
    return ("e", "m", "c", arm, day, segment, None, value, value, 1, dt.date(2026, 1, 1),
            dt.date(2026, 1, 9), updated, "{}")


def test_snapshot_upsert_latest_wins_and_is_idempotent(spark):
    d = dt.date(2026, 1, 2)
    existing = _snap(spark, [_row("0", d, None, 1.0, T0), _row("1", d, None, 2.0, T0)])
    updates = _snap(spark, [_row("0", d, None, 5.0, T0), _row("0", d, None, 6.0, T1),
                            _row("0", d, "US", 7.0, T1)])
    once = J.snapshot_upsert(existing, updates)
    got = {(r["variation_id"], r["segment"]): r["value"] for r in once.collect()}
    assert got == {("0", None): 6.0, ("1", None): 2.0, ("0", "US"): 7.0}
    twice = J.snapshot_upsert(once, updates)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_failing_metric_gets_error_row(spark, case_dir, monkeypatch):
    def broken(ctx):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(registry.METRICS, "edit",
                        registry.MetricSpec("edit", "engagement", broken, "edit_ratio",
                                            "total_edit", "unique_edit_users"))
    sources = Sources(spark, case_dir)
    ctx = Analysis.build(sources, running_experiments(sources.table("experiments"), AS_OF))
    rows = RP.category_report(ctx, "engagement").collect()
    errors = [r for r in rows if r["status"] == "error"]
    assert [(r["metric"], r["variation_id"], r["mean"]) for r in errors] == [("edit", None, None)]
    assert "cumulative_lt" in {r["metric"] for r in rows if r["status"] == "ok"}
    with pytest.raises(RuntimeError, match="made-up failure"):
        RP.all_verdicts_report(ctx, "engagement")
    trends = {r[0] for r in RP.all_metric_trends(ctx, "engagement").select("metric").distinct().collect()}
    assert "cumulative_lt" in trends and "edit" not in trends
    with pytest.raises(ValueError):
        RP.category_report(ctx, "unknown")


def test_an_update_keeps_rows_it_does_not_name(spark):
    path = f"{tempfile.mkdtemp(prefix='splitlens-jobs-')}/snapshots"
    d = dt.date(2026, 1, 2)
    J.write_snapshots(spark, _snap(spark, [_row("0", d, None, 1.0, T0), _row("1", d, None, 2.0, T0)]), path)
    J.write_snapshots(spark, _snap(spark, [_row("0", d, None, 3.0, T1)]), path)
    stored = J.read_partitioned(spark, path, J.SNAPSHOT_SCHEMA).collect()
    assert {r.variation_id: r.value for r in stored} == {"0": 3.0, "1": 2.0}


def test_snapshots_are_made_again_only_for_new_input(spark, case_dir, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='splitlens-jobs-')}/snapshots"
    assert J.refresh_snapshots(spark, case_dir, path, AS_OF)
    with monkeypatch.context() as m:
        m.setattr(J, "build_metric", lambda *a: pytest.fail("read the events again"))
        assert not J.refresh_snapshots(spark, case_dir, path, AS_OF)
    assert J.refresh_snapshots(spark, case_dir, path, AS_OF - dt.timedelta(days=1))
    monkeypatch.setattr(J, "input_state", lambda *a: "other files")
    assert J.refresh_snapshots(spark, case_dir, path, AS_OF - dt.timedelta(days=1))
