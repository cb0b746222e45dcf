"""Catalogue parsing on a made-up export with bad and missing values."""

from __future__ import annotations

import datetime as dt

from splitlens.sources import catalog as CAT
from splitlens.sources.tables import EXPERIMENTS_SCHEMA

AS_OF = dt.datetime(2026, 5, 2, 23, 59, 59)


def _raw(spark):
    # Made-up catalogue rows covering every lenient case.
    rows = [
        ("two_phases", "running", "2025-12-18T09:12:44.000Z", ["chat", "new users"],
         [("0",), ("1",), ("2",)],
         [("Phase 1", "2026-01-15T04:36:38.000Z", "2026-01-29T23:59:59.000Z"),
          (None, "2026-04-02T00:27:40.500Z", None)]),
        ("open_now", "running", None, [" a ", "b,c"], [("0",), ("1",)],
         [("Main", "2026-03-01T00:00:00.000Z", "now")]),
        ("bad_end", "stopped", "not-a-date", [], [("0",), ("1",)],
         [("", "2026-02-02T00:00:00.000Z", "2026-13-45T00:00:00.000Z")]),
        ("old", "running", "2024-01-01T00:00:00.000Z", ["x"], [("0",), ("1",)],
         [("Main", "2026-04-20T00:00:00.000Z", "")]),
        ("no_phases", "draft", "2026-01-01T00:00:00.000Z", ["x"], [], []),
    ]
    return spark.createDataFrame(rows, EXPERIMENTS_SCHEMA)


def test_catalog(spark):
    out = {r["experiment_id"]: r for r in CAT.experiment_catalog(_raw(spark), AS_OF).collect()}
    assert set(out) == {"two_phases", "open_now", "bad_end", "no_phases"}
    assert out["two_phases"]["tags"] == "chat_newusers"
    assert out["two_phases"]["arm_count"] == 3 and out["two_phases"]["control_key"] == "0"
    assert out["two_phases"]["start_ts"] == dt.datetime(2026, 4, 2, 0, 27, 40)
    assert out["two_phases"]["end_ts"] == AS_OF
    assert out["open_now"]["tags"] == "a_b_c" and out["open_now"]["end_ts"] == AS_OF
    assert out["bad_end"]["tags"] == "" and out["bad_end"]["end_ts"] == AS_OF
    assert out["no_phases"]["start_ts"] is None and out["no_phases"]["end_ts"] is None
    assert out["no_phases"]["control_key"] is None


def test_running_windows(spark):
    out = {r["experiment_id"]: r for r in CAT.running_experiments(_raw(spark), AS_OF).collect()}
    assert set(out) == {"two_phases", "open_now", "old"}
    assert out["two_phases"]["start_date"] == dt.date(2026, 4, 2)
    assert out["two_phases"]["end_date"] == dt.date(2026, 5, 2)


def test_phases_and_phase_window(spark):
    phases = {(r["experiment_id"], r["phase_idx"])
              for r in CAT.experiment_phases(_raw(spark), AS_OF.date()).collect()}
    assert phases == {("two_phases", 1), ("open_now", 0), ("bad_end", 0), ("old", 0)}
    win = {r["experiment_id"]: r for r in CAT.phase_window(_raw(spark), 1, AS_OF.date()).collect()}
    assert win["two_phases"]["phase_name"] == "Phase 2"
    assert win["two_phases"]["end_date"] == AS_OF.date()
    assert win["bad_end"]["phase_name"] == "Phase 1"
    assert win["open_now"]["phase_name"] == "Main"
    assert "no_phases" not in win
