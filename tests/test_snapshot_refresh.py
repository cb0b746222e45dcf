"""A refreshed snapshot table equals one made anew, and the changes are complete."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest

from splitlens.plans import jobs as J
from splitlens.plans import snapshot_refresh as SR

KEYS = ["aov", "all_retention_d3", "cancel_sub_day", "cumulative_retention", "first_chat_bot"]
LAST = dt.date(2026, 4, 29)
NUMBERS = [*J.SNAPSHOT_KEY, "end_date", *SR.NUMBERS, "result_json"]


def table(spark, path):
    rows = J.read_partitioned(spark, path, J.SNAPSHOT_SCHEMA).select(*NUMBERS).toPandas()
    return rows.sort_values(J.SNAPSHOT_KEY).reset_index(drop=True)


def refresh(spark, folder, path, day):
    return SR.snapshot_refresh_job(spark, folder, path, day, KEYS).toPandas()


def test_refresh(spark, data_root, monkeypatch):
    folder, path = f"{data_root}/odd", f"{tempfile.mkdtemp(prefix='splitlens-refresh-')}/snapshots"
    first = refresh(spark, folder, path, LAST - dt.timedelta(days=1))
    assert set(first.change) == {"added"}
    before = table(spark, path)
    assert len(first) == len(before) > 100

    # A run that stops before it has noted its state is repeated as a whole.
    write = J.write_snapshots
    with monkeypatch.context() as m:
        def stop(*args):
            write(*args)
            raise KeyboardInterrupt
        m.setattr(J, "write_snapshots", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh(spark, folder, path, LAST)
    done, built = refresh(spark, folder, path, LAST), table(spark, path)
    with monkeypatch.context() as m:
        m.setattr(J, "build_metric", lambda *a: pytest.fail("read the events again"))
        assert refresh(spark, folder, path, LAST).empty

    anew = f"{tempfile.mkdtemp(prefix='splitlens-refresh-')}/snapshots"
    refresh(spark, folder, anew, LAST)
    want = table(spark, anew)
    starts = ["experiment_id", "start_date"]
    current = built.merge(want[starts].drop_duplicates(), on=starts).sort_values(J.SNAPSHOT_KEY).reset_index(drop=True)
    pd.testing.assert_frame_equal(current, want)

    both = before.merge(built, on=J.SNAPSHOT_KEY, how="outer", suffixes=("_old", "_new"), indicator="side")
    same = pd.Series(True, both.index)
    for c in SR.NUMBERS:
        old, new = both[f"{c}_old"].astype(float), both[f"{c}_new"].astype(float)
        same &= (old.isna() & new.isna()) | ((old - new).abs() <= 1e-9 * old.abs())
    counts = {"added": (both.side == "right_only").sum(), "removed": (both.side == "left_only").sum(), "changed": ((both.side == "both") & ~same).sum()}
    assert done.change.value_counts().to_dict() == {k: n for k, n in counts.items() if n}
    assert counts["added"] and counts["changed"]
