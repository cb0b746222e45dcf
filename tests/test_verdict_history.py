"""The history of verdicts equals comparing the arms anew on every day."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from splitlens import queries as Q
from splitlens.plans import phases as PH
from splitlens.plans import stats as S
from splitlens.plans import verdict_history as VH

COMPARED = ["control_mean", "mean", "uplift", "uplift_low", "uplift_high", "chance_to_win"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up metric rows: gaps, a late arm, NULLs, several rows a day."""
    rng = np.random.default_rng(5)
    day = dt.date(2026, 3, 1)
    data = []
    for metric, effect in (("up", 0.5), ("flat", 0.0), ("zero", None)):
        for i in range(12):
            for arm, extra in (("0", 0), ("1", 1), ("2", -1)):
                if (arm == "2" and i < 5) or (arm == "1" and i % 4 == 2) or (arm == "0" and i == 0):
                    continue
                for segment in ("a", "b"):
                    value = 0.0 if effect is None else float(1 + effect * extra + rng.normal(0, 0.4))
                    data.append(("x", 0, metric, arm, day + dt.timedelta(days=i), segment, None, None if i == 7 and arm == "0" else value, 1.0, 1))
    data.append(("x", 0, "up", None, day, "a", None, 9.0, 1.0, 1))
    data.append(("x", 0, "alone", "1", day, "a", None, 9.0, 1.0, 1))
    return spark.createDataFrame(data, "experiment_id string, phase_idx int, metric string, variation_id string, event_date date, segment string, "
                                       "cohort_day int, value double, numerator double, denominator long")


def test_each_day_equals_a_comparison_of_the_rows_so_far(rows):
    got = VH.daily_verdicts(rows).toPandas()
    assert not got.duplicated(["metric", "event_date", "variation_id"]).any()
    assert set(got.metric) == {"up", "flat", "zero"} and got.verdict.nunique() > 1
    for day in sorted(r[0] for r in rows.select("event_date").distinct().collect()):
        want = S.compare_arms(rows.where(rows.event_date <= day), control="0").toPandas().set_index(["metric", "variation_id"]).sort_index()
        part = got[got.event_date == day].set_index(["metric", "variation_id"]).sort_index()
        assert list(part.index) == list(want.index), day
        np.testing.assert_allclose(part[COMPARED].astype(float), want[COMPARED].astype(float), rtol=1e-9, atol=1e-12)
        assert list(part.verdict) == list(want.verdict)
    for _, arm in got.sort_values("event_date").groupby(["metric", "variation_id"]):
        verdicts = list(arm.verdict)
        first = max([i + 1 for i, v in enumerate(verdicts) if v != verdicts[-1]], default=0)
        assert set(arm.settled_date) == {arm.event_date.iloc[first]}
        assert arm.samples.is_monotonic_increasing


def test_the_last_day_equals_the_phase_report(spark, data_root):
    phases = Q.all_phases(spark, f"{data_root}/odd", shared=True)
    keys = ["aov", "cancel_sub_day", "cohort_arpu", "cumulative_ltv"]
    got = VH.verdict_history_report(phases, keys).toPandas().sort_values("event_date")
    key = ["experiment_id", "phase_idx", "metric", "variation_id"]
    got = got.groupby(key).tail(1).set_index(key).sort_index()
    want = PH.phase_metric_report(phases, keys).toPandas().set_index(key).sort_index()
    assert len(want) > 20 and list(got.index) == list(want.index)
    np.testing.assert_allclose(got[COMPARED].astype(float), want[COMPARED].astype(float), rtol=1e-9, atol=1e-12)
    pd.testing.assert_series_equal(got.verdict, want.verdict)
