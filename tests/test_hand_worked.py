"""A hand-worked case: one experiment, two days, three users and one
non-participant. Expected values were worked out by hand from the metric
definitions; each row says what it shows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from splitlens import queries as Q
from splitlens.operators.registry import METRICS
from splitlens.sources.tables import TABLES

D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def _ts(day: dt.date, hour: int = 10) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def _rows():
    # Made-up users a, b, c (assigned) and z (not assigned); a switches arm on D2.
    exposures = [("a", "0", D1), ("a", "1", D2), ("b", "0", D1), ("c", "1", D1), ("c", "1", D2)]
    minutes = [("a", D1, 1.0), ("b", D1, 2.0), ("c", D1, 0.5), ("a", D2, 1.5), ("c", D2, 0.5)]
    return {
        "experiments": [("exp_main", "running", "2026-01-01T00:00:00.000Z", ["t"],
                         [("0",), ("1",)],
                         [("Main", "2026-01-05T00:00:00.000Z", "2026-01-06T23:59:59.000Z")])],
        "assignments": [("exp_main", u, arm, d, _ts(d)) for u, arm, d in exposures],
        "first_visits": [("a", _ts(D1, 9), "ios"), ("b", _ts(D1, 9), "ios"),
                         ("c", _ts(D1, 9), "android")],
        "active_users": [(u, d, 1, "US") for u, d, _ in minutes],
        "sessions": [(f"s{i}", u, d, int(m * 60000)) for i, (u, d, m) in enumerate(minutes)],
        "purchases": [("o1", "a", D1, "subscription", 10), ("o2", "a", D2, "subscription", 20),
                      ("o3", "c", D1, "currency", 5), ("o4", "b", D2, "currency", 4)],
        "ad_impressions": [("z", D1, 3)],
    }


@pytest.fixture(scope="module")
def case_dir(spark):
    import decimal
    folder = tempfile.mkdtemp(prefix="splitlens-case-")
    rows = _rows()
    for name, schema in TABLES.items():
        data = rows.get(name, [])
        if name == "purchases":
            data = [r[:4] + (decimal.Decimal(r[4]),) for r in data]
        if name == "ad_impressions":
            data = [r[:2] + (decimal.Decimal(r[2]),) for r in data]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _values(df, col):
    return {(r["variation_id"], r["event_date"]): r[col] for r in df.collect()}


EXPECTED = {
    # a's D2 order counts in both arms
    ("aov", "aov"): {("0", D1): 10, ("0", D2): 12, ("1", D1): 5, ("1", D2): 20},
    # z's ad revenue is shared 2 : 1 by active users
    ("arpu", "arpu"): {("0", D1): 6, ("1", D1): 6, ("1", D2): 10},
    # a's D1 order moves to the arm of a's latest exposure day
    ("arppu", "arppu"): {("0", D2): 4, ("1", D1): 7.5, ("1", D2): 20},
    # daily attribution
    ("avg_time_spent", "avg_time_spent_minutes"): {("0", D1): 1.5, ("1", D1): 0.5, ("1", D2): 1},
    # a day not yet in the data reads as 0
    ("all_retention_d1", "d1_retention_rate"): {("0", D1): 0.5, ("0", D2): 0, ("1", D1): 1,
                                                ("1", D2): 0},
    # second active day
    ("cumulative_retention", "cumulative_retention_rate"): {("0", D1): 0, ("0", D2): 0.5,
                                                            ("1", D1): 0, ("1", D2): 1},
    # b's D2 order has no session that day and is dropped
    ("cumulative_ltv", "cumulative_ltv"): {("0", D1): 5, ("0", D2): 15, ("1", D1): 5,
                                           ("1", D2): 5},
    # a stays in the arm of the first exposure day
    ("cumulative_lt", "cumulative_lt"): {("0", D1): 1.5, ("0", D2): 2.25, ("1", D1): 0.5,
                                         ("1", D2): 1},
    # no row on a day without revenue
    ("cohort_arpu", "ltv"): {("0", D1): 5, ("0", D2): 17, ("1", D1): 5},
}


@pytest.mark.parametrize("job,col", sorted(EXPECTED))
def test_hand_worked_metric(spark, case_dir, job, col):
    got = _values(getattr(Q, job)(spark, case_dir), col)
    assert got == pytest.approx(EXPECTED[(job, col)])


def test_hand_worked_summary_and_uplift(spark, case_dir):
    every = Q.arm_summary(spark, case_dir).collect()
    assert {"aov", "arpu", "cumulative_lt"} <= {r["metric"] for r in every}
    summary = {r["variation_id"]: r for r in every if r["metric"] == "aov"}
    assert summary["0"]["mean"] == pytest.approx(11)
    assert summary["0"]["std"] == pytest.approx(1.414214, abs=1e-6)
    assert (summary["0"]["total_numerator"], summary["0"]["total_denominator"]) == (34, 3)
    assert summary["1"]["mean"] == pytest.approx(12.5)
    assert summary["1"]["std"] == pytest.approx(10.606602, abs=1e-6)
    assert (summary["1"]["total_numerator"], summary["1"]["total_denominator"]) == (25, 2)
    assert summary["0"]["distribution"] == [10.0, 12.0]
    verdicts = Q.verdict(spark, case_dir).where("metric = 'aov'").collect()
    assert len(verdicts) == 1
    assert verdicts[0]["control_arm"] == "0"
    assert verdicts[0]["uplift"] == pytest.approx(0.136364, abs=1e-6)
    assert verdicts[0]["verdict"] in {"Won", "Lost", "Not significant"}


def test_report_rows_cover_every_metric(spark, case_dir):
    rows = Q.full_report(spark, case_dir).collect()
    assert {r["status"] for r in rows} == {"ok"}
    assert {r["metric"] for r in rows} <= set(METRICS)
    assert {"aov", "arpu", "cumulative_lt"} <= {r["metric"] for r in rows}

