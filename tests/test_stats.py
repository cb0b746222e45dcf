"""Statistics against brute-force NumPy versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitlens.plans import stats as S

ROW_SCHEMA = ("experiment_id string, metric string, category string, variation_id string, "
              "event_date date, segment string, cohort_day int, value double, numerator double, "
              "denominator bigint")


def _z(seed, exp, metric, arm, i):
    h = hashlib.md5(f"{seed}|{exp}|{metric}|{arm}|{i}".encode()).hexdigest()
    u1 = (int(h[:8], 16) + 0.5) / 2 ** 32
    u2 = (int(h[8:16], 16) + 0.5) / 2 ** 32
    return math.sqrt(-2 * math.log(u1)) * math.cos(2 * math.pi * u2)


def _summary(spark, rows):
    return spark.createDataFrame(rows, "experiment_id string, metric string, variation_id string, "
                                       "mean double, std double, n bigint, "
                                       "total_numerator double, total_denominator double")


def test_draw_vector(spark):
    summary = _summary(spark, [("exp_main", "aov", "0", 0.0, 1.0, 1, 0.0, 0.0)])
    draws = [r["draw"] for r in S.posterior_draws(summary).orderBy("draw_idx").collect()]
    assert draws[:3] == pytest.approx([-0.854791, -0.208280, 0.655531], abs=1e-6)
    assert np.mean(draws) == pytest.approx(-0.022085, abs=1e-6)
    assert np.std(draws, ddof=1) == pytest.approx(1.013260, abs=1e-6)
    assert draws == pytest.approx([_z(42, "exp_main", "aov", "0", i) for i in range(1000)])


def test_constant_arm_draws_equal_mean(spark):
    summary = _summary(spark, [("e", "m", "0", 3.5, None, 1, 3.5, 1.0),
                               ("e", "m", "1", 2.0, 0.0, 4, 8.0, 4.0)])
    ci = {r["variation_id"]: (r["ci_low"], r["ci_high"])
          for r in S.credible_interval(S.posterior_draws(summary)).collect()}
    assert ci == {"0": (3.5, 3.5), "1": (2.0, 2.0)}


def _brute(mean_t, std_t, n_t, mean_c, std_c, n_c, k=1000, seed=42):
    t = np.array([mean_t + _z(seed, "e", "m", "1", i) * std_t / math.sqrt(n_t) for i in range(k)])
    c = np.array([mean_c + _z(seed, "e", "m", "0", i) * std_c / math.sqrt(n_c) for i in range(k)])
    u = np.where(c == 0, 0.0, (t - c) / np.where(c == 0, 1, c))
    return t, c, u


def test_interval_uplift_and_risk_match_brute_force(spark):
    summary = _summary(spark, [("e", "m", "0", 10.0, 2.0, 9, 90.0, 9.0),
                               ("e", "m", "1", 11.0, 3.0, 16, 176.0, 16.0)])
    draws = S.posterior_draws(summary)
    t, c, u = _brute(11.0, 3.0, 16, 10.0, 2.0, 9)
    ci = {r["variation_id"]: r for r in S.credible_interval(draws).collect()}
    assert ci["1"]["ci_low"] == pytest.approx(np.percentile(t, 2.5), rel=1e-9)
    assert ci["1"]["ci_high"] == pytest.approx(np.percentile(t, 97.5), rel=1e-9)
    stats = S.uplift_stats(S.uplift_draws(summary, draws)).collect()
    assert len(stats) == 1
    row = stats[0]
    srt = np.sort(u)
    assert row["uplift"] == pytest.approx(0.1)
    assert row["uplift_low"] == pytest.approx(srt[25], rel=1e-12)
    assert row["uplift_high"] == pytest.approx(srt[975], rel=1e-12)
    assert row["chance_to_win"] == pytest.approx(np.mean(u > 0))
    assert row["risk_probability"] == pytest.approx(np.mean(u < 0))
    assert row["risk"] == pytest.approx(round(np.mean(u < 0) * 1.0, 4))
    v = S.verdict(S.uplift_stats(S.uplift_draws(summary, draws))).collect()[0]
    expected = ("Won" if srt[25] > 0 and np.mean(u > 0) > 0.95 else
                "Lost" if srt[975] < 0 and np.mean(u > 0) < 0.05 else "Not significant")
    assert v["verdict"] == expected
    assert (v["control_total_numerator"], v["total_numerator"]) == (90.0, 176.0)


def test_density_matches_brute_force(spark):
    summary = _summary(spark, [("e", "m", "0", 10.0, 2.0, 9, 90.0, 9.0),
                               ("e", "m", "1", 11.0, 3.0, 16, 176.0, 16.0)])
    dens = (S.uplift_density(S.uplift_draws(summary, S.posterior_draws(summary)))
            .orderBy("point_idx").collect())
    _, _, u = _brute(11.0, 3.0, 16, 10.0, 2.0, 9)
    k, point = len(u), 0.1
    m = max(80, min(200, 2 * k))
    lo, hi = np.percentile(u, 2.5), np.percentile(u, 97.5)
    xs = np.array([lo + j * (hi - lo) / (m - 1) for j in range(m)])
    sigma = math.sqrt(np.mean((u - point) ** 2))
    b = 1.06 * sigma * k ** -0.2
    want = np.exp(-0.5 * ((xs[:, None] - u[None, :]) / b) ** 2).sum(axis=1) / (
        k * b * math.sqrt(2 * math.pi))
    want[0] = want[-1] = 0.0
    assert len(dens) == m
    assert [r["x"] for r in dens] == pytest.approx(xs, rel=1e-9)
    assert [r["density"] for r in dens] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_single_arm_has_no_comparison(spark):
    summary = _summary(spark, [("e", "m", "0", 10.0, 2.0, 9, 90.0, 9.0)])
    assert S.uplift_draws(summary, S.posterior_draws(summary)).count() == 0


def test_zero_control_gives_zero_uplift(spark):
    summary = _summary(spark, [("e", "m", "0", 0.0, None, 1, 0.0, 1.0),
                               ("e", "m", "1", 5.0, None, 1, 5.0, 1.0)])
    row = S.uplift_stats(S.uplift_draws(summary, S.posterior_draws(summary))).collect()[0]
    assert (row["uplift"], row["uplift_low"], row["uplift_high"]) == (0.0, 0.0, 0.0)


D = [dt.date(2026, 1, d) for d in range(1, 5)]


def _rows(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_arm_summary_drops_null_values_from_totals(spark):
    rows = _rows(spark, [("e", "m", "c", "0", D[0], None, None, 1.0, 2.0, 2),
                         ("e", "m", "c", "0", D[1], None, None, None, 100.0, 100),
                         ("e", "m", "c", "0", D[2], None, None, 3.0, 3.0, 1),
                         ("e", "m", "c", None, D[2], None, None, 9.0, 9.0, 1)])
    out = S.arm_summary(rows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["mean"], r["n"], r["total_numerator"], r["total_denominator"]) == (2.0, 2, 5.0, 3.0)
    assert r["distribution"] == [1.0, 3.0]


def test_round_ratio_half_up(spark):
    from splitlens.functions.numeric import round_ratio, round_ratio_int
    df = spark.createDataFrame([(23, 40), (-23, 40), (1, 8), (5, 0), (2, 3)], "x long, y long")
    got = [r[0] for r in df.select(round_ratio(F.col("x"), F.col("y"), 2)).collect()]
    assert got == [0.58, -0.58, 0.13, None, 0.67]
    got4 = [r[0] for r in df.select(round_ratio_int(F.col("x"), F.col("y"), 4)).collect()]
    assert got4 == [0.575, -0.575, 0.125, None, 0.6667]
