"""Predicted effects: models against NumPy, and effects planted in made-up users."""

from __future__ import annotations

import numpy as np
import pytest

from splitlens import queries as Q
from splitlens.plans import responders as RS


@pytest.fixture(scope="module")
def users(spark):
    """Made-up users of two arms; the treatment helps those who wrote much before."""
    rng = np.random.default_rng(3)
    data = []
    for i in range(4000):
        x = np.append(rng.gamma(2, 1, len(RS.FEATURES) - 1), 1.5)  # the last feature never varies
        arm = str(i % 2)
        y = 2 + x[0] + (arm == "1") * (3 * x[2] - 6) + rng.normal(0, 1)
        data.append(("w", arm, f"u{i}", int(rng.integers(2)), float(y), [float(v) for v in x]))
    return spark.createDataFrame(data, "experiment_id string, variation_id string, user_id string, half int, y double, x array<double>")


def test_models_equal_ridge_regression(users):
    rows = users.toPandas()
    for r in RS.revenue_models(users, penalty=10.0).collect():
        own = rows[(rows.variation_id == r.variation_id) & (rows.half == r.half)]
        x, y = np.stack(own.x)[:, :-1], own.y.to_numpy()
        z = (x - x.mean(0)) / x.std(0)
        w = np.linalg.solve(z.T @ z + 10 * np.eye(z.shape[1]), z.T @ (y - y.mean())) / x.std(0)
        np.testing.assert_allclose(r.weights, [y.mean() - w @ x.mean(0), *w, 0], rtol=1e-6, atol=1e-8)


def test_planted_effects_are_found(users):
    got = RS.predicted_effects(users).toPandas()
    assert len(got) == 4000 and set(got.variation_id) == {"1"} and set(got.control_arm) == {"0"}
    true = 3 * np.stack(got.x)[:, 2] - 6
    assert np.corrcoef(got.effect, true)[0, 1] > 0.99 and abs((got.effect - true).mean()) < 0.2


def test_every_user_has_a_row_per_treatment_arm(spark, data_root):
    phases = Q.all_phases(spark, f"{data_root}/odd")
    got = RS.responder_report(phases).toPandas()
    key = ["experiment_id", "phase_idx"]
    assert not got.duplicated([*key, "variation_id", "user_id"]).any()
    assert got.effect.notna().all() and set(got.priority) == {1, 2, 3, 4, 5}
    seen = phases.named(RS.exposed_users(phases)).toPandas()
    for name, rows in got.groupby(key):
        own = seen[(seen.experiment_id == name[0]) & (seen.phase_idx == name[1])]
        full = rows.groupby("variation_id").user_id.nunique()
        assert full.max() == own.user_id.nunique()
    order = got.groupby([*key, "variation_id", "priority"]).effect.agg(["min", "max"]).reset_index()
    for _, arm in order.groupby([*key, "variation_id"]):
        assert (arm["min"].to_numpy()[:-1] >= arm["max"].to_numpy()[1:]).all()
