"""Who gains from a treatment arm: predicted effects per user, for a targeted rollout.

Revenue after exposure is explained by behaviour before it, with one ridge
regression per phase, arm and half of the users. A user's effect is the difference
between the predictions of the treatment's and the control's model, both fitted on
the half that the user is not in, so that nobody's own revenue shapes their score.

The models need only sums of products of features: one aggregate over all users
gives them, and the equations that remain are as many as arms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.operators.metrics.common import active_days, chat_items, first_days, session_days, view_items
from splitlens.plans.exposed_users import ARM, WINDOW, daily_revenue, exposed_users
from splitlens.plans.phases import PHASE, Phases
from splitlens.runtime import materialize

BEFORE = ["active", "ms", "sent", "viewed", "revenue"]
FEATURES = [*BEFORE, "age", "left"]


def features(phases: Phases, days_before: int = 28) -> DataFrame:
    """One row per phase and user: arm, ``half``, ``y`` (revenue from exposure to the
    phase's end) and ``x``, the logs of what they did in the ``days_before`` days
    before exposure, of the days since their first visit (none: 0) and of the
    days that were left in the phase."""
    ctx = phases.ctx.starting(days_before)
    users = exposed_users(phases).select(*ARM, "user_id", "exposed_on", "end_date")
    parts = [active_days(ctx).where("alive").select("user_id", "event_date", F.lit(1).alias("active")), session_days(ctx),
             chat_items(ctx).groupBy("user_id", "event_date").agg(F.sum("e").alias("sent")),
             view_items(ctx).groupBy("user_id", "event_date").agg(F.sum("e").alias("viewed")), daily_revenue(phases, days_before)]
    acts = parts[0]
    for part in parts[1:]:
        acts = acts.unionByName(part, allowMissingColumns=True)
    near = F.col("event_date").between(F.date_sub("exposed_on", days_before), F.col("end_date"))
    early = F.col("event_date") < F.col("exposed_on")
    done = users.join(acts, "user_id").where(near).groupBy(WINDOW, "user_id").agg(
        F.sum(F.when(~early, F.col("revenue"))).cast("double").alias("y"), *[F.sum(F.when(early, F.col(c))).cast("double").alias(c) for c in BEFORE])
    rows = users.join(done, [WINDOW, "user_id"], "left").join(first_days(ctx), "user_id", "left")
    rows = rows.withColumn("age", F.datediff("exposed_on", "first_day")).withColumn("left", F.datediff("end_date", "exposed_on"))
    x = F.array(*[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0))) for c in FEATURES])
    half = F.pmod(F.xxhash64(F.lit("half"), F.col("user_id")), F.lit(2)).cast("int")
    return rows.select(*ARM, "user_id", half.alias("half"), F.coalesce("y", F.lit(0.0)).alias("y"), x.alias("x"))


def _solve(sums: pd.Series, penalty: float) -> pd.Series:
    """Intercept and weights from the upper half of the products' sums of 1, x and y."""
    out = []
    for s in sums:
        size = int((np.sqrt(8 * len(s) + 1) - 1) / 2)
        m = np.zeros((size, size))
        m[np.triu_indices(size)] = s
        m += np.triu(m, 1).T
        n, mean = m[0, 0], m[0, 1:] / m[0, 0]
        spread = m[1:, 1:] / n - np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
        used = scale > 1e-9
        w = np.zeros(size - 2)
        c = spread[:-1, :-1][np.ix_(used, used)] / np.outer(scale[used], scale[used])
        w[used] = np.linalg.solve(c + penalty / n * np.eye(used.sum()), spread[:-1, -1][used] / scale[used]) / scale[used]
        out.append(np.append(mean[-1] - w @ mean[:-1], w))
    return pd.Series(out, dtype=object)


def revenue_models(users: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``weights`` (intercept first) per phase, arm and half. ``penalty`` counts as
    that many users without any relation between features and revenue; a feature
    that never varies has weight 0."""
    size = len(FEATURES) + 2
    row = [F.lit(1.0), *[F.col("x")[i] for i in range(len(FEATURES))], F.col("y")]
    sums = F.array(*[F.sum(row[i] * row[j]) for i in range(size) for j in range(i, size)])
    solve = F.pandas_udf(lambda s: _solve(s, penalty), "array<double>")
    return users.groupBy(*ARM, "half").agg(sums.alias("sums")).select(*ARM, "half", solve("sums").alias("weights"))


def predicted(weights: Column, x: Column) -> Column:
    return sum((weights[i + 1] * x[i] for i in range(len(FEATURES))), weights[0])


def predicted_effects(users: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Every user with every treatment arm of their phase: ``expected_control``,
    ``expected_treated`` and their difference ``effect``. The control is the
    phase's lowest arm; an arm with users in one half only has no rows for them."""
    models = materialize(revenue_models(users, penalty).withColumn("half", 1 - F.col("half")))
    control = models.groupBy(WINDOW).agg(F.min("variation_id").alias("control_arm"))
    base = models.join(control, WINDOW).where(F.col("variation_id") == F.col("control_arm")).select(WINDOW, "half", "control_arm", F.col("weights").alias("base"))
    pairs = models.join(base, [WINDOW, "half"]).where(F.col("variation_id") != F.col("control_arm"))
    # A row per phase, treatment arm and half: as small as the catalogue.
    rows = users.withColumnRenamed("variation_id", "own_arm").join(F.broadcast(pairs), [WINDOW, "half"])
    rows = rows.withColumn("expected_control", predicted(F.col("base"), F.col("x"))).withColumn("expected_treated", predicted(F.col("weights"), F.col("x")))
    return rows.withColumn("effect", F.col("expected_treated") - F.col("expected_control"))


def responder_report(phases: Phases, groups: int = 5, days_before: int = 28) -> DataFrame:
    """Per phase, treatment arm and user: the predicted effect on the user's revenue
    and ``priority``, from 1 for the fifth of users who gain most to ``groups``.

    ``observed_effect`` tells whether the order can be trusted: the difference in
    revenue per user that the arm really made among the users of that priority
    (NULL where one of the two arms has none of them).
    """
    effects = materialize(predicted_effects(materialize(features(phases, days_before))))
    shares = [1 - i / groups for i in range(1, groups)]
    cuts = effects.groupBy(*ARM).agg(F.percentile_approx("effect", shares, 10_000).alias("cuts"))
    rows = effects.join(F.broadcast(cuts), ARM).withColumn("priority", F.size(F.filter("cuts", lambda c: c > F.col("effect"))) + 1)
    mean = lambda arm: F.avg(F.when(F.col("own_arm") == F.col(arm), F.col("y")))
    seen = rows.groupBy(*ARM, "priority").agg((mean("variation_id") - mean("control_arm")).alias("observed_effect"))
    return phases.named(rows.join(F.broadcast(seen), [*ARM, "priority"])).select(
        *PHASE, "control_arm", "variation_id", "user_id", "own_arm", "expected_control", "expected_treated", "effect", "priority", "observed_effect")
