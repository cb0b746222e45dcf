"""Plan checks: no Python UDFs, no cartesian products, dates filtered at the scan."""

from __future__ import annotations

import pytest

from splitlens import queries as Q
from splitlens.operators.registry import build_metric

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["aov", "arpu", "avg_chat_rounds", "cancel_sub_day",
                                 "explore_click_rate", "cumulative_retention", "cumulative_ltv",
                                 "cohort_arpu", "all_retention_d15", "regen", "new_conversation"])
def test_metric_plans(spark, data_root, job):
    plan = _plan(getattr(Q, job)(spark, f"{data_root}/sf0.001"))
    for word in BANNED:
        assert word not in plan, f"{job} plan has {word}"


def test_date_filter_reaches_scan(spark, data_root):
    plan = _plan(Q.avg_chat_rounds(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "chat_sends" in line and "PushedFilters" in line]
    assert scans and all("event_date" in line for line in scans)
    assert all("ReadSchema" in line and "conversation_id" not in line.split("ReadSchema")[1]
               for line in scans)


def test_hot_users_are_spread_before_the_first_shuffle(spark, data_root):
    # Distinct event counts shuffle on the event id, so one user's many chat
    # rows of a day are spread over tasks instead of landing in one.
    plan = _plan(Q.continue_(spark, f"{data_root}/sf0.001"))
    parts = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert any("event_id" in line for line in parts), parts


def test_attribution_combines_before_the_shuffle(spark, data_root):
    # The exposure log is reduced per (user, arm) by a hash aggregate on the
    # map side; only the reduced rows are sorted for the arm pick.
    plan = _plan(Q.assign_first(spark, f"{data_root}/sf0.001"))
    lines = [line.strip() for line in plan.splitlines()]
    first = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    scan = next(i for i in range(first, len(lines)) if "assignments" in lines[i])
    map_side = " ".join(lines[first + 1:scan])
    assert "HashAggregate" in map_side
    assert "SortAggregate" not in map_side and "+- Sort " not in map_side


@pytest.mark.parametrize("key", ["click_rate", "first_chat_bot", "avg_time_spent", "regen", "all_retention_d3", "cumulative_ltv"])
def test_several_metrics_share_the_shuffle_by_user(spark, data_root, key):
    """Only counts per arm and day move once the shared frames are stored."""
    ctx = Q.analysis(spark, f"{data_root}/sf0.001", shared=True)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for frames too large to broadcast
    try:
        plan = build_metric(ctx, key)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" in plan
    assert "hashpartitioning(user_id" not in plan
