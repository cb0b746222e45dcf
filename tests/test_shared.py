"""A shared analysis gives every metric exactly the rows it gets alone.

Multi-metric reports build each large table's reduction once, materialise it
and run several metrics at a time; a metric computed on its own reads the
same reductions lazily. Both paths must agree row for row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from splitlens import queries as Q
from splitlens.operators.metrics.common import chat_items
from splitlens.operators.registry import METRICS, build_metric, metric_rows, project_rows
from splitlens.plans import reports as RP
from tests.conftest import frame_diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_rows_equal_single_metric_rows(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    shared = metric_rows(Q.analysis(spark, data, shared=True)).toPandas()
    single_ctx = Q.analysis(spark, data)
    for key in METRICS:
        alone = project_rows(key, build_metric(single_ctx, key)).toPandas()
        got = shared[shared["metric"] == key].reset_index(drop=True)
        assert frame_diff(got, alone) is None, key


def test_all_verdicts_equal_single_metric_reports(spark, data_root):
    data = f"{data_root}/sf0.01"
    every = Q.metric_bayesian_report_all(spark, data).toPandas()
    assert set(every["metric"]) <= set(METRICS)
    ctx = Q.analysis(spark, data)
    for key in ["aov", "arpu", "cancel_sub_day", "continue", "all_retention_d7", "cohort_arpu"]:
        alone = RP.metric_bayesian_report(ctx, key).toPandas()
        got = every[every["metric"] == key].reset_index(drop=True)
        assert len(alone) > 0, key
        assert frame_diff(got, alone) is None, key


def test_windows_inside_an_analysis_use_its_logs(spark, data_root):
    whole = Q.analysis(spark, f"{data_root}/sf0.001", shared=True)
    one = whole.at(whole.windows.where(F.col("experiment_id") == whole.windows.agg(F.min("experiment_id")).first()[0]))
    assert chat_items(one) is chat_items(whole)
    assert one.exposures() is whole.exposures()
    for key in ["avg_chat_rounds", "aov_new_day", "all_retention_d3", "cumulative_ltv"]:
        every = build_metric(whole, key).join(one.windows.select("experiment_id"), "experiment_id", "left_semi")
        assert frame_diff(build_metric(one, key).toPandas(), every.toPandas()) is None, key


def test_first_visits_are_joined_once_for_all_metrics(spark, data_root):
    ctx = Q.analysis(spark, f"{data_root}/sf0.001", shared=True)
    plan = build_metric(ctx, "avg_time_spent")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
