"""Opt-in corrections: every row per arm-date in trends, carried-forward
heatmap cells, and retention and Explore click rates counted after exposure
or left unknown past the data. The defaults are covered by the reference SQL
tests."""

from __future__ import annotations

import datetime as dt

from splitlens import queries as Q
from splitlens.operators.metrics import chat as C
from splitlens.operators.metrics import retention as R
from splitlens.plans import reports as RP
from splitlens.reference_sql import reference_sql
from tests.conftest import duck_query, frame_diff

D1, D2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)


def _rows(spark, data):
    return spark.createDataFrame(data, RP._row_schema())


def test_retention_unknown_past_the_data(spark, data_root):
    data = f"{data_root}/sf0.01"
    ctx = Q.analysis(spark, data)
    end = ctx.last_day - dt.timedelta(days=10)
    plain = R.all_retention(ctx, 7).toPandas()
    cut = R.all_retention(ctx, 7, data_end=end).toPandas()
    late = plain["event_date"].map(lambda d: d + dt.timedelta(days=7) > end)
    assert late.any() and (~late).any()
    assert cut.loc[late, "d7_retention_rate"].isna().all()
    assert cut.loc[late, "d7_retained_users"].isna().all()
    mature = cut[~late].reset_index(drop=True)
    assert frame_diff(mature, plain[~late].reset_index(drop=True)) is None


def test_retention_after_exposure_matches_sql(spark, data_root):
    # The default query's SQL, restricted to active days on or after the
    # user's first exposure.
    sql = reference_sql("all_retention_d3")
    steps = [
        ("SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (",
         "SELECT experiment_id, user_id, variation_id, start_date, end_date, first_ts FROM ("),
        ("SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,",
         "SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date, "
         "a.timestamp_assigned AS first_ts,"),
        ("WHERE a.active_date BETWEEN f.start_date AND f.end_date",
         "WHERE a.active_date BETWEEN f.start_date AND f.end_date "
         "AND a.active_date >= CAST(f.first_ts AS DATE)"),
    ]
    for old, new in steps:
        assert old in sql
        sql = sql.replace(old, new)
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        got = R.all_retention(Q.analysis(spark, data), 3, after_exposure=True).toPandas()
        want = duck_query(data, sql)
        assert frame_diff(got, want) is None, folder
        plain = R.all_retention(Q.analysis(spark, data), 3).toPandas()
        assert got["active_users"].sum() <= plain["active_users"].sum()


def test_explore_click_rate_after_exposure_matches_sql(spark, data_root):
    # The default query's SQL, counting only events on or after the user's
    # earliest exposure day.
    sql = reference_sql("explore_click_rate")
    steps = [
        ("SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (",
         "SELECT experiment_id, user_id, variation_id, start_date, end_date, exposed_on FROM ("),
        ("SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,",
         "SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date, "
         "a.event_date AS exposed_on,"),
        ("WHERE x.event_date BETWEEN u.start_date AND u.end_date",
         "WHERE x.event_date BETWEEN u.start_date AND u.end_date AND x.event_date >= u.exposed_on"),
    ]
    for old, new in steps:
        assert old in sql
        sql = sql.replace(old, new)
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        got = C.explore_click_rate(Q.analysis(spark, data), after_exposure=True).toPandas()
        assert frame_diff(got, duck_query(data, sql)) is None, folder
