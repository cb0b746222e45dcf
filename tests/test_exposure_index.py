"""The exposure index equals one built from the whole log, however the log
arrives, and answers every attribution rule."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from splitlens import queries as Q
from splitlens.operators import attribution as A
from splitlens.streaming import follow_exposures, read_exposure_index

RULES = [A.assign_first, A.assign_first_date, A.assign_last_date, A.assign_daily_first, A.assign_daily_last,
         A.assign_daily_lowest, A.assign_arm_exposure, A.assign_daily_all]


def rows(frame):
    return sorted(map(repr, frame.select(*sorted(frame.columns)).collect()))


@pytest.fixture(scope="module")
def streamed(spark, data_root, tmp_path_factory):
    """The odd log, cut into files that arrive over three runs, one with a copy of earlier rows."""
    folder = tmp_path_factory.mktemp("stream")
    log = pq.read_table(f"{data_root}/odd/assignments.parquet")
    land = folder / "data" / "assignments.parquet"
    land.mkdir(parents=True)
    index, third = str(folder / "index"), len(log) // 3
    assert read_exposure_index(spark, index).count() == 0
    read = []
    for i, part in enumerate([log.slice(third), log.slice(0, third), log.slice(third, 500)]):
        pq.write_table(part, land / f"{i}.parquet")
        query = follow_exposures(spark, str(folder / "data"), index, files_per_batch=1)
        query.awaitTermination()
        read.append(sum(p["numInputRows"] for p in query.recentProgress))
    assert read == [len(log) - third, third, 500]
    return read_exposure_index(spark, index)


def test_the_index_does_not_depend_on_batches(spark, data_root, streamed):
    log = spark.read.parquet(f"{data_root}/odd/assignments.parquet")
    assert rows(streamed) == rows(A.exposure_index(log))
    assert streamed.count() == streamed.select(*A.INDEX_KEY).distinct().count() > 1000
    assert streamed.where("assigned_date is null and first_ts is not null").isEmpty()


@pytest.mark.parametrize("rule", RULES, ids=lambda r: r.__name__)
def test_every_rule_from_the_index(spark, data_root, streamed, rule):
    ctx = Q.analysis(spark, f"{data_root}/odd")
    assert rows(rule(A.log_of(streamed), ctx.windows)) == rows(rule(ctx.sources.table("assignments"), ctx.windows))


def test_a_second_run_reads_nothing_again(spark, data_root):
    first = rows(Q.exposure_index_job(spark, f"{data_root}/sf0.001"))
    path = f"{Q.table_folder(spark, f'{data_root}/sf0.001')}/exposure-index"
    query = follow_exposures(spark, f"{data_root}/sf0.001", path)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 0
    assert rows(read_exposure_index(spark, path)) == first


def test_hand_worked_rules(spark):
    day, at = dt.date(2026, 1, 5), lambda d, h: dt.datetime(2026, 1, d, h)
    log = [("e", "u", "b", day, at(5, 9)), ("e", "u", "a", day, at(5, 12)), ("e", "u", "a", dt.date(2026, 1, 4), at(6, 1)),
           ("e", "u", "c", dt.date(2026, 1, 9), at(9, 1)), ("e", "v", "b", day, at(5, 9)), ("e", "v", "a", day, at(5, 9)), ("e", "w", "a", day, None)]
    log = spark.createDataFrame(log, "experiment_id string, user_id string, variation_id string, event_date date, timestamp_assigned timestamp_ntz")
    windows = spark.createDataFrame([("e", day, dt.date(2026, 1, 6))], "experiment_id string, start_date date, end_date date")
    for source in (log, A.log_of(A.exposure_index(log))):
        pick = lambda rule, *on: {tuple(r) for r in rule(source, windows).select("user_id", "variation_id", *on).collect()}
        assert pick(A.assign_first) == {("u", "b"), ("v", "a")}
        assert pick(A.assign_first_date) == {("u", "a"), ("v", "a"), ("w", "a")}
        assert pick(A.assign_last_date) == {("u", "c"), ("v", "a"), ("w", "a")}
        assert pick(A.assign_daily_first, F.day("event_date")) == {("u", "b", 5), ("u", "a", 4), ("u", "c", 9), ("v", "a", 5)}
        assert pick(A.assign_daily_last, F.day("event_date")) == {("u", "a", 5), ("u", "a", 4), ("u", "c", 9), ("v", "a", 5)}
        assert pick(A.assign_daily_lowest, F.day("event_date")) == {("u", "a", 5), ("u", "a", 4), ("u", "c", 9), ("v", "a", 5), ("w", "a", 5)}
        assert pick(A.assign_arm_exposure, F.day("first_ts")) == {("u", "b", 5), ("u", "a", 5), ("v", "a", 5), ("v", "b", 5)}
