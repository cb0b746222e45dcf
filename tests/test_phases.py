"""Analyses by phase: windows side by side, and user-level reports against plain
walks over each user's rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from splitlens import queries as Q
from splitlens.functions.probability import chi_square_tail, erfc
from splitlens.operators.context import Analysis
from splitlens.operators.registry import metric_rows
from splitlens.plans import phases as PH
from splitlens.plans import stats as S
from splitlens.sources.tables import Sources

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def phases(spark, odd):
    return Q.all_phases(spark, odd)


def rows_of(odd, name):
    frame = pd.read_parquet(f"{odd}/{name}.parquet")
    return frame[frame.user_id.notna() & (frame.user_id != "")]


@pytest.fixture(scope="module")
def users(phases, odd):
    """(window, user) -> (arm, exposed on, last day, arms), by a plain loop."""
    found = defaultdict(list)
    log = rows_of(odd, "assignments")
    log = log[log.variation_id.notna() & log.timestamp_assigned.notna()]
    by_experiment = dict(list(log.groupby("experiment_id")))
    for p in phases.table.collect():
        for r in by_experiment.get(p.experiment_id, log[:0]).itertuples():
            if dt.datetime.combine(p.start_date, dt.time()) <= r.timestamp_assigned <= dt.datetime.combine(p.end_date, dt.time(23, 59, 59)):
                found[(p.experiment_id, p.phase_idx), r.user_id, p.end_date].append((r.timestamp_assigned, r.variation_id))
    return {(w, u): (min(seen)[1], min(seen)[0].date(), end, {arm for _, arm in seen}) for (w, u, end), seen in found.items()}


def events_by_user(odd, name, keep=lambda r: True, day="event_date"):
    out = defaultdict(list)
    for r in rows_of(odd, name).itertuples():
        if keep(r):
            out[r.user_id].append((pd.Timestamp(getattr(r, day)).date(), r))
    return out


def test_windows_give_the_same_rows_together_as_alone(spark, data_root):
    sources = Sources(spark, f"{data_root}/sf0.01")
    names = [r[0] for r in sources.table("assignments").groupBy("experiment_id").count().orderBy(F.desc("count")).limit(2).collect()]
    start = dt.date(2026, 2, 20)
    spans = {"one": (names[0], start, start + 20 * DAY), "two": (names[0], start + 10 * DAY, start + 30 * DAY), "other": (names[1], start - 9 * DAY, start + 40 * DAY)}
    windows = spark.createDataFrame([(k, a, b, n) for k, (n, a, b) in spans.items()], "experiment_id string, start_date date, end_date date, logged_as string")
    together = metric_rows(Analysis.build(sources, windows, shared=True)).toPandas()
    for key in ("one", "two"):
        name, first, last = spans[key]
        alone = spark.createDataFrame([(name, first, last)], "experiment_id string, start_date date, end_date date")
        alone = metric_rows(Analysis.build(sources, alone)).toPandas().drop(columns="experiment_id")
        part = together[together.experiment_id == key].drop(columns="experiment_id")
        order = ["metric", "variation_id", "event_date", "segment", "cohort_day"]
        assert alone.metric.nunique() > 30
        pd.testing.assert_frame_equal(part.sort_values(order).reset_index(drop=True), alone.sort_values(order).reset_index(drop=True), check_dtype=False)


def test_verdicts_by_phase_equal_those_of_one_window(spark, odd, phases):
    got = PH.phase_metric_report(phases, ["aov"]).toPandas()
    assert len(got) == len(got.drop_duplicates(["experiment_id", "phase_idx", "variation_id"])) > 5
    for r in phases.table.where("start_date <= end_date").limit(4).collect():
        window = spark.createDataFrame([(r.experiment_id, r.start_date, r.end_date)], "experiment_id string, start_date date, end_date date")
        want = S.compare_arms(metric_rows(Analysis.build(Sources(spark, odd), window), ["aov"])).toPandas()
        part = got[(got.experiment_id == r.experiment_id) & (got.phase_idx == r.phase_idx)]
        pd.testing.assert_frame_equal(part[want.columns].sort_values("variation_id").reset_index(drop=True), want.sort_values("variation_id").reset_index(drop=True))


def test_a_failing_metric_gives_one_error_row_per_phase(phases, monkeypatch):
    def fail(ctx):
        raise ArithmeticError("made up for the test")
    monkeypatch.setitem(PH.METRICS, "arpu", PH.METRICS["arpu"].__class__("arpu", "business", fail, "arpu", "a", "b"))
    got = PH.phase_metric_report(phases, ["aov", "arpu"])
    assert got.columns == PH.REPORT_COLUMNS
    errors = got.where("status = 'error'").toPandas()
    assert len(errors) == phases.table.count() and errors.verdict.isna().all() and set(errors.metric) == {"arpu"}
    assert got.where("status = 'ok'").count() > 0


def test_exposure_health(spark, odd, phases, users):
    got = {((r.experiment_id, r.phase_idx), r.variation_id): r for r in Q.exposure_health_report(spark, odd).collect()}
    listed = {(p.experiment_id, p.phase_idx): set(p.listed_arms) for p in phases.table.collect()}
    arms = {(w, a) for w, own in listed.items() for a in own} | {(w, a) for (w, _), u in users.items() for a in u[3]}
    assert set(got) == arms
    for (w, arm), r in got.items():
        own = [u for (v, _), u in users.items() if v == w and u[0] == arm]
        assert (r.users, r.multi_arm_users, r.listed) == (len(own), sum(len(u[3]) > 1 for u in own), arm in listed[w])
        counts = [sum(v == w and u[0] == a for (v, _), u in users.items()) for a in listed[w]]
        assert r.expected_users == (sum(counts) / len(counts) if r.listed else None)
        if len(counts) < 2 or not sum(counts):
            assert r.srm_p_value is None
        elif len(counts) == 2:
            value = sum((c - sum(counts) / 2)**2 / (sum(counts) / 2) for c in counts)
            assert abs(r.srm_p_value - math.erfc(math.sqrt(value / 2))) <= 0.51e-6


def test_revenue_significance(spark, odd, users):
    money = defaultdict(float)
    for user, rows in events_by_user(odd, "purchases", lambda r: r.type in ("subscription", "currency") and r.revenue is not None).items():
        for day, r in rows:
            money[user, day] += float(r.revenue)
    for user, rows in events_by_user(odd, "ad_impressions", lambda r: r.ad_revenue is not None).items():
        for day, r in rows:
            money[user, day] += float(r.ad_revenue)
    spent = defaultdict(list)
    for (user, day), value in money.items():
        spent[user].append((day, value))
    groups = defaultdict(lambda: defaultdict(list))
    for (w, user), (arm, since, last, _) in users.items():
        groups[w][arm].append((sum(v for d, v in spent[user] if since <= d <= last), sum(v for d, v in spent[user] if since - 28 * DAY <= d < since)))
    got = {((r.experiment_id, r.phase_idx), r.variation_id): r for r in Q.revenue_significance_report(spark, odd).collect()}
    assert set(got) == {(w, a) for w, arms in groups.items() for a in arms if a != min(arms)}
    for (w, arm), r in got.items():
        y, p = np.array([x for a in groups[w].values() for x in a]).T
        theta = np.mean((p - p.mean()) * (y - y.mean())) / p.var() if p.var() > 0 else 0.0
        left = {a: np.array([v - theta * (q - p.mean()) for v, q in rows]) for a, rows in groups[w].items()}
        one, other = left[arm], left[min(left)]
        np.testing.assert_allclose([r.theta, r.difference], [theta, one.mean() - other.mean()], atol=1e-9)
        if min(len(one), len(other)) < 2:
            assert r.std_error is None and r.p_value is None and r.ci_low is None
            continue
        error = math.sqrt(one.var(ddof=1) / len(one) + other.var(ddof=1) / len(other))
        np.testing.assert_allclose([r.std_error, r.ci_high], [error, r.difference + 1.96 * error], atol=1e-9)
        if error > 1e-12:
            assert abs(r.p_value - math.erfc(abs(r.difference / error) / math.sqrt(2))) <= 0.51e-6


def test_explore_funnel(spark, odd, users):
    cards = events_by_user(odd, "card_shows", lambda r: r.current_page == "home" and r.tab_name == "Explore")
    views = events_by_user(odd, "bot_views", lambda r: r.source == "tag:Explore")
    chats = events_by_user(odd, "chat_sends", lambda r: r.source == "tag:Explore")
    orders = events_by_user(odd, "purchases", lambda r: r.type in ("subscription", "currency"))
    want = defaultdict(lambda: [0] * 5)
    for (w, user), (arm, since, last, _) in users.items():
        # Every way through the steps, each from any day of the step before.
        inside = lambda rows: [(d, r) for d, r in rows[user] if since <= d <= last]
        ways = {1: {since}}
        ways[2] = {d for d, _ in inside(cards)}
        ways[3] = {(d, r.bot_id) for d, r in inside(views) if any(s <= d for s in ways[2])}
        ways[4] = {d for d, r in inside(chats) if any(s <= d and bot == r.prompt_id for s, bot in ways[3])}
        ways[5] = {d for d, _ in inside(orders) if any(s <= d for s in ways[4])}
        for step in range(1, 6):
            want[w, arm][step - 1] += bool(ways[step])
    got = defaultdict(dict)
    for r in Q.explore_funnel(spark, odd).collect():
        got[(r.experiment_id, r.phase_idx), r.variation_id][r.step] = r
    assert {k: [v[i].users for i in range(1, 6)] for k, v in got.items()} == dict(want)
    assert sum(v[4] for v in want.values()) > 0
    for steps in got.values():
        assert steps[1].step_rate is None and steps[1].total_rate == 1
        assert all(steps[i].step_rate == (steps[i].users / steps[i - 1].users if steps[i - 1].users else None) for i in range(2, 6))


def test_segments(spark, odd, users):
    places = events_by_user(odd, "active_users", lambda r: r.country is not None, "active_date")
    alive = events_by_user(odd, "active_users", lambda r: r.keep_alive_flag == 1, "active_date")
    sessions = events_by_user(odd, "sessions", lambda r: r.duration == r.duration)
    orders = events_by_user(odd, "purchases", lambda r: r.type in ("subscription", "currency"))
    visits = events_by_user(odd, "first_visits", lambda r: r.platform is not None and r.first_visit_date is not pd.NaT, "first_visit_date")
    want = defaultdict(lambda: np.zeros(4))
    for (w, user), (arm, since, last, _) in users.items():
        platform = min(((r.first_visit_date, r.platform) for _, r in visits[user]), default=(0, "unknown"))[1]
        country = min(((-d.toordinal(), r.country) for d, r in places[user] if d <= since), default=(0, "unknown"))[1]
        inside = lambda rows: [(d, r) for d, r in rows[user] if since <= d <= last]
        facts = [1, len({d for d, _ in inside(alive)}), sum(r.duration for _, r in inside(sessions)) / 60000, bool(inside(orders))]
        for key in ((platform, country), (platform, None), (None, country), (None, None)):
            want[(w, arm, *key)] += facts
    got = {((r.experiment_id, r.phase_idx), r.variation_id, r.platform, r.country): r for r in Q.segment_report(spark, odd).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        np.testing.assert_allclose([r.users, r.active_days, r.minutes, r.payers], want[key], rtol=1e-9, atol=1e-9)
    whole = sum(r.revenue for k, r in got.items() if k[2:] == (None, None))
    assert whole > 0 and math.isclose(whole, sum(r.revenue for k, r in got.items() if None not in k[2:]), rel_tol=1e-9)


def test_experiment_interactions(spark, odd, users):
    revenue = defaultdict(dict)
    for r in Q.user_day_revenue(spark, odd).collect():
        revenue[r.user_id][r.event_date] = r.total_revenue
    own = defaultdict(list)
    for (w, user), (arm, since, last, _) in users.items():
        own[user].append((w, arm, since, last))
    shared = defaultdict(list)
    for user, mine in own.items():
        for a, arm_a, since_a, last_a in mine:
            for b, arm_b, since_b, last_b in mine:
                since, last = max(since_a, since_b), min(last_a, last_b)
                if a[0] < b[0] and since <= last:
                    shared[a, b].append((arm_a, arm_b, sum(v for d, v in revenue[user].items() if since <= d <= last)))
    got = {((r.experiment_a, r.phase_a), (r.experiment_b, r.phase_b), r.arm_a, r.arm_b): r for r in Q.experiment_interaction_report(spark, odd).collect()}
    assert set(got) == {(*w, a, b) for w, rows in shared.items() for a, b, _ in rows} and len(got) > 10
    for (a, b, arm_a, arm_b), r in got.items():
        rows = shared[a, b]
        each = lambda keep: [v for x, y, v in rows if keep(x, y)]
        cell, one, other = each(lambda x, y: (x, y) == (arm_a, arm_b)), each(lambda x, y: x == arm_a), each(lambda x, y: y == arm_b)
        assert r.users == len(cell) and math.isclose(r.expected_users, len(one) * len(other) / len(rows))
        want = np.mean(cell) - np.mean(one) - np.mean(other) + np.mean([v for _, _, v in rows])
        np.testing.assert_allclose([r.revenue, r.revenue_per_user, r.interaction], [sum(cell), np.mean(cell), want], atol=1e-9)


def test_novelty(spark, odd, users):
    as_of = pd.read_parquet(f"{odd}/assignments.parquet").event_date.max()
    as_of = pd.Timestamp(as_of).date()
    alive = events_by_user(odd, "active_users", lambda r: r.keep_alive_flag == 1, "active_date")
    alive = {(u, d) for u, rows in alive.items() for d, _ in rows}
    sent = defaultdict(set)
    for user, rows in events_by_user(odd, "chat_sends").items():
        for day, r in rows:
            sent[user, day].add(r.event_id)
    want = defaultdict(lambda: np.zeros(3))
    for (w, user), (arm, since, last, _) in users.items():
        for k in range((min(last, as_of) - since).days + 1):
            day = since + k * DAY
            want[w, arm, k] += [1, (user, day) in alive, len(sent.get((user, day), ()))]
    got = {((r.experiment_id, r.phase_idx), r.variation_id, r.day_number): r for r in Q.novelty_report(spark, odd).collect()}
    assert set(got) == set(want)
    for (w, arm, k), r in got.items():
        assert [r.users, r.active_users, r.messages] == want[w, arm, k].tolist()
        control = got.get((w, min(a for v, a, _ in want if v == w), k))
        if control is None or control is r or not control.messages:
            assert r.messages_change is None
        else:
            assert math.isclose(r.messages_change, r.messages / r.users / (control.messages / control.users) - 1, abs_tol=1e-12)


def test_subscription_survival(spark, odd, users):
    kinds = {("apple", "SUBSCRIBED"): "start", ("apple", "DID_RENEW"): "start", ("google", "4"): "start", ("google", "2"): "start",
             ("apple", "DID_CHANGE_RENEWAL_STATUS"): "cancel", ("google", "3"): "cancel"}
    days = defaultdict(lambda: defaultdict(set))
    notices = pd.read_parquet(f"{odd}/store_notices.parquet")
    for r in notices.itertuples():
        days[r.user_id, r.order_id][kinds.get((r.store, r.notification_type))].add(r.sub_date.date())
    latest = notices.sub_date.max().date()
    subs = defaultdict(list)
    for (user, _), own in days.items():
        if own["start"]:
            start = min(own["start"])
            subs[user].append((start, min((c for c in own["cancel"] if c >= start), default=None)))
    arms = defaultdict(list)
    for (w, user), (arm, since, last, _) in users.items():
        arms[w, arm] += [s for s in subs[user] if since <= s[0] <= last]
    want = {}
    for key, own in arms.items():
        left = 1.0
        for k in range(400):
            risk = [s for s in own if s[0] + k * DAY <= latest and (s[1] is None or s[1] >= s[0] + k * DAY)]
            if risk:
                gone = sum(s[1] == s[0] + k * DAY for s in risk)
                left *= 1 - gone / len(risk)
                want[(*key, k)] = (len(risk), gone, left)
    got = {((r.experiment_id, r.phase_idx), r.variation_id, r.day_number): (r.at_risk, r.cancelled, r.survival) for r in Q.subscription_survival_report(spark, odd).collect()}
    assert set(got) == set(want) and any(x[1] for x in want.values())
    for key in want:
        np.testing.assert_allclose(got[key], want[key], atol=1e-12)


def test_bot_shifts(spark, odd, users):
    views, chats = events_by_user(odd, "bot_views", lambda r: r.bot_id == r.bot_id), events_by_user(odd, "chat_sends", lambda r: r.prompt_id == r.prompt_id)
    seen, wrote, arms = defaultdict(set), defaultdict(set), defaultdict(lambda: defaultdict(int))
    for (w, user), (arm, since, last, _) in users.items():
        arms[w][arm] += 1
        for day, r in views[user]:
            if since <= day <= last:
                seen[w, int(r.bot_id), arm].add(user)
        for day, r in chats[user]:
            if since <= day <= last:
                wrote[w, int(r.prompt_id), arm].add((user, r.event_id))
    want = {(w, bot, arm) for w, bot, _ in {*seen, *wrote} for arm in arms[w]}
    got = {((r.experiment_id, r.phase_idx), r.bot_id, r.variation_id): r for r in Q.bot_shift_report(spark, odd).collect()}
    assert set(got) == want and len(want) > 100
    total = defaultdict(int)
    for (w, _, arm), rows in wrote.items():
        total[w, arm] += len(rows)
    for (w, bot, arm), r in got.items():
        chatters = {u for u, _ in wrote[w, bot, arm]}
        assert (r.viewers, r.chatters, r.messages) == (len(seen[w, bot, arm]), len(chatters), len(wrote[w, bot, arm]))
        assert r.message_share == (len(wrote[w, bot, arm]) / total[w, arm] if total[w, arm] else None)
        control = min(arms[w])
        change = None if arm == control else r.chat_rate - got[w, bot, control].chat_rate
        assert r.chat_rate_change == change


def test_stored_phase_users(spark, odd, users):
    Q.phase_user_table(spark, odd)
    table = Q.phase_user_table(spark, odd)
    got = {((r.experiment_id, r.phase_idx), r.user_id): r for r in table.collect()}
    assert set(got) == set(users) and table.count() == len(got)
    chats = events_by_user(odd, "chat_sends")
    orders = events_by_user(odd, "purchases", lambda r: r.type in ("subscription", "currency"))
    alive = events_by_user(odd, "active_users", lambda r: r.keep_alive_flag == 1, "active_date")
    visits = events_by_user(odd, "first_visits", lambda r: r.first_visit_date is not pd.NaT, "first_visit_date")
    for (w, user), (arm, since, last, arms) in users.items():
        r = got[w, user]
        inside = lambda rows: [x for d, x in rows[user] if since <= d <= last]
        before = lambda rows: [d for d, x in rows[user] if since - 28 * DAY <= d < since]
        assert (r.variation_id, r.exposure_date, r.multi_arm) == (arm, since, len(arms) > 1)
        assert r.is_new == (min((d for d, _ in visits[user]), default=None) == since)
        assert r.messages == len({x.event_id for x in inside(chats)}) and r.orders == len({x.order_id for x in inside(orders)})
        assert r.bots == len({x.prompt_id for x in inside(chats) if x.prompt_id == x.prompt_id})
        assert (r.active_days, r.active_days_before) == (len({x.active_date for x in inside(alive)}), len(set(before(alive))))
    sums = table.groupBy("experiment_id", "phase_idx", "variation_id").agg(F.count("*").alias("users"), F.sum("active_days"), F.sum("minutes"), F.sum("revenue"))
    whole = Q.segment_report(spark, odd).where("platform is null and country is null").select("experiment_id", "phase_idx", "variation_id", "users", "active_days", "minutes", "revenue")
    key = lambda r: tuple(r)[:3]
    for one, other in zip(sorted(sums.collect(), key=key), sorted(whole.collect(), key=key), strict=True):
        assert key(one) == key(other)
        np.testing.assert_allclose(tuple(one)[3:], tuple(other)[3:], atol=1e-6)


def test_log_quality(spark, odd):
    got = defaultdict(dict)
    for r in Q.log_quality_report(spark, odd).collect():
        got[r.table_name][r.row_date] = r
    assert len(got) == 11
    for name, days in got.items():
        column = {"first_visits": "first_visit_date", "active_users": "active_date", "store_notices": "sub_date"}.get(name, "event_date")
        frame = pd.read_parquet(f"{odd}/{name}.parquet").astype(object)
        frame = frame.where(frame.notna(), None)
        rows = defaultdict(list)
        for r in frame.itertuples(index=False):
            day = getattr(r, column)
            rows[None if day is None else pd.Timestamp(day).date()].append(r)
        dated = sorted(d for d in rows if d)
        calendar = [dated[0] + i * DAY for i in range((dated[-1] - dated[0]).days + 1)]
        assert set(days) == {*calendar, *rows}
        for day, r in days.items():
            own = rows[day]
            assert (r.row_count, r.repeated_rows) == (len(own), len(own) - len(set(own)))
            assert (r.missing_user_rows, r.users) == (sum(not x.user_id for x in own), len({x.user_id for x in own if x.user_id}))
            week = [len(rows[d]) for d in calendar if day and day - 7 * DAY <= d < day]
            usual = float(np.median(week)) if week else None
            assert r.usual_rows == usual
            assert r.change is None if not usual else math.isclose(r.change, len(own) / usual - 1, abs_tol=1e-12)


def test_tail_probabilities(spark):
    xs = [0.0, 1e-9, 5e-4, 2e-3, 0.1, 0.5, 1.0, 2.0, 3.0, 5.0, 6.2, 6.3, 7.0, 20.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double").select(erfc(F.col("x"))).collect()]
    np.testing.assert_allclose(got, [math.erfc(x) for x in xs], rtol=1e-9, atol=1e-12)
    grid = np.linspace(0, 1, 200001)[1:]
    cases = [(v, k) for v in (0.0, 0.3, 2.5, 11.0, 60.0) for k in (1, 2, 3, 4, 7, 10)]
    got = [r[0] for r in spark.createDataFrame(cases, "v double, k bigint").select(chi_square_tail(F.col("v"), F.col("k"))).collect()]
    for (v, k), tail in zip(cases, got):
        # The density's integral from 0 to v, with t = v s^2 to tame its start.
        below = np.trapezoid(2 * v * grid * (v * grid**2)**(k / 2 - 1) * np.exp(-v * grid**2 / 2), grid) / 2**(k / 2) / math.gamma(k / 2) if v else 0.0
        assert abs(tail - (1 - below)) < 1e-4
    # Tables of the chi-square distribution: 5 % points.
    points = spark.createDataFrame([(3.841459, 1), (5.991465, 2), (7.814728, 3), (9.487729, 4), (18.307038, 10)], "v double, k int")
    np.testing.assert_allclose([r[0] for r in points.select(chi_square_tail(F.col("v"), F.col("k"))).collect()], 0.05, atol=1e-7)
