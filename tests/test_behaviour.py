"""Point-in-time features, sessions, travel and monthly moves against plain loops over the staged rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from riskloom import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def staged(spark, source):
    return jobs.layers(spark, source).stg_transactions.collect()


@pytest.fixture(scope="module")
def histories(staged):
    """Timed rows of each customer, in order of time and transaction."""
    out = defaultdict(list)
    for r in staged:
        if r.customer_id is not None and r.txn_timestamp is not None:
            out[r.customer_id].append(r)
    return {c: sorted(rows, key=lambda r: (r.txn_timestamp, r.transaction_id)) for c, rows in out.items()}


@pytest.fixture(params=["usual", "busy"])
def activity(request, monkeypatch):
    """Runs a test with all customers taken as usual ones, and with all as busy ones."""
    monkeypatch.setattr("riskloom.operators.sequence.HOT_ROWS", 0 if request.param == "busy" else 10**9)


def test_point_in_time_features_use_earlier_rows_only(spark, source, staged, histories, activity):
    want = {r.transaction_id: (0, 0, 0.0) for r in staged}
    for rows in histories.values():
        devices, failed, at, first = set(), 0, 0, 0
        for r in rows:
            while rows[at].txn_timestamp < r.txn_timestamp:
                devices |= {rows[at].device_id} - {None}
                failed += rows[at].is_failed == 1
                at += 1
            while rows[first].txn_timestamp < r.txn_timestamp - timedelta(days=30):
                first += 1
            want[r.transaction_id] = (at - first, len(devices), failed / at if at else 0.0)
    got = jobs.customer_point_in_time_features(spark, source).collect()
    assert len(got) == len(staged)
    for r in got:
        count, devices, share = want[r.transaction_id]
        assert (r.prior_txn_count_30d, r.prior_device_diversity) == (count, devices)
        assert r.prior_failure_share == pytest.approx(share)


@pytest.mark.parametrize("gap, least", [(10, 5), (180, 2)])
def test_card_testing_sessions(spark, source, histories, activity, gap, least):
    want = {}
    for customer, rows in histories.items():
        runs = []
        for r in (r for r in rows if r.amount is not None and r.amount < 10_000):
            if not runs or r.txn_timestamp - runs[-1][-1].txn_timestamp > timedelta(minutes=gap):
                runs.append([])
            runs[-1].append(r)
        for run in runs:
            failed = sum(r.is_failed == 1 for r in run)
            if len(run) >= least and failed:
                want[customer, run[0].txn_timestamp] = (
                    run[-1].txn_timestamp, len(run), failed, len({r.merchant_id for r in run} - {None}),
                    len({r.device_id for r in run} - {None}), sum(r.amount for r in run),
                )
    got = jobs.card_testing_sessions(spark, source, gap, least).collect()
    assert want and len(got) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_impossible_travel(spark, source, histories):
    def distance(a, b):  # by the angle between the two directions from the centre
        (x, y), (u, v) = [(math.radians(r.location_lat), math.radians(r.location_long)) for r in (a, b)]
        p, q = [(math.cos(s) * math.cos(t), math.cos(s) * math.sin(t), math.sin(s)) for s, t in ((x, y), (u, v))]
        return 6371 * 2 * math.asin(min(1, math.dist(p, q) / 2))

    want = {}
    for rows in histories.values():
        rows = [r for r in rows if r.location_lat is not None and r.location_long is not None]
        for a, b in zip(rows, rows[1:]):
            seconds = (b.txn_timestamp - a.txn_timestamp).total_seconds()
            if distance(a, b) > 1 + seconds / 4:
                want[b.transaction_id] = (a.transaction_id, seconds, distance(a, b))
    got = {r.transaction_id: tuple(r[3:]) for r in jobs.impossible_travel_transactions(spark, source).collect()}
    assert want and got.keys() == want.keys()
    for key, (previous, seconds, km) in want.items():
        assert got[key] == (previous, pytest.approx(seconds), pytest.approx(km))


def test_monthly_migration(spark, source, staged):
    def bucket(n):
        return "No Activity" if n == 0 else "Low" if n <= 5 else "Medium" if n <= 15 else "High"

    known = {r.customer_id for r in jobs.layers(spark, source).stg_customers.select("customer_id").collect()}
    timed = [(r.customer_id, r.txn_timestamp.date().replace(day=1)) for r in staged if r.txn_timestamp]
    active = Counter(x for x in timed if x[0] in known)
    after = lambda m: (m + timedelta(days=31)).replace(day=1)
    before = lambda m: (m - timedelta(days=1)).replace(day=1)
    seen = set(active) | {(c, after(m)) for c, m in active}
    last = max(m for _, m in timed)
    want = Counter((m, bucket(active[c, before(m)]), bucket(active[c, m])) for c, m in seen if m <= last)
    got = jobs.monthly_activity_migration(spark, source).collect()
    assert {tuple(r[:3]): r.customers for r in got} == want and len(got) == len(want)
    assert all(isinstance(r.month, date) for r in got)
