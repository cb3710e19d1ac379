"""Burst alerts, fraud scores and links to fraud, against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riskloom import jobs
from riskloom.plans.signals import customer_burst_alerts
from riskloom.sources.files import fresh_folder

DAY = dt.timedelta(hours=24)


def plain_alerts(rows, threshold: int) -> set:
    times = defaultdict(list)
    for r in rows:
        if r.customer_id is not None and r.txn_timestamp is not None:
            times[r.customer_id].append((r.txn_timestamp, r.transaction_id))
    found = set()
    for customer, own in times.items():
        own.sort()
        stamps, before = [t for t, _ in own], None
        for t in sorted(set(stamps)):
            n = sum(t - DAY <= s <= t for s in stamps)
            if n >= threshold and (before is None or before[1] < threshold or t - before[0] > DAY):
                found.add((customer, t, min(i for s, i in own if s == t), n))
            before = t, n
    return found


@pytest.mark.parametrize("threshold", [2, 10])
def test_burst_alerts_equal_a_plain_scan(spark, odd, threshold):
    fe_tx = jobs.layers(spark, odd).fe_transactions
    rare = fe_tx.where("customer_txn_count_24h < 200").select("customer_id").distinct()
    some = fe_tx.join(rare, "customer_id", "left_semi").where("hash(customer_id) % 4 = 0").cache()
    found = {tuple(r) for r in customer_burst_alerts(some, threshold).collect()}
    assert found == plain_alerts(some.collect(), threshold) and found


@pytest.mark.parametrize("seed", [None, 1])
def test_alert_stream_equals_batch_in_any_order_of_arrival(spark, small, seed):
    rows, landing = pq.read_table(f"{small}/raw_transactions.parquet"), tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    if seed is not None:
        order = [*range(rows.num_rows)]
        random.Random(seed).shuffle(order)
        rows = rows.take(order)
    os.makedirs(f"{landing}/raw_transactions")
    target, size = fresh_folder(spark, "alerts"), -(-rows.num_rows // 3)
    for i in range(3):
        pq.write_table(rows.slice(i * size, size), f"{landing}/raw_transactions/part-{i}.parquet")
        found = jobs.stream_customer_burst_alerts(spark, landing, target=target, threshold=4)
    wanted = customer_burst_alerts(jobs.layers(spark, small).fe_transactions, 4)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def test_proximity_equals_a_plain_loop(spark, small):
    tx, labels = jobs.layers(spark, small).stg_transactions.collect(), jobs.stage_fraud_labels(spark, small).where("is_fraud = 1").collect()
    frauds = {r.transaction_id for r in labels}
    own, near = defaultdict(list), defaultdict(set)
    for r in tx:
        nodes = [("customer", r.customer_id), ("device", r.device_id)]
        for n in nodes:
            own[n].append(r.transaction_id in frauds)
        if r.customer_id is not None and r.device_id is not None:
            near[nodes[0]].add(nodes[1])
            near[nodes[1]].add(nodes[0])
    share = {n: sum(own[n]) / len(own[n]) for n in near}
    score = share
    for _ in range(20):
        score = {n: share[n] / 2 + sum(score[m] for m in near[n]) / len(near[n]) / 2 for n in near}
    found = {(r.entity_type, r.entity_id): r for r in jobs.fraud_proximity_scores(spark, small).collect()}
    assert found.keys() == {(kind, str(key)) for kind, key in near}
    for (kind, key), wanted in score.items():
        r = found[kind, str(key)]
        assert r.linked_entities == len(near[kind, key]) and r.own_fraud_share == pytest.approx(share[kind, key])
        assert r.risk_score == pytest.approx(wanted, abs=1e-9) and (r.risk_score == 0) == (wanted == 0)


def test_profiles_are_those_of_the_day(spark, odd):
    raw = jobs.layers(spark, odd).raw.table("raw_customers").collect()
    last = lambda x: (x is None, x if x is not None else 0)
    versions = defaultdict(dict)
    for r in sorted(raw, key=lambda r: tuple(map(last, (r.full_name, r.gender, r.age, r.state, r.kyc_level)))):
        if r.join_date is not None:
            versions[r.customer_id].setdefault(r.join_date, r)
    found = jobs.customer_profile_at_transaction(spark, odd).collect()
    assert len(found) == jobs.layers(spark, odd).stg_transactions.count() == len({r.transaction_id for r in found})
    for r in found:
        since = max((d for d in versions.get(r.customer_id, ()) if r.txn_date and d <= r.txn_date), default=None)
        assert r.profile_since == since
        kyc = versions[r.customer_id][since].kyc_level if since else None
        assert r.kyc_level == (kyc and kyc.upper())
    assert any(len(v) > 1 for v in versions.values())
