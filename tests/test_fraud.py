"""Fraud labels, the risk view and fraud per signal against plain loops over the rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from riskloom import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def labels(spark, source):
    """Reports, fraud flag, first report and confirmation of each disputed transaction."""
    of = defaultdict(list)
    for r in spark.read.parquet(f"{source}/raw_fraud_reports.parquet").collect():
        if r.transaction_id is not None:
            of[r.transaction_id].append(r)
    out = {}
    for key, rows in of.items():
        yes = [r for r in rows if (r.outcome or "").strip(" ").lower() == "confirmed"]
        first = lambda rs: min((r.reported_at for r in rs if r.reported_at), default=None)
        out[key] = (len({r.report_id for r in rows}), int(bool(yes)), first(rows), first(yes))
    return out


def test_labels(spark, source, labels):
    got = jobs.stage_fraud_labels(spark, source).collect()
    assert len(got) == len(labels)
    assert {r.transaction_id: tuple(r[1:]) for r in got} == labels


def test_risk_view(spark, source, labels):
    lay = jobs.layers(spark, source)
    rows = defaultdict(list)
    for e, table in (("customer", lay.stg_customers), ("device", lay.stg_devices), ("merchant", lay.stg_merchants)):
        for r in table.select(f"{e}_id").collect():
            rows[e, str(r[0])] = []
    for r in lay.stg_transactions.collect():
        for e in ("customer", "device", "merchant"):
            if r[f"{e}_id"] is not None:
                rows[e, str(r[f"{e}_id"])].append(r)
    got = jobs.unified_risk_view(spark, source).collect()
    assert len(got) == len(rows)
    for g in got:
        own = rows[g.entity_type, g.entity_id]
        share = lambda test: pytest.approx(sum(map(test, own)) / len(own) if own else 0.0)
        fraud = [r for r in own if labels.get(r.transaction_id, (0, 0))[1]]
        assert g.transactions == len(own)
        assert g.failed_share == share(lambda r: r.is_failed == 1)
        assert g.night_share == share(lambda r: r.txn_hour is not None and r.txn_hour <= 6)
        assert g.high_value_share == share(lambda r: r.amount is not None and r.amount > 50_000)
        assert (g.fraud_transactions, g.fraud_amount) == (len(fraud), sum((r.amount or 0 for r in fraud), Decimal(0)))
        assert g.last_txn_time == max((r.txn_timestamp for r in own if r.txn_timestamp), default=None)


def test_fraud_per_signal(spark, source, labels):
    want = defaultdict(list)
    signals = ("amount_bucket", "txn_frequency_bucket", "reused_device_flag", "txn_hour", "channel")
    for r in jobs.layers(spark, source, "2025-07-15").fact_transactions.collect():
        r = r.asDict() | {"is_fraud": labels.get(r.transaction_id, (0, 0))[1]}
        want["All", "All"].append(r)
        for s in signals:
            want[s, None if r[s] is None else str(r[s])].append(r)
    got = jobs.fraud_rate_by_signal(spark, source).collect()
    assert {(r.signal, r.signal_value) for r in got} == want.keys() and len(got) == len(want)

    def rate(rows):
        return pytest.approx(sum(r["is_fraud"] for r in rows) / len(rows)) if rows else None

    for g in got:
        rows = want[g.signal, g.signal_value]
        assert (g.transactions, g.fraud_transactions) == (len(rows), sum(r["is_fraud"] for r in rows))
        assert g.fraud_amount == sum((r["amount"] or 0 for r in rows if r["is_fraud"]), Decimal(0))
        assert g.fraud_rate == rate(rows)
        assert g.high_risk_fraud_rate == rate([r for r in rows if r["risk_bucket"] == "High"])
        assert g.low_risk_fraud_rate == rate([r for r in rows if r["risk_bucket"] == "Low"])
