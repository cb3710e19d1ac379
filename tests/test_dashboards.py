"""Dashboards and previews of a stored warehouse."""

from __future__ import annotations

import json

import pytest

from riskloom import jobs

EXECUTIVE = {"total_transactions", "active_customers", "active_devices", "failed_transactions", "failure_rate"}


def test_dashboards_equal_the_reports(spark, small, target):
    got = jobs.build_dashboards(spark, small, target=target).collect()
    value = {(r.report, r.segment, r.measure): r.value for r in got}
    assert len(value) == len(got)
    assert {r.dashboard for r in got} == {"executive", "customer_device", "merchant_risk"}
    assert {m for report, _, m in value if report == "executive_summary"} == EXECUTIVE
    for name, key in (
        ("executive_summary", None), ("device_concentration", "device_id"), ("hourly_profile", "txn_hour"),
        ("merchant_risk_distribution", "risk_bucket"), ("multi_device_customers", "txn_frequency_bucket"),
        ("failure_rate_by_risk", "risk_bucket"), ("amount_distribution", "amount_bucket"),
    ):
        rows = getattr(jobs, name)(spark, small).collect()
        want = {}
        for r in map(lambda r: r.asDict(), rows):
            segment = r.pop(key) if key else "All"
            want |= {(name, None if segment is None else str(segment), m): float(v) for m, v in r.items()}
        assert {k: v for k, v in value.items() if k[0] == name} == pytest.approx(want)


def test_layer_previews(spark, odd, target):
    got = jobs.preview_layer_tables(spark, odd, target=target).collect()
    layers = {r.table_name: r.layer for r in got}
    assert len(layers) == 11 and set(layers.values()) == {"public", "staging", "features"}
    assert len(got) == 55
    columns = jobs.layers(spark, odd).stg_transactions.columns
    assert all(list(json.loads(r.row_json)) == columns for r in got if r.table_name == "stg_transactions")
