"""Entity features against pandas computations over the staged tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from riskloom import jobs

AS_OF = dt.date(2025, 7, 15)


@pytest.fixture(scope="module")
def lay(spark, odd):
    return jobs.layers(spark, odd, as_of=AS_OF)


def _bucket(n, low, mid, zero):
    return zero if n == 0 else ("Low" if n <= low else ("Medium" if n <= mid else "High"))


def test_customer_features(lay):
    c = lay.stg_customers.toPandas()
    tx = lay.stg_transactions.toPandas()
    got = lay.fe_customers.toPandas().set_index("customer_id")
    assert len(got) == len(c)
    ts = pd.to_datetime(tx["txn_timestamp"])
    start = ts.max() - pd.Timedelta(days=30)
    recent = tx[ts >= start].groupby("customer_id").size()
    devices = tx.dropna(subset=["device_id"]).groupby("customer_id")["device_id"].nunique()
    largest = tx.dropna(subset=["amount"]).groupby("customer_id")["amount"].max()
    for _, row in c.iterrows():
        cid = row["customer_id"]
        r = got.loc[cid]
        n30 = int(recent.get(cid, 0))
        assert r["total_transactions_30d"] == n30
        assert r["device_diversity"] == int(devices.get(cid, 0))
        assert r["txn_frequency_bucket"] == _bucket(n30, 5, 15, "No Activity")
        want_amt = largest.get(cid)
        assert (pd.isna(r["last_transaction_amount"]) and want_amt is None) or r["last_transaction_amount"] == want_amt
        jd = row["join_date"]
        assert (pd.isna(r["customer_tenure_days"]) and jd is None) or r["customer_tenure_days"] == (AS_OF - jd).days
        age = r["age"]
        groups = [("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64)]
        label = next((g for g, lo, hi in groups if not pd.isna(age) and lo <= age <= hi), "65+")
        assert r["age_group"] == label


def test_device_features(lay):
    d = lay.stg_devices.toPandas()
    tx = lay.stg_transactions.toPandas()
    tx = tx[tx["device_id"].notna()]
    got = lay.fe_devices.toPandas().set_index("device_id")
    assert len(got) == len(d)
    g = tx.groupby("device_id")
    total = g.size()
    customers = g["customer_id"].nunique()
    night = tx[tx["txn_hour"].between(0, 6)].groupby("device_id").size()
    weekend = tx[tx["txn_day_of_week"].isin([0, 6])].groupby("device_id").size()
    for dev in d["device_id"]:
        r = got.loc[dev]
        n = int(total.get(dev, 0))
        assert r["total_txns"] == n
        assert r["unique_customers_on_device"] == int(customers.get(dev, 0))
        assert r["reused_device_flag"] == int(customers.get(dev, 0) > 1)
        assert r["device_activity_bucket"] == _bucket(n, 20, 100, "Inactive")
        assert r["night_usage_ratio"] == pytest.approx(night.get(dev, 0) / n if n else 0.0)
        assert r["weekend_usage_ratio"] == pytest.approx(weekend.get(dev, 0) / n if n else 0.0)
    assert (got["os"].dropna() == got["os"].dropna().str.upper()).all()


def test_merchant_features(lay):
    m = lay.stg_merchants.toPandas()
    tx = lay.stg_transactions.toPandas()
    got = lay.fe_merchants.toPandas().set_index("merchant_id")
    assert len(got) == len(m)
    regions = {"Lagos": "South West", "Oyo": "South West", "Abuja": "Central", "Kano": "North", "Kaduna": "North"}
    for _, row in m.iterrows():
        r = got.loc[row["merchant_id"]]
        rows = tx[tx["merchant_id"] == row["merchant_id"]]
        risk = (row["risk_category"] or "").upper()
        assert r["validated_risk_category"] == r["risk_bucket"] == {"HIGH": "High", "LOW": "Low"}.get(risk, "Medium")
        assert r["state_region"] == regions.get(row["state"], "Other")
        assert r["unique_customers_count"] == rows["customer_id"].nunique()
        high = sum(1 for a in rows["amount"] if a is not None and a > Decimal(50000))
        assert r["high_value_txn_ratio"] == pytest.approx(high / len(rows) if len(rows) else 0.0)
        assert r["failed_txn_ratio"] == pytest.approx(rows["is_failed"].mean() if len(rows) else 0.0)
    assert np.isfinite(got["failed_txn_ratio"]).all()
