"""Reports against the same measures computed in pandas from staged tables."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from riskloom import jobs


@pytest.fixture(scope="module")
def staged(spark, odd):
    lay = jobs.layers(spark, odd, as_of="2025-07-15")
    return {
        "tx": lay.stg_transactions.toPandas(),
        "customers": lay.stg_customers.toPandas(),
        "merchants": lay.stg_merchants.toPandas(),
        "fact": lay.fact_transactions.toPandas(),
        "devices": lay.fe_devices.toPandas(),
    }


def test_executive_summary(spark, odd, staged):
    tx = staged["tx"]
    r = jobs.executive_summary(spark, odd).first()
    assert r.total_transactions == len(tx)
    assert r.active_customers == tx["customer_id"].nunique()
    assert r.active_devices == tx["device_id"].nunique()
    assert r.failed_transactions == tx["is_failed"].sum()
    assert r.failure_rate == pytest.approx(tx["is_failed"].sum() / len(tx))


def test_customer_concentration_ranks_by_count_then_key(spark, odd, staged):
    tx = staged["tx"]
    counts = tx.dropna(subset=["customer_id"]).groupby("customer_id").size().reset_index(name="n")
    top = counts.sort_values(["n", "customer_id"], ascending=[False, True]).head(10)
    got = jobs.customer_concentration(spark, odd).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, len(top) + 1))
    assert got["customer_id"].tolist() == top["customer_id"].tolist()
    assert np.allclose(got["share"], top["n"].to_numpy() / len(tx))


def test_hourly_profile_keeps_null_hour(spark, odd, staged):
    tx = staged["tx"]
    got = jobs.hourly_profile(spark, odd).toPandas()
    want = tx["txn_hour"].value_counts(dropna=False)
    assert len(got) == len(want)
    assert got["transactions"].sum() == len(tx)
    assert got["share"].sum() == pytest.approx(1.0)
    null_row = got[got["txn_hour"].isna()]
    assert int(null_row["transactions"].iloc[0]) == int(tx["txn_hour"].isna().sum())


def test_device_reuse_rate(spark, odd, staged):
    d = staged["devices"]
    r = jobs.device_reuse_rate(spark, odd).first()
    assert r.devices == len(d)
    assert r.reused_devices == (d["reused_device_flag"] == 1).sum()


def test_amount_distribution_puts_null_amounts_in_high(spark, odd, staged):
    tx = staged["tx"]
    amt = tx["amount"].map(lambda a: None if a is None else Decimal(a))
    bucket = amt.map(lambda a: "High" if a is None or a > 50000 else ("Low" if a < 10000 else "Medium"))
    got = jobs.amount_distribution(spark, odd).toPandas().set_index("amount_bucket")
    for b, n in bucket.value_counts().items():
        assert got.loc[b, "transactions"] == n
        total = sum((a for a, k in zip(amt, bucket) if k == b and a is not None), Decimal(0))
        assert got.loc[b, "total_amount"] == total


def test_failure_rate_by_region_has_null_row_for_unknown_merchants(spark, odd, staged):
    f = staged["fact"]
    got = jobs.failure_rate_by_region(spark, odd).toPandas()
    want = f.groupby(f["state_region"].fillna("<none>")).agg(n=("is_failed", "size"), failed=("is_failed", "sum"))
    got_idx = got.assign(k=got["state_region"].fillna("<none>")).set_index("k")
    for k, row in want.iterrows():
        assert got_idx.loc[k, "transactions"] == row["n"]
        assert got_idx.loc[k, "failed_transactions"] == row["failed"]


def test_kyc_level_profile_leaves_out_unknown_customers(spark, odd, staged):
    c, tx = staged["customers"], staged["tx"]
    j = tx.merge(c[["customer_id", "kyc_level"]], on="customer_id", how="inner")
    got = jobs.kyc_level_profile(spark, odd).toPandas()
    got = got.assign(k=got["kyc_level"].fillna("<none>")).set_index("k")
    for k, grp in c.groupby(c["kyc_level"].fillna("<none>")):
        rows = j[j["kyc_level"].fillna("<none>") == k]
        assert got.loc[k, "customers"] == len(grp)
        assert got.loc[k, "transactions"] == len(rows)
        assert got.loc[k, "failed_transactions"] == rows["is_failed"].sum()


def test_merchant_category_profile(spark, odd, staged):
    m, tx = staged["merchants"], staged["tx"]
    j = tx.merge(m[["merchant_id", "category"]], on="merchant_id", how="inner")
    got = jobs.merchant_category_profile(spark, odd).toPandas()
    got = got.assign(k=got["category"].fillna("<none>")).set_index("k")
    for k, grp in m.groupby(m["category"].fillna("<none>")):
        rows = j[j["category"].fillna("<none>") == k]
        assert got.loc[k, "merchants"] == len(grp)
        assert got.loc[k, "transactions"] == len(rows)
        rate = rows["is_failed"].mean() if len(rows) else 0.0
        assert got.loc[k, "failure_rate"] == pytest.approx(rate)


def test_customer_high_risk_exposure(spark, odd, staged):
    f = staged["fact"].dropna(subset=["customer_id"])
    got = jobs.customer_high_risk_exposure(spark, odd, as_of="2025-07-15").toPandas().set_index("customer_id")
    assert len(got) == f["customer_id"].nunique()
    for cid, rows in f.groupby("customer_id"):
        high = rows[rows["risk_bucket"] == "High"]
        r = got.loc[cid]
        assert r["transactions"] == len(rows)
        assert r["high_risk_transactions"] == len(high)
        assert r["total_amount"] == sum((a for a in rows["amount"] if a is not None), Decimal(0))
        assert r["high_risk_amount"] == sum((a for a in high["amount"] if a is not None), Decimal(0))


@pytest.fixture(scope="module")
def featured(spark, odd):
    lay = jobs.layers(spark, odd, as_of="2025-07-15")
    return {"customers": lay.fe_customers.toPandas(), "devices": lay.fe_devices.toPandas()}


def test_segment_listings_follow_the_buckets(spark, odd, featured):
    c, d = featured["customers"], featured["devices"]
    high = jobs.high_activity_customers(spark, odd, as_of="2025-07-15").toPandas()
    assert set(high["customer_id"]) == set(c.loc[c["total_transactions_30d"] > 15, "customer_id"])
    idle = jobs.inactive_customers(spark, odd, as_of="2025-07-15").toPandas()
    assert set(idle["customer_id"]) == set(c.loc[c["total_transactions_30d"] == 0, "customer_id"])
    auto = jobs.automation_suspect_devices(spark, odd).toPandas()
    want = d[(d["unique_customers_on_device"] > 1) & (d["total_txns"] > 100)]
    assert set(auto["device_id"]) == set(want["device_id"])


def test_device_customer_links(spark, odd, staged):
    tx = staged["tx"].dropna(subset=["device_id", "customer_id"])
    got = jobs.device_customer_links(spark, odd).toPandas().set_index(["device_id", "customer_id"])
    want = tx.groupby(["device_id", "customer_id"]).agg(n=("transaction_id", "size"), first=("txn_timestamp", "min"))
    assert len(got) == len(want)
    for k, row in want.iterrows():
        assert got.loc[k, "transactions"] == row["n"]
        assert (pd.isna(got.loc[k, "first_txn_time"]) and pd.isna(row["first"])) or got.loc[k, "first_txn_time"] == row["first"]


def test_daily_trend_keeps_null_date(spark, odd, staged):
    tx = staged["tx"]
    got = jobs.daily_transaction_trend(spark, odd).toPandas()
    got = got.assign(k=got["txn_date"].astype(object).where(got["txn_date"].notna(), "<none>")).set_index("k")
    keys = tx["txn_date"].astype(object).where(tx["txn_date"].notna(), "<none>")
    for k, rows in tx.groupby(keys):
        assert got.loc[k, "transactions"] == len(rows)
        assert got.loc[k, "failed_transactions"] == rows["is_failed"].sum()
        assert got.loc[k, "active_customers"] == rows["customer_id"].nunique()


def test_age_group_and_device_type_profiles(spark, odd, featured):
    c, d = featured["customers"], featured["devices"]
    ages = jobs.age_group_profile(spark, odd, as_of="2025-07-15").toPandas().set_index("age_group")
    for g, rows in c.groupby("age_group"):
        assert ages.loc[g, "customers"] == len(rows)
        assert ages.loc[g, "active_customers"] == (rows["total_transactions_30d"] > 0).sum()
        assert ages.loc[g, "transactions_30d"] == rows["total_transactions_30d"].sum()
        assert ages.loc[g, "multi_device_customers"] == (rows["device_diversity"] > 1).sum()
    types = jobs.device_type_profile(spark, odd).toPandas()
    types = types.assign(k=types["device_type"].fillna("<none>")).set_index("k")
    for t, rows in d.groupby(d["device_type"].fillna("<none>")):
        assert types.loc[t, "devices"] == len(rows)
        assert types.loc[t, "transactions"] == rows["total_txns"].sum()
        assert types.loc[t, "avg_night_usage_ratio"] == pytest.approx(rows["night_usage_ratio"].mean())


def test_weekday_profile_sunday_zero(spark, odd, staged):
    tx = staged["tx"]
    got = jobs.weekday_profile(spark, odd).toPandas()
    assert got["share"].sum() == pytest.approx(1.0)
    assert set(got["txn_day_of_week"].dropna().astype(int)) <= set(range(7))
    ts = pd.to_datetime(tx["txn_timestamp"]).dropna()
    sundays = int((ts.dt.dayofweek == 6).sum())
    assert int(got.loc[got["txn_day_of_week"] == 0, "transactions"].iloc[0]) == sundays
