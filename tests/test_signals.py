"""Time-window and sequence signals against brute-force counts in pandas."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators.lineage import materialize
from riskloom.operators.sequence import HOUR_MICROS, sequence_features


def _brute_window_count(df: pd.DataFrame, key: str, hours: float) -> pd.Series:
    """For every row: rows of the same key (NULL a group of its own) timed in
    [t - window, t]; a NULL time counts the group's NULL-time rows."""
    g = df[key].astype(object).where(df[key].notna(), "<null>")
    out = pd.Series(0, index=df.index, dtype="int64")
    window = pd.Timedelta(hours=hours)
    for _, part in df.groupby(g, dropna=False):
        ts = pd.to_datetime(part["txn_timestamp"])
        known = ts.dropna().sort_values().to_numpy(dtype="datetime64[us]")
        for i, t in ts.items():
            if pd.isna(t):
                out[i] = int(ts.isna().sum())
            else:
                lo = known.searchsorted((t - window).to_datetime64(), side="left")
                hi = known.searchsorted(t.to_datetime64(), side="right")
                out[i] = hi - lo
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_customer_24h_count_matches_brute_force(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = jobs.layers(spark, src).fe_transactions.select(
        "transaction_id", "customer_id", "txn_timestamp", "customer_txn_count_24h"
    ).toPandas()
    want = _brute_window_count(got, "customer_id", 24)
    assert (got["customer_txn_count_24h"].astype("int64") == want).all()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rolling_30d_counts_match_brute_force(spark, request, folder):
    got = jobs.rolling_30d_customer_counts(spark, request.getfixturevalue(folder)).toPandas()
    want = _brute_window_count(got, "customer_id", 30 * 24)
    assert (got["customer_txn_count_30d"].astype("int64") == want).all()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_device_24h_counts_match_brute_force(spark, request, folder):
    got = jobs.device_txn_count_24h(spark, request.getfixturevalue(folder)).toPandas()
    want = _brute_window_count(got, "device_id", 24)
    assert (got["device_txn_count_24h"].astype("int64") == want).all()


def test_peak_burst_agrees_with_transaction_counts(spark, small):
    fe = jobs.layers(spark, small).fe_transactions.toPandas()
    peak = jobs.customer_peak_burst(spark, small).toPandas().set_index("customer_id")
    known = fe[fe["customer_id"].notna()]
    for cid, rows in known.groupby("customer_id"):
        top = rows["customer_txn_count_24h"].max()
        r = peak.loc[cid]
        assert r["transactions"] == len(rows)
        assert r["peak_txn_count_24h"] == top
        at = rows.loc[rows["customer_txn_count_24h"] == top, "txn_timestamp"].dropna()
        assert (pd.isna(r["peak_at"]) and at.empty) or r["peak_at"] == at.min()
    assert len(peak) == known["customer_id"].nunique()


def test_device_switches_count_changes_between_known_devices(spark, small):
    fe = jobs.layers(spark, small).fe_transactions.toPandas()
    summary = jobs.device_switch_summary(spark, small).toPandas().set_index("customer_id")
    for cid, rows in fe[fe["customer_id"].notna()].groupby("customer_id"):
        # The order among equal times is open, so only customers with distinct,
        # known times have a fixed switch count.
        ts = rows["txn_timestamp"]
        if ts.isna().any() or ts.duplicated().any():
            continue
        ordered = rows.sort_values("txn_timestamp")["device_id"].tolist()
        switches = sum(
            1 for a, b in zip(ordered, ordered[1:]) if a is not None and b is not None and a != b
        )
        assert summary.loc[cid, "device_switches"] == switches
        assert summary.loc[cid, "devices_used"] == rows["device_id"].dropna().nunique()


def test_new_device_flag_marks_first_use_of_each_pair(spark, small):
    got = jobs.new_device_transactions(spark, small).toPandas()
    assert got[["customer_id", "device_id", "txn_timestamp"]].notna().all().all()
    first = got.groupby(["customer_id", "device_id"])["txn_timestamp"].transform("min")
    assert ((got["txn_timestamp"] == first).astype(int) == got["new_device_flag"]).all()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sharing_rings_match_union_find(spark, request, folder):
    src = request.getfixturevalue(folder)
    tx = jobs.layers(spark, src).stg_transactions.select("customer_id", "device_id").toPandas()
    edges = tx.dropna()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, d in zip(edges["customer_id"], edges["device_id"]):
        parent[find(("c", c))] = find(("d", d))
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for nodes in members.values():
        cs = [n[1] for n in nodes if n[0] == "c"]
        ds = [n for n in nodes if n[0] == "d"]
        for c in cs:
            want[c] = (min(cs), len(cs), len(ds))
    got = jobs.device_sharing_rings(spark, src).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert (r.ring_id, r.ring_customers, r.ring_devices) == want[r.customer_id]


def test_ring_summary_sums_its_customers_transactions(spark, odd):
    rings = jobs.device_sharing_rings(spark, odd).toPandas()
    tx = jobs.layers(spark, odd).stg_transactions.toPandas()
    got = jobs.device_sharing_ring_summary(spark, odd).toPandas().set_index("ring_id")
    shared = rings[rings["ring_customers"] > 1]
    assert set(got.index) == set(shared["ring_id"])
    j = tx.merge(shared[["customer_id", "ring_id"]], on="customer_id")
    for ring_id, rows in j.groupby("ring_id"):
        r = got.loc[ring_id]
        assert r["transactions"] == len(rows)
        assert r["failed_transactions"] == rows["is_failed"].sum()


def test_failure_spikes_match_hourly_statistics(spark, small):
    tx = jobs.layers(spark, small).stg_transactions.toPandas().dropna(subset=["merchant_id", "txn_timestamp"])
    tx["window_start"] = pd.to_datetime(tx["txn_timestamp"]).dt.floor("h")
    hours = tx.groupby(["merchant_id", "window_start"])["is_failed"].agg(["size", "sum"]).reset_index()
    stats = hours.groupby("merchant_id")["sum"].agg(["mean", lambda v: v.std(ddof=0)])
    stats.columns = ["mean", "std"]
    hours = hours.merge(stats, left_on="merchant_id", right_index=True)
    z = (hours["sum"] - hours["mean"]) / hours["std"]
    want = hours[(hours["sum"] >= 3) & (hours["std"] > 0) & (z > 3)]
    got = jobs.merchant_failure_spikes(spark, small).toPandas()
    assert len(got) == len(want)
    assert sorted(zip(got["merchant_id"], pd.to_datetime(got["window_start"]))) == sorted(
        zip(want["merchant_id"], want["window_start"])
    )


def test_rows_without_time_may_lie_in_many_buckets(spark, monkeypatch):
    rows = [(k, k % 2, None if k % 5 else f"2025-01-0{1 + k // 10} 00:00:00", f"d{k % 3}") for k in range(60)]
    df = spark.createDataFrame(rows, "id long, who long, at string, device string").withColumn("at", F.expr("cast(at AS timestamp_ntz)"))
    whole = sequence_features(df, ["who"], "at", "id", 24 * HOUR_MICROS, prev_col="device")
    monkeypatch.setattr("riskloom.operators.sequence.UNDATED_IDS", 4)
    monkeypatch.setattr("riskloom.operators.sequence.HOT_ROWS", 0)
    parts = sequence_features(df, ["who"], "at", "id", 24 * HOUR_MICROS, prev_col="device")
    assert sorted(parts.collect(), key=repr) == sorted(whole.collect(), key=repr)
    assert {r.trailing_count for r in parts.where("at IS NULL").collect()} == {24}


def test_only_rows_of_hot_keys_are_copied(spark, odd, monkeypatch, exchanges):
    tx = jobs.layers(spark, odd).stg_transactions.select("transaction_id", "customer_id", "device_id", "txn_timestamp")
    tx = materialize(tx, "test")

    def signals(hot_rows):
        monkeypatch.setattr("riskloom.operators.sequence.HOT_ROWS", hot_rows)
        return sequence_features(tx, ["customer_id"], "txn_timestamp", "transaction_id", 24 * HOUR_MICROS, prev_col="device_id")

    whole = signals(100_000)
    want = sorted(whole.collect(), key=lambda r: r.transaction_id)
    for hot_rows in (0, 5):  # every customer split into hours, then only the busier ones
        assert sorted(signals(hot_rows).collect(), key=lambda r: r.transaction_id) == want
    got = pd.DataFrame([r.asDict() for r in want])
    assert (got["trailing_count"] == _brute_window_count(got, "customer_id", 24)).all()
    assert max(rows for rows, _ in exchanges(whole)) == len(want)
