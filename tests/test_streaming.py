"""Streaming jobs: several micro-batches and a restart give the batch result."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom import jobs
from riskloom.sources.files import fresh_folder


def _land(spark, src: str, table: str, landing: str, parts: range, n_parts: int = 4) -> None:
    """Write the table's rows, in stored order, as n_parts files; land `parts`."""
    rows = pq.read_table(f"{src}/{table}.parquet")
    size = -(-rows.num_rows // n_parts)
    for i in parts:
        pq.write_table(rows.slice(i * size, size), f"{landing}/{table}/part-{i:03d}.parquet")


def _run_twice(spark, src, table, job):
    """Land half the files, run, land the rest, run again on the same target."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    os.makedirs(f"{landing}/{table}")
    target = fresh_folder(spark, "stream")
    _land(spark, src, table, landing, range(0, 2))
    job(spark, landing, target=target, max_files_per_trigger=1)
    _land(spark, src, table, landing, range(2, 4))
    return job(spark, landing, target=target, max_files_per_trigger=1)


def _frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_ingest_keeps_every_row_once(spark, odd):
    got = _run_twice(spark, odd, "raw_transactions", jobs.stream_ingest_transactions)
    want = jobs.ingest_raw_transactions(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_staged_stream_equals_batch_staging(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = _frame(_run_twice(spark, src, "raw_transactions", jobs.stream_stage_transactions), "transaction_id")
    want = _frame(jobs.layers(spark, src).stg_transactions, "transaction_id")
    assert list(got.columns) == list(want.columns)
    assert got["transaction_id"].tolist() == want["transaction_id"].tolist()
    assert got["txn_timestamp"].equals(want["txn_timestamp"])


def test_customer_upserts_equal_batch_staging(spark, odd):
    got = _frame(_run_twice(spark, odd, "raw_customers", jobs.stream_customer_upserts), "customer_id")
    want = _frame(jobs.layers(spark, odd).stg_customers, "customer_id")
    assert got["customer_id"].tolist() == want["customer_id"].tolist()
    assert got["join_date"].equals(want["join_date"])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_feature_stream_revises_counts_to_batch_values(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = _frame(_run_twice(spark, src, "raw_transactions", jobs.stream_transaction_features), "transaction_id")
    want = _frame(jobs.layers(spark, src).fe_transactions, "transaction_id")
    assert got["transaction_id"].tolist() == want["transaction_id"].tolist()
    assert (got["customer_txn_count_24h"] == want["customer_txn_count_24h"]).all()
    # Switch flags are fixed wherever a customer's times are all distinct.
    times = want.dropna(subset=["txn_timestamp"])
    tied = times[times.duplicated(["customer_id", "txn_timestamp"], keep=False)]["customer_id"]
    nulls = want[want["txn_timestamp"].isna()]["customer_id"]
    fixed = ~want["customer_id"].isin(set(tied) | set(nulls)) & want["customer_id"].notna()
    assert fixed.sum() > 0
    assert (got.loc[fixed, "device_switch_flag"] == want.loc[fixed, "device_switch_flag"]).all()
    same = ["amount_bucket", "is_failed", "txn_hour", "customer_id", "device_id"]
    assert got[same].fillna(-1).equals(want[same].fillna(-1))


def test_device_activity_stream_equals_batch_totals(spark, odd):
    got = _frame(_run_twice(spark, odd, "raw_transactions", jobs.stream_device_activity), "device_id")
    tx = jobs.layers(spark, odd).stg_transactions.toPandas()
    tx = tx[tx["device_id"].notna()]
    want = tx.groupby("device_id").agg(
        total_txns=("transaction_id", "size"), unique_customers=("customer_id", "nunique"),
        first_txn_time=("txn_timestamp", "min"), last_txn_time=("txn_timestamp", "max"),
    ).reset_index().sort_values("device_id").reset_index(drop=True)
    assert got["device_id"].tolist() == want["device_id"].tolist()
    for c in ["total_txns", "unique_customers"]:
        assert (got[c] == want[c]).all(), c


def test_merchant_windows_stream_equals_batch_counts(spark, odd):
    got = _frame(
        _run_twice(spark, odd, "raw_transactions", jobs.stream_merchant_failure_windows), ["merchant_id", "window_start"]
    )
    tx = jobs.layers(spark, odd).stg_transactions.toPandas().dropna(subset=["merchant_id", "txn_timestamp"])
    tx["window_start"] = pd.to_datetime(tx["txn_timestamp"]).dt.floor("h")
    want = tx.groupby(["merchant_id", "window_start"]).agg(
        transactions=("transaction_id", "size"), failed_transactions=("is_failed", "sum")
    ).reset_index()
    assert len(got) == len(want)
    assert got["transactions"].sum() == want["transactions"].sum()
    assert got["failed_transactions"].sum() == want["failed_transactions"].sum()


def test_merge_log_with_compaction_keeps_best_version(spark):
    from riskloom.streaming.merge_log import MergeLog

    log = MergeLog(spark, fresh_folder(spark, "log"), "k", "t", compact_every=2)
    # Versions of keys across five batches; NULL ranks above any value.
    batches = [
        [(1, 5, "a"), (2, 1, "b")],
        [(1, 3, "c"), (3, 2, "d")],
        [(2, 4, "e"), (4, None, "f")],
        [(4, 9, "g"), (5, 1, "h")],
        [(1, 7, "i")],
    ]
    for i, rows in enumerate(batches):
        log.merge(spark.createDataFrame(rows, "k int, t int, v string"), i)
    got = {r.k: (r.t, r.v) for r in log.read().collect()}
    assert got == {1: (7, "i"), 2: (4, "e"), 3: (2, "d"), 4: (None, "f"), 5: (1, "h")}


def test_feature_stream_with_compaction_equals_batch(spark, odd):
    from riskloom.streaming.pipelines import DEVICE_ACTIVITY, MERCHANT_WINDOWS, TRANSACTION_FEATURES, TransactionStream

    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    os.makedirs(f"{landing}/raw_transactions")
    _land(spark, odd, "raw_transactions", landing, range(0, 4))
    outputs = (TRANSACTION_FEATURES, DEVICE_ACTIVITY, MERCHANT_WINDOWS)
    ts = TransactionStream(spark, fresh_folder(spark, "stream"), outputs, compact_every=2)
    ts.run(landing, max_files_per_trigger=1)
    got = _frame(ts.log(TRANSACTION_FEATURES).read(), "transaction_id")
    want = _frame(jobs.layers(spark, odd).fe_transactions, "transaction_id")
    assert got["transaction_id"].tolist() == want["transaction_id"].tolist()
    assert (got["customer_txn_count_24h"] == want["customer_txn_count_24h"]).all()
    staged_tx = jobs.layers(spark, odd).stg_transactions
    staged = _frame(ts.log("stg_transactions").read(), "transaction_id")
    assert staged["txn_timestamp"].equals(_frame(staged_tx, "transaction_id")["txn_timestamp"])
    tx = staged_tx.toPandas()
    devices = ts.log(DEVICE_ACTIVITY).read().toPandas().set_index("device_id")
    per_device = tx.dropna(subset=["device_id"]).groupby("device_id").size()
    assert len(devices) == len(per_device)
    assert (devices.loc[per_device.index, "total_txns"] == per_device).all()
    windows = ts.log(MERCHANT_WINDOWS).read().toPandas()
    timed = tx.dropna(subset=["merchant_id", "txn_timestamp"])
    assert windows["transactions"].sum() == len(timed)
    assert windows["failed_transactions"].sum() == timed["is_failed"].sum()
