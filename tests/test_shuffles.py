"""Plans over large tables move each transaction as seldom as they can."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators.dedup import dedup_latest, rank_latest, with_keys, without_keys
from riskloom.operators.lineage import materialize
from riskloom.operators.sequence import HOUR_MICROS, sequence_features
from riskloom.plans import features, signals
from riskloom.plans.day_store import DayStore
from riskloom.plans.warehouse import Warehouse
from riskloom.sources.raw import RawTables, read_raw
from riskloom.streaming.merge_log import MergeLog


@pytest.fixture()
def no_broadcast(spark):
    """Joins as with tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def tx(spark, small):
    return materialize(jobs.layers(spark, small).fe_transactions, "test")


def _whole(found, n: int) -> int:
    """How many shuffles moved all `n` rows."""
    return sum(rows == n for rows, _ in found)


def test_fact_moves_rows_once_for_customers_and_devices(spark, small, tx, no_broadcast, exchanges):
    lay = jobs.layers(spark, small, "2025-07-15")
    sides = [materialize(lay.table(t), "test") for t in ("fe_customers", "fe_devices", "fe_merchants")]
    fact = features.fact_transactions(tx, *sides)
    assert _whole(exchanges(fact), tx.count()) == 2


def test_stored_fact_moves_no_rows_for_merchants(spark, small, target, no_broadcast, exchanges):
    warehouse = Warehouse(spark, target)
    warehouse.build(RawTables.load(spark, small), "2025-07-15", tables=("fact_transactions",))
    stored = [warehouse.read(t) for t in ("fe_transactions", "fe_customers", "fe_devices")]
    found = exchanges(features.fact_transactions(*stored, warehouse._merchants()))
    whole = [columns for n, columns in found if n == stored[0].count()]
    assert len(whole) == 1 and whole[0] <= 10


@pytest.mark.parametrize("signal", [signals.card_testing_sessions, signals.customer_point_in_time_features])
def test_customer_histories_move_rows_once(tx, no_broadcast, exchanges, signal):
    low = tx.withColumn("amount_bucket", F.lit("Low")).where("customer_id IS NOT NULL AND txn_timestamp IS NOT NULL")
    assert _whole(exchanges(signal(low)), low.count()) == 1


def test_rows_are_sorted_once_to_find_the_latest(spark, small):
    latest = dedup_latest(read_raw(spark, small, "raw_transactions"), "transaction_id", "txn_timestamp")
    assert latest._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_only_rows_of_repeated_keys_move_to_find_the_latest(spark, exchanges):
    rows = spark.range(3000).selectExpr("if(id < 5, NULL, id % 2990) AS k", "id % 7 AS at", "CAST(id AS string) AS v")
    found = dedup_latest(rows, "k", "at")
    whole = [n for n, columns in exchanges(found) if columns >= 3]
    assert whole and max(whole) < 100
    assert sorted(found.collect(), key=str) == sorted(rank_latest(rows, "k", "at").collect(), key=str)


def test_few_keys_are_found_without_moving_all_rows(spark, no_broadcast, exchanges):
    rows = spark.range(3000).selectExpr("if(id < 5, NULL, id % 2990) AS k", "CAST(id AS string) AS v")
    some = spark.range(100, 3100, 100).withColumnRenamed("id", "k")
    for found, how in ((with_keys(rows, some, "k"), "left_semi"), (without_keys(rows, some, "k"), "left_anti")):
        assert max(n for n, _ in exchanges(found)) < 100
        assert sorted(found.collect(), key=str) == sorted(rows.join(some, "k", how).collect(), key=str)


def test_transaction_features_move_no_column_that_follows_from_others(spark, small, exchanges):
    staged = materialize(jobs.layers(spark, small).stg_transactions, "test")
    found = features.transaction_features(staged)
    assert max(columns for n, columns in exchanges(found) if n >= staged.count()) <= 11
    same = ["transaction_id", "is_failed", "txn_hour", "txn_day_of_week"]
    assert sorted(found.select(same).collect()) == sorted(staged.select(same).collect())


def test_signals_move_few_columns_beside_the_rows(spark, small, exchanges):
    tx = jobs.layers(spark, small).stg_transactions.select("transaction_id", "customer_id", "device_id", "txn_timestamp")
    tx = materialize(tx, "test")
    counted = sequence_features(
        tx, ["customer_id"], "txn_timestamp", "transaction_id", window_micros=24 * HOUR_MICROS, prev_col="device_id"
    )
    assert max(columns for n, columns in exchanges(counted) if n >= tx.count()) <= len(tx.columns) + 3


def test_days_are_staged_without_a_shuffle(spark, small, target, exchanges):
    store = DayStore(spark, target)
    assert exchanges(store._staged(store._with_day(read_raw(spark, small, "raw_transactions")))) == []


def test_a_single_batch_is_read_as_it_is(spark, tx, target, exchanges):
    log = MergeLog(spark, target, "transaction_id", "txn_timestamp")
    log.merge(tx, 0)
    assert exchanges(log.read()) == []
    log.merge(tx.limit(10), 1)
    assert log.read().count() == tx.count()
