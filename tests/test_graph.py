"""Connected components on long chains, and features that need the whole table."""

from __future__ import annotations

import datetime as dt
import random

from riskloom.functions import hour_start
from riskloom.operators.graph import connected_components
from riskloom.plans.features import customer_features
from riskloom.plans.quality import preview_rows


def test_long_chain_in_random_order_is_one_component(spark):
    ids = random.Random(5).sample(range(10_000), 1_000)
    edges = [*zip(ids, ids[1:]), (20_001, 20_000), (20_001, 20_001), (20_002, 20_002), (None, 3)]
    labels = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert labels == {i: min(ids) for i in ids} | {20_000: 20_000, 20_001: 20_000, 20_002: 20_002}


def test_activity_window_ends_at_the_latest_row_of_any_customer(spark):
    day = lambda d: dt.datetime(2025, 1, 1) + dt.timedelta(days=d)
    tx = spark.createDataFrame(
        [(1, "a", 5.0, day(0)), (2, "a", 5.0, day(20)), (None, "a", 5.0, day(40))],
        "customer_id long, device_id string, amount double, txn_timestamp timestamp_ntz",
    )
    customers = spark.createDataFrame([(k, "N", "F", 30, dt.date(2024, 1, 1)) for k in (1, 2)], "customer_id long, full_name string, gender string, age int, join_date date")
    rows = {r.customer_id: r.total_transactions_30d for r in customer_features(customers, tx, dt.date(2025, 3, 1)).collect()}
    assert rows == {1: 0, 2: 1}


def test_preview_names_null_columns(spark):
    df = spark.createDataFrame([(1, None)], "merchant_id long, merchant_name string")
    assert preview_rows({"stg_merchants": df}).first().row_json == '{"merchant_id":1,"merchant_name":null}'


def test_clock_hours_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2025-03-09 02:30:00' as t").select(hour_start("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.datetime(2025, 3, 9, 2)
