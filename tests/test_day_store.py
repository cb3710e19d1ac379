"""Transactions stored by day, merged in portions, and the counts kept from their summaries."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans.day_store import DayStore
from riskloom.sources.files import fresh_folder
from riskloom.sources.raw import read_raw


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_portions_give_the_staged_table(spark, request, folder):
    src = request.getfixturevalue(folder)
    raw = read_raw(spark, src, "raw_transactions").withColumn("_n", F.monotonically_increasing_id()).cache()
    store, total = DayStore(spark, fresh_folder(spark, "days")), raw.count()
    for first, last in ((0, total // 10), (total // 10, total)):
        part = raw.where(f"_n >= {first} AND _n < {last}").drop("_n")
        assert store.merge(part)
    staged = jobs.layers(spark, src).stg_transactions
    assert rows(store.read().select(staged.columns)) == rows(staged)
    assert store.merge(part) == [] and store.merge(part.limit(0)) == []
    assert rows(store.summaries().select("txn_date", "transactions")) == rows(staged.groupBy("txn_date").count())


def test_reports_and_corrections_touch_only_their_days(spark, small):
    store = DayStore(spark, fresh_folder(spark, "days"))
    raw = read_raw(spark, small, "raw_transactions")
    store.merge(raw)
    before, day = store.days(), dt.date(2025, 3, 3)
    one = store.read(day, day)
    assert {r.txn_date for r in one.select("txn_date").collect()} == {day}
    assert re.search(r"PartitionFilters: \[[^\]]*_day[^\]]*2025-03-03", one._jdf.queryExecution().executedPlan().toString())
    moved = one.where("txn_timestamp IS NOT NULL").first()
    late = raw.where(F.col("transaction_id") == moved.transaction_id).limit(1)
    late = late.withColumn("txn_timestamp", F.lit("2025-07-20 08:00:00").cast("timestamp_ntz"))
    assert store.merge(late) == ["2025-03-03", "2025-07-20"]
    after = store.days()
    assert {d for d in after if after[d] != before.get(d)} == {"2025-03-03", "2025-07-20"}
    assert store.read(dt.date(2025, 7, 20), dt.date(2025, 7, 20)).first().transaction_id == moved.transaction_id


def test_rolling_counts_are_close_to_exact_ones(spark, small):
    days = defaultdict(list)
    for r in jobs.layers(spark, small).stg_transactions.collect():
        days[r.txn_date].append(r)
    days.pop(None, None)
    found = jobs.rolling_active_entities(spark, small, periods=(1, 30)).collect()
    assert len(found) == 2 * len(days)
    for r in found:
        own = [x for d, x in days.items() if r.txn_date - dt.timedelta(r.period_days) < d <= r.txn_date]
        own = [x for part in own for x in part]
        assert r.transactions == len(own)
        for estimate, key in ((r.approx_customers, "customer_id"), (r.approx_devices, "device_id")):
            exact = len({x[key] for x in own} - {None})
            assert abs(estimate - exact) <= 0.05 * exact
