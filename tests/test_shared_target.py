"""Several jobs that store tables in one target, and reports that read them there."""

from __future__ import annotations

import os
import time

import pytest

from riskloom import jobs
from riskloom.plans.warehouse import Warehouse, WarehouseExists
from riskloom.schemas import RAW_KEYS, TABLE_KEYS
from riskloom.sources.files import fresh_folder
from riskloom.sources.raw import RawTables

EARLY, LATE = "2025-01-01", "2025-07-15"

STORING = {
    "stg_transactions": lambda *a, **k: jobs.stage_transactions(*a, **k),
    "dim_customers": lambda *a, **k: jobs.customer_features(*a, as_of=EARLY, **k),
    "fact_transactions": lambda *a, **k: jobs.fact_transactions(*a, as_of=LATE, **k),
    "check_keys": lambda *a, **k: jobs.check_analytics_keys(*a, as_of=LATE, **k),
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def alone(spark, small):
    """What each job returns in a target of its own."""
    return {name: rows(job(spark, small, target=fresh_folder(spark, "alone"))) for name, job in STORING.items()}


@pytest.mark.parametrize("first", STORING)
def test_jobs_give_the_same_rows_after_others_in_their_target(spark, small, alone, first):
    target = fresh_folder(spark, "shared")
    order = [first, *(name for name in STORING if name != first)]
    for name in order:
        asked = set(Warehouse(spark, target)._last_release()["asked"])
        if name in asked:  # the key check has built and asked for it
            with pytest.raises(WarehouseExists):
                STORING[name](spark, small, target=target)
            assert rows(STORING[name](spark, small, target=target, overwrite=True)) == alone[name]
        else:
            assert rows(STORING[name](spark, small, target=target)) == alone[name]


def test_inputs_of_another_source_are_not_reused(spark, small, odd, target):
    jobs.stage_merchants(spark, small, target=target)
    found = jobs.merchant_features(spark, odd, target=target)
    assert rows(found) == rows(jobs.merchant_features(spark, odd))
    assert rows(Warehouse(spark, target).read("stg_merchants")) == rows(jobs.layers(spark, small).stg_merchants)


def test_reports_read_a_stored_warehouse(spark, small, target):
    jobs.build_risk_warehouse(spark, small, as_of=LATE, target=target)
    stored = Warehouse(spark, target)
    for report in (jobs.hourly_profile, jobs.pooled_failure_rate_by_risk, jobs.off_hours_usage, jobs.customer_activity_segments, jobs.kyc_level_profile):
        assert rows(report(spark, stored)) == rows(report(spark, small)), report.__name__
    plan = jobs.hourly_profile(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_hour:int>" in plan


def test_refresh_does_not_depend_on_time_zones(spark, small, target):
    full = RawTables.load(spark, small).by_name()
    part, rest = (RawTables(*(df.where(f"hash({RAW_KEYS[t]}) % 2 {sign} 0") for t, df in full.items())) for sign in ("=", "!="))
    clean = fresh_folder(spark, "clean")
    jobs.build_risk_warehouse(spark, small, as_of=LATE, target=clean)
    Warehouse(spark, target).build(part, as_of=LATE)
    zone, session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        jobs.incremental_warehouse_refresh(spark, target, rest, as_of=LATE)
        for t in TABLE_KEYS:
            assert rows(Warehouse(spark, target).read(t)) == rows(Warehouse(spark, clean).read(t)), t
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", session)


def test_sql_names_follow_rebuilds_and_refreshes(spark, small, target):
    full = RawTables.load(spark, small).by_name()
    part, rest = (RawTables(*(df.where(f"hash({RAW_KEYS[t]}) % 2 {sign} 0") for t, df in full.items())) for sign in ("=", "!="))
    Warehouse(spark, target).build(part, as_of=LATE)
    before = {r.table_name: r.row_count for r in jobs.publish_sql_tables(spark, small, target=target).collect()}
    assert len(before) == 16 and before["raw_customers"] == part.table("raw_customers").count()
    jobs.incremental_warehouse_refresh(spark, target, rest, as_of=LATE)
    after = {r.table_name: r.row_count for r in jobs.publish_sql_tables(spark, small, target=target).collect()}
    assert spark.sql("SELECT count(*) FROM public.raw_transactions").first()[0] == after["raw_transactions"] == full["raw_transactions"].count()
    assert spark.sql("SELECT count(DISTINCT transaction_id) FROM analytics.fact_transactions").first()[0] == after["fact_transactions"]
    jobs.build_risk_warehouse(spark, small, as_of=LATE, target=target, overwrite=True)
    assert spark.table("staging.stg_merchants").count() == after["stg_merchants"] > before["stg_merchants"]
