"""Reports from raw tables and from a stored warehouse, against their SQL."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from riskloom import jobs
from riskloom.plans import report_sql
from riskloom.plans.warehouse import Warehouse
from riskloom.sources.files import fresh_folder

REPORTS = [name for name in vars(report_sql) if name.isupper() and not name.startswith("_")]


@pytest.fixture(scope="module")
def stored(spark, odd):
    target = fresh_folder(spark, "reports")
    jobs.build_risk_warehouse(spark, odd, as_of="2025-07-15", target=target)
    return Warehouse(spark, target)


@pytest.fixture(scope="module")
def sql(stored):
    db = duckdb.connect()
    for table in ("stg_customers", "stg_devices", "stg_merchants", "stg_transactions"):
        db.register(table, stored.read(table).toArrow())
    return db


def rounded(rows):
    plain = [tuple(round(float(x), 9) if isinstance(x, (float, Decimal)) else x for x in row) for row in rows]
    return sorted(plain, key=repr)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_sql(spark, odd, stored, sql, name):
    report = getattr(jobs, name.lower())
    wanted = rounded(sql.sql(getattr(report_sql, name)).fetchall())
    assert wanted and rounded(report(spark, stored).collect()) == wanted
    if name == "FAILURE_RATE_BY_RISK":
        assert rounded(report(spark, odd).collect()) == wanted


def test_failure_rates_of_a_few_merchants(spark):
    merchants = [(1, "High", 0.5), (2, "High", 0.1), (3, "Low", 0.2), (4, "Medium", 0.0)]
    from riskloom.plans.reports import failure_rate_by_risk

    found = failure_rate_by_risk(spark.createDataFrame(merchants, "merchant_id long, risk_bucket string, failed_txn_ratio double"))
    assert rounded(found.collect()) == [("All", 4, 0.2), ("High", 2, 0.3), ("Low", 1, 0.2), ("Medium", 1, 0.0)]
