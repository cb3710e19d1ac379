"""Stored warehouse: full build, refusal to overwrite, resume after a stop."""

from __future__ import annotations

import pytest

from riskloom.plans.warehouse import Warehouse, WarehouseExists
from riskloom.schemas import RAW_KEYS, TABLE_KEYS
from riskloom.sources.files import fresh_folder
from riskloom.sources.raw import RawTables

AS_OF = "2025-07-15"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_build_stores_twelve_checked_tables(spark, small, target):
    raw = RawTables.load(spark, small)
    summary = {r.table_name: r.row_count for r in Warehouse(spark, target).build(raw, as_of=AS_OF).collect()}
    assert len(summary) == 12
    n_tx = raw.table("raw_transactions").select("transaction_id").distinct().count()
    n_cust = raw.table("raw_customers").select("customer_id").distinct().count()
    assert summary["stg_transactions"] == summary["fact_transactions"] == n_tx
    assert summary["stg_customers"] == summary["dim_customers"] == n_cust
    wh = Warehouse(spark, target)
    assert _rows(wh.read("dim_devices")) == _rows(wh.read("fe_devices"))


def test_rebuild_needs_overwrite(spark, small, target):
    raw = RawTables.load(spark, small)
    wh = Warehouse(spark, target)
    wh.build(raw, as_of=AS_OF, tables=("stg_merchants",))
    with pytest.raises(WarehouseExists):
        wh.build(raw, as_of=AS_OF, tables=("stg_merchants",))
    again = wh.build(raw, as_of=AS_OF, tables=("stg_merchants",), overwrite=True).collect()
    assert [r.table_name for r in again] == ["stg_merchants"]


def test_resume_after_stop_equals_clean_build(spark, small, target):
    raw = RawTables.load(spark, small)
    stopped = Warehouse(spark, target)
    # A build stopped after staging, with fe_transactions half written:
    # its data folder exists but was never committed.
    stopped.build(raw, as_of=AS_OF, tables=("stg_transactions", "stg_customers"))
    half = f"{target}/features/fe_transactions/00000000T000000000000-partial"
    raw.table("raw_transactions").limit(3).write.parquet(half)
    assert stopped.status("fe_transactions") == "partial"
    assert stopped.status("fact_transactions") == "missing"
    stopped.resume(raw, as_of=AS_OF)

    clean = Warehouse(spark, fresh_folder(spark, "clean"))
    clean.build(raw, as_of=AS_OF)
    for table in TABLE_KEYS:
        assert _rows(stopped.read(table)) == _rows(clean.read(table)), table


class Stopped(Exception):
    """Ends a run after some of its tables."""


class StoppingWarehouse(Warehouse):
    left = 0

    def store(self, *args, **kwargs):
        if not self.left:
            raise Stopped
        self.left -= 1
        return super().store(*args, **kwargs)


@pytest.fixture(scope="module")
def loads(spark, small):
    """Half of the entities and transactions, then all of them."""
    full = RawTables.load(spark, small)
    part = {t: df.where(f"hash({RAW_KEYS[t]}) % 2 = 0") for t, df in full.by_name().items()}
    rest = {t: df.where(f"hash({RAW_KEYS[t]}) % 2 != 0") for t, df in full.by_name().items()}
    clean = Warehouse(spark, fresh_folder(spark, "clean"))
    clean.build(full, as_of=AS_OF)
    return RawTables(*part.values()), RawTables(*rest.values()), full, {t: _rows(clean.read(t)) for t in TABLE_KEYS}


def test_stopped_runs_leave_the_last_release_and_can_go_on(spark, target, loads):
    part, rest, full, want = loads
    wh = Warehouse(spark, target)
    wh.build(part, as_of=AS_OF)
    before = _rows(wh.read("stg_merchants"))

    stopping = StoppingWarehouse(spark, target)
    stopping.left = 10  # the batch's rows, staging and some features
    with pytest.raises(Stopped):
        stopping.refresh(rest, as_of=AS_OF)
    assert _rows(wh.read("stg_merchants")) == before
    wh.refresh(rest, as_of=AS_OF)
    for t in TABLE_KEYS:
        assert _rows(wh.read(t)) == want[t], t


@pytest.mark.parametrize("left", [2, 10])
def test_resumed_overwrite_holds_nothing_of_the_build_before(spark, target, loads, left):
    part, _, full, want = loads
    wh = Warehouse(spark, target)
    wh.build(part, as_of=AS_OF)
    stopping = StoppingWarehouse(spark, target)
    stopping.left = left
    with pytest.raises(Stopped):
        stopping.build(full, as_of=AS_OF, overwrite=True)
    wh.resume(full, as_of=AS_OF)
    for t in TABLE_KEYS:
        assert _rows(wh.read(t)) == want[t], t
