"""Incremental refresh: a warehouse built on a prefix of the raw rows and
refreshed with the rest equals a full build over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans.warehouse import Warehouse
from riskloom.schemas import RAW_KEYS, TABLE_KEYS
from riskloom.sources.files import fresh_folder
from riskloom.sources.raw import RawTables

AS_OF = "2025-07-15"


def _split(raw: RawTables, fraction: float) -> tuple[RawTables, RawTables]:
    """Each table's rows in stored order, cut after `fraction` of them."""
    heads, tails = [], []
    for df in raw.by_name().values():
        pos = df.withColumn("_pos", F.monotonically_increasing_id())
        cut = pos.agg(F.percentile_approx("_pos", fraction, 100000)).first()[0]
        heads.append(pos.where(F.col("_pos") <= cut).drop("_pos"))
        tails.append(pos.where(F.col("_pos") > cut).drop("_pos"))
    return RawTables(*heads), RawTables(*tails)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refresh_equals_full_build(spark, request, folder):
    src = request.getfixturevalue(folder)
    raw = RawTables.load(spark, src)
    head, tail = _split(raw, 0.7)
    target = fresh_folder(spark, "refresh")
    Warehouse(spark, target).build(head, as_of=AS_OF)
    summary = jobs.incremental_warehouse_refresh(spark, target, tail, as_of=AS_OF).collect()
    assert len(summary) == 12
    clean = Warehouse(spark, fresh_folder(spark, "clean"))
    clean.build(raw, as_of=AS_OF)
    refreshed = Warehouse(spark, target)
    for table in TABLE_KEYS:
        assert _rows(refreshed.read(table)) == _rows(clean.read(table)), table


def test_empty_batch_changes_nothing(spark, small):
    raw = RawTables.load(spark, small)
    target = fresh_folder(spark, "refresh")
    wh = Warehouse(spark, target)
    wh.build(raw, as_of=AS_OF)
    before = {t: _rows(wh.read(t)) for t in ("stg_transactions", "fe_customers", "fact_transactions")}
    empty = RawTables(*[df.limit(0) for df in raw.by_name().values()])
    wh.refresh(empty, as_of=AS_OF)
    for t, rows in before.items():
        assert _rows(wh.read(t)) == rows, t
    assert set(RAW_KEYS) == set(raw.by_name())
