"""Staging: one row per raw key, the documented pick among repeats, cleaning."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.functions import clean_person_name, title_case


def _title(s: str) -> str:
    return "".join(p[:1].upper() + p[1:].lower() for p in re.findall(r"[^\W_]+|[\W_]+", s))


def test_title_case_splits_on_every_non_alphanumeric(spark):
    texts = ["o'neil mary-JANE", "  ADA\tlovelace ", "", "émile zola", "x2y ab_cd", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == [None if t is None else _title(t) for t in texts]
    assert got[0] == "O'Neil Mary-Jane"


def test_person_names_collapse_inner_whitespace_only(spark):
    # Made-up names for the test, with tabs and runs of spaces.
    df = spark.createDataFrame([("  \tjOHN   o'brien\n ",), ("",), (None,)], "n string")
    got = [r[0] for r in df.select(clean_person_name("n")).collect()]
    assert got == [" John O'Brien ", "", None]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_one_row_per_raw_key(spark, request, folder):
    lay = jobs.layers(spark, request.getfixturevalue(folder))
    pairs = [
        (lay.raw.table("raw_customers"), lay.stg_customers, "customer_id"),
        (lay.raw.table("raw_devices"), lay.stg_devices, "device_id"),
        (lay.raw.table("raw_merchants"), lay.stg_merchants, "merchant_id"),
        (lay.raw.table("raw_transactions"), lay.stg_transactions, "transaction_id"),
    ]
    for raw, staged, key in pairs:
        assert staged.count() == raw.select(key).distinct().count()
        assert staged.groupBy(key).count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_transactions_keep_latest_time_with_null_first(spark, request, folder):
    src = request.getfixturevalue(folder)
    lay = jobs.layers(spark, src)
    raw = lay.raw.table("raw_transactions").groupBy("transaction_id").agg(
        F.max(F.col("txn_timestamp").isNull().cast("int")).alias("has_null"),
        F.max("txn_timestamp").alias("latest"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 1")
    got = raw.join(lay.stg_transactions.select("transaction_id", "txn_timestamp"), "transaction_id").toPandas()
    assert len(got) > 0
    null_kept = got[got["has_null"] == 1]["txn_timestamp"].isna().all()
    latest_kept = (got[got["has_null"] == 0]["txn_timestamp"] == got[got["has_null"] == 0]["latest"]).all()
    assert null_kept and latest_kept


def test_staged_transaction_fields(spark, small):
    tx = jobs.layers(spark, small).stg_transactions.toPandas()
    ts = pd.to_datetime(tx["txn_timestamp"])
    known = ts.notna()
    assert (tx.loc[known, "txn_hour"] == ts[known].dt.hour).all()
    assert (tx.loc[known, "txn_day_of_week"] == (ts[known].dt.dayofweek + 1) % 7).all()
    assert tx.loc[~known, ["txn_date", "txn_hour", "txn_day_of_week"]].isna().all().all()
    assert ((tx["status"] == "Failed").astype(int) == tx["is_failed"]).all()
    assert tx["status"].dropna().map(lambda s: s == _title(s.strip(" "))).all()


def test_amounts_round_half_away_from_zero(spark, small):
    tx = jobs.layers(spark, small)
    raw = tx.raw.table("raw_transactions").select("transaction_id", F.col("amount").alias("raw_amount"))
    got = raw.join(tx.stg_transactions.select("transaction_id", "amount"), "transaction_id").toPandas()
    from decimal import ROUND_HALF_UP, Decimal

    for r, a in zip(got["raw_amount"], got["amount"]):
        if r is None:
            assert a is None
        else:
            assert a == Decimal(r).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_devices_repair_last_seen(spark, odd):
    dev = jobs.layers(spark, odd).stg_devices.toPandas()
    assert (dev["device_age_days"].dropna() >= 0).all()
    first = pd.to_datetime(dev["first_seen"])
    last = pd.to_datetime(dev["last_seen"])
    assert (last[first.notna()] >= first[first.notna()]).all()
    assert last[first.isna()].isna().all()
