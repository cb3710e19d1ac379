"""Raw-table audits against plain SQL run by DuckDB over the same files."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from riskloom import jobs
from riskloom.operators.keys import KeyViolation
from riskloom.plans.quality import DEDUP_AUDIT_SQL, RAW_KEY_VIOLATIONS_SQL, RAW_NULL_PROFILE_SQL
from riskloom.schemas import RAW_KEYS


def _duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_KEYS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _same(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want[got.columns].sort_values(key, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_check_raw_keys_matches_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = jobs.check_raw_keys(spark, src).toPandas()
    _same(got, _duckdb(src, RAW_KEY_VIOLATIONS_SQL), ["table_name", "key_value"])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_dedup_audit_matches_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = jobs.dedup_audit(spark, src).toPandas()
    _same(got, _duckdb(src, DEDUP_AUDIT_SQL), ["table_name"])


def test_strict_key_check_fails_on_repeats(spark, small):
    with pytest.raises(KeyViolation):
        jobs.check_raw_keys(spark, small, strict=True)


def test_null_profile_counts_nulls_and_blanks(spark, odd):
    got = jobs.raw_null_profile(spark, odd).toPandas().set_index(["table_name", "column_name"])
    raw = pd.read_parquet(f"{odd}/raw_customers.parquet")
    row = got.loc[("raw_customers", "full_name")]
    assert row["rows"] == len(raw)
    assert row["null_values"] == raw["full_name"].isna().sum()
    blank = raw["full_name"].dropna().map(lambda s: s.strip() == "")
    assert row["blank_values"] == blank.sum()


def test_orphan_references_count_null_and_unknown(spark, small):
    lay = jobs.layers(spark, small)
    tx = lay.stg_transactions.toPandas()
    customers = set(lay.stg_customers.toPandas()["customer_id"])
    got = jobs.check_orphan_references(spark, small).toPandas().set_index("reference")
    row = got.loc["customer"]
    assert row["transactions"] == len(tx)
    assert row["null_refs"] == tx["customer_id"].isna().sum()
    known = tx["customer_id"].dropna()
    assert row["unknown_refs"] == (~known.isin(customers)).sum()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_null_profile_matches_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = jobs.raw_null_profile(spark, src).toPandas()
    _same(got, _duckdb(src, RAW_NULL_PROFILE_SQL), ["table_name", "column_name"])
