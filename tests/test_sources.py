"""Raw sources: declared schema on Parquet and CSV, failures on bad input,
and primary-key checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from riskloom import jobs
from riskloom.operators.keys import KeyViolation, check_primary_key, key_summary
from riskloom.schemas import RAW_SCHEMAS
from riskloom.sources.raw import RawTables, read_raw

ERRORS = (PySparkException, Py4JJavaError)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def test_parquet_read_applies_declared_schema(spark, small):
    for table, schema in RAW_SCHEMAS.items():
        df = read_raw(spark, small, table)
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def test_csv_source_gives_the_same_staging_as_parquet(spark, small):
    landing = _folder()
    for table in RAW_SCHEMAS:
        (
            read_raw(spark, small, table).write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"')
            .csv(f"{landing}/{table}.csv")
        )
    for name in ("stg_transactions", "stg_customers", "stg_devices", "stg_merchants"):
        csv = getattr(jobs.layers(spark, landing), name)
        parquet = getattr(jobs.layers(spark, small), name)
        assert csv.exceptAll(parquet).count() == 0 and parquet.exceptAll(csv).count() == 0, name


def test_csv_text_is_kept_as_given(spark):
    landing = _folder()
    with open(f"{landing}/raw_merchants.csv", "w") as f:
        f.write("merchant_id,merchant_name,category,state,risk_category\n")
        f.write('1,"The ""Old"" Shop","",,High\n')
    row = read_raw(spark, landing, "raw_merchants").first()
    assert (row.merchant_name, row.category, row.state) == ('The "Old" Shop', "", None)


def test_staging_reads_only_its_own_raw_table(spark, small, target):
    landing = _folder()
    for table in ("raw_merchants", "raw_devices"):
        read_raw(spark, small, table).write.parquet(f"{landing}/{table}.parquet")
    assert jobs.stage_merchants(spark, landing, target=target).count() > 0
    assert jobs.stage_devices(spark, landing, target=target).count() > 0  # a second table into the same target


def test_malformed_csv_value_fails_the_read(spark):
    landing = _folder()
    with open(f"{landing}/raw_merchants.csv", "w") as f:
        f.write("merchant_id,merchant_name,category,state,risk_category\n")
        f.write("1,Shop,food&drink,Lagos,High\n")
        # Made-up bad row for the test: a key that is not a number.
        f.write("not-a-number,Shop,food&drink,Lagos,Low\n")
    with pytest.raises(ERRORS):
        read_raw(spark, landing, "raw_merchants").collect()


def test_null_key_fails_the_read(spark):
    landing = _folder()
    with open(f"{landing}/raw_merchants.csv", "w") as f:
        f.write("merchant_id,merchant_name,category,state,risk_category\n")
        f.write(",Shop,food&drink,Lagos,High\n")
    with pytest.raises(ERRORS):
        read_raw(spark, landing, "raw_merchants").collect()


def test_missing_table_is_reported(spark):
    with pytest.raises(FileNotFoundError):
        RawTables.load(spark, _folder()).table("raw_customers")


def test_primary_key_check(spark):
    ok = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    check_primary_key(ok, "k")
    bad = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k long")
    with pytest.raises(KeyViolation):
        check_primary_key(bad, "k")
    s = key_summary(bad, "k").first()
    assert (s.row_count, s.null_keys, s.repeated_keys) == (4, 1, 1)


def test_analytics_keys_report_is_clean_after_a_build(spark, small, target):
    rows = jobs.check_analytics_keys(spark, small, as_of="2025-07-15", target=target).collect()
    assert {r.table_name for r in rows} == {"dim_customers", "dim_devices", "dim_merchants", "fact_transactions"}
    assert all(r.null_keys == 0 and r.repeated_keys == 0 for r in rows)
    assert os.path.basename(target)
