"""Staging layer: one clean row per key for each raw table.

Each builder deduplicates on the key first and cleans afterwards, so the
text expressions run once per surviving row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import (
    calendar_date,
    clean_person_name,
    clean_text,
    day_of_week_sunday0,
    fixed_decimal,
    flag_equals,
    midnight,
    repair_last_seen,
    title_case,
    txn_hour,
    valid_age,
)
from riskloom.operators.dedup import dedup_any, dedup_latest


def stage_customers(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Latest row per customer by join date (undated rows win), cleaned."""
    latest = dedup_latest(raw, "customer_id", "join_date")
    return latest.select(
        F.col("customer_id").cast("long"),
        clean_person_name("full_name").alias("full_name"),
        clean_text("gender").alias("gender"),
        valid_age("age", rules).alias("age"),
        title_case("state").alias("state"),
        F.col("join_date").cast("date"),
        F.upper("kyc_level").alias("kyc_level"),
        F.year("join_date").cast("int").alias("join_year"),
        F.month("join_date").cast("int").alias("join_month"),
    )


def customer_history(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Each customer's dated registrations with the days that each was valid from and, exclusive, to.

    Of a customer's rows with one date, the first by their values as stored
    counts.  Undated rows are no registrations.
    """
    tied = Window.partitionBy("customer_id", "join_date").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("full_name", "gender", "age", "state", "kyc_level")]
    )
    dated = raw.where("join_date IS NOT NULL").withColumn("_rank", F.row_number().over(tied)).where("_rank = 1")
    later = Window.partitionBy("customer_id").orderBy("valid_from")
    return dated.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("join_date").cast("date").alias("valid_from"),
        valid_age("age", rules).alias("age"),
        title_case("state").alias("state"),
        F.upper("kyc_level").alias("kyc_level"),
    ).withColumn("valid_to", F.lead("valid_from").over(later))


def stage_devices(raw: DataFrame) -> DataFrame:
    """Latest row per device by raw last sighting, cleaned and date-repaired."""
    latest = dedup_latest(raw, "device_id", "last_seen")
    fixed_last = repair_last_seen("first_seen", "last_seen")
    cleaned = latest.select(
        "device_id",
        clean_text("device_type").alias("device_type"),
        clean_text("os").alias("os"),
        F.col("first_seen").alias("first_date"),
        fixed_last.alias("last_date"),
    )
    return cleaned.select(
        "device_id",
        "device_type",
        "os",
        midnight("first_date").alias("first_seen"),
        midnight("last_date").alias("last_seen"),
        F.datediff("last_date", "first_date").cast("int").alias("device_age_days"),
        F.col("first_date").alias("first_seen_date"),
        F.col("last_date").alias("last_seen_date"),
    )


def stage_merchants(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """One whole raw row per merchant, cleaned, with the high-risk flag."""
    one = dedup_any(raw, "merchant_id")
    risk = clean_text("risk_category")
    return one.select(
        F.col("merchant_id").cast("long"),
        clean_text("merchant_name").alias("merchant_name"),
        clean_text("category").alias("category"),
        clean_text("state").alias("state"),
        risk.alias("risk_category"),
        flag_equals(risk, rules.high_risk_label).alias("high_risk_flag"),
    )


def stage_transactions(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Latest row per transaction by time (undated rows win), typed and cleaned."""
    return clean_transactions(dedup_latest(raw, "transaction_id", "txn_timestamp"), rules)


def clean_transactions(latest: DataFrame, rules: RiskRules = DEFAULT_RULES, *more: Column) -> DataFrame:
    """Raw transactions, one row per key, typed and cleaned; `more` columns follow."""
    ap, as_ = rules.amount_precision
    cp, cs = rules.coordinate_precision
    ts = F.col("txn_timestamp")
    status = clean_text("status")
    return latest.select(
        F.col("transaction_id").cast("long"),
        F.col("customer_id").cast("long"),
        F.col("merchant_id").cast("long"),
        F.col("device_id"),
        fixed_decimal("amount", ap, as_, "amount").alias("amount"),
        clean_text("channel").alias("channel"),
        status.alias("status"),
        ts.alias("txn_timestamp"),
        calendar_date(ts).alias("txn_date"),
        txn_hour(ts).alias("txn_hour"),
        day_of_week_sunday0(ts).alias("txn_day_of_week"),
        fixed_decimal("location_lat", cp, cs, "location_lat").alias("location_lat"),
        fixed_decimal("location_long", cp, cs, "location_long").alias("location_long"),
        flag_equals(status, rules.failed_status).alias("is_failed"),
        *more,
    )

