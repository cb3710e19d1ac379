"""Feature layer and star schema built from the staged tables.

Each entity gets one `groupBy` over staged transactions holding all of its
aggregates (with at most one distinct count, so Spark plans it as a
partial/final aggregate without `Expand`), then one left join onto the
entity table.  Neither side of those joins is broadcast by force: both grow
with the data, and adaptive execution switches to a broadcast at run time
only when the measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import (
    age_group,
    amount_bucket,
    day_of_week_sunday0,
    device_activity_bucket,
    flag_equals,
    is_high_value,
    is_night,
    is_weekend,
    minus_days,
    reused_device_flag,
    safe_ratio,
    state_region,
    txn_frequency_bucket,
    txn_hour,
    validated_risk_category,
    zero_fill,
)
from riskloom.operators.sequence import HOUR_MICROS, sequence_features
from riskloom.schemas import (
    FACT_CUSTOMER_COLUMNS,
    FACT_DEVICE_COLUMNS,
    FACT_MERCHANT_COLUMNS,
    FACT_TRANSACTIONS_COLUMNS,
    FE_TRANSACTIONS_COLUMNS,
)


def as_of_column(as_of: _dt.date | None) -> Column:
    """The run date: a fixed date when given, else today's date."""
    return F.lit(as_of).cast("date") if as_of is not None else F.current_date()


def latest_txn_timestamp(tx: DataFrame) -> Column:
    """Scalar subquery: the latest transaction time of the whole table."""
    return tx.agg(F.max("txn_timestamp")).scalar()


def activity_window_start(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> Column:
    """Inclusive start of the trailing activity window (time of day kept)."""
    return minus_days(latest_txn_timestamp(tx), rules.activity_window_days)


def customer_transaction_aggregates(
    tx: DataFrame, rules: RiskRules = DEFAULT_RULES, window_start: Column | None = None
) -> DataFrame:
    """Per customer_id: distinct devices, recent transactions, largest amount.

    The activity window starts at `window_start`, by default 30 days before
    the latest time in `tx`.
    """
    start = activity_window_start(tx, rules) if window_start is None else window_start
    return tx.groupBy("customer_id").agg(
        F.count_distinct("device_id").alias("device_diversity"),
        F.count_if(F.col("txn_timestamp") >= start).alias("total_transactions_30d"),
        F.max("amount").alias("last_transaction_amount"),
    )


def customer_features(
    customers: DataFrame,
    tx: DataFrame,
    as_of: _dt.date | None = None,
    rules: RiskRules = DEFAULT_RULES,
    window_start: Column | None = None,
) -> DataFrame:
    """One row per staged customer with its risk features.

    `window_start` fixes the activity window when `tx` holds only some
    customers' rows (an incremental refresh); by default it follows the latest
    time in `tx`, also if that row has no customer.
    """
    if window_start is None:
        window_start = activity_window_start(tx, rules)
    aggs = customer_transaction_aggregates(tx.where(F.col("customer_id").isNotNull()), rules, window_start)
    j = customers.join(aggs, "customer_id", "left")
    recent = zero_fill("total_transactions_30d").cast("long")
    return j.select(
        "customer_id",
        "full_name",
        "gender",
        "age",
        age_group("age", rules).alias("age_group"),
        F.datediff(as_of_column(as_of), F.col("join_date")).cast("int").alias("customer_tenure_days"),
        zero_fill("device_diversity").cast("long").alias("device_diversity"),
        recent.alias("total_transactions_30d"),
        F.col("last_transaction_amount"),
        txn_frequency_bucket(recent, rules).alias("txn_frequency_bucket"),
    )


def customer_profile_at_transaction(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with its customer's registration as it stood that day (see `customer_history`).

    A day lies in at most one registration of a customer, so the join adds no rows.
    """
    h = history.withColumnRenamed("customer_id", "_customer")
    day = F.col("txn_date")
    valid = (F.col("customer_id") == F.col("_customer")) & (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return tx.select("transaction_id", "customer_id", "txn_date").join(h, valid, "left").select(
        "transaction_id", "customer_id", "txn_date", F.col("valid_from").alias("profile_since"), "age", "state", "kyc_level"
    )


def device_transaction_aggregates(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per device_id: customers, volume, night and weekend use, first/last use."""
    return tx.groupBy("device_id").agg(
        F.count_distinct("customer_id").alias("unique_customers_on_device"),
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(is_night("txn_hour", rules)).alias("night_txns"),
        F.count_if(is_weekend("txn_day_of_week", rules)).alias("weekend_txns"),
        F.min("txn_timestamp").alias("first_txn_date"),
        F.max("txn_timestamp").alias("last_txn_date"),
    )


def device_features(devices: DataFrame, tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """One row per staged device with its usage features."""
    aggs = device_transaction_aggregates(tx.where(F.col("device_id").isNotNull()), rules)
    j = devices.join(aggs, "device_id", "left")
    total = zero_fill("total_txns").cast("long")
    customers = zero_fill("unique_customers_on_device").cast("long")
    return j.select(
        "device_id",
        "device_type",
        F.upper("os").alias("os"),
        "first_seen",
        "last_seen",
        F.datediff(F.coalesce("last_seen", "first_seen"), F.col("first_seen")).cast("int").alias("device_lifespan_days"),
        customers.alias("unique_customers_on_device"),
        device_activity_bucket(total, rules).alias("device_activity_bucket"),
        reused_device_flag(customers).alias("reused_device_flag"),
        safe_ratio("night_txns", total).alias("night_usage_ratio"),
        safe_ratio("weekend_txns", total).alias("weekend_usage_ratio"),
        total.alias("total_txns"),
        "first_txn_date",
        "last_txn_date",
    )


def merchant_transaction_aggregates(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per merchant_id: customer reach, high-value and failure counts."""
    return tx.groupBy("merchant_id").agg(
        F.count_distinct("customer_id").alias("unique_customers_count"),
        F.count(F.lit(1)).alias("merchant_txns"),
        F.count_if(is_high_value("amount", rules)).alias("high_value_txns"),
        F.count_if(F.col("is_failed") == 1).alias("failed_txns"),
    )


def merchant_features(merchants: DataFrame, tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """One row per staged merchant with its validated risk class and outcomes."""
    aggs = merchant_transaction_aggregates(tx.where(F.col("merchant_id").isNotNull()), rules)
    j = merchants.join(aggs, "merchant_id", "left")
    risk = validated_risk_category("risk_category", rules)
    return j.select(
        "merchant_id",
        "merchant_name",
        "state",
        risk.alias("validated_risk_category"),
        risk.alias("risk_bucket"),
        state_region("state", rules).alias("state_region"),
        zero_fill("unique_customers_count").cast("long").alias("unique_customers_count"),
        safe_ratio("high_value_txns", "merchant_txns").alias("high_value_txn_ratio"),
        safe_ratio("failed_txns", "merchant_txns").alias("failed_txn_ratio"),
    )


def _derived(rules: RiskRules) -> dict[str, Column]:
    """Columns that follow from a staged transaction's status, time and amount, by the rules that made them.

    They are cheaper to make again after a shuffle than to move.
    """
    return {
        "is_failed": flag_equals("status", rules.failed_status),
        "txn_hour": txn_hour("txn_timestamp"),
        "txn_day_of_week": day_of_week_sunday0("txn_timestamp"),
        "amount_bucket": amount_bucket("amount", rules),
    }


def transaction_features(tx: DataFrame, rules: RiskRules = DEFAULT_RULES, *more: str) -> DataFrame:
    """Staged transactions with amount bucket, 24-hour burst count and switch flag; `more` columns of `tx` follow.

    Both per-customer signals come from one pass of `sequence_features`: a
    single shuffle on the customer, with a hot customer spread over its hours
    instead of landing in one task.
    """
    base = tx.select(
        "transaction_id", "customer_id", "device_id", "merchant_id", "amount", "txn_timestamp", "channel", "status", *more
    )
    seq = sequence_features(
        base, ["customer_id"], "txn_timestamp", "transaction_id",
        window_micros=rules.burst_window_hours * HOUR_MICROS, count_col="customer_txn_count_24h",
        prev_col="device_id", prev_out="prev_device_id",
        bucket_micros=rules.time_bucket_hours * HOUR_MICROS,
    )
    switched = (
        F.col("prev_device_id").isNotNull() & F.col("device_id").isNotNull()
        & (F.col("prev_device_id") != F.col("device_id"))
    )
    return seq.withColumns({
        **_derived(rules),
        "device_switch_flag": F.when(switched, 1).otherwise(0).cast("int"),
    }).select(
        *FE_TRANSACTIONS_COLUMNS, *more
    )


def fact_transactions(
    fe_tx: DataFrame, fe_customers: DataFrame, fe_devices: DataFrame, fe_merchants: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Each transaction with the features of its customer, device and merchant.

    Left joins keep every transaction; a NULL or unknown key leaves that
    entity's columns NULL.  Customers keep to few devices, so the features of both
    are put together per pair first: the transactions are then shuffled once for
    the two.  Adaptive execution splits the partitions of hot pairs.  Merchants
    are few and mostly broadcast, so they come last.
    """
    pair = ["customer_id", "device_id"]
    c = fe_customers.select("customer_id", *FACT_CUSTOMER_COLUMNS)
    d = fe_devices.select("device_id", *FACT_DEVICE_COLUMNS)
    m = fe_merchants.select("merchant_id", *FACT_MERCHANT_COLUMNS)
    pairs = fe_tx.select(*pair).distinct().join(d, "device_id", "left").join(c, "customer_id", "left")
    pairs = pairs.withColumnsRenamed({k: f"_{k}" for k in pair})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in pair]
    derived = _derived(rules)
    out = fe_tx.drop(*derived).join(pairs, same, "left").join(m, "merchant_id", "left").withColumns(derived)
    return out.select(*FACT_TRANSACTIONS_COLUMNS)
