"""Declared schemas of the raw tables and column orders of every derived table."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("full_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("kyc_level", T.StringType()),
    ]
)

RAW_DEVICES = T.StructType(
    [
        T.StructField("device_id", T.StringType(), False),
        T.StructField("device_type", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
    ]
)

RAW_MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType(), False),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("risk_category", T.StringType()),
    ]
)

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("amount", T.DecimalType(38, 18)),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("txn_timestamp", T.TimestampNTZType()),
        T.StructField("location_lat", T.DecimalType(38, 18)),
        T.StructField("location_long", T.DecimalType(38, 18)),
        T.StructField("device_id", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_devices": RAW_DEVICES,
    "raw_merchants": RAW_MERCHANTS,
    "raw_transactions": RAW_TRANSACTIONS,
}

RAW_KEYS: dict[str, str] = {
    "raw_customers": "customer_id",
    "raw_devices": "device_id",
    "raw_merchants": "merchant_id",
    "raw_transactions": "transaction_id",
}

# Reports of disputed transactions. They arrive beside the four tables that the warehouse is built from.
RAW_FRAUD_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType(), False),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# Column orders of the derived tables.
STG_CUSTOMERS_COLUMNS = [
    "customer_id", "full_name", "gender", "age", "state", "join_date",
    "kyc_level", "join_year", "join_month",
]
STG_DEVICES_COLUMNS = [
    "device_id", "device_type", "os", "first_seen", "last_seen",
    "device_age_days", "first_seen_date", "last_seen_date",
]
STG_MERCHANTS_COLUMNS = [
    "merchant_id", "merchant_name", "category", "state", "risk_category",
    "high_risk_flag",
]
STG_TRANSACTIONS_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "device_id", "amount",
    "channel", "status", "txn_timestamp", "txn_date", "txn_hour",
    "txn_day_of_week", "location_lat", "location_long", "is_failed",
]
FE_CUSTOMERS_COLUMNS = [
    "customer_id", "full_name", "gender", "age", "age_group",
    "customer_tenure_days", "device_diversity", "total_transactions_30d",
    "last_transaction_amount", "txn_frequency_bucket",
]
FE_DEVICES_COLUMNS = [
    "device_id", "device_type", "os", "first_seen", "last_seen",
    "device_lifespan_days", "unique_customers_on_device",
    "device_activity_bucket", "reused_device_flag", "night_usage_ratio",
    "weekend_usage_ratio", "total_txns", "first_txn_date", "last_txn_date",
]
FE_MERCHANTS_COLUMNS = [
    "merchant_id", "merchant_name", "state", "validated_risk_category",
    "risk_bucket", "state_region", "unique_customers_count",
    "high_value_txn_ratio", "failed_txn_ratio",
]
FE_TRANSACTIONS_COLUMNS = [
    "transaction_id", "customer_id", "device_id", "merchant_id", "amount",
    "txn_timestamp", "channel", "status", "is_failed", "txn_hour",
    "txn_day_of_week", "amount_bucket", "customer_txn_count_24h",
    "device_switch_flag",
]
FACT_CUSTOMER_COLUMNS = FE_CUSTOMERS_COLUMNS[1:]
FACT_DEVICE_COLUMNS = ["device_type", "os", "device_lifespan_days", "reused_device_flag"]
FACT_MERCHANT_COLUMNS = ["merchant_name", "validated_risk_category", "risk_bucket", "state_region"]
FACT_TRANSACTIONS_COLUMNS = (
    ["transaction_id", "customer_id"]
    + FACT_CUSTOMER_COLUMNS
    + ["device_id"]
    + FACT_DEVICE_COLUMNS
    + ["merchant_id"]
    + FACT_MERCHANT_COLUMNS
    + [
        "amount", "txn_timestamp", "channel", "status", "is_failed", "txn_hour",
        "txn_day_of_week", "amount_bucket", "customer_txn_count_24h",
        "device_switch_flag",
    ]
)

# Layers, tables and the key of each table.
LAYERS: dict[str, tuple[str, ...]] = {
    "staging": ("stg_customers", "stg_devices", "stg_merchants", "stg_transactions"),
    "features": ("fe_customers", "fe_devices", "fe_merchants", "fe_transactions"),
    "analytics": ("dim_customers", "dim_devices", "dim_merchants", "fact_transactions"),
}

TABLE_KEYS: dict[str, str] = {
    "stg_customers": "customer_id",
    "stg_devices": "device_id",
    "stg_merchants": "merchant_id",
    "stg_transactions": "transaction_id",
    "fe_customers": "customer_id",
    "fe_devices": "device_id",
    "fe_merchants": "merchant_id",
    "fe_transactions": "transaction_id",
    "dim_customers": "customer_id",
    "dim_devices": "device_id",
    "dim_merchants": "merchant_id",
    "fact_transactions": "transaction_id",
}

TABLE_LAYER: dict[str, str] = {t: layer for layer, ts in LAYERS.items() for t in ts}
# Tables that jobs of their own store beside those of the build.
TABLE_LAYER |= {"stg_fraud_labels": "staging", "stg_customer_history": "staging", "unified_risk": "analytics", "dashboard_figures": "analytics"}
