"""Dashboard measures over the staged, feature and analytics tables.

Every report is one aggregation whose output is bounded by the number of
groups (hours, buckets, risk classes ...) or by `k`.  Shares divide by a
total taken from the same aggregate (a window over the few grouped rows) or
by a scalar subquery, never by a value collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import is_high_value, safe_ratio, share, txn_frequency_bucket, validated_risk_category


def _count():
    return F.count(F.lit(1))


def _total_share(count_col: str, partition: list[str] | None = None) -> Column:
    # Window over an already aggregated, small result.
    w = Window.partitionBy(*(partition or []))
    return share(F.col(count_col), F.sum(count_col).over(w))


def _rollup(df: DataFrame, col: str, *aggs: Column, label: str = "All") -> DataFrame:
    """Group by `col` plus one grand-total row labelled `label`, in one pass."""
    g = df.rollup(col).agg(*aggs, F.grouping(col).alias("_total"))
    labelled = F.when(F.col("_total") == 1, F.lit(label)).otherwise(F.col(col))
    return g.withColumn(col, labelled).drop("_total")


# -- platform overview --------------------------------------------------------
def executive_summary(tx: DataFrame) -> DataFrame:
    return tx.agg(
        _count().alias("total_transactions"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("device_id").alias("active_devices"),
        F.count_if(F.col("is_failed") == 1).alias("failed_transactions"),
    ).select(
        "total_transactions", "active_customers", "active_devices", "failed_transactions",
        safe_ratio("failed_transactions", "total_transactions").alias("failure_rate"),
    )


def top_k_share(df: DataFrame, key: str, k: int = 10, extra: dict[str, Column] | None = None) -> DataFrame:
    """The k most frequent non-NULL `key` values with their share of all rows.

    Rows with a NULL key count in the denominator only.  Ties go to the
    smaller key.  The top-k is a per-partition take-ordered merge, so no
    stage holds more than k rows per partition.
    """
    extra = extra or {}
    total = df.select(_count()).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        _count().alias("transactions"), *[c.alias(n) for n, c in extra.items()]
    )
    top = counts.orderBy(F.col("transactions").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("transactions").desc(), F.col(key).asc()))
    return top.select(
        rank.cast("int").alias("rank"), key, "transactions",
        share("transactions", total).alias("share"), *extra.keys(),
    )


def customer_concentration(tx: DataFrame, k: int = 10) -> DataFrame:
    return top_k_share(tx, "customer_id", k)


def device_concentration(tx: DataFrame, k: int = 10) -> DataFrame:
    return top_k_share(tx, "device_id", k)


def merchant_concentration(tx: DataFrame, merchants: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the most transactions; `merchants` gives their names and risk classes."""
    top = top_k_share(tx, "merchant_id", k, {"failed": F.count_if(F.col("is_failed") == 1)})
    return top.join(merchants, "merchant_id", "left").select(
        "rank", "merchant_id", "merchant_name", "risk_bucket", "transactions", "share",
        safe_ratio("failed", "transactions").alias("failure_rate"),
    )


def device_reuse_rate(devices: DataFrame) -> DataFrame:
    return devices.agg(
        _count().alias("devices"),
        F.count_if(F.col("reused_device_flag") == 1).alias("reused_devices"),
    ).select("devices", "reused_devices", safe_ratio("reused_devices", "devices").alias("reuse_share"))


def _profile(tx: DataFrame, col: str) -> DataFrame:
    g = tx.groupBy(col).agg(_count().alias("transactions"))
    return g.select(col, "transactions", _total_share("transactions").alias("share"))


def hourly_profile(tx: DataFrame) -> DataFrame:
    return _profile(tx, "txn_hour")


def weekday_profile(tx: DataFrame) -> DataFrame:
    return _profile(tx, "txn_day_of_week")


def multi_device_customers(customers: DataFrame) -> DataFrame:
    g = _rollup(
        customers, "txn_frequency_bucket",
        _count().alias("customers"),
        F.count_if(F.col("device_diversity") > 1).alias("multi_device_customers"),
    )
    return g.select(
        "txn_frequency_bucket", "customers", "multi_device_customers",
        share("multi_device_customers", "customers").alias("multi_device_share"),
    )


def off_hours_usage(devices: DataFrame) -> DataFrame:
    return devices.agg(
        F.avg("night_usage_ratio").alias("avg_night_usage_ratio"),
        F.avg("weekend_usage_ratio").alias("avg_weekend_usage_ratio"),
    )


def _segments(df: DataFrame, col: str, count_name: str) -> DataFrame:
    g = df.groupBy(col).agg(_count().alias(count_name))
    return g.select(col, count_name, _total_share(count_name).alias("share"))


def customer_activity_segments(customers: DataFrame) -> DataFrame:
    return _segments(customers, "txn_frequency_bucket", "customers")


def device_activity_segments(devices: DataFrame) -> DataFrame:
    return _segments(devices, "device_activity_bucket", "devices")


def merchant_risk_distribution(merchants: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Staged merchants per validated risk class."""
    classified = merchants.select(validated_risk_category("risk_category", rules).alias("risk_bucket"))
    return _segments(classified, "risk_bucket", "merchants")


def high_activity_customers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("txn_frequency_bucket") == "High").select(
        "customer_id", "full_name", "total_transactions_30d", "device_diversity"
    )


def inactive_customers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("txn_frequency_bucket") == "No Activity").select(
        "customer_id", "full_name", "age_group", "customer_tenure_days", "last_transaction_amount"
    )


def multi_device_high_frequency_customers(customers: DataFrame) -> DataFrame:
    return customers.where(
        (F.col("device_diversity") > 1) & (F.col("txn_frequency_bucket") == "High")
    ).select("customer_id", "full_name", "device_diversity", "total_transactions_30d")


def automation_suspect_devices(devices: DataFrame) -> DataFrame:
    return devices.where(
        (F.col("reused_device_flag") == 1) & (F.col("device_activity_bucket") == "High")
    ).select("device_id", "unique_customers_on_device", "total_txns", "night_usage_ratio", "weekend_usage_ratio")


def amount_distribution(fe_tx: DataFrame) -> DataFrame:
    g = fe_tx.groupBy("amount_bucket").agg(_count().alias("transactions"), F.sum("amount").alias("total_amount"))
    return g.select(
        "amount_bucket", "transactions", _total_share("transactions").alias("share"),
        F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def _risk_rollup(merchants: DataFrame, ratio: str, out: str) -> DataFrame:
    g = _rollup(merchants, "risk_bucket", _count().alias("merchants"), F.avg(ratio).alias(out))
    return g.select("risk_bucket", "merchants", out)


def high_value_exposure(merchants: DataFrame) -> DataFrame:
    return _risk_rollup(merchants, "high_value_txn_ratio", "avg_high_value_txn_ratio")


def failure_rate_by_risk(merchants: DataFrame) -> DataFrame:
    return _risk_rollup(merchants, "failed_txn_ratio", "avg_failed_txn_ratio")


# -- activity over time ------------------------------------------------------
def customer_lifetime_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("customer_id").agg(
        _count().alias("total_transactions"), F.max("txn_timestamp").alias("last_transaction_time")
    )


def activity_window_bounds(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    return tx.agg(F.max("txn_timestamp").alias("latest_txn_timestamp")).select(
        "latest_txn_timestamp",
        (F.col("latest_txn_timestamp") - F.make_dt_interval(F.lit(rules.activity_window_days))).alias("window_start"),
    )


def daily_transaction_trend(tx: DataFrame) -> DataFrame:
    g = tx.groupBy("txn_date").agg(
        _count().alias("transactions"),
        F.count_if(F.col("is_failed") == 1).alias("failed_transactions"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    return g.select(
        "txn_date", "transactions", "failed_transactions",
        safe_ratio("failed_transactions", "transactions").alias("failure_rate"),
        F.col("total_amount").cast("decimal(22,2)").alias("total_amount"), "active_customers",
    )


# -- merchant risk against outcomes -------------------------------------------
def counts_by_merchant(tx: DataFrame, merchants: DataFrame, *by: str, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Transactions (`n`), `failed` and `high_value` ones per merchant and `by`, with the merchant's columns.

    Merchants are joined after the count, so the join has rows for groups, not for transactions.
    """
    counts = tx.groupBy("merchant_id", *by).agg(
        _count().alias("n"),
        F.count_if(F.col("is_failed") == 1).alias("failed"),
        F.count_if(is_high_value("amount", rules)).alias("high_value"),
    )
    return counts.join(merchants, "merchant_id", "left")


def hourly_profile_by_risk(counts: DataFrame) -> DataFrame:
    return counts.groupBy("risk_bucket", "txn_hour").agg(
        F.sum("n").alias("transactions"), F.sum("failed").alias("failed_transactions")
    )


def amount_distribution_by_risk(counts: DataFrame) -> DataFrame:
    g = counts.groupBy("risk_bucket", "amount_bucket").agg(F.sum("n").alias("transactions"))
    return g.select(
        "risk_bucket", "amount_bucket", "transactions",
        _total_share("transactions", ["risk_bucket"]).alias("share_in_risk"),
    )


def failure_rate_by_region(counts: DataFrame) -> DataFrame:
    g = counts.groupBy("state_region").agg(F.sum("n").alias("transactions"), F.sum("failed").alias("failed_transactions"))
    return g.select(
        "state_region", "transactions", "failed_transactions",
        safe_ratio("failed_transactions", "transactions").alias("failure_rate"),
    )


def pooled_failure_rate_by_risk(counts: DataFrame) -> DataFrame:
    g = _rollup(counts, "risk_bucket", *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "failed", "high_value")])
    return g.select(
        "risk_bucket", F.col("n").alias("transactions"),
        safe_ratio("failed", "n").alias("failure_rate"), safe_ratio("high_value", "n").alias("high_value_rate"),
    )


def channel_profile(tx: DataFrame) -> DataFrame:
    g = tx.groupBy("channel").agg(
        _count().alias("transactions"),
        F.count_if(F.col("is_failed") == 1).alias("failed_transactions"),
        F.sum("amount").alias("total_amount"),
    )
    return g.select(
        "channel", "transactions", "failed_transactions",
        safe_ratio("failed_transactions", "transactions").alias("failure_rate"),
        F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def age_group_profile(customers: DataFrame) -> DataFrame:
    return customers.groupBy("age_group").agg(
        _count().alias("customers"),
        F.count_if(F.col("total_transactions_30d") > 0).alias("active_customers"),
        F.sum("total_transactions_30d").cast("long").alias("transactions_30d"),
        F.count_if(F.col("device_diversity") > 1).alias("multi_device_customers"),
    )


def device_type_profile(devices: DataFrame) -> DataFrame:
    return devices.groupBy("device_type").agg(
        _count().alias("devices"),
        F.count_if(F.col("reused_device_flag") == 1).alias("reused_devices"),
        F.sum("total_txns").cast("long").alias("transactions"),
        F.avg("night_usage_ratio").alias("avg_night_usage_ratio"),
        F.avg("weekend_usage_ratio").alias("avg_weekend_usage_ratio"),
    )


def kyc_level_profile(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers, their transactions and failures per staged KYC level.

    Transactions are aggregated per customer before the join, so the join
    carries one row per customer whatever the transaction volume.
    """
    per_customer = tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("n"), F.count_if(F.col("is_failed") == 1).alias("f")
    )
    j = customers.select("customer_id", "kyc_level").join(per_customer, "customer_id", "left")
    return j.groupBy("kyc_level").agg(
        _count().alias("customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("failed_transactions"),
    )


def merchant_category_profile(merchants: DataFrame, tx: DataFrame) -> DataFrame:
    per_merchant = tx.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        _count().alias("n"), F.count_if(F.col("is_failed") == 1).alias("f")
    )
    j = merchants.select("merchant_id", "category").join(per_merchant, "merchant_id", "left")
    g = j.groupBy("category").agg(
        _count().alias("merchants"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("failed"),
    )
    return g.select("category", "merchants", "transactions", safe_ratio("failed", "transactions").alias("failure_rate"))


def customer_high_risk_exposure(fact: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    high = F.col("risk_bucket") == rules.high_risk_label
    g = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("transactions"),
        F.count_if(high).alias("high_risk_transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(high, F.col("amount"))).alias("high_risk_amount"),
        F.first("txn_frequency_bucket", ignorenulls=True).alias("txn_frequency_bucket"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return g.select(
        "customer_id", "transactions", "high_risk_transactions",
        F.coalesce(F.col("total_amount").cast("decimal(22,2)"), zero).alias("total_amount"),
        F.coalesce(F.col("high_risk_amount").cast("decimal(22,2)"), zero).alias("high_risk_amount"),
        safe_ratio("high_risk_transactions", "transactions").alias("high_risk_share"),
        "txn_frequency_bucket",
    )


def monthly_activity_migration(customers: DataFrame, tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Customers per month, activity bucket in the month before and bucket in the month itself.

    An active month counts towards itself and towards the month after it, up
    to the month of the latest transaction.  Customers idle in both months aren't counted.
    """
    month = F.trunc("txn_date", "month")
    active = tx.where(F.col("txn_date").isNotNull()).groupBy("customer_id", month.alias("month")).agg(_count().alias("n"))
    active = active.join(customers.select("customer_id"), "customer_id", "left_semi")
    last = tx.agg(F.max(month)).scalar()
    steps = F.array(
        F.struct("month", F.lit(0).cast("long").alias("before"), F.col("n").alias("now")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("n").alias("before"), F.lit(0).cast("long").alias("now")),
    )
    moved = active.select("customer_id", F.inline(steps)).where(F.col("month") <= last).groupBy("customer_id", "month").agg(
        F.sum("before").alias("before"), F.sum("now").alias("now")
    )
    return moved.groupBy(
        "month", txn_frequency_bucket("before", rules).alias("from_bucket"), txn_frequency_bucket("now", rules).alias("to_bucket")
    ).agg(_count().alias("customers"))


# -- dashboards ------------------------------------------------------------------
def _figures(dashboard: str, name: str, report: DataFrame, key: str | None) -> DataFrame:
    """The report as one row per figure."""
    measures = [c for c in report.columns if c != key]
    figures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    segment = F.col(key).cast("string") if key else F.lit("All")
    return report.select(
        F.lit(dashboard).alias("dashboard"), F.lit(name).alias("report"), segment.alias("segment"), F.inline(figures)
    )


def dashboard_figures(
    fact: DataFrame, customers: DataFrame, devices: DataFrame, merchants: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Every figure of the three dashboards, from the analytics tables alone."""
    classes = merchants.select(F.col("risk_bucket").alias("risk_category"))
    reports = [
        ("executive", "executive_summary", executive_summary(fact), None),
        ("executive", "customer_concentration", customer_concentration(fact), "customer_id"),
        ("executive", "device_concentration", device_concentration(fact), "device_id"),
        ("executive", "device_reuse_rate", device_reuse_rate(devices), None),
        ("executive", "hourly_profile", hourly_profile(fact), "txn_hour"),
        ("executive", "weekday_profile", weekday_profile(fact), "txn_day_of_week"),
        ("customer_device", "multi_device_customers", multi_device_customers(customers), "txn_frequency_bucket"),
        ("customer_device", "off_hours_usage", off_hours_usage(devices), None),
        ("customer_device", "customer_activity_segments", customer_activity_segments(customers), "txn_frequency_bucket"),
        ("customer_device", "device_activity_segments", device_activity_segments(devices), "device_activity_bucket"),
        ("merchant_risk", "merchant_risk_distribution", merchant_risk_distribution(classes, rules), "risk_bucket"),
        ("merchant_risk", "amount_distribution", amount_distribution(fact), "amount_bucket"),
        ("merchant_risk", "high_value_exposure", high_value_exposure(merchants), "risk_bucket"),
        ("merchant_risk", "failure_rate_by_risk", failure_rate_by_risk(merchants), "risk_bucket"),
    ]
    return reduce(DataFrame.unionByName, [_figures(*r) for r in reports])
