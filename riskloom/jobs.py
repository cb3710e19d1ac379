"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

A job reads the four raw tables (see `riskloom.sources.raw`), builds what it
needs and returns a DataFrame.  Jobs that only report also take a stored
`Warehouse` in place of the folder, and then read its tables instead.  Jobs that publish tables write them to
`target` (by default a new folder below the cluster's spark.checkpoint.dir)
through the commit-marked `Warehouse` and return what was stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DEFAULT_RULES, RiskRules, resolve_as_of
from riskloom.functions import amount_bucket, state_region, validated_risk_category
from riskloom.operators import graph
from riskloom.operators.keys import KeyViolation
from riskloom.operators.lineage import materialize, training_rows
from riskloom.plans import approx, features, fraud, merchant_groups, quality, reports, risk_gap, signals, staging
from riskloom.plans.day_store import DayStore
from riskloom.plans.layers import BUILD_ORDER, RiskLayers
from riskloom.plans.warehouse import LAYER_ANALYTICS as ANALYTICS_TABLES
from riskloom.plans.warehouse import Warehouse
from riskloom.schemas import RAW_KEYS
from riskloom.sources import files
from riskloom.sources.raw import RawTables, read_raw

DateLike = _dt.date | str | None


def layers(
    spark: SparkSession, source: str | Warehouse, as_of: DateLike = None, rules: RiskRules = DEFAULT_RULES
) -> RiskLayers:
    """All derived tables of the raw tables under `source`, as lazy plans.

    From a `Warehouse` they are its stored tables; what it lacks is derived from
    those.  Features that depend on a run date keep the stored one unless `as_of` differs.
    """
    if isinstance(source, Warehouse):
        return source.layers(resolve_as_of(as_of))
    return RiskLayers.from_source(spark, source, resolve_as_of(as_of), rules)


def merchant_labels(stg_merchants: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The merchant columns the fact carries, straight from staged merchants."""
    risk = validated_risk_category("risk_category", rules)
    return stg_merchants.select(
        "merchant_id", "merchant_name", risk.alias("validated_risk_category"),
        risk.alias("risk_bucket"), state_region("state", rules).alias("state_region"),
    )


def transactions_with_merchant(lay: RiskLayers, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Staged transactions with their merchant's fact columns (NULL if unknown).

    Equal, column for column, to the same columns of fact_transactions, without
    computing customer, device or burst features the caller does not use.  A
    stored fact is read as it is.
    """
    if "fact_transactions" in lay.stored:
        return lay.fact_transactions
    return lay.stg_transactions.join(merchant_labels(lay.stg_merchants, rules), "merchant_id", "left")


def _warehouse(spark: SparkSession, target: str | None, rules: RiskRules) -> Warehouse:
    return Warehouse(spark, target or files.fresh_folder(spark, "warehouse"), rules)


def _publish(spark, source, tables, target, as_of, rules, overwrite) -> DataFrame:
    """Build and store `tables`; return the last of them."""
    wh = _warehouse(spark, target, rules)
    wh.build(RawTables.load(spark, source), as_of=as_of, overwrite=overwrite, tables=tables)
    return wh.read(tables[-1])


# -- staging -------------------------------------------------------------------
def stage_customers(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Deduplicated, cleaned customers; stored as stg_customers."""
    return _publish(spark, source, ("stg_customers",), target, None, rules, overwrite)


def stage_devices(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Deduplicated, cleaned devices with repaired sightings; stored as stg_devices."""
    return _publish(spark, source, ("stg_devices",), target, None, rules, overwrite)


def stage_merchants(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Deduplicated, cleaned merchants with the high-risk flag; stored as stg_merchants."""
    return _publish(spark, source, ("stg_merchants",), target, None, rules, overwrite)


def stage_transactions(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Deduplicated, typed and cleaned transactions; stored as stg_transactions."""
    return _publish(spark, source, ("stg_transactions",), target, None, rules, overwrite)


# -- features and star schema ----------------------------------------------------
def customer_features(spark, source, as_of: DateLike = None, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Per-customer risk features, stored as fe_customers and dim_customers."""
    return _publish(spark, source, ("dim_customers",), target, as_of, rules, overwrite)


def device_features(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Per-device usage features, stored as fe_devices and dim_devices."""
    return _publish(spark, source, ("dim_devices",), target, None, rules, overwrite)


def merchant_features(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Per-merchant risk class and outcomes, stored as fe_merchants and dim_merchants."""
    return _publish(spark, source, ("dim_merchants",), target, None, rules, overwrite)


def transaction_features(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Per-transaction burst count, switch flag and amount bucket; stored as fe_transactions."""
    return _publish(spark, source, ("fe_transactions",), target, None, rules, overwrite)


def fact_transactions(spark, source, as_of: DateLike = None, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """The wide transaction fact with every entity's features, key-checked and stored."""
    return _publish(spark, source, ("fact_transactions",), target, as_of, rules, overwrite)


def build_risk_warehouse(
    spark, source, as_of: DateLike = None, target=None, overwrite=False, strict=False, rules=DEFAULT_RULES
) -> DataFrame:
    """The whole batch build: 12 stored tables; returns (layer, table_name, row_count)."""
    wh = _warehouse(spark, target, rules)
    return wh.build(RawTables.load(spark, source), as_of=as_of, overwrite=overwrite, strict=strict)


def resume_risk_warehouse(spark, source, target=None, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    """Finish a stopped build in `target`, redoing only partial, missing and stale tables.

    Without a target it resumes an empty new folder, which is a full build.
    """
    return _warehouse(spark, target, rules).resume(RawTables.load(spark, source), as_of=as_of)


def publish_sql_tables(spark, source, target=None, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    """Let SQL read the raw tables and all built ones by name; returns (schema_name, table_name, row_count).

    The schemas are public, staging, features and analytics.  A `target` that isn't
    a whole warehouse yet is built first.  Rebuilds and refreshes carry the names on.
    """
    wh = _warehouse(spark, target, rules)
    if any(wh.commit_of(t) is None for t in (*RAW_KEYS, *BUILD_ORDER)):
        wh.resume(RawTables.load(spark, source), as_of=as_of)
    names = [name.split(".") for name in wh.publish().values()]
    counts = [f"SELECT '{schema}' AS schema_name, '{table}' AS table_name, count(*) AS row_count FROM {schema}.{table}" for schema, table in names]
    return spark.sql(" UNION ALL ".join(counts))


# -- reports over staged transactions -----------------------------------------------
def executive_summary(spark, source) -> DataFrame:
    return reports.executive_summary(layers(spark, source).stg_transactions)


def customer_concentration(spark, source, k: int = 10) -> DataFrame:
    return reports.customer_concentration(layers(spark, source).stg_transactions, k)


def device_concentration(spark, source, k: int = 10) -> DataFrame:
    return reports.device_concentration(layers(spark, source).stg_transactions, k)


def hourly_profile(spark, source) -> DataFrame:
    return reports.hourly_profile(layers(spark, source).stg_transactions)


def weekday_profile(spark, source) -> DataFrame:
    return reports.weekday_profile(layers(spark, source).stg_transactions)


def customer_lifetime_totals(spark, source) -> DataFrame:
    return reports.customer_lifetime_totals(layers(spark, source).stg_transactions)


def activity_window_bounds(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return reports.activity_window_bounds(layers(spark, source).stg_transactions, rules)


def daily_transaction_trend(spark, source) -> DataFrame:
    return reports.daily_transaction_trend(layers(spark, source).stg_transactions)


def channel_profile(spark, source) -> DataFrame:
    return reports.channel_profile(layers(spark, source).stg_transactions)


def amount_distribution(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    tx = layers(spark, source).stg_transactions
    return reports.amount_distribution(tx.withColumn("amount_bucket", amount_bucket("amount", rules)))


# -- reports over features ------------------------------------------------------------
def device_reuse_rate(spark, source) -> DataFrame:
    return reports.device_reuse_rate(layers(spark, source).fe_devices)


def off_hours_usage(spark, source) -> DataFrame:
    return reports.off_hours_usage(layers(spark, source).fe_devices)


def device_activity_segments(spark, source) -> DataFrame:
    return reports.device_activity_segments(layers(spark, source).fe_devices)


def device_type_profile(spark, source) -> DataFrame:
    return reports.device_type_profile(layers(spark, source).fe_devices)


def automation_suspect_devices(spark, source) -> DataFrame:
    return reports.automation_suspect_devices(layers(spark, source).fe_devices)


def multi_device_customers(spark, source, as_of: DateLike = None) -> DataFrame:
    return reports.multi_device_customers(layers(spark, source, as_of).fe_customers)


def customer_activity_segments(spark, source, as_of: DateLike = None) -> DataFrame:
    return reports.customer_activity_segments(layers(spark, source, as_of).fe_customers)


def high_activity_customers(spark, source, as_of: DateLike = None) -> DataFrame:
    return reports.high_activity_customers(layers(spark, source, as_of).fe_customers)


def inactive_customers(spark, source, as_of: DateLike = None) -> DataFrame:
    return reports.inactive_customers(layers(spark, source, as_of).fe_customers)


def multi_device_high_frequency_customers(spark, source, as_of: DateLike = None) -> DataFrame:
    return reports.multi_device_high_frequency_customers(layers(spark, source, as_of).fe_customers)


def age_group_profile(spark, source, as_of: DateLike = None) -> DataFrame:
    return reports.age_group_profile(layers(spark, source, as_of).fe_customers)


def merchant_risk_distribution(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return reports.merchant_risk_distribution(layers(spark, source).stg_merchants, rules)


def high_value_exposure(spark, source) -> DataFrame:
    return reports.high_value_exposure(layers(spark, source).fe_merchants)


def failure_rate_by_risk(spark, source) -> DataFrame:
    return reports.failure_rate_by_risk(layers(spark, source).fe_merchants)


def kyc_level_profile(spark, source) -> DataFrame:
    lay = layers(spark, source)
    return reports.kyc_level_profile(lay.stg_customers, lay.stg_transactions)


def merchant_category_profile(spark, source) -> DataFrame:
    lay = layers(spark, source)
    return reports.merchant_category_profile(lay.stg_merchants, lay.stg_transactions)


# -- reports by merchant columns ---------------------------------------------------------
def merchant_concentration(spark, source, k: int = 10, rules=DEFAULT_RULES) -> DataFrame:
    lay = layers(spark, source)
    return reports.merchant_concentration(lay.stg_transactions, merchant_labels(lay.stg_merchants, rules), k)


def _counts_by_merchant(spark, source, *by: str, rules=DEFAULT_RULES) -> DataFrame:
    lay = layers(spark, source)
    tx = lay.stg_transactions.withColumn("amount_bucket", amount_bucket("amount", rules))
    return reports.counts_by_merchant(tx, merchant_labels(lay.stg_merchants, rules), *by, rules=rules)


def hourly_profile_by_risk(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return reports.hourly_profile_by_risk(_counts_by_merchant(spark, source, "txn_hour", rules=rules))


def amount_distribution_by_risk(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return reports.amount_distribution_by_risk(_counts_by_merchant(spark, source, "amount_bucket", rules=rules))


def failure_rate_by_region(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return reports.failure_rate_by_region(_counts_by_merchant(spark, source, rules=rules))


def pooled_failure_rate_by_risk(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return reports.pooled_failure_rate_by_risk(_counts_by_merchant(spark, source, rules=rules))


def customer_high_risk_exposure(spark, source, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    lay = layers(spark, source, as_of, rules)
    tx = transactions_with_merchant(lay, rules).join(
        lay.fe_customers.select("customer_id", "txn_frequency_bucket"), "customer_id", "left"
    )
    return reports.customer_high_risk_exposure(tx, rules)


def monthly_activity_migration(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """How customers move between activity buckets from month to month."""
    lay = layers(spark, source, rules=rules)
    return reports.monthly_activity_migration(lay.stg_customers, lay.stg_transactions, rules)


def build_dashboards(spark, source, as_of: DateLike = None, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Every figure of the three dashboards, from the analytics tables stored in `target`.

    They are built from `source` if they aren't there yet.  The figures are stored beside them.
    """
    wh = _warehouse(spark, target, rules)
    stored = _analytics_tables(spark, source, wh, as_of)
    figures = reports.dashboard_figures(
        stored["fact_transactions"], stored["dim_customers"], stored["dim_devices"], stored["dim_merchants"], rules
    )
    return wh.store_single("dashboard_figures", figures, overwrite)


def _fraud_labels(spark, source) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.read("stg_fraud_labels")
    return fraud.fraud_labels(read_raw(spark, source, "raw_fraud_reports"))


# -- confirmed fraud ------------------------------------------------------------------
def stage_fraud_labels(spark, source, target=None, overwrite=False) -> DataFrame:
    """One label per disputed transaction; stored as stg_fraud_labels."""
    labels = fraud.fraud_labels(read_raw(spark, source, "raw_fraud_reports"))
    return _warehouse(spark, target, DEFAULT_RULES).store_single("stg_fraud_labels", labels, overwrite)


def fraud_rate_by_signal(spark, source, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    """Confirmed fraud per value of each behaviour signal and per stated merchant risk class."""
    lay = layers(spark, source, as_of, rules)
    fact = (
        transactions_with_merchant(lay, rules)
        .withColumn("amount_bucket", amount_bucket("amount", rules))
        .join(lay.fe_customers.select("customer_id", "txn_frequency_bucket"), "customer_id", "left")
        .join(lay.fe_devices.select("device_id", "reused_device_flag"), "device_id", "left")
    )
    return fraud.fraud_rate_by_signal(fact, _fraud_labels(spark, source), rules)


def fraud_proximity_scores(spark, source, rounds: int = 20) -> DataFrame:
    """Customers and devices by how close they are to confirmed fraud over shared devices."""
    tx = materialize(layers(spark, source).stg_transactions.select("transaction_id", "customer_id", "device_id", "txn_timestamp"), "fraud-proximity-input")
    return fraud.fraud_proximity_scores(signals.device_customer_links(tx), tx, _fraud_labels(spark, source), rounds)


def risk_class_gap_intervals(spark, source, seed: int = 1, rules=DEFAULT_RULES) -> DataFrame:
    """How much worse high-risk merchants do than low-risk ones, with 95% intervals."""
    lay = layers(spark, source, rules=rules)
    tx = fraud.with_fraud_flag(lay.stg_transactions, _fraud_labels(spark, source))
    measures = risk_gap.merchant_measures(lay.fe_merchants, tx, lay.raw.table("raw_merchants"), rules)
    return risk_gap.risk_class_gap_intervals(measures, seed, rules=rules)


def duplicate_merchants(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Merchants that are probably one trader under several ids, and how many risk classes it has."""
    return merchant_groups.duplicate_merchants(layers(spark, source, rules=rules).raw.table("raw_merchants"), rules)


def unified_risk_view(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Activity, failures and confirmed fraud of every customer, device and merchant; stored as unified_risk."""
    lay = layers(spark, source, rules=rules)
    labels = _fraud_labels(spark, source)
    entities = {"customer": lay.stg_customers, "device": lay.stg_devices, "merchant": lay.stg_merchants}
    view = fraud.unified_risk_view(lay.stg_transactions, labels, entities, rules)
    return _warehouse(spark, target, rules).store_single("unified_risk", view, overwrite)


# -- behavioural signals ------------------------------------------------------------
def customer_peak_burst(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Each customer's largest 24-hour burst and when it first peaked."""
    return signals.customer_peak_burst(layers(spark, source, rules=rules).fe_transactions)


def device_switch_summary(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Per customer: transactions, devices used and device switches."""
    return signals.device_switch_summary(layers(spark, source, rules=rules).fe_transactions)


def device_customer_links(spark, source) -> DataFrame:
    """Every device-customer pair with counts and first and last times."""
    return signals.device_customer_links(layers(spark, source).stg_transactions)


def device_sharing_rings(spark, source) -> DataFrame:
    """Customers grouped into rings of accounts linked through shared devices."""
    return graph.device_sharing_rings(layers(spark, source).stg_transactions)


def device_sharing_ring_summary(spark, source) -> DataFrame:
    """One row per ring of several accounts linked through shared devices."""
    tx = layers(spark, source).stg_transactions
    rings = materialize(graph.device_sharing_rings(tx), "rings")
    return signals.device_sharing_ring_summary(tx, rings)


def merchant_failure_spikes(spark, source) -> DataFrame:
    """Merchant hours with far more failures than that merchant's usual hour."""
    return signals.merchant_failure_spikes(layers(spark, source).stg_transactions)


def rolling_30d_customer_counts(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Per transaction: the customer's transactions in the trailing 30 days."""
    return signals.rolling_30d_customer_counts(layers(spark, source).stg_transactions, rules)


def device_txn_count_24h(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Per transaction: the device's transactions in the trailing 24 hours."""
    return signals.device_txn_count_24h(layers(spark, source).stg_transactions, rules)


def new_device_transactions(spark, source) -> DataFrame:
    """Transactions made at a customer's first time on a device."""
    return signals.new_device_transactions(layers(spark, source).stg_transactions)


def customer_point_in_time_features(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Per transaction: its customer's activity, devices and failures just before it."""
    return signals.customer_point_in_time_features(layers(spark, source).stg_transactions, rules)


def customer_profile_at_transaction(spark, source, target=None, overwrite=False, rules=DEFAULT_RULES) -> DataFrame:
    """Each transaction with its customer's registration of that day; the history is stored as stg_customer_history."""
    lay = layers(spark, source, rules=rules)
    history = staging.customer_history(lay.raw.table("raw_customers"), rules)
    history = _warehouse(spark, target, rules).store_single("stg_customer_history", history, overwrite)
    return features.customer_profile_at_transaction(lay.stg_transactions, history)


def card_testing_sessions(spark, source, gap_minutes: int = 10, min_attempts: int = 5, rules=DEFAULT_RULES) -> DataFrame:
    """Runs of rapid low payments with failures by one customer."""
    tx = layers(spark, source, rules=rules).stg_transactions.withColumn("amount_bucket", amount_bucket("amount", rules))
    return signals.card_testing_sessions(tx, gap_minutes, min_attempts)


def impossible_travel_transactions(spark, source, speed_kmh: float = 900) -> DataFrame:
    """Transactions too far from the customer's previous one for the time between."""
    return signals.impossible_travel_transactions(layers(spark, source).stg_transactions, speed_kmh)


# -- data quality ---------------------------------------------------------------------
def check_raw_keys(spark, source, strict: bool = False) -> DataFrame:
    """NULL and repeated keys of the four raw tables; strict mode fails on any."""
    raw = RawTables.load(spark, source, check_key=False).by_name()
    report = quality.raw_key_violations(raw)
    if strict:
        rows = report.limit(20).collect()
        if rows:
            sample = "; ".join(f"{r.table_name} {r.key_value!r} x{r.row_count}" for r in rows)
            raise KeyViolation(f"raw keys are NULL or repeated: {sample}")
    return report


def dedup_audit(spark, source) -> DataFrame:
    """Rows, distinct keys and rows removed by deduplication, per raw table."""
    return quality.dedup_audit(RawTables.load(spark, source, check_key=False).by_name())


def raw_null_profile(spark, source) -> DataFrame:
    """NULLs, blank texts and distinct values per raw table and column."""
    return quality.raw_null_profile(RawTables.load(spark, source, check_key=False).by_name())


def check_orphan_references(spark, source) -> DataFrame:
    """Transactions whose customer, device or merchant is NULL or unknown."""
    lay = layers(spark, source)
    return quality.orphan_references(lay.stg_transactions, lay.stg_customers, lay.stg_devices, lay.stg_merchants)


def _stored_tables(spark, source, wh: Warehouse, as_of, tables) -> dict[str, DataFrame]:
    """These tables of a warehouse; those that it lacks are built."""
    missing = tuple(t for t in tables if wh.commit_of(t) is None)
    if missing:
        wh.build(RawTables.load(spark, source), as_of=as_of, tables=missing)
    return {t: wh.read(t) for t in tables}


def _analytics_tables(spark, source, wh: Warehouse, as_of) -> dict[str, DataFrame]:
    return _stored_tables(spark, source, wh, as_of, ANALYTICS_TABLES)


def check_analytics_keys(spark, source, as_of: DateLike = None, target=None, rules=DEFAULT_RULES) -> DataFrame:
    """Key report of the four stored analytics tables; fails after reporting.

    Builds the analytics layer into `target` unless it is already there.  The
    report has one row per table, so collecting it is bounded.
    """
    report = quality.analytics_key_report(_analytics_tables(spark, source, _warehouse(spark, target, rules), as_of))
    rows = report.collect()
    bad = [r for r in rows if r.null_keys or r.repeated_keys]
    if bad:
        raise KeyViolation("analytics keys violated: " + "; ".join(str(r.asDict()) for r in bad))
    return spark.createDataFrame(rows, report.schema)


def preview_analytics_tables(spark, source, as_of: DateLike = None, target=None, rules=DEFAULT_RULES) -> DataFrame:
    """Up to five rows of each stored analytics table, rendered as JSON."""
    return quality.preview_rows(_analytics_tables(spark, source, _warehouse(spark, target, rules), as_of))


def preview_layer_tables(spark, source, as_of: DateLike = None, target=None, rules=DEFAULT_RULES) -> DataFrame:
    """Up to five rows of each raw entity, staging and feature table, rendered as JSON.

    Staging and feature tables that `target` lacks are built.
    """
    wh = _warehouse(spark, target, rules)
    stored = _stored_tables(spark, source, wh, as_of, [t for t in BUILD_ORDER if t not in ANALYTICS_TABLES])
    raw = {t: read_raw(spark, source, t) for t in ("raw_customers", "raw_devices", "raw_merchants")}
    return quality.preview_layers(raw | stored)


def preview_raw_transactions(spark, source, n: int = 5) -> DataFrame:
    """Up to five unchanged raw transaction rows."""
    return read_raw(spark, source, "raw_transactions").limit(n)


# -- approximate measures -------------------------------------------------------------
def approx_merchant_reach(spark, source) -> DataFrame:
    return approx.approx_merchant_reach(layers(spark, source).stg_transactions)


def approx_daily_active_entities(spark, source) -> DataFrame:
    return approx.approx_daily_active_entities(layers(spark, source).stg_transactions)


def rolling_active_entities(spark, source, target=None, periods=(7, 30, 90), rules=DEFAULT_RULES) -> DataFrame:
    """Active customers and devices over the periods up to each day, from the day summaries in `target`.

    Transactions of `source` are merged in first, which renews the summaries of changed days only.
    """
    store = DayStore(spark, target or files.fresh_folder(spark, "days"), rules)
    store.merge(read_raw(spark, source, "raw_transactions"))
    return approx.rolling_active_entities(store.summaries(), periods)


def approx_amount_percentiles(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    return approx.approx_amount_percentiles(transactions_with_merchant(layers(spark, source), rules))


# -- ingestion ------------------------------------------------------------------------
def ingest_raw(spark, source, table: str, target=None, fmt=None, overwrite=False) -> DataFrame:
    """Read landed files of one raw table with its declared schema and store them.

    Nothing is cleaned or dropped; an unreadable value or a NULL key fails the
    job.  Returns the stored table.
    """
    wh = _warehouse(spark, target, DEFAULT_RULES)
    return wh.store_raw(table, read_raw(spark, source, table, fmt), overwrite=overwrite)


def ingest_raw_transactions(spark, source, target=None, fmt=None) -> DataFrame:
    return ingest_raw(spark, source, "raw_transactions", target, fmt)


def ingest_raw_customers(spark, source, target=None, fmt=None) -> DataFrame:
    return ingest_raw(spark, source, "raw_customers", target, fmt)


def ingest_raw_devices(spark, source, target=None, fmt=None) -> DataFrame:
    return ingest_raw(spark, source, "raw_devices", target, fmt)


def ingest_raw_merchants(spark, source, target=None, fmt=None) -> DataFrame:
    return ingest_raw(spark, source, "raw_merchants", target, fmt)


# -- streaming --------------------------------------------------------------------------
def _stream_target(spark, target) -> str:
    return target or files.fresh_folder(spark, "stream")


def _transaction_stream(spark, source, target, output, rules, max_files_per_trigger, **options) -> DataFrame:
    from riskloom.streaming.pipelines import TransactionStream

    ts = TransactionStream(spark, _stream_target(spark, target), (output,) if output else (), rules, **options)
    ts.run(source, max_files_per_trigger)
    return ts.log(output or "stg_transactions").read()


def stream_ingest_transactions(spark, source, target=None, max_files_per_trigger=None) -> DataFrame:
    """Append newly landed transaction files to the raw table, exactly once."""
    from riskloom.streaming.pipelines import stream_ingest

    return stream_ingest(spark, source, "raw_transactions", _stream_target(spark, target), max_files_per_trigger)


def stream_stage_transactions(spark, source, target=None, rules=DEFAULT_RULES, max_files_per_trigger=None) -> DataFrame:
    """Staged transactions kept current by merging each arriving row on its key."""
    return _transaction_stream(spark, source, target, None, rules, max_files_per_trigger)


def stream_transaction_features(spark, source, target=None, rules=DEFAULT_RULES, max_files_per_trigger=None) -> DataFrame:
    """Per-transaction burst counts and switch flags, revised as late rows arrive."""
    from riskloom.streaming.pipelines import TRANSACTION_FEATURES

    return _transaction_stream(spark, source, target, TRANSACTION_FEATURES, rules, max_files_per_trigger)


def stream_device_activity(spark, source, target=None, rules=DEFAULT_RULES, max_files_per_trigger=None) -> DataFrame:
    """Running per-device volume, customers, night and weekend use, first and last use."""
    from riskloom.streaming.pipelines import DEVICE_ACTIVITY

    return _transaction_stream(spark, source, target, DEVICE_ACTIVITY, rules, max_files_per_trigger)


def stream_merchant_failure_windows(spark, source, target=None, rules=DEFAULT_RULES, max_files_per_trigger=None) -> DataFrame:
    """Transactions and failures per merchant and clock hour, late rows included."""
    from riskloom.streaming.pipelines import MERCHANT_WINDOWS

    return _transaction_stream(spark, source, target, MERCHANT_WINDOWS, rules, max_files_per_trigger)


def stream_customer_burst_alerts(
    spark, source, target=None, threshold: int = 10, rules=DEFAULT_RULES, max_files_per_trigger=None
) -> DataFrame:
    """One alert each time a customer's 24-hour count reaches the threshold, corrected as late rows arrive."""
    from riskloom.streaming.pipelines import BURST_ALERTS

    return _transaction_stream(spark, source, target, BURST_ALERTS, rules, max_files_per_trigger, burst_threshold=threshold)


def stream_customer_upserts(spark, source, target=None, rules=DEFAULT_RULES, max_files_per_trigger=None) -> DataFrame:
    """Staged customers kept current by merging each arriving row on customer_id."""
    from riskloom.streaming.pipelines import stream_customer_upserts as run

    return run(spark, source, _stream_target(spark, target), rules, max_files_per_trigger)


# -- learned measures --------------------------------------------------------------------
def failure_prediction_scores(spark, source, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    """Failure probability of held-out transactions from a model trained on the rest."""
    from riskloom.plans import models

    fact = training_rows(layers(spark, source, as_of, rules).fact_transactions, "failure-model-input")
    return models.failure_prediction_scores(fact)


def fraud_prediction_scores(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Fraud score of each transaction in the latest activity window, learnt from what was known before it."""
    from riskloom.plans import models

    lay = layers(spark, source, rules=rules)
    tx = materialize(lay.fe_transactions, "fraud-model-transactions")
    start = materialize(reports.activity_window_bounds(tx, rules), "fraud-model-window").select("window_start").scalar()
    merchants = merchant_labels(lay.stg_merchants, rules)
    rows = models.fraud_model_rows(tx, signals.device_txn_count_24h(tx, rules), merchants, _fraud_labels(spark, source), start, rules)
    return models.fraud_prediction_scores(training_rows(rows, "fraud-model-input"))


def merchant_risk_model(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Cross-fitted high-risk probability per merchant, beside its stated class."""
    from riskloom.plans import models

    lay = layers(spark, source, rules=rules)
    merchants = materialize(lay.fe_merchants, "merchant-model-merchants")
    tx = materialize(transactions_with_merchant(lay, rules), "merchant-model-transactions")
    return models.merchant_risk_model(merchants, tx, rules=rules)


def customer_behaviour_segments(spark, source, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    """Behaviour segments of customers from k-means over standardised features."""
    from riskloom.plans import models

    lay = layers(spark, source, as_of, rules)
    behaviour = materialize(models.customer_behaviour(lay.fe_customers, lay.fe_transactions, rules), "segment-input")
    return models.segment_customers(behaviour)


def transaction_anomaly_scores(spark, source, rules=DEFAULT_RULES) -> DataFrame:
    """Per transaction, how far it departs from its customer's, device's and merchant's history."""
    from riskloom.plans import models

    fe_tx = layers(spark, source, rules=rules).fe_transactions.select(*models.ANOMALY_INPUTS)
    fe_tx = materialize(fe_tx, "anomaly-input")
    return models.transaction_anomaly_scores(fe_tx)


# -- incremental refresh -----------------------------------------------------------------
def incremental_warehouse_refresh(spark, target: str, batch, as_of: DateLike = None, rules=DEFAULT_RULES) -> DataFrame:
    """Merge a batch of newly landed raw rows into the warehouse in `target`.

    `batch` is a folder of landed raw files or a `RawTables`; returns
    (layer, table_name, row_count) of the refreshed tables.
    """
    rows = batch if isinstance(batch, RawTables) else RawTables.load(spark, batch)
    return Warehouse(spark, target, rules).refresh(rows, as_of=as_of)


def store_transactions_by_day(spark, target: str, batch: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Merge raw transactions into the store by day in `target`; returns (txn_date, transactions) of every stored day."""
    store = DayStore(spark, target, rules)
    store.merge(batch)
    return store.summaries().select("txn_date", "transactions")
