"""Behavioural signals over staged transactions: bursts, switches and links.

Each builder is a DataFrame -> DataFrame plan.  Per-row signals reuse the
bucketed `sequence_features` operator, so a customer or device holding a large
share of all rows is spread over its clock hours; per-entity summaries are
plain `groupBy`s whose partial aggregation collapses hot keys map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import hour_start, epoch_micros, safe_ratio
from riskloom.operators.sequence import DAY_MICROS, HOUR_MICROS, sequence_features, split_busy, totals_before

EARTH_RADIUS_KM = 6371


def customer_peak_burst(fe_tx: DataFrame) -> DataFrame:
    """Per customer: transactions, largest 24-hour count and when it first peaked.

    One aggregate: the maximum of (count, has-time, -time) picks the peak row
    with a time, earliest first, without a second pass or a join.
    """
    ts = F.col("txn_timestamp")
    peak = F.max(
        F.struct(
            F.col("customer_txn_count_24h").alias("n"),
            ts.isNotNull().alias("timed"),
            (-epoch_micros(ts)).alias("neg_us"),
            ts.alias("ts"),
        )
    )
    g = fe_tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), peak.alias("_peak")
    )
    return g.select(
        "customer_id",
        "transactions",
        F.col("_peak.n").cast("long").alias("peak_txn_count_24h"),
        F.col("_peak.ts").alias("peak_at"),
    )


def device_switch_summary(fe_tx: DataFrame) -> DataFrame:
    """Per customer: transactions, distinct devices and device switches."""
    return fe_tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("device_id").alias("devices_used"),
        F.sum("device_switch_flag").cast("long").alias("device_switches"),
    )


def device_customer_links(tx: DataFrame) -> DataFrame:
    """Every (device, customer) pair seen together, with counts and time span."""
    both = tx.where(F.col("device_id").isNotNull() & F.col("customer_id").isNotNull())
    return both.groupBy("device_id", "customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("txn_timestamp").alias("first_txn_time"),
        F.max("txn_timestamp").alias("last_txn_time"),
    )


def rolling_30d_customer_counts(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per transaction: the customer's transactions in the trailing 30 days."""
    base = tx.select("transaction_id", "customer_id", "txn_timestamp")
    return sequence_features(
        base, ["customer_id"], "txn_timestamp", "transaction_id",
        window_micros=rules.activity_window_days * DAY_MICROS, count_col="customer_txn_count_30d",
        bucket_micros=rules.time_bucket_hours * HOUR_MICROS,
    )


def device_txn_count_24h(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per transaction: the device's transactions in the trailing 24 hours."""
    base = tx.select("transaction_id", "device_id", "txn_timestamp")
    return sequence_features(
        base, ["device_id"], "txn_timestamp", "transaction_id",
        window_micros=rules.burst_window_hours * HOUR_MICROS, count_col="device_txn_count_24h",
        bucket_micros=rules.time_bucket_hours * HOUR_MICROS,
    )


def new_device_transactions(tx: DataFrame) -> DataFrame:
    """Flag transactions made at a customer's first time on a device.

    The first time per (customer, device) is a partial-then-final aggregate,
    joined back on the pair: a hot pair costs one row per map task in the
    aggregate, and adaptive execution splits it in the join.
    """
    timed = tx.where(
        F.col("customer_id").isNotNull() & F.col("device_id").isNotNull() & F.col("txn_timestamp").isNotNull()
    ).select("transaction_id", "customer_id", "device_id", "txn_timestamp")
    first = timed.groupBy("customer_id", "device_id").agg(F.min("txn_timestamp").alias("_first"))
    j = timed.join(first, ["customer_id", "device_id"])
    return j.select(
        "transaction_id", "customer_id", "device_id", "txn_timestamp",
        F.when(F.col("txn_timestamp") == F.col("_first"), 1).otherwise(0).cast("int").alias("new_device_flag"),
    )


def device_sharing_ring_summary(tx: DataFrame, rings: DataFrame) -> DataFrame:
    """One row per ring of two or more accounts linked through shared devices.

    `rings` is the per-customer output of `device_sharing_rings`.  The ring's
    transactions are those of its customers (one row per customer on the
    rings side, so the join is safe for hot customers under adaptive
    execution).  Output: ring_id, ring_customers, ring_devices, transactions,
    failed_transactions, failure_rate, total_amount, first and last time.
    """
    shared = rings.where(F.col("ring_customers") > 1)
    j = tx.where(F.col("customer_id").isNotNull()).join(shared.select("customer_id", "ring_id"), "customer_id")
    g = j.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_failed") == 1).alias("failed_transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("txn_timestamp").alias("first_txn_time"),
        F.max("txn_timestamp").alias("last_txn_time"),
    )
    sizes = shared.select("ring_id", "ring_customers", "ring_devices").distinct()
    return sizes.join(g, "ring_id").select(
        "ring_id", "ring_customers", "ring_devices", "transactions", "failed_transactions",
        safe_ratio("failed_transactions", "transactions").alias("failure_rate"),
        "total_amount", "first_txn_time", "last_txn_time",
    )


def merchant_failure_spikes(tx: DataFrame, min_failures: int = 3, z_threshold: float = 3.0) -> DataFrame:
    """Merchant clock hours with far more failures than the merchant's usual hour.

    Per merchant, the mean and population spread of failures over the hours
    in which it had transactions; an hour is a spike when its failures reach
    `min_failures` and lie more than `z_threshold` spreads above the mean.
    Two aggregations and a join on one row per merchant.
    """
    hours = tx.where(F.col("merchant_id").isNotNull() & F.col("txn_timestamp").isNotNull()).groupBy(
        "merchant_id", hour_start("txn_timestamp").alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_failed") == 1).alias("failed_transactions"),
    )
    usual = hours.groupBy("merchant_id").agg(
        F.avg("failed_transactions").alias("mean_hourly_failures"),
        F.stddev_pop("failed_transactions").alias("std_hourly_failures"),
    )
    j = hours.join(usual, "merchant_id")
    z = (F.col("failed_transactions") - F.col("mean_hourly_failures")) / F.col("std_hourly_failures")
    return j.where(
        (F.col("failed_transactions") >= min_failures) & (F.col("std_hourly_failures") > 0) & (z > z_threshold)
    ).select(
        "merchant_id", "window_start", "transactions", "failed_transactions",
        "mean_hourly_failures", "std_hourly_failures", z.alias("z_score"),
    )


def customer_point_in_time_features(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per transaction: what its customer's strictly earlier transactions tell.

    A device counts at its first time with the customer, so the devices used
    before a time are a running total, as are transactions and failures.  Rows
    without customer or time have no earlier rows.  One task takes all rows of a
    customer, so they are shuffled once; only the busiest customers are split by the hour.
    """
    usual, busy = split_busy(tx, "customer_id")
    unknown = F.col("customer_id").isNull() | F.col("txn_timestamp").isNull()
    # A row without customer or time is a group of its own.
    rows = usual.select(
        "transaction_id", "customer_id", "txn_timestamp", "device_id", "is_failed", F.when(unknown, F.col("transaction_id")).alias("_alone")
    ).repartition("customer_id", "_alone")
    rows = rows.withColumn("_us", F.coalesce(epoch_micros("txn_timestamp"), F.lit(0)))
    on_device = Window.partitionBy("customer_id", "_alone", "device_id").orderBy("_us")
    first_use = F.col("device_id").isNotNull() & (F.row_number().over(on_device) == 1)
    rows = rows.withColumn("_first_use", first_use)
    in_order = Window.partitionBy("customer_id", "_alone").orderBy("_us")
    earlier = in_order.rangeBetween(Window.unboundedPreceding, -1)
    too_old = in_order.rangeBetween(Window.unboundedPreceding, -rules.activity_window_days * DAY_MICROS - 1)
    n = F.count(F.lit(1))
    rows = rows.select(
        "transaction_id", "customer_id", "txn_timestamp",
        (n.over(earlier) - n.over(too_old)).alias("prior_txn_count_30d"),
        F.count_if("_first_use").over(earlier).alias("prior_device_diversity"),
        safe_ratio(F.count_if(F.col("is_failed") == 1).over(earlier), n.over(earlier)).alias("prior_failure_share"),
    )
    return rows.unionByName(_busy_point_in_time_features(busy, rules))


def _busy_point_in_time_features(tx: DataFrame, rules: RiskRules) -> DataFrame:
    moment = ["customer_id", "txn_timestamp"]
    timed = tx.where(F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull())
    counts = timed.select(
        *moment, F.lit(1).alias("n"), (F.col("is_failed") == 1).cast("int").alias("failed"), F.lit(0).alias("devices")
    )
    first_use = timed.where(F.col("device_id").isNotNull()).groupBy("customer_id", "device_id").agg(
        F.min("txn_timestamp").alias("txn_timestamp")
    ).select(*moment, F.lit(0).alias("n"), F.lit(0).alias("failed"), F.lit(1).alias("devices"))
    totals = ("n", "failed", "devices")
    moments = counts.unionByName(first_use).groupBy(*moment).agg(*[F.sum(c).alias(c) for c in totals])
    before = totals_before(moments, *moment, totals, rules.time_bucket_hours * HOUR_MICROS)
    # The trailing count holds the row itself and those at its time.
    before = before.join(moments.select(*moment, F.col("n").alias("_same_time")), moment)
    j = rolling_30d_customer_counts(tx, rules).join(before, moment, "left")
    return j.select(
        "transaction_id", *moment,
        F.coalesce(F.col("customer_txn_count_30d") - F.col("_same_time"), F.lit(0)).alias("prior_txn_count_30d"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("prior_device_diversity"),
        safe_ratio("failed", "n").alias("prior_failure_share"),
    )


def customer_burst_alerts(fe_tx: DataFrame, threshold: int = 10, window_hours: int = 24) -> DataFrame:
    """One row each time a customer's trailing count reaches `threshold`.

    That is at a time whose count does, unless the customer's time before it
    lies within the window and had reached it too.
    """
    n = F.col("customer_txn_count_24h")
    moments = fe_tx.where(F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull()).groupBy(
        "customer_id", F.col("txn_timestamp").alias("alert_at")
    ).agg(F.min("transaction_id").alias("transaction_id"), F.max(n).alias("customer_txn_count_24h"))
    moments = moments.withColumn("_state", F.struct(epoch_micros("alert_at").alias("us"), n.alias("n")))
    rows = sequence_features(moments, ["customer_id"], "alert_at", "transaction_id", prev_col="_state", prev_out="_previous")
    before = F.col("_previous")
    apart = F.col("_state.us") - before["us"] > window_hours * HOUR_MICROS
    return rows.where((n >= threshold) & (before.isNull() | (before["n"] < threshold) | apart)).select(
        "customer_id", "alert_at", "transaction_id", "customer_txn_count_24h"
    )


def card_testing_sessions(fe_tx: DataFrame, gap_minutes: int = 10, min_attempts: int = 5) -> DataFrame:
    """Runs of at least `min_attempts` low payments of one customer, each at most the gap after the last, with a failure.

    A row that follows its predecessor too late starts a session, and every other
    row belongs to the latest start.  One task takes all payments of a customer, so
    they are shuffled once; only those of the busiest customers are split by the hour.
    """
    low = fe_tx.where(
        F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull() & (F.col("amount_bucket") == "Low")
    ).select("transaction_id", "customer_id", "txn_timestamp", "is_failed", "merchant_id", "device_id", "amount")
    usual, busy = split_busy(low, "customer_id")
    in_order = Window.partitionBy("customer_id").orderBy("txn_timestamp", "transaction_id")
    rows = usual.withColumn("_previous", F.lag("txn_timestamp").over(in_order))
    rows = rows.withColumn("session_start", F.max(_session_start(gap_minutes)).over(in_order))
    # Few sessions are long enough, so only their rows are counted further.
    session = Window.partitionBy("customer_id", "session_start")
    rows = rows.withColumn("_attempts", F.count(F.lit(1)).over(session)).where(F.col("_attempts") >= min_attempts)
    sessions = _sessions(rows).unionByName(_sessions(_busy_session_rows(busy, gap_minutes)))
    return sessions.where((F.col("attempts") >= min_attempts) & (F.col("failed_attempts") > 0))


def _session_start(gap_minutes: int) -> Column:
    """The time of a row that starts a session, else NULL."""
    late = epoch_micros("txn_timestamp") - epoch_micros("_previous") > gap_minutes * 60_000_000
    return F.when(F.col("_previous").isNull() | late, F.col("txn_timestamp"))


def _busy_session_rows(low: DataFrame, gap_minutes: int) -> DataFrame:
    """Payments with the start of their session, which may lie in an earlier hour.

    Hours are split over tasks, and each knows the latest start before it.
    """
    rows = sequence_features(
        low, ["customer_id"], "txn_timestamp", "transaction_id", prev_col="txn_timestamp", prev_out="_previous"
    )
    rows = rows.select("*", _session_start(gap_minutes).alias("_start"), hour_start("txn_timestamp").alias("_hour"))
    hours = Window.partitionBy("customer_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("customer_id", "_hour").agg(F.max("_start").alias("_start")).select(
        "customer_id", "_hour", F.max("_start").over(hours).alias("_carried")
    )
    within = Window.partitionBy("customer_id", "_hour").orderBy("txn_timestamp")  # rows at the same time included
    rows = rows.withColumn("_start", F.max("_start").over(within)).join(carried, ["customer_id", "_hour"])
    return rows.withColumn("session_start", F.coalesce("_start", "_carried"))


def _sessions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "session_start").agg(
        F.max("txn_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("is_failed") == 1).alias("failed_attempts"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_distinct("device_id").alias("devices"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )


def _distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two places (structs of lat and long in degrees), by the haversine formula."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    turn = F.radians(b["long"]) - F.radians(a["long"])
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_travel_transactions(tx: DataFrame, speed_kmh: float = 900) -> DataFrame:
    """Transactions farther from the customer's previous one than `speed_kmh` covers in between, plus 1 km.

    Only transactions with a customer, a time and a place on Earth are compared.
    """
    placed = tx.where(
        F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull()
        & F.col("location_lat").between(-90, 90) & F.col("location_long").between(-180, 180)
    ).select(
        "transaction_id", "customer_id", "txn_timestamp",
        F.struct(
            "transaction_id", epoch_micros("txn_timestamp").alias("us"),
            F.col("location_lat").cast("double").alias("lat"), F.col("location_long").cast("double").alias("long"),
        ).alias("_here"),
    )
    rows = sequence_features(
        placed, ["customer_id"], "txn_timestamp", "transaction_id", prev_col="_here", prev_out="_previous"
    )
    here, previous = F.col("_here"), F.col("_previous")
    return rows.where(previous.isNotNull()).select(
        "transaction_id", "customer_id", "txn_timestamp",
        previous["transaction_id"].alias("previous_transaction_id"),
        ((here["us"] - previous["us"]) / 1_000_000).alias("elapsed_seconds"),
        _distance_km(previous, here).alias("distance_km"),
    ).where(F.col("distance_km") > 1 + F.col("elapsed_seconds") * (speed_kmh / 3600))
