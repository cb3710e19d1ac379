"""Approximate measures for very large data: sketches instead of exact sets.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), whose state is
a few kilobytes per group whatever the group's size, so a merchant or a day
holding a third of all rows costs no more memory than any other.
Percentiles use Spark's mergeable quantile summaries (`percentile_approx`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1%.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Mergeable sketches have 2**SKETCH_BITS registers: a relative standard deviation of 1.2%.
SKETCH_BITS = 13


def _count():
    return F.count(F.lit(1))


def approx_merchant_reach(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per merchant: exact transactions and estimated distinct customers.

    A merchant's pairs with customers meet in one task before they are sketched,
    so that a task holds the sketches of its own merchants, not of all.  A pair is
    far smaller than a sketch, so the number of tasks is fixed: else adaptive
    execution would join partitions by the size of their pairs.
    """
    tasks = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = tx.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "customer_id").agg(_count().alias("_n"))
    return pairs.repartition(tasks, "merchant_id").groupBy("merchant_id").agg(
        F.sum("_n").alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
    )


def approx_daily_active_entities(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: exact transactions, estimated distinct customers and devices."""
    return tx.where(F.col("txn_date").isNotNull()).groupBy("txn_date").agg(
        _count().alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
        F.approx_count_distinct("device_id", rsd).cast("long").alias("approx_devices"),
    )


def daily_summaries(tx: DataFrame, *by: str) -> DataFrame:
    """Per day: exact transactions, and sketches of its customers and devices that can be merged over days."""
    return tx.groupBy("txn_date", *by).agg(
        _count().alias("transactions"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"),
    )


def rolling_active_entities(summaries: DataFrame, periods: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """For each day and period length: transactions and estimated distinct customers and devices up to that day.

    Reads `daily_summaries` only.  Each counts for the days whose period holds it.
    """
    days = summaries.where("txn_date IS NOT NULL")
    period = F.explode(F.array(*map(F.lit, periods))).alias("period_days")
    spread = days.select("*", period).select("*", F.explode(F.sequence(F.lit(0), F.col("period_days") - 1)).alias("_later"))
    spread = spread.withColumn("txn_date", F.date_add("txn_date", F.col("_later")))

    def distinct(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("long")

    return spread.join(days.select("txn_date"), "txn_date", "left_semi").groupBy("txn_date", "period_days").agg(
        F.sum("transactions").alias("transactions"),
        distinct("customers").alias("approx_customers"), distinct("devices").alias("approx_devices"),
    )


def approx_amount_percentiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per merchant risk class: amount count and approximate p50, p90, p99."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = fact.where(F.col("amount").isNotNull()).groupBy("risk_bucket").agg(
        F.count("amount").alias("amounts"), q.alias("_q")
    )
    return g.select(
        "risk_bucket",
        "amounts",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
    )
