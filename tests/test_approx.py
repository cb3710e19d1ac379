"""Approximate measures stay within their stated error of the exact values."""

from __future__ import annotations

import math

import numpy as np

from riskloom import jobs
from riskloom.plans import approx


def test_percentiles_lie_within_one_percent_of_rank(spark, odd):
    fact = jobs.layers(spark, odd).fact_transactions.toPandas()
    got = jobs.approx_amount_percentiles(spark, odd).toPandas()
    groups = fact.dropna(subset=["amount"]).groupby(fact["risk_bucket"].fillna("<none>"))
    assert len(got) == groups.ngroups
    got = got.assign(k=got["risk_bucket"].fillna("<none>")).set_index("k")
    for k, rows in groups:
        values = np.sort(rows["amount"].astype(float).to_numpy())
        n = len(values)
        assert got.loc[k, "amounts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = float(got.loc[k, col])
            # Ranks (1-based) at which v occurs in the sorted amounts.
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert hi >= lo, f"{col} of {k} is not an amount of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_estimates_are_close(spark, small):
    tx = jobs.layers(spark, small).stg_transactions.toPandas()
    got = jobs.approx_merchant_reach(spark, small).toPandas().set_index("merchant_id")
    exact = tx.dropna(subset=["merchant_id"]).groupby("merchant_id")["customer_id"].nunique()
    assert len(got) == len(exact)
    rel = (got.loc[exact.index, "approx_customers"] - exact).abs() / exact.clip(lower=1)
    assert rel.max() <= 0.05


def test_merchant_sketches_stay_in_their_task(spark, small, exchanges):
    reach = jobs.approx_merchant_reach(spark, small)
    raw_columns = 10
    assert max(columns for _, columns in exchanges(reach)) <= raw_columns


def test_merchant_sketches_are_spread_over_all_tasks(spark):
    tx = spark.range(2000).selectExpr("id % 300 AS merchant_id", "id % 70 AS customer_id")
    reach = approx.approx_merchant_reach(tx)
    assert reach.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert reach.count() == 300
