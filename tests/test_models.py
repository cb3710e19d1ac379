"""Learned measures: held-out quality, coverage and exact pieces."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators.lineage import TRAINING_FILE_ROWS, training_rows


def _auc_brute(scores, labels) -> float:
    """Mann-Whitney area: each positive/negative pair, ties as half."""
    s, y = np.asarray(scores, float), np.asarray(labels, int)
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_training_rows_are_read_by_enough_tasks(spark):
    n = 64 * TRAINING_FILE_ROWS
    stored = training_rows(spark.range(0, n, 1, 1), "test")
    counts = [r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == n and len(stored.inputFiles()) == 64
    assert max(counts) <= 32 * TRAINING_FILE_ROWS


def test_segments_cover_every_customer(spark, small):
    got = jobs.customer_behaviour_segments(spark, small).toPandas()
    staged = jobs.layers(spark, small).stg_customers.count()
    assert len(got) == staged and got["customer_id"].is_unique
    assert set(got["segment"]) <= set(range(5))
    # Segment 0 is the least active on average.
    means = got.groupby("segment")["transactions"].apply(lambda t: np.log1p(t).mean())
    assert means.idxmin() == 0


def test_merchant_model_scores_every_merchant(spark, small):
    got = jobs.merchant_risk_model(spark, small).toPandas()
    assert len(got) == jobs.layers(spark, small).stg_merchants.count()
    assert got["high_risk_score"].between(0, 1).all()
    labelled = got["validated_risk_category"].isin(["High", "Low"])
    assert got.loc[labelled, "agrees_with_stated"].notna().all()


def test_anomaly_amount_deviation_matches_customer_history(spark, small):
    got = jobs.transaction_anomaly_scores(spark, small).toPandas()
    fe = jobs.layers(spark, small).fe_transactions.toPandas()
    assert len(got) == len(fe)
    fe["la"] = np.sign(fe["amount"].astype(float)) * np.log1p(fe["amount"].astype(float).abs())
    stats = fe.dropna(subset=["customer_id"]).groupby("customer_id")["la"].agg(["count", "mean", lambda v: v.std(ddof=0)])
    stats.columns = ["n", "mean", "std"]
    merged = got.merge(fe[["transaction_id", "la"]], on="transaction_id").merge(
        stats, left_on="customer_id", right_index=True, how="left"
    )
    ok = (merged["n"] >= 5) & (merged["std"] > 0) & merged["la"].notna()
    want = (merged.loc[ok, "la"] - merged.loc[ok, "mean"]).abs() / merged.loc[ok, "std"]
    assert np.allclose(merged.loc[ok, "amount_z_customer"], want)
    assert (merged.loc[merged["n"].fillna(0) < 5, "amount_z_customer"] == 0).all()
