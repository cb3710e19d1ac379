"""Whether high-risk merchants do worse than low-risk ones beyond what chance explains.

The merchants of each class are redrawn with replacement, as many as it has, many
times over.  Merchants lie in chunks of a bounded size.  How many draws fall on each chunk
follows from the chunks' sizes and the seed alone, so every task finds its own
number without asking the others, and only sums by redraw leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import safe_ratio, validated_risk_category
from riskloom.functions.text import trim_spaces
from riskloom.operators.lineage import materialize

MEASURES = ("failed_txn_ratio", "high_value_txn_ratio", "fraud_ratio")
REDRAWS = 4000
CHUNK_MERCHANTS = 20_000  #: about
_EXACT = "decimal(38,15)"  #: sums don't depend on their order


def disputed_classes(raw_merchants: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Ids of merchants whose raw rows give different risk classes."""
    risk = validated_risk_category(trim_spaces("risk_category"), rules)
    return raw_merchants.groupBy("merchant_id").agg(F.min(risk).alias("a"), F.max(risk).alias("b")).where("a != b").select("merchant_id")


def merchant_measures(merchants: DataFrame, flagged_tx: DataFrame, raw_merchants: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """(merchant_id, risk_bucket, the measures) of merchants with an undisputed high or low class.

    `flagged_tx` are staged transactions with is_fraud.
    """
    frauds = flagged_tx.where("merchant_id IS NOT NULL").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_fraud").alias("frauds")
    )
    classes = [rules.high_risk_label, rules.low_risk_label]
    stated = merchants.where(F.col("risk_bucket").isin(classes)).join(disputed_classes(raw_merchants, rules), "merchant_id", "left_anti")
    joined = stated.join(frauds, "merchant_id", "left").withColumn("fraud_ratio", safe_ratio("frauds", "n"))
    return joined.select("merchant_id", "risk_bucket", *(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES))


def _redrawn_sums(rows: DataFrame, seed: int, redraws: int) -> DataFrame:
    """(risk_bucket, redraw, the measures' sums) of each chunk's share of every redraw."""
    chunks = rows.count() // CHUNK_MERCHANTS + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("merchant_id"), F.lit(chunks)).cast("int"))
    sizes: dict[str, np.ndarray] = {}
    for r in rows.groupBy("risk_bucket", "chunk").count().collect():  # one row for some 20,000 merchants
        sizes.setdefault(r["risk_bucket"], np.zeros(chunks, np.int64))[r["chunk"]] = r["count"]

    def redraw(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        risk, chunk = key
        of, label = sizes[risk], sum(risk.encode())
        draws = np.random.default_rng([seed, label]).multinomial(of.sum(), of / of.sum(), redraws)[:, chunk]
        values = own.sort_values("merchant_id")[list(MEASURES)].to_numpy()
        rng = np.random.default_rng([seed, label, chunk])
        sums = np.array([values[rng.integers(0, len(values), n)].sum(axis=0) for n in draws])
        return pd.DataFrame(sums, columns=list(MEASURES)).assign(risk_bucket=risk, redraw=np.arange(redraws))

    schema = "risk_bucket string, redraw int, " + ", ".join(f"{m} double" for m in MEASURES)
    return rows.groupBy("risk_bucket", "chunk").applyInPandas(redraw, schema)


def risk_class_gap_intervals(measures: DataFrame, seed: int = 1, redraws: int = REDRAWS, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """For each measure the means of both classes, their gap, and the gap's 95% interval.

    An empty class has no mean, and then there is no gap.
    """
    rows = materialize(measures, "risk-gap-merchants")
    high, low = (F.col("risk_bucket") == c for c in (rules.high_risk_label, rules.low_risk_label))
    long = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast(_EXACT).alias("x")) for m in MEASURES))).alias("m")
    sums = [F.coalesce(F.sum(F.when(c, F.col("x"))), F.lit(0)).cast("double").alias(f"{n}_sum") for c, n in ((high, "high"), (low, "low"))]
    names = rows.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    stated = rows.select("risk_bucket", long).select("risk_bucket", "m.*").groupBy("measure").agg(
        F.count_if(high).alias("high_merchants"), F.count_if(low).alias("low_merchants"), *sums
    )
    stated = names.join(stated, "measure", "left").fillna(0)
    gap = F.try_divide("high_sum", "high_merchants") - F.try_divide("low_sum", "low_merchants")
    redrawn = _redrawn_sums(rows, seed, redraws).select("risk_bucket", "redraw", long).select("risk_bucket", "redraw", "m.*")
    redrawn = redrawn.groupBy("measure", "redraw").agg(*sums).join(stated.select("measure", "high_merchants", "low_merchants"), "measure")
    bounds = redrawn.groupBy("measure").agg(F.percentile(gap, F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    return stated.join(bounds, "measure", "left").select(
        "measure", "high_merchants", "low_merchants",
        F.try_divide("high_sum", "high_merchants").alias("high_mean"), F.try_divide("low_sum", "low_merchants").alias("low_mean"),
        gap.alias("gap"), F.col("bounds")[0].alias("gap_low"), F.col("bounds")[1].alias("gap_high"),
    )
