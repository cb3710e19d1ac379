"""Merchants that are probably one trader listed under several ids.

Two names of one state are alike if at most a tenth of the longer one's
characters differ.  Comparing all names of a state would grow with their
square, so names meet on equal pieces instead.  A name that may have d
differences is cut into d + 1 pieces, and at least one of them stands unchanged
in every name like it.  Piece i moves by at most i characters, seen from the start,
and by at most d - i, seen from the end: otherwise an earlier or a later piece is
unchanged too.  So a few pieces of each name are looked up, and no pair is missed.

Equal names count once.  All their merchants are linked to the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import validated_risk_category
from riskloom.functions.text import trim_spaces
from riskloom.operators.graph import connected_components
from riskloom.operators.lineage import materialize

#: Names are alike up to one difference in so many characters of the longer one.
CHARS_PER_DIFFERENCE = 10
_BLOCK = ["state", "longer", "piece", "chars"]


def _letters(c: str) -> Column:
    """Lower-case letters and digits only; NULL if there are none."""
    kept = F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")
    return F.when(kept != "", kept)


def _pieces(names: DataFrame) -> DataFrame:
    """`names` (with `longer`, a length) once for each piece of a name of that length: its number, start and length."""
    n, d, i = F.col("longer"), F.col("differences"), F.col("piece")
    cut = names.withColumn("differences", F.floor(n / CHARS_PER_DIFFERENCE).cast("int"))
    cut = cut.withColumn("piece", F.explode(F.sequence(F.lit(0), d)))
    start = F.floor(i * n / (d + 1)).cast("int")
    return cut.withColumn("start", start).withColumn("size", F.floor((i + 1) * n / (d + 1)).cast("int") - start)


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs (first, other_first) of different rows of `names` (state, name, first) whose names are alike.

    Rows are distinct by state and name; neither is NULL or empty.
    """
    length, at = F.length("name"), F.col("at")
    longer = _pieces(names.withColumn("longer", length)).select(
        "state", "longer", "piece", F.expr("substring(name, start + 1, size)").alias("chars"),
        F.col("name").alias("long_name"), F.col("first").alias("other_first"), "differences",
    )
    # The longest name that this one can be like: a tenth of it may be missing here.
    most = F.floor(length * CHARS_PER_DIFFERENCE / (CHARS_PER_DIFFERENCE - 1)).cast("int")
    shorter = _pieces(names.withColumn("longer", F.explode(F.sequence(length, most))))
    missing = F.col("longer") - length
    rest = F.col("differences") - F.col("piece")
    low = F.greatest(F.lit(0), F.col("start") - F.least("piece", missing + rest))
    high = F.least(length - F.col("size"), F.col("start") + F.least(F.col("piece"), rest - missing))
    shorter = shorter.withColumn("low", low).withColumn("high", high).where("low <= high")
    shorter = shorter.withColumn("at", F.explode(F.sequence("low", "high"))).select(
        "state", "longer", "piece", F.expr("substring(name, at + 1, size)").alias("chars"), "name", "first"
    )
    met = shorter.join(longer, _BLOCK).where("name != long_name")
    return met.where(F.levenshtein("name", "long_name") <= F.col("differences")).select("first", "other_first").distinct()


def duplicate_merchants(raw: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """(merchant_id, group_id, merchants, risk_classes) of every merchant that is like another one.

    All raw rows count, so a merchant links what its different names are like.
    """
    rows = materialize(raw.select(
        "merchant_id", _letters("merchant_name").alias("name"), _letters("state").alias("state"),
        validated_risk_category(trim_spaces("risk_category"), rules).alias("risk_bucket"),
    ).distinct(), "merchant-names")
    named = rows.where("name IS NOT NULL AND state IS NOT NULL")
    names = named.groupBy("state", "name").agg(F.min("merchant_id").alias("first"))
    same = named.join(names, ["state", "name"]).select("merchant_id", "first")
    groups = connected_components(same.unionByName(alike_names(names).toDF("merchant_id", "first")))
    members = rows.join(groups.select(F.col("node").alias("merchant_id"), F.col("label").alias("group_id")), "merchant_id")
    sizes = members.groupBy("group_id").agg(
        F.count_distinct("merchant_id").alias("merchants"), F.count_distinct("risk_bucket").alias("risk_classes")
    ).where("merchants > 1")
    return members.select("merchant_id", "group_id").distinct().join(sizes, "group_id").select(
        "merchant_id", "group_id", "merchants", "risk_classes"
    )
