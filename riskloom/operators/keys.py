"""Primary-key checks: a key must be non-NULL and held by one row only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A table holds NULL or repeated key values."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per violating key value: NULL keys and keys held by 2+ rows.

    Returns (`key`, row_count).  The count is a partial-then-final
    aggregate, so even a key held by a third of all rows adds one row per
    input partition to the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def key_summary(df: DataFrame, key: str) -> DataFrame:
    """One row: row_count, null_keys, repeated_keys (values held by 2+ rows)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
    )


def check_primary_key(df: DataFrame, key: str, table_name: str = "table") -> None:
    """Raise KeyViolation if `key` is NULL or repeated anywhere in `df`."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]!r} x{r['row_count']}" for r in bad)
        raise KeyViolation(f"{table_name}: primary key {key} is NULL or repeated ({sample})")
