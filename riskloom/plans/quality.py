"""Data-quality audits of the raw and published tables.

Every audit is an aggregation whose output is bounded by the number of
tables, columns or violating keys; no audit collects table rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import is_blank
from riskloom.operators.keys import key_summary
from riskloom.schemas import RAW_KEYS, RAW_SCHEMAS, TABLE_KEYS, TABLE_LAYER


def _count():
    return F.count(F.lit(1))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_as_text(c) -> F.Column:
    """A key as text: integers in plain decimal digits, strings unchanged."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def raw_key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, row_count) for NULL and repeated raw keys."""
    frames = []
    for name, df in raw.items():
        key = RAW_KEYS[name]
        counts = df.groupBy(key).agg(_count().alias("row_count"))
        bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
        frames.append(bad.select(F.lit(name).alias("table_name"), key_as_text(key).alias("key_value"), "row_count"))
    return _union_all(frames)


def dedup_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, exact copies and conflicting rows removed."""
    frames = []
    for name, df in raw.items():
        key = RAW_KEYS[name]
        # One row per distinct whole row, with its multiplicity; a second,
        # bounded aggregate then gives all counts at once.
        per_row = df.groupBy(*df.columns).agg(_count().alias("_n"))
        per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_rows"), _count().alias("_variants"))
        totals = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_rows"),
            F.count(key).alias("distinct_keys"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("_distinct_rows"),
        )
        frames.append(
            totals.select(
                F.lit(name).alias("table_name"),
                "raw_rows",
                F.col("distinct_keys").cast("long").alias("distinct_keys"),
                (F.col("raw_rows") - F.col("_distinct_rows")).alias("exact_copies_removed"),
                (F.col("_distinct_rows") - F.col("distinct_keys")).alias("conflicting_rows_removed"),
            )
        )
    return _union_all(frames)


def raw_null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs, blank texts and distinct values.

    Columns are unpivoted to (column_name, value as text) and counted per
    value with map-side partial aggregation, so a column with few values
    (or one hot value) shuffles only one row per value and map task.
    """
    frames = []
    for name, df in raw.items():
        schema = RAW_SCHEMAS[name]
        text_cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        cols = [f.name for f in schema.fields]
        long = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in cols
                    ]
                )
            ).alias("_cv")
        ).select("_cv.column_name", "_cv.value")
        per_value = long.groupBy("column_name", "value").agg(_count().alias("_n"))
        blank = F.col("column_name").isin(*text_cols) & is_blank("value") if text_cols else F.lit(False)
        g = per_value.groupBy("column_name").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_values"),
            F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).cast("long").alias("blank_values"),
            F.count("value").cast("long").alias("distinct_values"),
        )
        frames.append(g.select(F.lit(name).alias("table_name"), "column_name", "rows", "null_values",
                               "blank_values", "distinct_values"))
    return _union_all(frames)


def analytics_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, null_keys, repeated_keys) for each given table."""
    frames = [
        key_summary(df, TABLE_KEYS[name]).select(
            F.lit(name).alias("table_name"), "row_count", "null_keys", "repeated_keys"
        )
        for name, df in tables.items()
    ]
    return _union_all(frames)


def orphan_references(
    tx: DataFrame, customers: DataFrame, devices: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Per reference kind: transactions, NULL references, unknown references.

    Transactions are first counted per reference value (partial aggregation
    collapses hot customers, devices and merchants), so the join to the
    entity keys carries one row per distinct value.
    """
    frames = []
    for kind, col, entity in (
        ("customer", "customer_id", customers),
        ("device", "device_id", devices),
        ("merchant", "merchant_id", merchants),
    ):
        per_value = tx.groupBy(col).agg(_count().alias("_n"))
        known = entity.select(col, F.lit(True).alias("_known")).distinct()
        j = per_value.join(known, col, "left")
        unknown = F.col(col).isNotNull() & F.col("_known").isNull()
        g = j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("transactions"),
            F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_refs"),
            F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("long").alias("unknown_refs"),
            F.count_if(unknown).cast("long").alias("distinct_unknown_keys"),
        )
        frames.append(g.select(F.lit(kind).alias("reference"), "transactions", "null_refs", "unknown_refs",
                               "distinct_unknown_keys"))
    return _union_all(frames)


def _as_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json")


def preview_layers(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to `n` rows of each table as (layer, table_name, row_json); raw tables are of the layer 'public'."""
    return _union_all([
        df.limit(n).select(F.lit(TABLE_LAYER.get(name, "public")).alias("layer"), F.lit(name).alias("table_name"), _as_json(df))
        for name, df in tables.items()
    ])


def preview_rows(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to `n` rows of each table as (table_name, entity_key, row_json)."""
    frames = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        frames.append(
            df.limit(n).select(
                F.lit(name).alias("table_name"),
                key_as_text(key).alias("entity_key"),
                _as_json(df),
            )
        )
    return _union_all(frames)


def _per_raw_table(template: str) -> str:
    parts = [template.format(table=t, key=k) for t, k in RAW_KEYS.items()]
    return "\nUNION ALL\n".join(parts)


# Plain SQL over the four raw tables (registered under their names) that
# states what `raw_key_violations` returns; used to test it.
RAW_KEY_VIOLATIONS_SQL = _per_raw_table(
    "SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, COUNT(*) AS row_count\n"
    "FROM {table} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
)

# Plain SQL stating what `dedup_audit` returns; used to test it.
DEDUP_AUDIT_SQL = _per_raw_table(
    "SELECT '{table}' AS table_name, a.raw_rows, a.distinct_keys,\n"
    "  a.raw_rows - d.distinct_rows AS exact_copies_removed,\n"
    "  d.distinct_rows - a.distinct_keys AS conflicting_rows_removed\n"
    "FROM (SELECT COUNT(*) AS raw_rows, COUNT(DISTINCT {key}) AS distinct_keys FROM {table}) a,\n"
    "     (SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table})) d"
)

# Blank text for the SQL below: empty or only whitespace (ASCII controls,
# Unicode separators, NEL and the information separators).
_BLANK_RE2 = r"[\t\n\x{0B}\f\r \p{Z}\x{85}\x{1C}-\x{1F}]*"


def _null_profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            is_text = isinstance(f.dataType, T.StringType)
            blank = (
                f"COUNT(*) FILTER (WHERE regexp_full_match({f.name}, '{_BLANK_RE2}'))" if is_text else "0"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS rows,\n"
                f"  COUNT(*) - COUNT({f.name}) AS null_values, {blank} AS blank_values,\n"
                f"  COUNT(DISTINCT {f.name}) AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Plain SQL stating what `raw_null_profile` returns; used to test it.
RAW_NULL_PROFILE_SQL = _null_profile_sql()
