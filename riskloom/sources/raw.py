"""Typed reads of the four raw payment tables.

A raw source is a folder holding one dataset per table, named after the table
(`raw_transactions.parquet`, `raw_transactions.csv` or just
`raw_transactions`).  Every read applies the declared schema: Parquet columns
are cast to their declared types (a value that cannot be converted fails the
job), CSV is parsed with the declared schema in FAILFAST mode, and a NULL key
fails the job in both cases.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import RAW_FRAUD_REPORTS, RAW_KEYS, RAW_SCHEMAS
from riskloom.sources import files


_SCHEMAS = {**RAW_SCHEMAS, "raw_fraud_reports": RAW_FRAUD_REPORTS}
_KEYS = {**RAW_KEYS, "raw_fraud_reports": "report_id"}

#: Quotes inside quoted text are doubled, and an empty text is no NULL.
CSV_TEXT = {"escape": '"', "nullValue": "\u0000", "emptyValue": ""}


def _resolve(spark: SparkSession, source: str, table: str, fmt: str | None) -> tuple[str, str]:
    root = source.rstrip("/")
    candidates = [fmt] if fmt else ["parquet", "csv", "json", "orc"]
    for f in candidates:
        p = f"{root}/{table}.{f}"
        if files.exists(spark, p):
            return p, f
    p = f"{root}/{table}"
    if files.exists(spark, p):
        return p, fmt or "parquet"
    raise FileNotFoundError(f"no dataset for {table} under {source}")


def with_key_check(df: DataFrame, key: str, table: str) -> DataFrame:
    """Fail the job on a NULL key instead of passing the row on."""
    k = F.col(key)
    checked = F.when(k.isNull(), F.raise_error(F.lit(f"{table}: NULL {key}"))).otherwise(k)
    return df.select(*[checked.alias(key) if c == key else F.col(c) for c in df.columns])


def read_raw(
    spark: SparkSession, source: str, table: str, fmt: str | None = None, check_key: bool = True
) -> DataFrame:
    """Read one raw table with its declared schema and (by default) the key check.

    Audits that report NULL keys read with `check_key=False`.
    """
    schema = _SCHEMAS[table]
    path, f = _resolve(spark, source, table, fmt)
    if f == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            # Names may hold line breaks inside quoted values; such files are
            # read whole, one task per file, so land CSV as many files.
            .option("multiLine", True)
            .options(**CSV_TEXT)
            .csv(path)
        )
    elif f == "json":
        df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    else:
        df = spark.read.format(f).load(path)
        df = df.select(*[F.col(fld.name).cast(fld.dataType).alias(fld.name) for fld in schema.fields])
    return with_key_check(df, _KEYS[table], table) if check_key else df


class RawTables:
    """The four raw tables of one load, each opened when it is first used."""

    def __init__(self, *tables: DataFrame | Callable[[], DataFrame]):
        self._tables = dict(zip(RAW_KEYS, tables, strict=True))
        self._origin: Callable[[str], str] | None = None
        self._origins: dict[str, str] = {}

    @classmethod
    def load(cls, spark: SparkSession, source: str, fmt: str | None = None, check_key: bool = True) -> RawTables:
        tables = cls(*(partial(read_raw, spark, source, name, fmt, check_key) for name in RAW_KEYS))
        tables._origin = lambda name: files.fingerprint(spark, _resolve(spark, source, name, fmt)[0])
        return tables

    def origin(self, name: str) -> str:
        """What tells one table's rows from those of other loads: its files, or this load if it has none."""
        if name not in self._origins:
            self._origins[name] = self._origin(name) if self._origin else files.new_run_id()
        return self._origins[name]

    def table(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self._tables}
