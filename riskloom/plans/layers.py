"""The twelve derived tables and how each is built from its inputs.

`build_table` is the single place that knows which builder makes which table;
`RiskLayers` composes them lazily in memory (one Spark plan per query, with
shared sub-plans reused by Catalyst), and the stored `Warehouse` composes
them over tables it has written.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.plans import features as fe
from riskloom.plans import staging as stg
from riskloom.schemas import RAW_KEYS, LAYERS, TABLE_LAYER
from riskloom.sources.raw import RawTables

TABLE_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_customers": ("raw_customers",),
    "stg_devices": ("raw_devices",),
    "stg_merchants": ("raw_merchants",),
    "stg_transactions": ("raw_transactions",),
    "fe_customers": ("stg_customers", "stg_transactions"),
    "fe_devices": ("stg_devices", "stg_transactions"),
    "fe_merchants": ("stg_merchants", "stg_transactions"),
    "fe_transactions": ("stg_transactions",),
    "dim_customers": ("fe_customers",),
    "dim_devices": ("fe_devices",),
    "dim_merchants": ("fe_merchants",),
    "fact_transactions": ("fe_transactions", "fe_customers", "fe_devices", "fe_merchants"),
}

# Tables whose contents depend on the run date.
AS_OF_TABLES = frozenset({"fe_customers", "dim_customers", "fact_transactions"})

BUILD_ORDER: tuple[str, ...] = tuple(t for layer in LAYERS.values() for t in layer)


def build_table(
    name: str, inputs: dict[str, DataFrame], as_of: _dt.date | None = None, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Build derived table `name` from its input tables (see TABLE_INPUTS)."""
    i = inputs
    if name == "stg_customers":
        return stg.stage_customers(i["raw_customers"], rules)
    if name == "stg_devices":
        return stg.stage_devices(i["raw_devices"])
    if name == "stg_merchants":
        return stg.stage_merchants(i["raw_merchants"], rules)
    if name == "stg_transactions":
        return stg.stage_transactions(i["raw_transactions"], rules)
    if name == "fe_customers":
        return fe.customer_features(i["stg_customers"], i["stg_transactions"], as_of, rules)
    if name == "fe_devices":
        return fe.device_features(i["stg_devices"], i["stg_transactions"], rules)
    if name == "fe_merchants":
        return fe.merchant_features(i["stg_merchants"], i["stg_transactions"], rules)
    if name == "fe_transactions":
        return fe.transaction_features(i["stg_transactions"], rules)
    if name.startswith("dim_"):
        return i["fe_" + name[len("dim_"):]]
    if name == "fact_transactions":
        return fe.fact_transactions(
            i["fe_transactions"], i["fe_customers"], i["fe_devices"], i["fe_merchants"], rules
        )
    raise KeyError(f"unknown table {name}")


class RiskLayers:
    """All derived tables of one raw load, built lazily as DataFrames.

    `stored` gives tables that exist already, by name; only the others are derived.
    """

    def __init__(
        self, raw: RawTables, as_of: _dt.date | None = None, rules: RiskRules = DEFAULT_RULES,
        stored: dict[str, DataFrame] | None = None,
    ):
        self.raw = raw
        self.as_of = as_of
        self.rules = rules
        self.stored = stored or {}
        self._tables: dict[str, DataFrame] = dict(self.stored)

    @classmethod
    def from_source(
        cls, spark: SparkSession, source: str, as_of: _dt.date | None = None,
        rules: RiskRules = DEFAULT_RULES, fmt: str | None = None,
    ) -> "RiskLayers":
        return cls(RawTables.load(spark, source, fmt), as_of, rules)

    def table(self, name: str) -> DataFrame:
        if name in RAW_KEYS:
            return self.raw.table(name)
        if name not in self._tables:
            inputs = {n: self.table(n) for n in TABLE_INPUTS[name]}
            self._tables[name] = build_table(name, inputs, self.as_of, self.rules)
        return self._tables[name]

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self.table("stg_customers")

    @cached_property
    def stg_devices(self) -> DataFrame:
        return self.table("stg_devices")

    @cached_property
    def stg_merchants(self) -> DataFrame:
        return self.table("stg_merchants")

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return self.table("stg_transactions")

    @cached_property
    def fe_customers(self) -> DataFrame:
        return self.table("fe_customers")

    @cached_property
    def fe_devices(self) -> DataFrame:
        return self.table("fe_devices")

    @cached_property
    def fe_merchants(self) -> DataFrame:
        return self.table("fe_merchants")

    @cached_property
    def fe_transactions(self) -> DataFrame:
        return self.table("fe_transactions")

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return self.table("fact_transactions")


def layer_of(table: str) -> str:
    return TABLE_LAYER[table]
