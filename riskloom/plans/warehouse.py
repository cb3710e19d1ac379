"""The stored risk warehouse: build, resume and refresh.

Layout below a target folder::

    <target>/<layer>/<table>/<version>/          Parquet files of one version
    <target>/<layer>/<table>/<version>.commit    what it was built from (JSON)
    <target>/builds/<run>.json                   written when a full build starts
    <target>/releases/<run>.json                 the versions that readers see

A commit record is written after a table's data is complete and its key has
been checked.  The release is written last, when every table of a build or
refresh is there, so readers see all of its tables or none.  Nothing is ever
deleted: an overwrite or a redo writes new versions next to the old ones.

Commit records name the versions that a table was built from, down to the raw
rows.  So `resume` can redo exactly what is partial, missing or of an earlier
build, and a refresh that was stopped starts again from the last release.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import DEFAULT_RULES, RiskRules, resolve_as_of
from riskloom.operators.keys import KeyViolation, check_primary_key, key_violations
from riskloom.operators.lineage import sent_if_few
from riskloom.plans import features as fe
from riskloom.plans.layers import AS_OF_TABLES, BUILD_ORDER, TABLE_INPUTS, RiskLayers, build_table
from riskloom.schemas import RAW_KEYS, TABLE_KEYS, TABLE_LAYER
from riskloom.sources import files
from riskloom.sources.raw import RawTables

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


RAW_LAYER = "raw"

#: Schemas that SQL finds the tables in, by layer.
SQL_SCHEMAS = {RAW_LAYER: "public", "staging": "staging", "features": "features", "analytics": "analytics"}
PUBLISHED = "published"  #: marks a warehouse whose tables SQL can name


class WarehouseExists(RuntimeError):
    """The target already holds committed tables and overwrite was not asked."""


@dataclass(frozen=True)
class Commit:
    table: str
    version: str
    rows: int
    inputs: dict
    as_of: str


class Warehouse:
    """A versioned, commit-marked set of warehouse tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, rules: RiskRules = DEFAULT_RULES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules
        self._own: dict[str, list[str]] = {}  # versions of the run in progress

    # -- storage -----------------------------------------------------------
    def _dir(self, table: str) -> str:
        return f"{self.root}/{TABLE_LAYER.get(table, RAW_LAYER)}/{table}"

    def _last_release(self) -> dict:
        names = files.list_names(self.spark, f"{self.root}/releases")
        return files.read_json(self.spark, f"{self.root}/releases/{names[-1]}") if names else {"tables": {}, "asked": []}

    def released(self) -> dict[str, list[str]]:
        """The versions that make up each table, as of the last release."""
        return self._last_release()["tables"]

    @contextmanager
    def _release(self, asked: tuple[str, ...] | None = None) -> Iterator[None]:
        """Release the tables stored inside together, unless it fails.

        `asked` are those the run is for, by default all.  The others are
        steps on the way: readers see them only if they had no such table.
        """
        self._own = {}
        try:
            yield
            last, asked = self._last_release(), asked or tuple(self._own)
            new = {t: v for t, v in self._own.items() if t in asked or t not in last["tables"]}
            release = {"tables": last["tables"] | new, "asked": sorted({*last["asked"], *asked})}
            files.write_json(self.spark, f"{self.root}/releases/{files.new_run_id()}.json", release)
        finally:
            self._own = {}
        if files.exists(self.spark, f"{self.root}/{PUBLISHED}"):
            self.publish()

    def _versions(self, table: str) -> list[str]:
        return self._own.get(table) or self.released().get(table, [])

    def _commit(self, table: str, version: str) -> Commit:
        rec = files.read_json(self.spark, f"{self._dir(table)}/{version}.commit")
        return Commit(rec["table"], rec["version"], int(rec["rows"]), rec["inputs"], rec["as_of"])

    def commit_of(self, table: str) -> Commit | None:
        """The record of the version that readers see."""
        versions = self._versions(table)
        return self._commit(table, versions[-1]) if versions else None

    def newest(self, table: str) -> Commit | None:
        """The record of the last finished version, released or not."""
        names = [n for n in files.list_names(self.spark, self._dir(table)) if n.endswith(".commit")]
        return self._commit(table, names[-1].removesuffix(".commit")) if names else None

    def status(self, table: str) -> str:
        """'finished', 'partial' (uncommitted data only) or 'missing'."""
        names = files.list_names(self.spark, self._dir(table))
        if any(n.endswith(".commit") for n in names):
            return "finished"
        return "partial" if names else "missing"

    def read(self, table: str) -> DataFrame:
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"{table} has no released version under {self.root}")
        return self.spark.read.parquet(*(f"{self._dir(table)}/{v}" for v in versions))

    def layers(self, as_of: _dt.date | None = None) -> RiskLayers:
        """The stored tables as `RiskLayers`, without those of another run date if one is given."""
        commits = {t: self.commit_of(t) for t in BUILD_ORDER}
        fits = [t for t, c in commits.items() if c and (as_of is None or t not in AS_OF_TABLES or c.as_of == str(as_of))]
        raw = RawTables(*(partial(self.read, t) for t in RAW_KEYS))
        return RiskLayers(raw, as_of, self.rules, {t: self.read(t) for t in fits})

    def store(self, table: str, df: DataFrame, inputs: dict, as_of: _dt.date, check_key: bool) -> Commit:
        """Write a new version, check its key, then commit it."""
        version = files.new_run_id()
        path = f"{self._dir(table)}/{version}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        stored = self.spark.read.parquet(path)
        if check_key:
            check_primary_key(stored, TABLE_KEYS[table], table)
        rows = stored.count()
        rec = {"table": table, "version": version, "rows": rows, "inputs": inputs, "as_of": str(as_of)}
        files.write_json(self.spark, f"{path}.commit", rec)
        self._own[table] = [version]
        return Commit(table, version, rows, inputs, str(as_of))

    def store_raw(self, table: str, df: DataFrame, overwrite: bool = False) -> DataFrame:
        """Store a raw table as read (no cleaning, repeats kept); return it."""
        if table not in RAW_KEYS:
            raise KeyError(f"unknown raw table {table}")
        return self.store_single(table, df, overwrite)

    def store_single(self, table: str, df: DataFrame, overwrite: bool = False) -> DataFrame:
        """Store a table that isn't part of the build; return it."""
        if not overwrite and self.commit_of(table) is not None:
            raise WarehouseExists(f"{self.root} already holds {table}; pass overwrite=True")
        with self._release():
            self.store(table, df, {"source": "files"}, _run_date(self.spark, None), check_key=False)
        return self.read(table)

    # -- raw rows kept for refreshes ------------------------------------------
    def _start(self, raw: RawTables, as_of: _dt.date) -> None:
        """Begin a full build: keep the raw rows it is made from."""
        run = files.new_run_id()
        files.write_json(self.spark, f"{self.root}/builds/{run}.json", {"as_of": as_of})
        for name, df in raw.by_name().items():
            self.store(name, df, {"build": run, "origin": raw.origin(name)}, as_of, check_key=False)

    def _continue(self) -> bool:
        """Take up the raw rows of the last full build, if it stored them all and nothing landed since."""
        builds = files.list_names(self.spark, f"{self.root}/builds")
        kept = {t: self.newest(t) for t in RAW_KEYS}
        if not builds or any(c is None or f"{c.inputs.get('build')}.json" != builds[-1] for c in kept.values()):
            return False
        self._own |= {t: [c.version] for t, c in kept.items()}
        return True

    def _stored_raw(self) -> tuple[RawTables, dict[str, str]]:
        return RawTables(*map(self.read, RAW_KEYS)), {t: self._versions(t)[-1] for t in RAW_KEYS}

    def summary(self, tables: tuple[str, ...] = BUILD_ORDER) -> DataFrame:
        rows = []
        for t in tables:
            c = self.commit_of(t)
            if c is not None:
                rows.append((TABLE_LAYER[t], t, c.rows))
        return self.spark.createDataFrame(rows, SUMMARY_SCHEMA)

    # -- SQL -----------------------------------------------------------------
    def publish(self) -> dict[str, str]:
        """Let SQL read the raw and all built tables as schema.table; return these names by table.

        They are views over the released versions.  Every later release of this
        warehouse moves them on to its own.
        """
        missing = [t for t in (*RAW_KEYS, *BUILD_ORDER) if not self._versions(t)]
        if missing:
            raise FileNotFoundError(f"{self.root} has no {', '.join(missing)}; build the whole warehouse first")
        names = {t: f"{SQL_SCHEMAS[TABLE_LAYER.get(t, RAW_LAYER)]}.{t}" for t in (*RAW_KEYS, *BUILD_ORDER)}
        for schema in SQL_SCHEMAS.values():
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for t, name in names.items():
            parts = [f"SELECT * FROM parquet.`{self._dir(t)}/{v}`" for v in self._versions(t)]
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")
        if not files.exists(self.spark, f"{self.root}/{PUBLISHED}"):
            files.write_text(self.spark, f"{self.root}/{PUBLISHED}", "")
        return names

    # -- building ----------------------------------------------------------
    def _inputs(self, table: str, raw: RawTables, versions: dict) -> tuple[dict, dict]:
        frames, used = {}, {}
        for name in TABLE_INPUTS[table]:
            if name in RAW_KEYS:
                frames[name] = raw.table(name)
                used[name] = versions[name]
            else:
                frames[name] = self.read(name)
                used[name] = versions[name]
        return frames, used

    def _merchants(self) -> DataFrame:
        """Merchant features for the fact, whose wide rows needn't move for a broadcast table."""
        return sent_if_few(self.read("fe_merchants"), self.commit_of("fe_merchants").rows)

    def _build(self, table: str, raw: RawTables, as_of: _dt.date, versions: dict) -> Commit:
        frames, used = self._inputs(table, raw, versions)
        if table == "fact_transactions":
            frames["fe_merchants"] = self._merchants()
        df = build_table(table, frames, as_of, self.rules)
        check = TABLE_LAYER[table] == "analytics"
        return self.store(table, df, used, as_of, check_key=check)

    def build(
        self,
        raw: RawTables,
        as_of: _dt.date | str | None = None,
        overwrite: bool = False,
        strict: bool = False,
        tables: tuple[str, ...] = BUILD_ORDER,
    ) -> DataFrame:
        """Build `tables` from raw; fail if an earlier run was for any of them and `overwrite` isn't set.

        What they need is built too, unless the target has it from the same raw
        rows and, where that matters, for the same run date.  A table that was not
        asked for and has other rows stays as it is for readers.  Only a build of
        all tables keeps the raw rows, from which a refresh re-stages keys.
        """
        as_of = _run_date(self.spark, as_of)
        if strict:
            check_raw_keys_strict(raw)
        if not overwrite:
            existing = [t for t in tables if t in self._last_release()["asked"]]
            if existing:
                raise WarehouseExists(f"{self.root} already holds {', '.join(existing)}; pass overwrite=True")
        needed = _closure(tables)
        whole = set(tables) == set(BUILD_ORDER)
        with self._release((*tables, *RAW_KEYS) if whole else tables):
            if whole:
                self._start(raw, as_of)
                raw, versions = self._stored_raw()
            else:
                versions = self._raw_versions(raw, needed)
            for t in BUILD_ORDER:
                if t in needed:
                    done = None if overwrite and t in tables else self.commit_of(t)
                    if not _made_from(done, versions, as_of):
                        done = self._build(t, raw, as_of, versions)
                    self._own[t] = [done.version]
                    versions[t] = done.version
        return self.summary(tuple(t for t in BUILD_ORDER if t in needed))

    def _raw_versions(self, raw: RawTables, needed: set[str]) -> dict[str, str]:
        """For each raw table in use: its stored version if that has the same rows, else what it was read from."""
        versions = {}
        for name in {i for t in needed for i in TABLE_INPUTS[t] if i in RAW_KEYS}:
            kept, origin = self._versions(name), raw.origin(name)
            same = len(kept) == 1 and self._commit(name, kept[0]).inputs.get("origin") == origin
            versions[name] = kept[0] if same else origin
        return versions

    # -- incremental refresh ---------------------------------------------------
    def refresh(self, batch: RawTables, as_of: _dt.date | str | None = None) -> DataFrame:
        """Merge newly landed raw rows into a built warehouse by key.

        Only the batch's keys are re-staged (from every raw row of those keys,
        so the staging ranking decides as in a full build); features are
        re-derived for the customers, devices, merchants and transactions the
        batch touches, and for every customer when the activity window's
        anchor or the run date moves; the fact is rewritten for the affected
        transactions.  Each table is stored as a new checked version, and all
        are released together, so the result equals a full build over all raw
        rows.  A refresh that was stopped is simply run again.
        """
        with self._release():
            self._refresh(batch, _run_date(self.spark, as_of))
        return self.summary()

    def _refresh(self, batch: RawTables, as_of: _dt.date) -> None:
        old = {t: self.read(t) for t in BUILD_ORDER}
        old_as_of = self.commit_of("fe_customers").as_of
        for t, df in batch.by_name().items():
            before = self._versions(t)
            self.store(t, df, {"batch": True}, as_of, check_key=False)
            self._own[t] = before + self._own[t]
        raw_all = {t: self.read(t) for t in RAW_KEYS}
        r = self.rules
        new: dict[str, DataFrame] = {}

        # Staging: replace every key the batch holds with its re-ranked row.
        batch_keys = {}
        for stg_table, raw_table in (
            ("stg_customers", "raw_customers"), ("stg_devices", "raw_devices"),
            ("stg_merchants", "raw_merchants"), ("stg_transactions", "raw_transactions"),
        ):
            key = RAW_KEYS[raw_table]
            keys = batch.by_name()[raw_table].select(key).distinct()
            batch_keys[raw_table] = keys
            restaged = build_table(stg_table, {raw_table: raw_all[raw_table].join(keys, key, "left_semi")}, as_of, r)
            new[stg_table] = _replace(old[stg_table], restaged, key, keys)
            self._store_version(stg_table, new[stg_table], as_of)
            new[stg_table] = self.read(stg_table)

        # What the changed transactions belonged to, before and after.
        tx_old, tx_new = old["stg_transactions"], new["stg_transactions"]
        changed = batch_keys["raw_transactions"]
        touched = tx_old.join(changed, "transaction_id", "left_semi").unionByName(
            tx_new.join(changed, "transaction_id", "left_semi")
        )
        customers = touched.select("customer_id").distinct()
        devices = touched.where(F.col("device_id").isNotNull()).select("device_id").unionByName(
            batch_keys["raw_devices"]).distinct()
        merchants = touched.where(F.col("merchant_id").isNotNull()).select("merchant_id").unionByName(
            batch_keys["raw_merchants"]).distinct()

        # Per-transaction signals of every touched customer (NULL is a group).
        cust_rows = _null_safe_semi(tx_new, customers, "customer_id")
        fe_tx = build_table("fe_transactions", {"stg_transactions": cust_rows}, as_of, r)
        redo_tx = fe_tx.select("transaction_id").unionByName(changed).distinct()
        self._store_version("fe_transactions", _replace(old["fe_transactions"], fe_tx, "transaction_id", redo_tx), as_of)

        # Customer features: all of them when the run date moved, else those with rows in the
        # batch or between the starts of the old and the new activity window.
        all_customers = old_as_of != str(as_of)
        start_old, start = (_window_start(tx, r) for tx in (tx_old, tx_new))
        moved = F.col("txn_timestamp").between(F.least(start_old, start), F.greatest(start_old, start))
        customers = customers.unionByName(tx_new.where(moved).select("customer_id")).distinct()
        if all_customers:
            fe_c = fe.customer_features(new["stg_customers"], tx_new, as_of, r, start)
            self._store_version("fe_customers", fe_c, as_of)
        else:
            ids = customers.where(F.col("customer_id").isNotNull()).unionByName(batch_keys["raw_customers"]).distinct()
            fe_c = fe.customer_features(
                new["stg_customers"].join(ids, "customer_id", "left_semi"),
                tx_new.join(ids, "customer_id", "left_semi"), as_of, r, start,
            )
            self._store_version("fe_customers", _replace(old["fe_customers"], fe_c, "customer_id", ids), as_of)
        fe_d = fe.device_features(
            new["stg_devices"].join(devices, "device_id", "left_semi"), tx_new.join(devices, "device_id", "left_semi"), r
        )
        self._store_version("fe_devices", _replace(old["fe_devices"], fe_d, "device_id", devices), as_of)
        fe_m = fe.merchant_features(
            new["stg_merchants"].join(merchants, "merchant_id", "left_semi"),
            tx_new.join(merchants, "merchant_id", "left_semi"), r,
        )
        self._store_version("fe_merchants", _replace(old["fe_merchants"], fe_m, "merchant_id", merchants), as_of)
        for entity in ("customers", "devices", "merchants"):
            self._store_version(f"dim_{entity}", self.read(f"fe_{entity}"), as_of)

        # Fact rows of every transaction whose own or entity features changed.
        fe_tx_all = self.read("fe_transactions")
        inputs = {t: self.read(t) for t in ("fe_transactions", "fe_customers", "fe_devices")} | {"fe_merchants": self._merchants()}
        if all_customers:
            fact = build_table("fact_transactions", inputs, as_of, r)
        else:
            ids = customers.where(F.col("customer_id").isNotNull()).unionByName(batch_keys["raw_customers"]).distinct()
            hit = (
                fe_tx_all.join(ids, "customer_id", "left_semi").select("transaction_id")
                .unionByName(fe_tx_all.join(devices, "device_id", "left_semi").select("transaction_id"))
                .unionByName(fe_tx_all.join(merchants, "merchant_id", "left_semi").select("transaction_id"))
                .unionByName(redo_tx)
                .distinct()
            )
            inputs["fe_transactions"] = fe_tx_all.join(hit, "transaction_id", "left_semi")
            rows = build_table("fact_transactions", inputs, as_of, r)
            fact = _replace(old["fact_transactions"], rows, "transaction_id", hit)
        self._store_version("fact_transactions", fact, as_of)

    def _store_version(self, table: str, df: DataFrame, as_of: _dt.date) -> None:
        self.store(table, df, {"refresh": True}, as_of, check_key=TABLE_LAYER[table] == "analytics")

    def resume(self, raw: RawTables, as_of: _dt.date | str | None = None) -> DataFrame:
        """Complete a stopped build: keep its finished tables, redo partial,
        missing and stale ones, then check keys.

        It goes on with the raw rows that the build stored.  `raw` is used if
        it was stopped before it had them all.
        """
        as_of = _run_date(self.spark, as_of)
        with self._release():
            if not self._continue():
                self._start(raw, as_of)
            raw, versions = self._stored_raw()
            for t in BUILD_ORDER:
                c = self.newest(t)
                if _made_from(c, versions, as_of):
                    self._own[t] = [c.version]
                else:
                    c = self._build(t, raw, as_of, versions)
                versions[t] = c.version
            for t in LAYER_ANALYTICS:
                check_primary_key(self.read(t), TABLE_KEYS[t], t)
        return self.summary()


LAYER_ANALYTICS = ("dim_customers", "dim_devices", "dim_merchants", "fact_transactions")


def _made_from(commit: Commit | None, versions: dict[str, str], as_of: _dt.date) -> bool:
    """Whether a stored table has these inputs and, if its rows depend on it, this run date."""
    if commit is None or any(commit.inputs.get(i) != versions[i] for i in TABLE_INPUTS[commit.table]):
        return False
    return commit.table not in AS_OF_TABLES or commit.as_of == str(as_of)


def _replace(old: DataFrame, rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """`old` with every row whose key is in `keys` replaced by `rows`."""
    return old.join(keys.select(key).distinct(), key, "left_anti").unionByName(rows.select(*old.columns))


def _window_start(tx: DataFrame, rules: RiskRules) -> Column:
    """The start of the activity window as a fixed value. It passes as text, which no time zone shifts."""
    start = tx.select(fe.activity_window_start(tx, rules).cast("string")).limit(1).collect()
    return F.lit(start[0][0] if start else None).cast("timestamp_ntz")


def _null_safe_semi(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    k = keys.select(F.col(key).alias("_k")).distinct()
    return df.join(k, df[key].eqNullSafe(k["_k"]), "left_semi")


def _closure(tables: tuple[str, ...]) -> set[str]:
    out: set[str] = set()
    stack = list(tables)
    while stack:
        t = stack.pop()
        if t in out or t not in TABLE_INPUTS:
            continue
        out.add(t)
        stack.extend(TABLE_INPUTS[t])
    return out


def _run_date(spark: SparkSession, as_of) -> _dt.date:
    d = resolve_as_of(as_of)
    if d is None:
        d = spark.range(1).select(F.current_date()).first()[0]
    return d


def check_raw_keys_strict(raw: RawTables) -> None:
    """Strict mode: reject raw tables with NULL or repeated keys."""
    for name, df in raw.by_name().items():
        bad = key_violations(df, RAW_KEYS[name]).limit(1).collect()
        if bad:
            raise KeyViolation(f"{name}: primary key {RAW_KEYS[name]} is NULL or repeated")
