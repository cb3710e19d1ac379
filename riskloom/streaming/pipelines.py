"""Streaming jobs over landed raw files.

Every job is a Structured Streaming query with its checkpoint in the target
folder, run with the available-now trigger: it processes every file landed
since the last run in micro-batches and stops, and a restart on the same
target resumes from the checkpoint.  Results that merge rows by key are kept
in `MergeLog` tables written by `foreachBatch`, so a replayed micro-batch
rewrites its own output instead of adding to it.

The transaction stream keeps the staged transactions current and, per
micro-batch, re-derives only what the batch can change:

* per-transaction signals for every customer with a new or replaced row
  (a late row changes its neighbours' 24-hour counts and switch flags);
* per-device totals for every device with a new or replaced row;
* burst alerts of every such customer from the earliest changed time on;
* per-merchant hourly windows for every (merchant, hour) with a new or
  replaced row, however late the row is.

Entities and windows that lose their last row get a tombstone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import hour_start, is_night, is_weekend
from riskloom.plans import features as fe
from riskloom.plans import staging as stg
from riskloom.plans.signals import customer_burst_alerts
from riskloom.sources import files
from riskloom.streaming.merge_log import BATCH_COL, DELETED_COL, MergeLog
from riskloom.streaming.sources import raw_stream

STAGED_TRANSACTIONS = "stg_transactions"
TRANSACTION_FEATURES = "fe_transactions"
DEVICE_ACTIVITY = "device_activity"
MERCHANT_WINDOWS = "merchant_failure_windows"
BURST_ALERTS = "customer_burst_alerts"


def _await(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


def _start(stream: DataFrame, target: str, name: str, batch_fn) -> None:
    q = (
        stream.writeStream.queryName(f"{name}-{files.new_run_id()}")
        .option("checkpointLocation", f"{target}/_checkpoints/{name}")
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of `df` whose `cols` match a row of `keys`, NULL matching NULL."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = [df[c].eqNullSafe(k[f"_k_{c}"]) for c in cols]
    return df.join(k, cond, "left_semi")


@dataclass
class TransactionStream:
    """The staged transaction table and the tables derived from it, kept
    current from a stream of raw transaction files."""

    spark: SparkSession
    target: str
    outputs: tuple[str, ...] = ()
    rules: RiskRules = DEFAULT_RULES
    compact_every: int = 50
    burst_threshold: int = 10

    def log(self, name: str) -> MergeLog:
        keys = {
            STAGED_TRANSACTIONS: ("transaction_id", "txn_timestamp"),
            TRANSACTION_FEATURES: ("transaction_id", BATCH_COL),
            DEVICE_ACTIVITY: ("device_id", BATCH_COL),
            MERCHANT_WINDOWS: (["merchant_id", "window_start"], BATCH_COL),
            BURST_ALERTS: (["customer_id", "alert_at"], BATCH_COL),
        }
        key, order = keys[name]
        return MergeLog(self.spark, f"{self.target}/{name}", key, order, self.compact_every)

    def _rows_of(self, staged: MergeLog, touched: DataFrame, cols: list[str]) -> DataFrame:
        """Current staged rows whose `cols` match `touched`.

        A transaction's versions may differ in these columns, so the current
        versions are taken first (ranking only keys merged since the last
        compaction), then filtered.
        """
        return _null_safe_semi(staged.current(), touched, cols).drop(BATCH_COL)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.log(STAGED_TRANSACTIONS)
        rows = stg.stage_transactions(batch, self.rules)
        # The batch's transactions as they stood before it (also when the
        # batch is replayed) and as they arrive: what they belonged to before
        # and after this batch is what changes.
        before = staged.current(before=batch_id) if self.outputs else None
        staged.merge(rows, batch_id)
        if not self.outputs:
            return
        touched = rows = staged.batch(batch_id)
        if before is not None:
            old = before.join(rows.select("transaction_id"), "transaction_id", "left_semi").drop(BATCH_COL)
            touched = rows.unionByName(old.select(*rows.columns))
        first = before is None
        if TRANSACTION_FEATURES in self.outputs:
            self._transaction_features(staged, touched, batch_id, first)
        if DEVICE_ACTIVITY in self.outputs:
            self._device_activity(staged, touched, batch_id)
        if MERCHANT_WINDOWS in self.outputs:
            self._merchant_windows(staged, touched, batch_id)
        if BURST_ALERTS in self.outputs:
            self._burst_alerts(staged, touched, batch_id, first)

    def _transaction_features(self, staged, touched, batch_id, first) -> None:
        """Revise the signals a batch can change, and only those.

        A row added or removed at time t changes the 24-hour counts of the
        customer's rows in [t, t + 24h] and the switch flag of the row after
        it; rows without time depend on each other and on the last timed row.
        So per touched customer, with `lo` the earliest changed time, the
        rows timed from `lo` on and the rows without time are re-emitted,
        computed over the rows from `lo` - 24h on plus the one row just
        before that (the previous device of the first re-emitted row).  A
        late row therefore costs the rows after it, not the whole history.
        The first batch is the whole history.
        """
        if first:
            out = fe.transaction_features(touched, self.rules)
            self.log(TRANSACTION_FEATURES).merge(out.withColumn(DELETED_COL, F.lit(False)), batch_id)
            return
        window = F.make_dt_interval(F.lit(0), F.lit(self.rules.burst_window_hours))
        bounds = touched.groupBy("customer_id").agg(F.min("txn_timestamp").alias("_lo"))
        rows = staged.current().drop(BATCH_COL)
        b = bounds.select(F.col("customer_id").alias("_kc"), "_lo")
        rows = rows.join(b, rows["customer_id"].eqNullSafe(b["_kc"])).drop("_kc")
        ts = F.col("txn_timestamp")
        # With no timed change (_lo NULL) only the rows without time change.
        cutoff = F.coalesce(F.col("_lo"), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
        near = ts.isNull() | (ts >= cutoff - window)
        before = rows.where(~near).groupBy("customer_id").agg(
            F.max_by("transaction_id", F.struct("txn_timestamp", "transaction_id")).alias("transaction_id")
        )
        context = rows.where(near).unionByName(
            rows.join(before.select("transaction_id"), "transaction_id", "left_semi")
        )
        context = context.withColumn("_emit", ts.isNull() | (ts >= cutoff))
        out = fe.transaction_features(context, self.rules, "_emit").where("_emit").drop("_emit")
        self.log(TRANSACTION_FEATURES).merge(out.withColumn(DELETED_COL, F.lit(False)), batch_id)

    def _burst_alerts(self, staged, touched, batch_id, first) -> None:
        """Revise the alerts from each touched customer's earliest changed time on.

        A count needs the rows of one window before it, and so does the count
        just before the first revised one.  Alerts that no longer hold are withdrawn.
        The first batch has no earlier rows or alerts.
        """
        hours = self.rules.burst_window_hours
        if first:
            timed = touched.where("customer_id IS NOT NULL AND txn_timestamp IS NOT NULL")
            alerts = customer_burst_alerts(fe.transaction_features(timed, self.rules), self.burst_threshold, hours)
            self.log(BURST_ALERTS).merge(alerts.withColumn(DELETED_COL, F.lit(False)), batch_id)
            return
        lo = touched.where("customer_id IS NOT NULL AND txn_timestamp IS NOT NULL").groupBy("customer_id").agg(
            F.min("txn_timestamp").alias("_lo")
        )
        context = staged.current().drop(BATCH_COL).join(lo, "customer_id").where(
            F.col("txn_timestamp") >= F.col("_lo") - F.make_dt_interval(F.lit(0), F.lit(2 * hours))
        )
        counted = fe.transaction_features(context.drop("_lo"), self.rules)
        alerts = customer_burst_alerts(counted, self.burst_threshold, hours).join(lo, "customer_id").where("alert_at >= _lo").drop("_lo")
        out = alerts.withColumn(DELETED_COL, F.lit(False))
        log = self.log(BURST_ALERTS)
        earlier = log.current(before=batch_id)
        if earlier is not None:
            over = earlier.drop(BATCH_COL).join(lo, "customer_id").where("alert_at >= _lo").drop("_lo")
            over = over.join(alerts.select("customer_id", "alert_at"), ["customer_id", "alert_at"], "left_anti")
            out = out.unionByName(over.withColumn(DELETED_COL, F.lit(True)))
        log.merge(out, batch_id)

    def _device_activity(self, staged, touched, batch_id) -> None:
        devices = touched.where(F.col("device_id").isNotNull()).select("device_id").distinct()
        rows = self._rows_of(staged, devices, ["device_id"])
        r = self.rules
        aggs = rows.groupBy("device_id").agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_if(is_night("txn_hour", r)).alias("night_txns"),
            F.count_if(is_weekend("txn_day_of_week", r)).alias("weekend_txns"),
            F.min("txn_timestamp").alias("first_txn_time"),
            F.max("txn_timestamp").alias("last_txn_time"),
        )
        out = devices.join(aggs, "device_id", "left").withColumn(DELETED_COL, F.col("total_txns").isNull())
        out = out.select(
            "device_id", "total_txns", "unique_customers", "night_txns", "weekend_txns",
            "first_txn_time", "last_txn_time", DELETED_COL,
        )
        self.log(DEVICE_ACTIVITY).merge(out, batch_id)

    def _merchant_windows(self, staged, touched, batch_id) -> None:
        def windows(df: DataFrame) -> DataFrame:
            return df.where(F.col("merchant_id").isNotNull() & F.col("txn_timestamp").isNotNull()).withColumn(
                "window_start", hour_start("txn_timestamp")
            )

        keys = windows(touched).select("merchant_id", "window_start").distinct()
        current = windows(staged.current()).join(keys, ["merchant_id", "window_start"], "left_semi")
        aggs = current.groupBy("merchant_id", "window_start").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("is_failed") == 1).alias("failed_transactions"),
        )
        out = keys.join(aggs, ["merchant_id", "window_start"], "left").withColumn(
            DELETED_COL, F.col("transactions").isNull()
        )
        self.log(MERCHANT_WINDOWS).merge(out, batch_id)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        stream = raw_stream(self.spark, source, "raw_transactions", max_files_per_trigger=max_files_per_trigger)
        name = "transactions-" + "-".join(sorted(self.outputs)) if self.outputs else "transactions"
        _start(stream, self.target, name, self.process)


def stream_ingest(spark: SparkSession, source: str, table: str, target: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append landed rows of `table`, unchanged and typed, to `target/<table>`.

    The Parquet file sink records each committed micro-batch in its metadata
    log, so a restart neither loses nor repeats rows.
    """
    out = f"{target}/{table}"
    q = (
        raw_stream(spark, source, table, max_files_per_trigger=max_files_per_trigger)
        .writeStream.format("parquet")
        .queryName(f"ingest-{table}-{files.new_run_id()}")
        .option("checkpointLocation", f"{target}/_checkpoints/ingest-{table}")
        .trigger(availableNow=True)
        .start(out)
    )
    _await(q)
    return spark.read.parquet(out)


def stream_customer_upserts(spark: SparkSession, source: str, target: str,
                            rules: RiskRules = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the staged customers current: merge each arriving row by customer_id."""
    log = MergeLog(spark, f"{target}/stg_customers", "customer_id", "join_date")

    def process(batch: DataFrame, batch_id: int) -> None:
        log.merge(stg.stage_customers(batch, rules), batch_id)

    _start(raw_stream(spark, source, "raw_customers", max_files_per_trigger=max_files_per_trigger),
           target, "customers", process)
    return log.read()
