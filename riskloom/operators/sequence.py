"""Time-ordered operators that stay balanced when one key holds most rows.

Most keys have few rows, so one task takes a key's whole timeline: the rows are
shuffled once and every signal is a running sum over one sort.  The count within
[t - W, t] is that of the rows up to t less that of the rows before t - W.

Payment data also has automated customers and shared devices that hold a large
share of all rows.  A key with more than `HOT_ROWS` rows is split into clock
buckets (one hour by default) and partitioned by (key, bucket).  What a bucket
needs from earlier buckets comes from a summary of each (key, bucket), whose
size grows with the time span, not with the number of rows.

Trailing counts over a window of W (a whole number of buckets, W = s buckets)
send each row of such a key to its own bucket b and, as a "context" row shifted
forward by W, to bucket b + s.  For a row at time t in bucket b:

    count(t) = home rows of bucket b timed <= t
             + all rows of buckets b - s .. b - 1          (from the summary)
             - context rows of bucket b whose shifted time is < t

because the rows of bucket b - s that are older than t - W are exactly the
context rows shifted to before t.  Every term is a running sum over one
sort, so the cost is linear in the rows of a bucket, whatever the frame size.

NULL keys form a group of their own (as SQL `PARTITION BY` does): keys are
replaced by a non-NULL surrogate plus an is-NULL flag before partitioning, so
joins stay plain equi-joins.  Rows with a NULL time sort after all others; those
of a split key go to buckets by their id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.calendar import epoch_micros

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
_NULL_TIME_BUCKET = 1 << 61
#: Consecutive ids that rows without a time share a bucket by.
UNDATED_IDS = 100_000
#: Rows from which on a key is split into clock buckets.
HOT_ROWS = 100_000
#: Sorts rows without a time after all others.
_NULL_TIME_ORDER = 1 << 62


def _surrogate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    cols: list[Column] = []
    names: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        zero = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        cols.append(F.coalesce(F.col(k), zero).alias(f"_k{i}"))
        cols.append(F.col(k).isNull().alias(f"_kn{i}"))
        names += [f"_k{i}", f"_kn{i}"]
    return cols, names


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def split_busy(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of keys with at most `HOT_ROWS` rows and those of busier keys; rows without a key are among the first."""
    busy = F.broadcast(df.groupBy(key).count().where(F.col("count") > HOT_ROWS).select(key))
    return df.join(busy, key, "left_anti"), df.join(busy, key, "left_semi")


def sequence_features(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    id_col: str,
    window_micros: int | None = None,
    count_col: str = "trailing_count",
    prev_col: str | None = None,
    prev_out: str = "previous_value",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add per-row sequence signals within each key, in time order.

    * With `window_micros`: `count_col`, the rows of the same key timed within
      [t - window, t], both ends inclusive, ties and the row itself counted.
      A row with a NULL time gets the number of NULL-time rows of its key.
    * With `prev_col`: `prev_out`, the `prev_col` value of the previous row
      of the same key, ordered by time (NULL times last), then `id_col`.
      The first row of a key gets NULL.

    All columns of `df` are kept.  Costs one shuffle of the rows (two copies of
    the timed rows of split keys when a count is asked for), a count per key and
    small summaries.
    """
    if window_micros is None and prev_col is None:
        raise ValueError("ask for a trailing count, a previous value or both")
    if window_micros is not None:
        if window_micros <= 0:
            raise ValueError("window_micros must be positive")
        bucket_micros = math.gcd(window_micros, bucket_micros)
    span = (window_micros // bucket_micros) if window_micros is not None else 0
    kcols, knames = _surrogate_keys(df, keys)
    part = [*knames, "_b"]

    # At most one key per HOT_ROWS rows, so this side is always small.
    hot = df.select(*kcols).groupBy(*knames).count().where(F.col("count") > HOT_ROWS)
    hot = F.broadcast(hot.select(*knames, F.lit(True).alias("_hot")))

    undated = F.lit(_NULL_TIME_BUCKET)
    if isinstance(df.schema[id_col].dataType, T.IntegralType):
        undated = undated + _floor_div(F.col(id_col), UNDATED_IDS)
    clock_bucket = F.when(F.col("_us").isNull(), undated).otherwise(_floor_div(F.col("_us"), bucket_micros))
    sort_key = F.coalesce("_us", F.lit(_NULL_TIME_ORDER))
    timed = df.select("*", *kcols, epoch_micros(ts_col).alias("_us"))

    split = timed.join(hot, knames).select("*", clock_bucket.alias("_b"), sort_key.alias("_sk"))
    summary_aggs = [F.count(F.lit(1)).alias("_tot")]
    if prev_col is not None:
        summary_aggs.append(
            F.max_by(F.struct(F.col(prev_col).alias("v")), F.struct("_sk", id_col)).alias("_last")
        )
    summary = split.groupBy(*part).agg(*summary_aggs)
    by_bucket = Window.partitionBy(*knames).orderBy("_b")
    carried = [*part]
    if window_micros is not None:
        carried.append(F.sum("_tot").over(by_bucket.rangeBetween(-span, -1)).alias("_before"))
        no_time = F.when(F.col("_b") >= _NULL_TIME_BUCKET >> 1, F.col("_tot"))
        carried.append(F.sum(no_time).over(Window.partitionBy(*knames)).alias("_undated"))
    if prev_col is not None:
        carried.append(F.lag("_last").over(by_bucket).alias("_carry"))
    summary = summary.select(*carried)

    # What the windows need beside the columns of `df` follows from these after the
    # shuffle, so it carries little more than the rows.  Keys come back from their
    # surrogates, and only context rows have `_at`, their shifted time.
    kept = [c for c in df.columns if c not in keys or c in (ts_col, id_col, prev_col)]
    rows = timed.join(hot, knames, "left").select(
        *kept, *knames, F.when(F.col("_hot"), clock_bucket).otherwise(F.lit(0)).alias("_b"), F.lit(None).cast("long").alias("_at")
    )
    if window_micros is not None:
        # One microsecond later than t + W, so that rows at t + W still count it.
        context = split.where(F.col("_us").isNotNull()).select(
            *knames, (F.col("_b") + F.lit(span)).alias("_b"), (F.col("_sk") + F.lit(window_micros + 1)).alias("_at")
        )
        rows = rows.unionByName(context, allowMissingColumns=True)
    own = F.col("_at").isNull()
    # Own rows count 1 and context rows -1; only own rows have a previous value to give, which may be NULL itself.
    value = [] if prev_col is None else [F.when(own, F.struct(F.col(prev_col).alias("v"))).alias("_value")]
    rows = rows.repartition(*part).select(
        "*", *value, F.coalesce("_at", epoch_micros(ts_col), F.lit(_NULL_TIME_ORDER)).alias("_sk"), F.when(own, 1).otherwise(-1).alias("_n")
    )

    if prev_col is not None:
        ordered = Window.partitionBy(*part).orderBy(F.col("_sk").asc(), F.col(id_col).asc())
        earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_prev", F.last("_value", ignorenulls=True).over(earlier))
    if window_micros is not None:
        # Rows with equal time are peers, which a range counts together.  Same
        # partitioning and a prefix of the same sort, so Spark adds neither a
        # shuffle nor a sort.  A clock bucket is no longer than the window, so
        # none of its rows are too old for another.
        by_time = Window.partitionBy(*part).orderBy("_sk")
        so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        too_old = by_time.rangeBetween(Window.unboundedPreceding, -window_micros - 1)
        rows = rows.select("*", F.sum("_n").over(so_far).alias("_so_far"), F.sum("_n").over(too_old).alias("_too_old"))
    rows = rows.where(F.col("_n") == 1).join(summary, part, "left")

    back = {k: F.when(~F.col(f"_kn{i}"), F.col(f"_k{i}")).alias(k) for i, k in enumerate(keys) if k not in kept}
    out = [back.get(c, F.col(c)) for c in df.columns]
    if window_micros is not None:
        within = F.col("_so_far") - F.coalesce("_too_old", F.lit(0)) + F.coalesce("_before", F.lit(0))
        split_undated = F.when(F.col("_sk") == _NULL_TIME_ORDER, F.col("_undated"))
        out.append(F.coalesce(split_undated, within).cast("long").alias(count_col))
    if prev_col is not None:
        out.append(F.coalesce(F.col("_prev"), F.col("_carry")).getField("v").alias(prev_out))
    return rows.select(*out)


def totals_before(
    moments: DataFrame, key: str, ts_col: str, values: Sequence[str], bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Sum each of `values` over the earlier times of the same key.

    `moments` has one row per key and time, neither of them NULL.  The first
    time of a key gets zeros.  Columns: `key`, `ts_col` and `values`.
    """
    rows = moments.select(key, ts_col, *values, _floor_div(epoch_micros(ts_col), bucket_micros).alias("_b"))
    buckets = rows.groupBy(key, "_b").agg(*[F.sum(v).alias(v) for v in values])
    past = (Window.unboundedPreceding, -1)

    def sums(w: Window, prefix: str) -> list[Column]:
        return [F.coalesce(F.sum(v).over(w), F.lit(0)).alias(prefix + v) for v in values]

    carried = buckets.select(key, "_b", *sums(Window.partitionBy(key).orderBy("_b").rowsBetween(*past), "_carried_"))
    within = rows.select(key, ts_col, "_b", *sums(Window.partitionBy(key, "_b").orderBy(ts_col).rowsBetween(*past), ""))
    return within.join(carried, [key, "_b"]).select(
        key, ts_col, *[(F.col(v) + F.col("_carried_" + v)).alias(v) for v in values]
    )
