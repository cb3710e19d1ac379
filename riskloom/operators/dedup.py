"""Keep one row per key.

Rows are ranked inside each key with `row_number`, and rank 1 is kept.  In a raw
table few keys come twice, so `dedup_latest` and `dedup_any` first find out which
do, from the keys alone, and move and sort only the rows of these.  All others
stay where they are read.  `rank_latest` moves every row: it suits rows that
are costly to make, or of which most have a key in common.

The repeated keys are marked in a bitmap of fixed size that every task gets.  A
key that shares its bit with a repeated one is ranked too, which changes nothing
but the rows moved.  `with_keys` and `without_keys` find the rows of a few given
keys in a large table in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Words of 64 bits in the bitmap of repeated keys (8 MB when all are in use).
_WORDS = 1 << 20


def _tie_break(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    # Remaining columns in schema order, ascending, NULLs last: a fixed choice
    # among rows that tie on the ranking column.
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]


def _latest_first(df: DataFrame, keys: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        F.col(order_col).desc_nulls_first(), *_tie_break(df, (*keys, order_col))
    )


def dedup_latest(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the latest `order_col` per `key` (one or more columns).

    A NULL `order_col` ranks above any value (an undated re-send wins).
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _first_of_repeated(df, keys, _latest_first(df, keys, order_col))


def rank_latest(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """The rows of `dedup_latest`, from one pass over `df` that moves all of it."""
    keys = [key] if isinstance(key, str) else list(key)
    return _first(df, keys, _latest_first(df, keys, order_col))


def dedup_any(df: DataFrame, key: str) -> DataFrame:
    """Keep one whole row per `key`; the choice is fixed by the other columns."""
    return _first_of_repeated(df, [key], Window.partitionBy(key).orderBy(*_tie_break(df, (key,))))


def _first(df: DataFrame, keys: Sequence[str], w: WindowSpec) -> DataFrame:
    # Ranking each input partition before the shuffle would sort every row for nothing.
    dealt = df.repartition(*keys)
    return dealt.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _first_of_repeated(df: DataFrame, keys: Sequence[str], w: WindowSpec) -> DataFrame:
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    twice, once = _split(df, repeated, keys)
    return once.unionByName(_first(twice, keys, w))


def with_keys(df: DataFrame, some: DataFrame, key: str) -> DataFrame:
    """The rows of `df` whose key is in `some`."""
    return _split(df, some, [key])[0].join(some.select(key), key, "left_semi")


def without_keys(df: DataFrame, some: DataFrame, key: str) -> DataFrame:
    """The rows of `df` whose key isn't in `some`."""
    perhaps, others = _split(df, some, [key])
    return others.unionByName(perhaps.join(some.select(key), key, "left_anti"))


def _split(df: DataFrame, some: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose keys may be in `some`, and those whose keys are not."""
    place = F.xxhash64(*keys)
    word, bit = F.pmod(place, F.lit(_WORDS)), F.shiftrightunsigned(place, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = some.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_marks"))
    marked = df.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    perhaps = F.coalesce(F.col("_marks").bitwiseAND(mask), F.lit(0)) != 0
    return marked.where(perhaps).select(*df.columns), marked.where(~perhaps).select(*df.columns)
