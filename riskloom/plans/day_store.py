"""Staged transactions stored by day, with a small summary of each day.

Layout below the root::

    <root>/rows/<run>/_day=<day>/   the whole rows of each day that a merge changed
    <root>/summaries/<run>/         one row for each of these days
    <root>/days/<run>.json          for every stored day, the run that has it

A merge rewrites only days that gain, lose or change a row.  The list of days is
written last, so a stopped merge changes nothing for readers and can be run
again.  Rows without a time have a day of their own.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules
from riskloom.functions import calendar_date
from riskloom.operators.dedup import dedup_latest, with_keys, without_keys
from riskloom.operators.lineage import materialize
from riskloom.plans.approx import daily_summaries
from riskloom.plans.staging import clean_transactions
from riskloom.sources import files

NO_DAY = "none"
_KEY, _TIME = "transaction_id", "txn_timestamp"


class DayStore:
    def __init__(self, spark: SparkSession, root: str, rules: RiskRules = DEFAULT_RULES):
        self.spark, self.root, self.rules = spark, root.rstrip("/"), rules

    def days(self) -> dict[str, str]:
        """The stored days, each with the run that wrote it."""
        names = files.list_names(self.spark, f"{self.root}/days")
        return files.read_json(self.spark, f"{self.root}/days/{names[-1]}") if names else {}

    def _read(self, part: str, days: dict[str, str]) -> DataFrame | None:
        by_run = defaultdict(list)
        for day, run in days.items():
            by_run[run].append(day)
        parts = []
        for run, own in by_run.items():
            rows = self.spark.read.parquet(f"{self.root}/{part}/{run}").withColumn("_day", F.col("_day").cast("string"))
            parts.append(rows.where(F.col("_day").isin(own)))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
        """The staged transactions of all days, or of those from `first` to `last`; no other day is read."""
        low, high = str(first or _dt.date.min), str(last or _dt.date.max)
        whole = first is None and last is None
        days = {d: run for d, run in self.days().items() if whole or d != NO_DAY and low <= d <= high}
        rows = self._read("rows", days)
        if rows is None:
            raise FileNotFoundError(f"no day between {low} and {high} is stored under {self.root}")
        return rows.drop("_raw", "_day")

    def summaries(self) -> DataFrame | None:
        """One row for each stored day, as `daily_summaries` makes it."""
        found = self._read("summaries", self.days())
        return None if found is None else found.drop("_day")

    def merge(self, raw: DataFrame) -> list[str]:
        """Merge raw transactions; return the days that were rewritten.

        Of rows with one key, that counts which staging would choose among all
        ever merged.  Each stored row keeps its raw values for that comparison.
        """
        run, known = files.new_run_id(), self.days()
        stored = self._read("rows", known)
        if stored is None:
            days, new = [], self._with_day(dedup_latest(raw, _KEY, _TIME))
        else:
            changed, replaced = self._changed(raw, stored)
            moved = changed.select("_day").unionByName(replaced.select(F.col("_old").alias("_day"))).distinct()
            days = sorted(r._day for r in moved.collect())  # no more than the calendar has
            if not days:
                return []
            new = changed
            kept = self._read("rows", {d: known[d] for d in days if d in known})
            if kept is not None:
                new = without_keys(kept.select("_raw.*", "_day"), replaced, _KEY).unionByName(new)
        # Rows move and are sorted as they came, and are staged where they are written.
        dealt = new.hint("rebalance", "_day").sortWithinPartitions("_day")
        self._staged(dealt).write.option("compression", "zstd").partitionBy("_day").parquet(f"{self.root}/rows/{run}")
        names = files.list_names(self.spark, f"{self.root}/rows/{run}")
        filled = {n.removeprefix("_day="): run for n in names if n.startswith("_day=")}
        if filled:
            daily_summaries(self._read("rows", filled), "_day").write.parquet(f"{self.root}/summaries/{run}")
        if not filled and not days:
            return []
        files.write_json(self.spark, f"{self.root}/days/{run}.json", {d: r for d, r in known.items() if d not in days} | filled)
        return days or sorted(filled)

    def _changed(self, raw: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Raw rows to store, with their day, and the keys and `_old` days of the stored rows that they replace.

        Few keys come again.  They and their stored rows are kept on their own first,
        so that finding the latest moves neither all stored rows nor the whole batch.
        """
        again = stored.select(_KEY, F.col("_day").alias("_old")).join(raw.select(_KEY).distinct(), _KEY, "left_semi")
        again = materialize(again, "repeated-transactions")
        old = materialize(with_keys(stored.select("_raw.*"), again, _KEY), "replaceable-transactions")
        old = old.withColumn("_stored", F.lit(True))
        # Equal rows tie in all their values, and the stored one comes first.
        rows = old.unionByName(raw.withColumn("_stored", F.lit(None).cast("boolean")))
        best = dedup_latest(rows, _KEY, _TIME).where("_stored IS NULL").drop("_stored")
        changed = materialize(self._with_day(best), "changed-transactions")
        return changed, materialize(again.join(changed.select(_KEY), _KEY, "left_semi"), "replaced-transactions")

    def _with_day(self, raw: DataFrame) -> DataFrame:
        return raw.withColumn("_day", F.coalesce(calendar_date(_TIME).cast("string"), F.lit(NO_DAY)))

    def _staged(self, raw: DataFrame) -> DataFrame:
        """Staged rows with their raw values and day, from one raw row for each key."""
        values = F.struct(*[c for c in raw.columns if c != "_day"]).alias("_raw")
        return clean_transactions(raw, self.rules, values, F.col("_day"))
