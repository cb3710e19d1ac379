"""A table kept current by merging micro-batches on a key (merge on read).

Layout below the table's folder::

    base/<batch>/             compacted snapshot of every batch up to <batch>
    base/<batch>.commit
    batches/<batch>/          rows merged in by micro-batch <batch>
    batches/<batch>.commit

A micro-batch writes its rows to the folder named by its batch id in overwrite
mode and then its commit marker.  A batch replayed after a failure (Structured
Streaming replays the same input under the same id) rewrites the same folder,
so every input row is merged exactly once.  Readers see committed folders
only.  The current table is the newest committed base plus later batches,
reduced to one row per key by `rank_latest` on the ranking column; rows
flagged `_deleted` are tombstones that remove their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.dedup import rank_latest
from riskloom.sources import files

BATCH_COL = "_batch"
DELETED_COL = "_deleted"


def _folder(batch_id: int) -> str:
    return f"{batch_id:012d}"


class MergeLog:
    def __init__(self, spark: SparkSession, root: str, key: str | Sequence[str], order_col: str,
                 compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.order_col = order_col
        self.compact_every = compact_every

    def _committed(self, part: str) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/{part}")
        return sorted(int(n[: -len(".commit")]) for n in names if n.endswith(".commit"))

    def _commit(self, path: str, batch_id: int) -> None:
        if not files.exists(self.spark, f"{path}.commit"):
            files.write_text(self.spark, f"{path}.commit", str(batch_id))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch's rows, one per key; safe to repeat for the same batch id."""
        path = f"{self.root}/batches/{_folder(batch_id)}"
        rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").option("compression", "zstd").parquet(path)
        self._commit(path, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one micro-batch merged, without bookkeeping columns."""
        return self.spark.read.parquet(f"{self.root}/batches/{_folder(batch_id)}").drop(BATCH_COL)

    def history(self) -> DataFrame | None:
        """Every committed row version since the newest base, base included."""
        bases = self._committed("base")
        base_id = bases[-1] if bases else -1
        paths = [f"{self.root}/base/{_folder(base_id)}"] if bases else []
        paths += [f"{self.root}/batches/{_folder(b)}" for b in self._committed("batches") if b > base_id]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def _parts(self, before: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
        """(newest committed base, committed batches after it), counting only
        batches numbered below `before` when it is given.

        Without a base the first batch is one, as each batch has one row per key."""
        limit = before if before is not None else 1 << 62
        bases = [b for b in self._committed("base") if b < limit]
        base_id = bases[-1] if bases else -1
        base = self.spark.read.parquet(f"{self.root}/base/{_folder(base_id)}") if bases else None
        paths = [
            f"{self.root}/batches/{_folder(b)}" for b in self._committed("batches") if base_id < b < limit
        ]
        if base is None and paths:
            base = self.spark.read.parquet(paths.pop(0))
        recent = self.spark.read.parquet(*paths) if paths else None
        return base, recent

    def current(self, history: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        """One row per key: the best-ranked version, tombstones removed.

        The base already holds one row per key, so only keys that reappear
        in later batches are ranked; the other base rows pass through an
        anti-join.  The ranking shuffle thus grows with the rows merged since
        the last compaction, not with the table.  Given `history`, that set
        of versions is ranked instead; given `before`, the table as it stood
        before that batch.
        """
        if history is not None:
            latest = rank_latest(history, self.key, self.order_col)
        else:
            base, recent = self._parts(before)
            if base is None:
                return None
            if recent is None:
                latest = base
            else:
                keys = recent.select(*self.key).distinct()
                untouched = base.join(keys, self.key, "left_anti")
                contested = base.join(keys, self.key, "left_semi").unionByName(recent)
                latest = untouched.unionByName(rank_latest(contested, self.key, self.order_col))
        if DELETED_COL in latest.columns:
            latest = latest.where(~F.col(DELETED_COL))
        return latest

    def read(self) -> DataFrame:
        """The current table without bookkeeping columns."""
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"nothing merged into {self.root} yet")
        return cur.drop(BATCH_COL, DELETED_COL)

    def compact(self) -> None:
        """Write the current versions as a new base, so reads stop growing."""
        done = self._committed("batches")
        if not done:
            return
        upto = done[-1]
        bases = self._committed("base")
        if bases and bases[-1] >= upto:
            return
        h = self.history()
        latest = rank_latest(h, self.key, self.order_col)
        path = f"{self.root}/base/{_folder(upto)}"
        latest.write.mode("overwrite").option("compression", "zstd").parquet(path)
        self._commit(path, upto)
