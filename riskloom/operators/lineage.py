"""Cut a plan's lineage by storing its result once in the shared folder.

Iterative algorithms (model fitting, k-means) and plans that read one input
several times would otherwise recompute the whole upstream plan on every
pass.  Writing the input once to a fresh folder below the cluster's
checkpoint folder and reading it back makes every later pass a plain scan,
and the stored files survive the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources import files


#: Rows of a file of training data.  Spark counts at least 4 MB for opening a file and
#: gives a task 128 MB, so a task trains on at most 32 files.
TRAINING_FILE_ROWS = 50_000


def materialize(df: DataFrame, purpose: str, file_rows: int = 0) -> DataFrame:
    """`df` stored once and read back; `file_rows` limits the rows of each file."""
    spark = df.sparkSession
    path = files.fresh_folder(spark, purpose)
    df.write.options(compression="zstd", maxRecordsPerFile=file_rows).parquet(path)
    return spark.read.parquet(path)


def training_rows(df: DataFrame, purpose: str) -> DataFrame:
    """`materialize` for models that keep their rows in memory, where they are many times as large as stored."""
    return materialize(df, purpose, TRAINING_FILE_ROWS)


#: Merchants are sent to every task up to this number, which takes about 200 MB of memory.
SENT_ROWS = 1_000_000


def sent_if_few(df: DataFrame, rows: int) -> DataFrame:
    """`df` with `rows` rows, broadcast in joins unless these are too many.  Then the other side needn't move."""
    return F.broadcast(df) if rows <= SENT_ROWS else df


def cut_lineage(df: DataFrame, purpose: str) -> DataFrame:
    """`df.checkpoint()` into the session's checkpoint folder when one is set,
    otherwise a table written with `materialize`."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return materialize(df, purpose)
