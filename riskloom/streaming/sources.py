"""Raw tables read as streams of landed files.

A landing location is either a folder of files for one table
(`<source>/raw_transactions/` or `<source>/raw_transactions.parquet/`) or a
single file `<source>/raw_transactions.parquet` in the source folder, which
is then picked out with a path filter.  Every stream applies the declared raw
schema, so a file whose values do not fit it fails the stream, and the key
check fails it on a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import RAW_KEYS, RAW_SCHEMAS
from riskloom.sources import files
from riskloom.sources.raw import CSV_TEXT, with_key_check


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = files._fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def raw_stream(
    spark: SparkSession, source: str, table: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    root = source.rstrip("/")
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST").option("multiLine", True).options(**CSV_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{root}/{table}", f"{root}/{table}.{fmt}"):
        if _is_dir(spark, folder):
            return with_key_check(reader.load(folder), RAW_KEYS[table], table)
    if files.exists(spark, f"{root}/{table}.{fmt}"):
        df = reader.option("pathGlobFilter", f"{table}.{fmt}").load(root)
        return with_key_check(df, RAW_KEYS[table], table)
    raise FileNotFoundError(f"no landed files for {table} under {source}")
