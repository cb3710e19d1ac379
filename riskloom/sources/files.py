"""Small file-system helpers over Hadoop's FileSystem API.

They work on every store Spark can write to (local disk, HDFS, object
stores), so the warehouse never depends on a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` ([] if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when a file at or below `path` is added, removed or rewritten."""
    fs, p = _fs_and_path(spark, path)
    found, digest = fs.listFiles(p, True), hashlib.sha256()
    listed = []
    while found.hasNext():
        f = found.next()
        listed.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    for line in sorted(listed):
        digest.update(line.encode())
    return digest.hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in spark.checkpoint.dir.

    Jobs that are not given an explicit target store their tables below it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        # The session's managed-table store is the next shared location.
        d = spark.conf.get("spark.sql.warehouse.dir", None)
    if not d:
        raise ValueError(
            "no target given and neither spark.checkpoint.dir nor "
            "spark.sql.warehouse.dir is set; pass a target folder"
        )
    return str(d).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the shared checkpoint folder."""
    return f"{shared_scratch_root(spark)}/riskloom/{purpose}-{new_run_id()}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run got from `fresh_folder` and filled."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
