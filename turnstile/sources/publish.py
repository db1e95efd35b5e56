"""Writers for published tables.

Published tables are written as snapshots: every load writes a complete new
folder under the table's root and returns its path, which incremental loads
keep for the next run. A small file then names the folders that are current,
and readers see the new snapshot from that moment on. Nothing is overwritten or
deleted in place, so a load that stops half way leaves the previous snapshot
intact and can simply be run again.
Retiring old snapshots is left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def snapshot_path(root: str, label: str) -> str:
    """A new, never-used folder under ``root`` named after ``label`` and the write time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, label: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet into a new snapshot folder and return its path."""
    path = snapshot_path(root, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(df: DataFrame, root: str, table: str, period: str | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a snapshot, make it current for readers of ``table`` and return its path.

    Without ``period`` the snapshot is the whole table and takes the place of
    the one before it. With a period it replaces only that period, and readers
    get all periods together. A table is published in one of the two ways.
    """
    path = write_snapshot(df, root, f"{table}-{period}" if period else table, partition_by)
    _list_as_current(df.sparkSession, root, table, period or "", path.rsplit("/", 1)[1])
    return path


def _lists(spark: SparkSession, root: str, table: str):
    """The file system, the folder of the table's lists of current snapshots, and the number of the newest list."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(f"{root.rstrip('/')}/_current/{table}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = [int(f.getPath().getName().split(".")[0]) for f in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, max(numbers, default=0)


def current_snapshots(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The current snapshot of each period of ``table`` under ``root``; the key of a whole table is empty."""
    _, folder, newest = _lists(spark, root, table)
    if not newest:
        return {}
    names = json.loads(spark.read.text(f"{folder}/{newest}.json", wholetext=True).first()[0])
    return {period: f"{root.rstrip('/')}/{name}" for period, name in names.items()}


def _list_as_current(spark: SparkSession, root: str, table: str, period: str, name: str) -> None:
    """Write the next list of current snapshots.

    A list is never changed. If another run takes the same number first, this
    one starts again from that run's list, so no period gets lost.
    """
    while True:
        files, folder, newest = _lists(spark, root, table)
        names = {p: path.rsplit("/", 1)[1] for p, path in current_snapshots(spark, root, table).items()}
        if names and ("" in names) != (period == ""):
            raise ValueError(f"{table} is published {'as a whole' if '' in names else 'by period'}")
        try:
            out = files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{newest + 1}.json"), False)
        except Py4JJavaError as taken:
            if "FileAlreadyExists" not in str(taken.java_exception.getClass()):
                raise
            continue
        out.write(bytearray(json.dumps({**names, period: name}).encode()))
        out.close()
        return


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A published table as it stands: its current snapshot, or those of all its periods."""
    frames = [spark.read.parquet(path) for path in current_snapshots(spark, root, table).values()]
    if not frames:
        raise FileNotFoundError(f"{table} has not been published under {root}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_delimited(df: DataFrame, root: str, label: str, order: Sequence[str], sep: str = ",") -> str:
    """Write an ordered text extract with a header into a new folder and return its path.

    The rows are sorted across the whole frame, so reading the part files in
    name order gives the extract in order; no single task gathers the data.
    """
    path = snapshot_path(root, label)
    df.orderBy(*order).write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)
    return path
