"""Session-level helpers: the shared work folder and size-checked joins of small tables.

Jobs that must persist intermediate tables, stream checkpoints or reports use a
folder under the cluster's shared ``spark.checkpoint.dir``; only a session on a
single machine may leave that unset.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a per-group statistics table only below this many bytes.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path names a folder, on whatever file system it lies."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under a shared folder the session names.

    A cluster must name one in ``spark.checkpoint.dir``.  A session on a single
    machine may do without: it falls back to the warehouse folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not re.match(r"local(\[[^-]*\])?$", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors and the driver share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, "ridgeline", job, uuid.uuid4().hex)


def materialize(df: DataFrame, durable: bool = False) -> DataFrame:
    """Compute a small table once for reuse.

    ``durable`` tables (costly to recompute, e.g. moments reduced from a full
    scan) are written as a reliable checkpoint in the shared checkpoint folder
    when the session names one, so losing an executor does not mean rescanning
    the input.  Other tables are persisted to memory and disk and recomputed
    from lineage if an executor is lost.
    """
    spark = df.sparkSession
    if durable and checkpoint_dir(spark):
        # Persist first so writing the checkpoint does not compute the plan a second time.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def spread(df: DataFrame, rows_per_task: int, together: list[Column] | None = None) -> DataFrame:
    """Spread rows over at least the session's cores, and some ``rows_per_task`` to a task, before CPU-heavy work.

    Message topics often put all traffic in one partition; decoding it in one
    task would leave the rest of the cluster idle.  Rows equal in ``together``,
    if given, come to the same task.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    if together:
        return df.repartition(tasks, *together)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def join_small(
    rows: DataFrame,
    small: DataFrame,
    on: str | list[str],
    bytes_per_row: int,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a per-group table onto the rows, broadcasting it only when it is proven small.

    ``small`` is materialized and counted; with ``count * bytes_per_row`` under
    the limit it is broadcast (no shuffle of ``rows``), otherwise a shuffle join
    is used and adaptive execution splits skewed keys.
    """
    small = materialize(small)
    if small.count() * bytes_per_row <= max_broadcast_bytes:
        return rows.join(F.broadcast(small), on, how)
    return rows.join(small, on, how)
