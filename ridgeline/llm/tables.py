"""Intermediate tables of corpus jobs: written once to the shared work folder, then read back.

A written table survives lost executors and cuts the lineage of what follows.
The folders stay until the owner of the checkpoint folder clears it.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import work_dir


def written(df: DataFrame, name: str, *by: str) -> DataFrame:
    """The same rows, read from a Parquet table written now under the shared work folder, in folders ``by`` columns."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """The same rows, written once in buckets by ``key``, so that joins on it never shuffle them again.

    There are as many buckets as the session has shuffle partitions, up to Spark's limit for a table.
    """
    spark = df.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.option("compression", "zstd").option("path", work_dir(spark, name))
    writer.bucketBy(buckets, key).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalogue forgets the name; the files stay in the work folder
    return rows


def meet_all(store: DataFrame, asked: DataFrame, width: tuple[str, str]) -> DataFrame:
    """Every row of ``asked`` beside every row of ``store`` whose ``width`` columns (store's, asked's) are equal.

    The store is dealt to a few slots per core and ``asked`` is copied to each slot, so
    what is sent grows with ``asked`` alone.  Both sides are shuffled: the copies together
    are many times larger than the table they come from, too large to be collected and broadcast.
    """
    slots = max(1, min(store.count(), 4 * store.sparkSession.sparkContext.defaultParallelism))
    dealt = store.withColumn("__store_slot", F.pmod(F.xxhash64(*store.columns), F.lit(slots)).cast("int"))
    copied = asked.withColumn("__asked_slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    met = (F.col("__store_slot") == F.col("__asked_slot")) & (F.col(width[0]) == F.col(width[1]))
    return dealt.join(copied.hint("merge"), met).drop("__store_slot", "__asked_slot")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)
