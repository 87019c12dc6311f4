"""Fit-report tables: a partitioned sink that replaces each written batch, and a keyed upsert.

Both are idempotent: replaying a write or merging the same change log again
leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import path_exists, work_dir
from ridgeline.sources.tables import read_table

REPORT_KEY = ["run_id", "batch_id"]
REPORT_COLUMNS = [
    "run_id", "batch_id", "window_start", "window_end", "n_rows", "n_columns",
    "coefficients", "intercept", "rmse", "r2", "written_at",
]


def write_report_partitions(reports: DataFrame, path: str) -> None:
    """Write reports partitioned by (run_id, batch_id), replacing only the partitions written."""
    (
        reports.select(*REPORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*REPORT_KEY)
        .parquet(path)
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows; the key columns keep their types, which folder names alone do not tell."""
    types = {"run_id": "string", "batch_id": "bigint"}
    stored = spark.read.parquet(path).schema
    ddl = ", ".join(f"`{f.name}` {types.get(f.name, f.dataType.simpleString())}" for f in stored)
    return spark.read.schema(ddl).parquet(path).select(*REPORT_COLUMNS)


def replay_report_log(log: DataFrame, path: str) -> None:
    """Apply a log of report writes to the partitioned table as if written in ``written_at`` order.

    Each write replaces its key's partition, so replaying the log in order
    leaves exactly each key's last write.  The log is therefore reduced to
    those writes first (one aggregation with map-side combine, so a key written
    very often costs no more than any other) and written once, replacing only
    the partitions it holds.
    """
    last = log.groupBy(*REPORT_KEY).agg(F.max_by(F.struct(*REPORT_COLUMNS), F.col("written_at")).alias("r"))
    write_report_partitions(last.select("r.*"), path)


def report_sink(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """Replay the written reports into a table partitioned by run and batch; return the table."""
    path = path or os.path.join(work_dir(spark, "report_sink"), "reports")
    replay_report_log(read_table(spark, table_dir, "fit_reports"), path)
    return read_reports(spark, path)


def merge_reports(log: DataFrame) -> DataFrame:
    """Last write per (run_id, batch_id) by ``written_at``, ties broken by the greater intercept."""
    latest = log.groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct(*REPORT_COLUMNS), F.struct("written_at", "intercept")).alias("r")
    )
    return latest.select("r.*")


def upsert_reports(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Merge a change log into the keyed table at ``path`` and return the new table.

    The merged table is written to a new version folder and the previous
    version is left untouched, so a failed merge never corrupts the table.
    """
    versions = _versions(spark, path)
    current = log.select(*REPORT_COLUMNS)
    if versions:
        current = current.unionByName(read_reports(spark, os.path.join(path, versions[-1])))
    # A name of its own: a merge that failed may have left a folder with the same number.
    target = os.path.join(path, f"v{len(versions):06d}-{uuid.uuid4().hex}")
    merge_reports(current).write.mode("error").parquet(target)
    return read_reports(spark, target)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Completed versions of a keyed table, oldest first."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith("v") and path_exists(spark, os.path.join(path, n, "_SUCCESS")))


def report_upsert(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """Merge the fit-report change log into a table keyed by run and batch, last write winning."""
    path = path or os.path.join(work_dir(spark, "report_upsert"), "reports")
    return upsert_reports(spark, read_table(spark, table_dir, "fit_reports"), path)


# Expected-result SQL (DuckDB, tables registered as views under their names): the
# merged report table, last write per key with ties broken by the greater intercept.

REPORT_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, batch_id ORDER BY written_at DESC, intercept DESC) AS rn
  FROM fit_reports)
SELECT run_id, batch_id, window_start, window_end, n_rows, n_columns, coefficients, intercept, rmse, r2, written_at
FROM r WHERE rn = 1
"""
