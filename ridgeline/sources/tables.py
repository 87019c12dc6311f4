"""Table sources: Parquet tables addressed by name inside a folder, and impression scans.

Filters are written against stored columns (``date`` and the epoch-millisecond
``audit_timestamp``) so Catalyst pushes them into the Parquet scan, and prunes
directories when the table is partitioned by date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.spec import EVENT_TIME, FeatureSpec, spec_from_catalog


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def stream_table(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files as a stream: each new file is picked up once."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_spec(spark: SparkSession, table_dir: str) -> FeatureSpec:
    return spec_from_catalog(read_table(spark, table_dir, "feature_catalog"))


def to_epoch_ms(value: str | dt.datetime | int) -> int:
    """Epoch milliseconds of a UTC time given as text, datetime or number."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(round(value.timestamp() * 1000))


def to_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def scan_day(impressions: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows filed under one date, all columns unchanged, repeats kept."""
    return impressions.where(F.col("date") == F.lit(to_date(day)))


def filter_time_range(df: DataFrame, start_ms: int, end_ms: int, time_col: str = EVENT_TIME) -> DataFrame:
    """Rows with ``start_ms <= time < end_ms``; null times are dropped."""
    return df.where((F.col(time_col) >= F.lit(start_ms)) & (F.col(time_col) < F.lit(end_ms)))


def slice_bounds(start: str | dt.datetime | int, end: str | dt.datetime | int, step_ms: int) -> tuple[int, int, int]:
    """(start_ms, stop_ms, n_slices) of slices whose starts run from start up to end inclusive."""
    if step_ms <= 0:
        raise ValueError("step must be positive")
    s, e = to_epoch_ms(start), to_epoch_ms(end)
    if e < s:
        raise ValueError(f"end {end} is before start {start}")
    n = (e - s) // step_ms + 1
    return s, s + n * step_ms, n


def scan_day_range(
    impressions: DataFrame,
    start: str | dt.datetime | int,
    end: str | dt.datetime | int,
    step_ms: int = 1000,
) -> DataFrame:
    """Every row whose event time lies in ``[start, end + step)``, whatever day it is filed under.

    One scan covers the whole range, so a range that crosses midnight keeps the
    next day's rows.  The filed ``date`` plays no part: rows can be filed late
    (or early), so pruning by date would lose them.
    """
    s, stop, _ = slice_bounds(start, end, step_ms)
    return filter_time_range(impressions, s, stop)
