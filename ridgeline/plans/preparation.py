"""Queries over impressions: scans, derived columns, preparation, ordering and slicing.

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import columns as C
from ridgeline.operators import prepare as P
from ridgeline.operators.ordering import with_positions
from ridgeline.plans.common import DEFAULT_DAY, load_impressions, load_prepared
from ridgeline.sources import tables as S
from ridgeline.spec import CREATED_TIME, EVENT_TIME

SLICE_START = "2018-02-01 03:00:00"
SLICE_END = "2018-02-01 03:05:00"


def _impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    return S.read_table(spark, table_dir, "impressions")


def scan_day(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Impressions filed under one date, all columns unchanged."""
    return S.scan_day(_impressions(spark, table_dir), day)


def scan_day_range(
    spark: SparkSession, table_dir: str, start: str = SLICE_START, end: str = SLICE_END, step_ms: int = 1000
) -> DataFrame:
    """Impressions with event time in ``[start, end + step)``, across the days it touches."""
    return S.scan_day_range(_impressions(spark, table_dir), start, end, step_ms)


def filter_time_range(
    spark: SparkSession, table_dir: str, start: str = SLICE_START, end: str = "2018-02-01 03:05:01"
) -> DataFrame:
    """Impressions with ``start <= audit_timestamp < end`` (epoch milliseconds)."""
    return S.filter_time_range(_impressions(spark, table_dir), S.to_epoch_ms(start), S.to_epoch_ms(end))


def label_from_array(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reaction array and its 0/1 label (1 when it holds ``Liked`` exactly)."""
    return _impressions(spark, table_dir).select("feedback", C.label_from_array("feedback").alias("target"))


def epoch_ms_to_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impression and creation times as whole-second UTC timestamps and text."""
    return _impressions(spark, table_dir).select(
        EVENT_TIME,
        CREATED_TIME,
        C.epoch_ms_to_timestamp(EVENT_TIME).alias("audited_at"),
        C.epoch_ms_to_timestamp(CREATED_TIME).alias("created_at"),
        C.epoch_ms_to_text(EVENT_TIME).alias("auditedTime"),
        C.epoch_ms_to_text(CREATED_TIME).alias("createdTime"),
    )


def age_in_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Item age at impression in whole 24-hour periods, truncated toward zero."""
    return _impressions(spark, table_dir).select(
        CREATED_TIME, EVENT_TIME, C.age_in_days(EVENT_TIME, CREATED_TIME).alias("timeDelta")
    )


def hour_of_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """UTC hour of item creation and of impression."""
    return _impressions(spark, table_dir).select(
        CREATED_TIME,
        EVENT_TIME,
        C.hour_of_day(CREATED_TIME).alias("createdHour"),
        C.hour_of_day(EVENT_TIME).alias("auditedHour"),
    )


def log_bucket(spark: SparkSession, table_dir: str) -> DataFrame:
    """Owner and author ids bucketed by their nearest power of ten."""
    return _impressions(spark, table_dir).select(
        "metadata_ownerId",
        "metadata_authorId",
        C.log_bucket("metadata_ownerId").alias("log_ownerId"),
        C.log_bucket("metadata_authorId").alias("log_authorId"),
    )


def vocabulary_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four raw categories and their index in the declared vocabularies."""
    raw, spec = load_impressions(spark, table_dir)
    cats = [c for c in spec.categoricals if c.vocabulary is not None]
    return raw.select(
        *[c.source for c in cats],
        *[C.vocabulary_index(c.source, c.vocabulary).alias(c.name) for c in cats],
    )


def fill_numeric_nulls(spark: SparkSession, table_dir: str) -> DataFrame:
    """All impression columns with numeric nulls and NaN set to 0."""
    return P.fill_numeric_nulls(_impressions(spark, table_dir))


def prepare_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions plus the twelve derived columns, numeric nulls zeroed."""
    prepared, _ = load_prepared(spark, table_dir)
    return prepared


def select_by_role(spark: SparkSession, table_dir: str) -> DataFrame:
    """The label and the 153 exported columns of each prepared row, in catalogue order."""
    prepared, spec = load_prepared(spark, table_dir)
    return P.select_by_role(prepared, spec)


def batch_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and columns of each filed day."""
    raw = _impressions(spark, table_dir)
    return raw.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "date", "n_rows", F.lit(len(raw.columns)).alias("n_columns")
    )


def order_by_event_time(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """One filed day's rows with their position in ascending event time (nulls last)."""
    rows = S.scan_day(_impressions(spark, table_dir), day).select(EVENT_TIME, "instanceId_userId", "instanceId_objectId")
    order = [F.col(EVENT_TIME).asc_nulls_last(), F.col("instanceId_userId"), F.col("instanceId_objectId")]
    return with_positions(rows, order).select("position", EVENT_TIME, "instanceId_userId", "instanceId_objectId")


def tumbling_slices(
    spark: SparkSession, table_dir: str, start: str = SLICE_START, end: str = SLICE_END, step_ms: int = 1000
) -> DataFrame:
    """Rows in slices ``[start + k step, start + (k + 1) step)`` counted from ``start``."""
    s, stop, _ = S.slice_bounds(start, end, step_ms)
    rows = S.filter_time_range(_impressions(spark, table_dir), s, stop)
    k = ((F.col(EVENT_TIME) - F.lit(s)) / F.lit(step_ms)).cast("long")
    return rows.select(
        "instanceId_userId",
        "instanceId_objectId",
        EVENT_TIME,
        k.cast("int").alias("slice_index"),
        F.timestamp_millis(F.lit(s) + k * F.lit(step_ms)).alias("slice_start"),
    )


def rows_to_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each impression row as one JSON object; null columns are left out."""
    raw = _impressions(spark, table_dir)
    return raw.select(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "true"}).alias("json"))


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what the queries above return on their default parameters.

SCAN_DAY_SQL = "SELECT * FROM impressions WHERE date = DATE '2018-02-01'"

# 2018-02-01 03:00:00 and 03:05:01 UTC in epoch milliseconds.
FILTER_TIME_RANGE_SQL = """
SELECT * FROM impressions
WHERE audit_timestamp >= 1517454000000 AND audit_timestamp < 1517454301000
"""

SCAN_DAY_RANGE_SQL = FILTER_TIME_RANGE_SQL

LABEL_FROM_ARRAY_SQL = """
SELECT feedback, CASE WHEN list_contains(feedback, 'Liked') THEN 1 ELSE 0 END AS target
FROM impressions
"""

AGE_IN_DAYS_SQL = """
SELECT metadata_createdAt, audit_timestamp,
       CAST(trunc((audit_timestamp - metadata_createdAt) / 86400000.0) AS INTEGER) AS timeDelta
FROM impressions
"""

HOUR_OF_DAY_SQL = """
SELECT metadata_createdAt, audit_timestamp,
       CAST(((metadata_createdAt % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS createdHour,
       CAST(((audit_timestamp % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS auditedHour
FROM impressions
"""

LOG_BUCKET_SQL = """
SELECT metadata_ownerId, metadata_authorId,
       CASE WHEN metadata_ownerId > 0 THEN round(log10(metadata_ownerId)) END AS log_ownerId,
       CASE WHEN metadata_authorId > 0 THEN round(log10(metadata_authorId)) END AS log_authorId
FROM impressions
"""

VOCABULARY_INDEX_SQL = """
SELECT instanceId_objectType, audit_resourceType, metadata_ownerType, membership_status,
       coalesce(list_position(['Post', 'Photo', 'Video'], instanceId_objectType) - 1, 3)
           AS instanceId_objectType_num,
       coalesce(list_position(['3', '6', '7', '8', '14'], CAST(audit_resourceType AS VARCHAR)) - 1, 5)
           AS audit_resourceType_num,
       coalesce(list_position(['GROUP_OPEN_OFFICIAL', 'GROUP_OPEN'], metadata_ownerType) - 1, 2)
           AS metadata_ownerType_num,
       coalesce(list_position(['!', 'A', 'B', 'I', 'M', 'P', 'R', 'Y'], membership_status) - 1, 8)
           AS membership_status_num
FROM impressions
"""

BATCH_SHAPE_SQL = "SELECT date, count(*) AS n_rows, 169 AS n_columns FROM impressions GROUP BY date"

# Slices of 1 s from 2018-02-01 03:00:00 UTC (epoch ms 1517454000000), 301 of them.
TUMBLING_SLICES_SQL = """
SELECT instanceId_userId, instanceId_objectId, audit_timestamp,
       CAST((audit_timestamp - 1517454000000) // 1000 AS INTEGER) AS slice_index,
       epoch_ms(1517454000000 + ((audit_timestamp - 1517454000000) // 1000) * 1000) AS slice_start
FROM impressions
WHERE audit_timestamp >= 1517454000000 AND audit_timestamp < 1517454301000
"""
