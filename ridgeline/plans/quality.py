"""Data-quality and profiling queries over impressions.

Profiles are one wide aggregation per filed day (map-side partial aggregation,
one small row per day per task) that is unpivoted afterwards, so the rows are
read once whatever the number of columns profiled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import columns as C
from ridgeline.operators.features import encoded_name, one_hot_columns
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.plans.common import load_impressions
from ridgeline.session import work_dir
from ridgeline.sources.tables import read_table, to_epoch_ms
from ridgeline.spec import CREATED_TIME, EVENT_TIME, FeatureSpec

HOUR_MS = 3_600_000

# Declared types of the raw impression columns that are not DOUBLE.
BIGINT_COLUMNS = (
    "instanceId_userId", "instanceId_objectId", "audit_timestamp", "audit_timePassed",
    "metadata_ownerId", "metadata_createdAt", "metadata_authorId", "metadata_applicationId",
    "relationsMask", "membership_statusUpdateDate", "membership_joinDate",
    "membership_joinRequestDate", "owner_create_date", "owner_birth_date", "objectId",
)
STRING_COLUMNS = (
    "instanceId_objectType", "audit_clientType", "audit_experiment", "metadata_ownerType",
    "metadata_platform", "membership_status",
)
INT_COLUMNS = ("audit_resourceType",)
STRING_ARRAY_COLUMNS = ("metadata_options", "feedback")
DATE_COLUMNS = ("date",)


def expected_type(column: str) -> T.DataType:
    """Declared type of a raw impression column; every other raw column is DOUBLE."""
    if column in BIGINT_COLUMNS:
        return T.LongType()
    if column in STRING_COLUMNS:
        return T.StringType()
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in STRING_ARRAY_COLUMNS:
        return T.ArrayType(T.StringType())
    if column in DATE_COLUMNS:
        return T.DateType()
    return T.DoubleType()


def check_schema(df: DataFrame, spec: FeatureSpec) -> None:
    """Fail unless ``df`` holds every raw catalogue column with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in spec.raw_columns:
        want = expected_type(name)
        got = actual.get(name)
        if got is None:
            problems.append(f"missing column {name}")
        elif got.simpleString() != want.simpleString():
            problems.append(f"column {name} is {got.simpleString()}, expected {want.simpleString()}")
    if problems:
        raise ValueError("impressions do not match the expected schema: " + "; ".join(problems))


def dedupe_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct impression row (all columns compared; NaN equals NaN)."""
    return read_table(spark, table_dir, "impressions").dropDuplicates()


def late_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows filed under a day other than the UTC day of their event time."""
    raw = read_table(spark, table_dir, "impressions").where(F.col(EVENT_TIME).isNotNull())
    event_date = C.epoch_ms_to_date(EVENT_TIME)
    return raw.select(
        "instanceId_userId", "instanceId_objectId", EVENT_TIME, "date", event_date.alias("event_date")
    ).where(F.col("date") != F.col("event_date")).withColumn(
        "days_late", F.datediff("date", "event_date").cast("int")
    )


def validation_reasons() -> F.Column:
    """Failed checks of a raw impression row, in a fixed order (empty when it passes)."""
    event_date = C.epoch_ms_to_date(EVENT_TIME)
    bad_date = F.col(EVENT_TIME).isNotNull() & ~(
        (F.col("date") == event_date) | (F.col("date") == F.date_add(event_date, 1))
    )
    checks = [
        (F.col(EVENT_TIME).isNull(), "no_event_time"),
        (F.col(CREATED_TIME).isNull(), "no_created_time"),
        (F.coalesce(bad_date, F.lit(True)), "bad_date"),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )


def split_valid(raw: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with their reasons) after the schema check."""
    check_schema(raw, spec)
    tagged = raw.withColumn("reasons", validation_reasons())
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def validate_impressions(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Check impressions, write passing rows to ``clean`` and failing rows with reasons to ``quarantine``.

    The schema check fails the job before any row is read.  Both tables go
    under ``root`` (a fresh folder under the session's shared folder by
    default); the quarantined rows are returned.
    """
    raw, spec = load_impressions(spark, table_dir)
    clean, bad = split_valid(raw, spec)
    root = root or work_dir(spark, "validate_impressions")
    clean.write.mode("error").parquet(os.path.join(root, "clean"))
    bad.write.mode("error").parquet(os.path.join(root, "quarantine"))
    out = spark.read.parquet(os.path.join(root, "quarantine"))
    return out.select("instanceId_userId", "instanceId_objectId", EVENT_TIME, "date", "reasons")


def column_null_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per filed day and raw column: rows, nulls and NaN."""
    raw, spec = load_impressions(spark, table_dir)
    fields = [f for f in raw.schema.fields if f.name in set(spec.raw_columns)]
    # One aggregate over all columns, written as SQL so the plan is built in one call.
    nulls = "array(" + ", ".join(f"count_if(`{f.name}` IS NULL)" for f in fields) + ")"
    nans = "array(" + ", ".join(
        f"count_if(isnan(`{f.name}`))" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else "CAST(0 AS BIGINT)"
        for f in fields
    ) + ")"
    agg = raw.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"), F.expr(nulls).alias("n_null"), F.expr(nans).alias("n_nan"))
    names = F.array(*[F.lit(f.name) for f in fields])
    rows = agg.select("date", "n_rows", F.explode(F.arrays_zip(names.alias("c"), "n_null", "n_nan")).alias("z"))
    return rows.select(
        "date",
        F.col("z.c").alias("column_name"),
        "n_rows",
        F.col("z.n_null").cast("long").alias("n_null"),
        F.col("z.n_nan").cast("long").alias("n_nan"),
    )


def daily_label_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per filed day: rows, liked rows, rows without reactions and the like rate."""
    raw = read_table(spark, table_dir, "impressions")
    return raw.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(C.label_from_array("feedback")).cast("long").alias("n_liked"),
        F.count_if(F.col("feedback").isNull()).alias("n_null_feedback"),
    ).withColumn("like_rate", F.col("n_liked") / F.col("n_rows"))


def unknown_category_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per filed day and categorical feature: raw nulls, unknown values and all-zero encodings."""
    raw, spec = load_impressions(spark, table_dir)
    # Null flags are taken before preparation, which zero-fills numeric sources.
    flagged = raw.withColumns({f"__null_{c.name}": F.col(c.source).isNull() for c in spec.categoricals})
    prepared = one_hot_columns(prepare_impressions(flagged, spec), spec)
    stats = []
    for c in spec.categoricals:
        unknown = F.col(c.name) >= F.lit(len(c.vocabulary) if c.vocabulary is not None else c.width)
        all_zero = F.array_max(F.col(encoded_name(c.name))) == 0
        stats.append(
            F.struct(
                F.lit(c.name).alias("feature"),
                F.count_if(F.col(f"__null_{c.name}")).alias("n_raw_null"),
                F.count_if(unknown).alias("n_unknown"),
                F.count_if(F.coalesce(all_zero, F.lit(False))).alias("n_all_zero"),
            )
        )
    agg = prepared.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"), F.array(*stats).alias("s"))
    rows = agg.select("date", "n_rows", F.explode("s").alias("s"))
    return rows.select("date", "s.feature", "n_rows", "s.n_raw_null", "s.n_unknown", "s.n_all_zero")


def slice_shapes(spark: SparkSession, table_dir: str, origin: str = "2018-02-01 00:00:00", step_ms: int = HOUR_MS) -> DataFrame:
    """Per event-time slice over the whole span: rows, liked rows and late-filed rows."""
    origin_ms = to_epoch_ms(origin)
    raw = read_table(spark, table_dir, "impressions").where(F.col(EVENT_TIME).isNotNull())
    t = F.col(EVENT_TIME) - F.lit(origin_ms)
    k = ((t - F.pmod(t, F.lit(step_ms))) / F.lit(step_ms)).cast("long")
    late = F.col("date") != C.epoch_ms_to_date(EVENT_TIME)
    agg = raw.groupBy(k.alias("k")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(C.label_from_array("feedback")).cast("long").alias("n_liked"),
        F.count_if(late).alias("n_late"),
    )
    return agg.select(
        F.timestamp_millis(F.lit(origin_ms) + F.col("k") * F.lit(step_ms)).alias("slice_start"),
        "n_rows", "n_liked", "n_late",
    )


# Expected-result SQL (DuckDB, tables registered as views under their names).

DAILY_LABEL_COUNTS_SQL = """
SELECT date, count(*) AS n_rows,
       sum(CASE WHEN list_contains(feedback, 'Liked') THEN 1 ELSE 0 END) AS n_liked,
       count(*) FILTER (WHERE feedback IS NULL) AS n_null_feedback,
       sum(CASE WHEN list_contains(feedback, 'Liked') THEN 1 ELSE 0 END) / count(*) AS like_rate
FROM impressions GROUP BY date
"""

LATE_IMPRESSIONS_SQL = """
WITH t AS (
  SELECT instanceId_userId, instanceId_objectId, audit_timestamp, date,
         DATE '1970-01-01' + CAST(floor(audit_timestamp / 86400000.0) AS INTEGER) AS event_date
  FROM impressions WHERE audit_timestamp IS NOT NULL)
SELECT *, CAST(date - event_date AS INTEGER) AS days_late FROM t WHERE date <> event_date
"""

# One-hour slices from 2018-02-01 00:00:00 UTC (epoch ms 1517443200000).
SLICE_SHAPES_SQL = """
WITH t AS (
  SELECT CAST(floor((audit_timestamp - 1517443200000) / 3600000.0) AS BIGINT) AS k, feedback, date,
         DATE '1970-01-01' + CAST(floor(audit_timestamp / 86400000.0) AS INTEGER) AS event_date
  FROM impressions WHERE audit_timestamp IS NOT NULL)
SELECT epoch_ms(1517443200000 + k * 3600000) AS slice_start, count(*) AS n_rows,
       sum(CASE WHEN list_contains(feedback, 'Liked') THEN 1 ELSE 0 END) AS n_liked,
       count(*) FILTER (WHERE date <> event_date) AS n_late
FROM t GROUP BY k
"""
