"""Per-row feature queries: the steps of the feature chain, each fitted per filed day
(or per event-time window), and the fitted scaler statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import features as FX
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.plans.common import DAY_MS, DEFAULT_DAY, load_impressions, load_prepared, window_key
from ridgeline.sources.tables import scan_day, to_epoch_ms
from ridgeline.spec import EVENT_TIME, LABEL

IDS = ["instanceId_userId", "instanceId_objectId", EVENT_TIME]


def one_hot_fixed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each categorical index one-hot encoded to its declared width (no fitting)."""
    prepared, spec = load_prepared(spark, table_dir)
    df = FX.one_hot_columns(prepared, spec)
    names = [c.name for c in spec.categoricals]
    return df.select(*names, *[FX.encoded_name(n) for n in names])


def assemble_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 147 numeric columns of each prepared row packed in catalogue order."""
    prepared, spec = load_prepared(spark, table_dir)
    return FX.assemble_numeric(prepared, spec).select(*IDS, FX.NUMERIC_VECTOR)


def normalize_rows(spark: SparkSession, table_dir: str, p: float = 2.0) -> DataFrame:
    """Each row's numeric vector divided by its Lp norm (Euclidean by default)."""
    prepared, spec = load_prepared(spark, table_dir)
    df = FX.normalize_rows(FX.assemble_numeric(prepared, spec), len(spec.numeric), p=p)
    return df.select(*IDS, FX.NORMALIZED_VECTOR)


def _scaled(spark: SparkSession, table_dir: str, scaler: str) -> DataFrame:
    prepared, spec = load_prepared(spark, table_dir)
    width = len(spec.numeric)
    df = FX.normalize_rows(FX.assemble_numeric(prepared, spec), width)
    return FX.scale_columns(df, "date", width, scaler).select(*IDS, "date", FX.SCALED_VECTOR)


def scale_standard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalized numeric vectors divided per slot by the filed day's sample deviation."""
    return _scaled(spark, table_dir, "standard")


def scale_minmax(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalized numeric vectors rescaled per slot to [0, 1] over the filed day."""
    return _scaled(spark, table_dir, "minmax")


def featurize(spark: SparkSession, table_dir: str, scaler: str = "standard") -> DataFrame:
    """The 179-slot feature vector of every prepared row, scalers fitted per filed day."""
    prepared, spec = load_prepared(spark, table_dir)
    return FX.featurize(prepared, spec, "date", scaler).select(*IDS, "date", LABEL, FX.FEATURES)


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-hot blocks and the standard-scaled numeric block joined into one vector."""
    prepared, spec = load_prepared(spark, table_dir)
    return FX.featurize(prepared, spec, "date", "standard").select(*IDS, "date", FX.FEATURES)


def preview_features(
    spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY, n: int = 10, scaler: str = "standard"
) -> DataFrame:
    """``n`` transformed rows of one filed day: the feature vector and the one-hot columns."""
    raw, spec = load_impressions(spark, table_dir)
    prepared = prepare_impressions(scan_day(raw, day), spec)
    df = FX.featurize(prepared, spec, "date", scaler)
    return df.select(FX.FEATURES, *[FX.encoded_name(c.name) for c in spec.categoricals]).limit(n)


def windowed_features(spark: SparkSession, table_dir: str, width_ms: int = DAY_MS, origin: str | int = 0) -> DataFrame:
    """Feature vectors with the standard scaler fitted on each event-time window's rows."""
    origin_ms = to_epoch_ms(origin)
    raw, spec = load_impressions(spark, table_dir)
    prepared = prepare_impressions(raw.where(F.col(EVENT_TIME).isNotNull()), spec)
    prepared = prepared.withColumn("__w", window_key(width_ms, origin_ms))
    df = FX.featurize(prepared, spec, "__w", "standard")
    start = F.timestamp_millis(F.lit(origin_ms) + F.col("__w") * F.lit(width_ms))
    return df.select(start.alias("window_start"), *IDS, LABEL, FX.FEATURES)


def scaler_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per filed day and numeric slot: rows, mean, sample deviation, min and max of normalized values."""
    prepared, spec = load_prepared(spark, table_dir)
    width = len(spec.numeric)
    df = FX.normalize_rows(FX.assemble_numeric(prepared, spec), width)
    stats = FX.slot_statistics(df, "date", FX.NORMALIZED_VECTOR, width)
    names = F.array(*[F.lit(c) for c in spec.numeric])
    zipped = F.arrays_zip(
        F.col("mean").alias("mean"),
        F.coalesce(F.col("std"), F.array_repeat(F.lit(None).cast("double"), width)).alias("std"),
        F.col("min").alias("min"),
        F.col("max").alias("max"),
    )
    rows = stats.select("date", "n_rows", F.posexplode(zipped).alias("slot", "s"))
    return rows.select(
        "date",
        F.col("slot").cast("int").alias("slot"),
        F.element_at(names, F.col("slot") + 1).alias("column_name"),
        "n_rows",
        F.col("s.mean").alias("mean"),
        F.col("s.std").alias("std"),
        F.col("s.min").alias("min"),
        F.col("s.max").alias("max"),
    )
