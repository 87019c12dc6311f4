"""Shared building blocks of the jobs: loading tables and building the model's design vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.features import NORMALIZED_VECTOR, encoded_name, normalized_numeric, one_hot_columns
from ridgeline.operators.moments import GROUP, group_moments
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.operators.ridge import solve_groups
from ridgeline.sources.tables import read_spec, read_table
from ridgeline.spec import EVENT_TIME, LABEL, FeatureSpec

DESIGN = "__design"
DEFAULT_DAY = "2018-02-01"
DAY_MS = 86_400_000


def load_impressions(spark: SparkSession, table_dir: str) -> tuple[DataFrame, FeatureSpec]:
    return read_table(spark, table_dir, "impressions"), read_spec(spark, table_dir)


def load_prepared(spark: SparkSession, table_dir: str) -> tuple[DataFrame, FeatureSpec]:
    raw, spec = load_impressions(spark, table_dir)
    return prepare_impressions(raw, spec), spec


def design_vector(df: DataFrame, spec: FeatureSpec, keep: list[str | Column]) -> DataFrame:
    """Unscaled model input: one-hot blocks then the L2-normalized numeric block.

    Scaling is left to the solver, which applies it to the group's moments.
    """
    df = normalized_numeric(one_hot_columns(df, spec), spec)
    vec = F.concat(*[F.col(encoded_name(c.name)) for c in spec.categoricals], F.col(NORMALIZED_VECTOR))
    return df.select(*keep, vec.alias(DESIGN), F.col(LABEL))


def fit_by_group(
    df: DataFrame,
    spec: FeatureSpec,
    group: Column,
    scaler: str = "standard",
    reg: float = 1.0,
    solver: str = "direct",
    max_iter: int = 100,
) -> DataFrame:
    """Independent ridge fit per value of ``group`` (a BIGINT expression) over prepared rows."""
    design = design_vector(df, spec, [group.alias(GROUP)])
    moments = group_moments(design, GROUP, DESIGN, LABEL, spec.width)
    return solve_groups(moments, spec.one_hot_width, scaler, reg, solver, max_iter)


def day_key(date_col: str = "date") -> Column:
    return F.unix_date(F.col(date_col)).cast("long")


def day_from_key(key: str = GROUP) -> Column:
    return F.date_from_unix_date(F.col(key).cast("int"))


def window_key(width_ms: int, origin_ms: int = 0, time_col: str = EVENT_TIME) -> Column:
    """Index ``k`` of the window ``[origin + k w, origin + (k + 1) w)`` holding the event time."""
    if width_ms <= 0:
        raise ValueError("window width must be positive")
    t = F.col(time_col) - F.lit(origin_ms)
    return ((t - F.pmod(t, F.lit(width_ms))) / F.lit(width_ms)).cast("long")


def window_start(width_ms: int, origin_ms: int = 0, key: str = GROUP) -> Column:
    return F.timestamp_millis(F.lit(origin_ms) + F.col(key).cast("long") * F.lit(width_ms))


def window_end(width_ms: int, origin_ms: int = 0, key: str = GROUP) -> Column:
    return F.timestamp_millis(F.lit(origin_ms) + (F.col(key).cast("long") + 1) * F.lit(width_ms))
