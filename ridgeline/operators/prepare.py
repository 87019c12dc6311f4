"""Preparation of raw impressions: label, derived time and category columns, null filling.

All steps are single projections over built-in expressions, so they apply
unchanged to batch and streaming DataFrames and fuse into one code-generated
stage after the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from ridgeline.functions import columns as C
from ridgeline.spec import CREATED_TIME, EVENT_TIME, LABEL, FeatureSpec

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _zero(field: T.StructField) -> str:
    c, t = _quote(field.name), field.dataType.simpleString()
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return f"coalesce(nanvl({c}, CAST(NULL AS {t})), CAST(0 AS {t})) AS {c}"
    return f"coalesce({c}, CAST(0 AS {t})) AS {c}"


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Set null and NaN to 0 in every integer and floating column.

    Strings, booleans, arrays and dates keep their nulls, and values inside
    arrays are left alone.  Column order is kept; infinities are not touched.
    The projection is passed as one list of SQL expressions, so building it
    costs one call into the JVM however wide the table is.
    """
    exprs = [_zero(f) if isinstance(f.dataType, NUMERIC_TYPES) else _quote(f.name) for f in df.schema.fields]
    return df.selectExpr(*exprs)


def derived_columns(spec: FeatureSpec) -> dict[str, Column]:
    """The twelve derived columns, computed from the raw inputs, in catalogue order."""
    out: dict[str, Column] = {
        LABEL: C.label_from_array("feedback"),
        "createdTime": C.epoch_ms_to_text(CREATED_TIME),
        "auditedTime": C.epoch_ms_to_text(EVENT_TIME),
        "timeDelta": C.age_in_days(EVENT_TIME, CREATED_TIME),
        "createdHour": C.hour_of_day(CREATED_TIME),
        "auditedHour": C.hour_of_day(EVENT_TIME),
    }
    for cat in spec.categoricals:
        if cat.vocabulary is None:
            out[cat.name] = C.log_bucket(cat.source)
    for cat in spec.categoricals:
        if cat.vocabulary is not None:
            out[cat.name] = C.vocabulary_index(cat.source, cat.vocabulary)
    order = [c for c in spec.columns if c in out]
    return {name: out[name] for name in order}


def prepare_impressions(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Raw impressions plus the label and eleven derived columns, numeric nulls zeroed.

    Derived values are computed from the raw inputs first; filling runs last so
    that a null category stays out of class 0.
    """
    derived = derived_columns(spec)
    return fill_numeric_nulls(df.select("*", *[e.alias(n) for n, e in derived.items()]))


def select_by_role(prepared: DataFrame, spec: FeatureSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """The label followed by the exported columns in catalogue order (plus ``extra``)."""
    return prepared.select(LABEL, *spec.exported, *extra)
