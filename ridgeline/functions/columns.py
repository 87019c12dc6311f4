"""Column-level functions used to prepare impressions.

Every function maps Columns to a Column built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and works the same
on batch and streaming DataFrames.  Times are epoch milliseconds and are
converted with integer arithmetic, so no result depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_array(feedback: Column | str, value: str = "Liked") -> Column:
    """1 when the array holds ``value`` exactly (case counts), else 0; null arrays give 0."""
    return F.when(F.coalesce(F.array_contains(_col(feedback), value), F.lit(False)), 1).otherwise(0).cast("int")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The instant ``floor(ms / 1000)`` seconds after the epoch, as a TIMESTAMP."""
    ms = _col(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_SECOND)))


def epoch_ms_to_text(ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the UTC instant, milliseconds dropped.

    Built from the day number and the second of the day, so the session time
    zone plays no part.
    """
    ms = _col(ms)
    ms_of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    day = F.date_from_unix_date(((ms - ms_of_day) / F.lit(MS_PER_DAY)).cast("int"))
    sec_of_day = ((ms_of_day - F.pmod(ms_of_day, F.lit(MS_PER_SECOND))) / F.lit(MS_PER_SECOND)).cast("int")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        F.floor(sec_of_day / 3600).cast("int"),
        F.pmod(F.floor(sec_of_day / 60), F.lit(60)).cast("int"),
        F.pmod(sec_of_day, F.lit(60)).cast("int"),
    )
    return F.when(ms.isNotNull(), text)


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond instant."""
    ms = _col(ms)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int"))


def age_in_days(later_ms: Column | str, earlier_ms: Column | str) -> Column:
    """Whole 24-hour periods between two instants, truncated toward zero."""
    diff = _col(later_ms) - _col(earlier_ms)
    return _trunc_div(diff, MS_PER_DAY).cast("int")


def _trunc_div(x: Column, d: int) -> Column:
    """``x / d`` truncated toward zero, in exact long arithmetic."""
    q = (F.abs(x) - F.pmod(F.abs(x), F.lit(d))) / F.lit(d)
    return F.when(x < 0, -q).otherwise(q).cast("long")


def hour_of_day(ms: Column | str) -> Column:
    """Hour 0-23 of the UTC instant; times before 1970 get their proper hour."""
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def log_bucket(ident: Column | str) -> Column:
    """``log10(id)`` rounded half up; null for ids that are zero, negative or null."""
    ident = _col(ident)
    return F.when(ident > 0, F.round(F.log10(ident.cast("double")), 0))


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def vocabulary_index(value: Column | str, vocabulary: Sequence[str], null_index: int | None = None) -> Column:
    """0-based position of the value in ``vocabulary``, else ``len(vocabulary)``.

    Matching is exact text matching; non-string columns match by their decimal
    text.  Null gets the unknown index too, unless ``null_index`` names another.
    """
    unknown = len(vocabulary)
    null_as = unknown if null_index is None else null_index
    if isinstance(value, str):
        c = _sql_name(value)
        branches = " ".join(f"WHEN {_sql_text(v)} THEN {i}" for i, v in enumerate(vocabulary))
        return F.expr(
            f"CAST(CASE WHEN {c} IS NULL THEN {null_as} ELSE CASE CAST({c} AS STRING) {branches} ELSE {unknown} END END AS INT)"
        )
    text = value.cast("string")
    expr = F.when(value.isNull(), F.lit(null_as)).otherwise(F.lit(unknown))
    for i in reversed(range(len(vocabulary))):
        expr = F.when(text == F.lit(vocabulary[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def one_hot(index: Column | str, width: int) -> Column:
    """Array of ``width`` doubles with 1.0 at the index truncated toward zero.

    An index at or past the width gives all zeros, a null index a null array
    and a negative index fails the query.
    """
    if isinstance(index, str):
        c = _sql_name(index)
        slot = f"CAST(CAST({c} AS DOUBLE) AS BIGINT)"
        body = "array(" + ", ".join(f"IF({slot} = {i}, 1D, 0D)" for i in range(width)) + ")"
        return F.expr(
            f"CASE WHEN {c} IS NULL THEN CAST(NULL AS ARRAY<DOUBLE>) "
            f"WHEN {slot} < 0 THEN CAST(raise_error(concat('negative category index: ', CAST({c} AS STRING))) AS ARRAY<DOUBLE>) "
            f"ELSE {body} END"
        )
    index = _col(index)
    slot = index.cast("double").cast("long")
    body = F.array(*[F.when(slot == F.lit(i), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(width)])
    return (
        F.when(index.isNull(), F.lit(None).cast("array<double>"))
        .when(slot < 0, F.raise_error(F.concat(F.lit("negative category index: "), index.cast("string"))).cast("array<double>"))
        .otherwise(body)
    )
