"""Batch fitting jobs: one day, every day, or every fixed-length event-time window.

Every job reads the impressions once; each group's fit is reduced to moments in
the scan's tasks, merged by a shuffle of bounded partials and solved on an
executor.  No job loops over days or windows on the driver, so the number of
Spark jobs does not grow with the number of groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.prepare import prepare_impressions
from ridgeline.plans.common import (
    DAY_MS,
    DEFAULT_DAY,
    day_from_key,
    day_key,
    fit_by_group,
    load_impressions,
    window_end,
    window_key,
    window_start,
)
from ridgeline.session import materialize
from ridgeline.sources.tables import scan_day, to_date, to_epoch_ms
from ridgeline.spec import EVENT_TIME


REPORT_COLUMNS = ["coefficients", "intercept", "rmse", "r2"]


def _day_reports(spark: SparkSession, table_dir: str, day: str | None, scaler: str, solver: str = "direct") -> tuple[DataFrame, int]:
    raw, spec = load_impressions(spark, table_dir)
    if day is not None:
        raw = scan_day(raw, day)
    prepared = prepare_impressions(raw, spec)
    fits = fit_by_group(prepared, spec, day_key(), scaler=scaler, solver=solver)
    return fits.withColumn("day", day_from_key()), len(prepared.columns)


def _require_rows(reports: DataFrame, what: str) -> DataFrame:
    reports = materialize(reports)
    if reports.isEmpty():
        raise ValueError(f"no impressions to fit for {what}")
    return reports


def train_day(
    spark: SparkSession,
    table_dir: str,
    day: str | dt.date = DEFAULT_DAY,
    scaler: str = "standard",
    preview_rows: int = 10,
    report: Callable[[str], None] = print,
    solver: str = "direct",
) -> DataFrame:
    """Fit the ridge model on one filed day and report coefficients, RMSE and R².

    Late-filed rows count on their filed day and repeats count as often as they
    occur.  ``n_columns`` is the prepared table's width.  A day without rows is
    an error.  The job also reports ``preview_rows`` transformed rows (feature
    vector and one-hot columns) and the fit's diagnostics (iterations and
    objective history) through ``report``, which prints them by default.
    ``solver`` is ``direct`` or ``cg`` (conjugate gradients, at most 100 steps).
    """
    reports, width = _day_reports(spark, table_dir, str(to_date(day)), scaler, solver)
    reports = _require_rows(reports, f"day {day}")
    if preview_rows > 0:
        from ridgeline.plans.features import preview_features

        for row in preview_features(spark, table_dir, day, preview_rows, scaler).collect():
            report(f"preview {row.asDict()}")
    for row in reports.select("iterations", "objective_history").collect():
        report(f"numIterations {row.iterations} objectiveHistory {row.objective_history}")
    return reports.select(
        "day", F.lit(width).alias("n_columns"), "n_rows", *REPORT_COLUMNS
    )


def train_day_minmax(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """``train_day`` with the min-max scaler; RMSE and R² equal the standard fit's."""
    return train_day(spark, table_dir, day, scaler="minmax")


def ridge_fit(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Coefficients and intercept of the day's fit (standard scaler, lambda = 1)."""
    reports, _ = _day_reports(spark, table_dir, str(to_date(day)), "standard")
    reports = _require_rows(reports, f"day {day}")
    return reports.select("day", "n_rows", "coefficients", "intercept")


def regression_metrics(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """RMSE and R² of the day's fit on its own training rows (R² null for a constant label)."""
    reports, _ = _day_reports(spark, table_dir, str(to_date(day)), "standard")
    reports = _require_rows(reports, f"day {day}")
    return reports.select("day", "n_rows", "rmse", "r2")


def ridge_fit_iterative(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY, max_iter: int = 100) -> DataFrame:
    """The same fit solved by conjugate gradients within ``max_iter`` iterations."""
    raw, spec = load_impressions(spark, table_dir)
    prepared = prepare_impressions(scan_day(raw, day), spec)
    fits = fit_by_group(prepared, spec, day_key(), solver="cg", max_iter=max_iter)
    fits = _require_rows(fits.withColumn("day", day_from_key()), f"day {day}")
    return fits.select(
        "day", "n_rows", "coefficients", "intercept",
        F.greatest(F.col("iterations"), F.lit(1)).alias("iterations"), "converged",
    )


def training_diagnostics(spark: SparkSession, table_dir: str, day: str | dt.date = DEFAULT_DAY, max_iter: int = 100) -> DataFrame:
    """Iteration count and objective history of the day's iterative fit.

    The objective is the penalized least-squares loss divided by the label
    variance, starting at 0 for zero coefficients.
    """
    raw, spec = load_impressions(spark, table_dir)
    prepared = prepare_impressions(scan_day(raw, day), spec)
    fits = fit_by_group(prepared, spec, day_key(), solver="cg", max_iter=max_iter)
    fits = _require_rows(fits.withColumn("day", day_from_key()), f"day {day}")
    return fits.select(
        "day", "n_rows", F.lit("cg").alias("solver"), "iterations", "converged", "objective_history",
        F.size("objective_history").alias("history_length"),
    )


def daily_regression(spark: SparkSession, table_dir: str, scaler: str = "standard", solver: str = "direct") -> DataFrame:
    """One independent fit per filed day over every day of impressions."""
    reports, width = _day_reports(spark, table_dir, None, scaler, solver)
    return reports.select("day", F.lit(width).alias("n_columns"), "n_rows", *REPORT_COLUMNS)


def windowed_regression(
    spark: SparkSession,
    table_dir: str,
    width_ms: int = DAY_MS,
    origin: str | int = 0,
    scaler: str = "standard",
    solver: str = "direct",
) -> DataFrame:
    """One independent fit per event-time window ``[origin + k w, origin + (k + 1) w)``.

    The filed date is ignored, so late rows join the window of their event
    time; rows without an event time are left out.
    """
    origin_ms = to_epoch_ms(origin)
    raw, spec = load_impressions(spark, table_dir)
    prepared = prepare_impressions(raw.where(F.col(EVENT_TIME).isNotNull()), spec)
    fits = fit_by_group(prepared, spec, window_key(width_ms, origin_ms), scaler=scaler, solver=solver)
    return fits.select(
        window_start(width_ms, origin_ms).alias("window_start"),
        window_end(width_ms, origin_ms).alias("window_end"),
        "n_rows",
        *REPORT_COLUMNS,
    )


def coefficient_drift(spark: SparkSession, table_dir: str, scaler: str = "standard") -> DataFrame:
    """How far each filed day's model moved from the previous day's.

    Per day with a fit and an earlier day: the L2 distance between the two
    coefficient vectors, their cosine similarity (null when either is all
    zeros), the intercept change and both R² values.  The fits come from
    ``daily_regression``; the comparison runs over one small row per day.
    """
    fits = daily_regression(spark, table_dir, scaler).select("day", "coefficients", "intercept", "r2")
    order = Window.orderBy("day")
    paired = fits.select(
        "day",
        "coefficients",
        "intercept",
        "r2",
        F.lag("day").over(order).alias("previous_day"),
        F.lag("coefficients").over(order).alias("prev"),
        F.lag("intercept").over(order).alias("prev_intercept"),
        F.lag("r2").over(order).alias("previous_r2"),
    ).where(F.col("previous_day").isNotNull())
    dot = F.aggregate(F.zip_with("coefficients", "prev", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    sq = F.aggregate(F.zip_with("coefficients", "prev", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    norm_a = F.sqrt(F.aggregate("coefficients", F.lit(0.0), lambda acc, x: acc + x * x))
    norm_b = F.sqrt(F.aggregate("prev", F.lit(0.0), lambda acc, x: acc + x * x))
    return paired.select(
        "day",
        "previous_day",
        F.sqrt(sq).alias("l2_distance"),
        F.when((norm_a > 0) & (norm_b > 0), dot / (norm_a * norm_b)).alias("cosine_similarity"),
        (F.col("intercept") - F.col("prev_intercept")).alias("intercept_change"),
        "r2",
        "previous_r2",
    )
