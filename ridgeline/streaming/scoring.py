"""Score message rows as they arrive with a model that an earlier batch fit saved."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import messages as M
from ridgeline.operators.moments import GROUP, group_moments
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.operators.ridge import linear_score, scaled_model
from ridgeline.plans.common import DEFAULT_DAY, DESIGN, day_key, design_vector, load_impressions
from ridgeline.session import path_exists, work_dir
from ridgeline.sources.messages import Topic, stream_messages
from ridgeline.sources.tables import read_spec, scan_day
from ridgeline.spec import LABEL
from ridgeline.streaming.jobs import feed_topic, start_query
from ridgeline.streaming.state import overwrite_partitions

SCORES = "topic string, partition int, offset long, position int, target int, prediction double"


def save_day_model(spark: SparkSession, table_dir: str, day: str | dt.date, path: str) -> None:
    """Fit one filed day and save its coefficients, intercept and the factors its features are scaled by."""
    raw, spec = load_impressions(spark, table_dir)
    prepared = prepare_impressions(scan_day(raw, day), spec)
    design = design_vector(prepared, spec, [day_key().alias(GROUP)])
    # One row, bounded by the number of features.
    row = group_moments(design, GROUP, DESIGN, LABEL, spec.width).first()
    if row is None:
        raise ValueError(f"no impressions to fit for day {day}")
    coefficients, factors, intercept = scaled_model(row.asDict(), spec.one_hot_width)
    model = [(str(day), coefficients.tolist(), factors.tolist(), float(intercept))]
    schema = "day string, coefficients array<double>, factors array<double>, intercept double"
    spark.createDataFrame(model, schema).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[np.ndarray, float]:
    """Weights for unscaled features and intercept of a saved model."""
    row = spark.read.parquet(path).first()
    return np.array(row.coefficients) * np.array(row.factors), row.intercept


def stream_scoring(
    spark: SparkSession,
    table_dir: str,
    day: str | dt.date = DEFAULT_DAY,
    root: str | None = None,
    topic: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Predict the label of every usable message row with the model of an earlier filed day.

    The model is saved under ``root`` once; later starts there score from that
    copy and continue after the last finished batch.  A batch that is replayed
    replaces its own rows.  No statistic comes from the stream, so a prediction
    depends on its own row alone.
    """
    root = root or work_dir(spark, "stream_scoring")
    model, scored = os.path.join(root, "model"), os.path.join(root, "scores")
    if not path_exists(spark, os.path.join(model, "_SUCCESS")):
        save_day_model(spark, table_dir, day, model)
    weights, intercept = load_model(spark, model)
    spec = read_spec(spark, table_dir)
    place = ["topic", "partition", "offset"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = M.usable_rows(M.decode_records(batch, spec), spec, place)
        design = design_vector(rows, spec, [*place, "position"])
        scores = design.withColumn("prediction", linear_score(weights, intercept, DESIGN)).drop(DESIGN)
        overwrite_partitions(scores.withColumn("batch_id", F.lit(batch_id).cast("long")), scored, ["batch_id"])

    records = stream_messages(spark, topic or feed_topic(spark, table_dir), max_files_per_trigger)
    start_query(records.writeStream.foreachBatch(handle), os.path.join(root, "checkpoint"), None)
    if not path_exists(spark, scored):
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(scored)
