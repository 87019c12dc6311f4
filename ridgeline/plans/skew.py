"""Where distributions differ: features between the log and the topic, rows between windows and tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators import messages as M
from ridgeline.plans.common import load_impressions, load_prepared, window_key
from ridgeline.session import join_small, materialize
from ridgeline.sources.tables import read_table
from ridgeline.spec import EVENT_TIME

WINDOW_SECONDS = (30, 3_600, 86_400)


def distribution_distance(values: DataFrame) -> DataFrame:
    """Compare two sets of numbers per ``slot``: counts, means and the greatest gap between their distributions.

    ``values`` holds ``slot``, ``value`` and how often the value occurs in either
    set (``n_log``, ``n_topic``), once per slot and value.  Running totals come from one distributed
    sort: totals within each range of values, plus those of the ranges before it.
    """
    ranged = values.repartitionByRange("slot", "value").withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, durable=True)
    per_range = ranged.groupBy("slot", "range").agg(F.sum("n_log").alias("log"), F.sum("n_topic").alias("topic"))
    # A row per slot and range it reaches into.
    whole = Window.partitionBy("slot")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_range.select(
        "slot",
        "range",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("log", "topic")),
        *(F.sum(c).over(whole).alias(f"{c}_total") for c in ("log", "topic")),
    )
    within = Window.partitionBy("slot", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumns({"log_here": F.sum("n_log").over(within), "topic_here": F.sum("n_topic").over(within)})
    running = join_small(running, totals, ["slot", "range"], bytes_per_row=64)
    share = lambda c: (F.col(f"{c}_before") + F.col(f"{c}_here")) / F.col(f"{c}_total")
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n))
    gap = F.when((F.col("log_total") > 0) & (F.col("topic_total") > 0), F.abs(share("log") - share("topic")))
    return running.groupBy("slot").agg(
        F.sum("n_log").alias("n_log"), F.sum("n_topic").alias("n_topic"),
        mean("n_log").alias("mean_log"), mean("n_topic").alias("mean_topic"), F.max(gap).alias("distance"),
    )


def serving_skew(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each exported feature's distribution in the impression log against the message topic.

    ``distance`` is the greatest difference between the shares of values up to
    any number; it and a set's mean are null where a set has no rows.
    """
    prepared, spec = load_prepared(spark, table_dir)
    decoded = M.decode_records(read_table(spark, table_dir, "feed_messages"), spec)
    topic = M.usable_rows(decoded, spec, [])
    as_numbers = F.array(*[F.col(f"`{c}`").cast("double") for c in spec.exported])
    both = prepared.select(as_numbers.alias("v"), F.lit(1).alias("log")).unionByName(topic.select(as_numbers.alias("v"), F.lit(0).alias("log")))
    cells = both.select("log", F.posexplode("v").alias("slot", "value")).groupBy("slot", "value")
    values = cells.agg(F.sum("log").alias("n_log"), F.sum(1 - F.col("log")).alias("n_topic"))
    names = spark.createDataFrame(list(enumerate(spec.exported)), "slot int, column_name string")
    none = F.lit(0).cast("long")
    return names.join(distribution_distance(values), "slot", "left").select(
        "column_name", F.coalesce("n_log", none).alias("n_log"), F.coalesce("n_topic", none).alias("n_topic"),
        "mean_log", "mean_topic", "distance",
    )


def window_skew_profile(spark: SparkSession, table_dir: str, lengths: Sequence[int] = WINDOW_SECONDS) -> DataFrame:
    """Rows per event-time window and per scan task for several window lengths (seconds), to size windows before a fit.

    ``skew`` compares a window with the mean of its length; ``n_tasks`` and
    ``max_task_rows`` say how the scan deals its rows to tasks.
    """
    raw, _ = load_impressions(spark, table_dir)
    windows = F.array(*[F.struct(F.lit(s).cast("long").alias("s"), window_key(1000 * s).alias("k")) for s in lengths])
    rows = raw.where(F.col(EVENT_TIME).isNotNull()).select(F.spark_partition_id().alias("task"), F.explode(windows).alias("w"))
    per_task = rows.groupBy("w.s", "w.k", "task").agg(F.count(F.lit(1)).alias("n"))
    profile = per_task.groupBy("s", "k").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_tasks"), F.max("n").alias("max_task_rows")
    )
    profile = materialize(profile)
    profile = join_small(profile, profile.groupBy("s").agg(F.avg("n_rows").alias("mean")), "s", bytes_per_row=16)
    return profile.select(
        F.col("s").alias("window_seconds"), F.timestamp_seconds(F.col("s") * F.col("k")).alias("window_start"),
        "n_rows", (F.col("n_rows") / F.col("mean")).alias("skew"), "n_tasks", "max_task_rows",
    )
