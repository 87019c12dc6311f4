"""Folding the moment rows of a long-running fit into one row per window.

Every batch of a stream leaves a row of moments for each window it touched.  A
fold merges those of a window and remembers which batches the result holds.  It
writes a new state beside the last one and names it only when it is complete.
So a fold that fails changes nothing, one that is repeated finds no batch to
add, and a batch that comes late is added by the next fold.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.moments import GROUP, PARTIAL_SCHEMA, merge_moments
from ridgeline.operators.ridge import solve_groups
from ridgeline.session import path_exists
from ridgeline.streaming.state import overwrite_partitions

MOMENTS = PARTIAL_SCHEMA.names


class MomentLog:
    """Moment rows by batch under ``root``, and the state they are folded into."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = os.path.join(root, "rows")
        self.states_path = os.path.join(root, "states")
        self.folds_path = os.path.join(root, "folds")

    def add(self, moments: DataFrame) -> None:
        """Keep the moment rows of some batches, given by ``batch_id``; a batch written again replaces its rows."""
        overwrite_partitions(moments.select(*MOMENTS, "batch_id"), self.rows_path, ["batch_id"])

    def state(self) -> DataFrame | None:
        """The newest complete state: a row of moments per window, and ``batches``, the batches it holds."""
        if not path_exists(self.spark, self.folds_path):
            return None
        newest = self.spark.read.parquet(self.folds_path).agg(F.max(F.struct("number", "name"))).first()[0]
        return self.spark.read.parquet(os.path.join(self.states_path, newest.name)) if newest else None

    def fold(self) -> DataFrame:
        """Merge all moment rows that the state does not hold yet into it, and return the new state."""
        rows, state = self.spark.read.parquet(self.rows_path), self.state()
        number = 0
        if state is not None:
            rows = rows.join(state.select(GROUP, F.explode("batches").alias("batch_id")), [GROUP, "batch_id"], "left_anti")
            number = self.spark.read.parquet(self.folds_path).agg(F.max("number")).first()[0] + 1
        moments = rows.select(*MOMENTS)
        held = rows.groupBy(GROUP).agg(F.collect_list("batch_id").alias("batches"))  # a window meets few batches
        if state is not None:
            moments = moments.unionByName(state.select(*MOMENTS))
            held = held.unionByName(state.select(GROUP, "batches")).groupBy(GROUP).agg(F.flatten(F.collect_list("batches")).alias("batches"))
        folded = merge_moments(moments).join(held.select(GROUP, F.array_sort("batches").alias("batches")), GROUP)
        name = uuid.uuid4().hex
        folded.write.parquet(os.path.join(self.states_path, name))
        self.spark.createDataFrame([(number, name)], "number long, name string").coalesce(1).write.mode("append").parquet(self.folds_path)
        return self.state()

    def reports(self, n_unscaled: int, scaler: str = "standard") -> DataFrame:
        """The fit of every window from the folded state alone, and ``n_batches``, the moment rows in it."""
        state = self.state()
        fits = solve_groups(state.select(*MOMENTS), n_unscaled, scaler)
        return fits.join(state.select(GROUP, F.size("batches").cast("long").alias("n_batches")), GROUP)
