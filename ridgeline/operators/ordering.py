"""Global row positions in a sort order, computed without funnelling rows through one task.

The rows are range-partitioned and sorted by Spark; each row's position is its
partition's offset (a prefix sum over per-partition counts, one small row per
partition) plus its index inside the partition.  A key that holds a large share
of the rows is split across partitions by the range partitioner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import join_small, materialize

_PART_BITS = 33


def with_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add a 0-based BIGINT ``out`` giving each row's place in ``order``.

    ``order`` should be total (end with enough tiebreak columns) for the
    positions of tied rows to be repeatable.
    """
    # The sorted rows are written once (a checkpoint in the shared folder, not executor memory) so
    # partition counts and row indexes come from the same partitioning.
    ordered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    ordered = materialize(ordered.withColumn("__pid", F.shiftright(F.col("__mid"), _PART_BITS)), durable=True)
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select(
        "__pid",
        (F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    joined = join_small(ordered, offsets, "__pid", bytes_per_row=16)
    local = F.col("__mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return joined.withColumn(out, (F.col("__off") + local).cast("long")).drop("__mid", "__pid", "__off")
