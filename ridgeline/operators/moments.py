"""Per-group first and second moments of a vector and a label, computed in one scan.

Each task reduces its rows to one partial per group: count, mean, centered
co-moment matrix, min and max (NumPy over Arrow batches, ``mapInArrow``).
Partials are then merged pairwise with the parallel (Chan) update:

    M = M_a + M_b + n_a n_b / (n_a + n_b) (mean_b - mean_a)(mean_b - mean_a)^T

While a group has fewer rows than half the width, its centered rows take less
room than the matrix that follows from them, and are kept in its place.

Tasks merge sorted partials one after another, so they hold a fixed number of
groups however many groups or partials there are.  The state per group is bounded
by its rows and by the vector width (``(width + 1)^2 / 2`` doubles).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import materialize

GROUP = "__g"

# Groups that a task holds before it hands them on; a group met again later starts another partial.
HELD_GROUPS = 128
# A group's partials are first merged in this many places side by side, then in one.
MERGE_PLACES = 64

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField(GROUP, T.LongType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("mean", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("tri", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("mn", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("mx", T.ArrayType(T.DoubleType(), False), False),
    ]
)


_ARROW_DOUBLES = pa.list_(pa.field("element", pa.float64(), False))
_ARROW_SCHEMA = pa.schema(
    [pa.field(GROUP, pa.int64(), False), pa.field("n", pa.int64(), False)]
    + [pa.field(name, _ARROW_DOUBLES, False) for name in ("mean", "tri", "mn", "mx")]
)


def _moments_batch(states: list[tuple]) -> pa.RecordBatch:
    """One row per ``(group, n, mean, tri, mn, mx)``."""
    groups, counts, *vectors = zip(*states)
    lists = []
    for rows in vectors:
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)), type=_ARROW_DOUBLES))
    return pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(counts, pa.int64()), *lists], schema=_ARROW_SCHEMA)


def _triangle(tri: np.ndarray, dim: int) -> np.ndarray:
    """The upper triangle of the co-moment matrix, whichever form ``tri`` has."""
    if len(tri) == dim * (dim + 1) // 2:
        return tri
    rows = tri.reshape(-1, dim)
    return (rows.T @ rows)[np.triu_indices(dim)]


def _of_rows(key: int, rows: np.ndarray) -> tuple:
    """The moments of one group's rows."""
    n, dim = rows.shape
    mean = rows.mean(axis=0)
    centered = rows - mean
    tri = centered.ravel() if n <= dim // 2 else (centered.T @ centered)[np.triu_indices(dim)]
    return key, n, mean, tri, rows.min(axis=0), rows.max(axis=0)


def _joined(a: tuple, b: tuple) -> tuple:
    """The moments of two parts of a group together."""
    key, n_a, mean_a, tri_a, mn_a, mx_a = a
    _, n_b, mean_b, tri_b, mn_b, mx_b = b
    n, dim, apart = n_a + n_b, len(mean_a), mean_b - mean_a
    mean = mean_a + apart * (n_b / n)
    if n <= dim // 2:
        tri = np.concatenate([(tri_a.reshape(-1, dim) + (mean_a - mean)).ravel(), (tri_b.reshape(-1, dim) + (mean_b - mean)).ravel()])
    else:
        tri = _triangle(tri_a, dim) + _triangle(tri_b, dim) + (n_a * n_b / n) * np.outer(apart, apart)[np.triu_indices(dim)]
    return key, n, mean, tri, np.minimum(mn_a, mn_b), np.maximum(mx_a, mx_b)


def _partials(width: int):
    dim = width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            g = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            z = np.empty((b.num_rows, dim))
            z[:, :width] = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, width)
            z[:, width] = b.column(2).to_numpy(zero_copy_only=False)
            order = np.argsort(g, kind="stable")
            keys, starts = np.unique(g[order], return_index=True)
            for key, at in zip(keys.tolist(), np.split(order, starts[1:])):
                found = _of_rows(key, z[at])
                if key in held:
                    found = _joined(held[key], found)
                elif len(held) == HELD_GROUPS:
                    yield _moments_batch(list(held.values()))
                    held.clear()
                held[key] = found
        if held:
            yield _moments_batch(list(held.values()))

    return run


def partial_moments(df: DataFrame, group: str, vec: str, label: str, width: int) -> DataFrame:
    """At least one partial per (task, group): count, mean, centered co-moments, min and max."""
    src = df.select(F.col(group).cast("long").alias(GROUP), F.col(vec), F.col(label).cast("double"))
    return src.mapInArrow(_partials(width), PARTIAL_SCHEMA)


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring partials of the same group, one after another."""
    states: list[tuple] = []  # the last one may still grow
    for b in batches:
        if b.num_rows == 0:
            continue
        vectors = [np.split(c.flatten().to_numpy(zero_copy_only=False), np.cumsum(c.value_lengths())[:-1]) for c in b.columns[2:]]
        for part in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), *vectors):
            if states and states[-1][0] == part[0]:
                states[-1] = _joined(states[-1], part)
                continue
            if len(states) == HELD_GROUPS:
                yield _moments_batch(states)
                states = []
            states.append((*part[:2], *(v.copy() for v in part[2:])))  # a view would keep its whole batch in memory
    if states:
        yield _moments_batch(states)


def merge_moments(partials: DataFrame) -> DataFrame:
    """Merge partials into one row per group: n, mean, min, max and ``tri``, from which ``full_matrix`` makes M.

    ``tri`` holds the centered co-moments ``M[i, j]`` for ``i <= j`` in row-major
    order over the ``width + 1`` dimensions (features, then the label).  For a group
    of at most half as many rows it holds the centered rows, one after another.
    """
    place = F.pmod(F.xxhash64("n", "mean"), F.lit(MERGE_PLACES))
    spread_out = partials.select(*PARTIAL_SCHEMA.names).repartition(GROUP, place).sortWithinPartitions(GROUP)
    few = spread_out.mapInArrow(_merge_sorted, PARTIAL_SCHEMA)
    return few.repartition(GROUP).sortWithinPartitions(GROUP).mapInArrow(_merge_sorted, PARTIAL_SCHEMA)


def group_moments(df: DataFrame, group: str, vec: str, label: str, width: int) -> DataFrame:
    """Per-group moments of ``[vec, label]`` over all rows of each group, computed now and kept for reuse."""
    return materialize(merge_moments(partial_moments(df, group, vec, label, width)), durable=True)


def full_matrix(tri: np.ndarray, dim: int) -> np.ndarray:
    """The symmetric co-moment matrix from its upper triangle or from the centered rows."""
    m = np.zeros((dim, dim))
    iu = np.triu_indices(dim)
    m[iu] = _triangle(tri, dim)
    m[(iu[1], iu[0])] = m[iu]
    return m
