"""Exact top-k search by locating each query's k-th score in global histograms.

All scores are integers.  A pass scores every query against every vector, block
by block, and counts the scores of each query in equal bins; the counts of all
blocks together say which bin holds the k-th highest.  The next pass splits
only that bin, until it is one value wide.  A last pass keeps what reaches the
k-th score, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.tables import meet_all, written

BINS = 256
ROWS_PER_BLOCK = 2048
EXACT_FLOAT = float(1 << 53)


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down; broken vectors are left out.

    Null and empty vectors and those with a null, NaN or infinite component take no part.
    """
    parts = F.col(vector_col).cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(parts) > 0) & sound).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector")
    )


def _blocks(rows: DataFrame, prefix: str, rows_per_block: int) -> DataFrame:
    """Pack rows of ``vec_id``, ``vector`` and any whole-number columns into blocks of equal width."""
    extra = [c for c in rows.columns if c not in ("vec_id", "vector")]
    names = ["vec_id", *extra]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths)
            for width in np.unique(widths):
                chosen = np.flatnonzero(widths == width)
                for at in range(0, len(chosen), rows_per_block):
                    block = chosen[at : at + rows_per_block]
                    matrix = flat[(ends[block] - width)[:, None] + np.arange(width)]
                    largest = int(np.abs(matrix).max(initial=0))
                    small = next(t for t in ("<i1", "<i2", "<i4", "<i8") if largest <= np.iinfo(t).max)
                    numbers = [np.asarray(batch.column(n).to_numpy(zero_copy_only=False), "<i8")[block].tobytes() for n in names]
                    yield pa.RecordBatch.from_pydict(
                        {"width": pa.array([int(width)], pa.int32()), "kind": [small], "matrix": [matrix.astype(small).tobytes()]}
                        | {n: [v] for n, v in zip(names, numbers)}
                    )

    schema = "width int, kind string, matrix binary, " + ", ".join(f"{n} binary" for n in names)
    packed = rows.mapInArrow(pack, schema)
    return packed.select(*(F.col(c).alias(f"{prefix}_{c}") for c in packed.columns))


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and the integer inner products between a pair of blocks."""
    width = row["q_width"]
    queries = np.frombuffer(row["q_matrix"], row["q_kind"]).reshape(-1, width)
    vectors = np.frombuffer(row["v_matrix"], row["v_kind"]).reshape(-1, width)
    bound = width * float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < EXACT_FLOAT else np.int64
    scores = (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
    return np.frombuffer(row["q_vec_id"], "<i8"), np.frombuffer(row["v_vec_id"], "<i8"), scores


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows (all, if there are fewer).

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` picks the
    queries by ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  Vectors of another length than
    the query's are no candidates; rows that repeat an id are candidates of their
    own and a single query, by the lowest vector if they differ; no rows give no rows.
    """
    vectors = written(vectors, "search_vectors")
    store = written(_blocks(vectors, "v", rows_per_block), "search_blocks")
    queries = written(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "search_queries")
    largest = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    bound = vectors.agg(F.max(largest)).first()[0] or 0.0
    bound = min(bound, float(1 << 61))
    width = 1
    while width * BINS < 2 * bound + 2:
        width *= BINS

    # low: the lowest score of the bins being counted; above: how many scores are known to lie over them.
    state = queries.withColumn("low", F.lit(-int(bound) - 1).cast("long")).withColumn("above", F.lit(0).cast("long"))

    def pairs(state: DataFrame) -> DataFrame:
        """Every block of queries, the stated set, beside every block of vectors."""
        return meet_all(store, _blocks(state, "q", rows_per_block // 4), ("v_width", "q_width"))

    while True:
        step, shift = width, width.bit_length() - 1

        def count(batches: Iterator[pa.RecordBatch], shift: int = shift) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                query_ids, vec_ids, scores = _scores(row)
                low = np.frombuffer(row["q_low"], "<i8")
                bins = np.clip((scores - low[:, None]) >> shift, -1, BINS)
                bins[query_ids[:, None] == vec_ids] = -1
                slots = np.arange(len(low))[:, None] * (BINS + 2) + bins + 1
                counts = np.bincount(slots.ravel(), minlength=len(low) * (BINS + 2)).reshape(len(low), -1)[:, 1:-1]
                # Bins below a block's own k-th score cannot hold the k-th of all.
                higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, found = np.nonzero((counts > 0) & (higher < k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(found.astype(np.int32)), pa.array(counts[query, found])],
                    ["vec_id", "bin", "n"],
                )

        counts = pairs(state).mapInArrow(count, "vec_id long, bin int, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        # At most BINS rows per query are ordered here.
        downward = Window.partitionBy("vec_id").orderBy(F.col("bin").desc())
        counts = counts.withColumn("reached", F.sum("n").over(downward))
        counts = counts.join(state.select("vec_id", "above").distinct(), "vec_id")
        reached = F.col("above") + F.col("reached")
        hit = F.when(reached >= k, F.struct("bin", (reached - F.col("n")).alias("passed")))
        hits = counts.groupBy("vec_id").agg(F.max(hit).alias("hit"))
        # A query with fewer than k partners has no k-th score: its lowest bin stays open, so all of them count.
        found = state.select("vec_id", "low", "above").distinct().join(hits, "vec_id", "left")
        found = found.select(
            "vec_id",
            (F.col("low") + F.coalesce(F.col("hit.bin"), F.lit(0)) * step).cast("long").alias("low"),
            F.coalesce("hit.passed", "above").alias("above"),
        )
        state = written(queries.join(found.hint("merge"), "vec_id"), "search_state")
        if width == 1:
            break
        width //= BINS

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            query_ids, vec_ids, scores = _scores(row)
            low = np.frombuffer(row["q_low"], "<i8")
            query, vector = np.nonzero((scores >= low[:, None]) & (query_ids[:, None] != vec_ids))
            score, ids = scores[query, vector], vec_ids[vector]
            order = np.lexsort((ids, -score, query))
            query, ids, score = query[order], ids[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k  # of a block's ties, only the first k can be among the first k of all
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query[best]]), pa.array(ids[best]), pa.array(score[best])], ["query_id", "vec_id", "score"]
            )

    best = pairs(state).mapInArrow(keep, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(by_score).cast("int")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
