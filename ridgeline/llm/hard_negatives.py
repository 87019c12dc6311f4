"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Scores are exact inner products of whole numbers.  Several candidates are
multiplied at once: a component of each, shifted to be no less than zero, goes
into a field of its own of one wide integer (Kronecker packing), and a single
product with the anchor's component serves all of them.  The fields are wide
enough for a whole score, so they never run into each other and the scores are
read off the sum.  Wide integers of up to 53 bits are exact as floating-point
numbers, in which the processor multiplies matrices fastest; longer ones are
Python's own.

The anchors are a stated set of queries.  They meet all rows in blocks, each
block sends on only its best rows, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.tables import meet_all, written

ANCHORS_PER_BLOCK = 256
ROWS_PER_BLOCK = 2048
EXACT_BITS = 53
# Candidates to a wide integer where the scores are too large for floating-point numbers.
LONG_FIELDS = 8

_KINDS = ("<i1", "<i2", "<i4", "<i8")


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, exactly; both hold whole numbers, one vector a line."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    anchors, rows = (m if abs(m).max() < 1 << 31 else m.astype(object) for m in (anchors.astype(np.int64), rows.astype(np.int64)))
    lowest = rows.min()
    biased = rows - lowest
    largest = int(abs(anchors).sum(axis=1).max()) * int(biased.max())
    bits = largest.bit_length() + 1  # the sign takes one
    short = bits <= EXACT_BITS
    kind, fields = (np.float64, EXACT_BITS // bits) if short else (object, LONG_FIELDS)
    groups = -(-len(rows) // fields)
    padded = np.zeros((groups * fields, rows.shape[1]), kind)
    padded[: len(rows)] = biased
    shift = [kind(1 << bits * field) if short else 1 << bits * field for field in range(fields)]
    wide = sum(padded[field * groups : (field + 1) * groups] * shift[field] for field in range(fields))
    products = anchors.astype(kind) @ wide.T
    # Half a field added to each makes all of them positive, so that none borrows from the next.
    half = 1 << bits - 1
    products = (products.astype(np.int64) if short else products) + sum(half << bits * field for field in range(fields))
    parts = [(products >> bits * field & (1 << bits) - 1) - half for field in range(fields)]
    return np.concatenate(parts, axis=1)[:, : len(rows)] + anchors.sum(axis=1)[:, None] * lowest


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``k`` highest allowed scores of each line, ties to the smaller id."""
    if scores.shape[1] > k:
        bar = np.partition(np.where(allowed, scores, scores.min() - 1), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= bar[:, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    within = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[within], column[within]


def whole_rows(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component times ``scale`` and rounded down.

    Rows without an id, a label or a vector, and those with an empty vector or a
    null, NaN or infinite component, are left out.
    """
    parts = F.col(vector_col).cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(parts) > 0) & sound)
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))


def _blocks(rows: DataFrame, prefix: str, size: int) -> DataFrame:
    """Rows of equal width together: the matrix of their vectors and, as bytes, each other column."""
    names = [c for c in rows.columns if c != "vector"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths)
            numbers = {n: batch.column(n).to_numpy(zero_copy_only=False).astype("<i8") for n in names}
            for width in np.unique(widths):
                chosen = np.flatnonzero(widths == width)
                for at in range(0, len(chosen), size):
                    block = chosen[at : at + size]
                    matrix = flat[(ends[block] - width)[:, None] + np.arange(width)]
                    kind = next((k for k in _KINDS if np.iinfo(k).min < matrix.min() and matrix.max() <= np.iinfo(k).max), _KINDS[-1])
                    yield pa.RecordBatch.from_pydict(
                        {"width": pa.array([int(width)], pa.int32()), "kind": [kind], "matrix": [matrix.astype(kind).tobytes()]}
                        | {n: [v[block].tobytes()] for n, v in numbers.items()}
                    )

    packed = rows.mapInArrow(pack, "width int, kind string, matrix binary, " + ", ".join(f"{n} binary" for n in names))
    return packed.select(*(F.col(c).alias(f"{prefix}_{c}") for c in packed.columns))


def _meet(anchors: DataFrame, store: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows with vectors of the same width."""
    return meet_all(store, _blocks(anchors, "a", ANCHORS_PER_BLOCK), ("r_width", "a_width"))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each pair of blocks the scores and, by name, the anchors' and the rows' other columns."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            matrices = (np.frombuffer(row[f"{side}_matrix"], row[f"{side}_kind"]).reshape(-1, row[f"{side}_width"]) for side in "ar")
            yield inner_products(*matrices), {n: np.frombuffer(v, "<i8") for n, v in row.items() if isinstance(v, bytes) and "matrix" not in n}


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, lowest: int = 30, highest: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a band of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (see ``whole_rows``), and
    ``is_anchor`` picks the anchors by these.  An anchor's positives are its first
    ``n_positives`` other rows of the same label, by score, ties to the smaller id.
    Negatives score from ``lowest`` to ``highest`` percent of the positive's score,
    so a positive with a negative score has none.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Vectors of another length than the anchor's take no part for it.  Rows that
    repeat an id are candidates of their own but a single anchor, by the lowest
    vector if they differ; rows with the anchor's id are never its partners.  No
    anchors, or no rows of other labels, give no rows.
    """
    vectors = written(vectors, "negatives_vectors")
    store = written(_blocks(vectors, "r", ROWS_PER_BLOCK), "negatives_blocks")
    anchors = vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")
    anchors = written(anchors, "negatives_anchors")

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scores, of in _scored(batches):
            allowed = (of["a_label"][:, None] == of["r_label"]) & (of["a_vec_id"][:, None] != of["r_vec_id"])
            line, column = best(scores, allowed, of["r_vec_id"], n_positives)
            found = [of["a_vec_id"][line], of["r_vec_id"][column], scores[line, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["anchor_id", "positive_id", "positive_score"])

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "place", "negative_id", "positive_score", "negative_score"]
        for scores, of in _scored(batches):
            # An anchor has a line for each of its positives.
            allowed = of["a_label"][:, None] != of["r_label"]
            allowed &= (lowest * of["a_positive_score"][:, None] <= 100 * scores) & (100 * scores <= highest * of["a_positive_score"][:, None])
            line, column = best(scores, allowed, of["r_vec_id"], n_negatives)
            found = [of["a_vec_id"][line], of["a_positive_id"][line], of["a_place"][line], of["r_vec_id"][column]]
            found += [of["a_positive_score"][line], scores[line, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    by_score = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    found = _meet(anchors, store).mapInArrow(positives, "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= n_positives)
    asked = written(anchors.join(found.hint("merge"), F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "negatives_positives")

    schema = "anchor_id long, positive_id long, place long, negative_id long, positive_score long, negative_score long"
    by_score = Window.partitionBy("anchor_id", "place").orderBy(F.col("negative_score").desc(), "negative_id")
    found = _meet(asked, store).mapInArrow(negatives, schema)
    found = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
