"""The trie of shared conversation beginnings, found by peeling off last turns.

A node is a distinct sequence of first turns, and the conversations that begin
with it are its members.  The longest conversations come first.  At every depth
those that end there are merged with the nodes that survive from one turn
deeper; then the last turn is stripped and what is left is grouped again.  So each
node is found once, together with the sums over everything below it, and rows
that have become equal are merged before they are shuffled: a beginning that
most conversations share costs no more than any other.

Long conversations soon part from all others.  What a single path has to itself
is peeled off whole, so the number of steps follows the longest shared beginning.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.tables import written
from ridgeline.session import work_dir

# A path of more turns is looked at here, and at every doubling, for the place from which it has no company.
FIRST_CUT = 8
# Numbers are joined to texts of about this many characters before they are hashed in order.
PIECE_CHARS = 1 << 20


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: per turn, in order, a hash of role and text and the text's code points.

    ``conversations`` names further conversations by ``conv_id``, which may have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.md5(role.cast("binary")), F.md5(text.cast("binary"))).cast("binary")))
    turn = F.struct("turn", key.alias("key"), F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["chars"])).alias("path"))


def node_of(path: Column) -> Column:
    """A node's key: a hash of all hashes on its path."""
    return F.md5(F.array_join(F.transform(path, lambda t: F.hex(t["key"])), "").cast("binary"))


def _cut_tails(merged: DataFrame) -> DataFrame:
    """Add ``cut``: the depth below which a path shares no node with another one; null if it ends before.

    A beginning that is counted once has a single path, named by its smallest conversation.
    """
    doubled = F.transform(F.sequence(F.lit(0), F.lit(26)), lambda k: (F.lit(FIRST_CUT) * F.pow(F.lit(2), k)).cast("int"))
    depths = F.explode(F.filter(doubled, lambda d: d < F.size("path"))).alias("cut")
    begun = merged.where(F.size("path") > FIRST_CUT).select("conv_id", "path", depths)
    begun = begun.select("conv_id", "cut", node_of(F.slice("path", 1, F.col("cut"))).alias("begins"))
    alone = begun.groupBy("begins").agg(F.count("*").alias("n"), F.max("conv_id").alias("conv_id"), F.max("cut").alias("cut"))
    return merged.join(alone.where("n = 1").groupBy("conv_id").agg(F.min("cut").alias("cut")), "conv_id", "left")


def _tail_nodes(merged: DataFrame, saved_below: Callable[[Column], Column]) -> DataFrame:
    """The nodes below each cut: a chain with the members of its path."""
    last = F.size("path")
    node = lambda d: F.struct(d.cast("long").alias("depth"), (d < last).cast("long").alias("n_children"), saved_below(d - 1).alias("saved_tokens"))
    chain = F.inline(F.transform(F.sequence(F.col("cut") + 1, last), node))
    chain = merged.where("cut is not null").select(node_of(F.col("path")).alias("end"), "conv_id", "n_convs", chain)
    node = F.when(F.col("n_children") == 0, F.col("end")).otherwise(F.concat("end", F.lit("/"), "depth")).alias("node")
    parent, leaves = F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_leaves")
    return chain.select(node, "depth", "conv_id", parent, "n_convs", "n_children", leaves, "saved_tokens")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie over ``conversation_paths``.

    Returns ``node`` (where a conversation ends, it is ``node_of`` its path), ``depth``
    (0 for the root, which has no turns), ``conv_id`` (the
    smallest member), ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children below it, itself included) and
    ``saved_tokens``: over the node and all below it, the code points of the last text
    for every member but one.

    Null roles and texts are empty ones.  Turns go by ``turn``, null first, ties by a
    hash of their role and text; repeated rows are turns of their own.  Rows without
    a ``conv_id`` belong to no conversation, and other columns are ignored.  No
    conversations give no nodes.  There is one job per depth, up to at most twice the
    length of the longest beginning that different conversations share.
    """
    spark = paths.sparkSession
    merged = written(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie_paths")
    merged = written(_cut_tails(merged), "trie_conversations")

    def saved_below(depth: Column) -> Column:
        """The texts deeper on the path, for all its conversations but one."""
        chars = F.aggregate(F.slice("path", depth + 1, F.size("path")), F.lit(0).cast("long"), lambda s, t: s + t["chars"])
        return F.when(F.col("n_convs") == 1, F.lit(0).cast("long")).otherwise((F.col("n_convs") - 1) * chars)

    cut, has_tail = F.coalesce("cut", F.size("path")), F.col("cut").isNotNull().cast("long")
    sums = [has_tail.alias("n_children"), has_tail.alias("n_leaves"), saved_below(cut).alias("saved_tokens")]
    ended = written(merged.select(F.slice("path", 1, cut).alias("path"), "conv_id", "n_convs", *sums, cut.alias("ends_at")), "trie_ends", "ends_at")
    deepest = ended.agg(F.max("ends_at")).first()[0] or 0
    folder = work_dir(spark, "trie_nodes")
    nodes = None
    for depth in range(deepest, -1, -1):
        new = ended.where(F.col("ends_at") == depth).drop("ends_at")
        if nodes is not None:
            new = new.unionByName(nodes.select(F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens"))
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        nodes = new.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums)
        nodes = nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
        if depth:
            nodes = nodes.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("path")[depth - 1]["chars"])
        at = os.path.join(folder, f"depth={depth}")
        nodes.write.option("compression", "zstd").parquet(at)
        nodes = spark.read.schema(nodes.schema).parquet(at)

    schema = T.StructType([*nodes.schema, T.StructField("depth", T.IntegerType())])
    found = spark.read.schema(schema).parquet(folder).withColumn("node", node_of(F.col("path")))
    above = F.when(F.col("depth") > 0, node_of(F.slice("path", 1, F.greatest(F.col("depth") - 1, F.lit(0)))))
    parents = found.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tails = _tail_nodes(merged, saved_below)
    shared = found.withColumn("above", above).join(parents, "above", "left").withColumn("depth", F.col("depth").cast("long"))
    return shared.select(tails.columns).unionByName(tails)


def numbers_digest(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Per ``key`` the SHA-256 of its numbers in ascending order, joined by commas: columns ``key`` and ``digest``.

    Many tasks sort and join the numbers of a large group; the one that hashes them
    reads a few long texts in order and keeps none of them.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(of: str, numbers: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": [of], "first": [numbers[0]], "piece": [",".join(map(str, numbers))]})

        now, numbers = None, []
        for batch in batches:
            for of, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if numbers and (of != now or len(numbers) >= PIECE_CHARS // 10):
                    yield piece(now, numbers)
                    numbers = []
                now = of
                numbers.append(n)
        if numbers:
            yield piece(now, numbers)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done: list[tuple[str, str]] = []
            for of, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state and of == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = of, hashlib.sha256()
                state.update(piece.encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array([d[0] for d in done], pa.string()), "digest": pa.array([d[1] for d in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"key": [now], "digest": [state.hexdigest()]})

    rows = rows.select(F.col(key).cast("string").alias("key"), F.col(number).cast("long").alias("number")).where("key is not null and number is not null")
    pieces = rows.repartitionByRange("key", "number").sortWithinPartitions("key", "number").mapInArrow(join, "key string, first long, piece string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, digest string")
