"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold.  No text is compared with all others: every set
samples a few of its shingles, the lowest under shared random orders, and meets
only the sets that sampled the same ones.  Groups that are still large are split
again by freshly sampled shingles; small groups are compared exactly.  A pair at
the threshold shares a sampled shingle with that probability, so the number of
runs follows from the wanted recall.

Texts with equal shingle sets form a class and are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.tables import written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
# Groups up to this size are compared pair by pair.
SMALL_GROUP = 1_000
# How often a group is split by sampled shingles before it is compared in tiles.
LEVELS = 3
# Freshly sampled shingles along which each member of a large group goes on.  Every run has its own
# on each level, so that a pair's chances in different runs are independent.
BRANCHES = 2

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class ShingleHasher(dict):
    """Hashes of all distinct five-word shingles of whole texts; words are split at white space."""

    most_words = 500_000

    def __missing__(self, word: str) -> int:
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number

    def shingles(self, text: str) -> np.ndarray:
        """Sorted hashes; a text of one to four words is a single shingle, an empty one has none."""
        if len(self) > self.most_words:
            self.clear()
        words = text.split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = max(1, len(words) - SHINGLE_WORDS + 1)
        out = np.zeros(size, np.uint64)
        for o in range(min(SHINGLE_WORDS, len(words))):
            out = _mixed(out * np.uint64(31) + hashes[o : o + size])
        return np.unique(out)


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold has met with the wanted probability, even where every group was split."""
    meets = threshold * (1 - (1 - threshold) ** BRANCHES) ** (LEVELS - 1)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def _row_key() -> Column:
    """A number for a row's id and text: ids may be missing or stand for several texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def _sets(docs: DataFrame, runs: int) -> DataFrame:
    """Per document its row key, the hash of its shingle set, the set's size and the shingle sampled on each level and run."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        salts = _mixed(np.arange(1, runs * (1 + (LEVELS - 1) * BRANCHES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for batch in batches:
            sizes, classes, chosen = [], [], []
            for text in batch.column(2).to_pylist():
                shingles = hasher.shingles(text)
                sizes.append(len(shingles))
                classes.append(int(_mixed(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                lowest = [int(_mixed(shingles ^ s).min().view(np.int64)) for s in salts] if len(shingles) else []
                chosen.append(lowest)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(classes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(chosen, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "set_hash", "set_size", "sampled"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(sample, "doc_id long, row_key long, set_hash long, set_size int, sampled array<long>")


def _meeting_groups(classes: DataFrame, runs: int) -> DataFrame:
    """``class_id`` and ``meets``: the small groups in which each class is compared, none of them of a single class."""
    path_of = lambda *parts: F.xxhash64(*parts).alias("path")
    level = classes.select("class_id", F.posexplode(F.slice("sampled", 1, runs)).alias("run", "shingle"))
    level = level.select("class_id", "run", path_of("run", "shingle"))
    found = None
    for depth in range(1, LEVELS + 1):
        level = written(level, f"join_level_{depth}")
        sizes = written(level.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "join_group_sizes")
        sized = level.join(sizes, "path")
        small = sized.where(F.col("n") <= SMALL_GROUP).select("class_id", F.col("path").alias("meets"))
        found = small if found is None else found.unionByName(small)
        large = sized.where(F.col("n") > SMALL_GROUP)  # all members of a group are in the same run
        if not sizes.where(F.col("n") > SMALL_GROUP).head(1):
            break
        if depth < LEVELS:
            # Every member goes on along the samples that its run has for this level.
            before = runs * (1 + (depth - 1) * BRANCHES)
            fresh = F.posexplode(F.slice("sampled", F.col("run") * BRANCHES + before + 1, F.lit(BRANCHES))).alias("branch", "shingle")
            split = large.join(classes.select("class_id", "sampled"), "class_id").select("class_id", "run", "path", fresh)
            level = split.select("class_id", "run", path_of("path", "branch", "shingle"))
        else:
            # Sets that no sample could part are compared in tiles: every two of the group's tiles meet once.
            tiles = F.ceil(F.col("n") * 2 / SMALL_GROUP).cast("int")
            own = F.pmod(F.xxhash64("class_id"), tiles).cast("int")
            dealt = large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            pair = F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other"))
            found = found.unionByName(dealt.select("class_id", pair.alias("meets")))
    return found


def _compare(sets: list[np.ndarray], groups: list[set[int]], here: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Linked pairs of one group, each in only the first of the groups where both meet."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    if len(sets) <= 12:
        for n, i in enumerate(order):
            for j in order[n + 1 :]:
                if sizes[i] < threshold * sizes[j]:
                    break
                if min(groups[i] & groups[j]) == here:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if both >= threshold * (sizes[i] + sizes[j] - both):
                        yield int(i), int(j)
        return
    # Shared shingles of many sets at once: products of 0/1 rows over the shingles that occur more than once.
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column, width = owner[shared], number[column[shared]], int((count > 1).sum())
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, width, 4096):
        part = (column >= at) & (column < at + 4096)
        present = np.zeros((len(sets), min(4096, width - at)), np.float32)
        present[owner[part], column[part] - at] = 1
        both += present @ present.T
    linked = both >= threshold * (sizes[:, None] + sizes[None, :] - both)
    for i, j in zip(*np.nonzero(np.triu(linked, 1))):
        if min(groups[i] & groups[j]) == here:
            yield int(i), int(j)


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """Per class and group: the class that leads its linked part of the group, and how many links it has there.

    ``members`` has ``class_id``, ``text`` and ``meets``, the array of groups of the class.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            sets = pa.array([hasher.shingles(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sets], ["class_id", "meets", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[int, list[dict]]]:
            rows: list[dict] = []
            for batch in batches:
                for row in batch.to_pylist():
                    if rows and row["here"] != rows[0]["here"]:
                        yield rows[0]["here"], rows
                        rows = []
                    rows.append(row)
            if rows:
                yield rows[0]["here"], rows

        found: list[tuple[int, int, int]] = []
        for here, rows in groups():
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
            leader, links = list(range(len(rows))), [0] * len(rows)

            def lead(i: int) -> int:
                while leader[i] != i:
                    leader[i] = i = leader[leader[i]]
                return i

            for i, j in _compare(sets, [set(r["meets"]) for r in rows], here, threshold):
                links[i] += 1
                links[j] += 1
                a, b = lead(i), lead(j)
                if a != b:
                    low, high = sorted((a, b), key=lambda x: rows[x]["class_id"])
                    leader[high] = low
            found += [(rows[i]["class_id"], rows[lead(i)]["class_id"], n) for i, n in enumerate(links) if n]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["class_id", "leader", "links"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["class_id", "leader", "links"])

    sets = members.mapInArrow(shingle, "class_id long, meets array<long>, shingles binary")
    met = sets.withColumn("here", F.explode("meets")).repartition("here").sortWithinPartitions("here")
    return met.mapInArrow(compare, "class_id long, leader long, links long")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest number reachable from each number over edges ``a``, ``b``: columns ``member`` and ``group_id``.

    Every round hangs each number's larger neighbours on its smallest one, then
    its smaller ones, until nothing changes; the rounds grow with the logarithm of
    the longest chain.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "graph")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        hung = both.join(least, both["a"] == least["node"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.where("a != b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        down = hung.join(least, hung["a"] == least["node"])
        edges = down.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = written(edges.unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct(), "graph")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("group_id"))
        state = now


def _grouped(docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Per row ``doc_id``, ``row_key``, ``set_size``, and of texts with shingles ``least_id``, ``n_links`` and ``first``.

    A class goes by the row key of one of its rows, the one with the smallest id.
    ``first`` names the class with the smallest id among those that links connect:
    ``no_id``, ``least_id`` and ``class_id``.
    """
    runs = runs_for(recall, threshold)
    sets = written(_sets(docs, runs), "shingle_samples")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    classes = sets.where("set_size > 0").groupBy("set_hash", "set_size").agg(F.min(by_id).alias("row"), F.any_value("sampled").alias("sampled"))
    classes = classes.select("set_hash", "set_size", F.col("row.row_key").alias("class_id"), F.col("row.doc_id").alias("least_id"), "sampled")
    classes = written(classes, "shingle_classes")
    meets = _meeting_groups(classes, runs)
    meets = meets.groupBy("class_id").agg(F.collect_set("meets").alias("meets"))  # a few per run and level
    texts = docs.where("text is not null").select(_row_key().alias("text_key"), "text")
    members = meets.join(texts, F.col("class_id") == F.col("text_key")).dropDuplicates(["class_id"])
    links = written(_links(members.select("class_id", "text", "meets"), threshold), "shingle_links")
    groups = connected(links.select(F.col("class_id").alias("a"), F.col("leader").alias("b")))
    degrees = links.groupBy(F.col("class_id").alias("linked_id")).agg(F.sum("links").alias("n_links"))
    named = classes.drop("sampled").join(degrees, F.col("class_id") == F.col("linked_id"), "left")
    named = named.join(groups, F.col("class_id") == F.col("member"), "left")
    named = named.select(
        F.col("set_hash").alias("class_hash"),
        F.col("set_size").alias("class_size"),
        "class_id",
        "least_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "class_id").alias("linked_part"),
    )
    named = written(named, "shingle_groups")
    by_id = F.struct(F.col("least_id").isNull().alias("no_id"), "least_id", "class_id")
    named = named.join(named.groupBy("linked_part").agg(F.min(by_id).alias("first")), "linked_part")
    named = named.select("class_hash", "class_size", "least_id", "n_links", "first")
    same = (F.col("set_hash") == F.col("class_hash")) & (F.col("set_size") == F.col("class_size")) & (F.col("set_size") > 0)
    return sets.drop("sampled").join(named, same, "left").select("doc_id", "row_key", "set_size", "least_id", "n_links", "first")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``group_id``.

    ``class_id`` is the smallest id among documents with the same shingle set;
    ``n_links`` counts the other classes that are similar to it; ``group_id`` is the
    smallest class that links lead to.  A document without partners is its own
    class and group.

    Texts of fewer than five words are compared as a whole.  Null and empty texts
    have no shingles and are never linked.  Rows are compared by their texts, also
    when they share an id or have none; a class or group without any id has a null
    one.  Repeated rows come back as often as given; other columns are not carried;
    an empty table gives no rows.
    """
    return _grouped(docs, threshold, recall).select(
        "doc_id",
        F.coalesce("least_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first.least_id", "doc_id").alias("group_id"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The documents, all columns, without near duplicates: of each group one with the smallest id stays.

    Different texts that share an id are documents of their own, and so are texts
    without an id.  Documents without text have no duplicates and stay; of rows that
    repeat both id and text one stays.
    """
    alone = F.col("set_size") == 0
    kept = _grouped(docs, threshold, recall).where(alone | (F.col("row_key") == F.col("first.class_id")))
    kept = kept.select(F.col("row_key").alias("kept key"), (alone & F.col("doc_id").isNull()).alias("kept each")).distinct()
    found = docs.withColumn("row key", _row_key()).join(kept, F.col("row key") == F.col("kept key"))
    found = found.withColumn("kept each", F.when(F.col("kept each"), F.monotonically_increasing_id()))
    return found.dropDuplicates(["row key", "kept each"]).drop("row key", "kept key", "kept each")
