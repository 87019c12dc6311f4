"""The conversation trie against a plain walk over all beginnings, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ridgeline.llm import prefix_trie
from ridgeline.llm.prefix_trie import conversation_paths, node_of, numbers_digest

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth string"


def plain(conversations):
    """Every beginning by its turns, with the same figures as the trie's rows."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        parts = [below(c) for c in children[path]]
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    return sorted(
        (len(p), min(m), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below(p)) for p, m in members.items()
    )


def trie_rows(turns, conversations=None):
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = prefix_trie.prefix_trie(conversation_paths(turns, conversations)).select(columns)
    return sorted(tuple(r) for r in found.fillna(-1, ["parent_conv_id"]).collect())


def test_nodes_equal_a_plain_walk(spark):
    rng = random.Random(3)
    common = [("user", "hi"), ("assistant", "hello ü"), ("user", "bye")]
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "", "ccc"])) for _ in range(rng.randint(0, 6))] for i in range(200)}
    conversations |= {i: common[: rng.randint(1, 3)] for i in range(200, 300)} | {300: [("user", f"{i}") for i in range(15)]}
    long = [("user", "long" * (i % 3)) for i in range(70)]
    conversations |= {301: long, 302: long, 303: long[:12] + common, 304: long[:12] + common * 9, 305: long[:9], 306: [("user", "8")] * 9}
    rows = [(c, None if k == 0 else k, r or None, t or None, "x", "y") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None, None)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert trie_rows(turns, ids) == plain(conversations)


def test_repeated_rows_ties_and_no_rows(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", "", ""), (1, 0, "user", "a", "", ""), (2, 0, "user", "a", "", "")], SCHEMA)
    assert trie_rows(twice) == plain({1: [("user", "a")] * 2, 2: [("user", "a")]})
    ties = spark.createDataFrame([(c, 0, "user", t, "", "") for c, t in ((1, "a"), (1, "b"), (2, "b"), (2, "a"))], SCHEMA)
    assert [r[3] for r in trie_rows(ties)] == [2, 2, 2]
    assert trie_rows(twice.where("false")) == []


def test_digests_of_long_lists(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_CHARS", 200)
    rows = spark.range(-50, 3000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(100).alias("group"), "id")
    lists = defaultdict(list)
    for r in rows.collect():
        lists[str(r.group)].append(r.id)
    expected = {g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for g, ids in lists.items()}
    assert {r.key: r.digest for r in numbers_digest(rows.repartition(9), "group", "id").collect()} == expected


def test_ends_lead_to_their_nodes(spark):
    turns = spark.createDataFrame([(c, k, "user", "t", "", "") for c in range(5) for k in range(c)], SCHEMA)
    paths = conversation_paths(turns, spark.range(5).withColumnRenamed("id", "conv_id"))
    nodes = {r.node: r.depth for r in prefix_trie.prefix_trie(paths).collect()}
    assert {r.conv_id: nodes[r.node] for r in paths.withColumn("node", node_of(F.col("path"))).collect()} == {c: c for c in range(5)}
