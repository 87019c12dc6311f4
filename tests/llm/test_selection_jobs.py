"""Mixing, sharding, top-k search, quality rules and near duplicates against brute force."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import jaccard_join, mixing, quality_rules, sharding, topk


def test_mix_meets_the_targets(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), f"s{min(rng.randint(0, 9), 4)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([(i, 4.0 if i % 2 else 0.5) for i in range(3000)], "doc_id long, weight double")
    mix = mixing.mix_sources(docs, weights).collect()
    assert mix and sorted(mix) == sorted(mixing.mix_sources(docs.repartition(5), weights).collect())
    source = {i: s for i, _, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in mix:
        name = source[r.doc_id]
        size[name] += r.size
        taken[name] += r.size * r.copies
        target[name] = r.target
        assert 0 <= r.copies <= 2
    for name in size:
        assert abs(taken[name] - target[name]) <= 20 and target[name] <= 2 * size[name] + 1e-6
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    part = [r for r in mix if source[r.doc_id] == "s4"]  # its target is below its size
    share = lambda odd: sum(r.copies for r in part if r.doc_id % 2 == odd) / sum(1 for r in part if r.doc_id % 2 == odd)
    assert share(1) > share(0)
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count() and mixing.mix_sources(no_docs).count() == 0
    assert mixing.repeat_documents(odd_docs, mixing.mix_sources(odd_docs)).columns == odd_docs.columns


def test_shards_are_even_and_slots_have_no_gaps(spark, odd_docs, no_docs):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 24).collect()}
    slots = defaultdict(list)
    for r in sharding.shard_documents(docs, 25).collect():
        slots[r.shard].append(r.slot)
        before[r.doc_id] = before[r.doc_id] == r.shard
    assert {len(s) for s in slots.values()} == {200} and all(sorted(s) == list(range(200)) for s in slots.values())
    assert sum(before.values()) > 2500  # most documents stay when a shard is added
    assert sharding.shard_documents(odd_docs, 4).count() == odd_docs.count() and sharding.shard_documents(no_docs).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    vectors = [[rng.randint(-3, 3) / 2 for _ in range(4)] for _ in range(300)] + [[1.0, 0.5, 0.0, 1.0]] * 60
    rows = list(enumerate(vectors)) + [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4), (403, [float("inf")] * 4), (450, [])]
    table = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = defaultdict(list)
    for r in sorted(topk.top_k(table, F.col("vec_id") % 50 == 0, k=7, rows_per_block=64).collect(), key=lambda r: r.rank):
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 360, 50):
        scores = [(-sum(int(64 * a) * int(64 * b) for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:7]]
    few = topk.top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, k=7)
    assert few.count() == 2 and topk.top_k(table.where("false"), F.lit(True)).count() == 0


def test_top_k_shuffles_the_copied_queries(spark, capsys):
    rows = [(i, [float(i % 7), 1.0]) for i in range(60)]
    table = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    topk.top_k(table, F.col("vec_id") % 10 == 0, k=3).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_top_k_answers_a_repeated_query_once(spark):
    rows = [(0, [1.0]), (0, [1.0])] + [(i, [float(i)]) for i in range(1, 40)]
    table = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted(topk.top_k(table, F.col("vec_id") == 0, k=20).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.vec_id) for r in found] == [(n + 1, 39 - n) for n in range(20)]


def test_rules_follow_each_group(spark, odd_docs, no_docs):
    words = lambda i, mark="": " ".join(f"w{i}x{j}{mark}" for j in range(80))
    rows = [(i, words(i, "#" if i >= 300 else ""), "en", "code" if i >= 300 else "web") for i in range(600)]
    rows += [(600, words(600, "#"), "en", "web"), (601, "a b c " * 40, "en", "web"), (602, "short", "en", "web")]
    kept = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i].kept for i in range(600))  # marks are usual in one source
    assert not kept[600].kept and not kept[600].base_failed and kept[601].base_failed and kept[602].base_failed
    assert quality_rules.count_features("a b c a b c\nx\n \nx\x0b#") == (9, 9, 1, 0, 6)
    assert quality_rules.apply_quality_rules(odd_docs).count() == odd_docs.count() and quality_rules.apply_quality_rules(no_docs).count() == 0


def test_rules_reject_poor_texts_that_are_nearly_half_of_a_source(spark):
    # Made-up texts; the marks stand for leftovers of page markup.
    words = lambda i, marks: " ".join(f"w{i}x{j}{'#' * marks}" for j in range(80))
    rows = [(i, words(i, 1 + i % 5 if i < 270 else 0), "en", "web") for i in range(600)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(270, 600))


def test_rules_do_not_switch_at_a_group_size(spark):
    # Made-up texts: marks are usual in the small source and rare in its language.
    words = lambda i, mark: " ".join(f"w{i}x{j}{mark}" for j in range(80))
    rows = [(i, words(i, "#" if i < 199 else ""), "en", "code" if i < 199 else "web") for i in range(800)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("kept").count() == 800


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 20)  # so that groups are split and compared in tiles
    rng = random.Random(8)
    texts = [" ".join(f"{rng.randint(0, 10**6)}" for _ in range(60)) for _ in range(150)]
    for _ in range(90):  # one large family of near copies
        copy = texts[0].split()
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(60)] = "changed"
        texts.append(" ".join(copy))
    shingles = [frozenset(zip(*(t.split()[o:] for o in range(5)))) for t in texts]
    first = {s: i for i, s in reversed(list(enumerate(shingles)))}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    degree = {i: sum(alike(s, o) for o in first if o != s) for s, i in first.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    assert all(found[i].class_id == first[s] and found[i].n_links == degree[first[s]] for i, s in enumerate(shingles))
    assert all(found[i].group_id == i for i in range(1, 150)) and found[0].n_links > 0
    assert jaccard_join.near_duplicates(odd_docs).count() == odd_docs.count() and jaccard_join.near_duplicates(no_docs).count() == 0
    kept = jaccard_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 9  # of the equal texts 6 and 7 one row stays


def test_near_duplicates_keep_the_wanted_recall_where_every_group_is_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 1)  # so that pairs are split on every level
    # Both texts of a pair have 35 shingles and share 20, so their similarity is 0.4.
    text = lambda i, half: " ".join([f"{i}x{j}" for j in range(24)] + [f"{i}y{half}y{j}" for j in range(15)])
    rows = [(2 * i + half, text(i, half)) for i in range(3000) for half in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, threshold=0.4, recall=0.99).where("n_links = 1").count() // 2
    assert found >= 0.985 * 3000


def test_near_duplicates_go_by_text_where_ids_repeat_or_are_missing(spark):
    text = lambda name: " ".join(f"{name}{j}" for j in range(60))
    rows = [(1, text("a")), (1, text("b")), (2, text("b") + " end"), (3, text("c")), (None, text("c") + " end")]
    rows += [(None, text("d")), (None, text("d")), (None, text("d") + " end"), (None, None), (None, None), (4, text("e")), (4, text("e"))]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    of = Counter((r.doc_id, r.text and r.text[0]) for r in kept)
    assert of == {(1, "a"): 1, (1, "b"): 1, (3, "c"): 1, (None, "d"): 1, (None, None): 2, (4, "e"): 1}


def test_connected_groups_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (102, 101)]
    found = dict(jaccard_join.connected(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 51)} | {101: 100, 102: 100}
