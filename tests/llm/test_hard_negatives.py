"""Hard negatives against plain Python sums, and packed products against the same."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import hard_negatives
from ridgeline.llm.hard_negatives import inner_products, mine_negatives, whole_rows


@pytest.mark.parametrize("largest", [0, 1, 9, 500, 1 << 20, 1 << 40])
@pytest.mark.parametrize("shape", [(3, 17, 5), (1, 1, 1), (4, 2, 64)])
def test_packed_products_are_exact(largest, shape):
    rng = random.Random(largest)
    anchors, rows = ([[rng.randint(-largest, largest) for _ in range(shape[2])] for _ in range(n)] for n in shape[:2])
    found = inner_products(np.array(anchors), np.array(rows))
    assert found.tolist() == [[sum(a * b for a, b in zip(x, y)) for y in rows] for x in anchors]


def plain(rows, anchors, n_positives=5, n_negatives=10):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            hard = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard[:n_negatives], 1)]
    return sorted(out)


def test_negatives_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    rng = random.Random(1)
    # Coarse values make many ties; one label holds a third of all rows.
    rows = [(i, rng.choice([0, 0, 1, 2, 3]), [rng.randint(-4, 4) / 4 for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, 0, [0.25] * 6) for i in range(50)] + [(450, 1, [1.0, 2.0]), (451, 1, [2.0, 2.0]), (460, 2, [1.0, 1.5])]
    odd = [(500, None, [1.0] * 6), (None, 1, [1.0] * 6), (510, 1, None), (520, 1, []), (530, 1, [1.0, None] * 3), (540, 1, [float("nan")] * 6), (550, 2, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, vector string").repartition(5)
    found = mine_negatives(whole_rows(table, 256), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, found.collect())) == plain(whole, set(range(0, 600, 10)))


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, 0, [1.0, 0.0]), (0, 0, [1.0, 0.0]), (1, 0, [1.0, 1.0]), (2, 1, [0.5, 3.0]), (2, 1, [0.5, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    mined = lambda df: [tuple(r) for r in mine_negatives(whole_rows(df, 2), F.col("vec_id") == 0).orderBy("rank").collect()]
    assert mined(table) == [(0, 1, 1, 2, 4, 2), (0, 1, 2, 2, 4, 2)]
    assert mined(table.where("label = 0")) == mined(table.where("false")) == []


def test_copied_anchors_are_shuffled(spark, capsys):
    rows = [(i, i % 3, [float(i % 7), 1.0]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    mine_negatives(whole_rows(table, 256), F.col("vec_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
