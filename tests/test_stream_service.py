"""The streaming fit as a service, its commits, and the compaction of its state."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.moments import GROUP, merge_moments, partial_moments
from ridgeline.operators.ridge import solve_groups
from ridgeline.plans import messages
from ridgeline.streaming.compaction import MomentLog


def test_folds_count_every_batch_once(spark, scratch, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(int(b), int(w), rng.normal(size=3).tolist(), float(rng.integers(2))) for b in range(9) for w in {b // 3, b // 4} for _ in range(20)]
    table = spark.createDataFrame(rows, "batch long, w long, x array<double>, y double")
    log = MomentLog(spark, scratch)

    def add(*batches):
        for b in batches:
            moments = merge_moments(partial_moments(table.where(F.col("batch") == b), "w", "x", "y", 3))
            log.add(moments.withColumn("batch_id", F.lit(b).cast("long")))

    add(5, 0, 3)
    log.fold()
    add(1, 3, 8, 7)  # 3 is written again, 1 comes late
    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)  # the new state is written but never named
        with pytest.raises(ZeroDivisionError):
            log.fold()
    log.fold()
    log.fold()
    add(2, 4, 6)
    assert log.fold().count() == 3
    found = {r[GROUP]: r for r in log.reports(1).collect()}
    expected = solve_groups(merge_moments(partial_moments(table, "w", "x", "y", 3)), 1)
    for r in expected.collect():
        assert found[r[GROUP]].n_rows == r.n_rows and found[r[GROUP]].n_batches == len({b for b, w, *_ in rows if w == r[GROUP]})
        np.testing.assert_allclose(found[r[GROUP]].coefficients, r.coefficients, atol=1e-9)


def _plain_schema(values):
    """Field types by a plain pass over all objects; Python keeps whole and fractional numbers apart."""
    seen = {}
    for value in values:
        try:
            parsed = json.loads(value)
        except (TypeError, ValueError):
            continue
        for row in parsed if isinstance(parsed, list) else [parsed]:
            for field, v in row.items() if isinstance(row, dict) else ():
                seen.setdefault(field, []).append(v)
    rank = lambda v: 0 if v is None else 1 if type(v) is int else 2 if type(v) is float else 3
    return {f: (["null", "bigint", "double", "string"][max(map(rank, vs))], len(vs), sum(v is not None for v in vs)) for f, vs in seen.items()}


@pytest.mark.parametrize("table", ["sf0.01", "odd", "mixed"])
def test_inferred_types_equal_a_plain_pass(spark, data_root, scratch, table):
    folder = f"{data_root}/{table}"
    if table == "mixed":  # made-up arrays that mix objects with other values
        folder = scratch
        values = ['[{"a":1.5},3]', '[3,{"b":1},null,{"b":2,"c":"x"}]', '["{\\"d\\":1}",{"e":1.0}]', '{"a":2}', "[]", "7", "[[1],{\"f\":null}]", "[{\"a\":1", None]
        like = spark.read.parquet(f"{data_root}/sf0.001/feed_messages.parquet")
        rows = [("key", v, "impression_slices", 0, i) for i, v in enumerate(values)]
        made = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
        made.withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0)).select(*like.columns).write.parquet(f"{folder}/feed_messages.parquet")
    values = [r.value for r in spark.read.parquet(f"{folder}/feed_messages.parquet").select("value").collect()]
    found = {r.field: (r.type, r.n_objects, r.n_nonnull) for r in messages.infer_message_schema(spark, folder).collect()}
    assert found == _plain_schema(values)
