"""Message packing and decoding: round trips, chunk laws and record classification."""

import json

import pytest
from pyspark.sql import functions as F
from ridgeline.plans import messages as plans
from ridgeline.plans.common import load_prepared
from ridgeline.sources.tables import read_spec
from ridgeline.spec import EVENT_TIME, LABEL


def _prepared_rows(spark, table_dir, spec):
    prepared, _ = load_prepared(spark, table_dir)
    prepared = prepared.where(F.col(EVENT_TIME).isNotNull())  # zero-filled times are kept as 0 after preparation
    cols = [LABEL, *spec.exported, EVENT_TIME]
    return sorted(tuple(r[c] for c in cols) for r in prepared.select(*cols).collect())


def _decoded(values, spec):
    cols = [LABEL, *spec.exported, EVENT_TIME]
    out = []
    for v in values:
        for obj in json.loads(v):
            out.append(tuple(obj.get(c) for c in cols))
    return sorted(out)


def test_pack_round_trip_and_order(spark, sf001):
    spec = read_spec(spark, sf001)
    msgs = plans.pack_messages(spark, sf001).collect()
    for m in msgs:
        times = [o[EVENT_TIME] for o in json.loads(m.value)]
        assert times == sorted(times) and len(times) == m.n_rows
    assert _decoded([m.value for m in msgs], spec) == _prepared_rows(spark, sf001, spec)


def test_capped_chunks(spark, sf001):
    spec = read_spec(spark, sf001)
    msgs = plans.pack_messages_capped(spark, sf001, max_rows=2).collect()
    by_slice = {}
    for m in msgs:
        by_slice.setdefault(m.slice_start, []).append(m)
    for chunks in by_slice.values():
        chunks.sort(key=lambda m: m.chunk)
        assert [c.chunk for c in chunks] == list(range(len(chunks)))
        assert all(c.n_rows == 2 for c in chunks[:-1]) and 1 <= chunks[-1].n_rows <= 2
        times = [o[EVENT_TIME] for c in chunks for o in json.loads(c.value)]
        assert times == sorted(times)
    assert _decoded([m.value for m in msgs], spec) == _prepared_rows(spark, sf001, spec)


def test_infer_schema_types(spark, scratch):
    # Records made up for the test.
    values = ['[{"a": 1, "b": 1.5, "c": "x", "d": null}, {"a": 2, "b": 2, "c": 3}]', '{"e": 1e3}', "[{"]
    path = f"{scratch}/feed_messages.parquet"
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(path)
    got = {r.field: (r.type, r.n_objects, r.n_nonnull) for r in plans.infer_message_schema(spark, scratch).collect()}
    assert got == {"a": ("bigint", 2, 2), "b": ("double", 2, 2), "c": ("string", 2, 2), "d": ("null", 1, 0), "e": ("double", 1, 1)}


def test_publish_slices_keeps_rows_across_midnight(spark, sf01):
    out = plans.publish_slices(spark, sf01, start="2018-02-01 23:59:58", end="2018-02-02 00:00:03", step_ms=5000).collect()
    starts = sorted(r.key for r in out)
    assert all(k in ("2018-02-01 23:59:58", "2018-02-02 00:00:03") for k in starts)
    with pytest.raises(ValueError):
        plans.publish_slices(spark, sf01, start="2018-02-02 00:00:00", end="2018-02-01 00:00:00")


def test_unpacked_rows_are_typed_like_prepared_rows(spark, sf001):
    from ridgeline.plans import preparation

    prepared = {f.name: f.dataType for f in preparation.select_by_role(spark, sf001).schema.fields}
    unpacked = {f.name: f.dataType for f in plans.unpack_messages(spark, sf001).schema.fields}
    assert all(unpacked[name] == dtype for name, dtype in prepared.items())


def test_sink_keeps_the_order_of_each_partition(spark, sf01, scratch):
    records = spark.read.parquet(f"{sf01}/feed_messages.parquet")
    records.repartition(4).write.parquet(f"{scratch}/feed_messages.parquet")
    got = [(r.key, r.value) for r in plans.message_sink(spark, scratch).collect()]
    assert got == [(r.key, r.value) for r in records.orderBy("partition", "offset").collect()]


def test_schema_inference_parses_each_record_once(spark, sf001, capsys):
    plans.infer_message_schema(spark, sf001).explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parse_json") + optimized.count("parseJson") == 1


@pytest.mark.parametrize("pack", [plans.pack_messages, plans.pack_messages_capped])
def test_rows_are_rendered_after_their_slice_has_met(spark, sf001, pack, capsys):
    pack(spark, sf001).explain()
    rendered, shuffled = capsys.readouterr().out.split("Exchange", 1)
    assert "StructsToJson" in rendered and "StructsToJson" not in shuffled


def test_capped_packing_shuffles_rows_once(spark, sf001, capsys):
    plans.pack_messages_capped(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "FileScan parquet" in plan
