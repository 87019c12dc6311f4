"""Per-row feature and profiling queries against brute-force computations on collected rows."""

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest

from ridgeline.plans import features, messages, preparation, quality


def test_scaler_statistics_match_numpy(spark, sf01):
    norm = features.normalize_rows(spark, sf01).collect()
    prepared = preparation.prepare_impressions(spark, sf01).select("date", "instanceId_objectId", "instanceId_userId", "audit_timestamp").collect()
    # Rows are matched back to their filed day by (user, object, time); repeats share one day.
    by_key = defaultdict(list)
    for p in prepared:
        by_key[(p.instanceId_userId, p.instanceId_objectId, p.audit_timestamp)].append(p.date)
    vectors = defaultdict(list)
    for r in norm:
        day = by_key[(r.instanceId_userId, r.instanceId_objectId, r.audit_timestamp)][0]
        vectors[day].append(r.features_norm)
    stats = features.scaler_statistics(spark, sf01).collect()
    got = {(s.date, s.slot): s for s in stats}
    for day, rows in vectors.items():
        x = np.array(rows)
        for slot in (0, 50, 146):
            s = got[(day, slot)]
            assert s.n_rows == len(x)
            assert s.mean == pytest.approx(x[:, slot].mean(), abs=1e-12)
            assert s.min == pytest.approx(x[:, slot].min()) and s.max == pytest.approx(x[:, slot].max())
            if len(x) > 1:
                assert s.std == pytest.approx(x[:, slot].std(ddof=1), rel=1e-9, abs=1e-15)
            else:
                assert s.std is None


def test_order_by_event_time_laws(spark, sf01):
    rows = sorted(preparation.order_by_event_time(spark, sf01).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(rows)))
    times = [r.audit_timestamp for r in rows]
    non_null = [t for t in times if t is not None]
    assert non_null == sorted(non_null) and times[: len(non_null)] == non_null
    day = preparation.scan_day(spark, sf01).select("instanceId_objectId").collect()
    assert sorted(r.instanceId_objectId for r in rows) == sorted(r.instanceId_objectId for r in day)


def test_tumbling_slices_count_from_start(spark, sf01):
    rows = preparation.tumbling_slices(spark, sf01, end="2018-02-01 03:05:00", step_ms=7000).collect()
    start = 1517454000000
    for r in rows:
        k = (r.audit_timestamp - start) // 7000
        assert r.slice_index == k and 0 <= k <= 300 // 7
        assert int(r.slice_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == start + k * 7000


def test_rows_to_json_round_trip(spark, odd):
    raw = spark.read.parquet(f"{odd}/impressions.parquet")
    objs = [json.loads(r.json) for r in preparation.rows_to_json(spark, odd).collect()]
    assert len(objs) == raw.count()
    assert all(v is not None for o in objs for v in o.values())
    ids = sorted(o["instanceId_objectId"] for o in objs)
    assert ids == sorted(r.instanceId_objectId for r in raw.select("instanceId_objectId").collect())


def test_unknown_category_counts_brute_force(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/impressions.parquet").select("date", "instanceId_objectType", "membership_status", "metadata_ownerId").collect()
    got = {(r.date, r.feature): r for r in quality.unknown_category_counts(spark, sf01).collect()}
    per_day = defaultdict(list)
    for r in raw:
        per_day[r.date].append(r)
    vocab = ["!", "A", "B", "I", "M", "P", "R", "Y"]
    for day, rows in per_day.items():
        obj = got[(day, "instanceId_objectType_num")]
        assert obj.n_rows == len(rows)
        assert obj.n_raw_null == sum(r.instanceId_objectType is None for r in rows)
        unknown = sum(r.instanceId_objectType not in ("Post", "Photo", "Video") for r in rows)
        assert obj.n_unknown == unknown and obj.n_all_zero == unknown
        mem = got[(day, "membership_status_num")]
        assert mem.n_unknown == sum(r.membership_status not in vocab for r in rows) and mem.n_all_zero == 0
        own = got[(day, "log_ownerId")]
        buckets = [round(np.log10(r.metadata_ownerId) + 1e-12) if r.metadata_ownerId and r.metadata_ownerId > 0 else 0 for r in rows]
        assert own.n_unknown == sum(b >= 6 for b in buckets)


def test_message_shapes_brute_force(spark, sf01):
    recs = spark.read.parquet(f"{sf01}/feed_messages.parquet").collect()
    got = {(r.partition, r.offset): r for r in messages.message_shapes(spark, sf01).collect()}
    for rec in recs:
        s = got[(rec.partition, rec.offset)]
        assert s.value_bytes == len(rec.value.encode("utf-8"))
        try:
            v = json.loads(rec.value)
        except json.JSONDecodeError:
            assert s.n_rows is None and s.n_fields is None
            continue
        objs = v if isinstance(v, list) else [v]
        assert s.n_rows == len(objs)
        assert s.n_fields == len({k for o in objs if isinstance(o, dict) for k in o})


def test_windowed_features_match_window_fit_rows(spark, sf01):
    rows = features.windowed_features(spark, sf01).collect()
    assert all(len(r.features) == 179 for r in rows)
    starts = {r.window_start for r in rows}
    assert all(s.hour == 0 and s.minute == 0 for s in starts)


def test_slices_cross_midnight_and_count_from_start(spark, sf001, scratch):
    from pyspark.sql import functions as F

    # Times set for the test: one row at 00:00:01 on the next day, one at 00:00:03, one before the start.
    base = spark.read.parquet(f"{sf001}/impressions.parquet").limit(1)
    start = 1517529598000  # 2018-02-01 23:59:58 UTC
    rows = base.select(*[c for c in base.columns if c != "audit_timestamp"], F.explode(F.array(
        F.lit(start + 3000), F.lit(start + 5000), F.lit(start - 1)
    )).alias("audit_timestamp")).select(*base.columns)
    rows.write.parquet(f"{scratch}/impressions.parquet")
    one = preparation.tumbling_slices(spark, scratch, start="2018-02-01 23:59:58", end="2018-02-02 00:00:01", step_ms=5000)
    assert sorted((r.audit_timestamp - start, r.slice_index) for r in one.collect()) == [(3000, 0)]
    two = preparation.tumbling_slices(spark, scratch, start="2018-02-01 23:59:58", end="2018-02-02 00:00:03", step_ms=5000)
    assert sorted((r.audit_timestamp - start, r.slice_index) for r in two.collect()) == [(3000, 0), (5000, 1)]
    scanned = preparation.scan_day_range(spark, scratch, start="2018-02-01 23:59:58", end="2018-02-02 00:00:03", step_ms=5000)
    assert scanned.count() == 2


def test_rows_to_json_values_decode_to_the_table_values(spark, sf001):
    cols = ["instanceId_objectId", "audit_timestamp", "feedback", "date", "auditweights_ctr_high", "membership_status"]
    raw = spark.read.parquet(f"{sf001}/impressions.parquet")
    objs = [json.loads(r.json) for r in preparation.rows_to_json(spark, sf001).collect()]
    table = raw.select(*cols).collect()
    decoded = sorted((tuple(o.get(c) for c in cols) for o in objs), key=repr)
    expected = sorted(
        (tuple(v.isoformat() if isinstance(v, dt.date) else v for v in r) for r in table), key=repr
    )
    assert decoded == expected
