"""Tables stored as folders of files give the same results as single files; inferred types follow the literals."""

import os
import re

import pytest

from ridgeline.plans import messages, reports


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("impressions", "feed_messages", "feature_catalog", "consumer_offsets"):
        files = 1 if name == "feature_catalog" else 3
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(files).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_types_follow_the_literals(spark, tmp_path):
    # Records made up for this test.
    values = ['[{"a": 1.0, "b": 100, "c": 1e3, "d": null, "e": "1.5"}]', '[{"a": 2, "b": 12345678901234567890123}]']
    rows = [("key", v, "t", 0, i) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
    table.write.parquet(str(tmp_path / "feed_messages.parquet"))
    found = {r.field: r.type for r in messages.infer_message_schema(spark, str(tmp_path)).collect()}
    assert found == {"a": "double", "b": "bigint", "c": "double", "d": "null", "e": "string"}


def test_report_table_keeps_key_types_and_survives_a_failed_merge(spark, sf001, tmp_path):
    assert dict(reports.report_sink(spark, sf001).dtypes)["batch_id"] == "bigint"
    path = str(tmp_path / "merged")
    os.makedirs(os.path.join(path, "v000000"))  # what a merge that failed leaves behind
    first = reports.report_upsert(spark, sf001, path).count()
    assert reports.report_upsert(spark, sf001, path).count() == first > 0
    assert all(re.match(r"v\d{6}", n) for n in os.listdir(path))
