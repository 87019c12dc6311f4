"""Profiles and checks over impressions against brute-force DuckDB queries built here."""

import duckdb
import pytest

from ridgeline.plans import quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_null_profile_matches_brute_force(spark, data_root, folder):
    table_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW impressions AS SELECT * FROM '{table_dir}/impressions.parquet'")
    cols = con.execute("DESCRIBE impressions").fetchall()
    expected = set()
    for name, typ, *_ in cols:
        nan = f"count(*) FILTER (WHERE isnan(\"{name}\"))" if typ == "DOUBLE" else "0"
        for row in con.execute(
            f"SELECT date, count(*), count(*) FILTER (WHERE \"{name}\" IS NULL), {nan} FROM impressions GROUP BY date"
        ).fetchall():
            expected.add((row[0], name, row[1], row[2], row[3]))
    got = {tuple(r) for r in quality.column_null_profile(spark, table_dir).collect()}
    assert got == expected


def test_validation_reasons_and_split(spark, odd):
    bad = quality.validate_impressions(spark, odd).collect()
    assert all(r.reasons for r in bad)
    for r in bad:
        assert r.reasons == [x for x in ["no_event_time", "no_created_time", "bad_date"] if x in r.reasons]
        if r.audit_timestamp is None:
            assert "no_event_time" in r.reasons and "bad_date" not in r.reasons


def test_dedupe_is_idempotent(spark, odd):
    once = quality.dedupe_impressions(spark, odd)
    assert once.count() == once.dropDuplicates().count()
    assert once.count() < spark.read.parquet(f"{odd}/impressions.parquet").count()


def test_validate_writes_clean_and_quarantine(spark, odd, scratch):
    bad = quality.validate_impressions(spark, odd, root=scratch).count()
    clean = spark.read.parquet(f"{scratch}/clean").count()
    assert bad + clean == spark.read.parquet(f"{odd}/impressions.parquet").count()
    assert spark.read.parquet(f"{scratch}/clean").columns == spark.read.parquet(f"{odd}/impressions.parquet").columns


def test_report_sink_keeps_last_write_and_replay_is_idempotent(spark, sf01, scratch):
    from ridgeline.plans import reports

    path = f"{scratch}/reports"
    first = reports.report_sink(spark, sf01, path=path)
    log = spark.read.parquet(f"{sf01}/fit_reports.parquet")
    latest = log.groupBy("run_id", "batch_id").agg({"written_at": "max"}).collect()
    got = {(r.run_id, r.batch_id): r.written_at for r in first.collect()}
    assert got == {(r.run_id, r.batch_id): r["max(written_at)"] for r in latest}
    again = reports.report_sink(spark, sf01, path=path).count()
    assert again == len(latest)


@pytest.mark.parametrize("change", ["missing", "mistyped"])
def test_validate_fails_on_schema_problems(spark, sf001, scratch, change):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sf001}/impressions.parquet")
    broken = raw.drop("user_region") if change == "missing" else raw.withColumn("audit_pos", F.col("audit_pos").cast("string"))
    broken.write.parquet(f"{scratch}/impressions.parquet")
    spark.read.parquet(f"{sf001}/feature_catalog.parquet").write.parquet(f"{scratch}/feature_catalog.parquet")
    with pytest.raises(ValueError, match="expected schema"):
        quality.validate_impressions(spark, scratch, root=f"{scratch}/out")
