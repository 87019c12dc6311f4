"""Physical plans: filters reach the Parquet scan and unused columns are not read."""

import contextlib
import io

from ridgeline.operators.moments import GROUP
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.plans import preparation
from ridgeline.plans.common import day_key, design_vector, load_impressions
from ridgeline.sources.tables import scan_day


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_day_filter_is_pushed_and_columns_pruned(spark, sf001):
    raw, spec = load_impressions(spark, sf001)
    design = design_vector(prepare_impressions(scan_day(raw, "2018-02-01"), spec), spec, [day_key().alias(GROUP)])
    plan = _plan(design)
    assert "EqualTo(date,2018-02-01)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "audit_experiment" not in read_schema and "metadata_options" not in read_schema
    assert "user_region" in read_schema


def test_time_range_is_pushed(spark, sf001):
    plan = _plan(preparation.tumbling_slices(spark, sf001))
    assert "GreaterThanOrEqual(audit_timestamp,1517454000000)" in plan
    assert "LessThan(audit_timestamp,1517454301000)" in plan


def test_day_scan_prunes_date_partitions(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/impressions.parquet").write.partitionBy("date").parquet(f"{scratch}/impressions.parquet")
    day = preparation.scan_day(spark, scratch, "2018-02-01")
    plan = _plan(day)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "2018-02-01" in partition_filters[0]
    assert day.count() == spark.read.parquet(f"{sf001}/impressions.parquet").where("date = DATE'2018-02-01'").count()
