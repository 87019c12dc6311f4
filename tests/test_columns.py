"""Edge cases of the column functions and the preparation steps, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridgeline.functions import columns as C
from ridgeline.operators import features as FX
from ridgeline.operators.prepare import fill_numeric_nulls


def test_label_from_array(spark):
    df = spark.createDataFrame([(["Liked"],), (["liked"],), ([],), (None,), (["Clicked", None],), (["Liked", "Liked"],)], "f array<string>")
    got = [r[0] for r in df.select(C.label_from_array("f")).collect()]
    assert got == [1, 0, 0, 0, 0, 1]


def test_epoch_ms_to_time_drops_milliseconds_in_utc(spark):
    df = spark.createDataFrame([(1517454000999,), (-1,), (None,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(C.epoch_ms_to_text("ms").alias("t"), C.hour_of_day("ms").alias("h"), C.epoch_ms_to_date("ms").alias("d")).collect()
        inst = df.select(F.unix_millis(C.epoch_ms_to_timestamp("ms")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].t == "2018-02-01 03:00:00" and rows[0].h == 3 and rows[0].d == dt.date(2018, 2, 1)
    assert rows[1].t == "1969-12-31 23:59:59" and rows[1].h == 23 and rows[1].d == dt.date(1969, 12, 31)
    assert rows[2].t is None and rows[2].h is None
    assert [r.m for r in inst] == [1517454000000, -1000, None]


def test_age_in_days_truncates_toward_zero(spark):
    df = spark.createDataFrame([(0, 138_240_000), (86_399_999, 0), (86_400_000, 0), (None, 5)], "a long, b long")
    got = [r[0] for r in df.select(C.age_in_days("a", "b")).collect()]
    assert got == [-1, 0, 1, None]


def test_log_bucket_rounds_half_up(spark):
    df = spark.createDataFrame([(3,), (4,), (316227,), (316228,), (0,), (-1,), (None,), (400_000_001,)], "i long")
    got = [r[0] for r in df.select(C.log_bucket("i")).collect()]
    assert got == [0.0, 1.0, 5.0, 6.0, None, None, None, 9.0]


def test_vocabulary_index_exact_match_and_unknowns(spark):
    df = spark.createDataFrame([("Post",), ("Video",), ("post",), (" Photo",), (None,)], "c string")
    got = [r[0] for r in df.select(C.vocabulary_index("c", ["Post", "Photo", "Video"])).collect()]
    assert got == [0, 2, 3, 3, 3]
    ints = spark.createDataFrame([(3,), (14,), (0,), (None,)], "c int")
    got = [r[0] for r in ints.select(C.vocabulary_index("c", ["3", "6", "7", "8", "14"])).collect()]
    assert got == [0, 4, 5, 5]
    got = [r[0] for r in ints.select(C.vocabulary_index("c", ["3", "6", "7", "8", "14"], null_index=0)).collect()]
    assert got == [0, 4, 5, 0]
    col_form = [r[0] for r in df.select(C.vocabulary_index(F.col("c"), ["Post", "Photo", "Video"])).collect()]
    assert col_form == [0, 2, 3, 3, 3]


def test_fill_numeric_nulls_touches_only_numbers(spark):
    df = spark.createDataFrame(
        [(float("nan"), None, None, None, float("inf"), None)],
        "d double, i int, b boolean, s string, inf double, a array<double>",
    )
    r = fill_numeric_nulls(df).collect()[0]
    assert r.d == 0.0 and r.i == 0 and r.b is None and r.s is None and r.inf == math.inf and r.a is None
    assert fill_numeric_nulls(fill_numeric_nulls(df)).collect() == fill_numeric_nulls(df).collect()


def test_one_hot_widths_and_errors(spark):
    df = spark.createDataFrame([(0.0,), (2.9,), (3.0,), (None,)], "i double")
    got = [r[0] for r in df.select(C.one_hot("i", 3)).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], None]
    with pytest.raises(Exception, match="negative category index"):
        spark.createDataFrame([(-1.0,)], "i double").select(C.one_hot("i", 3)).collect()


def test_normalize_rows(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), ([-2.0, 0.0],)], "v array<double>")
    got = [r[0] for r in df.select(FX.normalized(F.col("v"))).collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0], [-1.0, 0.0]]
    l1 = [r[0] for r in df.select(FX.normalized(F.col("v"), 1.0)).collect()]
    assert l1[0] == pytest.approx([3 / 7, 4 / 7])


def test_scalers_per_group(spark):
    df = spark.createDataFrame([("a", [1.0, 5.0]), ("a", [3.0, 5.0]), ("b", [7.0, 1.0])], "g string, v array<double>")
    std = {tuple(r.v): r.features_scaled for r in FX.scale_columns(df, "g", 2, "standard", src="v").collect()}
    assert std[(1.0, 5.0)] == pytest.approx([0.70710678, 0.0])
    assert std[(3.0, 5.0)] == pytest.approx([2.12132034, 0.0])
    assert std[(7.0, 1.0)] == [0.0, 0.0]
    mm = {tuple(r.v): r.features_scaled for r in FX.scale_columns(df, "g", 2, "minmax", src="v").collect()}
    assert mm[(1.0, 5.0)] == [0.0, 0.5] and mm[(3.0, 5.0)] == [1.0, 0.5] and mm[(7.0, 1.0)] == [0.5, 0.5]
    with pytest.raises(ValueError):
        FX.scale_columns(df, "g", 2, "robust", src="v")


def test_numeric_assembly_rejects_null(spark, sf001):
    from ridgeline.sources.tables import read_spec

    spec = read_spec(spark, sf001)
    row = {c: 1.0 for c in spec.numeric}
    row[spec.numeric[5]] = None
    df = spark.createDataFrame([row], ", ".join(f"`{c}` double" for c in spec.numeric))
    with pytest.raises(Exception, match="null or NaN"):
        FX.assemble_numeric(df, spec).collect()


def test_featurize_accepts_a_callers_scaler(spark, sf001):
    from ridgeline.plans.common import load_prepared

    prepared, spec = load_prepared(spark, sf001)

    def unscaled(df, key, width):
        return df.withColumn(FX.SCALED_VECTOR, F.col(FX.NORMALIZED_VECTOR))

    rows = FX.featurize(prepared, spec, "date", unscaled).select(FX.FEATURES, FX.NORMALIZED_VECTOR).collect()
    assert all(r.features[32:] == r.features_norm for r in rows) and all(len(r.features) == 179 for r in rows)
