"""The feature chain: fixed-width one-hot, numeric assembly, row normalization,
per-group column scaling and final assembly into the 179-slot vector.

Row-level steps are built-in array expressions evaluated in the JVM (no Python);
wide per-slot work uses array functions so generated code stays small whatever
the width.  Scaling needs per-group statistics; these come from one aggregation
with map-side combine and are joined back by group key, broadcast only when the
statistics table is proven small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.columns import one_hot
from ridgeline.session import join_small
from ridgeline.spec import FeatureSpec

NUMERIC_VECTOR = "features_numerical"
NORMALIZED_VECTOR = "features_norm"
SCALED_VECTOR = "features_scaled"
FEATURES = "features"
SCALERS = ("standard", "minmax")


def encoded_name(name: str) -> str:
    return f"{name}_enc"


def one_hot_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``<column>_enc`` for each categorical column, at its declared width."""
    return df.withColumns({encoded_name(c.name): one_hot(c.name, c.width) for c in spec.categoricals})


def _numeric_terms(spec: FeatureSpec) -> list[str]:
    return [f"CAST(`{c}` AS DOUBLE)" for c in spec.numeric]


def _invalid_numeric(spec: FeatureSpec) -> str:
    return " OR ".join(f"{x} IS NULL OR isnan({x})" for x in _numeric_terms(spec))


def numeric_array(spec: FeatureSpec) -> Column:
    """The numeric columns in catalogue order as one array of doubles; null or NaN fails."""
    terms = _numeric_terms(spec)
    return F.expr(
        f"CASE WHEN {_invalid_numeric(spec)} THEN CAST(raise_error('null or NaN in a numeric feature') AS ARRAY<DOUBLE>) "
        f"ELSE array({', '.join(terms)}) END"
    )


def assemble_numeric(df: DataFrame, spec: FeatureSpec, out: str = NUMERIC_VECTOR) -> DataFrame:
    return df.withColumn(out, numeric_array(spec))


def _identity(c: Column) -> Column:
    return c


def _norm_parts(p: float):
    """(step, finish) of the accumulation of an Lp norm over array elements."""
    if p == float("inf"):
        return (lambda acc, x: F.greatest(acc, F.abs(x))), _identity
    if p == 2.0:
        return (lambda acc, x: acc + x * x), F.sqrt
    if p == 1.0:
        return (lambda acc, x: acc + F.abs(x)), _identity

    def root(acc: Column) -> Column:
        return F.pow(acc, F.lit(1.0 / p))

    return (lambda acc, x: acc + F.pow(F.abs(x), F.lit(p))), root


def normalized(vec: Column, p: float = 2.0) -> Column:
    """``vec`` divided by its Lp norm; a zero vector stays zero.

    The norm is accumulated once per row and the division runs in the
    aggregate's finish step, so the work is linear in the width.
    """
    if p < 1.0:
        raise ValueError("p must be at least 1")
    step, norm_of = _norm_parts(p)

    def finish(acc):
        norm = norm_of(acc)
        return F.when(norm == 0, vec).otherwise(F.transform(vec, lambda x: x / norm))

    return F.aggregate(vec, F.lit(0.0), step, finish)


def normalize_rows(df: DataFrame, width: int, src: str = NUMERIC_VECTOR, out: str = NORMALIZED_VECTOR, p: float = 2.0) -> DataFrame:
    """Divide each row's vector by its Lp norm; a zero vector stays zero."""
    return df.withColumn(out, normalized(F.col(src), p))


def normalized_numeric(df: DataFrame, spec: FeatureSpec, out: str = NORMALIZED_VECTOR) -> DataFrame:
    """The numeric columns as one L2-normalized array, straight from the columns.

    Same values as ``assemble_numeric`` followed by ``normalize_rows`` (same
    summation order), written as plain arithmetic so it compiles into the
    stage's generated code: the norm is one projection, the division the next,
    so the norm is computed once per row.  Null or NaN fails, as in assembly.
    """
    terms = _numeric_terms(spec)
    squares = " + ".join(f"{x} * {x}" for x in terms)
    norm = f"CASE WHEN {_invalid_numeric(spec)} THEN CAST(raise_error('null or NaN in a numeric feature') AS DOUBLE) ELSE sqrt({squares}) END"
    with_norm = df.selectExpr("*", f"{norm} AS __norm")
    scaled = f"CASE WHEN __norm = 0 THEN array({', '.join(terms)}) ELSE array({', '.join(f'{x} / __norm' for x in terms)}) END"
    return with_norm.selectExpr("*", f"{scaled} AS {out}").drop("__norm")


def slot_statistics(df: DataFrame, key: str | list[str], vec: str, width: int) -> DataFrame:
    """Per group: row count and per-slot mean, sample standard deviation, min and max.

    One Summarizer aggregate per group (partial aggregation on the map side);
    ``std`` is null for a one-row group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    summary = Summarizer.metrics("count", "mean", "std", "min", "max").summary(array_to_vector(F.col(vec)))
    stats = df.groupBy(*keys).agg(summary.alias("s"))
    return stats.select(
        *keys,
        F.col("s.count").alias("n_rows"),
        vector_to_array(F.col("s.mean")).alias("mean"),
        F.when(F.col("s.count") > 1, vector_to_array(F.col("s.std"))).alias("std"),
        vector_to_array(F.col("s.min")).alias("min"),
        vector_to_array(F.col("s.max")).alias("max"),
    )


def _standard(vec: Column, stats: str) -> Column:
    std = F.col(f"{stats}.std")
    scaled = F.zip_with(vec, std, lambda x, s: F.when(s == 0, F.lit(0.0)).otherwise(x / s))
    return F.when(std.isNull(), F.transform(vec, lambda x: F.lit(0.0))).otherwise(scaled)


def _minmax(vec: Column, stats: str) -> Column:
    ranges = F.arrays_zip(F.col(f"{stats}.min").alias("lo"), F.col(f"{stats}.max").alias("hi"))
    return F.zip_with(
        vec,
        ranges,
        lambda x, r: F.when(r["hi"] == r["lo"], F.lit(0.5)).otherwise((x - r["lo"]) / (r["hi"] - r["lo"])),
    )


def scale_columns(
    df: DataFrame,
    key: str | list[str],
    width: int,
    scaler: str = "standard",
    src: str = NORMALIZED_VECTOR,
    out: str = SCALED_VECTOR,
) -> DataFrame:
    """Scale each slot over the rows of its group (the fitting set).

    ``standard`` divides by the sample standard deviation without centering (0
    where it is 0 or the group has one row); ``minmax`` maps to [0, 1] (0.5 for
    a constant slot).  Any other scaler name is an error.
    """
    if scaler not in SCALERS:
        raise ValueError(f"unknown scaler {scaler!r}; expected one of {SCALERS}")
    keys = [key] if isinstance(key, str) else list(key)
    stats = slot_statistics(df, keys, src, width)
    stats = stats.select(*keys, F.struct("std", "min", "max").alias("__stats"))
    joined = join_small(df, stats, keys, bytes_per_row=3 * 8 * width + 64)
    body = _standard(F.col(src), "__stats") if scaler == "standard" else _minmax(F.col(src), "__stats")
    return joined.withColumn(out, body).drop("__stats")


def assemble_features(df: DataFrame, spec: FeatureSpec, scaled: str = SCALED_VECTOR, out: str = FEATURES) -> DataFrame:
    """One-hot blocks in model order followed by the scaled numeric block."""
    parts = [F.col(encoded_name(c.name)) for c in spec.categoricals] + [F.col(scaled)]
    return df.withColumn(out, F.concat(*parts))


Scaler = Callable[[DataFrame, "str | list[str]", int], DataFrame]


def featurize(
    prepared: DataFrame, spec: FeatureSpec, key: str | list[str], scaler: str | Scaler = "standard"
) -> DataFrame:
    """Fit and apply one-hot -> assemble -> L2 normalize -> scale (per ``key``) -> assemble.

    ``scaler`` is ``"standard"``, ``"minmax"`` or a caller's own step: a function
    of (rows, key, width) that adds ``features_scaled`` from ``features_norm``.
    """
    width = len(spec.numeric)
    df = normalized_numeric(one_hot_columns(prepared, spec), spec)
    df = scaler(df, key, width) if callable(scaler) else scale_columns(df, key, width, scaler)
    return assemble_features(df, spec)
