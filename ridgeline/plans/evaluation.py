"""How well fitted models predict rows they were not fitted on, and which signals carry them.

A linear model's squared error over a set of rows follows from the set's moments,
so backtests and ablations read the impressions once, whatever the number of
days, penalties or feature families.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.moments import GROUP, group_moments
from ridgeline.operators.ordering import with_positions
from ridgeline.operators.ridge import linear_score, moments_of, ridge_from_moments, squared_error, unscaled_model
from ridgeline.plans.common import DESIGN, day_from_key, day_key, design_vector, load_prepared
from ridgeline.session import materialize
from ridgeline.sources.tables import to_date
from ridgeline.spec import LABEL, FeatureSpec

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
VIEWER = "instanceId_userId"
_MOMENTS = ("n", "mean", "tri", "mn", "mx")


def penalty_backtest(spark: SparkSession, table_dir: str, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Test each filed day's model on the next filed day for several penalties.

    Predictions use the model day's scaling.  ``chosen`` marks the penalty with
    the least squared error over all predicted rows (the larger one of equals).
    """
    prepared, spec = load_prepared(spark, table_dir)
    moments = group_moments(design_vector(prepared, spec, [day_key().alias(GROUP)]), GROUP, DESIGN, LABEL, spec.width)
    # One narrow row per filed day.
    days = moments.select(GROUP, F.lag(GROUP).over(Window.orderBy(GROUP)).alias("__model")).where("__model is not null")
    models = moments.select(F.col(GROUP).alias("__model"), F.struct(*_MOMENTS).alias("model"))
    pairs = days.join(moments.select(GROUP, F.struct(*_MOMENTS).alias("test")), GROUP).join(models, "__model")
    n_unscaled = spec.one_hot_width

    def tested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for day, model_day, model, test in zip(frame[GROUP], frame["__model"], frame["model"], frame["test"]):
                n, _, m2, mn, mx = moments_of(test)
                variance = m2[-1, -1] / n if mx[-1] > mn[-1] else None
                for penalty in penalties:
                    mse = squared_error(test, *unscaled_model(model, n_unscaled, penalty))
                    out.append((float(penalty), day, model_day, n, mse, 1 - mse / variance if variance else None))
            yield pd.DataFrame(out, columns=["penalty", "day", "model_day", "n_rows", "mse", "r2"])

    schema = "penalty double, day long, model_day long, n_rows long, mse double, r2 double"
    results = materialize(pairs.select(GROUP, "__model", "model", "test").mapInPandas(tested, schema))
    errors = results.groupBy("penalty").agg((F.sum(F.col("mse") * F.col("n_rows")) / F.sum("n_rows")).alias("mse"))
    best = errors.orderBy("mse", F.desc("penalty")).limit(1).select("penalty", F.lit(True).alias("chosen"))
    return results.join(best, "penalty", "left").select(
        "penalty", day_from_key("day").alias("day"), day_from_key("model_day").alias("model_day"), "n_rows",
        F.sqrt("mse").alias("rmse"), "r2", F.coalesce("chosen", F.lit(False)).alias("chosen"),
    )


def feature_families(spec: FeatureSpec) -> dict[str, list[int]]:
    """Slots of each family: a categorical column, or the numeric columns that share the name before the first underscore."""
    families: dict[str, list[int]] = {}
    at = 0
    for column in spec.categoricals:
        families[column.name] = list(range(at, at + column.width))
        at += column.width
    for slot, name in enumerate(spec.numeric, at):
        families.setdefault(name.split("_")[0], []).append(slot)
    return families


def feature_family_ablation(spark: SparkSession, table_dir: str, reg: float = 1.0) -> DataFrame:
    """Refit on all impressions without each family of features in turn; ``r2_full`` is the fit on all of them."""
    prepared, spec = load_prepared(spark, table_dir)
    design = design_vector(prepared, spec, [F.lit(0).cast("long").alias(GROUP)])
    moments = group_moments(design, GROUP, DESIGN, LABEL, spec.width)
    families, one_hot = feature_families(spec), spec.one_hot_width

    def refitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                n, mean, m2, mn, mx = moments_of(row)
                full = ridge_from_moments(n, mean, m2, mn, mx, one_hot, reg=reg)
                out = []
                for family, slots in families.items():
                    kept = np.setdiff1d(np.arange(len(mean)), slots)
                    fit = ridge_from_moments(
                        n, mean[kept], m2[np.ix_(kept, kept)], mn[kept], mx[kept], int((kept < one_hot).sum()), reg=reg
                    )
                    out.append((family, len(slots), fit["rmse"], fit["r2"], full["r2"]))
                yield pd.DataFrame(out, columns=["family", "n_slots", "rmse", "r2", "r2_full"])

    schema = "family string, n_slots int, rmse double, r2 double, r2_full double"
    return moments.select(*_MOMENTS).mapInPandas(refitted, schema)


def ranking_quality(scored: DataFrame, viewer: str, score: str, label: str) -> DataFrame:
    """Per viewer with both labels: rows, liked rows and the share of (liked, other) pairs ranked rightly; ties count half.

    Ranks come from one distributed sort by viewer and score, so a viewer with a
    large share of all rows is spread over many tasks.
    """
    placed = with_positions(scored.select(viewer, score, label), [F.col(viewer), F.col(score)], "__at")
    ties = placed.groupBy(viewer, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("liked"), F.min("__at").alias("lo"), F.max("__at").alias("hi")
    )
    exact = "decimal(38,0)"
    per_viewer = ties.groupBy(viewer).agg(
        F.sum("n").alias("n_rows"),
        F.sum("liked").cast("long").alias("n_liked"),
        F.min("lo").cast(exact).alias("first"),
        # Twice the sum of the liked rows' mean positions among their ties.
        F.sum((F.col("liked").cast("decimal(18,0)") * (F.col("lo") + F.col("hi")).cast("decimal(19,0)")).cast(exact)).alias("twice"),
    )
    liked, others = F.col("n_liked"), F.col("n_rows") - F.col("n_liked")
    below = (F.col("twice") - 2 * liked * F.col("first")).cast("double") - liked.cast("double") * (liked - 1)
    return per_viewer.where((liked > 0) & (others > 0)).select(
        viewer, "n_rows", "n_liked", (below / (2.0 * liked.cast("double") * others.cast("double"))).alias("auc")
    )


def feed_ranking_holdout(
    spark: SparkSession, table_dir: str, split: str | dt.date = "2018-02-12", report: Callable[[str], None] = print
) -> DataFrame:
    """Fit on the days before ``split``, score the later ones and measure how each viewer's liked items rank.

    Reports the mean over viewers through ``report``.  No rows before ``split`` is an error.
    """
    prepared, spec = load_prepared(spark, table_dir)
    early = F.col("date") < F.lit(to_date(split))
    training = design_vector(prepared.where(early), spec, [F.lit(0).cast("long").alias(GROUP)])
    # One row, bounded by the number of features.
    row = group_moments(training, GROUP, DESIGN, LABEL, spec.width).first()
    if row is None:
        raise ValueError(f"no impressions before {split} to fit")
    weights, intercept = unscaled_model(row.asDict(), spec.one_hot_width)
    later = design_vector(prepared.where(~early), spec, [VIEWER])
    # Rounded so that equal rows tie; adding zero turns a negative zero into zero.
    score = F.round(linear_score(weights, intercept, DESIGN), 9) + F.lit(0.0)
    scored = later.select(VIEWER, score.alias("score"), LABEL)
    ranked = materialize(ranking_quality(scored, VIEWER, "score", LABEL), durable=True)
    report(f"mean auc over viewers {ranked.agg(F.avg('auc')).first()[0]}")
    return ranked
