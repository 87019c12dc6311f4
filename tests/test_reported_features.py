"""Column order, previewed feature values and the objective history, each computed anew outside Spark."""

import datetime as dt

import numpy as np
import pytest

from ridgeline.operators.features import featurize
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.plans import features, preparation, training
from ridgeline.plans.common import load_impressions
from ridgeline.sources.tables import scan_day

DAY = dt.date(2018, 2, 1)


def _catalog(spark, folder, *roles):
    rows = spark.read.parquet(f"{folder}/feature_catalog.parquet").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.ordinal) if r.role in roles]


def test_selected_columns_are_the_label_and_the_catalogue_in_order(spark, sf001):
    selected = preparation.select_by_role(spark, sf001)
    exported = _catalog(spark, sf001, "categorical", "numeric")
    assert len(exported) == 153 and selected.columns == _catalog(spark, sf001, "label") + exported
    prepared = preparation.prepare_impressions(spark, sf001).select(selected.columns)
    assert sorted(map(str, selected.collect())) == sorted(map(str, prepared.collect()))


def test_previewed_rows_are_rows_of_the_day(spark, sf001):
    rows = [r for r in preparation.prepare_impressions(spark, sf001).collect() if r.date == DAY]
    numeric = _catalog(spark, sf001, "numeric")
    x = np.array([[float(r[c]) for c in numeric] for r in rows])
    length = np.linalg.norm(x, axis=1, keepdims=True)
    x = np.divide(x, length, out=np.zeros_like(x), where=length > 0)
    deviation = x.std(axis=0, ddof=1)
    x = np.divide(x, deviation, out=np.zeros_like(x), where=deviation > 0)
    previewed = features.preview_features(spark, sf001, n=10)
    widths = [3, 5, 2, 9, 6, 7]
    found = previewed.collect()
    assert len(found) == min(10, len(rows)) and [len(v) for v in found[0][1:]] == widths
    used = set()
    for r in found:
        assert r.features[:32] == [v for block in r[1:] for v in block]
        near = [i for i in np.flatnonzero(np.abs(x - np.array(r.features[32:])).max(axis=1) < 1e-8) if i not in used]
        for i in near:  # a category beyond the declared ones leaves its block empty
            codes = [rows[i][name.removesuffix("_enc")] for name in previewed.columns[1:]]
            if [np.flatnonzero(b).tolist() for b in r[1:]] == [[int(c)] if c < w else [] for c, w in zip(codes, widths)]:
                used.add(i)
                break
        else:
            pytest.fail("a previewed row is no row of the day")


def test_objective_falls_from_zero_to_its_minimum(spark, sf01):
    report = training.training_diagnostics(spark, sf01, DAY).first()
    history = np.array(report.objective_history)
    assert history[0] == 0 and (np.diff(history) < 1e-12).all()
    assert report.history_length == len(history) == report.iterations + 1
    raw, spec = load_impressions(spark, sf01)
    rows = featurize(prepare_impressions(scan_day(raw, DAY), spec), spec, "date").select("features", "target").collect()
    x, y = np.array([r.features for r in rows]), np.array([float(r.target) for r in rows])
    x, y = x - x.mean(axis=0), y - y.mean()
    cov, with_y = x.T @ x / len(y), x.T @ y / len(y)
    active = np.diag(cov) > 1e-15
    penalized = cov[np.ix_(active, active)] + np.diag(np.diag(cov)[active]) / y.std()
    beta = np.linalg.solve(penalized, with_y[active])
    assert report.n_rows == len(y)
    assert history[-1] == pytest.approx((beta @ penalized @ beta / 2 - beta @ with_y[active]) / y.var(), rel=1e-5)
