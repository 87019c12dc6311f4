"""Backtests, ablation, ranking, distribution distances and recovered rows against brute force."""

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.features import normalized_numeric, one_hot_columns, encoded_name
from ridgeline.plans import evaluation, messages, skew, training
from ridgeline.plans.common import load_prepared
from ridgeline.streaming.scoring import stream_scoring


@pytest.fixture(scope="module")
def rows(spark, sf001):
    """Day, viewer, label and unscaled features of all impressions."""
    prepared, spec = load_prepared(spark, sf001)
    df = normalized_numeric(one_hot_columns(prepared, spec), spec)
    x = F.concat(*[F.col(encoded_name(c.name)) for c in spec.categoricals], F.col("features_norm"))
    got = df.select("date", "instanceId_userId", "target", x.alias("x")).collect()
    return np.array([r.date for r in got]), np.array([r[1] for r in got]), np.array([r.target for r in got], float), np.array([r.x for r in got])


def _fit(x, y, scale, reg=1.0):
    """Weights and intercept for unscaled features, solved from the rows themselves."""
    z = x * scale
    sd, centered = z.std(axis=0), z - z.mean(axis=0)
    live = np.ptp(z, axis=0) > 0
    beta = np.zeros(x.shape[1])
    if np.ptp(y) > 0:
        penalty = np.diag(reg / y.std() * sd[live] ** 2)
        beta[live] = np.linalg.solve(centered[:, live].T @ centered[:, live] / len(y) + penalty, centered[:, live].T @ (y - y.mean()) / len(y))
    return beta * scale, y.mean() - beta @ z.mean(axis=0)


def _scale(x, n_unscaled=32):
    sd = x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    live = (np.ptp(x, axis=0) > 0) & (sd > 0)
    scale = np.where(live, 1 / np.where(live, sd, 1), 0)
    scale[:n_unscaled] = 1
    return scale


def test_backtest_predicts_the_next_day(spark, sf001, rows):
    dates, _, y, x = rows
    days = sorted(set(dates))
    found = {(r.penalty, r.day): r for r in evaluation.penalty_backtest(spark, sf001).collect()}
    assert len(found) == 5 * (len(days) - 1)
    errors = defaultdict(float)
    for (penalty, day), r in found.items():
        before = dates == days[days.index(day) - 1]
        w, b = _fit(x[before], y[before], _scale(x[before]), penalty)
        mse = np.mean((y[dates == day] - x[dates == day] @ w - b) ** 2)
        errors[penalty] += mse * (dates == day).sum()
        assert r.rmse == pytest.approx(np.sqrt(mse), rel=1e-6) and r.n_rows == (dates == day).sum()
        variance = y[dates == day].var()
        assert r.r2 is None if variance == 0 else r.r2 == pytest.approx(1 - mse / variance, rel=1e-5, abs=1e-6)
    assert {p for (p, _), r in found.items() if r.chosen} == {min(errors, key=errors.get)}


def test_ablation_leaves_out_whole_families(spark, sf001, rows):
    _, _, y, x = rows
    _, spec = load_prepared(spark, sf001)
    families = evaluation.feature_families(spec)
    found = {r.family: r for r in evaluation.feature_family_ablation(spark, sf001).collect()}
    assert sum(r.n_slots for r in found.values()) == 179 and set(found) == set(families)
    scale = _scale(x)
    for family in ("log_ownerId", "auditweights"):
        without = scale.copy()
        without[families[family]] = 0
        w, b = _fit(x, y, without)
        assert found[family].rmse == pytest.approx(np.sqrt(np.mean((y - x @ w - b) ** 2)), rel=1e-6)


def test_ranking_counts_every_pair(spark, sf001, rows):
    rng = np.random.default_rng(5)
    made = [(int(v), float(s), int(t)) for v, s, t in zip(rng.integers(0, 6, 400) ** 2 // 6, rng.integers(0, 9, 400), rng.integers(0, 2, 400))]
    made += [(99, 1.0, 1), (98, 1.0, 0)]
    wanted = {}
    for viewer in {m[0] for m in made}:
        liked, other = ([s for v, s, t in made if v == viewer and t == label] for label in (1, 0))
        if liked and other:
            wanted[viewer] = np.mean([(a > b) + 0.5 * (a == b) for a in liked for b in other])
    ranked = evaluation.ranking_quality(spark.createDataFrame(made, "v long, s double, t int").repartition(5), "v", "s", "t")
    assert {r.v: r.auc for r in ranked.collect()} == pytest.approx(wanted)
    said = []
    found = evaluation.feed_ranking_holdout(spark, sf001, report=said.append)
    dates, viewers, y, _ = rows
    late = np.array([str(d) >= "2018-02-12" for d in dates])
    both = {int(v) for v in viewers[late] if len(set(y[late & (viewers == v)])) == 2}
    assert {r[0] for r in found.collect()} == both and len(said) == 1


def test_distance_between_distributions(spark, sf001):
    cells = [(0, 0.0, 2, 1), (0, 1.0, 2, 3), (1, 5.0, 3, 0), *((2, float(i), i % 3, i % 5) for i in range(500))]
    found = {r.slot: r for r in skew.distribution_distance(spark.createDataFrame(cells, "slot int, value double, n_log long, n_topic long")).collect()}
    assert found[0].distance == pytest.approx(0.25) and found[0].mean_topic == 0.75
    assert found[1].distance is None and found[1].mean_topic is None and found[1].mean_log == 5.0
    a, b = (np.cumsum([i % m for i in range(500)]) for m in (3, 5))
    assert found[2].distance == pytest.approx(np.abs(a / a[-1] - b / b[-1]).max())
    assert skew.serving_skew(spark, sf001).where("distance between 0 and 1").count() == 153


def test_window_profile_bounds(spark, sf001):
    found = skew.window_skew_profile(spark, sf001).collect()
    totals = defaultdict(int)
    for r in found:
        totals[r.window_seconds] += r.n_rows
        assert 1 <= r.n_tasks <= r.n_rows and r.n_rows / r.n_tasks <= r.max_task_rows <= r.n_rows - r.n_tasks + 1
    assert len(totals) == 3 and len(set(totals.values())) == 1


def test_scores_come_from_the_saved_model(spark, sf001, rows, scratch):
    dates, _, y, x = rows
    day = np.array([str(d) == "2018-02-01" for d in dates])
    w, b = _fit(x[day], y[day], _scale(x[day]))
    found = stream_scoring(spark, sf001, root=scratch)
    _, spec = load_prepared(spark, sf001)
    place = ["topic", "partition", "offset", "position"]
    unpacked = messages.unpack_messages(spark, sf001)
    vectors = normalized_numeric(one_hot_columns(unpacked, spec), spec)
    features = F.concat(*[F.col(encoded_name(c.name)) for c in spec.categoricals], F.col("features_norm"))
    wanted = {tuple(r[:4]): float(np.dot(r[4], w) + b) for r in vectors.select(*place, features).collect()}
    assert {tuple(r[:4]): r.prediction for r in found.select(*place, "prediction").collect()} == pytest.approx(wanted, rel=1e-6, abs=1e-8)
    assert stream_scoring(spark, sf001, root=scratch).count() == len(wanted)
    assert training.train_day(spark, sf001, preview_rows=0, report=str).first().intercept == pytest.approx(b)
