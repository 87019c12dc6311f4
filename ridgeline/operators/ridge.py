"""Ridge regression per group, solved from merged moments.

The fit is least squares with an intercept and an L2 penalty applied to
standardized coefficients.  With population covariances ``C = cov(X)`` and
``c = cov(X, y)`` and the population deviation ``sigma_y`` of the label:

    (C + (lambda / sigma_y) * diag(C)) beta = c
    intercept = mean(y) - beta . mean(X)
    MSE = var(y) - 2 beta . c + beta' C beta,   R^2 = 1 - MSE / var(y)

A feature that is constant in the group gets coefficient 0; a constant label
gives zero coefficients, the label as intercept, RMSE 0 and a null R^2.

Scalers are affine per slot (``z = a * x + b``), so the moments of the scaled
features follow from those of the unscaled ones and no second pass over the
rows is needed.  Each solve is a small dense system on an executor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators.moments import GROUP, full_matrix

REPORT_SCHEMA = T.StructType(
    [
        T.StructField(GROUP, T.LongType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("coefficients", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("rmse", T.DoubleType(), False),
        T.StructField("r2", T.DoubleType(), True),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("converged", T.BooleanType(), False),
        T.StructField("objective_history", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def scaler_affine(n: int, mean: np.ndarray, var_samp: np.ndarray, mn: np.ndarray, mx: np.ndarray, scaler: str):
    """Per-slot ``(a, b)`` with ``z = a * x + b`` for the chosen scaler."""
    const = ~(mx > mn)
    if scaler == "standard":
        std = np.sqrt(np.maximum(var_samp, 0.0)) if n > 1 else np.zeros_like(mean)
        ok = (~const) & (std > 0)
        a = np.where(ok, 1.0 / np.where(ok, std, 1.0), 0.0)
        return a, np.zeros_like(a)
    if scaler == "minmax":
        rng = np.where(const, 1.0, mx - mn)
        a = np.where(const, 0.0, 1.0 / rng)
        b = np.where(const, 0.5, -mn / rng)
        return a, b
    raise ValueError(f"unknown scaler {scaler!r}")


def _cg(a: np.ndarray, r: np.ndarray, max_iter: int, tol: float):
    """Conjugate gradient on a symmetric positive definite system, with objective history."""
    x = np.zeros_like(r)
    res = r.copy()
    p = res.copy()
    rs = res @ res
    history = [0.0]
    norm_r = np.sqrt(r @ r)
    it = 0
    converged = norm_r == 0
    while not converged and it < max_iter:
        ap = a @ p
        alpha = rs / (p @ ap)
        x = x + alpha * p
        res = res - alpha * ap
        it += 1
        history.append(float(0.5 * x @ (a @ x) - x @ r))
        rs_new = res @ res
        if np.sqrt(rs_new) <= tol * norm_r:
            converged = True
            break
        p = res + (rs_new / rs) * p
        rs = rs_new
    return x, it, converged, history


def ridge_from_moments(
    n: int,
    mean: np.ndarray,
    m2: np.ndarray,
    mn: np.ndarray,
    mx: np.ndarray,
    n_unscaled: int,
    scaler: str = "standard",
    reg: float = 1.0,
    solver: str = "direct",
    max_iter: int = 100,
    tol: float = 1e-12,
) -> dict:
    """Fit from moments of ``[x_1 .. x_p, y]``; the first ``n_unscaled`` slots are not scaled.

    ``m2`` is the centered co-moment matrix (sums, not averages).
    """
    if n <= 0:
        raise ValueError("no rows to fit")
    p = len(mean) - 1
    cov = m2 / n
    var_samp = np.diag(m2)[:p] / (n - 1) if n > 1 else np.zeros(p)
    a, b = scaler_affine(n, mean[:p], var_samp, mn[:p], mx[:p], scaler)
    a[:n_unscaled] = 1.0
    b[:n_unscaled] = 0.0
    mean_z = a * mean[:p] + b
    cz = cov[:p, :p] * np.outer(a, a)
    cy = cov[:p, p] * a
    var_y = cov[p, p]
    beta = np.zeros(p)
    history = [0.0]
    iterations, converged = 0, True
    if not (mx[p] > mn[p]):
        intercept = float(mn[p])
        return dict(coefficients=beta, intercept=intercept, rmse=0.0, r2=None,
                    iterations=0, converged=True, objective_history=history)
    sigma_y = np.sqrt(var_y)
    active = (mx[:p] > mn[:p]) & (a != 0) & (np.diag(cz) > 0)
    if active.any():
        d = np.sqrt(np.diag(cz)[active])
        corr = cz[np.ix_(active, active)] / np.outer(d, d)
        lhs = corr + (reg / sigma_y) * np.eye(len(d))
        rhs = cy[active] / d
        if solver == "direct":
            gamma = np.linalg.solve(lhs, rhs)
        elif solver == "cg":
            gamma, iterations, converged, history = _cg(lhs, rhs, max_iter, tol)
            history = [h / var_y for h in history]
        else:
            raise ValueError(f"unknown solver {solver!r}")
        beta[active] = gamma / d
    intercept = float(mean[p] - beta @ mean_z)
    mse = float(var_y - 2 * beta @ cy + beta @ cz @ beta)
    mse = max(mse, 0.0)
    return dict(
        coefficients=beta,
        intercept=intercept,
        rmse=float(np.sqrt(mse)),
        r2=float(1.0 - mse / var_y),
        iterations=int(iterations),
        converged=bool(converged),
        objective_history=[float(h) for h in history],
    )


def solve_groups(
    moments: DataFrame,
    n_unscaled: int,
    scaler: str = "standard",
    reg: float = 1.0,
    solver: str = "direct",
    max_iter: int = 100,
) -> DataFrame:
    """One report row per group of ``moments`` (as produced by ``group_moments``)."""
    if scaler not in ("standard", "minmax"):
        raise ValueError(f"unknown scaler {scaler!r}; expected 'standard' or 'minmax'")

    def run(frames):
        for pdf in frames:
            out = []
            for row in pdf.to_dict("records"):
                mean = np.asarray(row["mean"], dtype=float)
                dim = len(mean)
                fit = ridge_from_moments(
                    int(row["n"]), mean, full_matrix(np.asarray(row["tri"], dtype=float), dim),
                    np.asarray(row["mn"], dtype=float), np.asarray(row["mx"], dtype=float),
                    n_unscaled, scaler, reg, solver, max_iter,
                )
                out.append(
                    {
                        GROUP: int(row[GROUP]),
                        "n_rows": int(row["n"]),
                        "coefficients": fit["coefficients"].tolist(),
                        "intercept": fit["intercept"],
                        "rmse": fit["rmse"],
                        "r2": fit["r2"],
                        "iterations": fit["iterations"],
                        "converged": fit["converged"],
                        "objective_history": fit["objective_history"],
                    }
                )
            yield pd.DataFrame(out, columns=[f.name for f in REPORT_SCHEMA.fields])

    return moments.select(GROUP, "n", "mean", "mn", "mx", "tri").mapInPandas(run, REPORT_SCHEMA)


def scaled_model(row: dict, n_unscaled: int, reg: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients, the factor each slot is scaled by, and intercept of the standard-scaled fit to one group's moments."""
    n, mean, m2, mn, mx = moments_of(row)
    p = len(mean) - 1
    fit = ridge_from_moments(n, mean, m2, mn, mx, n_unscaled, reg=reg)
    factors, _ = scaler_affine(n, mean[:p], np.diag(m2)[:p] / max(1, n - 1), mn[:p], mx[:p], "standard")
    factors[:n_unscaled] = 1.0
    return fit["coefficients"], factors, fit["intercept"]


def unscaled_model(row: dict, n_unscaled: int, reg: float = 1.0) -> tuple[np.ndarray, float]:
    """The same fit as weights for unscaled features and intercept.

    Applying them to other rows scales those with this group's deviations, never with their own.
    """
    coefficients, factors, intercept = scaled_model(row, n_unscaled, reg)
    return coefficients * factors, intercept


def linear_score(weights: np.ndarray, intercept: float, features: str) -> Column:
    """``intercept + weights . features`` for an array column."""
    terms = F.zip_with(F.col(features), F.lit(weights.tolist()), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(float(intercept)), lambda total, x: total + x)


def moments_of(row: dict) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count, means, centered co-moment matrix, minima and maxima from one row of ``group_moments``."""
    mean, tri, mn, mx = (np.asarray(row[c], dtype=float) for c in ("mean", "tri", "mn", "mx"))
    return int(row["n"]), mean, full_matrix(tri, len(mean)), mn, mx


def squared_error(row: dict, weights: np.ndarray, intercept: float) -> float:
    """Mean squared error of a linear model over a group's rows, from the group's moments alone."""
    n, mean, m2, _, _ = moments_of(row)
    residual = np.append(-weights, 1.0)
    return max(0.0, float(residual @ m2 @ residual) / n) + float(residual @ mean - intercept) ** 2
