"""Linear models from sufficient statistics.

One Spark aggregate computes, per group (for example per fold), the weighted Gram matrix
X'WX, X'Wy, y'Wy and the row count of the design [1, features]. These are (p+1)(p+2)/2 + p + 3
numbers per group, whatever the number of rows, so least squares, ridge, elastic net and the
fold-by-fold scores of cross-validation and feature elimination are solved on the driver from
them exactly, without another pass. Huber regression reweights and re-aggregates (IRLS).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Gram:
    """Sufficient statistics of weighted least squares on the design [1, x_1..x_p]."""
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: float

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty, self.n - other.n)

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.xtx + other.xtx, self.xty + other.xty, self.yty + other.yty, self.n + other.n)

    def subset(self, idx: Sequence[int], intercept: bool = True) -> "Gram":
        """Statistics of the design restricted to feature positions ``idx`` (0-based)."""
        cols = ([0] if intercept else []) + [i + 1 for i in idx]
        return Gram(self.xtx[np.ix_(cols, cols)], self.xty[cols], self.yty, self.n)


def complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def gram(df: DataFrame, features: Sequence[str], label: str, by: str | None = None,
         weight: Column | None = None, extra: Column | None = None) -> dict:
    """Gram statistics per value of ``by`` (or one, under key None), from one aggregate.

    With ``extra`` (an aggregate expression) each value is a pair (Gram, extra value).
    """
    p = len(features)
    w = F.lit(1.0) if weight is None else weight
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = []
    for i in range(p + 1):
        for j in range(i, p + 1):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(w * xs[i] * y).alias(f"b_{i}"))
    aggs += [F.sum(w * y * y).alias("yy"), F.count(F.lit(1)).cast("double").alias("nn")]
    if extra is not None:
        aggs.append(extra.alias("__extra"))
    rows = complete(df, [*features, label])
    res = (rows.groupBy(by).agg(*aggs) if by else rows.agg(*aggs)).collect()
    out = {}
    for r in res:
        xtx = np.zeros((p + 1, p + 1))
        for i in range(p + 1):
            for j in range(i, p + 1):
                xtx[i, j] = xtx[j, i] = r[f"g_{i}_{j}"] or 0.0
        xty = np.array([r[f"b_{i}"] or 0.0 for i in range(p + 1)])
        g = Gram(xtx, xty, r["yy"] or 0.0, r["nn"] or 0.0)
        out[r[by] if by else None] = g if extra is None else (g, float(r["__extra"] or 0.0))
    return out


def total(grams: dict) -> Gram:
    vals = list(grams.values())
    acc = vals[0]
    for g in vals[1:]:
        acc = acc + g
    return acc


def solve_least_squares(g: Gram, intercept: bool = True, l2: float = 0.0) -> np.ndarray:
    """Coefficients minimising ||y - Xb||^2 + l2*|b|^2 (intercept unpenalised).

    Returns [intercept, b_1..b_p] (intercept 0 when ``intercept`` is False). Collinear designs
    get the minimum-norm solution, whose fitted values are the unique least-squares fit.
    """
    p = g.xtx.shape[0] - 1
    if intercept:
        a, b = g.xtx, g.xty
        pen = np.eye(p + 1) * l2
        pen[0, 0] = 0.0
    else:
        a, b = g.xtx[1:, 1:], g.xty[1:]
        pen = np.eye(p) * l2
    sol = np.linalg.lstsq(a + pen, b, rcond=None)[0]
    return sol if intercept else np.concatenate([[0.0], sol])


def sse(g: Gram, coef: np.ndarray) -> float:
    """Sum of squared residuals of ``coef`` ([intercept, b...]) on the rows behind ``g``."""
    return float(g.yty - 2 * coef @ g.xty + coef @ g.xtx @ coef)


def mse(g: Gram, coef: np.ndarray) -> float:
    return sse(g, coef) / g.n if g.n else float("nan")


def solve_nonnegative(g: Gram, tol: float = 1e-12, max_iter: int = 100_000) -> np.ndarray:
    """Least squares with an intercept and coefficients that are zero or more, by coordinate descent.

    Returns [intercept, b_1..b_p]. Features without spread get the coefficient 0.
    """
    p = g.xtx.shape[0] - 1
    if not g.n:
        return np.zeros(p + 1)
    means, label_mean = g.xtx[0, 1:] / g.n, g.xty[0] / g.n
    a = g.xtx[1:, 1:] / g.n - np.outer(means, means)
    b = g.xty[1:] / g.n - means * label_mean
    spread = np.flatnonzero(np.diag(a) > 1e-12 * (1 + means ** 2))
    coef = np.zeros(p)
    for _ in range(max_iter):
        before = coef.copy()
        for j in spread:
            coef[j] = max(0.0, coef[j] + (b[j] - a[j] @ coef) / a[j, j])
        if np.abs(coef - before).max(initial=0.0) <= tol:
            break
    return np.concatenate([[label_mean - means @ coef], coef])


def elastic_net(g: Gram, lam: float, l1_ratio: float, tol: float = 1e-13, max_iter: int = 100000) -> np.ndarray:
    """Minimise (1/(2n))||y - c - Xb||^2 + lam*(l1_ratio*|b|_1 + (1-l1_ratio)/2*|b|^2) exactly
    by coordinate descent on the centred Gram matrix. Returns [c, b...]."""
    n = g.n
    mean_x = g.xtx[0, 1:] / n
    mean_y = g.xty[0] / n
    cov = g.xtx[1:, 1:] / n - np.outer(mean_x, mean_x)
    cxy = g.xty[1:] / n - mean_x * mean_y
    p = cov.shape[0]
    b = np.zeros(p)
    l1 = lam * l1_ratio
    l2 = lam * (1 - l1_ratio)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            rho = cxy[j] - cov[j] @ b + cov[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (cov[j, j] + l2) if cov[j, j] + l2 > 0 else 0.0
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol:
            break
    return np.concatenate([[mean_y - mean_x @ b], b])


def predict_expr(coef: np.ndarray, features: Sequence[str]) -> Column:
    """intercept + sum(coef_i * feature_i) as a Spark expression (null if any feature is null)."""
    expr = F.lit(float(coef[0]))
    for c, f in zip(coef[1:], features):
        expr = expr + F.lit(float(c)) * F.col(f)
    return expr


def huber(df: DataFrame, features: Sequence[str], label: str, delta: float = 0.1, l2: float = 0.01,
          max_iter: int = 100, rel_tol: float = 1e-7) -> tuple[np.ndarray, float]:
    """Minimise (1/n)*sum H_delta(y - c - Xb) + (l2/2)*|b|^2 by iteratively reweighted least squares.

    Each iteration is one aggregate over the cached rows: the Gram matrix weighted by H'(r)/r at
    the current fit together with the objective there. Stops when the objective no longer
    improves by more than ``rel_tol`` relative. Returns the best coefficients and their objective.
    """
    rows = complete(df, [*features, label]).cache()
    coef = solve_least_squares(total(gram(rows, features, label)))
    best, best_obj = coef, float("inf")
    stalled = 0
    for _ in range(max_iter):
        r = F.abs(F.col(label) - predict_expr(coef, features))
        w = F.when(r <= delta, F.lit(1.0)).otherwise(F.lit(delta) / r)
        h = F.when(r <= delta, r * r / 2).otherwise(F.lit(delta) * r - delta * delta / 2)
        g, loss = gram(rows, features, label, weight=w, extra=F.sum(h))[None]
        obj = loss / g.n + l2 / 2 * float(np.sum(coef[1:] ** 2))
        if obj < best_obj * (1 - rel_tol):
            stalled = 0
        else:
            stalled += 1
        if obj < best_obj:
            best, best_obj = coef, obj
        if stalled >= 2:
            break
        pen = np.eye(len(coef)) * l2 * g.n
        pen[0, 0] = 0.0
        coef = np.linalg.solve(g.xtx + pen, g.xty)
    rows.unpersist()
    return best, best_obj


def eliminate(train: Gram, valid: Gram | None, order: Sequence[int]) -> list[tuple[list[int], float | None]]:
    """Recursive elimination by smallest absolute coefficient (ties to the later feature).

    Starting from ``order`` (feature positions), fit least squares with intercept, record the
    kept features and the validation mse, drop the weakest and repeat down to one feature.
    """
    kept = list(order)
    out = []
    while kept:
        coef = solve_least_squares(train.subset(kept))
        score = mse(valid.subset(kept), coef) if valid is not None else None
        out.append((list(kept), score))
        if len(kept) == 1:
            break
        mags = np.abs(coef[1:])
        weakest = min(range(len(kept)), key=lambda i: (mags[i], -i))
        kept.pop(weakest)
    return out
