"""Linear models from sufficient statistics.

One aggregation returns the Gram matrix ``X'X``, ``X'y`` and the sums needed
for centring; the driver then solves systems whose size is the number of
features, never the number of rows. Ordinary least squares, ridge, lasso and
elastic net (by coordinate descent on the Gram matrix) all start from it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram(df: DataFrame, features: Sequence[str], label: str, by: str | None = None) -> dict:
    """{group: (n, sum_x, sum_y, XtX, Xty, yty)} over rows with all inputs non-null."""
    features = list(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    rows = df.where(F.col(label).isNotNull())
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    k = len(features)
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(k)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    grouped = rows.groupBy(by).agg(*aggs) if by else rows.agg(*aggs)
    out = {}
    for r in grouped.collect():
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"sxx{i}_{j}"] or 0.0
        out[r[by] if by else None] = (
            int(r["n"]),
            np.array([r[f"sx{i}"] or 0.0 for i in range(k)]),
            float(r["sy"] or 0.0),
            xtx,
            np.array([r[f"sxy{i}"] or 0.0 for i in range(k)]),
            float(r["syy"] or 0.0),
        )
    return out


def combine(parts: list[tuple]) -> tuple:
    n = sum(p[0] for p in parts)
    return (n, sum(p[1] for p in parts), sum(p[2] for p in parts), sum(p[3] for p in parts), sum(p[4] for p in parts), sum(p[5] for p in parts))


def centred(stats: tuple):
    """Centred cross products: (n, mean_x, mean_y, Sxx, Sxy, Syy)."""
    n, sx, sy, xtx, xty, yty = stats
    mx, my = sx / n, sy / n
    sxx = xtx - n * np.outer(mx, mx)
    sxy = xty - n * mx * my
    syy = yty - n * my * my
    return n, mx, my, sxx, sxy, syy


def rescaled(stats: tuple, like: tuple) -> tuple:
    """``stats`` as if every feature had been standardised by the means and deviations of the rows of ``like``."""
    total, mean, _, spread, _, _ = centred(like)
    sd = np.sqrt(np.clip(np.diag(spread), 0.0, None) / total)
    sd = np.where(sd > 1e-12, sd, np.inf)  # constant features become 0
    n, sx, sy, xtx, xty, yty = stats
    moved = xtx - np.outer(mean, sx) - np.outer(sx, mean) + n * np.outer(mean, mean)
    return n, (sx - n * mean) / sd, sy, moved / np.outer(sd, sd), (xty - mean * sy) / sd, yty


def ols(stats: tuple) -> tuple[float, np.ndarray]:
    """Least squares with intercept: (intercept, coefficients)."""
    n, mx, my, sxx, sxy, _ = centred(stats)
    w = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    return float(my - mx @ w), w


def ridge(stats: tuple, alpha: float) -> tuple[float, np.ndarray]:
    """Minimise |y - Xw - b|^2 + alpha |w|^2, intercept unpenalised."""
    n, mx, my, sxx, sxy, _ = centred(stats)
    w = np.linalg.solve(sxx + alpha * np.eye(len(mx)), sxy)
    return float(my - mx @ w), w


def elastic_net(
    stats: tuple, alpha: float, l1_ratio: float, tol: float = 1e-12, max_iter: int = 100_000, w0: np.ndarray | None = None
) -> tuple[float, np.ndarray]:
    """Minimise (1/2n)|r|^2 + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|^2 by coordinate descent.

    ``w0`` warm-starts the descent, as along a path of decreasing penalties.
    """
    n, mx, my, sxx, sxy, _ = centred(stats)
    a = sxx / n
    c = sxy / n
    k = len(mx)
    w = np.zeros(k) if w0 is None else np.array(w0, dtype=float)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    diag = np.diag(a)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            rho = c[j] - a[j] @ w + a[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (a[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, float(np.max(np.abs(w)))):
            break
    return float(my - mx @ w), w


def elastic_net_exact(
    stats: tuple, alpha: float, l1_ratio: float, w0: np.ndarray | None = None, max_rounds: int = 200
) -> tuple[float, np.ndarray]:
    """The elastic-net optimum by an active-set method on the Gram matrix.

    With the active set S and its signs fixed the optimality conditions are the
    linear system (A_SS + l2 I) w_S = c_S - l1 sign_S; coordinates that change
    sign leave S and the coordinate violating its condition most joins it,
    until every condition holds. ``w0`` seeds S, as along a penalty path.
    Falls back to coordinate descent if the rounds run out.
    """
    n, mx, my, sxx, sxy, _ = centred(stats)
    a, c = sxx / n, sxy / n
    k = len(mx)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    w = np.zeros(k) if w0 is None else np.array(w0, dtype=float)
    active = [j for j in range(k) if w[j] != 0 and a[j, j] > 0]
    signs = {j: np.sign(w[j]) for j in active}
    for _ in range(max_rounds):
        w = np.zeros(k)
        if active:
            idx = np.array(active)
            sg = np.array([signs[j] for j in active])
            sol = np.linalg.solve(a[np.ix_(idx, idx)] + l2 * np.eye(len(idx)), c[idx] - l1 * sg)
            flipped = [j for j, v, g in zip(active, sol, sg) if v * g <= 0]
            if flipped:
                # step back to the first coordinate that reaches zero, then drop it
                active = [j for j in active if j not in flipped[:1]]
                signs = {j: signs[j] for j in active}
                continue
            w[idx] = sol
        grad = c - a @ w - l2 * w
        viol = [(abs(grad[j]) - l1, j) for j in range(k) if j not in active and a[j, j] > 0]
        worst = max(viol, default=(0.0, -1))
        if worst[0] <= 1e-12 * max(1.0, float(np.max(np.abs(c)))):
            return float(my - mx @ w), w
        j = worst[1]
        active.append(j)
        signs[j] = np.sign(grad[j])
    return elastic_net(stats, alpha, l1_ratio, w0=w)


def predict_sse(stats: tuple, intercept: float, w: np.ndarray) -> float:
    """Sum of squared errors of (intercept, w) over the rows summarised by ``stats``."""
    n, sx, sy, xtx, xty, yty = stats
    return float(yty - 2 * (intercept * sy + w @ xty) + n * intercept**2 + 2 * intercept * (w @ sx) + w @ xtx @ w)
