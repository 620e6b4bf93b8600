"""Augmented Dickey–Fuller unit-root test (Dickey and Fuller, 1979; Said and Dickey, 1984).

Regress Δy[t] on a constant, y[t−1] and Δy[t−1..t−L]. L is chosen from
0..ceil(12·(n/100)^¼) (Schwert, 1989), capped so the regression keeps enough points,
by least AIC with every candidate fitted on the sample the largest L allows; the
chosen L is refitted on all usable points. The statistic is the t-ratio of
y[t−1]'s coefficient; a unit root is rejected at 5% below −2.86.
"""

from __future__ import annotations

import math

import numpy as np

CRITICAL_5PCT = -2.86
MIN_POINTS = 10


def _ols(x: np.ndarray, y: np.ndarray):
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    ssr = float(resid @ resid)
    return coef, ssr


def _design(y: np.ndarray, lags: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    dy = np.diff(y)
    t = np.arange(start, len(y))
    cols = [np.ones(len(t)), y[t - 1]] + [dy[t - 1 - j] for j in range(1, lags + 1)]
    return np.column_stack(cols), dy[t - 1]


def max_lag(n: int) -> int:
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)


def adf_test(y, lags: int | None = None) -> tuple[float, int, int, bool] | None:
    """(statistic, lags, n_obs, rejects_unit_root) for a series in time order, or None when too short."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < MIN_POINTS or not np.all(np.isfinite(y)):
        return None
    if lags is None:
        top = max_lag(n)
        if top < 0:
            return None
        best, best_aic = 0, math.inf
        for lag in range(top + 1):
            x, dy = _design(y, lag, top + 1)
            _, ssr = _ols(x, dy)
            m = len(dy)
            if ssr <= 0:
                continue
            llf = -0.5 * m * (math.log(2 * math.pi) + math.log(ssr / m) + 1.0)
            aic = -2.0 * llf + 2.0 * x.shape[1]
            if aic < best_aic - 1e-12:
                best, best_aic = lag, aic
        lags = best
    x, dy = _design(y, lags, lags + 1)
    m, k = x.shape
    if m <= k:
        return None
    coef, ssr = _ols(x, dy)
    sigma2 = ssr / (m - k)
    try:
        cov = sigma2 * np.linalg.inv(x.T @ x)
    except np.linalg.LinAlgError:
        return None
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = float(coef[1] / se) if se and np.isfinite(se) and se > 0 else float("nan")
    if not np.isfinite(stat):
        return None
    return stat, int(lags), int(m), bool(stat < CRITICAL_5PCT)
