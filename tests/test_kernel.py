"""The ARIMA kernel and the unit-root test on small series with known values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidecast.models import adf

Y = np.array([10, 12, 11, 15, 14, 18, 17, 21, 19, 24, 22, 27], dtype=float)


def test_dickey_fuller_without_lags():
    stat, lags, nobs, rejects = adf.adf_test(Y, lags=0)
    dy, ylag = np.diff(Y), Y[:-1]
    x = np.column_stack([np.ones(len(ylag)), ylag])
    coef = np.linalg.lstsq(x, dy, rcond=None)[0]
    assert coef[1] == pytest.approx(-0.114610, abs=1e-5)
    assert stat == pytest.approx(-0.552434, abs=1e-5)
    assert (lags, nobs, rejects) == (0, 11, False)


def test_dickey_fuller_lag_choice_matches_least_squares():
    rng = np.random.default_rng(2)
    y = np.cumsum(rng.normal(size=200)) + 0.3 * rng.normal(size=200)
    stat, lags, nobs, _ = adf.adf_test(y)
    assert nobs == len(y) - 1 - lags
    dy = np.diff(y)
    t = np.arange(lags + 1, len(y))
    x = np.column_stack([np.ones(len(t)), y[t - 1]] + [dy[t - 1 - j] for j in range(1, lags + 1)])
    coef, res, *_ = np.linalg.lstsq(x, dy[t - 1], rcond=None)
    resid = dy[t - 1] - x @ coef
    se = math.sqrt(resid @ resid / (len(t) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
    assert stat == pytest.approx(coef[1] / se, rel=1e-9)
