"""Window features and decomposition on small series built here, with nulls, gaps and negative totals."""

from __future__ import annotations

import datetime as dt

import pytest

from tidecast.operators import windows
from tidecast.operators.decompose import decompose

D = dt.date
# daily totals with a null date, a missing 5 January, a null total and a negative total
TOTALS = [(None, 100), (D(2021, 1, 1), 1), (D(2021, 1, 2), 2), (D(2021, 1, 3), 3), (D(2021, 1, 4), 4), (D(2021, 1, 6), 5),
          (D(2021, 1, 7), 6), (D(2021, 1, 8), 7), (D(2021, 1, 9), None), (D(2021, 1, 10), -2), (D(2021, 1, 11), 10)]
ROLLING = [100, 101, 103, 106, 110, 115, 21, 27, 25, 20, 26]
TARGET = [115, 21, 27, 25, 20, 26, 0, 0, 0, 0, 0]
STRICT = [None, None, None, None, None, None, 121, 28, None, None, None]


@pytest.fixture(scope="module")
def sales(spark):
    # one sales row per total, plus a row of null quantity on the day whose total is null
    rows = [(d, q) for d, q in TOTALS] + [(D(2021, 1, 9), None)]
    return spark.createDataFrame(rows, "date date, sales_qty int")


def _by_date(rows):
    return sorted(rows, key=lambda r: (r.date is not None, r.date or D(1, 1, 1)))


def test_features_follow_rows_not_days(spark, sales):
    out = _by_date(windows.gold_features(sales).collect())
    assert [r.grouped_sales for r in out] == [q for _, q in TOTALS]
    assert [r.rolling_5days_sales for r in out] == ROLLING
    assert [r.lagged_cum_sales for r in out] == TARGET


def test_strict_sum_and_drop_incomplete(spark, sales):
    totals = windows.gold_features(sales).select("date", "grouped_sales")
    out = _by_date(windows.strict_rolling_sum(totals).collect())
    assert [r.sum_7 for r in out] == STRICT
    kept = windows.drop_incomplete(windows.gold_features(sales)).collect()
    assert sorted(str(r.date) for r in kept) == sorted(str(d) for d, _ in TOTALS if d != D(2021, 1, 9))
    dropped = windows.drop_incomplete(windows.gold_features(sales, fill=None)).collect()
    # the last five rows (9 January among them) have no target
    assert sorted(str(r.date) for r in dropped) == sorted(str(d) for d, _ in TOTALS[:6])


def test_features_per_key_with_null_key(spark):
    rows = [(k, D(2021, 1, i), i) for k in ("a", None) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "store string, date date, sales_qty int")
    out = windows.gold_features(df, ["store"]).collect()
    for key in ("a", None):
        mine = sorted([r for r in out if r.store == key], key=lambda r: r.date)
        assert [r.rolling_5days_sales for r in mine] == [1, 3, 6, 10, 15, 21, 27, 33]
        assert [r.lagged_cum_sales for r in mine] == [21, 27, 33, 0, 0, 0, 0, 0]


def test_decomposition_recovers_a_weekly_pattern(spark):
    season = [-3, -2, -1, 0, 1, 2, 3]
    rows = [(D(2021, 1, 1) + dt.timedelta(days=i), float(100 + 2 * i + season[i % 7])) for i in range(28)]
    out = sorted(decompose(spark.createDataFrame(rows, "date date, value double")).collect(), key=lambda r: r.date)
    for i, r in enumerate(out):
        assert r.seasonal == pytest.approx(season[i % 7], abs=1e-9)
        if 3 <= i <= 24:
            assert r.trend == pytest.approx(100 + 2 * i, abs=1e-9)
            assert r.resid == pytest.approx(0.0, abs=1e-9)
        else:
            assert r.trend is None and r.resid is None


def test_decomposition_needs_two_periods(spark):
    rows = [(D(2021, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(13)]
    out = decompose(spark.createDataFrame(rows, "date date, value double")).collect()
    assert all(r.trend is None and r.seasonal is None and r.resid is None for r in out)


def test_even_period_uses_half_weights(spark):
    rows = [(D(2021, 1, 1) + dt.timedelta(days=i), float(i * i)) for i in range(12)]
    out = sorted(decompose(spark.createDataFrame(rows, "date date, value double"), period=4).collect(), key=lambda r: r.date)
    y = [float(i * i) for i in range(12)]
    for i in range(2, 10):
        want = (0.5 * y[i - 2] + y[i - 1] + y[i] + y[i + 1] + 0.5 * y[i + 2]) / 4
        assert out[i].trend == pytest.approx(want)
    assert sum(out[i].seasonal for i in range(4)) == pytest.approx(0.0, abs=1e-9)
