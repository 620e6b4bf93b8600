"""Forecasts kept as they were made, on a made-up feature table."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidecast.plans import tracking

DAY = dt.date(2024, 1, 1)


def features(spark, days: int, late: float = 0.0):
    """``days`` feature rows with a weekly rhythm; ``late`` changes the values from day 60 on."""
    rows = [(DAY + dt.timedelta(d), 1, 1, int(100 + 10 * math.sin(d) + d % 7 + (late if d >= 60 else 0))) for d in range(days)]
    return spark.createDataFrame(rows, "date date, grouped_sales long, rolling_5days_sales long, lagged_cum_sales long")


def test_late_rows_change_actuals_but_no_forecast(spark, tmp_path):
    models, forecasts = str(tmp_path / "models"), str(tmp_path / "forecasts")
    tracking.record_forecast(features(spark, 70), 1, models, forecasts)
    first = {r.step: tuple(r) for r in tracking.tracked_forecasts(spark, forecasts, features(spark, 70)).collect()}
    assert [first[s][2] for s in range(1, 7)] == [DAY + dt.timedelta(64)] * 6
    assert all(r[3] is None and r[-1] is None and r[4] is not None for r in first.values())

    tracking.record_forecast(features(spark, 72, late=50), 2, models, forecasts)
    tracking.record_forecast(features(spark, 99), 2, models, forecasts)  # repeated after a crash: adds nothing
    now = features(spark, 72, late=50)
    rows = {(r.run_id, r.step): r for r in tracking.tracked_forecasts(spark, forecasts, now).collect()}
    assert len(rows) == 12
    settled = {r.date: r.value for r in tracking.settled_series(now).collect()}
    for step in range(1, 7):
        assert tuple(rows[1, step])[4:8] == first[step][4:8]
        date = DAY + dt.timedelta(64 + step)
        assert (rows[1, step].date, rows[1, step].actual) == ((date, settled[date]) if date in settled else (None, None))
        assert rows[2, step].origin == DAY + dt.timedelta(66)


def test_a_failed_fit_keeps_its_rows(spark, tmp_path):
    flat = features(spark, 40).withColumn("lagged_cum_sales", F.lit(7).cast("long"))
    tracking.record_forecast(flat, 1, str(tmp_path / "m"), str(tmp_path / "f"))
    rows = tracking.tracked_forecasts(spark, str(tmp_path / "f"), flat).collect()
    assert sorted(r.step for r in rows) == [1, 2, 3, 4, 5, 6]
    assert all(r["mean"] is None and r.std_err is None for r in rows)
