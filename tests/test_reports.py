"""The year-to-date report."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import assert_same_rows
from tidecast.operators.windows import year_to_date
from tidecast.plans import features


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_report_equals_sql_and_is_in_date_order(spark, request, which):
    folder = request.getfixturevalue(which)
    report = features.year_to_date_report(spark, folder)
    assert_same_rows(report, features.YEAR_TO_DATE_SQL, folder)
    dates = [r.date for r in report.collect()]
    assert dates == sorted(dates, key=lambda d: d or dt.date.min)


def test_leap_day_counts_from_the_first_of_march(spark):
    days = [("2024-02-28", 1), ("2024-02-29", 10), ("2024-03-01", 100), ("2025-02-28", 5), ("2025-03-01", 6), ("2026-01-01", None), (None, 9)]
    totals = spark.createDataFrame([(dt.date.fromisoformat(d) if d else None, n) for d, n in days], "date date, grouped_sales long")
    got = {str(r.date): (r.year_to_date, r.previous_year_to_date) for r in year_to_date(totals).collect()}
    assert got == {
        "2024-02-28": (1, None), "2024-02-29": (11, None), "2024-03-01": (111, None),
        "2025-02-28": (5, 1), "2025-03-01": (11, 111), "2026-01-01": (None, None), "None": (None, None),
    }
