"""Daily totals and window features against SQL statements of their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tidecast.plans import features as fp
from tests.frames import assert_same_rows

CASES = [
    (fp.gold_daily_features, fp.GOLD_DAILY_FEATURES_SQL),
    (fp.gold_features_by_store, fp.GOLD_FEATURES_BY_STORE_SQL),
    (fp.gold_features_by_unit_direction, fp.GOLD_FEATURES_BY_UNIT_DIRECTION_SQL),
    (fp.daily_totals_by_store, fp.DAILY_TOTALS_BY_STORE_SQL),
    (fp.daily_totals_by_product, fp.DAILY_TOTALS_BY_PRODUCT_SQL),
    (fp.daily_revenue_totals, fp.DAILY_REVENUE_SQL),
    (fp.daily_totals_calendar_filled, fp.CALENDAR_FILLED_SQL),
    (fp.strict_seven_row_sum, fp.STRICT_SEVEN_ROW_SUM_SQL),
    (fp.drop_incomplete_features, fp.DROP_INCOMPLETE_SQL),
    (fp.target_series, fp.TARGET_SERIES_SQL),
    (fp.differenced_target, fp.DIFFERENCED_TARGET_SQL),
    (fp.seasonal_difference_by_store, fp.SEASONAL_DIFFERENCE_BY_STORE_SQL),
    (fp.seasonal_decompose_daily, fp.SEASONAL_DECOMPOSE_DAILY_SQL),
    (fp.decompose_by_store, fp.DECOMPOSE_BY_STORE_SQL),
    (fp.store_rows_projection, fp.STORE_ROWS_PROJECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_preview_is_sub_multiset(spark, sf0001):
    from collections import Counter

    rows = fp.preview_ten_rows(spark, sf0001).collect()
    assert len(rows) == 10
    table = Counter(spark.read.parquet(f"{sf0001}/sales_history.parquet").collect())
    for r, n in Counter(rows).items():
        assert table[r] >= n
