"""Physical plans keep their column pruning, filter pushdown and broadcast of the per-file headers."""

from __future__ import annotations

import contextlib
import io

from tidecast.operators import windows
from tidecast.plans import features as fp
from tidecast.plans.silver import silver_audit_view
from tidecast.sources.tables import sales_history


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_features_read_two_columns(spark, sf0001):
    text = plan(windows.gold_features(sales_history(spark, sf0001)))
    assert "ReadSchema: struct<date:date,sales_qty:int>" in text
    assert "partial_sum" in text  # totals are pre-summed before the shuffle


def test_store_filter_reaches_the_scan(spark, sf0001):
    text = plan(fp.store_rows_projection(spark, sf0001))
    assert "EqualTo(store,0000007)" in text
    assert "ReadSchema: struct<date:date,store:string,sales_qty:int>" in text


def test_audit_view_scans_the_stored_table_once(spark, sf0001):
    text = plan(silver_audit_view(spark, sf0001))
    assert text.count("FileScan") == 1 and "Exchange" not in text


def test_decomposition_of_units_and_directions_adds_up(spark, sf0001):
    rows = fp.decompose_by_unit_direction(spark, sf0001).toPandas()
    for _, part in rows.groupby(["unit", "direction"], dropna=False):
        part = part.sort_values("date").reset_index(drop=True)
        if len(part) < 14:
            assert part[["trend", "seasonal", "resid"]].isna().all(axis=None)
            continue
        assert (part.trend - part.value.rolling(7, center=True).mean()).abs().max() < 1e-6
        assert abs(part.seasonal[:7].sum()) < 1e-9
        assert (part.trend + part.seasonal + part.resid - part.value).abs().max() < 1e-9
