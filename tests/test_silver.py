"""Routing of sales rows, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tidecast.plans import silver

DAY = dt.date(2024, 1, 2)
# date, unit, store, sales_qty, source_file
ROWS = [
    (DAY, " north ", " 0007", 1, "/in/a.csv"),
    (DAY, " north ", " 0007", 1, "/in/a.csv"),
    (DAY, "Outlet", None, 2, "/in/a.csv"),
    (None, "EAST", "0001", 3, "/in/a.csv"),
    (DAY, None, "0001", None, "/in/b.csv"),
    (None, "west", "0001", None, "/in/b.csv"),
    (DAY, "WEST", "0001", 4, "/in/a (1).csv"),
    (None, "WEST", "0001", 4, "/in/a (1).csv"),
    (DAY, "WEST", "0001", 5, "/in/only copy (1).csv"),
    (DAY, "WEST", "0001", 6, "file:///in/c%20d%20(1).csv"),
    (DAY, "WEST", "0001", 7, "file:///in/c%20d.csv"),
]


def test_every_row_goes_to_one_of_three_tables(spark, tmp_path):
    sales = spark.createDataFrame(ROWS, "date date, unit string, store string, sales_qty int, source_file string")
    path = str(tmp_path / "silver")
    silver.write_clean_sales(sales, path)

    columns = ["date", "unit", "store", "sales_qty", "source_file"]
    clean = Counter(tuple(r) for r in silver.read_clean_sales(spark, path).select(columns).collect())
    assert clean == Counter({
        (DAY, "NORTH", "0007", 1, "/in/a.csv"): 2, (DAY, "Outlet", None, 2, "/in/a.csv"): 1,
        (DAY, "WEST", "0001", 5, "/in/only copy (1).csv"): 1, (DAY, "WEST", "0001", 7, "file:///in/c%20d.csv"): 1,
    })
    set_aside = silver.read_quarantined_sales(spark, path)
    assert sorted((r.sales_qty or 0, r.reason) for r in set_aside.collect()) == [(0, "no date and no quantity"), (0, "no quantity"), (3, "no date")]
    again = {r.source_file: r["rows"] for r in silver.read_redelivered_files(spark, path).collect()}
    assert again == {"/in/a (1).csv": 2, "file:///in/c%20d%20(1).csv": 1}
    assert sum(clean.values()) + set_aside.count() + sum(again.values()) == len(ROWS)


def test_rows_are_routed_without_a_shuffle(spark, tmp_path):
    sales = spark.createDataFrame(ROWS, "date date, unit string, store string, sales_qty int, source_file string")
    routed = silver.routed_sales(sales)
    assert routed.count() == len(ROWS)
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_audit_view_names_clock_and_file(spark, sf0001):
    row = silver.silver_audit_view(spark, sf0001).limit(1).first()
    assert abs((row.ingestion_date - dt.datetime.now()).total_seconds()) < 86_400
    assert row.file_name.endswith(".parquet") and "sales_history" in row.file_name
