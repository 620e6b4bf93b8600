"""Batch jobs over the sales table: daily totals, window features and series transforms.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that the pipeline persists also write their table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import conform, daily, windows
from tidecast.operators.decompose import decompose
from tidecast.session import scratch_dir
from tidecast.sinks.tables import read_snapshot, replace_table
from tidecast.sources.tables import sales_history

STORE = ("store",)
UNIT_DIRECTION = ("unit", "direction")


def write_features(features: DataFrame, path: str) -> DataFrame:
    """Replace the feature table at ``path`` with ``features`` and read it back."""
    replace_table(features, path)
    return read_snapshot(features.sparkSession, path)


def gold_daily_features(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """The flagship job: daily quantity totals with the six-row trailing sum and the five-row look-ahead target,
    written as the ``grouped_sales`` feature table."""
    features = windows.gold_features(sales_history(spark, folder))
    return write_features(features, table_path or scratch_dir(spark, "grouped_sales"))


def gold_features_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship features computed separately for every store (null store included)."""
    return windows.gold_features(sales_history(spark, folder), STORE)


def gold_features_by_unit_direction(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship features for each business unit and direction pair, the dense series."""
    return windows.gold_features(sales_history(spark, folder), UNIT_DIRECTION)


def daily_totals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per store and day with the number of input rows, the input of per-store models."""
    return daily.daily_totals_with_rows(sales_history(spark, folder), STORE)


def daily_totals_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per product and day with the number of distinct stores."""
    return daily.daily_totals_by_product(sales_history(spark, folder))


def daily_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day and the number of lines."""
    return daily.daily_revenue(sales_history(spark, folder))


def daily_totals_calendar_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store totals on a regular calendar, missing days as zero and flagged."""
    return daily.calendar_filled(sales_history(spark, folder), STORE)


def year_to_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity in date order, with the running total of the year and that of the year before at the same day."""
    return windows.order_by_date(windows.year_to_date(daily.daily_totals(sales_history(spark, folder))))


def strict_seven_row_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row sum of daily totals, null unless seven present values exist."""
    totals = daily.daily_totals(sales_history(spark, folder))
    return windows.strict_rolling_sum(totals).select("date", "grouped_sales", "sum_7")


def drop_incomplete_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with all three measures present, as the modelling step keeps them."""
    return windows.drop_incomplete(windows.gold_features(sales_history(spark, folder)))


def target_series(spark: SparkSession, folder: str) -> DataFrame:
    """The single modelling target ``(date, value)``: complete feature rows with a date, filler zeros kept."""
    return windows.to_series(windows.gold_features(sales_history(spark, folder)))


def differenced_target(spark: SparkSession, folder: str) -> DataFrame:
    """The target and its first difference (previous row, not previous day)."""
    return windows.difference(target_series(spark, folder))


def store_target_series(sales: DataFrame, keys=STORE) -> DataFrame:
    """Per-series modelling input: complete feature rows with a date, without the last five (filler) rows.

    A series with no such row is kept as one row with a null date and value.
    """
    return windows.to_series_of_all(windows.gold_features(sales, keys, fill=None), keys)


def seasonal_difference_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly seasonal difference (seven rows back) of each store's daily totals."""
    totals = daily.daily_totals(sales_history(spark, folder), STORE).where(F.col("date").isNotNull())
    out = windows.difference(totals, "grouped_sales", STORE, lag=7, name="diff_7")
    return out.select("store", "date", "grouped_sales", "diff_7")


def seasonal_decompose_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, weekly seasonal and residual parts of the daily quantity totals."""
    totals = daily.daily_totals(sales_history(spark, folder))
    series = totals.where(F.col("date").isNotNull() & F.col("grouped_sales").isNotNull())
    return decompose(series.select("date", F.col("grouped_sales").alias("value")))


def calendar_series(sales: DataFrame, keys=STORE) -> DataFrame:
    """Per-series points on a regular calendar (missing days zero), rows with a null total left out."""
    filled = daily.calendar_filled(sales, keys).where(F.col("grouped_sales").isNotNull())
    return filled.select(*keys, "date", F.col("grouped_sales").cast("double").alias("value"))


def decompose_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly decomposition of every store's calendar-filled daily totals."""
    return decompose(calendar_series(sales_history(spark, folder)), STORE)


def decompose_by_unit_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly decomposition of the calendar-filled daily totals of every unit and direction."""
    return decompose(calendar_series(sales_history(spark, folder), UNIT_DIRECTION), UNIT_DIRECTION)


def store_rows_projection(spark: SparkSession, folder: str, store: str = "0000007") -> DataFrame:
    """Rows of one store (exact match) with their date and quantity."""
    return conform.filter_project(sales_history(spark, folder), "store", store, ["date", "sales_qty"])


def preview_ten_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten rows of the sales table, for a quick look."""
    return conform.preview(sales_history(spark, folder), 10)


# SQL (DuckDB, tables as views under their names) stating what each job returns, used to test the jobs.

_DAILY = "SELECT date, CAST(sum(sales_qty) AS BIGINT) AS grouped_sales FROM sales_history GROUP BY date"

GOLD_DAILY_FEATURES_SQL = f"""
WITH daily AS ({_DAILY}),
rolled AS (
  SELECT *, CAST(sum(grouped_sales) OVER (ORDER BY date NULLS FIRST ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_5days_sales
  FROM daily)
SELECT date, grouped_sales, rolling_5days_sales,
       CAST(lead(rolling_5days_sales, 5, 0) OVER (ORDER BY date NULLS FIRST) AS BIGINT) AS lagged_cum_sales
FROM rolled
"""


def _features_by(keys: str) -> str:
    return f"""
WITH daily AS (
  SELECT {keys}, date, CAST(sum(sales_qty) AS BIGINT) AS grouped_sales FROM sales_history GROUP BY {keys}, date),
rolled AS (
  SELECT *, CAST(sum(grouped_sales) OVER (PARTITION BY {keys} ORDER BY date NULLS FIRST
                                          ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_5days_sales
  FROM daily)
SELECT {keys}, date, grouped_sales, rolling_5days_sales,
       CAST(lead(rolling_5days_sales, 5, 0) OVER (PARTITION BY {keys} ORDER BY date NULLS FIRST) AS BIGINT)
         AS lagged_cum_sales
FROM rolled
"""


GOLD_FEATURES_BY_STORE_SQL = _features_by("store")
GOLD_FEATURES_BY_UNIT_DIRECTION_SQL = _features_by("unit, direction")

DAILY_TOTALS_BY_STORE_SQL = """
SELECT store, date, CAST(sum(sales_qty) AS BIGINT) AS grouped_sales, count(*) AS rows
FROM sales_history GROUP BY store, date
"""

DAILY_TOTALS_BY_PRODUCT_SQL = """
SELECT product, date, CAST(sum(sales_qty) AS BIGINT) AS grouped_sales, count(DISTINCT store) AS stores
FROM sales_history GROUP BY product, date
"""

DAILY_REVENUE_SQL = "SELECT date, sum(sales) AS revenue, count(*) AS lines FROM sales_history GROUP BY date"

CALENDAR_FILLED_SQL = """
WITH t AS (
  SELECT store, date, CAST(sum(sales_qty) AS BIGINT) AS g FROM sales_history WHERE date IS NOT NULL GROUP BY store, date),
b AS (SELECT store, min(date) AS lo, max(date) AS hi FROM t GROUP BY store),
d AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT d.store, d.date, CASE WHEN t.date IS NULL THEN 0 ELSE t.g END AS grouped_sales, t.date IS NULL AS filled
FROM d LEFT JOIN t ON d.store IS NOT DISTINCT FROM t.store AND d.date = t.date
"""

STRICT_SEVEN_ROW_SUM_SQL = f"""
WITH daily AS ({_DAILY})
SELECT date, grouped_sales,
       CASE WHEN count(grouped_sales) OVER w = 7 THEN CAST(sum(grouped_sales) OVER w AS BIGINT) END AS sum_7
FROM daily
WINDOW w AS (ORDER BY date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({GOLD_DAILY_FEATURES_SQL})
WHERE grouped_sales IS NOT NULL AND rolling_5days_sales IS NOT NULL AND lagged_cum_sales IS NOT NULL
"""

TARGET_SERIES_SQL = f"""
SELECT date, CAST(lagged_cum_sales AS DOUBLE) AS value FROM ({DROP_INCOMPLETE_SQL}) WHERE date IS NOT NULL
"""

DIFFERENCED_TARGET_SQL = f"""
SELECT date, value, value - lag(value) OVER (ORDER BY date) AS diff FROM ({TARGET_SERIES_SQL})
"""

SEASONAL_DIFFERENCE_BY_STORE_SQL = """
WITH t AS (
  SELECT store, date, CAST(sum(sales_qty) AS BIGINT) AS grouped_sales
  FROM sales_history WHERE date IS NOT NULL GROUP BY store, date)
SELECT store, date, grouped_sales,
       grouped_sales - lag(grouped_sales, 7) OVER (PARTITION BY store ORDER BY date) AS diff_7
FROM t
"""


def _decompose_sql(series: str, keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    join = " AND ".join([f"t.{k.strip()} IS NOT DISTINCT FROM s.{k.strip()}" for k in keys.split(",") if k.strip()] + ["t.phase = s.phase"])
    grp = f"{keys}, " if keys else ""
    return f"""
WITH y AS ({series}),
p AS (
  SELECT *, row_number() OVER ({part} ORDER BY date) AS pos, count(*) OVER ({part}) AS n,
         avg(value) OVER ({part} ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS c
  FROM y),
t AS (SELECT *, CASE WHEN pos > 3 AND pos <= n - 3 AND n >= 14 THEN c END AS trend, (pos - 1) % 7 AS phase FROM p),
pm AS (SELECT {grp}phase, avg(value - trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY {grp}phase),
s AS (SELECT {grp}phase, m - avg(m) OVER ({part}) AS seasonal FROM pm)
SELECT {', '.join('t.' + k.strip() for k in keys.split(',') if k.strip()) + (', ' if keys else '')}t.date, t.value, t.trend,
       CASE WHEN t.n >= 14 THEN s.seasonal END AS seasonal,
       t.value - t.trend - CASE WHEN t.n >= 14 THEN s.seasonal END AS resid
FROM t LEFT JOIN s ON {join}
"""


SEASONAL_DECOMPOSE_DAILY_SQL = _decompose_sql(
    "SELECT date, CAST(sum(sales_qty) AS DOUBLE) AS value FROM sales_history WHERE date IS NOT NULL "
    "GROUP BY date HAVING sum(sales_qty) IS NOT NULL",
    "",
)

DECOMPOSE_BY_STORE_SQL = _decompose_sql(
    f"SELECT store, date, CAST(grouped_sales AS DOUBLE) AS value FROM ({CALENDAR_FILLED_SQL}) WHERE grouped_sales IS NOT NULL",
    "store",
)

STORE_ROWS_PROJECTION_SQL = "SELECT date, sales_qty FROM sales_history WHERE store = '0000007'"

YEAR_TO_DATE_SQL = """
WITH totals AS (SELECT date, sum(sales_qty)::BIGINT AS grouped_sales FROM sales_history GROUP BY date)
SELECT t.date, t.grouped_sales,
       (SELECT sum(s.grouped_sales)::BIGINT FROM totals s WHERE year(s.date) = year(t.date) AND s.date <= t.date) AS year_to_date,
       (SELECT sum(s.grouped_sales)::BIGINT FROM totals s WHERE year(s.date) = year(t.date) - 1
          AND (month(s.date), day(s.date)) <= (month(t.date), day(t.date))) AS previous_year_to_date
FROM totals t
ORDER BY t.date NULLS FIRST
"""
