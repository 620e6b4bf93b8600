"""Row-based window features over daily series.

Windows are partitioned by the series keys and ordered by date, nulls first, so a
null date is the first place of its series. Frames count rows, not calendar days:
a day without sales is simply no place. Each window runs after the daily
aggregate, where a series has one row per day, so a partition holds one series'
days however many sales rows fed them. Several window expressions over the same
``partitionBy``/``orderBy`` share one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.operators.daily import daily_totals


def series_window(keys: Sequence[str] = (), order: str = "date") -> WindowSpec:
    """Rows of one series in date order, a null date first."""
    ordering = F.col(order).asc_nulls_first()
    return Window.partitionBy(*keys).orderBy(ordering) if keys else Window.orderBy(ordering)


def trailing_sum(value: str, keys: Sequence[str] = (), preceding: int = 5) -> Column:
    """Sum over the row and the ``preceding`` rows before it; short frames at the start; null if all null."""
    return F.sum(value).over(series_window(keys).rowsBetween(-preceding, 0))


def forward_target(value: str, keys: Sequence[str] = (), horizon: int = 5, fill: int | None = 0) -> Column:
    """The value ``horizon`` rows later; ``fill`` where no such row exists (the last rows)."""
    return F.lead(value, horizon, fill).over(series_window(keys))


def gold_features(sales: DataFrame, keys: Sequence[str] = (), preceding: int = 5, horizon: int = 5, fill: int | None = 0) -> DataFrame:
    """Daily quantity totals with a trailing sum and a forward-looking target.

    ``rolling_5days_sales`` sums the row and the ``preceding`` rows before it (six rows
    by default, despite the name). ``lagged_cum_sales`` is that sum ``horizon`` rows
    later, ``fill`` past the end (0 by default); despite its name it looks forward and
    is a target, never a feature. Pass ``fill=None`` to make the last rows null so that
    :func:`drop_incomplete` removes them before modelling.
    """
    totals = daily_totals(sales, keys)
    rolled = totals.withColumn("rolling_5days_sales", trailing_sum("grouped_sales", keys, preceding))
    out = rolled.withColumn("lagged_cum_sales", forward_target("rolling_5days_sales", keys, horizon, fill))
    return out.select(*keys, "date", "grouped_sales", "rolling_5days_sales", F.col("lagged_cum_sales").cast("bigint"))


def features_of_totals(totals: DataFrame, keys: Sequence[str] = (), preceding: int = 5, horizon: int = 5, fill: int | None = 0) -> DataFrame:
    """:func:`gold_features` starting from daily totals that are already summed."""
    rolled = totals.withColumn("rolling_5days_sales", trailing_sum("grouped_sales", keys, preceding))
    out = rolled.withColumn("lagged_cum_sales", forward_target("rolling_5days_sales", keys, horizon, fill))
    return out.select(*keys, "date", "grouped_sales", "rolling_5days_sales", F.col("lagged_cum_sales").cast("bigint"))


def strict_rolling_sum(df: DataFrame, value: str = "grouped_sales", keys: Sequence[str] = (), rows: int = 7, name: str = "sum_7") -> DataFrame:
    """Sum over the row and the ``rows - 1`` before it, null unless all ``rows`` values exist and are non-null."""
    frame = series_window(keys).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, F.when(F.count(value).over(frame) == rows, F.sum(value).over(frame)))


def difference(df: DataFrame, value: str = "value", keys: Sequence[str] = (), lag: int = 1, name: str = "diff") -> DataFrame:
    """``value`` minus its value ``lag`` rows earlier in the series; null for the first ``lag`` rows."""
    return df.withColumn(name, F.col(value) - F.lag(value, lag).over(series_window(keys)))


def drop_incomplete(df: DataFrame, measures: Sequence[str] = ("grouped_sales", "rolling_5days_sales", "lagged_cum_sales")) -> DataFrame:
    """Rows with every measure present; the date is not checked."""
    return df.dropna(subset=list(measures))


def to_series(features: DataFrame, keys: Sequence[str] = (), value: str = "lagged_cum_sales") -> DataFrame:
    """The modelling series ``(keys…, date, value)``: complete rows with a date, value as double."""
    complete = drop_incomplete(features).where(F.col("date").isNotNull())
    return complete.select(*keys, "date", F.col(value).cast("double").alias("value"))


def to_series_of_all(features: DataFrame, keys: Sequence[str], value: str = "lagged_cum_sales") -> DataFrame:
    """:func:`to_series`, but a series without any point keeps one row with a null date and value.

    Model operators thus report such a series as failed instead of leaving it out. The
    count shares the partitioning of the feature windows and needs no shuffle of its own.
    """
    measures = ("date", "grouped_sales", "rolling_5days_sales", "lagged_cum_sales")
    marked = features.withColumn("_point", reduce(and_, [F.col(m).isNotNull() for m in measures]))
    marked = marked.withColumn("_points", F.count_if("_point").over(Window.partitionBy(*keys)))
    marked = marked.withColumn("_row", F.row_number().over(series_window(keys)))
    kept = marked.where("_point or (_points = 0 and _row = 1)")
    return kept.select(*keys, F.when(F.col("_point"), F.col("date")).alias("date"), F.when(F.col("_point"), F.col(value).cast("double")).alias("value"))


def order_by_date(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows sorted by series and date, nulls first; only as a last step, since windows sort on their own."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col("date").asc_nulls_first())


def year_to_date(totals: DataFrame, keys: Sequence[str] = (), value: str = "grouped_sales") -> DataFrame:
    """Daily totals with ``year_to_date``, the sum since 1 January, and ``previous_year_to_date``, that of the year before at the same day.

    The year before counts up to the same month and day, whether or not that day has a row; a
    29 February thus first counts on 1 March of the next year. Both ignore nulls, and are null
    where there is nothing to sum and for a null date. Each row is also handed to the next year,
    so one window of at most two years' days does both.
    """
    day = F.date_format("date", "MMdd")
    own = totals.select(*keys, "date", F.year("date").alias("_year"), day.alias("_day"), F.col(value), F.col(value).alias("_now"), F.lit(None).cast("bigint").alias("_before"))
    handed = totals.where(F.col("date").isNotNull()).select(
        *keys, F.lit(None).cast("date").alias("date"), (F.year("date") + 1).alias("_year"), day.alias("_day"), F.col(value), F.lit(None).cast("bigint").alias("_now"), F.col(value).alias("_before"), F.lit(True).alias("_handed"))
    so_far = Window.partitionBy(*keys, "_year").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.col("date").isNotNull()
    summed = own.withColumn("_handed", F.lit(False)).unionByName(handed).withColumns({
        "year_to_date": F.sum("_now").over(so_far), "previous_year_to_date": F.sum("_before").over(so_far),
    })
    return summed.where(~F.col("_handed")).select(
        *keys, "date", value, *[F.when(dated, F.col(c)).alias(c) for c in ("year_to_date", "previous_year_to_date")])
