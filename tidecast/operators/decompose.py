"""Classical additive decomposition of daily series with window functions only.

For each series, in date order, with ``n`` points and period ``s``:

* trend: the centred mean of ``s`` points (for an even ``s``, ``s + 1`` points with
  half weights at both ends), null where the frame does not fit;
* seasonal: for each phase ``(position - 1) % s`` the mean of ``value - trend`` over
  the points with a trend, minus the mean of the ``s`` phase means;
* resid: ``value - trend - seasonal``, null where the trend is null.

A series with fewer than two full periods gets nulls in all three. Everything is a
window or a per-(series, phase) aggregate, so a series is never gathered into one
Python process and there is no UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.joins import join_on_keys
from tidecast.operators.windows import series_window


def decompose(series: DataFrame, keys: Sequence[str] = (), period: int = 7, value: str = "value") -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``resid`` to a series ``(keys…, date, value)``; rows need a non-null value."""
    w = series_window(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    half = period // 2
    frame = w.rowsBetween(-half, half)
    if period % 2:
        centred = F.avg(value).over(frame)
    else:
        centred = (F.sum(value).over(frame) - 0.5 * (F.first(value).over(frame) + F.last(value).over(frame))) / period
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(whole)
    staged = series.select(*keys, "date", F.col(value).cast("double").alias("value"), pos.alias("_pos"), n.alias("_n"), centred.alias("_centred"))
    fits = (F.col("_pos") > half) & (F.col("_pos") <= F.col("_n") - half) & (F.col("_n") >= 2 * period)
    staged = staged.withColumn("trend", F.when(fits, F.col("_centred"))).withColumn(
        "_phase", (F.col("_pos") - 1) % period
    )
    phase_means = staged.where(F.col("trend").isNotNull()).groupBy(*keys, "_phase").agg(
        F.avg(F.col("value") - F.col("trend")).alias("_pm")
    )
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    seasonal = phase_means.withColumn("_seasonal", F.col("_pm") - F.avg("_pm").over(per_key)).drop("_pm")
    out = join_on_keys(staged, seasonal, [*keys, "_phase"], "left")
    seasonal_col = F.when(F.col("_n") >= 2 * period, F.col("_seasonal"))
    return out.select(
        *keys,
        "date",
        "value",
        "trend",
        seasonal_col.alias("seasonal"),
        (F.col("value") - F.col("trend") - seasonal_col).alias("resid"),
    )
