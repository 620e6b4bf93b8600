"""Daily totals: the aggregation that turns sales rows into one point per series and day.

Every function takes ``keys``, the columns that name a series (``()`` for one total
series, ``("store",)`` for one per store). Totals are plain ``groupBy().agg()``,
which Spark runs as a partial aggregate before the shuffle and a final one after
it, so a store or a day holding a large share of the rows is pre-summed on each
task and never gathered whole into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.joins import join_on_keys


def daily_totals(sales: DataFrame, keys: Sequence[str] = (), measure: str = "sales_qty", name: str = "grouped_sales") -> DataFrame:
    """One row per series and date (a null date is one group): the sum of ``measure``.

    Nulls are ignored and a group whose values are all null totals null. Repeated rows count.
    """
    return sales.groupBy(*keys, "date").agg(F.sum(measure).alias(name))


def daily_totals_with_rows(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Quantity totals per series and date together with the number of input rows."""
    return sales.groupBy(*keys, "date").agg(F.sum("sales_qty").alias("grouped_sales"), F.count(F.lit(1)).alias("rows"))


def daily_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per series and date (returns subtract) and the number of lines."""
    return sales.groupBy(*keys, "date").agg(F.sum("sales").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def daily_totals_by_product(sales: DataFrame) -> DataFrame:
    """Quantity per product and date with the number of distinct stores selling it."""
    return sales.groupBy("product", "date").agg(
        F.sum("sales_qty").alias("grouped_sales"), F.countDistinct("store").alias("stores")
    )


def calendar_filled(sales: DataFrame, keys: Sequence[str] = ("store",), to_latest: bool = False) -> DataFrame:
    """Totals on a regular calendar: every day from each series' first to last date.

    With ``to_latest`` all series run to the latest date of any of them.

    Days with no rows get a total of 0 and ``filled`` true; a day whose rows all have a
    null quantity keeps a null total. Rows with a null date are left out. The calendar
    is generated per series from its own first and last date (``sequence`` and
    ``explode``), so it grows with series times days and needs no broadcast.
    """
    totals = daily_totals(sales.where(F.col("date").isNotNull()), keys).withColumn("_present", F.lit(True))
    bounds = totals.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    if to_latest:
        bounds = bounds.drop("_hi").crossJoin(totals.agg(F.max("date").alias("_hi")))  # one row
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    joined = join_on_keys(days, totals, [*keys, "date"], "left")
    present = F.col("_present").isNotNull()
    return joined.select(
        *keys,
        "date",
        F.when(present, F.col("grouped_sales")).otherwise(F.lit(0).cast("bigint")).alias("grouped_sales"),
        (~present).alias("filled"),
    )
