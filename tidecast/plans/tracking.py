"""Forecasts as they were made at each run, and later what came true.

Each run appends its model and its forecasts to tables of their own, under the run's number.
Nothing there is ever rewritten: rows that arrive late change the actual values that
:func:`with_actuals` puts beside a forecast, not the forecast. A run repeated after a crash adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators import models as M
from tidecast.operators.windows import to_series
from tidecast.plans.models import FINAL_ORDER, FINAL_SEASONAL
from tidecast.sinks.tables import append_commit, read_append_table


def settled_series(features: DataFrame, horizon: int = 5) -> DataFrame:
    """The target series without its last ``horizon`` points, whose look-ahead is not complete yet."""
    back = F.row_number().over(Window.orderBy(F.desc("date")))
    return to_series(features).withColumn("_back", back).where(F.col("_back") > horizon).drop("_back")


def record_forecast(features: DataFrame, run_id: int, models_path: str, forecasts_path: str, steps: int = 6) -> None:
    """Fit the final model to the feature table as it stands and append model and forecasts as run ``run_id``.

    A failed fit appends its row to the models, and forecasts without values.
    """
    spark = features.sparkSession
    commit, run = f"run-{run_id:012d}", F.lit(run_id).cast("bigint").alias("run_id")
    series = settled_series(features)
    append_commit(M.fit_model(series, (), FINAL_ORDER, FINAL_SEASONAL).select(run, "*"), models_path, commit)
    model = read_append_table(spark, models_path).where(F.col("run_id") == run_id)
    wanted = series.agg(F.max("date").alias("origin")).select("origin", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    ahead = M.forecast(series, model, (), steps).drop("date")
    append_commit(wanted.join(ahead, "step", "left").select(run, "step", "origin", "mean", "std_err", "lower", "upper"), forecasts_path, commit)


def with_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Forecasts with the ``date`` they were for, the step-th one after their origin in ``series``, and its ``actual`` value.

    Both are null where the series doesn't reach that far. The series has a point a day, so
    windows over all of it stay small however many sales lie behind it.
    """
    points = series.select("date", "value", F.row_number().over(Window.orderBy("date")).alias("_place"))
    origins = forecasts.select("origin").distinct().select(F.col("origin").alias("date"), F.lit(0).alias("_place"))
    so_far = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = points.select("date", "_place").unionByName(origins).withColumn("_reached", F.max("_place").over(so_far))
    reached = reached.where("_place = 0 and date is not null").select(F.col("date").alias("origin"), "_reached")
    found = forecasts.join(reached, "origin", "left").withColumn("_place", F.col("_reached") + F.col("step")).join(points, "_place", "left")
    return found.select("run_id", "step", "origin", "date", "mean", "std_err", "lower", "upper", F.col("value").alias("actual"))


def tracked_forecasts(spark: SparkSession, forecasts_path: str, features: DataFrame) -> DataFrame:
    """All forecasts ever made, beside what the feature table says now."""
    return with_actuals(read_append_table(spark, forecasts_path), settled_series(features))
