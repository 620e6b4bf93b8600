"""Modelling jobs: order search, ranking, fits, forecasts, unit-root tests and back-tests.

Series come from the feature jobs: the single target (all stores summed), or one
target per store or per unit and direction. Jobs that the pipeline persists write
their table (scores, models, forecasts) and return it read back, so the expensive
fits run once even when several outputs derive from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models import kernel
from tidecast.operators import models as M
from tidecast.operators.daily import calendar_filled
from tidecast.operators.joins import join_on_keys
from tidecast.operators.ranking import best_orders, rank_models
from tidecast.operators.windows import difference
from tidecast.plans.features import STORE, UNIT_DIRECTION, calendar_series, store_target_series, target_series
from tidecast.session import scratch_dir
from tidecast.sinks.tables import read_snapshot, replace_table
from tidecast.sources.tables import sales_history

FINAL_ORDER = (0, 1, 2)
FINAL_SEASONAL = (0, 0, 0, 7)
WEEKLY_ORDER = (0, 1, 1)
WEEKLY_SEASONAL = (0, 1, 1, 7)


def persist(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the snapshot table ``name`` (under the shared scratch folder unless ``path``) and read it back."""
    path = path or scratch_dir(df.sparkSession, name)
    replace_table(df, path)
    return read_snapshot(df.sparkSession, path)


# ---------------------------------------------------------------- the single target series


def arima_order_search(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ARIMA(p,1,q), p and q in 0..4, on the target series, written as the scores table."""
    return persist(M.order_search(target_series(spark, folder)), "scores")


def rank_orders_by_aic(spark: SparkSession, folder: str) -> DataFrame:
    """The scored orders ranked by AIC (prediction)."""
    return rank_models(arima_order_search(spark, folder), criterion="aic").select("p", "q", "aic", "bic", "rank")


def rank_orders_by_bic(spark: SparkSession, folder: str) -> DataFrame:
    """The scored orders ranked by BIC (explanation)."""
    return rank_models(arima_order_search(spark, folder), criterion="bic").select("p", "q", "aic", "bic", "rank")


def final_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The final model, (0,1,2) with seasonal order (0,0,0,7), fitted to the target: the model table."""
    return persist(M.fit_model(target_series(spark, folder), (), FINAL_ORDER, FINAL_SEASONAL), "models")


def forecast_target(spark: SparkSession, folder: str, steps: int = 6) -> DataFrame:
    """Six-step forecast of the target from the final model, with 95% intervals."""
    series = target_series(spark, folder)
    models = persist(M.fit_model(series, (), FINAL_ORDER, FINAL_SEASONAL), "models")
    return persist(M.forecast(series, models, (), steps), "forecasts")


def unit_root_test_target(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey–Fuller test of the target series."""
    return M.unit_root_test(target_series(spark, folder))


def unit_root_test_differenced_target(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey–Fuller test of the target's first difference."""
    diffed = difference(target_series(spark, folder)).where(F.col("diff").isNotNull())
    return M.unit_root_test(diffed.select("date", F.col("diff").alias("value")))


def seasonal_order_search(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the weekly seasonal orders (0,1,2)(P,D,Q,7), P and Q in 0..2 and D in 0..1, on the daily totals of the whole business."""
    found = M.seasonal_search(calendar_series(sales_history(spark, folder), ()), (), FINAL_ORDER)
    return persist(found.select("seasonal_p", "seasonal_d", "seasonal_q", "aic", "bic", "status"), "scores")


# ---------------------------------------------------------------- many series


def search_models(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order search that keeps every fitted model, written once and read back."""
    return persist(M.order_search(series, keys, models=True), "search")


def chosen_models(search: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fitted model of each series' lowest-AIC order."""
    best = best_orders(M.scores_of(search, keys), keys).select(*keys, "p", "q")
    return join_on_keys(search, best.withColumnRenamed("p", "_bp").withColumnRenamed("q", "_bq"), keys, "inner").where(
        (F.col("p") == F.col("_bp")) & (F.col("q") == F.col("_bq"))
    ).drop("_bp", "_bq")


def order_search_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA(p,1,q) scores for every store's target series, fitted in parallel across stores."""
    series = store_target_series(sales_history(spark, folder))
    return persist(M.order_search(series, STORE), "scores")


def best_order_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's lowest-AIC order."""
    scores = order_search_by_store(spark, folder)
    return best_orders(scores, STORE).select("store", "p", "q", "aic", "bic")


def fit_model_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """The final (0,1,2) model fitted to every store's target series."""
    series = store_target_series(sales_history(spark, folder))
    return persist(M.fit_model(series, STORE, FINAL_ORDER, FINAL_SEASONAL), "models")


def fit_best_model_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's chosen order, fitted: one model per store (the search's optimum for that order)."""
    series = store_target_series(sales_history(spark, folder))
    search = search_models(series, STORE)
    persist(M.scores_of(search, STORE), "scores")
    return persist(chosen_models(search, STORE), "models")


def forecast_by_store(spark: SparkSession, folder: str, steps: int = 6) -> DataFrame:
    """Six-step forecasts of every store's target from its (0,1,2) model."""
    series = store_target_series(sales_history(spark, folder))
    models = persist(M.fit_model(series, STORE, FINAL_ORDER, FINAL_SEASONAL), "models")
    return persist(M.forecast(series, models, STORE, steps), "forecasts")


def auto_forecast(series: DataFrame, keys: Sequence[str], steps: int = 6) -> DataFrame:
    """Search, choose by AIC, fit and forecast every series; writes the scores, model and forecast tables."""
    search = search_models(series, keys)
    persist(M.scores_of(search, keys), "scores")
    models = persist(chosen_models(search, keys), "models")
    forecasts = persist(M.forecast(series, models, keys, steps), "forecasts")
    picked = models.select(*keys, "p", "q")
    out = join_on_keys(forecasts, picked, keys, "inner")
    return out.select(*keys, "p", "q", "step", "date", "mean", "std_err", "lower", "upper")


def auto_forecast_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: order search, AIC choice, fit and six-step forecast in one job."""
    return auto_forecast(store_target_series(sales_history(spark, folder)), STORE)


def auto_forecast_by_unit_direction(spark: SparkSession, folder: str) -> DataFrame:
    """The same automatic forecast for each unit and direction series."""
    return auto_forecast(store_target_series(sales_history(spark, folder), UNIT_DIRECTION), UNIT_DIRECTION)


def unit_root_test_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey–Fuller test of every store's target series."""
    return M.unit_root_test(store_target_series(sales_history(spark, folder)), STORE)


def seasonal_model_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly seasonal ARIMA (0,1,1)(0,1,1,7) of every store's calendar-filled daily totals."""
    series = calendar_series(sales_history(spark, folder))
    return persist(M.fit_model(series, STORE, WEEKLY_ORDER, WEEKLY_SEASONAL), "models")


def _store_days(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every store's points on its own calendar, and one row per store: number of points and last date.

    Store codes lose outer spaces. Days whose quantities are all null are no points.
    """
    named = sales.where(F.col("store").isNotNull()).withColumn("store", F.trim("store"))
    days = persist(calendar_filled(named, STORE), "days")
    stores = days.groupBy("store").agg(F.count("grouped_sales").alias("n"), F.max("date").alias("last_date"))
    return days.where(F.col("grouped_sales").isNotNull()).select("store", "date", F.col("grouped_sales").cast("double").alias("value")), stores


def seasonal_forecast_by_store(spark: SparkSession, folder: str, steps: int = 28, min_points: int = 60) -> DataFrame:
    """Every store's daily quantity for the ``steps`` days after its last one, from its weekly seasonal model.

    A store with fewer than ``min_points`` points (``short``), or one whose weeks repeat or
    grow evenly (``constant``), has no model: its rows hold nulls. Negative forecasts stand.
    """
    series, stores = _store_days(sales_history(spark, folder))
    series = join_on_keys(series, stores.where(F.col("n") >= min_points), STORE, "left_semi")
    models = persist(M.fit_model(series, STORE, WEEKLY_ORDER, WEEKLY_SEASONAL), "models")
    ahead = M.forecast(series, models, STORE, steps).drop("date")
    status = F.when(F.col("n") < min_points, "short").when(F.col("status") == kernel.CONSTANT, "constant").otherwise(F.col("status"))
    wanted = join_on_keys(stores, models.select("store", "status"), STORE, "left").withColumn("status", status).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    out = join_on_keys(wanted, ahead, ["store", "step"], "left").withColumn("date", F.date_add("last_date", F.col("step")))
    return persist(out.select("store", "step", "date", "mean", "std_err", "lower", "upper", "status"), "forecasts")


def model_contest_by_store(spark: SparkSession, folder: str, steps: int = 28) -> DataFrame:
    """Every store's forecast from the model that did best on its last four times ``steps`` days.

    The final model, the weekly seasonal one and a plain repeat of the last week compete; on
    equal errors the plainer one wins. Stores with too short a past have no contest and
    repeat their last week. Writes the errors of all models and origins, the winners'
    models and the forecasts.
    """
    series, stores = _store_days(sales_history(spark, folder))
    orders = {"final": (FINAL_ORDER, FINAL_SEASONAL), "seasonal": (WEEKLY_ORDER, WEEKLY_SEASONAL)}
    scores = persist(M.contest(series, STORE, {name: kernel.Order(*a, *b) for name, (a, b) in orders.items()}, steps), "scores")
    names = ["weekly", *orders]
    # a model that failed at any origin has no error: its sum would be over fewer days
    error = {name: F.when(F.count(F.when((F.col("model") == name) & F.col("error").isNull(), 1)) == 0, F.avg(F.when(F.col("model") == name, F.col("error")))) for name in names}
    errors = scores.groupBy("store").agg(*[e.alias(f"{name}_error") for name, e in error.items()])
    least = F.least(*[f"{name}_error" for name in names])
    winner = F.coalesce(*[F.when(F.col(f"{name}_error") == least, name) for name in names], F.lit("weekly"))
    chosen = persist(join_on_keys(stores, errors, STORE, "left").withColumn("model", winner), "winners")

    models = None
    for name, (order, seasonal) in orders.items():
        own = join_on_keys(series, chosen.where(F.col("model") == name), STORE, "left_semi")
        fits = M.fit_model(own, STORE, order, seasonal).withColumn("model", F.lit(name))
        models = fits if models is None else models.unionByName(fits)
    models = persist(models, "models")
    modelled = M.forecast(join_on_keys(series, models, STORE, "left_semi"), models, STORE, steps).select("store", "step", "mean")
    weekly = M.gathered(join_on_keys(series, chosen.where("model = 'weekly'"), STORE, "left_semi"), STORE)
    weekly = weekly.select("store", F.posexplode(M.repeated("points", steps)).alias("at", "mean")).select("store", (F.col("at") + 1).alias("step"), "mean")
    wanted = chosen.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    out = join_on_keys(wanted, modelled.unionAll(weekly), ["store", "step"], "left").withColumn("date", F.date_add("last_date", F.col("step")))
    return persist(out.select("store", "step", "date", "model", "mean", *[f"{name}_error" for name in names]), "forecasts")


def backtest_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out each store's last four weeks, forecast them from (0,1,2) fitted on the rest, and score the errors."""
    return M.backtest(calendar_series(sales_history(spark, folder)), STORE, holdout=28, order=FINAL_ORDER)


def forecast_by_product(spark: SparkSession, folder: str, steps: int = 6, min_points: int = 60) -> DataFrame:
    """Every product's demand for the ``steps`` days after the history ends, from its (0,1,2) model.

    Days without sales count as zero up to the latest date of any product; days whose
    quantities are all null are left out. A product with fewer than ``min_points`` points
    (``short``) or equal ones (``constant``) has no model: its rows hold nulls.
    """
    product = ["product"]
    days = calendar_filled(sales_history(spark, folder), product, to_latest=True)
    known = F.col("grouped_sales").isNotNull()
    status = F.when(F.count("grouped_sales") < min_points, "short").when(F.min("grouped_sales") == F.max("grouped_sales"), "constant").otherwise("ok")
    products = persist(days.groupBy("product").agg(status.alias("status"), F.max("date").alias("last_date")), "products")
    series = join_on_keys(days.where(known), products.where("status = 'ok'"), product, "left_semi").select("product", "date", F.col("grouped_sales").alias("value"))
    models = persist(M.fit_model(series, product, FINAL_ORDER, starts=1), "models")
    ahead = M.forecast(series, models, product, steps).drop("date")
    wanted = products.select("product", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "last_date", "status")
    out = join_on_keys(wanted, ahead, ["product", "step"], "left").withColumn("date", F.date_add("last_date", F.col("step")))
    return persist(out.select("product", "step", "date", "mean", "std_err", "lower", "upper", "status"), "forecasts")
