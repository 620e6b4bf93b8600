"""Time-series models as Spark jobs over many series at once.

A series is the rows ``(keys…, date, value)`` of one key, gathered into one row with its
values as an array. It has one point per day, so its size is bounded by the calendar, not
by the number of sales rows behind it. What is to be fitted becomes rows too, one for each
series, order and start, which Spark spreads over all cores: the search of a single series
uses the whole cluster. A Python function fits one row at a time, and an aggregate keeps
the best start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.models import adf as adf_mod
from tidecast.models import kernel
from tidecast.operators.joins import join_on_keys
from tidecast.session import checkpoint_root, ship_package

SCORES = ("p", "q", "aic", "bic", "converged", "status")
MODEL_FIELDS = (
    "p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, period int, n_obs int, "
    "ar array<double>, ma array<double>, seasonal_ar array<double>, seasonal_ma array<double>, "
    "sigma2 double, loglik double, aic double, bic double, converged boolean, status string"
)
ORDER = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "period")
COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma")


def _row_function(work: Callable[..., dict], fields: str) -> Callable[..., Column]:
    """A column function that calls ``work`` with the values of one row at a time; ``fields`` declares its result."""
    names = [field.split()[0] for field in fields.split(", ")]

    def run(*columns: pd.Series) -> pd.DataFrame:
        # a column of structs comes as a table
        values = [c.to_dict("records") if isinstance(c, pd.DataFrame) else c for c in columns]
        found = [work(*row) for row in zip(*values)]
        return pd.DataFrame([[row.get(name) for name in names] for row in found], columns=names, dtype=object)

    # not deterministic for the planner, which would otherwise repeat the call for each field that is read
    return F.pandas_udf(run, fields).asNondeterministic()


def gathered(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: keys, ``points`` (values in date order) and ``last_date``; rows without a date are no points."""
    ship_package(series.sparkSession)
    checkpoint_root(series.sparkSession)
    point = F.when(F.col("date").isNotNull(), F.struct("date", F.col("value").cast("double").alias("value")))
    rows = series.groupBy(*keys).agg(F.sort_array(F.collect_list(point))["value"].alias("points"), F.max("date").alias("last_date"))
    # a lost executor during the long fits starts again from here, not from the raw sales rows
    return rows.checkpoint()


def _spread(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly; an explicit number, as adaptive execution would put these few bytes into one task."""
    return rows.repartition(8 * rows.sparkSession.sparkContext.defaultParallelism)


def _fit(points, order, numbers, ar, ma) -> dict:
    spec = kernel.Order(*(int(order[name]) for name in ORDER))
    found = kernel.best_fit(points, spec, [int(n) for n in numbers], None if ar is None else list(zip(ar, ma)))
    parts = dict(zip(COEFFICIENTS, found.coefficients)) if found.ok else {}
    return {
        **{name: getattr(spec, name) for name in ORDER}, **parts, "n_obs": found.n_obs, "sigma2": found.sigma2, "loglik": found.loglik,
        "aic": found.aic, "bic": found.bic, "converged": found.ok, "status": found.status,
    }


def _fitted(jobs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each row's ``order`` to its ``points`` from its starts: keys, ``order``, ``number`` (of the first start) and the likeliest ``fit``."""
    fit = _row_function(_fit, MODEL_FIELDS)("points", "order", "numbers", "ar", "ma")
    return _spread(jobs).select(*keys, "order", F.col("numbers")[0].alias("number"), fit.alias("fit"))


def _best(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of all starts of a series and order, the fit with the greatest likelihood; a failure only where all failed."""
    rank = F.struct(F.coalesce("fit.loglik", F.lit(float("-inf"))), -F.col("number"))
    return fits.groupBy(*keys, "order").agg(F.max_by("fit", rank).alias("fit"))


def _fit_all(rows: DataFrame, keys: Sequence[str], orders: Sequence[kernel.Order], starts: int) -> DataFrame:
    """Fit every order to every row's ``points`` from ``starts`` starts: keys, ``order``, ``number`` and ``fit``.

    Starts that share a task climb side by side, which costs far less than one after another.
    Only where series and orders are too few to occupy all cores does each start go its own way.
    """
    wanted = F.array(*[F.struct(*[F.lit(getattr(order, name)).alias(name) for name in ORDER]) for order in orders])
    free = F.expr("order.p + order.q + order.seasonal_p + order.seasonal_q")
    jobs = rows.select(*keys, "points", F.explode(wanted).alias("order"))
    numbers = F.sequence(F.lit(0), F.when(free > 0, starts - 1).otherwise(0))
    if rows.count() * len(orders) < 4 * rows.sparkSession.sparkContext.defaultParallelism:
        jobs = jobs.withColumn("number", F.explode(numbers)).withColumn("numbers", F.array("number")).drop("number")
    else:
        jobs = jobs.withColumn("numbers", numbers)
    none = F.lit(None).cast("array<array<double>>")
    return _fitted(jobs.withColumns({"ar": none, "ma": none}), keys)


def order_search(series: DataFrame, keys: Sequence[str] = (), p_values: Sequence[int] = range(5), d: int = 1,
                 q_values: Sequence[int] = range(5), models: bool = False, starts: int = 6) -> DataFrame:
    """Score ARIMA(p, d, q) for every p and q on every series: one row per series and order.

    Likelihoods of high orders have several maxima. Each order is therefore fitted from
    ``starts`` starts, and then once more from the best fit of each order next to it in the
    grid. A failed fit keeps its row with null scores, ``converged`` false and a reason in
    ``status``; ``status`` is ``ok`` exactly when scores are present. With ``models`` the rows
    carry the whole fitted model, so a chosen order needs no second fit.
    """
    rows = gathered(series, keys)
    orders = [kernel.Order(p, d, q) for p in p_values for q in q_values]
    first = _fit_all(rows, keys, orders, starts).checkpoint()

    beside = F.array(*[
        F.struct((F.col("order.p") + dp).alias("p"), (F.col("order.q") + dq).alias("q"), F.lit(starts + n).alias("number"))
        for n, (dp, dq) in enumerate([(-1, 0), (0, -1), (1, 0), (0, 1)])
    ])
    near = _best(first, keys).where("fit.status = 'ok'").select(*keys, "order", "fit.ar", "fit.ma", F.explode(beside).alias("to"))
    near = near.where(F.col("to.p").isin(*p_values) & F.col("to.q").isin(*q_values) & (F.col("to.p") + F.col("to.q") > 0))
    near = near.withColumn("order", F.col("order").withField("p", F.col("to.p")).withField("q", F.col("to.q")))
    near = near.groupBy(*keys, "order").agg(F.sort_array(F.collect_list(F.struct("to.number", "ar", "ma"))).alias("near"))
    near = near.select(*keys, "order", F.col("near.number").alias("numbers"), F.col("near.ar").alias("ar"), F.col("near.ma").alias("ma"))
    second = _fitted(join_on_keys(near, rows.select(*keys, "points"), keys), keys)
    found = _best(first.unionByName(second), keys).select(*keys, "fit.*")
    return found if models else scores_of(found, keys)


def seasonal_search(series: DataFrame, keys: Sequence[str] = (), order: tuple[int, int, int] = (0, 1, 2), period: int = 7,
                    p_values: Sequence[int] = range(3), d_values: Sequence[int] = range(2), q_values: Sequence[int] = range(3), starts: int = 6) -> DataFrame:
    """Fit ``order`` with every seasonal order (P, D, Q, ``period``): one model per series and order, failed ones with a reason in ``status``.

    Scores compare only between orders of equal D, as differencing changes the series.
    """
    orders = [kernel.Order(*order, p, d, q, period) for p in p_values for d in d_values for q in q_values]
    return _best(_fit_all(gathered(series, keys), keys, orders, starts), keys).select(*keys, "fit.*")


def scores_of(search: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The score columns of an order search that kept its models."""
    return search.select(*keys, *SCORES)


def fit_model(series: DataFrame, keys: Sequence[str] = (), order: tuple[int, int, int] = (0, 1, 2),
              seasonal_order: tuple[int, int, int, int] = (0, 0, 0, 7), starts: int = 4) -> DataFrame:
    """Fit one (seasonal) ARIMA per series by maximum likelihood: the model table, one row per series."""
    fits = _fit_all(gathered(series, keys), keys, [kernel.Order(*order, *seasonal_order)], starts)
    return _best(fits, keys).select(*keys, "fit.*")


def _forecast(steps: int) -> Callable[..., Column]:
    """Means and standard errors of the next ``steps`` values, from points and a model; nulls if its fit failed."""
    def work(points, model) -> dict:
        if model.get("status", "ok") != "ok":
            return {}
        spec = kernel.Order(*(int(model[name]) for name in ORDER))
        mean, std_err = kernel.forecast(points, spec, [model[name] for name in COEFFICIENTS], model["sigma2"], steps)
        return {"mean": mean, "std_err": std_err}

    return _row_function(work, "mean array<double>, std_err array<double>")


def forecast(series: DataFrame, models: DataFrame, keys: Sequence[str] = (), steps: int = 6, level: float = 0.95) -> DataFrame:
    """Forecast each series ``steps`` days past its last date from its fitted model, with normal intervals.

    A series whose model failed gets no rows.
    """
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    usable = models.where("status = 'ok'").select(*keys, F.struct(*ORDER, *COEFFICIENTS, "sigma2").alias("model"))
    rows = _spread(join_on_keys(gathered(series, keys), usable, keys)).withColumn("next", _forecast(steps)("points", "model"))
    ahead = rows.select(*keys, "last_date", F.posexplode(F.arrays_zip("next.mean", "next.std_err")).alias("at", "value"))
    return ahead.select(
        *keys, (F.col("at") + 1).alias("step"), F.date_add("last_date", F.col("at") + 1).alias("date"), "value.mean", "value.std_err",
        (F.col("value.mean") - z * F.col("value.std_err")).alias("lower"), (F.col("value.mean") + z * F.col("value.std_err")).alias("upper"),
    )


def repeated(points: str, steps: int, period: int = 7) -> Column:
    """The next ``steps`` values if the last ``period`` ones repeat in turn; null for fewer points."""
    return F.expr(f"if(size({points}) < {period}, null, transform(sequence(0, {steps - 1}), i -> {points}[size({points}) - {period} + i % {period}]))")


def contest(series: DataFrame, keys: Sequence[str], models: dict[str, kernel.Order], horizon: int = 28, origins: int = 4,
            min_points: int = 60, starts: int = 4) -> DataFrame:
    """Errors of competing models on each series' recent past: one row per series, ``model`` and ``origin``.

    At origin k, a model is fitted to all but the last k·``horizon`` points and forecasts the
    ``horizon`` that follow; ``error`` is the mean absolute difference, null where the fit failed.
    ``models`` maps names to orders; beside them, ``weekly`` repeats the last seven points.
    Series that leave fewer than ``min_points`` points to the earliest origin get no rows.
    """
    rows = gathered(series, keys).withColumn("known", F.size("points")).where(F.col("known") >= min_points + origins * horizon)
    tests = rows.withColumn("origin", F.explode(F.sequence(F.lit(1), F.lit(origins)))).withColumn("known", F.expr(f"known - origin * {horizon}"))
    tests = tests.select(*keys, "origin", F.expr(f"slice(points, known + 1, {horizon})").alias("actual"), F.expr("slice(points, 1, known)").alias("points"))
    by = [*keys, "origin"]
    ahead = tests.select(*by, F.lit("weekly").alias("model"), "actual", repeated("points", horizon).alias("mean"))
    for name, order in models.items():
        fits = _best(_fit_all(tests, by, [order], starts), by).select(*by, "fit")
        found = _spread(join_on_keys(tests, fits, by)).withColumn("next", _forecast(horizon)("points", "fit"))
        ahead = ahead.unionAll(found.select(*by, F.lit(name).alias("model"), "actual", "next.mean"))
    error = F.expr(f"aggregate(zip_with(actual, mean, (a, b) -> abs(a - b)), 0d, (total, e) -> total + e) / {horizon}")
    return ahead.select(*by, "model", error.alias("error"))


def unit_root_test(series: DataFrame, keys: Sequence[str] = (), lags: int | None = None) -> DataFrame:
    """Augmented Dickey–Fuller test per series; nulls for series shorter than ten points."""
    def work(points) -> dict:
        found = adf_mod.adf_test(np.asarray(points, dtype=float), lags)
        return dict(zip(("statistic", "lags", "n_obs", "rejects_unit_root"), found or [None] * 4))

    test = _row_function(work, "statistic double, lags int, n_obs int, rejects_unit_root boolean")
    return _spread(gathered(series, keys)).select(*keys, test("points").alias("test")).select(*keys, "test.*")


def backtest(series: DataFrame, keys: Sequence[str] = (), holdout: int = 28, order: tuple[int, int, int] = (0, 1, 2),
             seasonal_order: tuple[int, int, int, int] = (0, 0, 0, 0), min_points: int = 60, level: float = 0.95, starts: int = 4) -> DataFrame:
    """Hold out the last ``holdout`` points of each series, fit on the rest, forecast them and score the errors.

    One row per series: mean absolute error, root mean squared error and the share of
    held-out points inside the forecast interval. Short series and failed fits get
    null metrics and a reason in ``status``.
    """
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    rows = gathered(series, keys).withColumn("n", F.size("points")).withColumn("n_train", F.greatest(F.col("n") - holdout, F.lit(0)))
    rows = rows.withColumn("test", F.expr("slice(points, n_train + 1, n)")).withColumn("points", F.expr("slice(points, 1, n_train)"))
    fits = _best(_fit_all(rows.where(F.col("n") >= min_points), keys, [kernel.Order(*order, *seasonal_order)], starts), keys)

    def work(points, test, model) -> dict:
        if model["status"] != "ok":
            return {}
        spec = kernel.Order(*(int(model[name]) for name in ORDER))
        mean, std_err = kernel.forecast(points, spec, [model[name] for name in COEFFICIENTS], model["sigma2"], holdout)
        error = np.abs(test - mean)
        return {"mae": error.mean(), "rmse": np.sqrt(np.mean(error**2)), "coverage": np.mean(error <= z * std_err)}

    score = _row_function(work, "mae double, rmse double, coverage double")
    scored = _spread(join_on_keys(rows, fits.select(*keys, "fit"), keys, "left")).withColumn("score", score("points", "test", "fit"))
    short = F.format_string(f"too few points: %d < {min_points}", "n")
    return scored.select(*keys, "n_train", F.lit(holdout).alias("n_test"), "score.*", F.when(F.col("n") < min_points, short).otherwise(F.col("fit.status")).alias("status"))
