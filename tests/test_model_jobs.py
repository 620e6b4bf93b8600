"""Model operators as Spark jobs: many series, failures kept as rows, input order irrelevant."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidecast.operators import models as M
from tidecast.plans.features import store_target_series
from tidecast.plans.models import forecast_by_product, model_contest_by_store, seasonal_forecast_by_store


@pytest.fixture(scope="module")
def series(spark):
    rng = np.random.default_rng(9)
    rows = []
    start = dt.date(2023, 1, 1)
    e = rng.normal(0, 1, 402)
    ma = np.cumsum(e[2:] - 0.5 * e[1:-1] + 0.25 * e[:-2])
    for i, v in enumerate(ma):
        rows.append(("good", start + dt.timedelta(days=i), float(v)))
        rows.append((None, start + dt.timedelta(days=i), float(v) + 1.0))  # a null key is a series of its own
    rows += [("const", start + dt.timedelta(days=i), 5.0) for i in range(30)]
    rows += [("two", start, 1.0), ("two", start + dt.timedelta(days=1), 2.0)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "store string, date date, value double")


def test_order_search_keeps_failed_rows(spark, series):
    scores = M.order_search(series, ["store"], p_values=range(2), q_values=range(2)).collect()
    by = {}
    for r in scores:
        by.setdefault(r.store, []).append(r)
    assert set(by) == {"good", None, "const", "two"}
    assert all(len(v) == 4 for v in by.values())
    assert all(r.status != "ok" and r.aic is None and not r.converged for r in by["two"])
    assert all(r.status == "ok" and r.aic is not None for r in by["good"])
    for r in scores:
        assert (r.status == "ok") == (r.aic is not None)


def test_fit_and_forecast_per_series(spark, series):
    models = M.fit_model(series, ["store"], (0, 1, 2), (0, 0, 0, 7)).cache()
    good = models.where("store = 'good'").first()
    assert good.ma == pytest.approx([-0.5, 0.25], abs=0.15)
    assert good.period == 7 and good.seasonal_ma == [] and good.ar == []
    fc = M.forecast(series, models, ["store"], steps=6).collect()
    stores = {r.store for r in fc}
    assert "two" not in stores and "good" in stores and None in stores
    g = sorted([r for r in fc if r.store == "good"], key=lambda r: r.step)
    assert [r.step for r in g] == list(range(1, 7))
    assert g[0].date == dt.date(2023, 1, 1) + dt.timedelta(days=400)
    assert all(a.std_err < b.std_err for a, b in zip(g, g[1:]))
    assert g[0].upper - g[0].mean == pytest.approx(1.959964 * g[0].std_err, rel=1e-6)


def test_input_order_does_not_matter(spark, series):
    a = M.fit_model(series, ["store"]).where("store = 'good'").first()
    b = M.fit_model(series.orderBy("value"), ["store"]).where("store = 'good'").first()
    assert a.loglik == pytest.approx(b.loglik, abs=1e-9)


def test_series_without_points_stay_in_every_model_table(spark):
    start = dt.date(2023, 1, 1)
    rows = [("long", start + dt.timedelta(days=i), i % 7 + i // 9) for i in range(60)]
    rows += [("short", start + dt.timedelta(days=i), i) for i in range(3)] + [("undated", None, 4)]
    sales = spark.createDataFrame(rows, "store string, date date, sales_qty int")
    series = store_target_series(sales).cache()
    assert series.where("store = 'long'").count() == 55
    assert [tuple(r) for r in series.where("store <> 'long'").orderBy("store").collect()] == [("short", None, None), ("undated", None, None)]
    scores = M.order_search(series, ["store"], p_values=[0], q_values=[0, 1]).collect()
    assert {(r.store, r.status == "ok") for r in scores} == {("long", True), ("short", False), ("undated", False)} and len(scores) == 6
    models = {r.store: r for r in M.fit_model(series, ["store"]).collect()}
    assert set(models) == {"long", "short", "undated"} and models["short"].n_obs == 0 and models["short"].loglik is None
    tests = {r.store: r.statistic for r in M.unit_root_test(series, ["store"]).collect()}
    assert set(tests) == set(models) and tests["short"] is None


def test_unit_root_per_series(spark, series):
    out = {r.store: r for r in M.unit_root_test(series, ["store"]).collect()}
    assert out["two"].statistic is None
    assert out["good"].n_obs is not None


def test_backtest_scores_held_out_points(spark, series):
    out = {r.store: r for r in M.backtest(series, ["store"], holdout=28, min_points=60).collect()}
    assert out["two"].status.startswith("too few") and out["two"].mae is None
    good = out["good"]
    assert good.status == "ok" and good.n_test == 28 and good.n_train == 400 - 28
    assert 0.0 <= good.coverage <= 1.0 and good.rmse >= good.mae > 0


def test_an_order_fits_alone_as_in_the_grid_and_never_below_its_sub_orders(spark, series):
    good = series.where("store = 'good'").select("date", "value")
    grid = {(r.p, r.q): r for r in M.order_search(good, p_values=range(3), q_values=range(3), models=True).collect()}
    alone = M.fit_model(good, order=(1, 1, 1)).first()
    assert grid[1, 1].loglik == pytest.approx(alone.loglik, abs=0.01)
    for (p, q), r in grid.items():
        for lower in ((p - 1, q), (p, q - 1)):
            if lower in grid:
                assert r.loglik >= grid[lower].loglik - 0.01


def test_the_fits_of_one_series_spread_over_tasks(spark, series):
    good = series.where("store = 'good'").select("date", "value")
    fits = M._fit_all(M.gathered(good, []), [], [M.kernel.Order(p, 1, 0) for p in range(4)], 4)
    assert fits.select(F.spark_partition_id()).distinct().count() >= 8


def test_products_are_forecast_past_the_common_end(spark, tmp_path):
    start = dt.date(2023, 1, 1)
    rows = [("sold", start + dt.timedelta(days=i), 5 + i % 7) for i in range(90)]
    rows += [("new", start + dt.timedelta(days=80), 3), ("steady", start, 0), (None, start, 4), ("undated", None, 4)]
    spark.createDataFrame(rows, "product string, date date, sales_qty int").write.parquet(f"{tmp_path}/sales_history.parquet")
    out = {}
    for r in forecast_by_product(spark, str(tmp_path)).collect():
        out.setdefault(r["product"], []).append(r)
    assert {k: (len(v), v[0].status) for k, v in out.items()} == {"sold": (6, "ok"), "new": (6, "short"), "steady": (6, "constant"), None: (6, "ok")}
    assert all(r.date == start + dt.timedelta(days=89 + r.step) for v in out.values() for r in v)
    assert all((r["mean"] is not None) == (r.status == "ok") for v in out.values() for r in v)


def test_seasonal_search_scores_every_order(spark):
    """On made-up days with a weekly rhythm, each order scores as when it is fitted alone, and a flat series fails without an error."""
    import datetime as dt

    import numpy as np

    from tidecast.operators import models as M

    rng = np.random.default_rng(5)
    noise = rng.normal(size=220)
    values = 50 + 10 * np.sin(np.arange(220) * 2 * np.pi / 7) + np.cumsum(noise) * 0.3 + noise
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(i), float(v)) for i, v in enumerate(values)]
    rows += [("flat", d, 1.0) for _, d, _ in rows]
    series = spark.createDataFrame(rows, "key string, date date, value double")
    found = {(r.key, r.seasonal_p, r.seasonal_d, r.seasonal_q): r for r in M.seasonal_search(series, ["key"], p_values=range(2), q_values=range(2)).collect()}
    assert len(found) == 16
    assert all((r.aic is None) == (key[0] == "flat") == (r.status != "ok") for key, r in found.items())
    alone = M.fit_model(series.where("key = 'a'"), ["key"], (0, 1, 2), (0, 1, 1, 7)).first()
    assert abs(found["a", 0, 1, 1].aic - alone.aic) < 1e-3 * abs(alone.aic)
    assert abs(alone.bic - (alone.aic - 8 + 4 * np.log(220 - 8))) < 1e-6


@pytest.fixture(scope="module")
def store_sales(spark, tmp_path_factory):
    """A folder with made-up sales: a steady week, a weekly pattern that grows by chance, few days, and nulls only."""
    rng = np.random.default_rng(4)
    start = dt.date(2024, 1, 1)
    rows = [(" 01 ", start + dt.timedelta(days=i), [5, 1, 2, 3, 4, 9, 0][i % 7]) for i in range(180)]
    level = 200.0
    for i in range(200):
        level += rng.normal(0, 12)
        rows.append(("02", start + dt.timedelta(days=i), round(level + 40 * (i % 7 == 5) + rng.normal(0, 4))))
    rows += [("03", start + dt.timedelta(days=i), i) for i in range(9)]
    rows += [("04", start, None), (None, start, 3), ("02", None, 3)]
    folder = tmp_path_factory.mktemp("sales")
    frame = spark.createDataFrame(rows, "store string, date date, sales_qty int")
    frame.write.parquet(str(folder / "sales_history.parquet"))
    return str(folder), {s: [q for code, d, q in rows if code and code.strip() == s and d and q is not None] for s in ("01", "02", "03", "04")}


def test_seasonal_forecast_by_store(spark, store_sales):
    folder, _ = store_sales
    rows = seasonal_forecast_by_store(spark, folder).orderBy("store", "step").collect()
    assert [(r.store, r.step) for r in rows] == [(s, k) for s in ("01", "02", "03", "04") for k in range(1, 29)]
    assert {r.store: r.status for r in rows} == {"01": "constant", "02": "ok", "03": "short", "04": "short"}
    assert all((r.mean is None) == (r.status != "ok") for r in rows)
    good = [r for r in rows if r.store == "02"]
    assert good[0].date == dt.date(2024, 1, 1) + dt.timedelta(days=200)
    assert all(a.std_err <= b.std_err for a, b in zip(good, good[1:]))
    saturdays = [r.mean for r in good if (r.date - dt.date(2024, 1, 1)).days % 7 == 5]
    assert min(saturdays) > max(r.mean for r in good if r.mean not in saturdays)
