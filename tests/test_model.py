"""Model fitting and forecasting against independent NumPy computations on planted series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadcast.operators import fit
from loadcast.operators import forecast as fc

PERIODS = [(365.25, 10), (7.0, 3), (1.0, 4)]
EPOCH = dt.datetime(1970, 1, 1)


def fourier(days: np.ndarray, flags=(True, True, True)) -> np.ndarray:
    cols = []
    for (period, order), on in zip(PERIODS, flags):
        if on:
            for i in range(1, order + 1):
                cols += [np.sin(2 * math.pi * i * days / period), np.cos(2 * math.pi * i * days / period)]
    return np.column_stack(cols)


def ridge_forecast(ds: list[dt.datetime], y: np.ndarray, sigma: float, ahead_s: float) -> float:
    """Posterior mode with sigma fixed and no changepoints, then the value ``ahead_s`` after the last time."""
    sec = np.array([(d - EPOCH).total_seconds() for d in ds])
    start, span = sec.min(), sec.max() - sec.min()
    scale = np.abs(y).max() or 1.0
    x = np.column_stack([(sec - start) / span, np.ones(len(sec)), fourier(sec / 86400.0)])
    prior = np.r_[1 / 25.0, 1 / 25.0, np.full(34, 1 / 100.0)]
    theta = np.linalg.solve(x.T @ x + sigma ** 2 * np.diag(prior), x.T @ (y / scale))
    t_next = sec.max() + ahead_s
    x_next = np.r_[(t_next - start) / span, 1.0, fourier(np.array([t_next / 86400.0]))[0]]
    return float(x_next @ theta) * scale


def planted(n: int = 576, step_s: int = 300, slope: float = 0.5, wave: float = 0.8, noise: float = 0.02, seed: int = 1):
    rng = np.random.default_rng(seed)
    ds = [dt.datetime(2024, 3, 1) + dt.timedelta(seconds=step_s * i) for i in range(n)]
    days = np.array([(d - EPOCH).total_seconds() / 86400.0 for d in ds])
    y = 2.0 + slope * (days - days[0]) + wave * np.sin(2 * math.pi * days) + rng.normal(0, noise, n)
    return ds, y


@pytest.fixture(scope="module")
def series(spark):
    rows = []
    for host, seed in (("h1", 1), ("h2", 2)):
        ds, y = planted(seed=seed)
        rows += [(host, d, float(v)) for d, v in zip(ds, y)]
    ds, _ = planted(n=50)
    rows += [("zeros", d, 0.0) for d in ds]
    rows += [("single", dt.datetime(2024, 3, 1), 1.0)]
    rows += [("h1", dt.datetime(2024, 3, 1), None)]  # a null load is left out of the fit
    return spark.createDataFrame(rows, "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE")


def test_fixed_sigma_fit_is_the_ridge_solution(series):
    got = {r.ip: r for r in fit.fit_series(series, ["ip"], fixed_sigma=0.2).collect()}
    for host, seed in (("h1", 1), ("h2", 2)):
        ds, y = planted(seed=seed)
        want = ridge_forecast(ds, y, 0.2, 30)
        assert got[host].status == "ok" and got[host].n == len(ds)
        assert got[host].yhat_next == pytest.approx(want, rel=1e-6, abs=1e-9)
    assert got["single"].status == "too_few_points" and got["single"].k is None
    assert got["zeros"].status == "ok" and got["zeros"].yhat_next == pytest.approx(0.0, abs=1e-12)


def test_a_long_series_is_fitted_from_all_its_rows(spark):
    ds, y = planted(n=5000, step_s=60)
    rows = spark.createDataFrame([("h", d, float(v)) for d, v in zip(ds, y)], "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE").repartition(7)
    got = fit.fit_series(rows, ["ip"], fixed_sigma=0.2).collect()[0]
    assert got.n == 5000 and got.yhat_next == pytest.approx(ridge_forecast(ds, y, 0.2, 30), rel=1e-6)


def test_estimated_sigma_recovers_the_planted_signal(series):
    got = {r.ip: r for r in fit.fit_series(series, ["ip"]).collect()}
    for host, seed in (("h1", 1), ("h2", 2)):
        ds, y = planted(seed=seed)
        last = ds[-1] + dt.timedelta(seconds=30)
        days = (last - EPOCH).total_seconds() / 86400.0
        truth = 2.0 + 0.5 * (days - (ds[0] - EPOCH).total_seconds() / 86400.0) + 0.8 * math.sin(2 * math.pi * days)
        assert got[host].fit_rmse < 0.05
        assert got[host].yhat_next == pytest.approx(truth, abs=0.1)
        assert got[host].sigma_obs * got[host].y_scale == pytest.approx(0.02, rel=0.5)


def test_changepoints_find_a_change_of_slope(spark):
    ds = [dt.datetime(2024, 3, 1) + dt.timedelta(minutes=10 * i) for i in range(600)]
    t = np.arange(600) / 599.0
    y = np.where(t < 0.5, 1.0 + 2.0 * t, 2.0 - 1.0 * (t - 0.5))
    df = spark.createDataFrame([("h", d, float(v)) for d, v in zip(ds, y)], "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE")
    r = fit.fit_series(df, ["ip"], changepoints=25, seasonalities=(False, False, False)).collect()[0]
    cps = np.array(r.changepoints_t)
    assert len(cps) == 25 and len(r.delta) == 25
    assert cps.max() < 0.8 + 1e-9
    big = cps[np.abs(np.array(r.delta)) > 0.1]
    assert len(big) >= 1 and np.all(np.abs(big - 0.5) < 0.1)
    assert r.fit_rmse < 0.05


def test_forecast_from_a_model_row(spark):
    rng = np.random.default_rng(3)
    beta = rng.normal(0, 0.1, 28).tolist()  # yearly (20) and daily (8); weekly off
    delta, cps = [0.3, -0.2], [0.25, 0.6]
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 3)
    model = spark.createDataFrame(
        [("h", start, end, 4.0, 0.5, 1.0, 0.05, delta, beta, cps, True, False, True, True)],
        "ip STRING, history_start TIMESTAMP_NTZ, history_end TIMESTAMP_NTZ, y_scale DOUBLE, k DOUBLE, m DOUBLE, "
        "sigma_obs DOUBLE, delta ARRAY<DOUBLE>, beta ARRAY<DOUBLE>, changepoints_t ARRAY<DOUBLE>, "
        "yearly_seasonality BOOLEAN, weekly_seasonality BOOLEAN, daily_seasonality BOOLEAN, beta_ok BOOLEAN")
    rows = fc.forecast_models(model, 120).orderBy("ds").toPandas()
    assert len(rows) == 120
    span = (end - start).total_seconds()
    for _, r in rows.iloc[[0, 59, 119]].iterrows():
        ds = pd.Timestamp(r["ds"]).to_pydatetime()
        assert ds > end and (ds - end).total_seconds() % 30 == 0
        t = (ds - start).total_seconds() / span
        trend = 0.5 * t + 1.0 + sum(d * max(t - s, 0.0) for d, s in zip(delta, cps))
        days = (ds - EPOCH).total_seconds() / 86400.0
        seasonal = fourier(np.array([days]), (True, False, True))[0] @ np.array(beta)
        assert r["trend"] == pytest.approx(trend * 4.0, rel=1e-9)
        assert r["yhat"] == pytest.approx((trend + seasonal) * 4.0, rel=1e-9)


@pytest.mark.parametrize("fixed", [0.2, None])
@pytest.mark.parametrize("n", [2, 5, 20])
def test_dual_solve_equals_primal_for_short_series(n, fixed):
    rng = np.random.default_rng(n)
    sec = np.sort(rng.uniform(0, 3 * 86400, n)) + 1.7e9
    t = (sec - sec[0]) / (sec[-1] - sec[0])
    x = np.column_stack([t, np.ones(n), fourier(sec / 86400.0)])
    ys = rng.normal(0.5, 0.2, n)
    primal = fit.solve_map(x.T @ x, x.T @ ys, float(ys @ ys), n, 0, fixed)
    dual = fit.solve_map_dual(x, ys, fixed)
    assert dual[1] == pytest.approx(primal[1], rel=1e-6)
    assert dual[2] == pytest.approx(primal[2], rel=1e-6, abs=1e-12)
    assert x @ dual[0] == pytest.approx(x @ primal[0], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("changepoints", [0, 8])
def test_a_refit_from_a_near_model_takes_fewer_steps_to_the_same_fit(spark, changepoints):
    rows = [(f"h{seed}", d, float(v)) for seed in range(4) for d, v in zip(*planted(n=200, seed=seed))]
    points = spark.createDataFrame(rows, "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE")
    spec = spark.createDataFrame([(f"h{seed}", False, False, True, changepoints) for seed in range(4)],
                                 "ip STRING, yearly BOOLEAN, weekly BOOLEAN, daily BOOLEAN, n_changepoints INT")
    for short in (False, True):
        cold = fit.fit_series(points, ["ip"], spec=spec, short_series=short).toPandas().set_index("ip").sort_index()
        stored = spark.createDataFrame([(ip, r.sigma_obs * 1.02, [float(d) for d in r.delta]) for ip, r in cold.iterrows()],
                                       "ip STRING, start_sigma DOUBLE, start_delta ARRAY<DOUBLE>")
        warm = fit.fit_series(points, ["ip"], spec=spec.join(stored, "ip"), short_series=short).toPandas().set_index("ip").sort_index()
        assert (warm.steps < cold.steps).all()
        for column in ("sigma_obs", "fit_rmse", "yhat_next"):
            assert np.allclose(warm[column], cold[column], rtol=1e-6, atol=1e-9)


def test_statistics_of_any_number_of_series_are_added_up_one_by_one():
    keys, names = ["ip"], fit.META_NAMES
    part = lambda ip, v: [ip, *[None] * len(names), np.full(4, v), np.full(2, v), v, 1]
    frame = lambda rows: pd.DataFrame(rows, columns=["ip", *names, "xtx", "xty", "yty", "n"])
    batches = iter([frame([part("a", 1.0), part("a", 2.0), part("b", 3.0)]), frame([]), frame([part("b", 4.0), part("c", 5.0)])])
    sums = fit.series_sums(batches, keys)
    assert next(sums)[0] == ("a",) and len(list(batches)) == 2  # the first series is out before the next batch is read
    batches = iter([frame([part("b", 3.0)]), frame([part("b", 4.0), part("c", 5.0)])])
    assert [(k, x.tolist(), yty, n) for k, _, x, _, yty, n in fit.series_sums(batches, keys)] == [(("b",), [7.0] * 4, 7.0, 2), (("c",), [5.0] * 4, 5.0, 1)]


def test_a_series_is_summed_once_however_its_rows_are_spread(spark, monkeypatch):
    """Rows of many series in mixed order give one set of sums for each series, or one for each piece of a long one."""
    ds, _ = planted()
    rows = [(f"h{i}", d, float(i + j % 7)) for j, d in enumerate(ds[:40]) for i in range(100)] + [("long", d, 1.0 + j % 5) for j, d in enumerate(ds)]
    points = spark.createDataFrame(rows, "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE").repartition(20)
    whole = fit.fit_series(points, ["ip"]).orderBy("ip").toPandas()
    monkeypatch.setattr(fit, "PIECE_ROWS", 300)
    stats = fit.series_stats(points, ["ip"]).select(
        "ip", "n", "y_scale", F.lit(0).cast("long").alias("start_us"), F.lit(1e15).alias("span_us"), *[F.lit(True).alias(s) for s in ("yearly", "weekly", "daily")],
        F.array().cast("array<double>").alias("cps"), F.lit(None).cast("double").alias("start_sigma"), F.lit(None).cast("array<double>").alias("start_delta"))
    sums = fit.partial_sums(points, stats, ["ip"]).groupBy("ip").agg(F.count("*").alias("sums"), F.sum("n").alias("n")).collect()
    assert {(r.ip, r.n) for r in sums} == {(f"h{i}", 40) for i in range(100)} | {("long", len(ds))}
    assert {r.ip: r.sums for r in sums if r.sums > 1} in ({}, {"long": 2})  # both pieces may meet in one task
    pieces = fit.fit_series(points, ["ip"]).orderBy("ip").toPandas()
    np.testing.assert_allclose(pieces.yhat_next, whole.yhat_next, rtol=1e-7)


def test_the_fields_that_go_with_every_row_hold_no_lists(spark):
    """Lists in each row made up nine tenths of the time of the sums; as text they come back exactly."""
    lists = [([], None), ([0.1, 1 / 3, 1e-300], [-0.0, 2.5e17, float("inf")]), ([0.7], [])]
    table = spark.createDataFrame([(0, 1.0, 1.0, True, True, True, cps, None, delta) for cps, delta in lists], fit.T.StructType(fit.META_FIELDS))
    sent = table.select(*fit.row_fields())
    assert not any(kind.startswith("array") for _, kind in sent.dtypes)
    assert [(r["cps"], r["start_delta"]) for r in (fit.read_fields(row.asDict()) for row in sent.collect())] == lists
