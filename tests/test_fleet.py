"""The fleet's shared pattern and the simulated peaks against separate NumPy computations."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.operators import forecast as fc
from loadcast.operators import outlook, shared

from test_model import EPOCH, fourier, planted

POINTS = "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE"


def joint_forecast(rows: list[tuple], ahead: int) -> dict[str, np.ndarray]:
    """All hosts fitted in one dense system; the loads of the ``ahead`` steps after each host's last row."""
    rows = [r for r in rows if None not in r]
    hosts = sorted({r[0] for r in rows})
    sec = np.array([(r[1] - EPOCH).total_seconds() for r in rows])
    place = np.array([hosts.index(r[0]) for r in rows])
    scale = np.array([max(abs(r[2]) for r in rows if r[0] == h) or 1.0 for h in hosts])
    start, span = sec.min(), np.ptp(sec) or math.inf

    def design(seconds, at):
        trend = np.zeros((len(at), 2 * len(hosts)))
        trend[np.arange(len(at)), 2 * at] = (seconds - start) / span
        trend[np.arange(len(at)), 2 * at + 1] = 1
        return np.column_stack([trend, fourier(seconds / 86400)])

    x = design(sec, place)
    prior = np.r_[np.full(2 * len(hosts), 1 / 25), np.full(34, 1 / 100)]
    theta = np.linalg.solve(x.T @ x / 0.04 + np.diag(prior), x.T @ (np.array([r[2] for r in rows]) / scale[place]) / 0.04)
    return {h: design(sec[place == i].max() + 30.0 * np.arange(1, ahead + 1), np.full(ahead, i)) @ theta * scale[i]
            for i, h in enumerate(hosts)}


def _check_forecasts(spark, rows):
    models = shared.fit_shared_pattern(spark.createDataFrame(rows, POINTS).repartition(5))
    found = fc.forecast_models(models, 20, start_col="last_ds").orderBy("ip", "ds").toPandas()
    want = joint_forecast(rows, 20)
    assert sorted(set(found.ip)) == sorted(want)
    for ip, loads in want.items():
        np.testing.assert_allclose(found[found.ip == ip].yhat, loads, rtol=1e-4, atol=1e-6)


def test_shared_pattern_is_the_joint_fit(spark):
    rows = []
    for host, seed, factor in (("a", 1, 1.0), ("b", 2, 40.0), ("c", 3, -3.0)):
        ds, y = planted(seed=seed)
        rows += [(host, d, float(v) * factor) for d, v in zip(ds, y)]
    ds, _ = planted()
    rows += [("one row", ds[7], 5.0), ("zeros", ds[3], 0.0), ("zeros", ds[4], 0.0)]
    rows += rows[:50]  # repeats count again
    rows += [("a", None, 1.0), ("a", ds[0], None), ("never", None, None)]
    _check_forecasts(spark, rows)


def test_shared_pattern_with_one_time_in_the_fleet(spark):
    _check_forecasts(spark, [("a", dt.datetime(2024, 3, 1), 4.0), ("b", dt.datetime(2024, 3, 1), -1.0)])


class CountingGenerator:
    """A random generator that counts the numbers it has drawn."""

    def __init__(self, seed: int) -> None:
        self.source, self.drawn = np.random.default_rng(seed), 0

    def __getattr__(self, name: str):
        def draw(*args, **options):
            found = getattr(self.source, name)(*args, **options)
            self.drawn += np.size(found)
            return found
        return draw


def _model(**changes):
    plain = dict(ip="h", stage="offline", k=0.2, m=1.0, sigma_obs=0.1, y_scale=10.0, delta=[0.1, -0.1], changepoints_t=[0.2, 0.5],
                 beta=[0.05] * 8, history_start=dt.datetime(2024, 3, 1), history_end=dt.datetime(2024, 3, 8), beta_ok=True,
                 yearly_seasonality=False, weekly_seasonality=False, daily_seasonality=True)
    return plain | changes


MODELS = ("ip STRING, stage STRING, k DOUBLE, m DOUBLE, sigma_obs DOUBLE, y_scale DOUBLE, delta ARRAY<DOUBLE>, changepoints_t ARRAY<DOUBLE>, "
          "beta ARRAY<DOUBLE>, history_start TIMESTAMP_NTZ, history_end TIMESTAMP_NTZ, beta_ok BOOLEAN, "
          "yearly_seasonality BOOLEAN, weekly_seasonality BOOLEAN, daily_seasonality BOOLEAN")


def _frame(spark, models):
    names = [part.split()[0] for part in MODELS.split(", ")]
    return spark.createDataFrame([tuple(m[n] for n in names) for m in models], MODELS)


def test_peaks_without_chance_are_the_forecasts(spark):
    models = _frame(spark, [_model(sigma_obs=0.0, delta=[0.0, 0.0])])
    found = outlook.peak_quantiles(models, ["ip", "stage"], days=2, futures=3).orderBy("day").collect()
    steps = fc.forecast_models(models, 5760).withColumn("day", F.ceil(F.col("step") / 2880)).groupBy("day").agg(F.max("yhat").alias("peak"))
    for row, want in zip(found, steps.orderBy("day").collect(), strict=True):
        assert [row.p10, row.p50, row.p90] == pytest.approx([want.peak] * 3, rel=1e-9)


def test_noise_peaks_follow_their_exact_distribution(spark):
    """With a level load, the chance that no step of a day exceeds x is the normal distribution's to the power of 2,880."""
    level = _model(k=0.0, delta=[], changepoints_t=[], beta=[0.0] * 8)
    row = outlook.peak_quantiles(_frame(spark, [level]), ["ip", "stage"], days=1).first()
    for value, chance in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
        below = 0.5 * (1 + math.erf((value / 10.0 - 1.0) / 0.1 / math.sqrt(2)))
        assert below ** 2880 == pytest.approx(chance, abs=0.05)


@pytest.mark.parametrize("sigma, change", [(0.1, 0.0), (0.002, 0.0), (0.1, 0.02), (0.002, 0.02), (0.05, 0.3)])
def test_peak_levels_against_futures_drawn_step_by_step(sigma, change):
    """Few numbers are drawn for a model, and still each quantile has its level among futures with every step drawn."""
    model = SimpleNamespace(k=0.1, m=1.0, sigma_obs=sigma, delta=[], changepoints_t=[], terms=[0.0] * 26 + [0.05] * 8, scale=4.0,
                            start_us=1.7e15, span_us=3 * 86_400e6, n_changes=25, change_size=change)
    drawn = []
    rng = CountingGenerator(1)
    found = outlook.peak_levels(model, 3, 2000, rng)
    assert rng.drawn < 2000 * 3 * outlook.STEPS_PER_DAY / 10
    expected, check = outlook.expected_loads(model, 3 * outlook.STEPS_PER_DAY), np.random.default_rng(2)
    for _ in range(20):
        loads = expected + sigma * check.standard_normal((100, len(expected)))
        if change:
            loads += outlook.trend_shifts(check, 100, len(expected), 30e6 / model.span_us, 25, change)
        drawn.append(4.0 * loads.reshape(100, 3, -1).max(axis=2))
    chances = (np.concatenate(drawn)[None] <= found[:, None]).mean(axis=1)
    np.testing.assert_allclose(chances, np.repeat([[0.1], [0.5], [0.9]], 3, axis=1), atol=0.05)


def test_trend_shifts_against_single_changes():
    """The spread of the shifts equals that of changes drawn one by one, with few and with many changes in a step."""
    for rate, steps in ((3.0, 400), (2000.0, 40)):
        found = outlook.trend_shifts(np.random.default_rng(1), 4000, steps, 1.0 / steps, rate, 0.3)
        rng, want = np.random.default_rng(2), []
        for _ in range(4000):
            at = rng.random(rng.poisson(rate))
            want.append((rng.laplace(0, 0.3, len(at)) * (1 - at)).sum())
        assert found[:, -1].std() == pytest.approx(np.std(want), rel=0.08)
        assert found[:, -1].std() == pytest.approx(0.3 * math.sqrt(2 * rate / 3), rel=0.08)


def test_peaks_do_not_depend_on_partitions_and_leave_out_unusable_models(spark):
    good = [_model(ip=f"h{i}") for i in range(4)]
    bad = [_model(ip="null", k=None), _model(ip="nan", delta=[math.nan, 0.0]), _model(ip="shape", beta_ok=False),
           _model(ip="inf", sigma_obs=math.inf), _model(ip="no span", history_end=dt.datetime(2024, 3, 1)), _model(ip="no delta", delta=None)]
    found = [outlook.peak_quantiles(_frame(spark, rows).repartition(n), ["ip", "stage"], days=1, futures=100).orderBy("ip").collect()
             for rows, n in ((good + bad, 1), (good[::-1], 3))]
    assert found[0] == found[1] and [r.ip for r in found[0]] == ["h0", "h1", "h2", "h3"]
    assert len({r.p50 for r in found[0]}) == 4
