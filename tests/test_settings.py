"""Several model settings are solved from one set of sums."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from loadcast.operators import fit


def test_settings_solved_together_equal_single_fits(spark):
    rows = [("h", dt.datetime(2024, 3, 1) + dt.timedelta(minutes=20 * i), 2.0 + math.sin(i / 11) + (i % 5) / 50) for i in range(200)]
    points = spark.createDataFrame(rows, "ip STRING, ds TIMESTAMP_NTZ, y DOUBLE")
    chosen = spark.createDataFrame([("h", False, False, True)], "ip STRING, yearly BOOLEAN, weekly BOOLEAN, daily BOOLEAN")
    together = {r.setting: r for r in fit.fit_series(points, ["ip"], changepoints=5, chosen=chosen, settings={
        "plain": (fit.ALL_ON, False), "own": (None, True)}).collect()}
    for name, alone in (("plain", fit.fit_series(points, ["ip"])), ("own", fit.fit_series(points, ["ip"], changepoints=5, seasonalities=(False, False, True)))):
        one = alone.first()
        assert together[name].fit_rmse == pytest.approx(one.fit_rmse, rel=1e-6)
        assert together[name].yhat_next == pytest.approx(one.yhat_next, rel=1e-6)
        assert together[name].changepoints_t == one.changepoints_t and len(together[name].beta) == len(one.beta)
