"""Errors on each host's held-out last hour against a separate NumPy fit."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadcast.operators import points as pts
from loadcast.plans import training
from loadcast.sources import history as hist
from loadcast.sources.tables import read_table

from test_model import fourier


def holdout_error(rows: pd.DataFrame) -> tuple[int, int, float]:
    """(rows fitted, rows held out, root mean squared error) of the model without changepoints, noise scale estimated."""
    sec = (rows.ds - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy()
    test = sec > sec.max() - 3600
    start, span = sec[~test].min(), np.ptp(sec[~test])
    y, scale = rows.y.to_numpy(), np.abs(rows.y.to_numpy()[~test]).max() or 1.0
    x = np.column_stack([(sec - start) / span, np.ones(len(sec)), fourier(sec / 86400.0)])
    prior = np.diag(np.r_[1 / 25.0, 1 / 25.0, np.full(34, 1 / 100.0)])
    a, b, n, sigma = x[~test], y[~test] / scale, int((~test).sum()), 0.2
    for _ in range(2000):  # the noise scale and the ridge solution in turn, until they agree
        theta = np.linalg.solve(a.T @ a + sigma**2 * prior, a.T @ b)
        rss = float(((b - a @ theta) ** 2).sum())
        sigma = max(math.sqrt((-n + math.sqrt(n * n + 16 * rss)) / 8), 0.001)
    return n, int(test.sum()), float(np.sqrt(np.mean((y[test] - x[test] @ theta * scale) ** 2)))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def history(spark, small):
    return hist.history_points(read_table(spark, small, "history_lines"))


def test_backtest_equals_a_separate_fit(spark, small, history):
    got = training.backtest_holdout(spark, small).toPandas().set_index("ip")
    series = {ip: rows for ip, rows in history.toPandas().groupby("ip")
              if rows.ds[rows.ds <= rows.ds.max() - pd.Timedelta(hours=1)].nunique() > 1}
    assert set(got.index) == set(series)  # hosts with nothing to fit before the last hour are left out
    for ip, rows in series.items():
        n, held, error = holdout_error(rows)
        assert (got.n_train[ip], got.n_test[ip]) == (n, held)
        assert got.rmse[ip] == pytest.approx(error, rel=1e-3)


def test_settings_are_scored_on_all_history_and_one_is_best(spark, small, history):
    got = training.model_settings_choice(spark, small).toPandas()
    streamed = pts.valued_points(read_table(spark, small, "envelopes")).select("ip", F.col("time_stamp").alias("ds"), F.col("metric").alias("y"))
    everything = history.unionByName(streamed).toPandas()
    for ip, rows in everything.groupby("ip"):
        scores = got[got.ip == ip].set_index("setting")
        n, held, error = holdout_error(rows)
        assert set(scores.index) == {"offline", "online", "auto"}
        assert set(scores.n_train) == {n} and set(scores.n_test) == {held}
        assert scores.rmse["offline"] == pytest.approx(error, rel=1e-3)
        first = next(s for s in ("offline", "online", "auto") if scores.rmse[s] <= scores.rmse.min() * 1.001)
        assert list(scores.index[scores.best]) == [first]
