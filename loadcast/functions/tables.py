"""Table functions written by users in Python, called by name from SQL; and one that forecasts a host."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from loadcast import config
from loadcast.session import ship_package


def register_table_function(spark: SparkSession, name: str, rows_of: Callable[..., Iterable[tuple]], returns: str) -> None:
    """Let later SQL of the session call ``rows_of`` as a table function, also joined laterally.

    The function gets its SQL arguments for one row at a time and gives the
    rows to join with it, in the columns that ``returns`` names.
    """
    ship_package(spark)

    class Rows:
        def eval(self, *values) -> Iterator[tuple]:
            yield from rows_of(*values)

    spark.udtf.register(name, F.udtf(Rows, returnType=returns))


FORECAST_ROWS = "ds TIMESTAMP_NTZ, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"


def forecast_rows(model: Row, since_us: int, periods: int = config.ONLINE_PERIODS) -> Iterator[tuple]:
    """A host's forecast for the first ``periods`` multiples of 30 s after an instant (microseconds since the epoch).

    ``model`` has the fields of a stored model, its training span
    (``start_us``, ``span_us``) in wall-clock microseconds.
    """
    step = config.STEP_SECONDS * 1_000_000
    ds_us = (since_us // step + 1 + np.arange(periods)) * step + config.LOCAL_OFFSET_SECONDS * 1_000_000
    t = (ds_us - model.start_us) / model.span_us
    scale = model.y_scale or 1.0
    y = model.k * t + model.m
    for change, at in zip(model.delta, model.changepoints_t):
        if change is not None and at is not None:
            y = y + change * np.maximum(t - at, 0.0)
    beta = iter(model.beta)
    for name, period, order in config.SEASONALITIES:
        for i in range(1, order + 1) if model[f"{name}_seasonality"] else ():
            angle = ds_us / 86_400e6 * (2.0 * math.pi * i / period)
            y = y + next(beta) * np.sin(angle) + next(beta) * np.cos(angle)
    y = y * scale
    n = len(model.delta)
    change = sum(map(abs, model.delta)) / n if n else 0.0
    spread = None
    if model.sigma_obs is not None:
        spread = config.INTERVAL_Z * scale * np.sqrt(model.sigma_obs ** 2 + 2.0 * n * change ** 2 * np.maximum(t - 1.0, 0.0) ** 3 / 3.0)
    for k, us in enumerate(ds_us.tolist()):
        bounds = (None, None) if spread is None else (float(y[k] - spread[k]), float(y[k] + spread[k]))
        yield (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us), float(y[k]), *bounds)


def register_forecast(spark: SparkSession) -> None:
    """Register ``forecast(model, instant in microseconds)`` for later SQL in this session."""
    register_table_function(spark, "forecast", forecast_rows, FORECAST_ROWS)


FORECAST_SQL = """
SELECT h.ip, h.last_seen, f.ds, f.yhat, f.yhat_lower, f.yhat_upper
FROM {hosts} h, LATERAL forecast(h.model, unix_micros(h.last_seen)) f
"""
