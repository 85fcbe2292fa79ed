"""Forecasting from model rows with native column arithmetic (no Python workers).

For a model and a time ``ds``: ``t = (ds - history_start) / (history_end -
history_start)``; the scaled trend is ``k*t + m + sum_j delta_j*max(t - s_j, 0)``
and each seasonal block is its ``beta`` slice dotted with the Fourier terms of
``ds``.  Components are multiplied back by ``y_scale`` (0 counting as 1).
Uncertainty bounds widen beyond the training span for possible future trend
changes: ``w = z*y_scale*sqrt(sigma^2 + 2*S*lambda^2*u^3/3)`` with ``u = max(t-1, 0)``,
``S`` the number of changepoints and ``lambda`` the mean absolute rate change.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast import config
from loadcast.functions import time

OK, BAD_SHAPE = "ok", "bad_shape"


HORIZON_CHUNK = 2048


def horizon_times(models: DataFrame, periods: int, step_seconds: int = config.STEP_SECONDS,
                  start_col: str = "history_end") -> DataFrame:
    """Per model row, ``periods`` times at ``step_seconds`` after ``start_col``, with ``step`` = 1..periods.

    Long horizons are cut into chunks that are spread round-robin over the
    cluster before they are expanded, so a handful of model rows (which the
    adaptive planner packs into one partition) do not expand inside one task.
    """
    if periods > HORIZON_CHUNK:
        n_chunks = (periods + HORIZON_CHUNK - 1) // HORIZON_CHUNK
        parallelism = models.sparkSession.sparkContext.defaultParallelism
        chunked = models.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"))
        chunked = chunked.repartition(max(parallelism, 1))
        first = F.col("_chunk") * F.lit(HORIZON_CHUNK) + F.lit(1)
        last = F.least(first + F.lit(HORIZON_CHUNK - 1), F.lit(periods))
        with_step = chunked.select("*", F.explode(F.sequence(first, last)).alias("step")).drop("_chunk")
    else:
        with_step = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    ds = F.timestamp_add("SECOND", F.col("step") * F.lit(step_seconds), F.col(start_col))
    return with_step.withColumn("ds", ds)


def scaled_time(ds: Column, start: Column, end: Column) -> Column:
    span = time.ntz_micros(end) - time.ntz_micros(start)
    return (time.ntz_micros(ds) - time.ntz_micros(start)).cast("double") / span.cast("double")


def y_multiplier(y_scale: Column) -> Column:
    return F.when(y_scale == 0, F.lit(1.0)).otherwise(y_scale)


def _zipped_changepoints(delta: Column, changepoints: Column) -> Column:
    return F.filter(F.arrays_zip(delta.alias("d"), changepoints.alias("s")),
                    lambda x: x["d"].isNotNull() & x["s"].isNotNull())


def changepoint_trend(t: Column, k: Column, m: Column, delta: Column, changepoints: Column) -> Column:
    """``k*t + m + sum delta_j*max(t - s_j, 0)`` over positions present in both arrays."""
    bend = F.aggregate(_zipped_changepoints(delta, changepoints), F.lit(0.0),
                       lambda acc, x: acc + x["d"] * F.greatest(t - x["s"], F.lit(0.0)))
    return k * t + m + bend


def prepare_models(models: DataFrame, status_ok: Column | None = None) -> DataFrame:
    """Per-model constants computed once, before a model row is expanded into times.

    Adds the effective coefficient of each of the 34 Fourier slots (0 for absent
    blocks), the sums that give the trend beyond the last changepoint in closed
    form, the interval terms and the usability flag ``_ok``.
    """
    ok = F.col("history_end") > F.col("history_start")
    if status_ok is not None:
        ok = ok & status_ok
    cols = [F.coalesce(ok, F.lit(False)).alias("_ok"), y_multiplier(F.col("y_scale")).alias("_mult"),
            time.ntz_micros(F.col("history_start")).alias("_start_us"),
            (time.ntz_micros(F.col("history_end")) - time.ntz_micros(F.col("history_start"))).cast("double").alias("_span_us")]
    offset = F.lit(0)
    slot = 0
    for name, _, order in config.SEASONALITIES:
        flag = F.col(f"{name}_seasonality")
        for j in range(2 * order):
            coef = F.try_element_at(F.col("beta"), offset + F.lit(j + 1))
            cols.append(F.when(flag, coef).otherwise(F.lit(0.0)).alias(f"_c{slot}"))
            slot += 1
        offset = offset + F.when(flag, F.lit(2 * order)).otherwise(F.lit(0))
    zipped = _zipped_changepoints(F.col("delta"), F.col("changepoints_t"))
    cols += [
        F.aggregate(zipped, F.lit(0.0), lambda acc, x: acc + x["d"]).alias("_cp_a"),
        F.aggregate(zipped, F.lit(0.0), lambda acc, x: acc + x["d"] * x["s"]).alias("_cp_b"),
        F.array_max(F.transform(zipped, lambda x: x["s"])).alias("_cp_max"),
    ]
    s = F.size("delta")
    lam = F.when(s > 0, F.aggregate("delta", F.lit(0.0), lambda acc, x: acc + F.abs(x)) / s).otherwise(F.lit(0.0))
    cols += [s.alias("_cp_n"), lam.alias("_cp_lam")]
    return models.select("*", *cols)


def with_fourier_columns(rows: DataFrame, days: Column) -> DataFrame:
    """Add ``_f0 .. _f33``: the Fourier terms of ``days`` in layout order.

    Each term is its own ``sin``/``cos`` of ``2*pi*i*d/P`` (JVM intrinsics
    inside generated code).  Angle-addition recurrences would save calls but
    accumulate rounding error over ten orders.
    """
    rows = rows.withColumn("_d", days)
    terms = []
    for name, period, order in config.SEASONALITIES:
        for i in range(1, order + 1):
            angle = F.col("_d") * F.lit(2.0 * math.pi * i / period)
            terms += [F.sin(angle), F.cos(angle)]
    rows = rows.select("*", *[term.alias(f"_f{slot}") for slot, term in enumerate(terms)])
    return rows.drop("_d")


def predict_prepared(rows: DataFrame) -> DataFrame:
    """Add t, trend, yearly, weekly, daily, yhat and status to prepared model rows with a ``ds``."""
    ok = F.col("_ok")
    ds_us = time.ntz_micros(F.col("ds"))
    rows = rows.withColumn("_ds_us", ds_us)
    rows = rows.withColumn("_t", (F.col("_ds_us") - F.col("_start_us")).cast("double") / F.col("_span_us"))
    rows = with_fourier_columns(rows, F.col("_ds_us") / F.lit(86_400.0 * time.MICROS_PER_SECOND))
    tt = F.col("_t")
    beyond = F.col("_cp_max").isNull() | (tt >= F.col("_cp_max"))
    bend = F.when(beyond, F.col("_cp_a") * tt - F.col("_cp_b")).otherwise(
        F.aggregate(_zipped_changepoints(F.col("delta"), F.col("changepoints_t")), F.lit(0.0),
                    lambda acc, x: acc + x["d"] * F.greatest(tt - x["s"], F.lit(0.0))))
    trend = (F.col("k") * tt + F.col("m") + F.when(F.col("_cp_max").isNull(), F.lit(0.0)).otherwise(bend)) * F.col("_mult")
    comps = {}
    slot = 0
    for name, _, order in config.SEASONALITIES:
        total = None
        for _ in range(2 * order):
            piece = F.col(f"_c{slot}") * F.col(f"_f{slot}")
            total = piece if total is None else total + piece
            slot += 1
        comps[name] = total * F.col("_mult")
    out = rows.select("*", trend.alias("_trend"), *[comps[n].alias("_" + n) for n in ("yearly", "weekly", "daily")])
    out = out.select("*", *[F.when(ok, F.col("_" + n)).alias(n) for n in ("trend", "yearly", "weekly", "daily")],
                     F.when(ok, tt).alias("t"))
    out = out.drop("_trend", "_yearly", "_weekly", "_daily", "_t", "_ds_us",
                   *[f"_f{i}" for i in range(slot)])
    out = out.withColumn("yhat", F.col("trend") + F.col("yearly") + F.col("weekly") + F.col("daily"))
    return out.withColumn("status", F.when(ok, F.lit(OK)).otherwise(F.lit(BAD_SHAPE)))


def with_intervals(predicted: DataFrame) -> DataFrame:
    """Add yhat_lower and yhat_upper (null when sigma_obs is null)."""
    u = F.greatest(F.col("t") - F.lit(1.0), F.lit(0.0))
    var = (F.col("sigma_obs") * F.col("sigma_obs")
           + F.lit(2.0) * F.col("_cp_n") * F.col("_cp_lam") * F.col("_cp_lam") * u * u * u / F.lit(3.0))
    w = F.lit(config.INTERVAL_Z) * F.col("_mult") * F.sqrt(var)
    return (predicted.withColumn("_w", w)
            .withColumn("yhat_lower", F.col("yhat") - F.col("_w"))
            .withColumn("yhat_upper", F.col("yhat") + F.col("_w")).drop("_w"))


def predict(rows: DataFrame, status_ok: Column | None = None) -> DataFrame:
    """Prepare and predict in one step, for rows that already carry a model and a ``ds``."""
    return predict_prepared(prepare_models(rows, status_ok))


def forecast_models(models: DataFrame, periods: int, step_seconds: int = config.STEP_SECONDS,
                    start_col: str = "history_end") -> DataFrame:
    """Predict every model row over its horizon; ``beta_ok`` decides usability."""
    prepared = prepare_models(models, F.col("beta_ok"))
    return predict_prepared(horizon_times(prepared, periods, step_seconds, start_col))
