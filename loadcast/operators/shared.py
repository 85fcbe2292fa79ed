"""One seasonal pattern learnt from all series together, with a trend line of its own for each.

Scaled loads follow ``k*t + m + beta . x(ds)``: ``k`` and ``m`` belong to a
series, ``beta`` to all, and ``t`` runs from 0 to 1 over the whole fleet's
history.  A series with a single row still gets a forecast, whose shape comes
from the others.

The least-squares system has two unknowns for each series beside the shared 34.
Each series' own two are eliminated from its sums first (the Schur complement),
which leaves one 34 x 34 system whatever the number of series; its solution
goes back to every series.  Rows are summed where they are, so a series of any
length is never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast import config
from loadcast.functions import time
from loadcast.operators import fit
from loadcast.session import checkpoint_root

SHARED = 2 * sum(order for _, _, order in config.SEASONALITIES)
REDUCED = "ip STRING, own ARRAY<DOUBLE>, shared ARRAY<DOUBLE>"


def eliminate(xtx: np.ndarray, xty: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take a series' ``k`` and ``m`` out of its normal equations.

    Returns ``own`` (2 x 35) with ``(k, m) = own[:, 34] - own[:, :34] @ beta``,
    and what the series adds to the matrix and the right side of the system for ``beta``.
    """
    a = xtx[:2, :2] + np.eye(2) * (noise / config.TREND_PRIOR_SD) ** 2
    b = xtx[:2, 2:]
    own = np.linalg.solve(a, np.column_stack([b, xty[:2]]))
    return own, xtx[2:, 2:] - b.T @ own[:, :-1], xty[2:] - b.T @ own[:, -1]


def _eliminate_fn(noise: float):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each series with its ``own`` part, and one with the task's sums for the shared system."""
        total = np.zeros((SHARED, SHARED + 1))
        for (ip,), _, xtx, xty, _, _ in fit.series_sums(batches, ["ip"]):
            own, matrix, side = eliminate(xtx.reshape(SHARED + 2, SHARED + 2), xty, noise)
            total += np.column_stack([matrix, side])
            yield pd.DataFrame([[ip, own.ravel(), None]], columns=["ip", "own", "shared"])
        yield pd.DataFrame([[None, None, total.ravel()]], columns=["ip", "own", "shared"])
    return fn


def fit_shared_pattern(points: DataFrame, noise: float = config.FIXED_SIGMA) -> DataFrame:
    """Fit all hosts of ``points`` (ip, ds, y) together; one model row per host with a usable row.

    Rows with a null time or load, or without a host, are left out; repeated
    rows count again.  The models have the fields that forecasting reads;
    ``last_ds`` is the host's own last time, ``history_start`` and
    ``history_end`` are the fleet's.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    used = points.where(F.col("ip").isNotNull() & F.col("ds").isNotNull() & F.col("y").isNotNull()).select("ip", "ds", "y")
    hosts = fit.series_stats(used, ["ip"]).select("ip", "n", "last_ds", "start", "y_scale").checkpoint()
    fleet = hosts.agg(F.min("start").alias("start"), F.max("last_ds").alias("end")).first()
    # With one time in the whole fleet t is 0 in every row, and so is each k: any later end will do.
    start = F.lit(fleet.start).cast("timestamp_ntz")
    end = F.greatest(F.lit(fleet.end).cast("timestamp_ntz"), F.timestamp_add("SECOND", F.lit(1), start))
    meta = hosts.select(
        "ip", "n", "y_scale", time.ntz_micros(start).alias("start_us"),
        (time.ntz_micros(end) - time.ntz_micros(start)).cast("double").alias("span_us"),
        *[F.lit(True).alias(name) for name, _, _ in config.SEASONALITIES], F.array().cast("array<double>").alias("cps"),
        F.lit(None).cast("double").alias("start_sigma"), F.lit(None).cast("array<double>").alias("start_delta"))
    sums = fit.partial_sums(used, meta, ["ip"])
    reduced = sums.mapInPandas(_eliminate_fn(noise), REDUCED).checkpoint()

    entries = reduced.where(F.col("ip").isNull()).select(F.posexplode("shared").alias("at", "value"))
    system = np.zeros(SHARED * (SHARED + 1))
    for row in entries.groupBy("at").agg(F.sum("value").alias("value")).collect():  # 34 x 35 numbers
        system[row["at"]] = row["value"]
    system = system.reshape(SHARED, SHARED + 1)
    beta = np.linalg.solve(system[:, :-1] + np.eye(SHARED) * (noise / config.SEASONAL_PRIOR_SD) ** 2, system[:, -1])

    pattern = F.array(*[F.lit(float(b)) for b in beta])

    def own(row: int):
        first = row * (SHARED + 1)
        taken = F.zip_with(F.slice("own", first + 1, SHARED), pattern, lambda w, b: w * b)
        return F.col("own")[first + SHARED] - F.aggregate(taken, F.lit(0.0), lambda total, x: total + x)

    none = F.array().cast("array<double>")
    return reduced.where(F.col("ip").isNotNull()).join(hosts.drop("start", "n"), "ip").select(
        "ip", "last_ds", "y_scale", start.alias("history_start"), end.alias("history_end"), own(0).alias("k"), own(1).alias("m"),
        pattern.alias("beta"), none.alias("delta"), none.alias("changepoints_t"), F.lit(True).alias("beta_ok"),
        *[F.lit(True).alias(f"{name}_seasonality") for name, _, _ in config.SEASONALITIES])
