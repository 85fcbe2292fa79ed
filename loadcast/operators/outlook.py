"""How high loads may peak on coming days, over the futures that a model allows.

A future adds two random parts to a model's forecast.  The trend's slope goes on
changing as often, and by as much, as it did in the training span: at Poisson
times, each time by a Laplace amount.  Every step also has normal noise.  A
day's peak is the greatest load of its steps, and the futures' peaks give its
quantiles.

The noise of single steps is never drawn: the chance that no step of a group
exceeds a load is a product over its steps, which gives the distribution of their
greatest load.  Without trend changes that settles the quantiles.  With them,
futures of the trend are simulated half-hour by half-hour, and each half-hour's
greatest load is drawn from its distribution.

A model's random numbers depend on the seed and on its own key alone, so the
result is the same however the models are spread over the cluster.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast import config
from loadcast.operators import fit
from loadcast.operators import forecast as fc
from loadcast.session import ship_package

STEPS_PER_DAY = 86_400 // config.STEP_SECONDS
FUTURES = 2000       # keeps a quantile's probability level within 0.05 with more than four standard errors to spare
BLOCK_STEPS = 60     # steps that share one trend change in a simulated future: half an hour
LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def expected_loads(model, steps: int) -> np.ndarray:
    """The scaled forecast of a prepared model row for each step after its training span."""
    us = model.start_us + model.span_us + np.arange(1, steps + 1) * (config.STEP_SECONDS * 1e6)
    t = (us - model.start_us) / model.span_us
    loads = model.k * t + model.m + fit.fourier_matrix(us / fit.US_PER_DAY, fit.ALL_ON) @ np.asarray(model.terms, np.float64)
    for change, at in zip(model.delta, model.changepoints_t):
        if change is not None and at is not None and not (np.isnan(change) or np.isnan(at)):
            loads += change * np.maximum(t - at, 0.0)
    return loads


def trend_shifts(rng: np.random.Generator, futures: int, steps: int, step: float, rate: float, size: float) -> np.ndarray:
    """How far each future's trend has moved from the forecast at each step.

    ``rate`` changes are expected per unit of time and a ``step`` is that long.
    The sum of n Laplace amounts is normal with a gamma-distributed variance, so
    the changes within one step are drawn as one, at a uniform time in the step.
    """
    places = futures * steps
    if rate * step < 1:  # few changes are placed one by one, which gives the same counts sooner
        counts = np.bincount(rng.integers(places, size=rng.poisson(rate * step * places)), minlength=places)
    else:
        counts = rng.poisson(rate * step, places)
    counts = counts.reshape(futures, steps)
    hit = np.nonzero(counts)
    amounts = size * np.sqrt(2.0 * rng.standard_gamma(counts[hit])) * rng.standard_normal(len(hit[0]))
    slopes = np.zeros((futures, steps))
    slopes[hit] = amounts
    slopes = np.cumsum(slopes, axis=1)
    slopes[hit] -= amounts * rng.random(len(amounts))  # the part of the step before the change
    return np.cumsum(slopes, axis=1) * step


@cache
def _log_chances() -> np.ndarray:
    """The logarithm of the normal distribution function from -8 to 8, in steps of a thousandth."""
    return np.array([math.log1p(-0.5 * math.erfc(i / 1000 / math.sqrt(2))) if i > 0 else math.log(0.5 * math.erfc(-i / 1000 / math.sqrt(2)))
                     for i in range(-8000, 8001)])


def log_chance_below(loads: np.ndarray, expected: np.ndarray, sigma: float) -> np.ndarray:
    """Log of the chance that no step of a group exceeds a load: (groups, loads) for expected loads of (groups, steps)."""
    table, found = _log_chances(), np.empty(loads.shape)
    for i in range(loads.shape[1]):
        z = (loads[:, i, None] - expected) * (1000.0 / sigma)
        found[:, i] = table[(np.clip(z, -8000, 8000) + 8000.5).astype(np.int32)].sum(axis=1)
    return found


def noise_quantiles(expected: np.ndarray, sigma: float, levels: list[float]) -> np.ndarray:
    """Quantiles (levels, groups) of the greatest load of each group's steps, from noise alone."""
    top = expected.max(axis=1)
    if not sigma > 0:
        return np.tile(top, (len(levels), 1))
    found = []
    for level in levels:
        low, high = top - 5.0 * sigma, top + 7.0 * sigma
        for _ in range(16):  # to a five-thousandth of the noise
            middle = (low + high) / 2
            below = log_chance_below(middle[:, None], expected, sigma)[:, 0] < math.log(level)
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        found.append((low + high) / 2)
    return np.array(found)


def simulated_peaks(model, expected: np.ndarray, days: int, futures: int, rng: np.random.Generator) -> np.ndarray:
    """The greatest load of each day (columns) in each simulated future (rows), when the trend may change."""
    blocks = expected.reshape(-1, BLOCK_STEPS)
    ends = trend_shifts(rng, futures, len(blocks), BLOCK_STEPS * config.STEP_SECONDS * 1e6 / model.span_us, model.n_changes, model.change_size)
    greatest = ends.copy()
    greatest[:, 1:] += ends[:, :-1]
    greatest /= 2  # the trend in the middle of each block
    top = blocks.max(axis=1)
    if model.sigma_obs > 0:
        loads = top[:, None] + model.sigma_obs * np.linspace(7.0, -5.0, 61)
        rarity = np.log(np.maximum(-log_chance_below(loads, blocks, model.sigma_obs), 1e-300))
        drawn = np.log(rng.standard_exponential((len(blocks), futures)))
        for block in range(len(blocks)):
            greatest[:, block] += np.interp(drawn[block], rarity[block], loads[block])
    else:
        greatest += top
    return greatest.reshape(futures, days, -1).max(axis=2)


def peak_levels(model, days: int, futures: int, rng: np.random.Generator) -> np.ndarray:
    """The quantiles (rows) of each day's peak (columns)."""
    levels = list(LEVELS.values())
    expected = expected_loads(model, days * STEPS_PER_DAY) * math.copysign(1.0, model.scale)  # both random parts are symmetric
    if model.change_size > 0 and model.n_changes > 0:
        peaks = np.quantile(simulated_peaks(model, expected, days, futures, rng), levels, axis=0)
    else:
        peaks = noise_quantiles(expected.reshape(days, STEPS_PER_DAY), model.sigma_obs, levels)
    return peaks * abs(model.scale)


def peak_quantiles(models: DataFrame, keys: list[str], days: int = 10, futures: int = FUTURES, seed: int = 0) -> DataFrame:
    """Quantiles (``p10``, ``p50``, ``p90``) of each coming day's peak load, for every usable model.

    Models of a wrong shape, or with a missing or non-finite parameter, are left out.
    """
    ship_package(models.sparkSession)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # also false for NaN, which sorts above infinity
    usable = F.forall("delta", finite) & F.forall("beta", finite) & F.forall("changepoints_t", lambda x: x.isNull() | finite(x))
    for name in ("k", "m", "sigma_obs", "y_scale"):
        usable = usable & finite(F.col(name))
    rows = fc.prepare_models(models, F.col("beta_ok")).where(F.col("_ok") & usable).select(
        *keys, "k", "m", "sigma_obs", "delta", "changepoints_t", F.array(*[f"_c{i}" for i in range(fit.fourier_columns(fit.ALL_ON).size)]).alias("terms"),
        F.col("_start_us").alias("start_us"), F.col("_span_us").alias("span_us"), F.col("_mult").alias("scale"),
        F.col("_cp_n").alias("n_changes"), F.col("_cp_lam").alias("change_size"))

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model in batch.itertuples(index=False):
                key = [getattr(model, name) for name in keys]
                rng = np.random.default_rng([seed, zlib.crc32("\0".join(map(str, key)).encode())])
                levels = peak_levels(model, days, futures, rng)
                yield pd.DataFrame([[*key, day + 1, *levels[:, day]] for day in range(days)], columns=[*keys, "day", *LEVELS])

    fields = ", ".join([*(f"{name} {models.schema[name].dataType.simpleString()}" for name in keys), "day INT",
                        *(f"{name} DOUBLE" for name in LEVELS)])
    # A few models fill one partition, but each takes seconds of computing: a count of its own keeps them spread.
    parts = int(models.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys).mapInPandas(simulate, fields)
