"""Fitting the trend-plus-seasonality model to many series at once.

Model (scaled units): ``y/y_scale = k*t + m + sum_j delta_j*max(t - s_j, 0) +
beta . x(ds) + noise``, with ``t = (ds - start)/(last - start)`` and ``x`` the
Fourier terms of the enabled seasonalities.  Priors: ``k, m ~ N(0, 5^2)``,
``beta ~ N(0, 10^2)``, ``delta ~ Laplace(0, 0.05)``, ``sigma ~ half-N(0, 0.5^2)``.
The fit is the posterior mode (MAP); with sigma fixed and no changepoints it is
a ridge regression.

The work is split the way Spark scales it:

1. per-series statistics (count, span, scale) with a native aggregation;
2. changepoint positions from exact ranks (cumulative counts per day, then per distinct time);
3. history of any length: rows are sorted by series, very long series in several
   pieces, and ``mapInPandas`` turns each piece into sufficient statistics
   (``X'X``, ``X'y``, ``y'y``).  These are far larger than a row, so there is one
   for each piece, however the rows were spread.  The pieces of a series are
   summed as a stream that holds one series at a time;
4. many short series, such as the training sets of retrain cycles, are gathered
   as one row each and solved where they are (``short_series``): rows are moved
   once, and models not at all;
5. each series' small system is solved in place: a closed form for the ridge
   part, a fixed-point equation for sigma, and an active-set search for the
   Laplace prior on ``delta``.  Both searches can start from a stored model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast import config
from loadcast.session import checkpoint_root, ship_package
from loadcast.functions import time
from loadcast.operators import copies, spread

OK, TOO_FEW = "ok", "too_few_points"
PIECE_ROWS = 200_000  # a series of more rows is added up in several pieces
HELD_SERIES = 64  # series that a task works on before it sends their statistics or models on
US_PER_DAY = 86_400.0 * 1_000_000


# ---------------------------------------------------------------- statistics

def series_stats(points: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: n, start, last_ds, y_scale (max |y|, 1 when 0)."""
    agg = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("ds").alias("start"), F.max("ds").alias("last_ds"),
        F.max(F.abs("y")).alias("_ymax"))
    return agg.withColumn("y_scale", F.when(F.col("_ymax") == 0, F.lit(1.0)).otherwise(F.col("_ymax"))).drop("_ymax")


def round_half_even_div(a, b):
    """``round(a / b)`` with halves to even, for non-negative integer columns."""
    q = F.floor(a / b)
    r = a - q * b
    up = (F.lit(2) * r > b) | ((F.lit(2) * r == b) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("long")


def changepoint_ranks(stats: DataFrame, keys: list[str], requested) -> DataFrame:
    """Zero-based ranks of the changepoints: evenly over the first 80% of the rows.

    ``h = floor(0.8 n)``, ``S = max(0, min(R, h - 1))`` and changepoint ``j``
    (1..S) is the row at rank ``round(j (h - 1) / S)``.  ``requested`` is a
    column (R per series) or an int.
    """
    req = requested if not isinstance(requested, int) else F.lit(requested)
    h = F.floor(F.col("n") * 4 / 5)
    s = F.greatest(F.lit(0), F.least(req, h - 1)).cast("int")
    with_s = stats.select(*keys, h.alias("_h"), s.alias("_S"))
    j = F.explode(F.sequence(F.lit(1), F.col("_S")))
    ranks = with_s.where(F.col("_S") > 0).select(*keys, "_h", "_S", j.alias("j"))
    return ranks.select(*keys, F.col("j").cast("int").alias("j"),
                        round_half_even_div(F.col("j") * (F.col("_h") - 1), F.col("_S")).alias("rank"))


def changepoint_times(points: DataFrame, stats: DataFrame, keys: list[str], requested) -> DataFrame:
    """Per series and j: the changepoint time and its position t on the scaled axis.

    Ranks are found from cumulative counts, first over the days of a series and
    then over the distinct times of the days that hold a changepoint, so no
    window holds more than one day of a series.
    """
    def ranked(ranks: DataFrame, counts: DataFrame, group: list[str], order: str, before) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        spans = counts.select("*", (F.sum("_c").over(w) + before).alias("_end")).withColumn("_begin", F.col("_end") - F.col("_c"))
        return ranks.join(spans, group).where((F.col("rank") >= F.col("_begin")) & (F.col("rank") < F.col("_end")))

    ranks = changepoint_ranks(stats, keys, requested)
    bent = stats.where(requested > 0) if not isinstance(requested, int) else stats
    counts = (points.join(bent.select(*keys), keys, "left_semi").groupBy(*keys, "ds").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_day", F.to_date("ds")))
    days = counts.groupBy(*keys, "_day").agg(F.sum("_c").alias("_c"))
    by_day = ranked(ranks, days, keys, "_day", F.lit(0)).select(*keys, "j", "rank", "_day", F.col("_begin").alias("_before"))
    held = counts.join(by_day.select(*keys, "_day", "_before").distinct(), [*keys, "_day"])
    hit = ranked(by_day.drop("_before"), held, [*keys, "_day"], "ds", F.col("_before"))
    with_t = hit.join(stats.select(*keys, "start", "last_ds"), keys)
    span = (time.ntz_micros(F.col("last_ds")) - time.ntz_micros(F.col("start"))).cast("double")
    t = (time.ntz_micros(F.col("ds")) - time.ntz_micros(F.col("start"))).cast("double") / span
    return with_t.select(*keys, "j", F.col("ds").alias("changepoint"), t.alias("t"))


# ---------------------------------------------------------------- design rows

def fourier_matrix(days: np.ndarray, flags: tuple[bool, bool, bool]) -> np.ndarray:
    cols = []
    for (_, period, order), on in zip(config.SEASONALITIES, flags):
        if not on:
            continue
        for i in range(1, order + 1):
            angle = 2.0 * math.pi * i * days / period
            cols.append(np.sin(angle))
            cols.append(np.cos(angle))
    if not cols:
        return np.zeros((len(days), 0))
    return np.column_stack(cols)


def fourier_row(day: float, flags: tuple[bool, bool, bool]) -> list[float]:
    """The Fourier terms of one time, with scalar math (cheaper than arrays of one element)."""
    out = []
    for (_, period, order), on in zip(config.SEASONALITIES, flags):
        if on:
            for i in range(1, order + 1):
                angle = 2.0 * math.pi * i * day / period
                out += [math.sin(angle), math.cos(angle)]
    return out


def design(t: np.ndarray, days: np.ndarray, cps: np.ndarray, flags: tuple[bool, bool, bool]) -> np.ndarray:
    """Columns: k (t), m (1), one hinge per changepoint, then the Fourier terms."""
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
    return np.column_stack([t, np.ones_like(t), hinge, fourier_matrix(days, flags)])


META_FIELDS = [
    T.StructField("start_us", T.LongType()), T.StructField("span_us", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()), T.StructField("yearly", T.BooleanType()),
    T.StructField("weekly", T.BooleanType()), T.StructField("daily", T.BooleanType()),
    T.StructField("cps", T.ArrayType(T.DoubleType())),
    T.StructField("start_sigma", T.DoubleType()), T.StructField("start_delta", T.ArrayType(T.DoubleType())),
]


def _partial_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(key_fields + META_FIELDS + [
        T.StructField("n", T.LongType()),
        T.StructField("xtx", T.ArrayType(T.DoubleType())), T.StructField("xty", T.ArrayType(T.DoubleType())),
        T.StructField("yty", T.DoubleType()),
    ])


META_NAMES = [f.name for f in META_FIELDS]
META_LISTS = [f.name for f in META_FIELDS if isinstance(f.dataType, T.ArrayType)]


def row_fields() -> list[Column]:
    """A model's fields as they go along with every row of its series: lists as text.

    Sending a list with each row to a Python worker takes ten times as long as the rest of the row.
    """
    return [F.array_join(F.transform(c, lambda x: x.cast("string")), " ").alias(c) if c in META_LISTS else F.col(c) for c in META_NAMES]


def read_fields(row: dict) -> dict:
    """The model's fields from one of its rows, with the lists as lists again."""
    return row | {c: None if row[c] is None else [float(x) for x in row[c].split()] for c in META_LISTS}


def group_slices(pdf: pd.DataFrame, keys: list[str]):
    """Yield (key tuple, row positions) for each distinct key of a pandas frame."""
    if len(keys) == 1:
        codes, uniques = pd.factorize(pdf[keys[0]], use_na_sentinel=False)
        labels = [(u,) for u in uniques]
    else:
        codes, uniques = pd.MultiIndex.from_frame(pdf[keys]).factorize(use_na_sentinel=False)
        labels = [tuple(u) for u in uniques]
    order = np.argsort(codes, kind="stable")
    bounds = np.flatnonzero(np.diff(codes[order])) + 1
    for chunk in np.split(order, bounds):
        if len(chunk):
            yield labels[codes[chunk[0]]], chunk


def fourier_columns(flags: tuple[bool, bool, bool]) -> np.ndarray:
    """Positions, in the all-seasonalities Fourier layout, of the blocks ``flags`` switch on."""
    cols, pos = [], 0
    for (_, _, order), on in zip(config.SEASONALITIES, flags):
        if on:
            cols.extend(range(pos, pos + 2 * order))
        pos += 2 * order
    return np.array(cols, dtype=np.int64)


ALL_ON = (True, True, True)


def series_design(meta, ds_us: np.ndarray, y: np.ndarray,
                  fourier_all: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """Design matrix and scaled loads of one series' rows, or None when it has no span.

    ``fourier_all`` optionally holds the rows' Fourier terms of all three
    seasonalities, computed once for a whole batch.
    """
    span = meta["span_us"]
    if span is None or not span > 0:
        return None
    t = (ds_us - float(meta["start_us"])) / float(span)
    cps = np.asarray(meta["cps"] if meta["cps"] is not None else [], dtype=np.float64)
    flags = (bool(meta["yearly"]), bool(meta["weekly"]), bool(meta["daily"]))
    if fourier_all is None:
        x = design(t, ds_us / US_PER_DAY, cps, flags)
    else:
        hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
        x = np.column_stack([t, np.ones_like(t), hinge, fourier_all[:, fourier_columns(flags)]])
    return x, y / float(meta["y_scale"])


def series_gram(meta, ds_us: np.ndarray, y: np.ndarray,
                fourier_all: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float, int] | None:
    """``X'X``, ``X'y``, ``y'y`` and n of one series' rows (scaled units), or None when it has no span."""
    des = series_design(meta, ds_us, y, fourier_all)
    if des is None:
        return None
    x, ys = des
    return x.T @ x, x.T @ ys, float(ys @ ys), len(ys)


CHOSEN = {s: f"chosen_{s}" for s in ("yearly", "weekly", "daily")}  # seasonalities chosen for a series, beside those of its sums


def meta_rows(pdf: pd.DataFrame):
    """Per-row access to the model-spec columns without building a pandas row each time."""
    cols = {c: pdf[c].to_numpy() for c in [*META_NAMES, *CHOSEN.values()] if c in pdf}
    return lambda i: {c: values[i] for c, values in cols.items()}


def _partial_gram_fn(keys: list[str]):
    """Sums of each series, from rows that are sorted by series (others give more partial sums, not wrong ones).

    The model's fields are the same in all rows of a series, so they are taken from its first row only.
    """
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple, list] = {}
        schema = None

        def partials() -> pa.RecordBatch:
            rows = [[*key, *meta, n, xtx.ravel(), xty, yty] for key, (xtx, xty, yty, n, meta) in acc.items()]
            acc.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            doubles = pa.list_(pa.float64())
            schema = pa.schema([pa.field(c, doubles) if c in META_LISTS else batch.schema.field(c) for c in keys + META_NAMES] + [
                ("n", pa.int64()), ("xtx", doubles), ("xty", doubles), ("yty", pa.float64())])
            ds_us = batch.column("ds_us").to_numpy(zero_copy_only=False).astype(np.float64)
            yv = batch.column("y").to_numpy(zero_copy_only=False)
            fourier_all = fourier_matrix(ds_us / US_PER_DAY, ALL_ON)
            for _, idx in group_slices(batch.select(keys).to_pandas(), keys):
                row = int(idx[0])
                key = tuple(batch.column(k)[row].as_py() for k in keys)
                first = read_fields({c: batch.column(c)[row].as_py() for c in META_NAMES})
                gram = series_gram(first, ds_us[idx], yv[idx], fourier_all[idx])
                if gram is None:
                    continue
                xtx, xty, yty, n = gram
                if key in acc:
                    a = acc[key]
                    a[0] += xtx
                    a[1] += xty
                    a[2] += yty
                    a[3] += n
                else:
                    acc[key] = [xtx, xty, yty, n, list(first.values())]
                    if len(acc) == HELD_SERIES:
                        yield partials()
        if acc:
            yield partials()
    return fn


def series_sums(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple]:
    """(key, model spec, X'X, X'y, y'y, n) of each series, from partial sums that are sorted by series.

    One series is held at a time, however many there are.
    """
    now = None
    for pdf in batches:
        meta_at = meta_rows(pdf)
        columns = [pdf[c].to_numpy() for c in ("xtx", "xty", "yty", "n")]
        for i, key in enumerate(zip(*(pdf[k] for k in keys))):
            xtx, xty, yty, n = (c[i] for c in columns)
            if now is not None and now[0] == key:
                now = (key, now[1], now[2] + xtx, now[3] + xty, now[4] + yty, now[5] + n)
                continue
            if now is not None:
                yield now
            now = (key, meta_at(i), xtx, xty, yty, n)
    if now is not None:
        yield now


# ---------------------------------------------------------------- solver

def prior_diagonal(n_cp: int, n_fourier: int) -> np.ndarray:
    """Inverse prior variances: k, m; changepoints get none (Laplace handled apart); beta."""
    d = np.zeros(2 + n_cp + n_fourier)
    d[0] = d[1] = 1.0 / config.TREND_PRIOR_SD ** 2
    d[2 + n_cp:] = 1.0 / config.SEASONAL_PRIOR_SD ** 2
    return d


def sigma_update(n: float, rss: float) -> float:
    """Posterior-mode sigma^2 given the residual sum of squares (half-normal prior, scale 0.5)."""
    s2 = (-n + math.sqrt(n * n + 16.0 * max(rss, 0.0))) / 8.0
    return max(s2, config.SIGMA_FLOOR ** 2)


def _lasso_cd(q: np.ndarray, r: np.ndarray, lam: float, x0: np.ndarray, tol: float = 1e-13,
              max_sweeps: int = 20_000) -> np.ndarray:
    """Minimize 0.5 x'Qx - r'x + lam*|x|_1 by coordinate descent (Q positive semidefinite)."""
    x = x0.copy()
    diag = np.diag(q).copy()
    grad = q @ x
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(x)):
            if diag[j] <= 0:
                continue
            rho = r[j] - grad[j] + diag[j] * x[j]
            new = math.copysign(max(abs(rho) - lam, 0.0), rho) / diag[j]
            change = new - x[j]
            if change != 0.0:
                grad += q[:, j] * change
                x[j] = new
                biggest = max(biggest, abs(change))
        if biggest < tol:
            break
    return x


def _lasso_objective(q, r, lam, x):
    return 0.5 * x @ q @ x - r @ x + lam * np.abs(x).sum()


def _lasso(q: np.ndarray, r: np.ndarray, lam: float, x0: np.ndarray, max_iter: int = 500) -> np.ndarray:
    """Minimize 0.5 x'Qx - r'x + lam*|x|_1 exactly by feature-sign (active set) search.

    Each step solves the linear system of the current active set and signs,
    then moves to the best point on the segment where a coefficient crosses
    zero.  Falls back to coordinate descent if it does not settle.
    """
    n = len(r)
    if n == 0:
        return x0.copy()
    x = x0.copy()
    scale = max(1.0, float(np.abs(r).max()), float(np.abs(np.diag(q)).max()))
    eps = 1e-12 * scale
    for _ in range(max_iter):
        grad = q @ x - r
        active = x != 0
        inactive_viol = np.where(~active, np.abs(grad) - lam, -np.inf)
        j = int(np.argmax(inactive_viol))
        if inactive_viol[j] > eps:
            sign = -np.sign(grad[j])
            active[j] = True
        else:
            sign = 0.0
        signs = np.sign(x)
        if sign != 0.0:
            signs[j] = sign
        for _inner in range(max_iter):
            idx = np.flatnonzero(active)
            if len(idx) == 0:
                break
            q_aa = q[np.ix_(idx, idx)]
            target = r[idx] - lam * signs[idx]
            try:
                x_new_a = np.linalg.solve(q_aa, target)
            except np.linalg.LinAlgError:
                x_new_a = np.linalg.lstsq(q_aa, target, rcond=None)[0]
            x_a = x[idx]
            best = x.copy()
            best[idx] = x_new_a
            best_obj = _lasso_objective(q, r, lam, best) if np.all(np.sign(x_new_a) == signs[idx]) else np.inf
            diff = x_new_a - x_a
            with np.errstate(divide="ignore", invalid="ignore"):
                ts = -x_a / diff
            for t in ts[(ts > 0) & (ts < 1)]:
                cand = x.copy()
                cand[idx] = x_a + t * diff
                cand[idx[np.abs(cand[idx]) < 1e-15 * scale]] = 0.0
                obj = _lasso_objective(q, r, lam, cand)
                if obj < best_obj:
                    best, best_obj = cand, obj
            if not np.isfinite(best_obj):
                cand = x.copy()
                cand[idx] = x_new_a
                best = cand
            x = best
            active = x != 0
            signs = np.sign(x)
            g = q @ x - r
            act = np.flatnonzero(active)
            if len(act) == 0 or np.all(np.abs(g[act] + lam * signs[act]) <= eps * 10):
                break
        grad = q @ x - r
        active = x != 0
        if np.all(np.abs(grad[~active]) <= lam + eps) and np.all(np.abs(grad[active] + lam * np.sign(x[active])) <= eps * 10):
            return x
    return _lasso_cd(q, r, lam, x)


def _illinois(g, lo: float, hi: float, g_lo: float, g_hi: float, rtol: float = 1e-14, max_iter: int = 200) -> float:
    """Root of ``g`` in [lo, hi] (g(lo) > 0 > g(hi)) by the Illinois variant of regula falsi."""
    side = 0
    x = lo
    for _ in range(max_iter):
        x = (lo * g_hi - hi * g_lo) / (g_hi - g_lo)
        gx = g(x)
        if gx == 0.0 or abs(hi - lo) <= rtol * max(abs(x), 1e-300):
            return x
        if gx > 0:
            lo, g_lo = x, gx
            if side == +1:
                g_hi /= 2.0
            side = +1
        else:
            hi, g_hi = x, gx
            if side == -1:
                g_lo /= 2.0
            side = -1
    return x


@dataclass
class Start:
    """Where the searches of a fit begin: the noise scale and rate changes of a stored model, and the steps taken since."""

    sigma: float | None = None
    delta: np.ndarray | None = None
    steps: int = 0

    @classmethod
    def of(cls, row) -> Start:
        sigma, delta = row["start_sigma"], row["start_delta"]
        return cls(None if sigma is None or not sigma > 0 or math.isinf(sigma) else float(sigma),
                   None if delta is None else np.asarray(delta, np.float64))


def _secant(g, near: float, lo: float, hi: float, rtol: float = 1e-8, max_iter: int = 8) -> float | None:
    """Root of ``g`` strictly between lo and hi, from a point near it; None if the steps leave the range or do not settle."""
    if not lo < near < hi:
        return None
    g_near = g(near)
    x = near + g_near  # ``g`` is the change that one update of sigma^2 makes
    for _ in range(max_iter):
        if not lo < x < hi:
            return None
        gx = g(x)
        if gx == 0.0 or gx == g_near:
            return x if gx == 0.0 else None
        following = x - gx * (x - near) / (gx - g_near)
        if abs(following - x) <= rtol * x:
            return following
        near, g_near, x = x, gx, following
    return None


def solve_map(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, n_cp: int,
              fixed_sigma: float | None, start: Start | None = None) -> tuple[np.ndarray, float, float]:
    """Posterior mode of the parameters (and sigma unless fixed). Returns theta, sigma, RSS.

    ``start`` changes how soon the mode is found, not the mode.

    For a given ``s = sigma^2`` the parameters solve a ridge problem (plus a
    lasso on ``delta``); sigma then satisfies ``s = f(RSS(s))`` with
    ``f(r) = (-n + sqrt(n^2 + 16 r)) / 8`` floored at the minimum sigma.  The
    fixed point is bracketed in ``[floor^2, f(y'y)]`` (RSS never exceeds
    ``y'y``) and found by regula falsi.
    """
    p = len(xty)
    d = prior_diagonal(n_cp, p - 2 - n_cp)
    cp = slice(2, 2 + n_cp)
    smooth = np.r_[0:2, 2 + n_cp:p]

    def rss_of(theta):
        return float(yty - 2.0 * theta @ xty + theta @ xtx @ theta)

    if n_cp == 0:
        scale = 1.0 / np.sqrt(d)
        a = xtx * scale[:, None] * scale[None, :]
        lam, q = np.linalg.eigh(0.5 * (a + a.T))
        lam = np.maximum(lam, 0.0)
        c = q.T @ (xty * scale)

        def theta_for(s2, _delta0=None):
            return scale * (q @ (c / (lam + s2)))

        def rss_fast(s2):
            return float(yty - np.sum(c * c * (lam + 2.0 * s2) / (lam + s2) ** 2))
    else:
        known = start is not None and start.delta is not None and len(start.delta) == n_cp and np.isfinite(start.delta).all()
        state = {"delta": start.delta.copy() if known else np.zeros(n_cp)}
        h_rr0 = xtx[np.ix_(smooth, smooth)]
        h_rd = xtx[np.ix_(smooth, np.arange(2, 2 + n_cp))]
        h_dd = xtx[cp, cp]

        def theta_for(s2, delta0=None):
            a = h_rr0 + s2 * np.diag(d[smooth])
            a_inv_b = np.linalg.solve(a, xty[smooth])
            a_inv_h = np.linalg.solve(a, h_rd)
            qm = h_dd - h_rd.T @ a_inv_h
            qm = 0.5 * (qm + qm.T)
            r = xty[cp] - h_rd.T @ a_inv_b
            start = state["delta"] if delta0 is None else delta0
            delta = _lasso(qm, r, s2 / config.CHANGEPOINT_PRIOR_SCALE, start)
            state["delta"] = delta
            theta = np.zeros(p)
            theta[cp] = delta
            theta[smooth] = a_inv_b - a_inv_h @ delta
            return theta

        def rss_fast(s2):
            return rss_of(theta_for(s2))

    return _sigma_search(n, yty, theta_for, rss_fast, rss_of, fixed_sigma, start)


def _sigma_search(n: int, yty: float, theta_for, rss_fast, rss_of,
                  fixed_sigma: float | None, start: Start | None = None) -> tuple[np.ndarray, float, float]:
    """Solve ``s = f(RSS(s))`` for ``s = sigma^2`` (or use the fixed sigma); returns theta, sigma, RSS.

    A known sigma is improved step by step; the whole range is searched only if that leads nowhere.
    """
    start = start or Start()
    if fixed_sigma is not None:
        theta = theta_for(fixed_sigma ** 2)
        return theta, fixed_sigma, rss_of(theta)

    def g(s2):
        start.steps += 1
        return sigma_update(n, rss_fast(s2)) - s2

    lo, hi = config.SIGMA_FLOOR ** 2, max(sigma_update(n, yty), config.SIGMA_FLOOR ** 2)
    s2 = None if start.sigma is None else _secant(g, start.sigma ** 2, lo, hi)
    if s2 is not None:
        theta = theta_for(s2)
        return theta, math.sqrt(s2), rss_of(theta)
    g_lo = g(lo)
    if g_lo <= 0.0:
        s2 = lo
    else:
        g_hi = g(hi)
        s2 = hi if g_hi >= 0.0 else _illinois(g, lo, hi, g_lo, g_hi)
    theta = theta_for(s2)
    return theta, math.sqrt(s2), rss_of(theta)


def solve_map_dual(x: np.ndarray, ys: np.ndarray, fixed_sigma: float | None,
                   start: Start | None = None) -> tuple[np.ndarray, float, float]:
    """The same posterior mode as ``solve_map`` without changepoints, for fewer rows than parameters.

    With ``D`` the inverse prior variances, ``theta = D^-1 X' (X D^-1 X' + s I)^-1 y``
    (Woodbury), so the eigen-decomposition is of an n x n matrix rather than
    p x p, and the residual is ``s (K + s I)^-1 y`` with ``K = X D^-1 X'``.
    """
    n, p = x.shape
    d = prior_diagonal(0, p - 2)
    xs = x / np.sqrt(d)[None, :]
    lam, u = np.linalg.eigh(xs @ xs.T)
    lam = np.maximum(lam, 0.0)
    c = u.T @ ys
    yty = float(ys @ ys)

    def theta_for(s2, _delta0=None):
        return (x.T @ (u @ (c / (lam + s2)))) / d

    def rss_fast(s2):
        return float(np.sum((s2 * c / (lam + s2)) ** 2))

    def rss_of(theta):
        r = ys - x @ theta
        return float(r @ r)

    return _sigma_search(n, yty, theta_for, rss_fast, rss_of, fixed_sigma, start)


MODEL_FIELDS = [
    T.StructField("status", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("k", T.DoubleType()), T.StructField("m", T.DoubleType()),
    T.StructField("sigma_obs", T.DoubleType()), T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("fit_rmse", T.DoubleType()),
    T.StructField("yhat_next", T.DoubleType()), T.StructField("steps", T.IntegerType()),
]


def solve_one(row, xtx: np.ndarray, xty: np.ndarray, yty: float, n: int,
              fixed_sigma: float | None, next_seconds: float) -> dict:
    p = len(xty)
    xtx = xtx.reshape(p, p)
    cps = np.asarray(row["cps"] if row["cps"] is not None else [], dtype=np.float64)
    start = Start.of(row)
    theta, sigma, rss = solve_map(xtx, xty, yty, n, len(cps), fixed_sigma, start)
    return finish_one(row, theta, sigma, rss, n, next_seconds, start.steps)


def finish_one(row, theta: np.ndarray, sigma: float, rss: float, n: int, next_seconds: float, steps: int) -> dict:
    """Model row fields from a solved parameter vector."""
    cps = np.asarray(row["cps"] if row["cps"] is not None else [], dtype=np.float64)
    n_cp = len(cps)
    ys = float(row["y_scale"])
    span = float(row["span_us"])
    t_next = 1.0 + next_seconds * 1e6 / span
    days_next = (float(row["start_us"]) + span + next_seconds * 1e6) / US_PER_DAY
    flags = (bool(row["yearly"]), bool(row["weekly"]), bool(row["daily"]))
    x_next = np.array([t_next, 1.0] + [max(t_next - c, 0.0) for c in cps] + fourier_row(days_next, flags))
    return {
        "status": OK, "n": n, "k": float(theta[0]), "m": float(theta[1]), "sigma_obs": sigma,
        "delta": theta[2:2 + n_cp].tolist(), "beta": theta[2 + n_cp:].tolist(),
        "fit_rmse": ys * math.sqrt(max(rss, 0.0) / n), "yhat_next": float(x_next @ theta) * ys,
        "steps": steps,
    }


# Name of a model setting: its seasonalities (None: those chosen for the series), and whether its trend changes.
Settings = dict[str, tuple[tuple[bool, bool, bool] | None, bool]]


def of_setting(meta: dict, xtx: np.ndarray, xty: np.ndarray, flags: tuple[bool, bool, bool] | None, bent: bool) -> tuple[dict, np.ndarray, np.ndarray]:
    """The part of a series' sums, made with all terms, that belongs to a model with some of them."""
    n_cp = len(meta["cps"])
    flags = flags or tuple(bool(meta[c]) for c in CHOSEN.values())
    terms = np.r_[0:2 + n_cp * bent, 2 + n_cp + fourier_columns(flags)]
    own = meta | dict(zip(CHOSEN, flags)) | {"cps": meta["cps"] if bent else []}
    return own, xtx.reshape(len(xty), -1)[np.ix_(terms, terms)], xty[terms]


def _solve_fn(keys: list[str], fixed_sigma: float | None, next_seconds: float, settings: Settings | None = None):
    names = [f.name for f in MODEL_FIELDS]

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, meta, xtx, xty, yty, n in series_sums(batches, keys):
            if settings is None:
                out = solve_one(meta, xtx, xty, yty, int(n), fixed_sigma, next_seconds)
                yield pd.DataFrame([[*key, *(out[c] for c in names)]], columns=keys + names)
                continue
            found = {name: solve_one(*of_setting(meta, xtx, xty, *which), yty, int(n), fixed_sigma, next_seconds) for name, which in settings.items()}
            yield pd.DataFrame([[*key, name, *(out[c] for c in names)] for name, out in found.items()], columns=[*keys, "setting", *names])
    return fn


def changepoint_positions(ds_us: np.ndarray, requested: int | None) -> np.ndarray:
    """The changepoints of ``changepoint_times`` on the scaled axis, for one series whose times ascend."""
    h = len(ds_us) * 4 // 5
    count = max(0, min(requested or 0, h - 1))
    ranks = np.zeros(count, np.int64)
    for j in range(count):
        q, r = divmod((j + 1) * (h - 1), count)
        ranks[j] = q + (2 * r > count or (2 * r == count and q % 2 == 1))
    return (ds_us[ranks] - ds_us[0]) / float(ds_us[-1] - ds_us[0])


def solve_short(spec: dict, ds_us: np.ndarray, y: np.ndarray, fourier_all: np.ndarray,
                fixed_sigma: float | None, next_seconds: float) -> dict:
    """The model of one series from its rows, whose times ascend."""
    found = {"status": TOO_FEW, "n": len(ds_us), "start_us": int(ds_us[0]), "last_us": int(ds_us[-1])}
    if ds_us[0] == ds_us[-1]:
        return found
    cps = changepoint_positions(ds_us, spec["n_changepoints"])
    meta = spec | {"start_us": found["start_us"], "span_us": float(ds_us[-1] - ds_us[0]), "y_scale": float(np.abs(y).max()) or 1.0, "cps": cps}
    x, ys = series_design(meta, ds_us.astype(np.float64), y, fourier_all)
    if not len(cps) and x.shape[0] < x.shape[1]:
        start = Start.of(meta)
        theta, sigma, rss = solve_map_dual(x, ys, fixed_sigma, start)
        solved = finish_one(meta, theta, sigma, rss, len(ys), next_seconds, start.steps)
    else:
        solved = solve_one(meta, x.T @ x, x.T @ ys, float(ys @ ys), len(ys), fixed_sigma, next_seconds)
    return found | solved | {"y_scale": meta["y_scale"], "changepoints_t": cps.tolist()}


SHORT_FIELDS = MODEL_FIELDS + [
    T.StructField("start_us", T.LongType()), T.StructField("last_us", T.LongType()), T.StructField("y_scale", T.DoubleType()),
    T.StructField("changepoints_t", T.ArrayType(T.DoubleType())),
]
ARROW_TYPES = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
               T.ArrayType(T.DoubleType()): pa.list_(pa.float64())}


def _solve_short_fn(keys: list[str], fixed_sigma: float | None, next_seconds: float):
    """Solver over gathered series, a few at a time."""
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(k) for k in keys] + [(f.name, ARROW_TYPES[f.dataType]) for f in SHORT_FIELDS])
            for at in range(0, batch.num_rows, HELD_SERIES):
                held = batch.slice(at, HELD_SERIES)
                ends = np.cumsum(held.column("ds_us").value_lengths().to_numpy(zero_copy_only=False))
                ds_us, y = (held.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ds_us", "y"))
                fourier_all = fourier_matrix(ds_us / US_PER_DAY, ALL_ON)
                rows = []
                for spec, begin, end in zip(held.drop_columns(["ds_us", "y"]).to_pylist(), [0, *ends], ends):
                    one = slice(begin, end)
                    rows.append({k: spec[k] for k in keys} | solve_short(spec, ds_us[one], y[one], fourier_all[one], fixed_sigma, next_seconds))
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return fn


# ---------------------------------------------------------------- public API

def partial_sums(points: DataFrame, meta: DataFrame, keys: list[str]) -> DataFrame:
    """Sums for the normal equations of each series, sorted by series for ``series_sums``.

    ``points`` has the keys, ``ds`` and ``y``; ``meta`` has one row per series with
    its number of rows ``n`` and the fields of its model (``META_NAMES``).
    """
    spark = points.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.ceil(F.col("n") / F.lit(PIECE_ROWS)).cast("int")
    # Few series can be that long, so every task knows them.
    long = F.broadcast(meta.where(F.col("n") > PIECE_ROWS).select(*keys, pieces.alias("_pieces")))
    rows = points.select(*keys, time.ntz_micros(F.col("ds")).alias("ds_us"), "y").join(long, keys, "left").select(
        *keys, "ds_us", "y", F.coalesce(F.pmod(F.xxhash64("ds_us", "y"), F.col("_pieces")), F.lit(0)).cast("int").alias("_piece"))
    specs = meta.select(*keys, *row_fields(), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_piece"))
    # An explicit partition count keeps the adaptive planner from packing
    # these CPU-heavy Python stages into a single task.
    at = [*keys, "_piece"]
    rows = rows.repartition(parts, *at).join(specs.hint("merge"), at).sortWithinPartitions(*at).select(*keys, "ds_us", "y", *META_NAMES)
    partials = rows.mapInArrow(_partial_gram_fn(keys), _partial_schema([f for f in rows.schema.fields if f.name in keys]))
    return partials.repartition(parts, *keys).sortWithinPartitions(*keys)


def times_and_loads(ds_us: str, y: str) -> list[Column]:
    """Aggregates that gather the rows of a series as two lists in order of time; rows without a load are left out."""
    rows = F.array_sort(F.collect_list(F.when(F.col(y).isNotNull(), F.struct(F.col(ds_us).alias("ds_us"), F.col(y).alias("y")))))
    return [rows["ds_us"].alias("ds_us"), rows["y"].alias("y")]


def gather_series(points: DataFrame, keys: list[str]) -> DataFrame:
    """One row per short series of ``points`` (keys + ds, y): its times in microseconds and its loads, as lists."""
    rows = points.where(F.col("ds").isNotNull() & F.col("y").isNotNull()).select(*keys, time.ntz_micros(F.col("ds")).alias("ds_us"), "y")
    return spread.dealt(rows, keys).groupBy(*keys).agg(*times_and_loads("ds_us", "y"))


def fit_gathered(series: DataFrame, keys: list[str], spec: DataFrame, fixed_sigma: float | None = None,
                 next_seconds: float = config.STEP_SECONDS) -> DataFrame:
    """``fit_series`` for series that are gathered already: each is fitted where it is.

    ``spec`` may have some of the keys only, such as one row for all series of a host.
    """
    ship_package(series.sparkSession)
    on = [k for k in keys if k in spec.columns]
    starts = [F.col(c) if c in spec.columns else F.lit(None).cast(kind).alias(c) for c, kind in (("start_sigma", "double"), ("start_delta", "array<double>"))]
    asked = copies.sized(spec.select(*on, "yearly", "weekly", "daily", "n_changepoints", *starts))
    rows = series.select(*keys, "ds_us", "y").join(asked, on)
    solved = rows.mapInArrow(_solve_short_fn(keys, fixed_sigma, next_seconds),
                             T.StructType([f for f in series.schema.fields if f.name in keys] + SHORT_FIELDS))
    return solved.select(
        *keys, "status", "n", time.micros_to_ntz(F.col("start_us")).alias("start"), time.micros_to_ntz(F.col("last_us")).alias("last_ds"),
        "y_scale", "k", "m", "sigma_obs", "delta", "beta", "fit_rmse", "yhat_next", "steps", "changepoints_t")


def fit_series(points: DataFrame, keys: list[str], spec: DataFrame | None = None, *,
               fixed_sigma: float | None = None, changepoints=0,
               seasonalities: tuple[bool, bool, bool] = (True, True, True),
               next_seconds: float = config.STEP_SECONDS, short_series: bool = False,
               settings: Settings | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Fit one model per series of ``points`` (keys + ds, y; null rows dropped).

    ``spec`` optionally gives per-series ``yearly``, ``weekly``, ``daily`` and
    ``n_changepoints`` (requested); otherwise ``seasonalities`` and
    ``changepoints`` apply to all.  It may also hold ``start_sigma`` and
    ``start_delta``, where the searches for the best fit begin.  ``short_series``
    says that each series fits into a worker, so that all are fitted from their rows.  Series with fewer than two distinct times
    get status ``too_few_points`` and null parameters.

    ``settings`` asks for several models of each series, told apart by a column
    ``setting``.  They are solved from the same sums, so all seasonalities must be
    on; ``chosen`` has each series' own ``yearly``, ``weekly`` and ``daily``.

    Returns keys, status, n, start, last_ds, y_scale, k, m, sigma_obs, delta,
    beta, fit_rmse, yhat_next, steps (of the search for sigma) and changepoints_t.
    """
    if short_series:
        series = gather_series(points, keys)
        if spec is None:
            spec = series.select(*keys, *[F.lit(v).alias(name) for v, name in zip(seasonalities, ("yearly", "weekly", "daily"))],
                                 F.lit(int(changepoints)).alias("n_changepoints"))
        return fit_gathered(series, keys, spec, fixed_sigma, next_seconds)
    pts = points.where(F.col("ds").isNotNull() & F.col("y").isNotNull()).select(*keys, "ds", "y")
    stats = series_stats(pts, keys)
    if spec is not None:
        starts = [c for c in ("start_sigma", "start_delta") if c in spec.columns]
        stats = stats.join(spec.select(*keys, "yearly", "weekly", "daily", "n_changepoints", *starts), keys)
        requested = F.col("n_changepoints")
    else:
        stats = stats.select("*", *[F.lit(v).alias(name) for v, name in zip(seasonalities, ("yearly", "weekly", "daily"))],
                             F.lit(int(changepoints)).alias("n_changepoints"))
        requested = F.col("n_changepoints")
    for field in META_FIELDS[-2:]:
        if field.name not in stats.columns:
            stats = stats.withColumn(field.name, F.lit(None).cast(field.dataType))
    fittable = stats.where(F.col("last_ds") > F.col("start"))
    if spec is None and not changepoints:
        placed = fittable.withColumn("_cp", F.lit(None).cast("array<struct<j:int,t:double>>"))
    else:
        cp = changepoint_times(pts, fittable, keys, requested)
        placed = fittable.join(cp.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("j", "t"))).alias("_cp")), keys, "left")
    meta = placed.select(
        *keys, "n", "start", "last_ds", "y_scale", "yearly", "weekly", "daily", "start_sigma", "start_delta",
        time.ntz_micros(F.col("start")).alias("start_us"),
        (time.ntz_micros(F.col("last_ds")) - time.ntz_micros(F.col("start"))).cast("double").alias("span_us"),
        F.coalesce(F.transform("_cp", lambda x: x["t"]), F.array().cast("array<double>")).alias("cps"))
    solve_schema = T.StructType([f for f in pts.schema.fields if f.name in keys] + MODEL_FIELDS)
    checkpoint_root(points.sparkSession)
    meta = meta.checkpoint()  # a row per series, read by several steps
    sums = partial_sums(pts, meta, keys)
    if settings:
        sums = sums.join(copies.sized(chosen.select(*keys, *[F.col(c).alias(name) for c, name in CHOSEN.items()])), keys)
        solve_schema = T.StructType([*solve_schema.fields[:len(keys)], T.StructField("setting", T.StringType()), *MODEL_FIELDS])
    solved = sums.mapInPandas(_solve_fn(keys, fixed_sigma, next_seconds, settings), solve_schema)
    which = ["setting"] if settings else []
    fitted = meta.join(solved.drop("n"), keys).select(
        *keys, *which, "status", "n", "start", "last_ds", "y_scale", "k", "m", "sigma_obs", "delta", "beta",
        "fit_rmse", "yhat_next", "steps", F.slice("cps", F.lit(1), F.size("delta")).alias("changepoints_t"))
    unfit = stats.where(~(F.col("last_ds") > F.col("start"))).select(
        *keys, *[F.lit(None).cast("string").alias(c) for c in which], F.lit(TOO_FEW).alias("status"), "n", "start", "last_ds", F.lit(None).cast("double").alias("y_scale"),
        *[F.lit(None).cast("double").alias(c) for c in ("k", "m", "sigma_obs")],
        *[F.lit(None).cast("array<double>").alias(c) for c in ("delta", "beta")],
        *[F.lit(None).cast("double").alias(c) for c in ("fit_rmse", "yhat_next")], F.lit(None).cast("int").alias("steps"),
        F.lit(None).cast("array<double>").alias("changepoints_t"))
    return fitted.unionByName(unfit)
