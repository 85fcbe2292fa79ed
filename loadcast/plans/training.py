"""Model training jobs: fit one model per host from its history, in parallel.

All fits share ``loadcast.operators.fit.fit_series``; the jobs differ in which
rows they fit, the seasonalities and changepoints they ask for, and whether
the noise scale is fixed or estimated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast import config
from loadcast.functions import time
from loadcast.operators import copies, fit
from loadcast.operators import forecast as fc
from loadcast.operators import models as mdl
from loadcast.operators import points as pts
from loadcast.operators import shared, stores
from loadcast.plans.cycles import Replay
from loadcast.operators import cycles as cyc
from loadcast.session import checkpoint_root, new_work_dir
from loadcast.sources import history as hist
from loadcast.sources.tables import read_table

MODEL_COLUMNS = ["ip", "status", "n", "start", "last_ds", "y_scale", "k", "m", "sigma_obs", "delta", "beta",
                 "fit_rmse", "yhat_next"]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.history_points(read_table(spark, data_dir, "history_lines"))


def _whole_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imported history and all streamed points together, repeats included."""
    streamed = pts.valued_points(read_table(spark, data_dir, "envelopes"))
    return _history(spark, data_dir).unionByName(streamed.select("ip", F.col("time_stamp").alias("ds"), F.col("metric").alias("y")))


def fit_per_series_fixed_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's history fitted with sigma fixed at 0.2 and no changepoints (a ridge regression)."""
    return fit.fit_series(_history(spark, data_dir), ["ip"], fixed_sigma=config.FIXED_SIGMA).select(*MODEL_COLUMNS)


def offline_training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Fit and store one model per host from its whole history (sigma estimated, no changepoints).

    Each fitted host gets a new version in the models table (stage offline);
    earlier versions stay readable.  Hosts that cannot be fitted are reported
    with their status and are not stored.
    """
    root = out_dir or new_work_dir(spark, "offline_training")
    version = run_time or dt.datetime.now(dt.timezone.utc)
    fitted = fit.fit_series(_history(spark, data_dir), ["ip"]).select(*MODEL_COLUMNS, "changepoints_t")
    path = f"{root}/models"
    checkpoint_root(spark)
    fitted = fitted.checkpoint()  # stored and returned, fitted once
    stores.publish_models(spark, fitted.where(F.col("status") == fit.OK), path, "offline", version)
    return fitted.select(*MODEL_COLUMNS)


def train_on_histories(spark: SparkSession, imported: DataFrame, streamed: DataFrame, models_path: str,
                       run_time: dt.datetime | None = None) -> DataFrame:
    """Fit and store one offline model per host from two history tables together, repeats included.

    Every host of either table is reported; only fitted models are stored, so
    a host that cannot be fitted keeps its earlier one.
    """
    checkpoint_root(spark)
    rows = imported.select("ip", "ds", "y", F.lit(False).alias("streamed")).unionByName(
        streamed.select("ip", "ds", "y", F.lit(True).alias("streamed")))
    used = F.col("ds").isNotNull() & F.col("y").isNotNull()
    counts = rows.groupBy("ip").agg(F.count(F.when(used, 1)).alias("n"),
                                    F.count(F.when(used & F.col("streamed"), 1)).alias("n_streamed"))
    fitted = fit.fit_series(rows, ["ip"]).where(F.col("status") == fit.OK).checkpoint()  # stored and returned
    stores.publish_models(spark, fitted, models_path, "offline", run_time or dt.datetime.now(dt.timezone.utc))
    return counts.join(fitted.drop("n"), "ip", "left").select(
        "ip", F.coalesce("status", F.lit(fit.TOO_FEW)).alias("status"), "n", "n_streamed",
        *[c for c in MODEL_COLUMNS if c not in ("ip", "status", "n")])


def fit_with_changepoints(spark: SparkSession, data_dir: str, requested: int = config.DEFAULT_CHANGEPOINTS) -> DataFrame:
    """Every host's history with a 25-changepoint piecewise-linear trend under a Laplace prior."""
    return fit.fit_series(_history(spark, data_dir), ["ip"], changepoints=requested).select(
        *MODEL_COLUMNS, "changepoints_t")


def changepoint_locations(spark: SparkSession, data_dir: str, requested: int = config.DEFAULT_CHANGEPOINTS) -> DataFrame:
    """Each host's changepoints, evenly over the first 80% of its sorted history rows."""
    points = _history(spark, data_dir)
    stats = fit.series_stats(points, ["ip"])
    return fit.changepoint_times(points, stats, ["ip"], requested)


def auto_seasonality(points: DataFrame, keys: list[str]) -> DataFrame:
    """Which seasonalities an automatic model switches on, from each series' span and spacing.

    The smallest gap between consecutive distinct times is found without
    ordering a whole series: each distinct time looks up the next one inside
    its day block, and block boundaries are stitched with the block extremes.
    """
    stats = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"), F.min("ds").alias("_first"),
                                      F.max("ds").alias("_last"))
    times = points.select(*keys, "ds").distinct().withColumn("_us", time.ntz_micros(F.col("ds")))
    times = times.withColumn("_blk", F.floor(F.col("_us") / F.lit(86_400_000_000)))
    w = Window.partitionBy(*keys, "_blk").orderBy("_us")
    gaps_in = times.select(*keys, (F.col("_us") - F.lag("_us").over(w)).alias("_gap"))
    ends = times.groupBy(*keys, "_blk").agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    gaps_across = ends.select(*keys, (F.col("_lo") - F.lag("_hi").over(wb)).alias("_gap"))
    min_gap = gaps_in.unionByName(gaps_across).where(F.col("_gap") > 0).groupBy(*keys).agg(F.min("_gap").alias("_g"))
    out = stats.join(min_gap, keys, "left")
    span_days = (time.ntz_micros(F.col("_last")) - time.ntz_micros(F.col("_first"))) / F.lit(86_400_000_000.0)
    gap_s = F.floor(F.col("_g") / F.lit(1_000_000)).cast("long")
    gap_days = F.col("_g") / F.lit(86_400_000_000.0)
    return out.select(
        *keys, "n_points", span_days.alias("span_days"), gap_s.alias("min_gap_s"),
        (span_days >= config.AUTO_YEARLY_MIN_SPAN_DAYS).alias("yearly"),
        ((span_days >= config.AUTO_WEEKLY_MIN_SPAN_DAYS) & F.coalesce(gap_days < config.AUTO_WEEKLY_MAX_GAP_DAYS, F.lit(False))).alias("weekly"),
        ((span_days >= config.AUTO_DAILY_MIN_SPAN_DAYS) & F.coalesce(gap_days < config.AUTO_DAILY_MAX_GAP_DAYS, F.lit(False))).alias("daily"))


def auto_seasonality_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: span, smallest gap and the seasonalities an automatic model would use."""
    return auto_seasonality(_history(spark, data_dir), ["ip"])


def predict_fitted(fitted: DataFrame, periods: int, step_seconds: int, flags: DataFrame | None = None) -> DataFrame:
    """Forecast fitted models forward from their last training time."""
    models = fitted.where(F.col("status") == fit.OK)
    if flags is not None:
        models = models.join(flags, "ip")
    models = models.select(
        "*", F.col("start").alias("history_start"), F.col("last_ds").alias("history_end"),
        F.lit(True).alias("beta_ok"))
    if flags is None:
        models = models.select("*", *[F.lit(True).alias(f"{n}_seasonality") for n in ("yearly", "weekly", "daily")])
    return fc.forecast_models(models, periods, step_seconds)


def auto_seasonality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default models (automatic seasonalities, 25 changepoints) and a day of minute forecasts."""
    points = _history(spark, data_dir)
    choice = auto_seasonality(points, ["ip"]).select("ip", "yearly", "weekly", "daily",
                                                  F.lit(config.DEFAULT_CHANGEPOINTS).alias("n_changepoints"))
    fitted = fit.fit_series(points, ["ip"], spec=choice)
    flags = choice.select("ip", *[F.col(n).alias(f"{n}_seasonality") for n in ("yearly", "weekly", "daily")])
    return predict_fitted(fitted, 1440, 60, flags).select("ip", "ds", "yhat")


def backtest_holdout(spark: SparkSession, data_dir: str, holdout_seconds: int = 3600) -> DataFrame:
    """Hold out each host's last hour, fit on the rest, and score the held-out rows."""
    points = _history(spark, data_dir)
    last = points.groupBy("ip").agg(F.max("ds").alias("_last"))
    cut = F.timestamp_add("SECOND", F.lit(-holdout_seconds), F.col("_last"))
    marked = points.join(last, "ip").withColumn("_test", F.col("ds") > cut)
    train = marked.where(~F.col("_test")).select("ip", "ds", "y")
    test = marked.where(F.col("_test")).select("ip", "ds", "y")
    fitted = fit.fit_series(train, ["ip"]).where(F.col("status") == fit.OK)
    models = fitted.select("ip", "n", F.col("start").alias("history_start"), F.col("last_ds").alias("history_end"),
                           "k", "m", "delta", "beta", "changepoints_t", "y_scale",
                           *[F.lit(True).alias(f"{n}_seasonality") for n in ("yearly", "weekly", "daily")])
    scored = fc.predict(test.join(models, "ip"), F.lit(True))
    err = F.col("y") - F.col("yhat")
    return scored.groupBy("ip").agg(
        F.first("n").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))


def promote_better_models(spark: SparkSession, history: DataFrame, current: DataFrame, models_path: str,
                          holdout_seconds: int = 3600, run_time: dt.datetime | None = None) -> DataFrame:
    """Retrain every host, and store the new offline model only where it forecasts the host's last hour better.

    Both models are scored on that hour; the new one is fitted on the rows before
    it for the comparison, and on all rows once it has won.  A host without a
    usable current model takes any new one.  Rows without time or load count for
    nothing, but their host is reported.  Replaced versions stay readable.
    """
    checkpoint_root(spark)
    history = history.checkpoint()  # read for the last times, fitted twice and scored
    used = F.col("ds").isNotNull() & F.col("y").isNotNull()
    last = history.groupBy("ip").agg(F.max(F.when(used, F.col("ds"))).alias("last_ds")).checkpoint()  # a row per host
    cut = F.timestamp_add("SECOND", F.lit(-holdout_seconds), F.col("last_ds"))
    rows = history.where(used).join(last, "ip").select("ip", "ds", "y", (F.col("ds") > cut).alias("held_out"))
    test = rows.where("held_out").select("ip", "ds", "y")

    fitted = fit.fit_series(rows.where("NOT held_out"), ["ip"]).where(F.col("status") == fit.OK)
    flags = [f"{s}_seasonality" for s, _, _ in config.SEASONALITIES]
    columns = ["ip", "history_start", "history_end", "k", "m", "delta", "beta", "changepoints_t", "y_scale", "beta_ok", *flags]
    new = fitted.select("*", F.col("start").alias("history_start"), F.col("last_ds").alias("history_end"), F.lit(True).alias("beta_ok"),
                        *[F.lit(True).alias(f) for f in flags])
    both = new.select(*columns, F.lit(True).alias("new")).unionByName(current.select(*columns, F.lit(False).alias("new")))
    error = F.col("y") - F.col("yhat")
    scored = fc.predict_prepared(test.join(fc.prepare_models(both, F.col("beta_ok")), "ip"))
    errors = scored.groupBy("ip").agg(*[F.sqrt(F.avg(F.when(side, error * error))).alias(name)
                                        for side, name in ((~F.col("new"), "rmse_old"), (F.col("new"), "rmse_new"))])
    finite = [F.when(F.col(c) < float("inf"), F.col(c)).alias(c) for c in ("rmse_old", "rmse_new")]
    better = F.col("rmse_new").isNotNull() & (F.col("rmse_old").isNull() | (F.col("rmse_old") > F.col("rmse_new")))
    report = (last.join(test.groupBy("ip").agg(F.count(F.lit(1)).alias("n_test")), "ip", "left")
              .join(errors.select("ip", *finite), "ip", "left").join(current.select("ip", "history_end"), "ip", "left")
              .withColumn("promoted", better).checkpoint())  # decides what is stored, and is returned

    chosen = rows.join(report.where("promoted").select("ip"), "ip", "left_semi")
    stores.publish_models(spark, fit.fit_series(chosen, ["ip"]).where(F.col("status") == fit.OK), models_path, "offline",
                          run_time or dt.datetime.now(dt.timezone.utc))
    return report.select("ip", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "rmse_old", "rmse_new", "promoted",
                         F.when(F.col("promoted"), F.col("last_ds")).otherwise(F.col("history_end")).alias("model_end"))


def model_promotion_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain every host on its imported and streamed history, and promote the models that forecast better."""
    imported = hist.parse_history_lines(read_table(spark, data_dir, "history_lines")).select("ip", "ds", "y")
    streamed = pts.keyed_points(read_table(spark, data_dir, "envelopes")).select("ip", F.col("time_stamp").alias("ds"), F.col("metric").alias("y"))
    current = mdl.current_offline_models(read_table(spark, data_dir, "model_snapshots"))
    root = out_dir or new_work_dir(spark, "model_promotion")
    return promote_better_models(spark, imported.unionByName(streamed), current, f"{root}/models")


def model_settings_choice(spark: SparkSession, data_dir: str, holdout_seconds: int = 3600) -> DataFrame:
    """Score three model settings per host on its last hour, fitted on the rest, and mark the best.

    ``offline`` has all seasonalities and no changepoints, ``online`` 25
    changepoints, ``auto`` as many with the seasonalities that the fitted rows
    support.  Of settings within a thousandth of the lowest error, the first wins.
    """
    checkpoint_root(spark)
    rows = _whole_history(spark, data_dir).checkpoint()  # feeds the fits and the scoring
    last = rows.groupBy("ip").agg(F.max("ds").alias("_last"))
    marked = rows.join(last, "ip").withColumn("_test", F.col("ds") > F.timestamp_add("SECOND", F.lit(-holdout_seconds), F.col("_last")))
    train, test = (marked.where(part).select("ip", "ds", "y") for part in (~F.col("_test"), F.col("_test")))

    def setting(rank: int, name: str, flags: list, changepoints: int):
        return F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("setting"), F.lit(changepoints).alias("n_changepoints"),
                        *[flag.alias(s) for flag, s in zip(flags, ("yearly", "weekly", "daily"))])

    on, chosen = [F.lit(True)] * 3, [F.coalesce(F.col(s), F.lit(False)) for s in ("yearly", "weekly", "daily")]
    spec = auto_seasonality(train, ["ip"]).select("ip", F.inline(F.array(
        setting(1, "offline", on, 0), setting(2, "online", on, config.DEFAULT_CHANGEPOINTS),
        setting(3, "auto", chosen, config.DEFAULT_CHANGEPOINTS)))).checkpoint()
    # The settings differ in the terms of the model only, so the rows are added up once for all three.
    fitted = fit.fit_series(train, ["ip"], changepoints=config.DEFAULT_CHANGEPOINTS, chosen=spec.where("setting = 'auto'"), settings={
        "offline": (fit.ALL_ON, False), "online": (fit.ALL_ON, True), "auto": (None, True)}).where(F.col("status") == fit.OK)
    models = fitted.join(spec, ["ip", "setting"]).select(
        "ip", "setting", "rank", "n", F.col("start").alias("history_start"), F.col("last_ds").alias("history_end"),
        "k", "m", "delta", "beta", "changepoints_t", "y_scale", *[F.col(s).alias(f"{s}_seasonality") for s in ("yearly", "weekly", "daily")])
    error = F.col("y") - F.col("yhat")
    scores = fc.predict_prepared(test.join(fc.prepare_models(models, F.lit(True)), "ip")).groupBy("ip", "setting", "rank").agg(
        F.first("n").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"))
    host = Window.partitionBy("ip")
    good = scores.withColumn("_good", F.col("rmse") <= F.min("rmse").over(host) * 1.001)
    return good.select("ip", "setting", "n_train", "n_test", "rmse",
                       (F.col("rank") == F.min(F.when(F.col("_good"), F.col("rank"))).over(host)).alias("best"))


def shared_pattern_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next hour of every host, also of those with hardly any history: the seasonal pattern is the whole fleet's."""
    checkpoint_root(spark)
    models = shared.fit_shared_pattern(_whole_history(spark, data_dir).checkpoint())  # read for the spans and for the sums
    return fc.forecast_models(models, config.ONLINE_PERIODS, start_col="last_ds").select("ip", "ds", "yhat")


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each host on every closed retrain cycle's training set, with its stored model's settings and from its parameters.

    The result depends on the training set and those settings alone: the stored
    parameters are where the search for the best fit starts.  Hosts without a
    current offline model get ``no_model``.

    The training sets come out of the whole replay (decoding, watermarks,
    windows, cycles) and feed several branches of the fit, so they are
    checkpointed once to the shared checkpoint folder instead of recomputed.
    """
    checkpoint_root(spark)
    r = Replay(spark, data_dir)
    sets = cyc.training_sets(r.on_time(), r.cycle_map()).checkpoint()
    return refit_cycles(fit.gather_series(sets, ["ip", "cycle"]), mdl.current_offline_models(read_table(spark, data_dir, "model_snapshots")))


def refit_settings(offline: DataFrame) -> DataFrame:
    """What a refit takes from the stored model of a host: its settings, and where to start."""
    return offline.select("ip", *[F.col(f"{s}_seasonality").alias(s) for s in ("yearly", "weekly", "daily")], "n_changepoints",
                          F.col("sigma_obs").alias("start_sigma"), F.col("delta").alias("start_delta"))


def refit_cycles(series: DataFrame, offline: DataFrame) -> DataFrame:
    """Fit the gathered training set of every cycle (``ip``, ``cycle``, ``ds_us``, ``y``) from the offline model of its host."""
    known = refit_settings(offline).where(F.col("n_changepoints").isNotNull())
    fitted = fit.fit_gathered(series, ["ip", "cycle"], known)
    out_cols = ["ip", "cycle", "status", "n", "sigma_obs", "fit_rmse", "yhat_next", "k", "m", "beta", "delta"]
    no_model = series.join(copies.sized(known.select("ip")), "ip", "left_anti").select(
        "ip", "cycle", F.lit("no_model").alias("status"), F.size("ds_us").cast("long").alias("n"),
        *[F.lit(None).cast("double").alias(c) for c in ("sigma_obs", "fit_rmse", "yhat_next", "k", "m")],
        *[F.lit(None).cast("array<double>").alias(c) for c in ("beta", "delta")])
    return fitted.select(*out_cols).unionByName(no_model.select(*out_cols))
