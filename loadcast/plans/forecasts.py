"""Forecasting jobs that score stored models, and the forecast store.

Predictions are native column arithmetic on model rows joined with their
times, so they run inside generated code; a host's horizon is produced by
``explode(sequence(...))`` next to its model row, with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast import config
from loadcast.functions import seasonal, tables, time
from loadcast.operators import forecast as fc
from loadcast.operators import latest as lt
from loadcast.operators import models as mdl
from loadcast.operators import outlook
from loadcast.operators import points as pts
from loadcast.operators import stores
from loadcast.session import new_work_dir
from loadcast.sources import forecast_store as fstore
from loadcast.sources import history as hist
from loadcast.sources.tables import read_table

FORECAST_COLUMNS = ["ip", "ds", "trend", "yearly", "weekly", "daily", "yhat", "status"]


def _offline(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.current_offline_models(read_table(spark, data_dir, "model_snapshots"))


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 Fourier terms of every distinct history time."""
    parsed = hist.parse_history_lines(read_table(spark, data_dir, "history_lines"))
    times = parsed.where(F.col("ds").isNotNull()).select("ds").distinct()
    return times.select("ds", F.array(*seasonal.all_fourier_terms(time.ntz_days(F.col("ds")))).alias("features"))


def forecasts_with_bounds(offline: DataFrame, periods: int) -> DataFrame:
    return fc.with_intervals(fc.forecast_models(offline, periods))


def forecast_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next hour of every host from its current offline model, without refitting."""
    return fc.forecast_models(_offline(spark, data_dir), config.ONLINE_PERIODS).select(*FORECAST_COLUMNS)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour forecasts with 80% bounds, for usable models only."""
    rows = forecasts_with_bounds(_offline(spark, data_dir), config.ONLINE_PERIODS)
    return rows.where(F.col("status") == fc.OK).select("ip", "ds", "yhat", "yhat_lower", "yhat_upper")


def long_horizon_forecast(spark: SparkSession, data_dir: str, periods: int = config.OFFLINE_PERIODS) -> DataFrame:
    """The ten-day forecast (28,800 steps of 30 s) of every usable current offline model."""
    rows = forecasts_with_bounds(_offline(spark, data_dir), periods)
    return rows.where(F.col("status") == fc.OK).select("ip", "ds", "trend", "yhat", "yhat_lower", "yhat_upper")


def grid(offline: DataFrame, history_lines: DataFrame | None, periods: int) -> DataFrame:
    """Forecast times per model, optionally with the host's distinct history times (step 0)."""
    future = fc.horizon_times(offline, periods).select("ip", "ds", F.col("step").cast("int").alias("step"))
    if history_lines is None:
        return future
    parsed = hist.parse_history_lines(history_lines).where(F.col("ds").isNotNull())
    past = parsed.select("ip", "ds").distinct().join(offline.select("ip"), "ip", "left_semi")
    past = past.join(future.select("ip", "ds"), ["ip", "ds"], "left_anti").withColumn("step", F.lit(0))
    return future.unionByName(past)


def future_grid(spark: SparkSession, data_dir: str, periods: int = config.ONLINE_PERIODS,
                include_history: bool = False) -> DataFrame:
    """Each current offline model's forecast times, optionally with its host's history times."""
    history = read_table(spark, data_dir, "history_lines") if include_history else None
    return grid(_offline(spark, data_dir), history, periods)


def score_models(offline: DataFrame, history_lines: DataFrame, periods: int) -> DataFrame:
    times = grid(offline, history_lines, periods)
    rows = times.join(fc.prepare_models(offline, F.col("beta_ok")), "ip")
    scored = fc.with_intervals(fc.predict_prepared(rows))
    return scored.where(F.col("status") == fc.OK).select(
        "ip", "ds", (F.col("step") == 0).alias("is_history"), "trend", "yhat", "yhat_lower", "yhat_upper")


def score_stored_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Score every offline model over its history and the next hour, and publish it online.

    Each scored model is appended to the models table as the host's online model
    (one version per run) and the forecasts are written keyed by (ip, ds).
    """
    root = out_dir or new_work_dir(spark, "score_stored_models")
    snaps = read_table(spark, data_dir, "model_snapshots")
    offline = mdl.current_offline_models(snaps)
    version = run_time or dt.datetime.now(dt.timezone.utc)
    scored = score_models(offline, read_table(spark, data_dir, "history_lines"), config.ONLINE_PERIODS)
    batch = stores.batch_id_of(version)
    stores.write_forecast_batch(spark, scored, f"{root}/forecasts", batch)
    usable = offline.where(F.col("beta_ok") & (F.col("history_end") > F.col("history_start")))
    stores.publish_models(spark, usable, f"{root}/models", "online", version)
    return stores.read_forecasts(spark, f"{root}/forecasts").select(
        "ip", "ds", "is_history", "trend", "yhat", "yhat_lower", "yhat_upper")


def forecast_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fstore.parse_forecast_store(read_table(spark, data_dir, "forecast_store"))


def forecast_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Merge a batch of next-hour forecasts into the forecast store keyed by (ip, ds).

    The store is an append-only table of batches; the current entry of a key
    is the one from the latest batch holding it.  Writing a batch replaces only
    that batch's partition, so a replay changes nothing, and no entry is removed.
    """
    root = out_dir or new_work_dir(spark, "forecast_store")
    written = run_time or dt.datetime.now(dt.timezone.utc)
    existing = forecast_store_rows(spark, data_dir).select("ip", "ds", "yhat", "yhat_lower", "yhat_upper")
    stores.write_forecast_batch(spark, existing.withColumn("source", F.lit("existing")), f"{root}/forecasts", 0)
    new = forecasts_with_bounds(_offline(spark, data_dir), config.ONLINE_PERIODS).where(F.col("status") == fc.OK)
    new = new.select("ip", "ds", "yhat", "yhat_lower", "yhat_upper", F.lit("new").alias("source"))
    stores.write_forecast_batch(spark, new, f"{root}/forecasts", stores.batch_id_of(written))
    return stores.read_forecasts(spark, f"{root}/forecasts").select(
        "ip", "ds", "yhat", "yhat_lower", "yhat_upper", "source")


def forecast_store_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the versioned forecast table to one row per (ip, ds), that of its latest batch.

    Readers then skip all superseded batches; later batches are merged when
    reading, and by the next compaction.
    """
    root = out_dir or new_work_dir(spark, "forecast_compaction")
    batches = read_table(spark, data_dir, "forecast_batches")
    stores.compact_forecasts(spark, batches, root)
    return stores.read_compacted(spark, batches, root).select(
        "ip", "ds", "batch_id", "yhat", "yhat_lower", "yhat_upper", "written_at")


def export_rows(offline: DataFrame) -> DataFrame:
    rows = forecasts_with_bounds(offline, config.ONLINE_PERIODS).where(F.col("status") == fc.OK)
    ds_ms = time.ntz_epoch_millis_as_utc(F.col("ds"))
    doc = F.struct(ds_ms.alias("ds"), "trend", "yearly", "weekly", "daily", "yhat", "yhat_lower", "yhat_upper")
    return rows.select(
        "ip", time.format_ntz_seconds(F.col("ds")).alias("field"), ds_ms.cast("long").alias("ds_ms"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("value_json"))


def forecast_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts in the legacy store format: a time field and a JSON document per host."""
    return export_rows(_offline(spark, data_dir))


def forecast_hash_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, one map from time field to JSON document (the legacy hash shape).

    A host's map holds one horizon (120 entries), so the collected group is bounded.
    """
    rows = export_rows(_offline(spark, data_dir))
    return rows.groupBy("ip").agg(F.map_from_entries(F.collect_list(F.struct("field", "value_json"))).alias("entries")) \
        .select("ip", "entries", F.size("entries").cast("int").alias("n_entries"))


def peak_load_outlook(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How high each host's load may peak on each of the next ten days, from simulated futures of its current models."""
    return outlook.peak_quantiles(mdl.current_models(read_table(spark, data_dir, "model_snapshots")), ["ip", "stage"], seed=seed)


def top_forecast_hosts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the greatest forecast peak over the next hour."""
    rows = fc.forecast_models(_offline(spark, data_dir), config.ONLINE_PERIODS).where(F.col("status") == fc.OK)
    peaks = rows.groupBy("ip").agg(
        F.max("yhat").alias("peak_yhat"),
        F.max_by("ds", F.struct(F.col("yhat"), -time.ntz_micros(F.col("ds")))).alias("peak_ds"))
    top = peaks.orderBy(F.col("peak_yhat").desc(), F.col("ip").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("peak_yhat").desc(), F.col("ip").asc()))
    return top.select(rank.cast("int").alias("rank"), "ip", "peak_yhat", "peak_ds")


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = forecast_store_rows(spark, data_dir).where(F.col("yhat").isNotNull())
    actuals = lt.latest_values(pts.valued_points(read_table(spark, data_dir, "envelopes")))
    return forecasts.join(actuals.withColumnRenamed("time_stamp", "ds"), ["ip", "ds"])


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: error, bias and interval coverage of stored forecasts against arrived loads."""
    m = _matches(spark, data_dir)
    err = F.col("metric") - F.col("yhat")
    bounded = F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull()
    inside = bounded & (F.col("yhat_lower") <= F.col("metric")) & (F.col("metric") <= F.col("yhat_upper"))
    agg = m.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n_matched"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"),
        F.count(F.when(bounded, 1)).alias("n_bounded"), F.count(F.when(inside, 1)).alias("_inside"))
    return agg.select("ip", "n_matched", "mae", "bias", "n_bounded",
                      F.when(F.col("n_bounded") > 0, F.col("_inside") / F.col("n_bounded")).alias("coverage"))


def anomaly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived loads outside their stored forecast interval, with the direction."""
    m = _matches(spark, data_dir).where(F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull())
    direction = (F.when(F.col("metric") < F.col("yhat_lower"), "low")
                 .when(F.col("metric") > F.col("yhat_upper"), "high"))
    return m.select("ip", "ds", "metric", "yhat", "yhat_lower", "yhat_upper", direction.alias("direction")) \
        .where(F.col("direction").isNotNull())


def sql_forecast_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour after each host's last message, from SQL that joins the hosts with the table function ``forecast``."""
    tables.register_forecast(spark)
    points = pts.all_points(read_table(spark, data_dir, "envelopes"), dedup=False).where(F.col("ip").isNotNull())
    usable = fc.prepare_models(_offline(spark, data_dir), F.col("beta_ok")).where("_ok")
    fields = ["k", "m", "sigma_obs", "y_scale", "delta", "changepoints_t", "beta", *[f"{s}_seasonality" for s, _, _ in config.SEASONALITIES]]
    models = usable.select("ip", F.struct(*fields, F.col("_start_us").alias("start_us"), F.col("_span_us").alias("span_us")).alias("model"))
    hosts = points.groupBy("ip").agg(F.max("record_time").alias("last_seen")).join(models, "ip")
    return spark.sql(tables.FORECAST_SQL, hosts=hosts)
