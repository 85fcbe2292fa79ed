"""Model store jobs: resolve, import, inspect and compare stored models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import models as mdl
from loadcast.operators import points as pts
from loadcast.session import new_work_dir
from loadcast.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_snapshots")


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current offline and online model of every host, with shape checks."""
    return mdl.current_models(_snapshots(spark, data_dir))


def model_as_of(spark: SparkSession, data_dir: str, stage: str = "offline",
                instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For all hosts, the model of ``stage`` in force at ``instant``."""
    return mdl.models_as_of(_snapshots(spark, data_dir), stage, instant)


def model_store_import(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Migrate the legacy model store into a versioned models table.

    The table is partitioned by stage and version and written with dynamic
    partition overwrite, so importing the same store again replaces the same
    partitions and adds no rows.  Archive copies go to a side folder.
    """
    root = models_dir or new_work_dir(spark, "models")
    snaps = _snapshots(spark, data_dir)
    imported = mdl.import_models(snaps)
    write_versioned_models(spark, imported, f"{root}/models")
    mdl.archive_rows(snaps).write.mode("overwrite").parquet(f"{root}/archive")
    return read_versioned_models(spark, f"{root}/models")


def write_versioned_models(spark: SparkSession, models: DataFrame, path: str) -> None:
    """Write model rows partitioned by stage and version, replacing only those partitions."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (models.withColumn("version_us", F.unix_micros("version"))
         .write.mode("overwrite").partitionBy("stage", "version_us").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_versioned_models(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.option("basePath", path).parquet(path)
    cols = ["ip", "stage", "version", "status", "n_changepoints", "history_start", "history_end", "n_train",
            "y_scale", "k", "m", "sigma_obs", "delta", "beta", "changepoints_t"]
    return stored.withColumn("stage", F.col("stage").cast("string")).select(*cols)


def model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current models' parameters in long form."""
    return mdl.parameters_long(mdl.current_models(_snapshots(spark, data_dir)))


def model_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each host's offline and online models line up."""
    return mdl.compatibility(mdl.current_models(_snapshots(spark, data_dir)))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each host's online model moved from its offline model."""
    return mdl.drift(mdl.current_models(_snapshots(spark, data_dir)))


def model_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting host with its current offline model, flagged when missing or malformed.

    Points are counted per host before the join, so the join sees one row per
    host on each side.
    """
    points = pts.all_points(read_table(spark, data_dir, "envelopes")).where(F.col("ip").isNotNull())
    counts = points.groupBy("ip").agg(F.count(F.lit(1)).alias("n_points"))
    offline = mdl.current_offline_models(_snapshots(spark, data_dir))
    joined = counts.join(offline.select("ip", "saved_at", "beta_ok", "delta_ok"), "ip", "left")
    has = F.col("saved_at").isNotNull()
    return joined.select(
        "ip", "n_points", has.alias("has_model"), F.col("saved_at").alias("model_saved_at"),
        (has & F.coalesce(F.col("beta_ok") & F.col("delta_ok"), F.lit(False))).alias("model_ok"))
