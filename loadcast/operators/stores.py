"""Versioned stores on plain Parquet: forecasts and published models.

There is no MERGE on Parquet and a micro-batch may be replayed, so each write
replaces one batch partition (dynamic partition overwrite) and readers resolve
every key to its latest batch.  Replaying a batch rewrites the same partition;
nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_id_of(instant: dt.datetime) -> int:
    """A batch id from a write time: epoch microseconds."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return int(instant.timestamp() * 1_000_000)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_filled(spark: SparkSession, path: str) -> bool:
    """Whether there is anything in a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return exists(spark, path) and len(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)) > 0


class OwnFolders:
    """Folders that this process has written, each with a mark that says until when it is needed.

    Only these are ever removed: what an earlier run has left stays where it is.
    """

    def __init__(self) -> None:
        self._needed: dict[str, tuple[str, int]] = {}

    def add(self, path: str, kind: str, mark: int) -> None:
        self._needed[path] = (kind, mark)

    def remove_before(self, spark: SparkSession, kind: str, mark: int) -> None:
        """Remove the folders of a kind whose mark is smaller."""
        for path in [p for p, (k, m) in self._needed.items() if k == kind and m < mark]:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            del self._needed[path]


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions ``df`` holds, leaving all others in place.

    The overwrite mode is a writer option rather than a session setting, so it
    also holds inside ``foreachBatch``, which runs on a cloned session.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def write_forecast_batch(spark: SparkSession, rows: DataFrame, path: str, batch: int) -> None:
    """Write one batch of forecast rows keyed by (ip, ds), replacing that batch if it exists."""
    overwrite_partitions(spark, rows.withColumn("batch", F.lit(batch).cast("long")), path, ["batch"])


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Current forecast table: per (ip, ds), the row of the latest batch."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c not in ("ip", "ds", "batch")]
    latest = stored.groupBy("ip", "ds").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select("ip", "ds", "r.*")


def latest_batch_rows(batches: DataFrame) -> DataFrame:
    """Per (ip, ds), the whole row of the greatest ``batch_id``, its nulls included."""
    cols = [c for c in batches.columns if c not in ("ip", "ds")]
    latest = batches.groupBy("ip", "ds").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select("ip", "ds", "r.*")


COMPACTIONS = "through BIGINT, folder STRING"


def read_compacted(spark: SparkSession, batches: DataFrame, root: str) -> DataFrame:
    """Current forecasts of an append-only table of batches, read through its newest compaction.

    Of ``batches`` only those from the last compacted one on are read: that one
    may have been written in part when it was compacted.
    """
    done = None
    if exists(spark, f"{root}/log"):
        done = spark.read.schema(COMPACTIONS).parquet(f"{root}/log").orderBy(F.desc("through"), "folder").first()
    if done is None:
        return latest_batch_rows(batches)
    compacted = spark.read.schema(batches.schema).parquet(f"{root}/{done.folder}")
    return latest_batch_rows(compacted.unionByName(batches.where(F.col("batch_id") >= done.through)))


def compact_forecasts(spark: SparkSession, batches: DataFrame, root: str) -> None:
    """Rewrite the current forecasts as one table of a row per (ip, ds).

    The table goes to a folder of its own and counts only once the log names
    it, so readers and an interrupted run fall back on the compaction before.
    """
    folder = f"rows-{uuid.uuid4().hex}"
    read_compacted(spark, batches, root).write.parquet(f"{root}/{folder}")
    through = spark.read.schema(batches.schema).parquet(f"{root}/{folder}").agg(F.max("batch_id").alias("through"))
    (through.where(F.col("through").isNotNull()).select("through", F.lit(folder).alias("folder"))
     .write.mode("append").parquet(f"{root}/log"))


def publish_models(spark: SparkSession, models: DataFrame, path: str, stage: str, version) -> None:
    """Append model rows under (stage, version); a replay of the same version replaces it."""
    rows = models.withColumn("stage", F.lit(stage)).withColumn("version_us", F.lit(batch_id_of(version)).cast("long"))
    overwrite_partitions(spark, rows, path, ["stage", "version_us"])


def read_current_published(spark: SparkSession, path: str) -> DataFrame:
    """Latest published model per (ip, stage); online models of one version are told apart by their cycle."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c not in ("ip", "stage")]
    order = F.struct(*[c for c in ("version_us", "cycle") if c in cols])
    latest = stored.groupBy("ip", "stage").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return latest.select("ip", "stage", "r.*")
