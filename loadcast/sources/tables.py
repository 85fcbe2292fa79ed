"""Batch and stream readers for the service's tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.session import table_path
from loadcast.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's Parquet tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can watch.

    File stream sources watch folders or glob patterns.  A table stored as one
    file is turned into a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (folder or single file) as a stream with its declared schema."""
    reader = spark.readStream.format("parquet").schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source_path(spark, table_path(data_dir, name)))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                      starting_timestamp: int | None = None) -> DataFrame:
    """Metric messages from a Kafka topic, in the column layout of the envelopes table.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON offset map; a
    ``starting_timestamp`` (epoch ms) starts from a point in time.  The stream's
    checkpoint keeps the consumed offsets, so no consumer group is needed.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting_offsets)
    raw = reader.load()
    return raw.selectExpr(
        "offset AS kafka_offset", "partition AS kafka_partition",
        "CAST(key AS STRING) AS collector_key", "timestamp AS record_time",
        "CAST(value AS STRING) AS payload",
    )
