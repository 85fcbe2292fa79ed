"""Repairing the history table from the message log after messages were missed.

A stream that resumes from the newest messages leaves a hole in its history.  A
replay reads the log again from a chosen start and adds the points of those
messages that the table's offset index does not know, so it may start anywhere
before the hole and be repeated at will.

The start of every replay is stored before its first row.  A replay that was
interrupted is finished from there by the next one, under the same batch
number, which replaces what it had written.  Replays have negative batch
numbers: they know the messages of all other batches, and all later batches of
the stream know theirs.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import stores
from loadcast.streaming import ingest

EARLIEST, LATEST, SAVED = "earliest", "latest", "saved"
POSITIONS = "kafka_partition INT, start BIGINT"
HISTORY_ROWS = "ip STRING, y DOUBLE, ds TIMESTAMP_NTZ, record_time TIMESTAMP, kafka_offset BIGINT, batch_id BIGINT"


def start_positions(messages: DataFrame, start: str | dt.datetime | dict[int, int], root: str) -> DataFrame:
    """The first offset to read in each partition of a log: one row per partition.

    ``start`` is ``earliest``, ``latest`` (the end of the log), ``saved`` (after
    the last message that the history table in ``root`` has, or the earliest
    where it has none), an instant, or an offset for each partition.  An instant
    stands for the lowest offset of a message that arrived then or later.  A
    partition without such a message, or without a given offset, starts at its end.
    """
    spark = messages.sparkSession
    later = F.col("record_time") >= F.lit(start if isinstance(start, dt.datetime) else None).cast("timestamp")
    log = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first"), (F.max("kafka_offset") + 1).alias("end"),
        F.min(F.when(later, F.col("kafka_offset"))).alias("later"))
    if isinstance(start, dt.datetime):
        found = F.coalesce("later", "end")
    elif isinstance(start, dict):
        log = log.join(spark.createDataFrame(list(start.items()), "kafka_partition INT, given BIGINT"), "kafka_partition", "left")
        found = F.coalesce("given", "end")
    elif start == SAVED:
        if stores.is_filled(spark, f"{root}/_offsets"):
            known = spark.read.parquet(f"{root}/_offsets").groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("known"))
            log = log.join(known, "kafka_partition", "left")
        else:
            log = log.withColumn("known", F.lit(None).cast("long"))
        found = F.coalesce("known", "first")
    elif start in (EARLIEST, LATEST):
        found = F.col("first" if start == EARLIEST else "end")
    else:
        raise ValueError(f"unknown start of a replay: {start!r}")
    return log.select("kafka_partition", found.cast("long").alias("start"))


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The messages at or after the start of their partition."""
    # One row per partition of the topic.
    return (messages.join(F.broadcast(positions), "kafka_partition").where(F.col("kafka_offset") >= F.col("start"))
            .select(messages.columns))


def replay_history(spark: SparkSession, messages: DataFrame, start: str | dt.datetime | dict[int, int], root: str) -> DataFrame:
    """Add what the history table in ``root`` lacks of the log's messages from ``start`` on; returns the rows added.

    An interrupted replay is finished first; its rows are not among those returned.
    """
    for run in count(1):
        folder = f"{root}/_replays/run-{run}"
        planned = stores.exists(spark, f"{folder}/positions/_SUCCESS")
        if not planned:
            start_positions(messages, start, root).coalesce(1).write.mode("append").parquet(f"{folder}/positions")
        if not stores.exists(spark, f"{folder}/done/_SUCCESS"):
            positions = spark.read.schema(POSITIONS).parquet(f"{folder}/positions").groupBy("kafka_partition").agg(F.min("start").alias("start"))
            ingest.history_batch(spark, from_positions(messages, positions), -run, root)
            positions.coalesce(1).write.mode("append").parquet(f"{folder}/done")
        if not planned:
            rows = spark.read.schema(HISTORY_ROWS).parquet(f"{root}/history")
            return rows.where(F.col("batch_id") == -run).select(*ingest.HISTORY_COLUMNS)
