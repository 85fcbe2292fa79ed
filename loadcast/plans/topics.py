"""Aggregates over the flat numbers and stamps topics, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.aggregates import aggregate, constant_one
from loadcast.sources import topics
from loadcast.sources.tables import read_table


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.numbers(read_table(spark, data_dir, "flat_topics"))


def keyed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of numbers per key ``data mod 4`` (non-negative)."""
    nums = _numbers(spark, data_dir)
    return nums.groupBy(F.pmod(F.col("data"), F.lit(4)).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and count of the numbers."""
    nums = _numbers(spark, data_dir)
    return nums.agg(F.coalesce(F.sum("data"), F.lit(0)).cast("long").alias("total"), F.count(F.lit(1)).alias("n"))


def grouped_constant_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant aggregate of every topic: 1 whatever its messages."""
    return aggregate(read_table(spark, data_dir, "flat_topics"), ["topic"], [], constant_one, "value")
