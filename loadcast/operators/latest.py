"""One value per host and time, resolved by arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.points import arrival_order


def latest_values(points: DataFrame) -> DataFrame:
    """Per (ip, time_stamp): the last arrival's metric and record_time, and counts.

    ``points`` must already exclude null metrics, so a later null never
    replaces a number.  Arrival order is record_time, kafka_offset,
    fragment_pos, point_pos.
    """
    order = arrival_order()
    return points.groupBy("ip", "time_stamp").agg(
        F.max_by(F.struct("metric", "record_time"), order).alias("last"),
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct("metric").alias("n_distinct"),
    ).select("ip", "time_stamp", "last.metric", "last.record_time", "n_values", "n_distinct")


def corrections(points: DataFrame) -> DataFrame:
    """(ip, time_stamp) pairs reported with more than one distinct value: first and final value."""
    order = arrival_order()
    agg = points.groupBy("ip", "time_stamp").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct("metric").alias("n_distinct"),
        F.min_by("metric", order).alias("first_metric"),
        F.max_by("metric", order).alias("last_metric"),
    )
    return agg.where(F.col("n_distinct") >= 2)
