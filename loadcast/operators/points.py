"""Flattening metric messages into points.

A point is one element of a fragment's ``values``: host (``ip``), counter,
wall-clock time and load.  Positions in ``dat`` and ``values`` are kept: with
``record_time`` and ``kafka_offset`` they order arrivals exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions import parsing, time
from loadcast.sources import envelopes as env

POINT_COLUMNS = ["kafka_offset", "record_time", "fragment_pos", "point_pos", "ip", "counter", "time_stamp", "metric"]


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def all_points(envelopes: DataFrame, dedup: bool = True) -> DataFrame:
    """Every point of every distinct valid message, with arrival-order keys.

    Columns: kafka_offset, record_time, collector_key, fragment_pos, point_pos,
    ip, counter, epoch (seconds), time_stamp (UTC+8 wall clock), metric.
    Null or empty arrays give no rows; repeated points are all kept.
    """
    return fragment_points(env.fragments(envelopes, dedup))


def fragment_points(frags: DataFrame) -> DataFrame:
    """The points of fragments, in the columns of ``all_points``."""
    exploded = frags.select(
        "kafka_offset", "record_time", "collector_key",
        F.col("fragment_pos").cast("int").alias("fragment_pos"),
        F.col("f.endpoint").alias("endpoint"), F.col("f.counter").alias("counter"),
        F.posexplode_outer("f.values").alias("point_pos", "v"),
    ).where(F.col("point_pos").isNotNull())
    epoch = parsing.integer_or_null(F.col("v.timestamp"))
    return exploded.select(
        "kafka_offset", "record_time", "collector_key", "fragment_pos",
        F.col("point_pos").cast("int").alias("point_pos"),
        trim_space(F.col("endpoint")).alias("ip"),
        "counter",
        epoch.alias("epoch"),
        time.epoch_seconds_to_local(epoch).alias("time_stamp"),
        parsing.finite_double_or_null(F.col("v.value")).alias("metric"),
    )


def flatten_points(envelopes: DataFrame) -> DataFrame:
    """The points, in the published column layout."""
    return all_points(envelopes).select(*POINT_COLUMNS)


def keyed_points(envelopes: DataFrame, dedup: bool = True) -> DataFrame:
    """Points with a host and a time (the input of windowing and history)."""
    return all_points(envelopes, dedup).where(has_key())


def has_key() -> Column:
    """Whether a point has a host and a time."""
    return F.col("ip").isNotNull() & F.col("time_stamp").isNotNull()


def valued_points(envelopes: DataFrame) -> DataFrame:
    """Points with a host, a time and a load value."""
    return keyed_points(envelopes).where(F.col("metric").isNotNull())


def arrival_order() -> Column:
    """Sort key of arrivals: broker time, then offset and positions."""
    return F.struct("record_time", "kafka_offset", "fragment_pos", "point_pos")
