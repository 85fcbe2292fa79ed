"""Exact per-key positions and running values without one task per key.

A window partitioned by a hot key would put all of that key's rows in one
task.  These helpers cut the ordering column into blocks: small per-(key,
block) aggregates are scanned per key (their number grows with the key range,
not with the rows), and only the rows of one block are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def descending_positions(df: DataFrame, key: str, order: list[str], out: str,
                         block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Number each key's rows from 0 in descending ``order`` (first column numeric)."""
    blocked = df.withColumn("_blk", F.floor(F.col(order[0]) / F.lit(block_size)))
    counts = blocked.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(key, "_blk").orderBy(*[F.col(c).desc() for c in order])
    numbered = blocked.withColumn("_i", F.row_number().over(inside) - 1)
    return (numbered.join(offsets, [key, "_blk"])
            .withColumn(out, (F.col("_base") + F.col("_i")).cast("long"))
            .drop("_blk", "_base", "_i"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str,
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Greatest ``value_col`` over all rows with a smaller ``order_col`` (global, no key).

    Two-level scan: the maximum of each block of ``order_col`` values, a scan
    over the (few) blocks for the maximum of all earlier blocks, and a window
    inside each block for the rows before it.  ``order_col`` must be unique.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    per_block = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_blk", F.max("_bmax").over(earlier).alias("_prefix"))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value_col).over(inside))
    joined = local.join(prefix, "_blk")
    best: Column = F.greatest(F.col("_prefix"), F.col("_local"))
    return joined.withColumn(out, best).drop("_blk", "_prefix", "_local")
