"""The legacy per-host history lists and the typed history table.

A history line is ``yyyy-MM-dd HH:mm:ss.SSS:value``: a wall-clock time at UTC+8,
a colon, then the load.  The time itself holds colons, so the line is cut at
fixed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions import parsing, time


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ip, list_index, ds, y (plus the raw ``line``).

    ``ds`` is null unless the first 23 characters are an exact millisecond
    timestamp; ``y`` is the rest as a finite decimal number, null otherwise and
    whenever ``ds`` is null.
    """
    ds = time.parse_ntz(F.substring("line", 1, 23), with_millis=True)
    y = F.when(ds.isNotNull(), parsing.finite_double_or_null(F.expr("substr(line, 25)")))
    return lines.select("ip", "list_index", ds.alias("ds"), y.alias("y"), "line")


def history_points(lines: DataFrame) -> DataFrame:
    """History rows usable for fitting: non-null ds and y, repeats kept."""
    return parse_history_lines(lines).where(F.col("ds").isNotNull() & F.col("y").isNotNull()).select("ip", "ds", "y")


def format_history_line(ts, metric):
    """``yyyy-MM-dd HH:mm:ss.SSS:value`` with the shortest text that reads back as the value."""
    return F.concat(time.format_ntz_millis(ts), F.lit(":"), metric.cast("string"))
