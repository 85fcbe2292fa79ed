"""Dropping repeated rows without moving the rows that came once.

Only the keys are counted over the whole table.  Rows whose key repeats, a small
part of a message log, are compared in full; all others stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 5_000_000  # most keys that are sent to every task; beyond, rows are joined by shuffling


def sized(found: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """The keys, marked for broadcast if there are few enough."""
    return F.broadcast(found) if found.limit(most + 1).count() <= most else found


def distinct_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row once, for tables in which copies of a row have the same keys."""
    repeated = sized(rows.groupBy(*keys).count().where("count > 1").select(*keys))
    return rows.join(repeated, keys, "left_anti").unionByName(rows.join(repeated, keys, "left_semi").distinct())


def without_known(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys are not among the known ones.

    The rows stay where they are if few of their keys are known, or few are new.
    """
    own = rows.select(*keys)
    seen = own.join(known, keys, "left_semi").distinct()
    if seen.limit(BROADCAST_KEYS + 1).count() > BROADCAST_KEYS:
        new = own.join(known, keys, "left_anti").distinct().select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        if new.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
            return rows.join(F.broadcast(new), reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]), "left_semi")
        return rows.join(seen, keys, "left_anti")
    return rows.join(F.broadcast(seen), keys, "left_anti")
