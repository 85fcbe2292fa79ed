"""Aggregates written by users: a start value, adding a row, merging two partial results, and a final value.

Every task keeps one partial result for each group it meets, so a group of any
size is added up where its rows are.  Only partial results are shuffled, and
they are merged one group at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import ship_package

HELD_GROUPS = 100_000  # partial results that a task keeps before it sends them on


@dataclass(frozen=True)
class Aggregate:
    """A user's aggregate.  Partial results can be any values that can be pickled; ``merge`` must not mind their order."""

    start: Callable[[], Any]
    add: Callable[..., Any]       # (partial result, one value of each column) -> partial result
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str                  # type of the final value, as in SQL


def aggregate(rows: DataFrame, keys: list[str], columns: list[str], by: Aggregate, out: str) -> DataFrame:
    """``keys`` and the aggregate of ``columns`` over each of their groups, as ``out``; null keys are a group as well."""
    ship_package(rows.sparkSession)
    group = [f"key{k}" for k in range(len(keys))]
    values = [f"value{k}" for k in range(len(columns))]
    plain = rows.select(*(F.col(c).alias(k) for c, k in zip(keys, group)), *(F.col(c).alias(v) for c, v in zip(columns, values)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema.fields if f.name in group)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}

        def sent() -> pa.RecordBatch:
            parts = [*zip(*held), list(map(pickle.dumps, held.values()))]
            return pa.RecordBatch.from_arrays([pa.array(p, t) for p, t in zip(parts, [*types, pa.binary()])], [*group, "part"])

        for batch in batches:
            types = [batch.schema.field(k).type for k in group]
            added = zip(*(batch.column(v).to_pylist() for v in values)) if values else repeat((), len(batch))
            for key, row in zip(zip(*(batch.column(k).to_pylist() for k in group)), added):
                held[key] = by.add(held[key] if key in held else by.start(), *row)
            if len(held) > HELD_GROUPS:
                yield sent()
                held.clear()
        if held:
            yield sent()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the partial results, which are sorted by group."""
        now, whole, done, types = None, None, [], []
        result = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], [*group, "result"])
        for batch in batches:
            types = [*(batch.schema.field(k).type for k in group), None]
            for key, part in zip(zip(*(batch.column(k).to_pylist() for k in group)), batch.column("part")):
                part = pickle.loads(part.as_py())
                if key == now:
                    whole = by.merge(whole, part)
                    continue
                if now is not None:
                    done.append((*now, by.finish(whole)))
                now, whole = key, part
            if done:
                yield cast(result())
                done.clear()
        if now is not None:
            done.append((*now, by.finish(whole)))
            yield cast(result())

    returned = pa.schema(rows.sparkSession.createDataFrame([], f"result {by.returns}").toArrow().schema).field(0).type

    def cast(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], batch.column("result").cast(returned)], batch.schema.names)

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (plain.mapInArrow(partial, f"{fields}, part binary").repartition(parts, *group).sortWithinPartitions(*group)
             .mapInArrow(merged, f"{fields}, result {by.returns}"))
    return found.select(*(F.col(k).alias(c) for c, k in zip(keys, group)), F.col("result").alias(out))


# 1 for every group, whatever its rows.
constant_one = Aggregate(start=lambda: None, add=lambda none: none, merge=lambda a, b: a, finish=lambda none: 1.0, returns="FLOAT")


def _add_weighted(sums: tuple[float, float], value: float | None, weight: float | None) -> tuple[float, float]:
    return sums if value is None or weight is None else (sums[0] + value * weight, sums[1] + weight)


# Average of values by weight.  Pairs without a value or a weight are left out; null if no pair is left or the weights sum to 0.
weighted_avg = Aggregate(start=lambda: (0.0, 0.0), add=_add_weighted, merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
                         finish=lambda sums: sums[0] / sums[1] if sums[1] else None, returns="DOUBLE")
