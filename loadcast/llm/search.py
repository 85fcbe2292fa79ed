"""Exact top-k search by inner product, skipping blocks whose bound is too low.

Rows are dealt into slabs and queries into groups; each pair of a slab and a
group is one task's work.  In a slab, similar vectors stand together in blocks,
and each block keeps the greatest and smallest value of every component.  For a
query, the sum of its components times these extremes bounds all scores of the
block.  Blocks are scored from the highest bound down, until the bound falls
below the query's k-th score.  The best of all slabs are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loadcast.session import ship_package

SLAB_ROWS = 16_384
GROUP_QUERIES = 2_048
BLOCK_ROWS = 256
EXACT = 2.0**53  # whole numbers up to here are exact as doubles


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; vectors of other lengths are filled with zeros, which leaves inner products unchanged."""
    vectors = table["vector"].combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    full = np.zeros((len(size), max(size.max(initial=0), 1)), np.int64)
    full[np.arange(full.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
    return table["id"].to_numpy(), full


def block_order(vectors: np.ndarray) -> np.ndarray:
    """An order in which similar vectors are close: by nearest of a few of the vectors themselves."""
    n = max(1, len(vectors) // BLOCK_ROWS)
    centres = vectors[np.linspace(0, len(vectors) - 1, n).astype(int)].astype(float)
    for _ in range(2):
        nearest = (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        count = np.bincount(nearest, minlength=n)[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return np.argsort(nearest, kind="stable")


def slab_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, id and score of the k best rows of a slab for each query, ties to the smaller id, itself left out."""
    width = max(vectors.shape[1], queries.shape[1])
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    # Products of doubles are exact here, and far faster, unless the sums can be too great.
    exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width < EXACT
    kind = np.float64 if exact else object
    order = block_order(vectors.astype(float))
    ids, vectors = ids[order], vectors[order].astype(kind)
    queries = queries.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    greatest, smallest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ greatest.T + np.minimum(queries, 0) @ smallest.T
    ranked = np.argsort(-bounds, axis=1, kind="stable")

    lowest = np.iinfo(np.int64).min
    best = np.full((len(queries), k), lowest, np.int64)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        # Each query's next block, for the queries whose bound can still reach their k-th score; blocks are scored once for all of these.
        block = ranked[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best[:, -1])
        if not len(open_):
            break
        open_ = open_[np.argsort(block[open_], kind="stable")]
        cuts = np.flatnonzero(np.diff(block[open_], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            asked, at = open_[a:b], starts[block[open_[a]]]
            there = ids[at : at + BLOCK_ROWS]
            scores = (queries[asked] @ vectors[at : at + BLOCK_ROWS].T).astype(np.int64)
            scores[query_ids[asked][:, None] == there] = lowest
            every = np.hstack([best[asked], scores])
            every_ids = np.hstack([best_ids[asked], np.broadcast_to(there, scores.shape)])
            top = np.lexsort((every_ids, ~every), axis=1)[:, :k]  # ~ turns the order round without overflow
            best[asked], best_ids[asked] = np.take_along_axis(every, top, 1), np.take_along_axis(every_ids, top, 1)
    found = best > lowest
    return np.repeat(query_ids, k)[found.reshape(-1)], best_ids[found], best[found]


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the greatest inner product for each query row, all if there are fewer.

    ``vector_col`` holds arrays of whole numbers.  Null ids and vectors, and
    vectors with a null component, take no part.  A query's own id is no
    candidate for it.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Repeated ids among the rows are
    candidates each; a repeated query row is answered once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    slabs, groups = -(-sizes.rows // SLAB_ROWS) or 1, -(-sizes.queries // GROUP_QUERIES) or 1
    dealt = F.xxhash64("id", "vector")
    every = (rows.withColumn("slab", F.pmod(dealt, F.lit(slabs)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select("slab", "part", "id", "vector"))
    asked = (rows.where("asks").dropDuplicates(["id"]).withColumn("part", F.pmod(dealt, F.lit(groups)).cast("int"))
             .withColumn("slab", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slabs - 1).cast("long"))))
             .select("slab", "part", "id", "vector"))

    def search(here: pa.Table, queries: pa.Table) -> pa.Table:
        found = slab_top(*_matrix(here), *_matrix(queries), k) if len(here) and len(queries) else [np.zeros(0, np.int64)] * 3
        return pa.table(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    found = (every.groupBy("slab", "part").cogroup(asked.groupBy("slab", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
