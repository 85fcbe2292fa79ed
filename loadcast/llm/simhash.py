"""Near-duplicate texts by the bit distance of their SimHash fingerprints.

Fingerprints within a few bits are found by the generalised pigeonhole
principle: the 64 bits are split into parts, each part gets its own allowed
distance, and two fingerprints within the total distance must be near in at
least one part.  Bits that go together are put in the same part, and the
distances are chosen by dynamic programming on the expected number of
comparisons, from statistics over all fingerprints.  Fingerprints that share a
(possibly altered) part are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.llm.components import connected_components
from loadcast.session import new_work_dir, ship_package

BITS = 64
SEED = 42
BLOCK = 1024        # fingerprints of a part's value that are compared in one go
PAIR_COST = 0.01    # of comparing two fingerprints, in units of sending one to a part's value


def fingerprints(chunk: tokens.Chunk, shingle: int) -> np.ndarray:
    """SimHash of each text over its runs of ``shingle`` words, repeats included; 0 for texts without words."""
    data = tokens.LOWER[chunk.data]
    starts, ends, cuts = tokens.split_runs((~tokens.SPACES[data]).view(np.uint8), chunk.bounds)
    plain = b" ".join(data.tobytes().split())
    # Between texts a word may have no space before it; then the bytes above ran together, so join the words one by one.
    if len(plain) != int((ends - starts).sum()) + max(len(starts) - 1, 0):
        plain = b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends))
    size = ends - starts
    at = np.cumsum(size + 1) - size - 1
    n = np.diff(cuts)
    runs = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    run_cuts = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(run_cuts[-1]) - np.repeat(run_cuts[:-1], runs) + np.repeat(cuts[:-1], runs)
    last = np.minimum(first + shingle, np.repeat(cuts[1:], runs)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], SEED) for a, b in zip(at[first].tolist(), (at[last] + size[last]).tolist())], np.uint64)
    result = np.zeros(len(n), np.uint64)
    filled = np.flatnonzero(runs)
    if len(filled):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, run_cuts[:-1][filled], axis=0, dtype=np.int32)
        majority = np.packbits(2 * ones > runs[filled, None], axis=1, bitorder="little")
        result[filled] = np.ascontiguousarray(majority).view("<u8")[:, 0]
    return result


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """(``id``, ``print``) of every row; the 64 bits are held in a signed number."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tokens.chunks(batch.column("text"), 1 << 18):
                yield pa.RecordBatch.from_arrays([batch.column("id")[chunk.first : chunk.last],
                                                  pa.array(fingerprints(chunk, shingle).view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every pair of bits, in how many fingerprints both are set."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        prints = batch.column(0).to_numpy().astype("<i8")
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.reshape(-1))], ["pair", "n"])


def _parts(together: np.ndarray, n: int, count: int) -> list[list[int]]:
    """Split the bits into ``count`` parts of equal size, each grown from one bit by those most correlated with it."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(count):
        size = len(left) // (count - k)
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(tied[np.ix_(part, left)].sum(0)))))
        parts.append(sorted(part))
    return parts


def _near(differ: np.ndarray, distance: int) -> float:
    """Chance that two fingerprints differ in at most ``distance`` bits of a part, from each bit's chance to differ."""
    chances = np.zeros(distance + 1)
    chances[0] = 1
    for p in differ:
        chances[1:] = chances[1:] * (1 - p) + chances[:-1] * p
        chances[0] *= 1 - p
    return float(chances.sum())


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits and how many bits of each are altered in turn, at the least expected cost.

    Altering up to r bits on both sides makes fingerprints meet that differ in
    2r bits of the part, which covers 2r + 1 of the ``distance + 1`` places
    that the parts must cover together.
    """
    share = np.diag(together) / max(n, 1)
    differ = 2 * share * (1 - share)
    best, choice = np.inf, []
    for count in range(1, distance + 2):
        parts = _parts(together, max(n, 1), count)
        costs = {0: (0.0, [])}  # places covered -> (cost, alterations of the parts so far)
        for part in parts:
            following: dict[int, tuple[float, list]] = {}
            for covered, (cost, chosen) in costs.items():
                options = [(0, 0.0, None)]
                for r in range((distance + 1) // 2 + 1):
                    sent = sum(np.prod([(len(part) - i) / (i + 1) for i in range(k)]) for k in range(r + 1))
                    options.append((2 * r + 1, n * sent + PAIR_COST * n * n / 2 * sent * _near(differ[part], 2 * r), r))
                for places, more, r in options:
                    at = min(covered + places, distance + 1)
                    if at not in following or cost + more < following[at][0]:
                        following[at] = (cost + more, [*chosen, (part, r)] if r is not None else chosen)
            costs = following
        if costs[distance + 1][0] < best:
            best, choice = costs[distance + 1]
    return choice


def _forest(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that connect the near fingerprints of each group; groups stand in order, one after another."""
        held = np.zeros((0, 2), np.int64)  # group, print
        for batch in batches:
            rows = np.column_stack([batch.column("group").to_numpy(), batch.column("print").to_numpy()])
            held = np.concatenate([held, rows])
            full = int(np.searchsorted(held[:, 0], held[-1, 0])) if len(held) else 0
            if full:
                yield _links(held[:full], distance)
                held = held[full:]
        if len(held):
            yield _links(held, distance)

    return link


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """For each group, a link from every fingerprint to the smallest one that it reaches within the group."""
    group, prints = rows[:, 0], rows[:, 1]
    root = np.arange(len(rows))
    rest = np.searchsorted(group, group, "right") - root  # rows from here to the end of the group
    at, step, pairs = root[rest > 1], 1, []
    while len(at):
        near = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
        pairs.append(np.column_stack([at[near], at[near] + step]))
        step += 1
        at = at[rest[at] > step]
    if pairs:
        a, b = np.concatenate(pairs).T
        while True:
            low = np.minimum(root[a], root[b])
            settled = root.copy()
            for end in (a, b, root[a], root[b]):
                np.minimum.at(settled, end, low)
            settled = settled[settled]
            if np.array_equal(settled, root):
                break
            root = settled
    moved = np.flatnonzero(root != np.arange(len(rows)))
    return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])], ["a", "b"])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits, though not every such pair.

    Values of a part with many fingerprints are dealt in blocks, and every pair of blocks is compared in a task of its own.
    """
    rows = prints.mapInArrow(_together, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    together = np.zeros(BITS * BITS)
    together[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    plan = plan_parts(together.reshape(BITS, BITS), prints.count(), distance)

    places = []
    for k, (part, altered) in enumerate(plan):
        mask = reduce(lambda m, bit: m | 1 << bit, part, 0)
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        values = F.array(F.col("print").bitwiseAND(F.lit(signed(mask)).cast("long")))
        flips = F.array(*(F.lit(signed(1 << bit)).cast("long") for bit in part))
        for _ in range(altered):
            values = F.array_distinct(F.concat(values, F.flatten(F.transform(
                values, lambda v: F.transform(flips, lambda bit: v.bitwiseXOR(bit))))))
        places.append(F.transform(values, lambda v, k=k: F.struct(F.lit(k).alias("part"), v.alias("value"))))
    met = prints.select("print", F.explode(F.concat(*places)).alias("place"))
    shared = (met.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
              .select("place", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = (met.join(shared, "place").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("place", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "print"))
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(partitions, "group").sortWithinPartitions("group", "print")
            .mapInArrow(_forest(distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every row.

    Texts are lower-cased (A-Z) and split at ASCII white space; a text with
    fewer words than ``shingle`` is one run, and a null, empty or blank text
    has fingerprint zero.  Fingerprints that differ in at most ``distance``
    bits are linked.  Returns the id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id reachable over links, for each row;
    repeated rows come back each.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle, id_col, text_col).write.parquet(path)
    prints = spark.read.parquet(path)
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(firsts.select("print"), distance))
    rooted = firsts.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(groups, "root").select("print", "component_id")
    return prints.join(found, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
