"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

The rows of every group are the leaves of a tree, in order; each node is the
SHA-256 of its children's hexadecimal digests, and the groups' tops are the
leaves of one more tree.  The store maps digests to their children, in segments
of a few levels, so that no task holds more than one segment.  A proof is found
by descending from the root: at every node the digits of the leaf's place choose
a child, and the children not chosen are collected.  Read backwards, they are
what a leaf has to be hashed with to give the root again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loadcast.session import new_work_dir, ship_package

FANOUT = 2
LEVELS = 10  # of the tree that one segment holds

NODE = "tree string, place long, height int, digest string"
SEGMENT = f"{NODE}, levels int, parents array<string>, children array<array<string>>"
STEPS = "array<struct<before: string, after: string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' texts, each after its number of bytes and a colon; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _combine(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``place``, their number from 0 in the ``order`` of their ``tree``, and the ``height`` of that tree.

    Rows are sorted in ranges, so a tree of any size is spread over many tasks; only counts for each range are compared.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "ranked_leaves")
    # Rows that are equal in the order can be told apart by their number, so a range never has to hold all of them.
    keys = ["tree", *order, "tie"]
    (rows.withColumn("tie", F.monotonically_increasing_id())
     .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys).drop("tie")
     .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id()).write.parquet(path))
    placed = spark.read.parquet(path)
    ranges = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # The least height whose tree has room for all leaves.
    room = F.array(*(F.lit(FANOUT**k) for k in range(63) if FANOUT**k < 2**63))
    total = F.sum("n").over(tree)
    ranges = ranges.select("tree", "range", (F.col("first") - before).alias("shift"),
                           F.size(F.filter(room, lambda places: places < total)).alias("height"))
    return placed.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") - F.col("shift")).drop("at", "range", "shift")


def _block(levels: int) -> Column:
    return F.expr(f"place div {FANOUT**levels}").alias("block")


def grow(leaves: DataFrame, path: str, levels: int) -> int:
    """Write the segments of all trees over ranked leaves, one folder for each tier; returns the number of tiers."""
    spark = leaves.sparkSession

    def segment(table: pa.Table) -> pa.Table:
        """Hash the nodes of a segment, which stand in one group, up to its top."""
        first = table.slice(0, 1).to_pylist()[0]
        nodes = table["digest"].take(pa.array(table["place"].to_numpy().argsort())).to_pylist()
        upward = min(levels, first["height"])
        parents, children = [], []
        for _ in range(upward):
            runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
            nodes = list(map(_combine, runs))
            parents += nodes
            children += runs
        return pa.table([pa.array([v], kind) for v, kind in (
            (first["tree"], pa.string()), (first["place"] // FANOUT**levels, pa.int64()), (first["height"] - upward, pa.int32()),
            (nodes[0], pa.string()), (upward, pa.int32()), (parents, pa.list_(pa.string())), (children, pa.list_(pa.list_(pa.string()))))],
            names=[c.split()[0] for c in SEGMENT.split(", ")])

    nodes, tier = leaves.select("tree", "place", "height", "digest"), 0
    while True:
        nodes.groupBy("tree", _block(levels)).applyInArrow(segment, SEGMENT).write.parquet(f"{path}/tier={tier}")
        tier += 1
        nodes = spark.read.schema(SEGMENT).parquet(f"{path}/tier={tier - 1}").where("height > 0").select("tree", "place", "height", "digest")
        if nodes.isEmpty():
            return tier


def _descend(starts: pa.Table, asked: pa.Table) -> pa.Table:
    """Follow the digits of each asked place down a segment, collecting the children that are not chosen."""
    start, = starts.to_pylist()
    children = dict(zip(start["parents"], start["children"]))
    ends, steps = [], []
    for place in asked["place"].to_pylist():
        node, way = start["digest"], start["steps"].copy()
        for level in reversed(range(start["levels"])):
            run, digit = children[node], place // FANOUT**level % FANOUT
            way.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
            node = run[digit]
        ends.append(node)
        steps.append(way)
    return pa.table([asked["tree"], asked["place"], pa.array(ends, pa.string()), pa.array([start["top"]] * len(ends), pa.string()),
                     pa.array(steps, _STEPS), asked["row"]], names=["tree", "place", "digest", "top", "steps", "row"])


def descend(leaves: DataFrame, starts: DataFrame, path: str, tiers: int, levels: int) -> DataFrame:
    """The ``top`` of the tree of each leaf (``tree``, ``place`` and what else it holds in ``row``), and the ``steps`` down to it.

    ``starts`` has the steps that lead to the top of each tree.
    """
    spark = leaves.sparkSession
    row = leaves.schema["row"].dataType.simpleString()
    ways = ["tree", "block", "digest", "top", "steps", "levels", "parents", "children"]
    found = None
    for tier in reversed(range(tiers)):
        segments = spark.read.schema(SEGMENT).parquet(f"{path}/tier={tier}").withColumnRenamed("place", "block")
        # A tree's highest segment starts at its top; the others where the descent through the tier above has led.
        open_ = segments.where("height = 0").join(starts, "tree").withColumn("top", F.col("digest")).select(ways)
        if found is not None:
            led = found.select("tree", F.col("place").alias("block"), "digest", "top", "steps")
            open_ = open_.unionByName(segments.where("height > 0").drop("digest").join(led, ["tree", "block"]).select(ways))
        asked = leaves.select("tree", "place", "row") if not tier else (
            spark.read.schema(SEGMENT).parquet(f"{path}/tier={tier - 1}").where("height > 0")
            .select("tree", "place", F.lit(None).cast(row).alias("row")))
        found = (open_.groupBy("tree", "block").cogroup(asked.withColumn("block", _block(levels)).groupBy("tree", "block"))
                 .applyInArrow(_descend, f"tree string, place long, digest string, top string, steps {STEPS}, row {row}"))
    return found


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest gives with its siblings, from the leaf upwards."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def prove(rows: DataFrame, digest: str, group: str, order: list[str], levels: int = LEVELS) -> DataFrame:
    """A manifest over all rows, and the proof of each row.

    ``digest`` names the column with the rows' own digests.  The trees of the
    groups have their rows in ascending ``order``; the groups stand in the order
    of their names' bytes, null first.  Returns every row with all its columns
    in ``row``, and ``subroot`` (of its group), ``root`` and ``siblings``: what
    it is hashed with on each level, from the leaf upwards.  Repeated rows and
    rows without a value in ``order`` are leaves each; no rows give none.  A task
    holds ``levels`` levels of a tree at a time.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "manifest")
    name = F.col(group).cast("string")
    keys = [f"key{k}" for k in range(len(order))]
    leaves = ranked(rows.select(F.concat(F.when(name.isNull(), "0").otherwise("1"), F.coalesce(name, F.lit(""))).alias("tree"),
                                *(F.col(c).alias(k) for c, k in zip(order, keys)), F.col(digest).alias("digest"),
                                F.struct(*(F.col(c) for c in rows.columns)).alias("row")), [*keys, "digest"])
    tiers = grow(leaves, f"{path}/groups", levels)
    tops = spark.read.schema(f"{SEGMENT}, tier int").parquet(f"{path}/groups").where("height = 0")
    groups = ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key0"), "digest", F.struct("tree").alias("row")), ["key0"])
    upper = grow(groups, f"{path}/root", levels)
    start = spark.createDataFrame([("", [])], f"tree string, steps {STEPS}")
    # One row for each group, written so that its size is known where every tier joins it.
    (descend(groups, start, f"{path}/root", upper, levels).select("row.tree", "steps", F.col("top").alias("root")).write.parquet(f"{path}/starts"))
    starts = spark.read.parquet(f"{path}/starts")
    root = starts.select("root").first()
    return descend(leaves, starts.drop("root"), f"{path}/groups", tiers, levels).select(
        "row", F.col("top").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"), F.reverse("steps").alias("siblings"))
