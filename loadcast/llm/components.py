"""Connected components of a graph given as links, by alternating star operations.

Every step is an aggregation or a join on a node, so links of any number are
handled without gathering a component in one place; each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from links (``a``, ``b``).

    Returns (``node``, ``root``) for every node that is not the smallest of its
    component; nodes without links to others are absent, as are null nodes.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())) != before:
        before = now
        # Larger neighbours of every node move to the smallest node next to it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every node and its smaller neighbours move to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
