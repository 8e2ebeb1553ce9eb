"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.sources.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    ``links`` has two columns of one type; their order and repeats do not
    matter, and links to null or to the node itself are ignored. Returns
    ``node, component`` for the nodes that have a link.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of a component's length, and no node's
    neighbours are ever gathered. The smallest neighbours are written as a
    table first, so that the join which follows can split a node with very many
    links over several tasks.
    """
    scratch = Scratch(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    path = scratch.write(pairs)
    stars = scratch.read(path, pairs)
    before = None
    while (now := _signature(stars)) != before and now[0]:
        before = now
        for step in (_hand_larger, _hand_smaller):
            around, smallest = step(stars)
            smallest_path = scratch.write(smallest)
            handed = around.join(scratch.read(smallest_path, smallest), "node").select(
                F.col("other").alias("node"), F.col("smallest").alias("component")
            )
            if step is _hand_smaller:
                handed = handed.unionByName(scratch.read(smallest_path, smallest).withColumnRenamed("smallest", "component"))
            new_path = scratch.write(handed.where("node != component").distinct())
            scratch.remove(smallest_path)
            scratch.remove(path)
            path, stars = new_path, scratch.read(new_path, pairs)
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(roots)


def _signature(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())


def _hand_larger(stars: DataFrame) -> tuple[DataFrame, DataFrame]:
    up = stars.select(F.col("component").alias("node"), F.col("node").alias("other"))
    both = up.unionByName(stars.select("node", F.col("component").alias("other")))
    return up, both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))


def _hand_smaller(stars: DataFrame) -> tuple[DataFrame, DataFrame]:
    down = stars.select("node", F.col("component").alias("other"))
    return down, down.groupBy("node").agg(F.min("other").alias("smallest"))
