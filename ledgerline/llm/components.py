"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(links: DataFrame) -> tuple:
    """Two runs with equal marks hold the same links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lows = both.groupBy("node").agg(F.min("low").alias("m"))
    lows = lows.select("node", F.least("node", "m").alias("m"))
    return (
        both.join(lows, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.col("m").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its neighbours below it to the smallest of them."""
    lows = links.groupBy("node").agg(F.min("low").alias("m"))
    moved = links.join(lows, "node").where("low != m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return moved.union(lows.select("node", F.col("m").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has two long columns, ``node`` and ``low``, with node > low. Large
    and small stars alternate until every node hangs on its component's smallest
    node, in a number of steps that grows with the logarithm of the graph. Only
    a count and a checksum reach the driver; each step is checkpointed. No links
    give no rows.
    """
    links = links.distinct().checkpoint()
    mark = _mark(links)
    while mark[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links
