"""Connected components: of links within one task, and of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import saved


def spanning_stars(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links among ``n`` items by one link from each linked item to its component's first item."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
    members = np.flatnonzero(root != np.arange(n))
    return members, root[members]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Components of an undirected graph given as a table of links.

    Returns ``node, component`` for every node with a link to another node;
    ``component`` is the smallest node reachable.  Each step hangs larger
    neighbours, then smaller ones, on the smallest neighbour ("large star,
    small star"), so the number of steps grows with the logarithm of the
    longest path.  The state is a saved table of links; nothing but a count
    and a checksum reaches the driver.
    """
    high, low = F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
    links = saved(links.where(F.col(left) != F.col(right)).select(high, low).distinct(), "links")
    checksum = [F.count("*"), F.bit_xor(F.xxhash64("node", "component"))]
    state = links.agg(*checksum).first()
    while state[0]:
        both = links.select("node", F.col("component").alias("other")).union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.join(least, "node").where(F.col("other") > F.col("node"))
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("component"))
        links = saved(small.where("node != component").union(least).distinct(), "links")
        before, state = state, links.agg(*checksum).first()
        if before == state:
            break
    return links
