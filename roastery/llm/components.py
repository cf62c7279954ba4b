"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a and b).

    Every round links each node's neighbours, and the node itself, to the
    smallest of them: first those above the node, then those below.  The
    graph becomes a set of stars, one for each component, after a number of
    rounds that grows with the logarithm of its size.  Each round is written
    to ``folder``, so no plan grows and a lost executor costs one round.
    Returns node and root, for linked nodes only.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, f"{folder}/links"), None
    for step in count():
        both = links.union(links.select("b", "a"))
        links = stored(star(both, larger=True), f"{folder}/large-{step}")
        links = stored(star(links, larger=False), f"{folder}/small-{step}")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around.

    ``larger``: each node hands its smallest neighbour to its larger ones.
    Otherwise links lead from a node down to smaller ones, and those, with
    the node, are linked to the smallest.
    """
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    if larger:
        low = F.least("low", "node")
        moved = links.filter("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), low.alias("b"))
    else:
        below = links.join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = below.union(lowest.select("node", "low"))
    return moved.filter("a != b").distinct()
