"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.storing import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every neighbour above a node at the node's lowest neighbour."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("hi"), F.least("node", "lowest").alias("lo"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its lower neighbours at the lowest of them."""
    lowest = links.groupBy("hi").agg(F.min("lo").alias("lowest"))
    moved = links.join(lowest, "hi").select("lowest", F.explode(F.array("hi", "lo")).alias("hi"))
    return moved.where("hi != lowest").select("hi", F.col("lowest").alias("lo")).distinct()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    The component is the smallest node that can be reached.  Every round moves
    edges, never whole neighbourhoods, so a node with very many neighbours is
    pre-aggregated; the number of rounds grows with the logarithm of the
    longest path.
    """
    links = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("lo").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)
