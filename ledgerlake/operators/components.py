"""Connected components of graphs that exceed any one machine.

The edges are turned into stars: every node of a component ends up linked to
the component's smallest node. Two steps alternate until the edges stay as
they are. The large-star step links a node's larger neighbours to the
smallest node around it, the small-star step does so with the smaller ones.
Links get shorter by about half each time, so a long chain takes few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    # a node without a smaller neighbour keeps its larger ones as they are
    return (edges.withColumnRenamed("low", "node").join(least, "node", "left").select("high", F.coalesce("least", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = (edges.withColumnRenamed("high", "node").join(least, "node").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and checksum of a set of edges, to see whether a round changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str, node: str = "node", component: str = "component") -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    Edges with a null end, loops and repeated edges make no difference.
    """
    links = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before, after = None, _state(links)
    while after != before:
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        before, after = after, _state(links)
    return (links.select(F.col("high").alias(node), F.col("low").alias(component))
            .unionByName(links.select(F.col("low").alias(node), F.col("low").alias(component)).distinct()))


def bipartite_components(edges: DataFrame, left: str, right: str, label: str = "component") -> DataFrame:
    """(left node, component) where component is the smallest left id connected to it.

    ``edges`` holds (left, right) pairs; left nodes connect when they share a
    right node. Each is linked to the smallest left node of every right node.
    """
    pairs = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    first = pairs.groupBy(right).agg(F.min(left).alias("first"))
    found = connected_components(pairs.join(first, right), left, "first", left, label)
    return (pairs.select(left).distinct().join(found, left, "left")
            .select(left, F.coalesce(label, left).alias(label)))
