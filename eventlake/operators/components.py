"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the least node of its component: (node, component).

    Alternates two steps until only stars are left: each node's larger neighbours
    are linked to its least neighbour, then each node and its smaller neighbours
    are. Chains halve with every round, so the number of rounds grows with the
    logarithm of the longest one. Node values need an order; NULL ends are
    ignored, and a node linked only to itself isn't returned.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct())
    edges = checkpointed(edges)
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        edges = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select("m", F.explode(F.array("u", "v")).alias("u"))
                 .where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct())
        edges = checkpointed(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one link, and none is the smaller end of another."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("least")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("least")))))
    return (ends.groupBy("col.node").agg((F.sum("col.links") + F.max("col.least")).alias("n"), F.max("col.links").alias("larger"))
            .where("larger = 1 AND n > 1").isEmpty())


def bipartite_components(links: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the least ``left`` value of its component.

    ``links`` holds pairs of two kinds of nodes, both text. Returns
    ``(left_labels, right_labels)`` with columns ``(node, label)``.
    """
    # The mark in front keeps equal values of the two kinds apart and sorts left nodes first.
    found = checkpointed(connected_components(
        links.select(F.concat(F.lit("0"), left).alias("l"), F.concat(F.lit("1"), right).alias("r")), "l", "r"))
    labels = [found.where(F.col("node").startswith(mark))
              .select(F.substring("node", 2, 2**31 - 1).alias("node"),
                      F.substring("component", 2, 2**31 - 1).alias("label")) for mark in "01"]
    return labels[0], labels[1]
