"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.sources.shared import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Each round ties all larger neighbours of a node to its smallest neighbour, then
    the node and its smaller neighbours likewise. Links never leave their component,
    long chains fold to about half in a round, and rounds go on until nothing changes.
    Null ends and links from a node to itself are ignored.
    """
    edges = (
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    edges, before = materialized(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (
                edges.select("node", F.col("low").alias("component"))
                .union(edges.select("low", "low"))
                .distinct()
            )
        before = state
        edges = materialized(_tie_smaller(_tie_larger(edges)))


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.join(least, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    return (
        edges.join(least, "node")
        .select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        .where("node != low")
        .distinct()
    )
