"""Connected components by alternating large-star and small-star steps.

Both steps only re-point edges at a smaller neighbour, so a node with very many
neighbours costs a partial minimum and a join that adaptive execution may split.
The number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import saved


def _repoint(pairs: DataFrame) -> DataFrame:
    """``(node, other, least)``: each pair with the smallest of the node and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _edges(low, high, pairs: DataFrame) -> DataFrame:
    return pairs.select(low.alias("low"), high.alias("high")).filter("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges (low, high)``, two long columns.

    Returns ``(node, component)`` with the smallest node of each component as its
    id. Repeated edges, self-loops and either direction are accepted; a node with
    only a self-loop has no row.
    """
    edges = _edges(F.least("low", "high"), F.greatest("low", "high"), edges)
    before = None
    while True:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(
            edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        large = _repoint(both).filter("other > node")
        edges = _edges(F.col("least"), F.col("other"), large)
        small = _repoint(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        edges = saved(_edges(
            F.col("least"), F.col("end"),
            small.select("least", F.explode(F.array("node", "other")).alias("end"))), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionAll(members.select(F.col("component").alias("node"), "component").distinct())
