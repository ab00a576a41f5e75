"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours ``b``, stored so that joining a
    node with very many edges to it can be split over tasks."""
    return cut_lineage(pairs.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that appears in ``edges`` with the smallest node id of its component.

    Edges are rewired until every node hangs directly on the smallest node of its component.
    A round first moves each node's larger neighbours to its smallest neighbour, then does the
    same with the smaller ones. This keeps components connected and shortens paths about by
    half, so the number of rounds grows with the logarithm of the longest path, and it ends
    only when a round changes nothing. Edges with a null end are ignored; an edge from a node
    to itself only names the node. Returns ``node``, ``component``.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    given = cut_lineage(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, state = given.where("a > b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_neighbour(both)
        links = cut_lineage(both.join(low, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = _smallest_neighbour(links)
        moved = links.join(low, F.col("a") == F.col("n")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(moved.unionByName(low.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct())
        before, state = state, links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(links, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
