"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node (``component``) that each ``node`` of the edges (a, b) is connected to.

    Each round hangs the larger neighbours of every node, then the smaller ones, on the
    smallest of them, until every component is a star.  No group of neighbours is ever
    gathered: each round takes minima and joins.  Nodes without edges are not returned.
    """
    edges = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    state = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        lower = hung.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.a", "e.b")
        edges = written(lower.where("a <> b").distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
