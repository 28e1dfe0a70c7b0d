"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import checkpointed


def _towards_least(edges: DataFrame, centre: DataFrame) -> DataFrame:
    """Edges (a, b) with the least neighbour ``m`` of ``a`` in ``centre``."""
    return edges.join(centre.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (a, b).

    Each round hangs all larger neighbours of a node on its smallest one, then
    does the same for the smaller neighbours, until only stars are left.  Edges
    stay rows throughout, so a node may have any number of neighbours.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    for _ in range(most_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_towards_least(both, both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .distinct())
        small = _towards_least(large, large)
        edges = checkpointed(small.select("a", F.col("m").alias("b"))
                             .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                             .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
