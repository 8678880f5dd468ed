"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.work import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Each round points the larger neighbours of every node to its smallest
    neighbour, and then does the same with the smaller ones, until every node
    points to the smallest of its component. All steps are joins and
    map-side aggregates. Nodes without a link to another node have no row.
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    edges = saved(links.where("a <> b").select(*ends).distinct())
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.where("node <> to").distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = saved(smaller.unionByName(least.withColumnRenamed("least", "to")).distinct())
    return edges.groupBy("node").agg(F.min("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )
