"""Connected components of any size by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import WorkFolder


def _settled(edges: DataFrame) -> bool:
    """Whether each node is tied to one other alone, which is tied to none itself."""
    ends = edges.select("node", F.lit(1).alias("tied")).union(edges.select("group", F.lit(0)))
    chained = ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.count("*").alias("ends")).where("tied > 0 and ends > 1")
    return chained.agg(F.count("*")).first()[0] == 0


def components(work: WorkFolder, links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node of its component, for each node of ``links`` (a, b) that isn't the smallest.

    Each round ties the larger neighbours of every node to its smallest neighbour, and then
    the smaller ones, until every node is tied to the smallest node of its component alone.
    """
    edges = work.store(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).distinct())
    while not _settled(edges):
        both = edges.union(edges.select("group", "node"))
        lowest = both.groupBy("node").agg(F.min("group").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("group > node").join(lowest, "node").select(F.col("group").alias("node"), F.col("low").alias("group")).distinct()
        lowest = large.groupBy("node").agg(F.min("group").alias("low"))
        tied = large.join(lowest, "node")
        small = tied.select("node", F.col("low").alias("group")).union(
            tied.where("group != low").select(F.col("group").alias("node"), F.col("low").alias("group"))).distinct()
        edges = work.store(small)
    return edges
