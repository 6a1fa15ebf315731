"""Connected components of a graph that is kept in DataFrames throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.session import cut_lineage


def only_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (a, b) either has a single ``b`` or is one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("root"))
    return nodes.where("up > 1 or (up = 1 and root = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps until only stars are left: every node links its larger neighbours, then
    its smaller ones, to the smallest node it knows.  Both are aggregations and joins; long
    chains shrink by half or more each time.  The links are written to the checkpoint folder
    after each step, so a lost executor costs one step at most.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct())
    while not only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # the link to a node's own minimum stays, so that no part falls apart
        larger = larger.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = cut_lineage(smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
