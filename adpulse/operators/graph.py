"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import new_work_dir
from adpulse.sources.sinks import write_table


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among it and them."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = around.join(least, "a")
    far = moved.where("b > a") if both_ways else moved
    linked = far.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not both_ways:
        linked = linked.unionByName(least.select("a", F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; component is the smallest node reachable.

    ``edges`` has columns a and b of one type, numbers or strings, without NULLs. Stars are alternately built around
    the larger and the smaller neighbours until every node points straight at
    its component. Neighbour lists are never gathered, so a node with many
    neighbours is no single task's work.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = write_table(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), new_work_dir(spark, "links"))
    seen = summary(stars)
    while seen[0]:
        stars = write_table(_to_smallest(_to_smallest(stars, True), False), new_work_dir(spark, "stars"))
        now = summary(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
