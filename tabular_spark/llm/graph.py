"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_spark.llm.rows import freeze


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it knows."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them. ``a`` is the larger end of every link."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")).distinct())


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``), as (``node``, ``root``): the smallest node.

    Self-links give a component of one. The number of rounds grows with the logarithm of the number of nodes, also
    for long chains; each round is written to the checkpoint folder. Only a count and a checksum reach the driver.
    """
    given = freeze(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes, links = given.where("a = b").select("a"), given.where("a <> b")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = freeze(_small_star(_large_star(links)))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    alone = nodes.distinct().join(stars.select("node").union(roots.select("node")), F.col("a") == F.col("node"),
                                  "left_anti")
    return stars.union(roots).union(alone.select("a", "a"))
