"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links ``a``, ``b`` (bigint).

    Each round points the larger neighbours of every node at its smallest neighbour, then does the
    same with its smaller neighbours, until the links are stars around the components' smallest
    nodes.  Paths halve, so few rounds are needed.  Minima are aggregated before the shuffle and
    joined back, so a node with very many links is never gathered in one task.  Links with a null
    end and self-links count for nothing.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = _summary(stars)
    while state["n"]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # every larger neighbour of a node links to the smallest of the node and its neighbours
        nearest = stars.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(nearest, "a", "left")
                 .select(F.col("b").alias("a"), F.coalesce("least", "a").alias("b"), F.col("a").alias("via"))
                 .where("a > via").select("a", "b").distinct())
        # every smaller neighbour, and the node itself, link to the smallest neighbour
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").unionByName(nearest.withColumnRenamed("least", "b")))
        stars = saved(small.distinct())
        before, state = state, _summary(stars)
        if state == before:
            break
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _summary(links: DataFrame):
    return links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum")).first()
