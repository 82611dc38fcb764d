"""Connected components of a link table, by Spark jobs over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached, for each node of ``links`` (columns a, b).

    Large-star and small-star steps in turn: each hangs neighbours on the
    smallest one, so that the number of rounds grows with the logarithm of the
    longest chain and no round makes more links than it was given. Each round is
    checkpointed. Links of a node with itself and null nodes count for nothing.
    """
    links = _down(links.select("a", "b")).checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs the larger neighbours of each node on its smallest neighbour, or on itself."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = links.join(smallest, links.b == smallest.node, "left")
    return _down(moved.select("a", F.coalesce("low", "b").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = links.join(smallest, links.a == smallest.node)
    return _down(moved.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                 .select("x.*"))
