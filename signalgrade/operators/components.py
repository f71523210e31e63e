"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrade.operators.relational import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    Nodes may be of any type with an order; the component is its smallest node.  Links with a
    null end and links of a node to itself join nothing and are ignored; repeated links count
    once.  Without links the result is empty.

    Each pass hangs all larger neighbours of a node on its smallest neighbour, then all smaller
    ones, until every component is a star.  Passes are joins with one minimum per node, so a
    node with very many neighbours is never gathered in one place; each pass is checkpointed.
    """
    stars = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    stars = stars.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") > F.col("b")))
    stars = materialize(stars.distinct())
    before = None
    while True:
        both = stars.union(stars.select(F.col("b"), F.col("a")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        larger = (both.join(least, both["a"] == least["node"]).where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, larger["a"] == lowest["node"])
                   .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                   .select("e.a", "e.b").where(F.col("a") > F.col("b")).distinct())
        stars = materialize(smaller)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
