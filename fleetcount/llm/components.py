"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcount.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` edges; the component is its smallest node.

    Large-star and small-star steps by turns: each node's larger, then its smaller neighbours are
    tied to the smallest one around, until every component is a star. All steps are joins and
    minimums, so neither an edge list nor a large component ever lies in one task.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not now.select("a").join(now.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() or not now.groupBy("a").count().where("count > 1").isEmpty():
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = stored(small.select("e.*").where("a <> b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
