"""Connected components of large graphs, by rounds of joins and minima that no hub can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``edges`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest neighbour, then each
    node and its smaller neighbours to the smallest. The number of rounds grows with the logarithm of the longest path.
    Loops, repeated edges and edges with a null end add nothing.
    """

    def down(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = saved(down(edges))
    seen, was = mark(now), None
    while seen != was:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        now = down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least))
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        now = saved(down(now.join(least, "a").select("b", "m").union(least).toDF("a", "b")))
        seen, was = mark(now), seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
