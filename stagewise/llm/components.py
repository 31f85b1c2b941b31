"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (columns a, b); component is its smallest node.

    Edges move in turns: first each node's larger neighbours, then its smaller ones,
    are tied to the smallest neighbour, until every component is a star. That takes
    about as many turns as the logarithm of its size. No step gathers a component.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("try_sum(high % 65537)")).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        tied = large.join(least, "high")
        small = tied.select("high", "least").union(tied.where("low <> least").select("low", "least")).toDF("high", "low").distinct()
        links = saved(small, "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
