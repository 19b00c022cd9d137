"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.tables import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """``u, least``: the smallest node among each node and its neighbours in column ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``); ``root`` is the smallest reachable node.

    Edges are bent towards smaller nodes, first those to larger neighbours and
    then those to smaller ones, until every component is a star.  This takes
    about as many passes as the logarithm of the longest path.  A node with very
    many neighbours is only ever aggregated or joined to one row of its own.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    print_of = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    last, mark = None, print_of(now)
    while mark != last:
        both = now.union(now.select("v", "u"))
        large = both.join(_to_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u != v").distinct()
        small = large.join(_to_least(large), "u")
        now = stored(
            small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(small.select("u", "least")).distinct()
        )
        last, mark = mark, print_of(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())
