"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that is not smallest itself.

    ``edges`` has (big, small) with big > small.  Alternates two steps until
    every node points at the smallest of its component: first the larger
    neighbours of each node move to its smallest neighbour, then the smaller
    ones do.  Edges stay as many as they were, and rounds grow with the
    logarithm of the longest path.  No step gathers the neighbours of a node, and
    merge joins keep the edges off the driver.
    """
    edges = stored(edges.distinct(), "components")
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("small").alias("big"), F.col("big").alias("small")))
        lowest = both.groupBy(F.col("big").alias("at")).agg(F.min("small").alias("low"))
        lowest = lowest.select("at", F.least("at", "low").alias("low"))
        up = edges.join(lowest.hint("merge"), edges["small"] == lowest["at"]).select("big", F.col("low").alias("small")).distinct()
        up = stored(up, "components")
        low = up.groupBy(F.col("big").alias("at")).agg(F.min("small").alias("low"))
        down = up.join(low.hint("merge"), up["big"] == low["at"]).where("small != low").select(F.col("small").alias("big"), "low")
        edges = stored(
            down.unionByName(low.withColumnRenamed("at", "big")).withColumnRenamed("low", "small").distinct(), "components")
        before, now = now, _state(edges)
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component"))
