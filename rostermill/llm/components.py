"""Connected components of links between ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest id it reaches) of every id that another id links to.

    ``links`` has two id columns; links of an id to itself are ignored. Both steps are joins with
    partial minima, so an id with very many links isn't gathered in one task, and the number of steps
    grows with the logarithm of the longest path. It ends when a step changes nothing.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                  .where("node > low").distinct(), "links")
    state = None
    while state != (state := _state(edges)) and state[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("to"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        large = large.where("node > low").distinct()
        least = large.groupBy("node").agg(F.min("low").alias("to"))
        small = large.join(least, "node").select(F.when(F.col("low") == F.col("to"), F.col("node")).otherwise(F.col("low")).alias("node"),
                                                 F.col("to").alias("low"))
        edges = saved(small.distinct(), "links")
    return edges.select("node", F.col("low").alias("component"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
    return tuple(row)
