"""Connected components of a table of links, by alternating star contractions.

Each round connects every node's larger neighbours to its smallest neighbour,
then its smaller neighbours to the smallest; components shrink to stars around
their smallest id in a logarithmic number of rounds.  Links stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest id reachable, for every node of ``links`` (columns ``a`` and ``b``) but that id itself."""
    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .filter("high > low").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("near_min")).select(
            F.col("node").alias("center"), F.least("node", "near_min").alias("least"))
        large = both.filter("near > node").join(least, F.col("node") == F.col("center")).select(
            F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "center")
        small = large.join(least, F.col("high") == F.col("center"))
        edges = saved(small.select(F.col("low").alias("high"), F.col("least").alias("low")).filter("high > low")
                      .union(least.select("center", "least")).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
