"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Each round hangs a node's larger neighbours, then its smaller ones, under
    the smallest neighbour, until every component is one star.  Only minima are
    gathered per node, so a node with very many links stays cheap, and Spark
    can split its rows in the joins.  Links with a null end are ignored.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("high").agg(F.min("low").alias("root"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct()
    pairs = stored(pairs, "component-links")
    seen = state(pairs)
    while seen[0]:
        # A node's larger neighbours go under the smallest of the node and its neighbours.
        large = pairs.select(F.col("low").alias("node"), F.col("high").alias("next"))
        roots = lowest(pairs).withColumnRenamed("high", "node")
        large = large.join(roots, "node", "left").select(
            F.col("next").alias("high"), F.coalesce("root", "node").alias("low")).distinct()
        # Its smaller neighbours, and the node itself, go under the smallest of them.
        small = large.join(lowest(large), "high")
        small = small.select(F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("root").alias("low")),
                                               F.struct("high", F.col("root").alias("low")))).alias("pair"))
        pairs = stored(small.select("pair.*").filter("high > low").distinct(), "component-links")
        before, seen = seen, state(pairs)
        if before == seen:
            break
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())
