"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrel.llm.storage import stored

PARTS = 16


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Each component turns into a star around its
    smallest node after a number of rounds that grows with the logarithm of its size, and the
    number of links never grows.
    """
    def to_smallest(pairs: DataFrame, smaller_too: bool) -> DataFrame:
        # The node in the middle of a large star has most of the pairs, so each node's pairs are
        # dealt over PARTS tasks.
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        near = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int")).join(
            least, ["a", "part"])
        if smaller_too:
            return near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(
            F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")

    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        large = to_smallest(both_ways(pairs), smaller_too=False).where("a > b").distinct()
        pairs = stored(to_smallest(large, smaller_too=True).where("a > b").distinct(), "links")
    return pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")
                        ).distinct()
