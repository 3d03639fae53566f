"""Connected components of links between numbered documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.batches import kept


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: each linked ``node`` and the smallest node reachable
    from it, ``component_id``.

    Every round first moves a node's larger neighbours to its smallest one, then
    its smaller neighbours. What remains are stars around each group's smallest
    node, after a number of rounds that grows with the logarithm of the group's
    size. Each round is written down; nothing but row counts reaches the driver.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs, before = kept(pairs.distinct()), None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        pairs = kept(smaller.where("u <> v").distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
        before = state
