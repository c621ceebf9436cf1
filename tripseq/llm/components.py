"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripseq.llm.lineage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has columns a and b of one orderable type, in any direction; loops, repeats and nulls are
    ignored. Nodes without a link are not returned.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest neighbour. The
    number of links never grows, and long chains shrink by about half a round. Rounds are cut off
    with checkpoints, so a lost executor costs one round at most.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    now, mark = written(ordered.distinct()), None
    while True:
        both = now.select(F.col("high").alias("node"), F.col("low").alias("near")).union(now.select("low", "high"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("lowest"))
        up = both.join(lowest, "node").where(F.col("near") > F.col("node"))
        up = up.select(F.col("near").alias("node"), F.col("lowest").alias("near")).distinct()
        lowest = up.groupBy("node").agg(F.min("near").alias("lowest"))
        down = up.join(lowest, "node").where(F.col("near") != F.col("lowest")).select(F.col("lowest").alias("low"), F.col("near").alias("high"))
        stars = lowest.select(F.col("lowest").alias("low"), F.col("node").alias("high"))
        now = written(stars.union(down).distinct())
        last, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if mark == last:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component"))
