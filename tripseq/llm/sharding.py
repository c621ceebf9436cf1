"""Deal documents to storage shards through a tree of regions, racks and shards.

At each level a document draws one number for each child, from a hash of its id and the child's name, scaled by
the child's weight; the best draw wins. A child whose weight changes therefore only gains or only loses
documents, and nothing moves below the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.llm.lineage import written


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards of equal weight, numbered from 0, in ``racks`` racks a region and ``shards`` shards a rack."""
    return [Shard(i // (racks * shards), i // shards, i) for i in range(regions * racks * shards)]


def with_region(tree: list[Shard], weights: list[float]) -> list[Shard]:
    """The tree with a new region of one rack, whose shards have these weights. Only the new shards gain documents."""
    region, rack, shard = (1 + max((getattr(s, level) for s in tree), default=-1) for level in ("region", "rack", "shard"))
    return tree + [Shard(region, rack, shard + i, weight) for i, weight in enumerate(weights)]


def _draw(key: Column, level: str, children: Column) -> Column:
    """The child with the least draw: an exponential variate whose rate is the child's weight."""

    def draw(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(level), child["name"], key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key. Shards without weight get nothing; a null key is a key like any other."""
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("no shard has a weight above 0")

    def node(name: int, shards: list[Shard], *levels: str) -> Column:
        parts = [F.lit(name).alias("name"), F.lit(float(sum(s.weight for s in shards))).alias("weight")]
        return F.struct(*parts, children(shards, *levels).alias("children")) if levels else F.struct(*parts)

    def children(shards: list[Shard], level: str, *lower: str) -> Column:
        names = sorted({getattr(s, level) for s in shards})
        return F.array(*(node(n, [s for s in shards if getattr(s, level) == n], *lower) for n in names))

    region = _draw(key, "region", children(live, "region", "rack", "shard"))
    rack = _draw(key, "rack", region["children"])
    return _draw(key, "shard", rack["children"])["name"]


def placed(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, shard, slot, grown_shard.

    ``docs`` has doc_id and text; other columns are ignored. Only the id decides on the shard, so rows with equal
    ids, or without one, share theirs. ``slot`` numbers the rows of a shard from 0 without gaps. ``size`` is the
    text's length in UTF-8 bytes plus 1; a null text has no bytes. ``grown_shard`` is the shard in the tree ``grown``,
    or null.

    Rows are numbered within their shard and scan task, and offset by the counts of the tasks before, so no
    task sorts a whole shard.
    """
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    later = F.lit(None).cast("int") if grown is None else shard_of(key, grown)
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).alias("shard"), later.alias("grown_shard"), F.spark_partition_id().alias("task"),
    ))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "task").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "task").orderBy("doc_id"))
    numbered = rows.withColumn("place", place).join(offsets, ["shard", "task"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard"
    )
