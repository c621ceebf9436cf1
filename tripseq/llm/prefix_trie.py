"""The trie of conversations that start with the same turns, and what sharing those turns saves.

A node stands for a sequence of turns from the start of at least one conversation; its members are the
conversations that start with it. The smallest member and the depth name a node.

Totals over subtrees come from centroid decomposition (``tree_sums``). So that no task holds the whole trie,
it is first cut into blocks of bounded weight: subtrees below the limit, and above them chains whose weights
lie between two multiples of it. Blocks are summed in parallel, then the few chains as a tree of their own.
"""

from __future__ import annotations

import math
from hashlib import sha256
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.llm.lineage import written
from tripseq.llm.text import word_count
from tripseq.llm.tree_sums import subtree_sums
from tripseq.operators.joins import join_per_user

#: Least limit for the weight of a block; one turn of one conversation weighs 1.
BLOCK_WEIGHT = 20_000
#: Nodes are sent to all tasks up to this number; beyond it only those shared by very many conversations are.
BROADCAST_NODES = 100_000
#: Conversation numbers that one piece of a member list spans.
MEMBER_SPAN = 10_000

SUMS = ["n_children", "n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth"]
_SUMMED = "block_conv long, block_depth int, conv_id long, depth int, n_children long, n_leaves long, saved_tokens long"


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every start of every conversation: conv_id, depth, node (a hash of its turns), n_words of its last text, left.

    ``left`` counts the starts of the conversation from this one on. Only hashes of texts are shuffled. A node's
    hash combines 128-bit hashes of its turns with their places, so it needs no earlier node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(True).alias("said"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"), word_count(text).alias("n_words"),
    )
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    starts = known.where(F.col("conv_id").isNotNull()).distinct().withColumn("said", F.lit(False))
    rows = starts.unionByName(hashed, allowMissingColumns=True)

    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "a", "b")
    placed = rows.withColumn("depth", F.row_number().over(order) - 1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def combined(*parts: str) -> Column:
        return F.bit_xor(F.when(F.col("said"), F.xxhash64(*parts)).otherwise(F.lit(0))).over(so_far)

    return placed.select(
        "conv_id", "depth", F.struct(combined("depth", "a", "b").alias("a"), combined("b", "a", "depth").alias("b")).alias("node"),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        (F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth")).alias("left"),
    )


def _blocks(paths: DataFrame, limit: int) -> DataFrame:
    """The paths with each node's name and parent, and the name of the top of its block."""
    nodes = written(paths.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.sum("left").alias("weight"),
        F.count_if(F.col("left") == 1).alias("n_ends"),
    ))
    named = join_per_user(paths, nodes, "node", BROADCAST_NODES)
    order = Window.partitionBy("conv_id").orderBy("depth")
    band = F.floor(F.col("weight") / limit)
    top = F.when(F.coalesce(band != F.lag(band).over(order), F.lit(True)), F.struct("first", "depth"))
    blocks = named.withColumn("parent_conv_id", F.lag("first").over(order)).withColumn("heavy", band > 0).withColumn("top", top)
    blocks = blocks.withColumn("block", F.last("top", ignorenulls=True).over(order))
    return blocks.withColumn("parent_block", F.lag("block").over(order)).drop("node")


def _summed(forest: DataFrame, pieces: int) -> DataFrame:
    """Subtree sums within each block; ``n_children`` gains the children in the block."""

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        names = pd.MultiIndex.from_frame(rows[NODE])
        parent = names.get_indexer(pd.MultiIndex.from_frame(rows[["up_conv", "up_depth"]]))
        values = rows[["n_leaves", "saved_tokens"]].to_numpy(np.int64).T
        rows["n_leaves"], rows["saved_tokens"] = subtree_sums(parent, rows["weight"].to_numpy(), values)
        rows["n_children"] += np.bincount(parent[parent >= 0], minlength=len(rows))
        return rows[["block_conv", "block_depth", *NODE, *SUMS]]

    keyed = forest.withColumn("piece", F.pmod(F.xxhash64("block_conv", "block_depth"), F.lit(pieces)))
    return keyed.groupBy("piece").applyInPandas(sums, _SUMMED)


def _passed_up(tops: DataFrame) -> DataFrame:
    """What the tops of finished blocks add to their parents."""
    return tops.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )


def _with_added(nodes: DataFrame, added: DataFrame) -> DataFrame:
    total = nodes.select(*NODE, *SUMS).unionByName(added).groupBy(NODE).agg(*(F.sum(c).alias(c) for c in SUMS))
    return nodes.drop(*SUMS).join(total, NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_weight: int = BLOCK_WEIGHT) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the members that end at each node.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by ``turn``, null
    first, and equal ones by their content; a null role or text counts as empty. Rows without a conv_id belong to
    no conversation and are left out. ``conversations`` (conv_id) may also name some without turns, which end at
    the root. Without any conversation there are no nodes.

    Nodes: conv_id (smallest member), depth (turns), parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, which includes the node) and saved_tokens: words that
    need not be processed again if each node is processed once instead of once for each member, summed over its subtree.
    Ends: conv_id, depth, member.
    """
    paths = written(prefixes(turns, conversations))
    whole = paths.where("depth = 0").agg(F.sum("left")).first()[0] or 0
    limit = max(block_weight, math.isqrt(whole))
    pieces = -(-whole // limit) or 1
    blocks = written(_blocks(paths, limit))
    ends = blocks.where("left = 1").select(F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("member"))

    is_top = F.col("top").isNotNull()
    nodes = blocks.where(F.col("conv_id") == F.col("first")).select(
        *NODE, "parent_conv_id", "n_convs", "weight", "heavy", is_top.alias("is_top"), "parent_block",
        F.col("block.first").alias("block_conv"), F.col("block.depth").alias("block_depth"),
        F.when(is_top, F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("up_conv"),
        F.when(is_top, F.lit(-1)).otherwise(F.col("depth") - 1).alias("up_depth"),
        F.lit(0).cast("long").alias("n_children"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
    )
    named = nodes.select(*NODE, "parent_conv_id", "n_convs", "is_top")
    light = written(_summed(nodes.where("not heavy"), pieces).join(named, NODE))
    heavy = written(_with_added(nodes.where("heavy"), _passed_up(light.where("is_top and depth > 0"))))

    # Chains as nodes: at most about three times the whole weight over the limit, so no more than a few limits.
    chains = heavy.groupBy("block_conv", "block_depth").agg(
        F.max("weight").alias("weight"), F.max(F.when(F.col("is_top"), F.struct("parent_conv_id", "parent_block"))).alias("up"),
        *(F.sum(c).alias(c) for c in SUMS),
    ).select(
        F.lit(0).cast("long").alias("block_conv"), F.lit(0).alias("block_depth"), F.col("block_conv").alias("conv_id"),
        F.col("block_depth").alias("depth"), "weight", "up.parent_conv_id", *SUMS,
        F.coalesce("up.parent_block.first", F.lit(0)).alias("up_conv"), F.coalesce("up.parent_block.depth", F.lit(-1)).alias("up_depth"),
    )
    chains = written(chains)
    chain_sums = _summed(chains, 1).join(chains.select(*NODE, "parent_conv_id"), NODE)
    heavy_sums = _summed(_with_added(heavy, _passed_up(chain_sums.where("depth > 0"))), pieces)
    result = light.drop("is_top").unionByName(heavy_sums.join(named.drop("is_top"), NODE))
    return result.select(*NODE, "parent_conv_id", "n_convs", *SUMS), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """For nodes where conversations end, the SHA-256 of their numbers, rising and comma-joined: conv_id, depth, digest.

    Lists are joined in pieces first and then hashed as a stream, so no list is ever held whole.
    """
    piece = F.floor(F.col("member") / MEMBER_SPAN).alias("piece")
    members = F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("members")
    pieces = ends.groupBy(*NODE, piece).agg(members)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, members in zip(batch["conv_id"], batch["depth"], batch["members"]):
                if (conv_id, depth) == node:
                    digest.update(b"," + members.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), sha256(members.encode())
            yield pd.DataFrame(done, columns=[*NODE, "digest"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "digest"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.select(*NODE, "members").mapInPandas(digests, "conv_id long, depth int, digest string")
