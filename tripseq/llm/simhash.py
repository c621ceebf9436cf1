"""Near-duplicate documents by SimHash fingerprints.

Texts with nearly the same word runs get fingerprints that differ in few of their 64 bits. To link such
fingerprints without comparing all of them, they first meet by bit blocks: if at most three bits differ, at
least two of five blocks are equal. Where many meet, a table of Hamming distances to fixed reference
fingerprints (pivots) decides: two fingerprints within three bits cannot differ by more than three in
their distance to any pivot. Pairs that pass are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripseq.llm.components import connected_components
from tripseq.llm.lineage import free_name, numbered, written

HASH_SEED = 42
#: Reference fingerprints: the first outputs of a generator with a fixed seed.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)
#: Fingerprints that one task compares with each other at most, twice over.
TILE = 20_000
#: Groups up to this size are compared side by side with all others of their batch.
SMALL_GROUP = 32

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text, as a signed number: a bit is set if over half of the shingle hashes have it.

    A-Z count as a-z; words end at ASCII white space. A text with fewer words than a shingle is one
    shingle, and a null text or one without words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    pieces = map(joined.__getitem__, map(slice, starts, (ends[size - 1 :] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, len(starts))
    set_bits = np.zeros(64, np.int64)
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    for bit in range(8):  # eight counters at a time, one in each byte; 255 hashes cannot overflow them
        lanes = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(1, dtype=np.uint64)
        set_bits[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(0)
    value = sum(1 << i for i in np.flatnonzero(2 * set_bits > len(hashes)).tolist())
    return value - (1 << 64) if value >> 63 else value


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of a text column, see ``fingerprint``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _meeting_keys(bits: Column, max_bits: int) -> Column:
    """One number for each choice of blocks; close fingerprints share at least one of these numbers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    keys = []
    for number, chosen in enumerate(combinations(zip(edges, edges[1:]), 2)):
        key = F.lit(number).cast("long")
        for low, high in chosen:
            part = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            key = F.shiftleft(key, high - low).bitwiseOR(part)
        keys.append(key)
    return F.array(*keys)


def _close(prints: np.ndarray, table: np.ndarray, a: np.ndarray | int, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs are close: the pivot table discards, the bits of the rest decide."""
    near = np.flatnonzero((np.abs(table[a] - table[b]) <= max_bits).all(-1))
    first = prints[a] if np.isscalar(a) else prints[a[near]]
    return near[np.bitwise_count(first ^ prints[b[near]]) <= max_bits]


def _spanning_links(prints: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that hold each cluster of a group together, at most one for each fingerprint.

    A fingerprint that is reached leaves the search, so dense clusters are quick.
    """
    free = np.arange(len(prints))
    while len(free) > 1:
        waiting, free = [int(free[0])], free[1:]
        while waiting and len(free):
            at = waiting.pop()
            found = _close(prints, table, at, free, max_bits)
            if len(found):
                yield at, free[found]
                waiting += free[found].tolist()
                free = np.delete(free, found)


def _links_in(groups: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links among the rows of each complete group (column group); rows come sorted by group."""
    prints = groups["bits"].to_numpy().view(np.uint64)
    nodes, group = groups["node"].to_numpy(), groups["group"].to_numpy()
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    pairs = []
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero(small[:-step] & (group[step:] == group[:-step])) if step < len(group) else np.array([], int)
        if not len(a):
            break
        a = a[_close(prints, table, a, a + step, max_bits)]
        pairs.append((nodes[a], nodes[a + step]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        own = slice(start, start + size)
        for at, found in _spanning_links(prints[own], table[own], max_bits):
            pairs.append((np.full(len(found), nodes[own][at]), nodes[own][found]))
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.array([], np.int64) for i in (0, 1))
    return pd.DataFrame({"a": a, "b": b})


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart, directly or through others.

    ``prints`` has node (an id) and bits (a fingerprint), each fingerprint once. Groups that meet in more
    than TILE fingerprints are cut into tiles, and each pair of tiles is searched by itself.
    """
    met = prints.select("node", "bits", F.explode(_meeting_keys(F.col("bits"), max_bits)).alias("key"))
    sizes = met.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / TILE)
    own = F.pmod(F.xxhash64("bits"), tiles)
    tile_pairs = F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    grouped = met.join(sizes, "key").select("node", "bits", F.explode(tile_pairs).alias("group"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            if not len(batch):
                continue
            begun = batch["group"].to_numpy() == batch["group"].iat[-1]
            if begun.all() and (not held or held[-1]["group"].iat[-1] == batch["group"].iat[0]):
                held.append(batch)  # the whole batch belongs to one group that may go on
                continue
            yield _links_in(pd.concat([*held, batch[~begun]]), max_bits)
            held = [batch[begun]]
        if held:
            yield _links_in(pd.concat(held), max_bits)

    return grouped.repartition("group").sortWithinPartitions("group").mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (16 hex digits), component_id.

    ``docs`` has a whole-number doc_id and text; other columns are ignored. Documents are linked if their
    fingerprints differ in at most ``max_bits`` bits, and component_id is the smallest doc_id that can be reached
    over links. Documents without words are linked with one another. Rows without a doc_id keep their
    fingerprint and get the component of the others, or null if there are none.

    Equal fingerprints are reduced to one before any search, so copies cost nothing more.
    """
    marked = written(docs.select("doc_id", simhash(F.col("text"), shingle).alias("bits")))
    prints = written(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    found = connected_components(close_links(prints.where("node IS NOT NULL"), max_bits))
    components = prints.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest doc_id, or without any if all lack it.

    Groups are those of ``near_duplicates``, but rows are told apart by themselves and not by doc_id: copies
    under one id or without an id are dropped too, and different texts under one id all stay.
    """
    bits, row = free_name(docs, "_bits"), free_name(docs, "_row")
    rows = numbered(docs.withColumn(bits, simhash(F.col("text"), shingle)), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    prints = written(rows.groupBy(F.col(bits).alias("bits")).agg(first.alias("first")))
    found = connected_components(close_links(prints.select(F.col("bits").alias("node"), "bits"), max_bits))
    groups = prints.join(found.withColumnRenamed("node", "bits"), "bits", "left").groupBy(F.coalesce("component", "bits").alias("group"))
    kept = groups.agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
