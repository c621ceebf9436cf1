"""Jobs over a folder of tables: each reads its tables as ``<root>/<name>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripseq.llm import (
    alignment, classifier, decontaminate, licences, mixing, pii, prefix_trie, quality_rules, repeats, sharding, simhash,
    token_counts,
)
from tripseq.llm.text import word_count

#: Vocabulary of the token counts, in the folder that TOKENIZER_DIR names.
PIECES_FILE = "piece_bpe_32k.model"
#: Byte-level vocabulary that is compared with it.
BYTES_FILE = "byte_bpe_50k.json"
KEEP_SCORE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_count(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word pieces in each document: doc_id, n_tokens."""
    docs = _table(spark, root, "documents")
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return docs.select("doc_id", token_counts.piece_counts(spark, F.col("text"), pieces).alias("n_tokens"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and when it first does."""
    docs = _table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = mixing.training_plan(docs, mixing.alternating_schedules(_table(spark, root, "documents")))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", F.array_min("times").alias("first_time")
    ).orderBy("first_time", "doc_id")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of the benchmark, and the items they come from."""
    hits = decontaminate.passage_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are a known licence or carry a known licence notice."""
    return licences.licence_matches(_table(spark, root, "documents"), licences.known_licences(spark))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans as kind:start:end, and how sure each of them is."""
    found = _table(spark, root, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "iban")
    return found.select(
        "doc_id", *(count(kind) for kind in pii.KINDS if kind != "iban"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), count("iban"),
        F.col("found.score").alias("scores"),
    )


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    measured = _table(spark, root, "documents").select("doc_id", "lang", quality_rules.quality_measures(F.col("text")).alias("m"))
    m = F.col("m")
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols",
        (m["lines"]["all"] - m["lines"]["distinct"]).cast("long").alias("n_dup_lines"), "m.n_repeat_words",
        ((m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])).alias("base_failed"),
        quality_rules.passes(m, lang=F.col("lang")).alias("kept"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    left = repeats.without_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of each document by a classifier that learned from four fifths of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")

    def held_out(doc_id):
        return F.crc32(doc_id.cast("string")) % 5 == 0

    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    score = classifier.quality_score(docs, classifier.train(docs, known))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )


def shared_prefixes(turns: DataFrame, conversations: DataFrame, block_weight: int = prefix_trie.BLOCK_WEIGHT) -> DataFrame:
    """Nodes of the trie of conversations, with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations, block_weight)
    digests = prefix_trie.member_digests(ends)
    return nodes.join(digests, prefix_trie.NODE, "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place in it for each document, and its shard once a 17th one is added."""
    tree = sharding.even_tree(regions=2, racks=2, shards=4)
    docs = _table(spark, root, "documents")
    return sharding.placed(docs, tree, sharding.with_region(tree, [1.0])).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its pairs of tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair.from_files(os.path.join(folder, BYTES_FILE), os.path.join(folder, PIECES_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.alignments(_table(spark, root, "documents"), pair).withColumn("groups_sha256", digest)
    return alignment.with_link_counts(aligned.drop("groups"), pair).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
