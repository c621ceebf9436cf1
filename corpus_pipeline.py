"""From raw documents to the order in which a language model is trained on them.

Each stage gets what the one before kept, as a written table, and passes on whole rows of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripseq.llm import decontaminate, mixing, pii, quality_rules, simhash
from tripseq.llm.lineage import free_name, numbered, written
from tripseq.llm.text import word_count
from tripseq.session import fresh_dir

#: Automata of benchmark passages that a task holds at most, each about 100 MB.
SCANS_AT_ONCE = 4


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return docs.where(quality_rules.good_text(docs["text"], lang=docs["lang"]))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id."""
    return simhash.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    for number, scan in enumerate(decontaminate.passage_scans(benchmark)):
        docs = written(docs) if number and number % SCANS_AT_ONCE == 0 else docs
        docs = docs.where(F.size(scan(docs["text"])["spans"]) == 0)
    return docs


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data; n_chars follows the new text."""
    masked = docs.withColumn("text", pii.masked(docs["text"]))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight: one row for each use of a document, in order of training_time."""
    key = free_name(docs, "_row")
    rows = numbered(docs, key)
    sizes = rows.select(key, "doc_id", "source", word_count(rows["text"]).alias("size"))
    plan = mixing.training_plan(sizes, mixing.alternating_schedules(docs), key=key)
    return mixing.training_order(rows, plan, key=key).drop(key)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark passages", clean_documents),
    ("personal data", private_documents),
    ("source mix", training_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Tables between stages are written below the folder in spark.checkpoint.dir, which all machines share.
    """
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        if number == len(STAGES) - 1:
            return result
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
