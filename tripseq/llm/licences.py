"""Find documents that are a known licence, or that carry a known licence notice as a line.

Texts are brought to one canonical form and compared by digest, so a licence is found whatever its
case, punctuation, line breaks, copyright lines and spelling.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, after punctuation is gone.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "sub licence": "sublicense", "acknowledgement": "acknowledgment", "copyright owner": "copyright holder",
    "favour": "favor", "favourable": "favorable", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labour": "labor",
    "organisation": "organization", "recognise": "recognize", "wilful": "willful", "non commercial": "noncommercial",
    "whilst": "while", "http": "https",
}
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright|©|\(c\))[^\n]*(?:\d{4}|\(c\)|©|<year>|\[year\]|\[yyyy\])[^\n]*$"
_ALL_RIGHTS = r"(?m)^\s*all rights reserved\.?\s*$"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, line by line, without copyright lines and in one spelling.

    A null text stays null.
    """
    text = F.lower(text)
    marked = text.contains("copyright") | text.contains("(c)") | text.contains("©")
    text = F.when(marked, F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, ""), _ALL_RIGHTS, "")).otherwise(text)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    spelled = text
    for other, usual in EQUIVALENT.items():
        spelled = F.regexp_replace(spelled, rf"\b{other}\b", usual)
    return F.when(text.rlike(rf"\b(?:{'|'.join(EQUIVALENT)})\b"), spelled).otherwise(text)


#: Up to this many known texts are sent to all tasks, so that no line of a document has to travel.
BROADCAST_DIGESTS = 100_000


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence texts and notices that come with the package: licence, text."""
    texts = json.loads(resources.files(__package__).joinpath("licences.json").read_text("utf-8"))
    return spark.createDataFrame([(name, text) for name, all_ in texts.items() for text in all_], "licence string, text string")


def licence_matches(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Documents with a known licence: doc_id, licences (sorted names), whole_text.

    ``whole_text`` says whether an entire document, and not just a line of it, is a known text. Only
    doc_id and text are read, and rows of equal doc_id make one result. Documents without a match,
    null and empty texts are left out. An empty licence table matches nothing.
    """
    digests = (
        licences.select("licence", F.sha2(_one_line(canonical(F.col("text"))), 256).alias("digest"), F.col("text"))
        .where(F.length(_one_line(canonical(F.col("text")))) > 0).select("licence", "digest").distinct()
    )
    if digests.count() <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    texts = docs.select("doc_id", canonical(F.col("text")).alias("canonical"))
    entire = F.struct(_one_line(F.col("canonical")).alias("text"), F.lit(True).alias("whole"))
    lines = F.transform(
        F.split("canonical", F.lit("\n")), lambda line: F.struct(F.trim(line).alias("text"), F.lit(False).alias("whole"))
    )
    units = texts.select("doc_id", F.explode(F.concat(F.array(entire), lines)).alias("unit")).where(F.length("unit.text") > 0)
    return (
        units.select("doc_id", F.sha2("unit.text", 256).alias("digest"), "unit.whole")
        .join(digests, "digest")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text"))
    )
