import numpy as np
from pyspark.sql import functions as F

from tripseq.llm import classifier


def test_held_out_accuracy(spark, sf001, documents, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = classifier.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", classifier.quality_score(documents, model).alias("score"))
    judged = scored.join(labels.where(held_out), "doc_id").collect()
    assert len(judged) > 50
    assert np.mean([(r.score >= 0.3) == (r.label == 1) for r in judged]) > 0.95
    assert odd_docs.select(classifier.quality_score(odd_docs, model).alias("s")).where("s BETWEEN 0 AND 1").count() == odd_docs.count()
    assert classifier.train(documents, labels).score("the end") == classifier.train(documents.repartition(5), labels).score("the end")
    assert classifier.train(no_docs, labels).score("anything") == 0.5


def test_a_repeated_word_is_one_feature():
    same = set(classifier.features("one one one")) & set(classifier.features("zwei zwei zwei"))
    assert same and not set(classifier.features("one")) & set(classifier.features("zwei"))
    assert len(classifier.features(None)) == len(classifier.features(" \n")) == 0
