"""Document quality from learned subword vectors.

Words, pairs of neighbouring words and character runs of a text are hashed to rows of a vector table. The
mean of a document's vectors goes through a softmax. Vectors and output weights are learned together by
stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 3
RATE = 2.0
#: Labelled documents of each class that are used to learn from, at most.
SAMPLE_PER_CLASS = 800

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 0x20
_BYTES = np.random.default_rng(8).integers(0, 2**64, 256, np.uint64)
_PLACES = np.random.default_rng(9).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _buckets(values: np.ndarray) -> np.ndarray:
    return ((values * _ODD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, word pairs and runs of 3 and 4 bytes inside words; none for an empty text.

    A word followed by itself is one and the same pair whatever the word.
    """
    joined = b" ".join(text.encode().split()) if text else b""
    if not joined:
        return np.array([], np.int32)
    line = np.frombuffer(b" " + joined + b" ", np.uint8)
    wide, gap = line.astype(np.uint64), line == _SPACE
    three = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    four = three[:-1] | wide[3:] << np.uint64(24)
    starts = np.flatnonzero(gap)[:-1] + 1
    place = np.arange(1, len(line)) - np.repeat(starts, np.diff(np.append(starts, len(line))))
    words = np.add.reduceat(_BYTES[line[1:]] * _PLACES[np.minimum(place, 63)], starts - 1)
    runs = [three[~gap[1:-1]], four[~(gap[1:-2] | gap[2:-1])] + np.uint64(1 << 40)]
    return np.concatenate([_buckets(v) for v in (words, words[1:] - words[:-1], *runs)])


@dataclass
class QualityModel:
    """A trained classifier, folded into one number for each bucket, since its output has two classes."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without words gets the one of no evidence."""
        found = features(text)
        margin = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> QualityModel:
    """Learn from documents given as (buckets, counts, label). Without both labels, scores stay at 0.5."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = [r for r in rows if len(r[0])] if len({r[2] for r in rows}) == 2 else []
    for step, i in enumerate(np.concatenate([random.permutation(len(rows)) for _ in range(EPOCHS)]) if rows else []):
        buckets, counts, label = rows[int(i)]
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ vectors[buckets]
        margins = mean @ output + bias
        wrong = np.exp(margins - margins.max())
        wrong /= wrong.sum()
        wrong[label] -= 1
        rate = RATE * (1 - step / (EPOCHS * len(rows)))
        # Shares are tiny, so vectors take steps as if each feature counted by the root of its share.
        vectors[buckets] -= rate * np.sqrt(share)[:, None] * (output @ wrong)
        output -= rate * np.outer(mean, wrong)
        bias -= 0.1 * rate * wrong
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit a model to labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (0 or 1; others are ignored). Of each
    class, the ``sample_per_class`` documents with the smallest hash of their id are used, with their
    whole texts. They come to the driver as counts for the buckets of the vector table, so their size is bounded.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    picked = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for label in (0, 1)
    ]

    @F.pandas_udf("struct<buckets:array<int>,counts:array<int>>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([np.unique(features(t), return_counts=True) for t in texts], columns=["buckets", "counts"])

    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    sample = rows.select("doc_id", "label", counted("text").alias("f")).select("doc_id", "label", "f.buckets", "f.counts").toPandas()
    sample = sample.sort_values(["doc_id", "label"], kind="stable")
    return fit([(np.asarray(b), np.asarray(c), int(y)) for b, c, y in zip(sample["buckets"], sample["counts"], sample["label"])])


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Probability that each text of ``docs`` (column text) has label 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(t) for t in texts], dtype="float64")

    return score(docs["text"])
