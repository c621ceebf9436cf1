"""Repeated passages against a count of all windows in plain Python."""

from collections import Counter

import pytest

from tripseq.llm import repeats


def expected(texts, window):
    words = [(t or "").encode().split() for t in texts]
    runs = [[b" ".join(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
    counts = Counter(r for row in runs for r in row)
    kept = []
    for w, row in zip(words, runs):
        gone = {i + k for i, r in enumerate(row) if counts[r] > 1 for k in range(window)}
        kept.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return kept


@pytest.mark.parametrize("window", [12, 35])
def test_equals_a_count_of_all_windows(spark, documents, odd_docs, window):
    for docs in (documents, odd_docs):
        assert_equals_count(docs, window)


def assert_equals_count(docs, window):
    rows = docs.select("doc_id", "text").collect()
    found = Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeats.without_repeats(docs, window).collect())
    assert found == Counter((r.doc_id, *e) for r, e in zip(rows, expected([r.text for r in rows], window)))


def test_passages_within_one_document_and_at_its_ends(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{passage} middle {passage}", f"start {passage}", "word " * 36, "word " * 35, " ".join(f"q{i}" for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in repeats.without_repeats(docs).collect()}
    assert kept == {0: "middle", 1: "start", 2: "", 3: "", 4: texts[4]}


def test_ids_that_are_missing_or_repeated(spark, no_docs):
    """Made-up passages, shared by rows of one id, rows without an id, and rows that are equal altogether."""
    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    texts = [
        (1, f"{words('a', 50)} {words('b', 60)}"), (1, f"{words('c', 50)} {words('a', 50)}"), (None, f"x {words('b', 60)}"),
        (None, words("d", 70)), (None, words("d", 70)), (2, f"{words('d', 36)} y"), (3, words("e", 90)), (3, words("e", 90)),
        (4, "short text"), (5, "short text"), (None, None), (None, None), (6, words("f", 200_000)), (7, f"{words('f', 40)} z"),
    ]
    assert_equals_count(spark.createDataFrame(texts, "doc_id long, text string"), 35)
    assert repeats.without_repeats(no_docs).count() == 0
