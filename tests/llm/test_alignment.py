import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripseq.llm import jobs
from tripseq.llm.alignment import coalesced

#: Made up for the tests: control strings as plain text, a mark that pieces use for blanks, and mixed scripts.
TEXTS = ["<s> a </s> <|endoftext|> <0x41>", "a ▁ b", " \n\n  indented\r\n\ttext  ", "naïve Straße 漢字かな 😀😀 it's 12345", "word " * 3000]


def plain_rows(docs):
    """The query's rows, with each tokenizer's own library and loops over bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{jobs.BYTES_FILE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{jobs.PIECES_FILE}")
    seen = {}
    for doc_id, text in docs:
        groups, links = [], []
        if text and "▁" not in text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            letters = [len(a.id_to_token(i)) for i in ids_a]  # one letter for each byte
            sizes = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
            ends_a, ends_b = (dict(zip(np.cumsum(n).tolist(), i)) for n, i in ((letters, ids_a), (sizes, ids_b)))
            part = [], []
            for at in range(1, sum(letters) + 1):
                for ends, ids in zip((ends_a, ends_b), part):
                    ids.extend([ends[at]] if at in ends else [])
                if at in ends_a and at in ends_b:
                    links.append((ends_a[at], ends_b[at]))
                    groups.append("|".join(",".join(map(str, ids)) for ids in part))
                    part = [], []
            seen[doc_id] = len(ids_a), len(ids_b), groups, links
        else:
            seen[doc_id] = 0, 0, [], []
    counts, best = Counter(link for *_, links in seen.values() for link in links), Counter()
    for (_, token), n in counts.items():
        best[token] = max(best[token], n)
    return {
        doc_id: (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                 sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, (n_a, n_b, groups, links) in seen.items()
    }


@pytest.mark.parametrize("size", [1, 1_000_000])
def test_query_equals_plain_rows(spark, odd_docs, tmp_path, monkeypatch, size):
    monkeypatch.setattr("tripseq.llm.alignment.BYTES_AT_ONCE", size)
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {row[0]: tuple(row[1:]) for row in jobs.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert found == plain_rows([(r.doc_id, r.text) for r in docs.collect()])


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.tokenizer_alignment(spark, str(tmp_path)).count() == 0


def test_groups_end_where_both_rows_end():
    found = coalesced(np.array([2, 3, 7, 9]), np.array([3, 5, 7, 8, 9]))
    assert found.a.tolist() == [0, 0, 1, 2] and found.b.tolist() == [0, 1, 1, 2, 2]
    assert list(zip(found.linked_a, found.linked_b)) == [(1, 0), (2, 2), (3, 4)]
