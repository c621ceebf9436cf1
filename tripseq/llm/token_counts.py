"""Count word pieces without building them.

A greedy tokenizer takes the longest vocabulary entry at each point of a word. The automaton here does
the same in one pass over the bytes: where no entry goes on, a failure link leads to the node of what
is left over once the finished pieces are gone, and the node knows how many pieces those were.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Stands before every word in vocabularies of this kind.
WORD_MARK = "▁".encode()
#: Counts that each Python worker remembers.
REMEMBERED_WORDS = 200_000


@dataclass
class PieceAutomaton:
    edges: dict[int, int]  # node * 256 + byte -> node
    failure: list[int]
    popped: list[int]  # pieces that are finished when the failure link is taken

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "PieceAutomaton":
        """Build it from vocabulary entries. Every single byte counts as an entry, so any text can be cut."""
        edges: dict[int, int] = {}
        parents, whole = [(0, 0)], [False]
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                if (node << 8 | byte) not in edges:
                    edges[node << 8 | byte] = len(parents)
                    parents.append((node, byte))
                    whole.append(False)
                node = edges[node << 8 | byte]
            whole[node] = True
        children: list[list[int]] = [[] for _ in parents]
        for child, (parent, _) in enumerate(parents[1:], 1):
            children[parent].append(child)
        failure, popped, waiting = [0] * len(parents), [0] * len(parents), deque(children[0])
        while waiting:
            node = waiting.popleft()
            waiting.extend(children[node])
            if whole[node]:
                popped[node] = 1
                continue
            parent, byte = parents[node]
            count, left = popped[parent], failure[parent]
            while (left << 8 | byte) not in edges:
                count, left = count + popped[left], failure[left]
            failure[node], popped[node] = edges[left << 8 | byte], count
        return cls(edges, failure, popped)

    def count(self, word: bytes) -> int:
        edges, failure, popped = self.edges, self.failure, self.popped
        node = total = 0
        for byte in word:
            after = edges.get(node << 8 | byte)
            while after is None:
                total += popped[node]
                node = failure[node]
                after = edges.get(node << 8 | byte)
            node = after
        while node:
            total += popped[node]
            node = failure[node]
        return total


def load_pieces(path: str) -> list[bytes]:
    """Vocabulary entries of a sentencepiece model file, without its control and byte entries."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [model.id_to_piece(i).encode() for i in plain]


def piece_counts(spark: SparkSession, text: Column, pieces: Iterable[bytes]) -> Column:
    """Number of greedy longest-match pieces in a text column.

    Words end at ASCII white space, which itself has no pieces, and begin with WORD_MARK. Bytes that
    no entry covers count one piece each. A null or empty text has none. The automaton is sent to the
    executors; its size is that of the vocabulary.
    """
    sent = spark.sparkContext.broadcast(PieceAutomaton.of(pieces))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = sent.value
        of_word = lru_cache(REMEMBERED_WORDS)(lambda word: automaton.count(WORD_MARK + word))
        for texts in batches:
            yield pd.Series([sum(map(of_word, t.encode().split())) if t else 0 for t in texts], dtype="int64")

    return count(text)
