"""Line up the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes. Where both cut at the same place, a group of tokens ends. Tokens that end
at the same byte are linked, and the links of all documents show which tokens of one vocabulary stand for those
of the other.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripseq.llm.lineage import written

#: How a byte-level vocabulary cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: UTF-8 bytes that are tokenized and aligned together, to make good use of numpy; a longer text goes alone.
BYTES_AT_ONCE = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers as the contents of their files, which can be sent to other machines.

    A is a byte-level BPE vocabulary (JSON), which gets a blank before each text; B is a SentencePiece model that
    adds this blank itself.
    """

    byte_level: bytes
    pieces: bytes

    @classmethod
    def from_files(cls, byte_level: str, pieces: str) -> TokenizerPair:
        with open(byte_level, "rb") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    @cached_property
    def a(self) -> tiktoken.Encoding:
        letters, given = _byte_letters(), json.loads(self.byte_level)
        special = {t["content"] for t in given["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in given["model"]["vocab"].items() if t not in special}
        ids = [given["model"]["vocab"]["".join(m)] for m in given["model"]["merges"]]
        if ids != sorted(ids):
            raise ValueError("the vocabulary numbers its tokens in another order than it merges them")
        return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        found = {self.a.encode_single_token(token): token for token in self.a.token_byte_values()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """UTF-8 of each piece, with blanks for their marks; control pieces never come from text."""
        pieces = ((self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size()))
        return [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]

    @cached_property
    def possible_links(self) -> np.ndarray:
        """A-B pairs that can end at the same byte, as a * len(b_bytes) + b, rising.

        One token's bytes must end with the other's, so there are hardly more pairs than bytes in both vocabularies.
        """
        pairs, ends = set(), (defaultdict(list), defaultdict(list))
        for tokens, known in zip((self.a_bytes, self.b_bytes), ends):
            for i, token in enumerate(tokens):
                known[token].append(i)
        for i, token in enumerate(self.a_bytes):
            pairs.update((i, j) for at in range(len(token)) for j in ends[1].get(token[at:], ()))
        for j, token in enumerate(self.b_bytes):
            pairs.update((i, j) for at in range(len(token)) for i in ends[0].get(token[at:], ()))
        return np.sort(np.array([i * len(self.b_bytes) + j for i, j in pairs], np.int64))

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (self.a_bytes, self.b_bytes))

    @cached_property
    def words(self) -> list[str]:
        """Ids as text with what follows: 'id,' and, as the last of a group, 'id|' for A and 'id;' for B."""
        return [f"{i}{end}" for tokens, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(tokens)) for end in ("," + last)]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of A and B for each text; none if the text is null or empty or either's bytes differ from the text."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode() if text else None
            if not all(b"".join(map(known.__getitem__, ids)) == whole for known, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b


@dataclass(frozen=True)
class Groups:
    """Two rows of tokens over the same bytes: the group of each token, and the links as positions in A and B."""

    a: np.ndarray
    b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def coalesced(a_ends: np.ndarray, b_ends: np.ndarray) -> Groups:
    """Groups of overlapping tokens, and the overlapping pairs that end together.

    Both rows of tokens start at 0 and leave no gaps. Sorted by start, a token opens a group if it starts where all
    tokens before it have ended.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([np.append(0, e[:-1])[: len(e)] for e in (a_ends, b_ends)])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.append(False, starts[order][1:] >= reach[:-1])[: len(ends)])
    a_starts, b_starts = starts[: len(a_ends)], starts[len(a_ends) :]
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    count = last - first
    overlap_a = np.repeat(np.arange(len(a_ends)), count)
    overlap_b = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
    together = a_ends[overlap_a] == b_ends[overlap_b]
    return Groups(group[: len(a_ends)], group[len(a_ends) :], overlap_a[together], overlap_b[together])


def _aligned(pair: TokenizerPair, texts: list[str | None]) -> list[pa.Array]:
    """For all texts n_a, n_b, n_groups, groups, links. They are aligned as one, since no token crosses their ends."""
    encoded = pair.encode(texts)
    sizes = [np.fromiter(map(len, rows), np.int64, len(rows)) for rows in encoded]
    a, b = (np.fromiter((i for row in rows for i in row), np.int64, size.sum()) for rows, size in zip(encoded, sizes))
    found = coalesced(np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b]))

    # Tokens as words, group by group: those of A, then those of B.
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (found.a, found.b))
    words = np.empty(len(a) + len(b), np.int64)
    words[np.arange(len(a)) + np.searchsorted(found.b, found.a, "left")] = 2 * a + last_a
    words[np.arange(len(b)) + np.searchsorted(found.a, found.b, "right")] = 2 * (len(pair.a_bytes) + b) + last_b
    words = list(map(pair.words.__getitem__, words.tolist()))
    ends_a, ends = (np.append(0, np.cumsum(n)) for n in (sizes[0], sizes[0] + sizes[1]))
    groups = ["".join(words[low:high])[:-1] for low, high in zip(ends.tolist(), ends[1:].tolist())]

    links = np.searchsorted(pair.possible_links, a[found.linked_a] * len(pair.b_bytes) + b[found.linked_b])
    link_ends = np.searchsorted(found.linked_a, ends_a, "left")
    n_groups = np.diff(np.append(0, np.cumsum(last_a))[ends_a])
    return [
        *map(pa.array, (*sizes, n_groups, groups)),
        pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), pa.array(links, pa.int32())),
    ]


@lru_cache(maxsize=1)
def _here(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The pair with its tables, once for each Python process."""
    return TokenizerPair(byte_level, pieces)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts that are aligned together."""
    first, size = 0, 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if row > first and size + length > BYTES_AT_ONCE:
            yield first, row - first
            first, size = row, 0
        size += length
    if first < len(texts):
        yield first, len(texts) - first


def alignments(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Tokens of both tokenizers in each document: doc_id, n_a, n_b, n_groups, groups, links.

    ``docs`` has doc_id, of any values, and text; other columns are ignored. ``groups`` lists ids as
    'a1,a2|b1;a3|b2,b3'. ``links`` are positions in ``pair.possible_links``, in order. Texts that are null, empty or
    not given back by both tokenizers have no tokens.
    """
    files = docs.sparkSession.sparkContext.broadcast((pair.byte_level, pair.pieces))
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = _here(*files.value)
        for batch in batches:
            for part in (batch.slice(*s) for s in _slices(batch["text"])):
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_aligned(here, part["text"].to_pylist())], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = "n_a long, n_b long, n_groups long, groups string, links array<int>"
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, {found}")


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often each of ``pair.possible_links`` occurs in all documents; its length is bounded by the vocabularies."""
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(len(pair.possible_links), np.int64)
    counts[found["link"].to_numpy()] = found["n"].to_numpy()
    return counts


def with_link_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add to each document how usual its links are: n_links, n_best, count_sum.

    ``count_sum`` sums how often each link's pair is linked in all documents. ``n_best`` counts the links whose pair is
    the most frequent one of its B token, or one of several. The alignments are written once, so texts are tokenized once.
    """
    aligned = written(aligned)
    counts = link_counts(aligned, pair)
    token = pair.possible_links % len(pair.b_bytes)
    best = np.zeros(len(pair.b_bytes), np.int64)
    np.maximum.at(best, token, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == best[token]))

    @F.pandas_udf("struct<n_links:long,n_best:long,count_sum:long>")
    def usual(links: pd.Series) -> pd.DataFrame:
        counts, is_best = shared.value
        rows = [(len(x), np.count_nonzero(is_best[x]), counts[x].sum()) for x in links]
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"])

    return aligned.select("*", usual("links").alias("usual")).select(*aligned.columns, "usual.*")
