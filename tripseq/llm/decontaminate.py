"""Find passages of test sets in documents with one Aho-Corasick automaton.

The automaton reads words, not letters: each word of the test items stands for one symbol, so a window
of ten words is a path of ten nodes. Documents are read once, and hits are mapped back to positions in
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters a-z, digits and everything beyond ASCII make up words; A-Z count as a-z.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Symbols for words start behind the surrogates; NUL stands for words that no item has.
_FIRST_SYMBOL = 0xE000
#: Words of test text in one automaton, about 100 MB. A larger test set is scanned part by part.
PART_WORDS = 200_000

HITS = "struct<n_words:long,spans:array<struct<start:int,end:int,first_word:int,last_word:int>>,items:array<string>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Passages:
    """Word windows of test items, ready to be sent to executors."""

    symbols: dict[bytes, str]
    items: dict[str, tuple[int, list[str]]]  # window -> its number of words, the items that hold it

    @classmethod
    def of(cls, items: list[tuple[str | None, list[bytes]]], window: int) -> "Passages":
        symbols: dict[bytes, str] = {}
        found: dict[str, tuple[int, list[str]]] = {}
        for item, words in items:
            row = "".join(symbols.setdefault(w, chr(_FIRST_SYMBOL + len(symbols))) for w in words)
            size = min(window, len(row))
            for start in range(len(row) - size + 1 if row else 0):
                holders = found.setdefault(row[start : start + size], (size, []))[1]
                if item is not None and item not in holders[-1:]:
                    holders.append(item)
        return cls(symbols, found)

    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for window, value in self.items.items():
            built.add_word(window, value)
        built.make_automaton()
        return built


def _scan(text: str | None, symbols: dict[bytes, str], automaton: ahocorasick.Automaton) -> tuple:
    words = words_of(text or "")
    found = list(automaton.iter("".join(map(symbols.get, words, repeat("\0")))))
    if not found:
        return len(words), [], []
    edges, items = np.zeros(len(words) + 1, np.int32), set()
    for last, (size, holders) in found:
        edges[last - size + 1] += 1
        edges[last + 1] -= 1
        items.update(holders)
    covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    starts, ends = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(~covered[1:] & covered[:-1]) - 1
    places = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    spans = [(places[a][0], places[b][1], int(a), int(b)) for a, b in zip(starts, ends)]
    return len(words), spans, sorted(items)


def _parts(benchmark: DataFrame, window: int) -> Iterator[Passages]:
    """Test items in parts of a bounded number of words, read one partition at a time.

    Longer items are cut into pieces that share all but one word of a window.
    """
    part, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where(F.col("text").isNotNull()).distinct()
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        for start in range(0, max(1, len(words) - window + 1), PART_WORDS):
            part.append((item, words[start : start + PART_WORDS + window - 1]))
            size += len(part[-1][1])
            if size >= PART_WORDS:
                yield Passages.of(part, window)
                part, size = [], 0
    if part:
        yield Passages.of(part, window)


def passage_scans(benchmark: DataFrame, window: int = 10) -> list:
    """One function from a text column to its hits (see HITS) for each part of the test set.

    ``benchmark`` has item_id and text. Any ``window`` consecutive words of an item, or the whole of a
    shorter one, make a passage. Items without words match nothing; an item without an id is found but
    not named. Positions are code points, words count from 0, and both ends of a word range are
    inside. A null text has no words.
    """
    spark = benchmark.sparkSession

    def scan_for(passages: Passages):
        sent = spark.sparkContext.broadcast(passages)

        @F.pandas_udf(HITS)
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton, symbols = sent.value.automaton(), sent.value.symbols
            for texts in batches:
                yield pd.DataFrame([_scan(t, symbols, automaton) for t in texts], columns=["n_words", "spans", "items"])

        return scan

    return [scan_for(p) for p in _parts(benchmark, window) if p.items]


def passage_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat passages of test items: doc_id, n_words, n_hit, items, spans.

    One row for each row of ``docs``, in which only doc_id and text are read. n_hit counts the words
    inside any passage, items are the ids of the items found, sorted as strings, and spans are
    (start, end) in the original text.
    """
    scans = passage_scans(benchmark, window)
    if not scans:
        words = F.coalesce(F.regexp_count("text", F.lit(_ORIGINAL_WORD.pattern)), F.lit(0)).cast("long")
        none = "array<struct<start:int,end:int>>"
        return docs.select("doc_id", words.alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"), F.array().cast(none).alias("spans"))
    keyed = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("print")).alias("row"))
    found = keyed.select("row", "row.doc_id", scans[0](F.col("text")).alias("hits"))
    if len(scans) > 1:  # each part reads the texts in tasks of its own, so that a task holds one automaton
        parts = [keyed.select("row", F.lit(i).alias("part"), scan(F.col("text")).alias("hits")) for i, scan in enumerate(scans[1:])]
        more = reduce(DataFrame.union, parts).where(F.size("hits.spans") > 0)
        more = more.groupBy("row", "part").agg(F.first("hits").alias("hits"))  # equal rows have equal hits
        more = more.groupBy("row").agg(F.flatten(F.collect_list("hits.spans")).alias("spans"), F.flatten(F.collect_list("hits.items")).alias("items"))
        found = found.join(more, "row", "left").select("doc_id", F.struct(
            F.col("hits.n_words").alias("n_words"),
            F.concat("hits.spans", F.coalesce("spans", F.array())).alias("spans"),
            F.array_union("hits.items", F.coalesce("items", F.array())).alias("items"),
        ).alias("hits"))
    return found.select(
        "doc_id", "hits.n_words", _covered("hits.spans", len(scans)).alias("n_hit"),
        F.array_sort("hits.items").alias("items"),
        F.transform("hits.spans", lambda s: F.struct(s["start"], s["end"])).alias("spans"),
    )


def _covered(spans: str, parts: int) -> Column:
    """Number of words under any span; spans of different parts may overlap."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["last_word"] - F.greatest(state["last"], span["first_word"] - 1))
        return F.struct(F.greatest(state["last"], span["last_word"]).alias("last"), (state["n"] + fresh).alias("n"))

    ordered = F.array_sort(spans) if parts > 1 else F.col(spans)
    return F.aggregate(ordered, start, step, lambda state: state["n"])
