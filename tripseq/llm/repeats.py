"""Remove long passages that stand in more than one place.

A window is a run of consecutive words. Equal windows share their anchor: the smallest hash of the runs of
a few words inside. A document has about one anchor for 13 words, so anchors are counted first, and only
windows whose anchor stands in several places are then counted themselves. Copies of a whole text are
counted as one text, and all their windows are known to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripseq.llm.lineage import written

#: Words in the runs that serve as anchors.
ANCHOR_WORDS = 11
#: Documents that are hashed together, to make good use of numpy.
DOCS_AT_ONCE = 100
#: Stands for every window of a text.
ALL = -1

_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` hashes, by doubling: runs of 1, 2, 4, ... are joined to longer ones."""
    if len(hashes) < size:
        return hashes[:0]
    total, done, part, width = np.zeros(len(hashes) - size + 1, np.uint64), 0, hashes, 1
    while done < size:
        if size & width:
            total = _mixed(total + part[done : done + len(total)])
            done += width
        if done < size:
            part = _mixed(part[:-width] * _MIX + part[width:])
            width *= 2
    return total


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    part, span = values, 1
    while 2 * span <= width:
        part, span = choose(part[:-span], part[span:]), 2 * span
    count = len(values) - width + 1
    return choose(part[:count], part[width - span : width - span + count])


def words_of(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


@dataclass
class _Slice:
    """Some documents, hashed as one long row of words."""

    owner: np.ndarray  # document of each window
    start: np.ndarray  # its first word, counted from the start of the document
    at: np.ndarray  # the same, counted from the start of the slice
    anchor: np.ndarray
    hashes: np.ndarray
    runs: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: list[str | None], window: int) -> "_Slice":
        words = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
        counts = np.maximum(sizes - window + 1, 0)
        owner = np.repeat(np.arange(len(texts)), counts)
        start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = start + np.repeat(np.cumsum(sizes) - sizes, counts)
        runs = _run_hashes(hashes, ANCHOR_WORDS)
        lowest = _sliding(np.minimum, runs, window - ANCHOR_WORDS + 1) if len(at) else runs[:0]
        return cls(owner, start, at, lowest[at], hashes, runs, len(texts))

    def split(self, owner: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
        """Values by document, for rows that are sorted by document."""
        cuts = np.searchsorted(owner, np.arange(1, self.size))
        return zip(*(np.split(v, cuts) for v in values))

    def anchors(self, window: int) -> Iterator[tuple]:
        """For each document, its anchors and how many places each has there."""
        if not len(self.at):
            return iter([(np.array([], np.int64), np.array([], np.int32))] * self.size)
        width = window - ANCHOR_WORDS + 1
        reach = np.zeros(len(self.runs) + width - 1, np.uint64)
        reach[self.at + width - 1] = self.anchor
        places = np.flatnonzero(_sliding(np.maximum, reach, width) == self.runs)
        firsts = np.searchsorted(self.at, places, "right") - 1  # a window of the document that holds the place
        owner, value = self.owner[np.maximum(firsts, 0)], self.runs[places]
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])]))
        counts = np.diff(np.append(new, len(value))).astype(np.int32)
        return self.split(owner[new], value[new].view(np.int64), counts)

    def windows(self, anchors: np.ndarray, window: int) -> Iterator[tuple]:
        """For each document, its windows with one of these anchors: first words, hashes and second hashes."""
        chosen = np.flatnonzero(np.isin(self.anchor, anchors.view(np.uint64)))
        first, second = (_run_hashes(h, window)[self.at[chosen]] for h in (self.hashes, _mixed(self.hashes + _MIX)))
        return self.split(self.owner[chosen], self.start[chosen].astype(np.int32), first.view(np.int64), second.astype(np.uint32).view(np.int32))


def _slices(texts: pd.Series) -> Iterator[slice]:
    return (slice(low, low + DOCS_AT_ONCE) for low in range(0, len(texts), DOCS_AT_ONCE))


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that is made of the row itself: rows with equal keys have equal ids and texts."""
    return docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("print")).alias("row"))


def repeated_windows(keyed: DataFrame, window: int = 35) -> DataFrame:
    """Windows that also start elsewhere, in another document or the same: row, starts (word numbers).

    ``keyed`` has row and text, see ``_keyed``. A text that several rows share has the one start ALL. Texts
    without repeated windows are left out. Texts and windows are compared by 96 bits of hashes.
    """

    @F.pandas_udf("struct<anchor:array<long>,places:array<int>>")
    def anchors_of(texts: pd.Series) -> pd.DataFrame:
        rows = chain.from_iterable(_Slice.of(texts[s].tolist(), window).anchors(window) for s in _slices(texts))
        return pd.DataFrame(rows, columns=["anchor", "places"])

    @F.pandas_udf("struct<start:array<int>,hash:array<long>,check:array<int>>")
    def windows_of(texts: pd.Series, anchors: pd.Series) -> pd.DataFrame:
        rows = chain.from_iterable(
            _Slice.of(texts[s].tolist(), window).windows(np.concatenate(anchors[s].tolist()), window) for s in _slices(texts)
        )
        return pd.DataFrame(rows, columns=["start", "hash", "check"])

    found = written(keyed.select("row", "row.print", F.hash("text").alias("check"), anchors_of("text").alias("a")))
    copied = found.groupBy("print", "check").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = written(found.join(copied, ["print", "check"], "left").select(
        "row", F.col("n").isNotNull().alias("copied"), F.when(F.coalesce(F.col("row") == F.col("first"), F.lit(True)), F.col("a")).alias("a")
    ))
    places = marked.select("row", "copied", F.explode(F.arrays_zip("a.anchor", "a.places")).alias("a")).select("row", "copied", "a.*")
    shared = places.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    suspects = places.join(shared, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"), F.first("copied").alias("copied"))
    windows = (
        keyed.join(suspects, "row").select("row", "copied", windows_of("text", "anchors").alias("w"))
        .select("row", "copied", F.explode(F.arrays_zip("w.start", "w.hash", "w.check")).alias("w")).select("row", "copied", "w.*")
    )
    repeated = windows.groupBy("hash", "check").agg(F.count("*").alias("n")).where("n > 1").select("hash", "check")
    parts = windows.where("NOT copied").join(repeated, ["hash", "check"]).select("row", "start")
    whole = marked.where("copied").select("row", F.lit(ALL).alias("start"))
    return parts.union(whole).groupBy("row").agg(F.collect_set("start").alias("starts"))


def _without(text: str | None, starts: np.ndarray | None, window: int) -> tuple[int, int, str]:
    words = words_of(text)
    total = len(words)
    if starts is not None and starts[0] == ALL:
        starts = np.arange(total - window + 1)
    if starts is not None and len(starts):
        edges = np.bincount(starts, minlength=total + 1) - np.bincount(np.asarray(starts) + window, minlength=total + 1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:total]) == 0)]
    return total, total - len(words), b" ".join(words).decode()


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Documents without the words of repeated windows: doc_id, n_words, n_removed, kept_text.

    A word goes if any window of ``window`` words over it also starts elsewhere in the table; all copies
    go, the first included. Windows are judged on the input. ``kept_text`` has single spaces between
    words. ``docs`` has doc_id and text; other columns are ignored. A null text has no words. Rows are told
    apart by themselves, so ids may be missing or repeated.
    """

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [_without(t, s, window) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    keyed = _keyed(docs)  # read as in the search, so that both share one shuffle
    left = keyed.join(repeated_windows(keyed, window), "row", "left")
    return left.select("row.doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")
