"""Quality rules for documents: a table of thresholds, compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A document passes if the share or mean ``measure`` lies between ``least`` and ``most``.

    A rule with ``languages`` only holds for documents in one of them.
    """

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    languages: tuple[str, ...] = ()


#: Frequent words by language, in lower case.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "was", "be", "are", "this"),
    "de": ("der", "die", "das", "und", "zu", "den", "mit", "von", "ist", "sich", "ein", "nicht"),
    "fr": ("le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "que", "pour"),
    "es": ("el", "los", "las", "y", "con", "se", "por", "una", "del", "al"),
}

RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_share", most=0.5),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02, languages=tuple(STOP_WORDS)),
    Rule("dup_line_share", most=0.6),
)

_PLACE_BITS = 31


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _three(words: Column, place: Column) -> Column:
    return F.concat_ws(" ", F.get(words, place), F.get(words, place + 1), F.get(words, place + 2))


def _repeated(places: Column, words: Column) -> Column:
    """Those of the places whose three words also stand at another of the places, in order."""
    texts = F.sort_array(F.transform(places, lambda p: F.struct(_three(words, p).alias("three"), p.alias("place"))))

    def pick(rows: Column) -> Column:
        def twin(row: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(rows, j)["three"] == row["three"], F.lit(False)) for j in (i - 1, i + 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(rows, twin), lambda row: row["place"]))

    return _bound(texts, pick)


def _repeat_words(words: Column) -> Column:
    """Words inside a run of three words that stands at least twice in the text.

    Sorting one number for each run (hash above, place below) brings equal runs together, so the work
    grows little faster than the text. Only runs with equal hashes are compared as text.
    """
    runs = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.sort_array(F.transform(runs, lambda word, i: F.shiftleft(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), _PLACE_BITS).bitwiseOR(i.cast("long"))))

    def candidates(rows: Column) -> Column:
        def twin(key: Column, i: Column) -> Column:
            same = [
                F.coalesce(F.shiftright(F.get(rows, j), _PLACE_BITS) == F.shiftright(key, _PLACE_BITS), F.lit(False))
                for j in (i - 1, i + 1)
            ]
            return same[0] | same[1]

        mask = F.lit((1 << _PLACE_BITS) - 1)
        return F.transform(F.filter(rows, twin), lambda key: key.bitwiseAND(mask).cast("int"))

    start = F.struct(F.lit(0).alias("done"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, place: Column) -> Column:
        return F.struct((place + 3).alias("done"), (state["n"] + F.least(F.lit(3), place + 3 - state["done"])).alias("n"))

    def covered(places: Column) -> Column:
        counted = F.aggregate(_repeated(places, words), start, step, lambda state: state["n"])
        return F.when(F.size(places) == 0, F.lit(0).cast("long")).otherwise(counted)

    return _bound(_bound(keys, candidates), covered)


def quality_measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text is empty.

    n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``), n_stop_words,
    n_lines and n_dup_lines (lines with a word; those equal to an earlier one), n_repeat_words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, F.lit(r"[\x20\x09-\x0D]+")), "")
    lines = F.filter(F.split(text, F.lit("\n")), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_lines = _bound(lines, lambda rows: F.struct(F.size(rows).alias("all"), F.size(F.array_distinct(rows)).alias("distinct")))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*chain(*STOP_WORDS.values())))).cast("long").alias("n_stop_words"),
            n_lines.alias("lines"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    return _bound(words, counts)


def measure_values(m: Column) -> dict[str, Column]:
    """The measures that rules may name, from a struct of ``quality_measures``."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["lines"]["all"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "repeat_word_share": m["n_repeat_words"] / words,
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "dup_line_share": (m["lines"]["all"] - m["lines"]["distinct"]) / lines,
    }


def passes(m: Column, rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """Whether measured text keeps all rules. An empty text passes only if the rules allow 0 words.

    ``lang`` holds language codes; rules for certain languages leave all others alone, and texts whose code is null.
    Without this column every rule holds for every text.
    """
    values, verdict = measure_values(m), F.lit(True)
    for rule in rules:
        kept = values[rule.measure].between(rule.least, rule.most)
        if rule.languages and lang is not None:
            kept = kept | ~F.coalesce(lang.isin(*rule.languages), F.lit(False))
        verdict = verdict & kept
    return verdict


def good_text(text: Column, rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """Whether a text column keeps all rules, as one expression for a filter; see ``passes``."""
    return _bound(quality_measures(text), lambda m: passes(m, rules, lang))
