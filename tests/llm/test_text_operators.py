"""Operators that look at one document at a time, against plain Python versions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripseq.llm import decontaminate, licences, pii, quality_rules, token_counts

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def test_quality_measures(documents, odd_docs):
    def expected(text):
        words = words_of(text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    for docs in (documents, odd_docs):
        m = quality_rules.quality_measures(F.col("text"))
        for row in docs.select("text", m.alias("m")).collect():
            m = row.m
            found = m.n_words, m.word_chars, m.n_symbols, m.lines.all - m.lines.distinct, m.n_repeat_words
            assert found == expected(row.text)


def test_quality_rules_keep_good_documents(spark, sf001, documents):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    judged = documents.join(labels, "doc_id").select("quality", "text", quality_rules.good_text(F.col("text")).alias("kept"))
    for row in judged.collect():
        assert row.kept == (row.quality == 1 and len(words_of(row.text)) >= 50)
    loose = quality_rules.good_text(F.col("text"), (quality_rules.Rule("n_words", most=3),))
    assert spark.createDataFrame([("a b",), ("a b c d",), (None,)], "text string").where(loose).count() == 2


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            checks = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and pii.luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if checks[kind]:
                found.append((m.start(), list(PATTERNS).index(kind), kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data(documents, odd_docs):
    for docs in (documents, odd_docs):
        for row in docs.select("text", pii.personal_data(F.col("text")).alias("found")).collect():
            assert [(s.kind, s.start, s.end) for s in row.found if s.kind != "iban"] == plain_spans(row.text)


def test_check_digits_context_and_masks():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    # The account number is the usual example in descriptions of the format.
    text = "IBAN DE89 3704 0044 0532 0130 00 at the bank"
    assert [s[0] for s in pii.find_spans(text) if s[0] == "iban"] == ["iban"]
    assert not [s for s in pii.find_spans(text.replace("DE89", "DE88")) if s[0] == "iban"]
    assert pii.mask("mail a.b@c.org!", 0) == "mail [EMAIL]!"
    near, far = pii.find_spans("my phone: +1 202 555 0100"), pii.find_spans("build +1 202 555 0100")
    assert near[0][3] > far[0][3]
    assert pii.mask("build +1 202 555 0100", 0.5) == "build +1 202 555 0100"


def test_ibans_end_where_their_country_says():
    # Account numbers from descriptions of the format, in sentences made up for the test.
    german, norwegian = "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"
    for iban in (german, german.replace(" ", ""), norwegian, norwegian.replace(" ", "")):
        for before in ("", "REF AB12 "):
            for after in ("", " 12 May", " BIC COBADEFF", " EUR 500", " 2024-05-12", f" {german}"):
                found = [(s[1], s[2]) for s in pii.find_spans(before + iban + after) if s[0] == "iban"]
                assert found[0] == (len(before), len(before + iban)) and len(found) == 1 + (after[1:] == german)
    assert pii.mask(f"{german} EUR 500", 0) == "[IBAN] EUR 500"


def fold(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("part_words", [200_000, 300])
def test_benchmark_passages(spark, sf001, documents, odd_docs, monkeypatch, part_words):
    """In one automaton and in several."""
    monkeypatch.setattr(decontaminate, "PART_WORDS", part_words)
    given = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text")
    extra = spark.createDataFrame([(900, "same line"), (901, None), (902, "?!"), (None, "sat on the mat")], given.schema)
    items = given.union(extra)
    windows = {}
    for item, text in items.collect():
        words = fold(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    for docs in (documents, odd_docs):
        found = {r.doc_id: r for r in decontaminate.passage_hits(docs, items).collect()}
        for doc_id, text in docs.select("doc_id", "text").collect():
            words, hit, names = fold(text), set(), set()
            for size in sizes:
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        names |= windows[tuple(words[i : i + size])]
            row = found[doc_id]
            assert (row.n_words, row.n_hit) == (len(words), len(hit))
            assert row["items"] == sorted(str(n) for n in names - {None})
            if part_words > 300:
                assert [w for s in row.spans for w in fold(text[s.start : s.end])] == [words[i] for i in sorted(hit)]


def test_benchmark_item_longer_than_a_part(spark, monkeypatch):
    """A made-up item without blanks is cut in pieces, and passages across the cuts are found."""
    monkeypatch.setattr(decontaminate, "PART_WORDS", 100)
    words = [f"w{i}" for i in range(350)]
    texts = [" ".join(words[i : i + 10]) for i in range(341)] + [" ".join(words), "w1 w2 w4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(spark.createDataFrame([(0, texts[0])] * 2, "a long, b string"))
    found = decontaminate.passage_hits(docs, spark.createDataFrame([(7, "-".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in found) == sorted(
        [(0, 10, ["7"])] * 2 + [(i, 10, ["7"]) for i in range(341)] + [(341, 350, ["7"]), (342, 0, [])])


def test_benchmark_without_items(spark, odd_docs):
    hits = decontaminate.passage_hits(odd_docs, spark.createDataFrame([], "item_id long, text string"))
    assert hits.where("n_hit > 0").count() == 0 and hits.count() == odd_docs.count()


def test_licences(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT'").orderBy(F.length("text").desc()).first().text
    texts = {
        1: "The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n" + mit[mit.index("Permission"):].upper().replace("\n", "  "),
        2: "Some prose.\nreleased under the MIT Licence!\nMore prose.", 3: "not released under the MIT License at all", 4: None, 5: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.licence_matches(docs, known).collect()}
    assert found == {1: (["MIT"], True), 2: (["MIT"], False)}
    assert licences.licence_matches(docs, known.where("false")).count() == 0


def test_entire_licences_are_known(spark):
    """Each as one long text in capitals, with another owner."""
    ends = {
        "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE", "Public License instead of this License."),
        "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE", "why-not-lgpl.html>."),
        "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE", "That's all there is to it!"),
        "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE", "for the\nLibrary."),
        "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0."),
        "CC0-1.0": ("Creative Commons Legal Code", "this CC0 or use of the Work."),
        "BSD-2-Clause": ("Redistribution and use", "POSSIBILITY OF SUCH DAMAGE."),
    }
    known = licences.known_licences(spark)
    entire = {}
    for name, text in known.collect():
        if name in ends and len(text) > 1000 and text.startswith(ends[name][0]):
            entire.setdefault(name, text)
    assert entire.keys() == ends.keys()
    assert all(" ".join(text.split()).endswith(" ".join(ends[name][1].split())) for name, text in entire.items())
    docs = spark.createDataFrame([(n, f"Copyright (c) 2020 Some One\n\n{t.upper()}\n") for n, t in entire.items()], "doc_id string, text string")
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.licence_matches(docs, known).collect()}
    assert found == {name: ([name], True) for name in ends}


def test_token_counts_equal_greedy_cuts(spark, documents, odd_docs):
    pieces = {p.encode() for p in ("▁", "▁the", "▁th", "he", "her", "eri", "in", "ing", "ingl", "é", "tion", "ion", "on", "an", "and", "ndx")}

    def cut(word):
        count = 0
        while word:
            word = word[max((n for n in range(1, min(9, len(word)) + 1) if word[:n] in pieces), default=1) :]
            count += 1
        return count

    for docs in (documents.limit(200), odd_docs):
        for row in docs.select("text", token_counts.piece_counts(spark, F.col("text"), pieces).alias("n")).collect():
            assert row.n == sum(cut("▁".encode() + w.encode()) for w in words_of(row.text))
