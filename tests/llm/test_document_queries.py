"""Whole queries over documents, column by column, against plain Python versions."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from .test_text_operators import plain_spans, words_of

from tripseq.llm import jobs, pii, quality_rules

#: Made up for the tests: a text of several megabytes, and good prose in a language without a list of stop words.
LONG = "write to some.one@mail.example.org from 10.1.2.3 or call +49 30 1234567\n" * 40_000
RUSSIAN = """Старый мост стоит над рекой, и каждое утро по нему идут люди из соседней деревни на рынок. Анна продаёт
яблоки, её брат чинит лодки, а дедушка Пётр рассказывает детям про долгую зиму, когда лёд держал телегу с лошадью. Вечером
у воды тихо. Рыбаки сушат сети, кто-то поёт вдалеке, и первый поезд гудит за лесом. Завтра будет праздник, поэтому
хозяйки пекут пироги с капустой, моют окна и зовут гостей."""


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    docs = odd_docs.withColumn("lang", F.lit("en")).unionByName(
        spark.createDataFrame([(500, LONG, "en"), (501, RUSSIAN, "ru")], "doc_id long, text string, lang string"), allowMissingColumns=True)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.where("false").write.parquet(f"{path}/none/documents.parquet")
    return path


def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_personal_data(spark, folder):
    given, rows = texts(spark, folder), jobs.personal_data(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(given)
    assert rows[0].__fields__[:7] == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    for row in rows:
        base = plain_spans(given[row.doc_id])
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(s[0] == kind for s in base) for kind in ("email", "ip", "card", "phone")]
        assert row.base_sha256 == sha256(",".join("%s:%d:%d" % s for s in base).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("iban")] == ["%s:%d:%d" % s for s in base]
        assert len(row.scores) == len(base) + row.n_iban
    assert jobs.personal_data(spark, f"{folder}/none").count() == 0


def test_context_decides_on_masks(spark):
    texts = ["server at 10.1.2.3 is down", "updated to version 10.1.2.3 today", "a@mail.example.org, 10.1.2.3"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in docs.select(pii.masked(F.col("text"))).collect()] == [
        "server at [IP] is down", "updated to version 10.1.2.3 today", "[EMAIL], [IP]"]


def test_text_quality(spark, folder):
    given, rows = texts(spark, folder), {r.doc_id: r for r in jobs.text_quality(spark, folder).collect()}
    assert rows.keys() == given.keys()
    for doc_id, row in rows.items():
        words = words_of(given[doc_id])
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert rows[501].kept
    assert jobs.text_quality(spark, f"{folder}/none").count() == 0


def test_stop_words_only_count_in_their_languages(spark):
    rows = [(RUSSIAN, "ru"), (RUSSIAN, None), (RUSSIAN, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    good = quality_rules.good_text(F.col("text"), lang=F.col("lang"))
    assert [r[0] for r in docs.select(good).collect()] == [True, True, False]
