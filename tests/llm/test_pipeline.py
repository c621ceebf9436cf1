"""The corpus pipeline on a few made-up documents, each there for one stage."""

import random

import corpus_pipeline


def prose(seed, words=80):
    """Made-up English-like text that no stage objects to."""
    draw = random.Random(seed)
    return " ".join(f"word{draw.randint(0, 99999)}" if i % 4 else draw.choice(["the", "of", "and"]) for i in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose(100, 15)
    texts = {
        1: prose(1), 2: prose(1), 3: "spam " * 200, 4: f"{prose(4)} {item} {prose(5)}",
        5: f"{prose(6)} write to some.one@mail.example.org now", 6: None, 7: "", 8: prose(8),
    }
    rows = [(i, t, "en", None if i == 8 else "s", len(t or "")) for i, t in texts.items()] + [(None, prose(9), None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    expected = [{1, 2, 4, 5, 8, None}, {1, 4, 5, 8, None}, {1, 5, 8, None}, {1, 5, 8, None}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ids
    masked = next(r for r in kept.collect() if r.doc_id == 5)
    assert masked.text.endswith("write to [EMAIL] now") and masked.n_chars == len(masked.text)

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= expected[-1] and len(mixed) >= 3
    assert [r.training_time for r in mixed] == sorted(r.training_time for r in mixed)


def test_repeated_and_missing_ids(spark, tmp_path):
    """One row of each text stays and is used once, whatever ids the copies have."""
    rows = [(1, prose(1))] * 3 + [(1, prose(2))] + [(None, prose(3))] * 2 + [(None, prose(4)), (2, prose(1)), (None, prose(1))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = sorted([(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(4))], key=str)
    assert sorted(((r.doc_id, r.text) for r in corpus_pipeline.distinct_documents(spark, docs, str(tmp_path)).collect()), key=str) == expected
    assert sorted(((r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()), key=str) == expected


def test_columns_named_like_those_of_the_stages(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, _bits string, _row string, _used string, _time string, times string"
    docs = spark.createDataFrame([(i, prose(i), "en", "s", 9, "a", "b", "c", "d", "e") for i in (1, 1, 2)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "training_time"]
    assert {tuple(r)[:1] + tuple(r)[5:10] for r in mixed.collect()} == {(i, "a", "b", "c", "d", "e") for i in (1, 2)}


def test_passages_of_items_without_an_id(spark, tmp_path):
    item = prose(100, 15)
    docs = spark.createDataFrame([(1, f"{prose(1)} {item}"), (2, prose(2))], "doc_id long, text string")
    spark.createDataFrame([(None, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r.doc_id for r in corpus_pipeline.clean_documents(spark, docs, str(tmp_path)).collect()] == [2]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
