import pytest
from pyspark.sql import functions as F

from tripseq.llm import mixing
from tripseq.llm.text import word_count


def targets(sizes, weights, most=3):
    """Share everything by weight, cut what is too much, and share the rest again."""
    total, result, open_ = sum(sizes.values()), {}, dict(weights)
    while True:
        level = (total - sum(result.values())) / sum(open_.values())
        full = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not full:
            return result | {s: level * w for s, w in open_.items()}
        for s in full:
            result[s] = most * sizes[s]
            del open_[s]


def sized(docs):
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


@pytest.mark.parametrize("rows", [50_000, 40])
def test_sources_reach_their_targets(documents, monkeypatch, rows):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", rows)
    docs = sized(documents)
    plan = mixing.training_plan(docs, mixing.alternating_schedules(docs)).collect()
    sizes = {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    wanted = targets(sizes, weights)
    for source, size in sizes.items():
        own = [r for r in plan if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(wanted[source])
        assert abs(sum(r.taken for r in own) - wanted[source]) <= max(r.size for r in own)
        assert all(r.taken == r.size * len(r.times) <= 3 * r.size for r in own)
    again = mixing.training_plan(docs.repartition(7), mixing.alternating_schedules(docs)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in plan}


def test_time_follows_the_schedule(spark):
    """A source that only starts at half time, and one that fades out."""
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("source"), F.lit(10).alias("size"))
    schedules = spark.createDataFrame(
        [("early", [(0.0, 0.5, 3.0), (0.5, 1.0, 1.0)]), ("late", [(0.0, 0.5, 0.0), (0.5, 1.0, 4.0)])],
        "source string, phases array<struct<since:double,until:double,weight:double>>",
    )
    order = mixing.training_order(docs, mixing.training_plan(docs, schedules)).collect()
    times = {s: [r.training_time for r in order if r.source == s] for s in ("early", "late")}
    assert [r.training_time for r in order] == sorted(r.training_time for r in order)
    assert min(times["late"]) >= 0.5 and abs(sum(t < 0.5 for t in times["early"]) - 750) <= 1


def test_odd_rows(odd_docs, no_docs):
    docs = sized(odd_docs)
    plan = mixing.training_plan(docs, mixing.alternating_schedules(docs))
    assert plan.count() == odd_docs.count() and plan.where("taken > 3 * size").count() == 0
    assert mixing.training_order(odd_docs, plan).columns == [*odd_docs.columns, "training_time"]
    assert mixing.training_plan(sized(no_docs), mixing.alternating_schedules(no_docs)).count() == 0
