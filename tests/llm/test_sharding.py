import zlib

import pytest
from pyspark.sql import functions as F

from tripseq.llm.sharding import Shard, even_tree, placed, shard_of, with_region

TREE = even_tree(2, 2, 4)


def test_every_row_gets_a_slot(odd_docs, no_docs):
    rows = placed(odd_docs.repartition(7), TREE).collect()
    given = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted((i or -1, len(t) + 1, zlib.crc32(t)) for i, t in given)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.grown_shard for r in rows} == {None}
    assert placed(no_docs, TREE, TREE).count() == 0


def test_repeated_ids_and_rows(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (5, None), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = placed(docs, TREE, TREE).collect()
    assert len(rows) == 5 and all(r.shard == r.grown_shard for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 5


def moves(spark, old, new):
    """How many of 40,000 ids each shard gives to each other one, and how many it holds afterwards."""
    ids = spark.range(40_000).select(shard_of(F.col("id"), old).alias("old"), shard_of(F.col("id"), new).alias("new"))
    counts = {(r["old"], r["new"]): r["count"] for r in ids.groupBy("old", "new").count().collect()}
    sizes = {s.shard: sum(n for (_, b), n in counts.items() if b == s.shard) for s in new}
    return {k: n for k, n in counts.items() if k[0] != k[1]}, sizes


def test_a_new_region_takes_rows_only_into_itself(spark):
    moved, sizes = moves(spark, TREE, with_region(TREE, [1.0]))
    assert {new for _, new in moved} == {16}
    assert all(abs(n - 40_000 / 17) < 250 for n in sizes.values())


def test_weights_rule_and_confine_movement(spark):
    heavier = [Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 9 else 1.0) for s in TREE]
    moved, sizes = moves(spark, TREE, heavier)
    assert abs(sizes[9] - 3 * 40_000 / 18) < 400
    # Region 0 only loses rows, and so does rack 3, the other one in region 1.
    assert all(new >= 8 for _, new in moved)
    assert not any(old >= 8 and new >= 12 for old, new in moved)
    without = [Shard(s.region, s.rack, s.shard, 0.0 if s.shard == 9 else 1.0) for s in TREE]
    assert moves(spark, TREE, without)[1][9] == 0
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [Shard(0, 0, 0, 0.0)])
