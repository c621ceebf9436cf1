"""Tables that batches keep current: they hold all batches, replays add nothing, and only touched months are written."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tripseq.streaming.actions import joined_sessions
from tripseq.streaming.tables import update_months, update_state


def _sums(rows):
    return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(str(path)).select("userid", "n").collect())


def test_state_holds_all_batches_once(spark, tmp_path):
    """Each batch adds 1 to user 9 and brings a user of its own; batches 1 and 3 run twice, as after a restart."""
    for batch in (0, 1, 1, 2, 3, 3):
        rows = spark.createDataFrame([(9, 1), (batch, 10)], "userid bigint, n bigint")
        state = update_state(rows, batch, str(tmp_path), _sums)
        assert sorted(tuple(r) for r in state.collect()) == [*((b, 10) for b in range(batch + 1)), (9, batch + 1)]


def test_replay_after_an_unfinished_batch(spark, tmp_path):
    first, second = (spark.createDataFrame([(u, 5)], "userid bigint, n bigint") for u in (1, 2))
    update_state(first, 0, str(tmp_path), _sums)
    with pytest.raises(ZeroDivisionError):
        update_state(second, 1, str(tmp_path), lambda rows: 1 / 0)
    assert sorted(tuple(r) for r in update_state(second, 1, str(tmp_path), _sums).collect()) == [(1, 5), (2, 5)]


def test_months(spark, tmp_path):
    folder = tmp_path / "t"

    def add(batch, *rows):
        frame = spark.createDataFrame([(u, n, date(2017, m, 1)) for u, n, m in rows], "userid bigint, n bigint, month date")
        update_months(frame, batch, str(folder), _sums)

    def files(month):
        return {f for f in os.listdir(folder / f"month=2017-{month:02}-01") if f.endswith(".parquet")}

    add(0, (1, 1, 1), (1, 2, 2), (2, 5, 2))
    january = files(1)
    for _ in range(2):  # the second time as after a restart
        add(1, (1, 10, 2), (3, 7, 3))
    assert _rows(spark, folder) == [(1, 1), (1, 12), (2, 5), (3, 7)]
    assert files(1) == january
    add(2)
    assert _rows(spark, folder) == [(1, 1), (1, 12), (2, 5), (3, 7)]


def test_late_sessions_join_others(spark):
    spans = [(1, 0, 100), (1, 700, 900), (1, 1501, 1600), (1, 50, 60), (2, 5, 5), (2, 605, 605), (3, None, None)]
    sessions = spark.createDataFrame(spans, "userid long, start long, end long").withColumn("arrived", F.current_timestamp())
    found = joined_sessions(sessions, 600).select("userid", "start", "end").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 900), (1, 1501, 1600), (2, 5, 605), (3, None, None)]
