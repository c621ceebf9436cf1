"""Scores that a saved model keeps current: who is scored again, and how well the model ranks unseen users."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tripseq.plans import rescoring as RS
from tripseq.sources.tables import Tables

SINCE = datetime(2017, 9, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def runs(spark, sf001, tmp_path_factory):
    t, folder = Tables(spark, sf001), str(tmp_path_factory.mktemp("rescoring"))
    result = RS.daily_rescore(t.user_actions, t.future_orders, SINCE, folder)
    return t, folder, {r.userid: (r.orderType, r.rescored) for r in result.collect()}


def scores(spark, path):
    return {r.userid: r.orderType for r in spark.read.parquet(path).collect()}


def test_only_touched_users_change(spark, runs):
    t, folder, after = runs
    before = scores(spark, f"{folder}/scores_before")
    test = {r.userid for r in t.future_orders.where("split = 'test'").collect()}
    arrived = {r.userid for r in t.user_actions.where(F.col("arrived_at") >= F.lit(SINCE)).select("userid").distinct().collect()}
    assert after.keys() == before.keys() == test
    assert {u for u, (_, again) in after.items() if again} == test & arrived
    assert all(score == before[u] for u, (score, again) in after.items() if not again)
    assert all(0 <= score <= 1 for score, _ in after.values())


def test_repeats_and_rows_of_one_user(spark, runs):
    t, folder, after = runs
    names = f"{folder}/model", SINCE, f"{folder}/scores_before", f"{folder}/scores_again"
    RS.rescore_touched(t.user_actions, t.future_orders, *names)
    assert scores(spark, names[-1]) == {u: s for u, (s, _) in after.items()}

    user = next(u for u, (_, again) in after.items() if not again)
    late = [(user, 9, 1504300000 + i, SINCE + timedelta(days=1)) for i in range(30)]
    more = t.user_actions.union(spark.createDataFrame(late, t.user_actions.schema))
    RS.rescore_touched(more, t.future_orders, *names)
    changed = scores(spark, names[-1])
    assert changed.pop(user) != after[user][0]
    assert all(after[u][0] == s for u, s in changed.items())
