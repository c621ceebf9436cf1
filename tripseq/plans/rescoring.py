"""Keep purchase scores current with a saved model.

A model is fitted once and saved. From then on each run loads it and scores only the users for whom rows have arrived;
all other scores are carried over. A run writes the whole score table under a name of its own, beside the one it
started from, so repeating a run gives the same table again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripseq.functions.columns import USER
from tripseq.operators.history import action_profile
from tripseq.operators.recent import recent_gaps
from tripseq.plans import training as TR

ROUNDS = 40


def user_features(users: DataFrame, actions: DataFrame) -> DataFrame:
    """The users with a `features` vector of their whole history and newest gaps.

    Features depend on a user's own actions alone, never on totals over all users, so that a score only changes
    with them. Users without actions have features too, with every value missing.
    """
    joined = users.join(action_profile(actions), USER, "left").join(recent_gaps(actions), USER, "left")
    return TR.assemble(joined, [c for c in joined.columns if c not in users.columns])


def fit_model(actions: DataFrame, future: DataFrame, model: str, params: TR.BoostParams = TR.BoostParams(rounds=ROUNDS)) -> None:
    """Fit on the train users with a label, and save the model in the folder `model` in place of an earlier one."""
    train = future.where((F.col("split") == "train") & F.col("orderType").isNotNull())
    data = TR.in_fixed_order(user_features(train.select(USER, F.col("orderType").cast("double").alias("label")), actions))
    TR.fit(data, params).write().overwrite().save(model)


def score_users(users: DataFrame, actions: DataFrame, model: str) -> DataFrame:
    """(userid, orderType): the saved model's probability of a premium purchase for each of the users."""
    return TR.score(GBTClassificationModel.load(model), user_features(users.select(USER), actions))


def score_test_users(actions: DataFrame, future: DataFrame, model: str, scores: str) -> None:
    """Write a first score table with every test user."""
    test = future.where(F.col("split") == "test").select(USER).distinct()
    score_users(test, actions, model).withColumn("rescored", F.lit(False)).write.mode("overwrite").parquet(scores)


def rescore_touched(actions: DataFrame, future: DataFrame, model: str, since: datetime, old_scores: str, scores: str) -> None:
    """Write the score table `scores`: that in `old_scores`, with new scores for users with rows from `since` on.

    They are scored from all their rows. So are test users that `old_scores` does not know yet.
    """
    old = actions.sparkSession.read.parquet(old_scores).select(USER, F.col("orderType").alias("old"))
    test = future.where(F.col("split") == "test").select(USER).distinct()
    arrived = actions.where(F.col("arrived_at") >= F.lit(since)).select(USER).distinct()
    touched = test.join(arrived, USER, "left_semi").union(test.join(old, USER, "left_anti")).distinct()
    new = score_users(touched, actions.join(touched, USER, "left_semi"), model).withColumn("rescored", F.lit(True))
    updated = test.join(old, USER, "left").join(new, USER, "left")
    updated.select(USER, F.coalesce("orderType", "old").alias("orderType"),
                   F.coalesce("rescored", F.lit(False)).alias("rescored")).write.mode("overwrite").parquet(scores)


def daily_rescore(actions: DataFrame, future: DataFrame, since: datetime, folder: str) -> DataFrame:
    """Scores after two runs: one with the rows that arrived before `since`, one with all.

    One row for each test user: userid, orderType (the probability) and rescored (whether the second run scored them).
    The model and both score tables stay in `folder`.
    """
    model, before, after = f"{folder}/model", f"{folder}/scores_before", f"{folder}/scores_after"
    known = actions.where(F.col("arrived_at") < F.lit(since))
    fit_model(known, future, model)
    score_test_users(known, future, model, before)
    rescore_touched(actions, future, model, since, before, after)
    return actions.sparkSession.read.parquet(after)
