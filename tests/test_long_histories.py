"""Users with very long histories take other routes through medians and joins; results stay the same."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tripseq.operators import joins
from tripseq.sources.tables import Tables


def test_join_gives_the_same_rows_for_users_with_many_actions(spark, odd):
    actions = Tables(spark, odd).user_actions.where("userid IS NOT NULL")
    per_user = actions.groupBy("userid").agg(F.max("actionTime").alias("last"))
    split = joins.join_per_user(actions, per_user, broadcast_rows=0, hot_rows=20)
    assert_same(split, joins.join_per_user(actions, per_user).toPandas())
