"""Joins of a large, skewed per-action table with a per-user table.

The per-user side (anchors, user statistics) grows with the number of users, so
it is broadcast only after its row count has been checked. Beyond the limit,
users with very many rows on the large side are split out: their per-user rows
are a bounded set (at most total rows / hot_rows users) and are broadcast,
while every other user goes through an ordinary shuffle join. No user's rows
are ever gathered into one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER = "userid"
BROADCAST_ROWS = 2_000_000
HOT_ROWS = 1_000_000


def join_per_user(big: DataFrame, per_user: DataFrame, key: str = USER,
                  broadcast_rows: int = BROADCAST_ROWS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of `big` with `per_user` (one row per key), safe under key skew."""
    if per_user.count() <= broadcast_rows:
        return big.join(F.broadcast(per_user), key)
    hot = big.groupBy(key).count().where(F.col("count") > hot_rows).select(key)
    hot_side = per_user.join(F.broadcast(hot), key, "left_semi")
    hot_part = big.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_side), key)
    cold_part = big.join(F.broadcast(hot), key, "left_anti").join(per_user, key)
    return hot_part.unionByName(cold_part)
