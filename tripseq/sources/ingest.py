"""Validated ingest of the raw tables into clean tables plus quarantines.

Every job reads by schema, sends bad rows to a quarantine with a reason (they
are never repaired), collapses exact repeats with a `copies` count and writes
both tables to the named store, where a re-run replaces the previous result.
Repeats are collapsed by a group by over the row's columns, so one key with
many copies is combined map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import ACTION_TYPES, MAX_EPOCH_SECONDS
from tripseq.sources import store


@dataclass
class Ingested:
    clean: DataFrame
    quarantine: DataFrame


def _reason(cases: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, why in reversed(cases):
        expr = F.when(cond, F.lit(why)).otherwise(expr)
    return expr


def validate_actions(actions: DataFrame) -> Ingested:
    """Clean actions: one row per distinct good (user, type, time) with copies and first arrival."""
    k, t = F.col("actionType"), F.col("actionTime")
    reason = _reason([
        (k.isNull(), "null_type"),
        (~k.isin(*ACTION_TYPES), "unknown_type"),
        (t.isNull(), "null_time"),
        (t < 0, "negative_time"),
        (t > MAX_EPOCH_SECONDS, "time_out_of_range"),
    ])
    tagged = actions.withColumn("reason", reason)
    clean = (tagged.where(F.col("reason").isNull())
             .groupBy("userid", "actionType", "actionTime")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrived")))
    return Ingested(clean, tagged.where(F.col("reason").isNotNull()))


ORDER_COLUMNS = ["orderid", "userid", "orderTime", "orderType", "city", "country", "continent", "split"]


def validate_orders(orders: DataFrame) -> Ingested:
    """Clean orders keyed by orderid; repeated exports collapse, conflicting orders are quarantined."""
    reason = _reason([
        (F.col("orderid").isNull(), "null_orderid"),
        (F.col("orderTime").isNull(), "null_time"),
        (~F.coalesce(F.col("orderType").isin(0, 1), F.lit(False)), "unknown_type"),
    ])
    tagged = orders.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    collapsed = good.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = Window.partitionBy("orderid")
    collapsed = collapsed.withColumn("_variants", F.count(F.lit(1)).over(per_id))
    clean = collapsed.where(F.col("_variants") == 1).drop("_variants")
    conflicts = collapsed.where(F.col("_variants") > 1).select("orderid").distinct()
    conflict_rows = good.join(conflicts, "orderid", "left_semi").withColumn("reason", F.lit("conflicting_order"))
    quarantine = tagged.where(F.col("reason").isNotNull()).unionByName(conflict_rows)
    return Ingested(clean.select(*ORDER_COLUMNS, "copies"), quarantine)


PROFILE_COLUMNS = ["userid", "gender", "province", "age", "split"]


def validate_profiles(profiles: DataFrame) -> Ingested:
    """Clean profiles keyed by user; users with differing good rows are quarantined whole."""
    reason = _reason([(~F.coalesce(F.col("split").isin("train", "test"), F.lit(False)), "unknown_split")])
    tagged = profiles.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    collapsed = good.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    collapsed = collapsed.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy("userid")))
    clean = collapsed.where(F.col("_variants") == 1).select(*PROFILE_COLUMNS)
    conflicts = collapsed.where(F.col("_variants") > 1).select("userid").distinct()
    conflict_rows = good.join(conflicts, "userid", "left_semi").withColumn("reason", F.lit("conflicting_user"))
    return Ingested(clean, tagged.where(F.col("reason").isNotNull()).unionByName(conflict_rows))


REVIEW_COLUMNS = ["userid", "orderid", "rating", "tags", "commentsKeyWords"]


def validate_reviews(reviews: DataFrame, orders: DataFrame) -> Ingested:
    """Clean reviews: distinct good rows with copies, and whether the order is on file."""
    r = F.col("rating")
    tagged = reviews.withColumn("reason", _reason([(r.isNotNull() & ((r < 1) | (r > 5)), "rating_out_of_range")]))
    collapsed = (tagged.where(F.col("reason").isNull()).groupBy(*REVIEW_COLUMNS)
                 .agg(F.count(F.lit(1)).alias("copies")))
    # Reviews without an order match nothing; the second key only keeps them from meeting in one task.
    spread = F.when(F.col("orderid").isNull(), F.xxhash64("userid")).otherwise(0)
    known = (orders.where(F.col("orderid").isNotNull()).select("orderid").distinct()
             .select("orderid", F.lit(0).cast("long").alias("_spread"), F.lit(True).alias("_known")))
    clean = (collapsed.withColumn("_spread", spread).join(known, ["orderid", "_spread"], "left")
             .select(*REVIEW_COLUMNS, "copies", F.coalesce(F.col("_known"), F.lit(False)).alias("has_order")))
    return Ingested(clean, tagged.where(F.col("reason").isNotNull()))


def _write(spark: SparkSession, result: Ingested, base: str, name: str) -> DataFrame:
    store.write_table(result.clean, base, name)
    store.write_table(result.quarantine, base, f"{name}_quarantine")
    return store.read_table(spark, base, name)


def ingest_actions(spark: SparkSession, actions: DataFrame, base: str, name: str = "actions_clean") -> DataFrame:
    """Validate, write clean and quarantine tables under `base`, return the clean table read back."""
    return _write(spark, validate_actions(actions), base, name)


def ingest_orders(spark: SparkSession, orders: DataFrame, base: str, name: str = "orders_clean") -> DataFrame:
    return _write(spark, validate_orders(orders), base, name)


def ingest_profiles(spark: SparkSession, profiles: DataFrame, base: str, name: str = "profiles_clean") -> DataFrame:
    return _write(spark, validate_profiles(profiles), base, name)


def ingest_reviews(spark: SparkSession, reviews: DataFrame, orders: DataFrame, base: str,
                   name: str = "reviews_clean") -> DataFrame:
    return _write(spark, validate_reviews(reviews, orders), base, name)


ACTION_INGEST_SQL = """
SELECT userid, actionType, actionTime, count(*) AS copies, min(arrived_at) AS first_arrived
FROM user_actions
WHERE actionType BETWEEN 1 AND 9 AND actionTime BETWEEN 0 AND 10000000000
GROUP BY userid, actionType, actionTime
"""

ORDER_INGEST_SQL = """
WITH g AS (SELECT orderid, userid, orderTime, orderType, city, country, continent, split, count(*) AS copies
           FROM order_log WHERE orderid IS NOT NULL AND orderTime IS NOT NULL AND orderType IN (0, 1)
           GROUP BY ALL),
n AS (SELECT orderid FROM g GROUP BY orderid HAVING count(*) = 1)
SELECT g.* FROM g JOIN n USING (orderid)
"""

PROFILE_INGEST_SQL = """
WITH g AS (SELECT DISTINCT userid, gender, province, age, split FROM user_profiles WHERE split IN ('train', 'test')),
n AS (SELECT userid FROM g GROUP BY userid HAVING count(*) = 1)
SELECT g.* FROM g JOIN n USING (userid)
"""

REVIEW_INGEST_SQL = """
WITH g AS (SELECT userid, orderid, rating, tags, commentsKeyWords, count(*) AS copies FROM user_reviews
           WHERE rating IS NULL OR rating BETWEEN 1 AND 5 GROUP BY ALL)
SELECT g.*, coalesce(g.orderid IN (SELECT orderid FROM order_log WHERE orderid IS NOT NULL), false) AS has_order
FROM g
"""
