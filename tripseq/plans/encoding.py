"""Categories as purchase rates: how many of the train users with the same value bought the premium service.

A user's own label must not reach their features, or a model learns to read it there. Train users are therefore split into
folds, and each gets the rates of the other folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripseq.operators.joins import join_per_user
from tripseq.operators.orders import OID, OTIME, USER

FOLDS = 5
PROFILE = ("gender", "province", "age")


def last_city(orders: DataFrame) -> DataFrame:
    """(userid, city): where each user's latest order went, in lower case and without outer white space."""
    city = F.lower(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    return orders.groupBy(USER).agg(F.max_by(F.struct(city.alias("city")), F.struct(OTIME, OID)).alias("o")).select(USER, "o.city")


def with_rates(users: DataFrame, column: str) -> DataFrame:
    """Add `<column>_rate` to users with a `fold` and a `label` (both NULL for those who are not learnt from).

    A missing value is a category of its own. Each category becomes one row with its counts by fold; a category that
    very many users share is not gathered into one task (`join_per_user`).
    """
    # Present values are marked, so that no text can be taken for the missing one.
    keyed = users.withColumn("category", F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("")))

    def by_fold(value: Column) -> Column:
        return F.array(*(F.coalesce(F.sum(F.when(F.col("fold") == f, value)), F.lit(0)) for f in range(FOLDS)))

    counts = keyed.groupBy("category").agg(by_fold(F.lit(1)).alias("known"), by_fold(F.col("label")).alias("buyers"))

    def others(counts: str) -> Column:
        whole = F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)
        return whole - F.coalesce(F.get(counts, F.col("fold")), F.lit(0))

    rate = F.when(others("known") > 0, others("buyers") / others("known"))
    return join_per_user(keyed, counts, "category").select(*users.columns, rate.alias(f"{column}_rate"))


def purchase_rate_encoding(profiles: DataFrame, orders: DataFrame, future: DataFrame) -> DataFrame:
    """(userid, split, fold, gender_rate, province_rate, age_rate, city_rate) for every modelling user.

    Train users with a label are in the fold `userid` modulo 5 and get rates without it; all others have no fold and get the
    rates of all train users. A rate is NULL where no one is left to learn from.
    """
    known = (F.col("split") == "train") & F.col("orderType").isNotNull()
    users = future.select(USER, "split", F.when(known, F.pmod(F.col(USER), F.lit(FOLDS))).cast("int").alias("fold"),
                          F.when(known, F.col("orderType")).cast("long").alias("label"))
    # All three have a row for each user. Their files are small for that, so Spark would take them for tables to broadcast.
    users = users.join(profiles.select(USER, *PROFILE).hint("merge"), USER, "left").join(last_city(orders).hint("merge"), USER, "left")
    for column in (*PROFILE, "city"):
        users = with_rates(users, column)
    return users.select(USER, "split", "fold", *(f"{c}_rate" for c in (*PROFILE, "city")))


PURCHASE_RATE_ENCODING_SQL = """
WITH c AS (SELECT userid, lower(regexp_replace(arg_max({'c': city}, (orderTime, orderid)).c, '^\\s+|\\s+$', '', 'g')) AS city
           FROM order_log GROUP BY userid),
u AS (SELECT f.userid, f.split, gender, province, age, city,
             CASE WHEN f.split = 'train' AND f.orderType IS NOT NULL THEN CAST(f.userid % 5 AS INTEGER) END AS fold, f.orderType AS y
      FROM future_orders f LEFT JOIN user_profiles p USING (userid) LEFT JOIN c USING (userid)),
t AS (SELECT * FROM u WHERE fold IS NOT NULL)
SELECT userid, split, fold, """ + ", ".join(
    f"(SELECT avg(y) FROM t WHERE t.{c} IS NOT DISTINCT FROM u.{c} AND t.fold IS DISTINCT FROM u.fold) AS {c}_rate"
    for c in (*PROFILE, "city")) + """ FROM u
"""
