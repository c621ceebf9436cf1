"""How long users wait for the premium service after an order, counting those who still wait.

Leaving out users who have not bought yet would make the wait look short. The curve therefore follows Kaplan and
Meier: at each length it asks which share of those who had waited that long bought then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripseq.operators.orders import OID, OTIME, OTYPE, PREMIUM, USER

DAY = 86_400


def premium_waits(orders: DataFrame) -> DataFrame:
    """One row for each order: start_type, days, and whether the wait ended with a premium order (`ended`).

    A wait ends at the user's first premium order with a higher time; without one it lasts until the newest order of
    all. Rows of equal order id are one order. Going from the newest order back, each row only adds to what the rows
    before it know, so long histories take one pass.
    """
    once = orders.groupBy(OID).agg(F.min(F.struct(USER, OTIME, OTYPE)).alias("o")).select("o.*")
    later = Window.partitionBy(USER).orderBy(F.col(OTIME).desc()).rangeBetween(Window.unboundedPreceding, -1)
    bought = F.min(F.when(F.col(OTYPE) == PREMIUM, F.col(OTIME))).over(later)
    newest = orders.select(F.max(OTIME)).scalar()
    return once.withColumn("bought", bought).select(
        F.col(OTYPE).alias("start_type"), F.floor((F.coalesce("bought", newest) - F.col(OTIME)) / DAY).alias("days"),
        F.col("bought").isNotNull().alias("ended"))


def premium_wait_curve(orders: DataFrame) -> DataFrame:
    """(start_type, days, at_risk, bought, waiting) for each length at which a wait ended.

    `at_risk` waits were at least that long, open ones included, and `bought` of them ended then. `waiting` is the share
    expected to wait longer; it never rises. Counts by length come first, so the windows see a row a day at most.
    """
    counts = premium_waits(orders).groupBy("start_type", "days").agg(
        F.count("*").alias("waits"), F.count_if("ended").alias("bought"))
    rising = Window.partitionBy("start_type").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falling = Window.partitionBy("start_type").orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = counts.withColumn("at_risk", F.sum("waits").over(falling)).where("bought > 0")
    return ended.select("start_type", "days", "at_risk", "bought",
                        F.product(1 - F.col("bought") / F.col("at_risk")).over(rising).alias("waiting"))


PREMIUM_WAIT_CURVE_SQL = """
WITH o AS (SELECT DISTINCT orderid, userid, orderTime, orderType FROM order_log),
w AS (SELECT a.orderType AS start_type, a.orderTime AS t, min(b.orderTime) AS bought
      FROM o a LEFT JOIN o b ON a.userid = b.userid AND b.orderType = 1 AND b.orderTime > a.orderTime
      GROUP BY a.orderid, a.orderType, a.orderTime),
d AS (SELECT start_type, (coalesce(bought, (SELECT max(orderTime) FROM order_log)) - t) // 86400 AS days,
             bought IS NOT NULL AS ended FROM w),
c AS (SELECT e.start_type, e.days, (SELECT count(*) FROM d WHERE d.start_type = e.start_type AND d.days >= e.days) AS at_risk,
             count(*) AS bought FROM d e WHERE ended GROUP BY e.start_type, e.days)
SELECT start_type, days, at_risk, bought,
       product(1 - bought / at_risk) OVER (PARTITION BY start_type ORDER BY days) AS waiting FROM c
"""
