"""Replay the purchase prediction at past cut-offs, each with only what was known by then.

Every cut-off asks who will order the premium service within 30 days. Its model learns from earlier cut-offs whose
30 days were over, and is measured on the orders that followed.

All cut-offs share one pass over the tables. Each user's rows are first reduced to one row of sums and extremes for
every period between cut-offs; merging those rows in order gives the user's features at each cut-off. The model adds
up what each feature, cut into bins, says about buying. It only needs counts by cut-off, feature and bin, which
also merge: a model for a later cut-off takes in the counts of one more month instead of learning anew.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import TIME, TYPE, USER, is_valid_action
from tripseq.operators.orders import OID, OTIME, OTYPE, PREMIUM
from tripseq.plans.scoring import auc_by_group
from tripseq.session import work_root

HORIZON = 30 * 86_400
DAY = 86_400
# Order steps in the app: the actions closest to a purchase.
ORDER_STEPS = (8, 9)
# Bins of a feature: one for missing values, then half powers of two.
BINS = 64
# Buyers and others that each bin is taken to have held before any were counted.
PRIOR = 20.0


def month_starts(first: date = date(2016, 2, 1), last: date = date(2017, 9, 1)) -> list[date]:
    """The first day of each month from `first` to `last`."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [date(m // 12, m % 12 + 1, 1) for m in months]


def _seconds(cutoffs: list[date]) -> list[int]:
    return [int(datetime(c.year, c.month, c.day, tzinfo=timezone.utc).timestamp()) for c in cutoffs]


def period_of(time: Column, cutoffs: list[int]) -> Column:
    """How many cut-offs a time has reached: the number of the first cut-off that knows it."""
    return sum(((time >= F.lit(c)).cast("int") for c in cutoffs), F.lit(0))


def _once(orders: DataFrame) -> DataFrame:
    """One row for each order id."""
    return orders.groupBy(OID).agg(F.min(F.struct(USER, OTIME, OTYPE)).alias("o")).select("o.*")


def known_periods(actions: DataFrame, orders: DataFrame, cutoffs: list[int]) -> DataFrame:
    """One row for each user and period in which they did something: counts and latest times."""
    step = F.col(TYPE).isin(*ORDER_STEPS)
    done = actions.where(is_valid_action()).select(
        USER, F.col(TIME).alias("time"), F.lit(1).alias("actions"), step.cast("int").alias("steps"),
        F.when(step, F.col(TIME)).alias("step_time"))
    premium = F.col(OTYPE) == PREMIUM
    bought = orders.select(
        USER, F.col(OTIME).alias("time"), F.lit(1).alias("orders"), F.coalesce(premium.cast("int"), F.lit(0)).alias("premiums"),
        F.col(OTIME).alias("order_time"), F.when(premium, F.col(OTIME)).alias("premium_time"))
    rows = done.unionByName(bought, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("actions", "steps", "orders", "premiums")]
    times = [F.max(c).alias(c) for c in ("time", "step_time", "order_time", "premium_time")]
    return (rows.groupBy(USER, period_of(F.col("time"), cutoffs).alias("period"))
            .agg(*counts, *times, F.min("time").alias("first_time")).where(F.col("period") < len(cutoffs)))


def features_at_cutoffs(periods: DataFrame, cutoffs: list[int]) -> DataFrame:
    """(userid, cutoff, features) for each user at each cut-off that knows them; `cutoff` is its number.

    A user has one row for each active period, so the window is short however many actions they did.
    """
    order = Window.partitionBy(USER).orderBy("period")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts, times = ("actions", "steps", "orders", "premiums"), ("time", "step_time", "order_time", "premium_time")
    # Counts that lose half of their weight with each period: scaled up here and down again at the cut-off.
    scale = F.pow(F.lit(2.0), F.col("period"))
    merged = periods.select(
        USER, "period", F.coalesce(F.lead("period").over(order), F.lit(len(cutoffs))).alias("next_period"),
        F.min("first_time").over(so_far).alias("first_time"), *(F.max(c).over(so_far).alias(c) for c in times),
        *(F.sum(c).over(so_far).alias(c) for c in counts), *(F.sum(F.col(c) * scale).over(so_far).alias(f"fading_{c}") for c in counts))
    at = merged.withColumn("cutoff", F.explode(F.sequence("period", F.col("next_period") - 1)))
    now = F.element_at(F.lit(cutoffs), F.col("cutoff") + 1)
    faded = F.pow(F.lit(2.0), F.col("cutoff"))
    features = [*(F.col(c) for c in counts), *(8 * F.col(f"fading_{c}") / faded for c in counts),
                *((now - F.col(c)) / DAY for c in (*times, "first_time"))]
    return at.select(USER, "cutoff", F.array(*(f.cast("double") for f in features)).alias("features"))


def _bin(value: Column) -> Column:
    return F.coalesce(F.least(F.floor(2 * F.log2(value + 1)) + 1, F.lit(BINS - 1)), F.lit(0)).cast("int")


def buyers_after_cutoffs(orders: DataFrame, cutoffs: list[int]) -> DataFrame:
    """(userid, cutoff) for premium orders at the cut-off or less than 30 days later."""
    numbers = F.array(*(F.when((F.col(OTIME) >= c) & (F.col(OTIME) < c + HORIZON), F.lit(i)) for i, c in enumerate(cutoffs)))
    premium = orders.where(F.col(OTYPE) == PREMIUM)
    return premium.select(USER, F.explode(F.array_compact(numbers)).alias("cutoff")).distinct()


def bin_weights(binned: DataFrame, cutoffs: list[int]) -> DataFrame:
    """What each cut-off's model adds to a user's score for each feature and bin: (cutoff, weights).

    Weights lie in one array, at feature * BINS + bin. A weight is the logarithm of how much more common the bin is among buyers than among others. Cut-offs whose
    finished predecessors lack buyers or others have no weights.
    """
    counted = (binned.select("cutoff", "label", F.posexplode("bins").alias("feature", "bin"))
               .groupBy("cutoff", "feature", "bin").agg(F.sum("label").alias("buyers"), F.sum(1 - F.col("label")).alias("others")))
    # The cut-offs that may learn from a count are those that begin once its 30 days are over.
    learners = F.array(*(F.array(*(F.lit(i) for i, later in enumerate(cutoffs) if later >= c + HORIZON)).cast("array<int>")
                         for c in cutoffs))
    learnt = (counted.withColumn("cutoff", F.explode(F.element_at(learners, F.col("cutoff") + 1)))
              .groupBy("cutoff", "feature", "bin").agg(F.sum("buyers").alias("buyers"), F.sum("others").alias("others")))
    whole = Window.partitionBy("cutoff", "feature")
    totals = learnt.withColumn("all_buyers", F.sum("buyers").over(whole)).withColumn("all_others", F.sum("others").over(whole))
    usual = F.col("all_buyers") / F.col("all_others")
    # A bin that is hardly known counts as usual: the prior has the same share of buyers as everyone.
    odds = (F.col("buyers") + PRIOR * usual) / (F.col("others") + PRIOR)
    known = (totals.where("all_buyers > 0 and all_others > 0")
             .select("cutoff", F.struct(F.col("feature") * BINS + F.col("bin"), F.log(odds / usual)).alias("entry"))
             .groupBy("cutoff").agg(F.map_from_entries(F.collect_list("entry")).alias("known")))
    places = F.sequence(F.lit(0), F.array_max(F.map_keys("known")))
    return known.select("cutoff", F.transform(places, lambda i: F.coalesce(F.element_at("known", i), F.lit(0.0))).alias("weights"))


def monthly_backtest(actions: DataFrame, orders: DataFrame, cutoffs: list[date] | None = None) -> DataFrame:
    """(cutoff, users, positives, auc) for each cut-off, by default the months from 2016-02 to 2017-09.

    `users` did a valid action or an order before the cut-off; `positives` are those of them with a premium order at the
    cut-off or less than 30 days later. `auc` tells how well the scores separate the two, NULL if the scored users or
    those learnt from lack a class. Rows dated 30 days or more after a cut-off have no influence on its row.
    """
    spark, days = actions.sparkSession, cutoffs or month_starts()
    seconds = _seconds(days)
    orders = _once(orders)
    features = features_at_cutoffs(known_periods(actions, orders, seconds), seconds)
    buyers = buyers_after_cutoffs(orders, seconds).withColumn("label", F.lit(1))
    work_root(spark)  # the checkpoint goes to the shared work folder
    binned = (features.join(buyers, [USER, "cutoff"], "left")
              .select("cutoff", F.coalesce("label", F.lit(0)).alias("label"), F.transform("features", _bin).alias("bins"))).checkpoint()
    # At most one row for each cut-off, with one number for each feature and bin.
    weights = F.broadcast(bin_weights(binned, seconds))
    found = F.transform("bins", lambda b, i: F.coalesce(F.get("weights", i * BINS + b), F.lit(0.0)))
    score = F.aggregate(found, F.lit(0.0), lambda total, weight: total + weight)
    scored = binned.join(weights, "cutoff").select("cutoff", "label", score.alias("score"))
    sizes = binned.groupBy("cutoff").agg(F.count("*").alias("users"), F.sum("label").alias("positives"))
    named = spark.createDataFrame(list(enumerate(days)), "cutoff int, day date")
    none = F.lit(0).cast("long")
    return (named.join(sizes, "cutoff", "left").join(auc_by_group(scored, "cutoff").select("cutoff", "auc"), "cutoff", "left")
            .select(F.col("day").alias("cutoff"), F.coalesce("users", none).alias("users"),
                    F.coalesce("positives", none).alias("positives"), "auc"))
