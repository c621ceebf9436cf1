"""Compare every model feature between train and test users.

A feature that is distributed differently, or missing more often, in one of the splits can make cross-validation
promise what the test users will not keep. All features are compared together: the model matrix becomes counts of
(feature, value) by split, and running sums over the sorted values of all features give both distributions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripseq.functions.columns import USER
from tripseq.operators.orders import comment_without_order
from tripseq.plans.matrix import feature_matrix, modelling_spine
from tripseq.plans.scoring import column_counts, compare_classes
from tripseq.session import work_root

# Columns of the model matrix, as patterns, and the features they are: named after the job that gives the same
# values, and its column. Columns without a pattern repeat others or are ids.
FEATURES = (
    (r"profile__(.+)", r"profile_label_encode.\1"),
    (r"rating__(.+)", r"comment_rating_totals.\1"),
    (r"order_mix__(.+)", r"order_type_mix.\1"),
    (r"places__(.+)", r"order_place_counts.\1"),
    (r"premium_places__(.+)", r"premium_place_counts.\1"),
    (r"order_time__(.+)", r"order_time_stats_by_type.\1"),
    (r"last_order__(last_time|last_type)", r"last_order.\1"),
    (r"first_order__(first_time|first_type)", r"first_order.\1"),
    (r"premium_dates__(.+)", r"premium_order_date_parts.\1"),
    (r"totals__(.+)", r"action_totals.\1"),
    (r"type_counts__(.+)", r"action_type_histogram.\1"),
    (r"span__(.+)", r"action_time_span.\1"),
    (r"first_last_type__(.+)", r"first_last_action_type.\1"),
    (r"type_deltas__(.+)", r"recent_type_deltas.\1"),
    (r"type_hist__(.+)", r"recent_type_histogram.\1"),
    (r"type_pop_share__(.+)", r"recent_type_population_share.\1"),
    (r"type_user_share__(.+)", r"recent_type_user_share.\1"),
    (r"type_slots__(type_(?!1$).+)", r"recent_type_slots.\1"),
    (r"type_stats__(.+)", r"recent_type_stats.\1"),
    (r"gaps__(.+)", r"recent_gaps.\1"),
    (r"typed_gaps__type(\d)_(.+)", r"recent_gaps_by_type.\1.\2"),
    (r"group_gaps__(.+)", r"recent_gaps_by_type_group.\1"),
    (r"gaps_all__all_(.+)", r"gap_stats.gap_\1"),
    (r"gaps_all__older_than_\d+_(.+)", r"gap_stats_excluding_recent.gap_\1"),
    (r"subset_gaps__(.+)", r"type_subset_gap_stats.\1"),
    (r"pair_gaps__(.+)", r"type_pair_gaps.\1"),
    (r"recency__(.+)", r"type_recency.\1"),
    (r"last_day__(.+)", r"last_day_type_share.\1"),
    (r"session_gaps__(.+)", r"session_end_gaps.\1"),
    (r"gaps_before_order__(.+)", r"gaps_before_last_order.\1"),
    (r"cross__last_(offset_.+)", r"last_action_order_offsets.\1"),
    (r"cross__first_(offset_.+)", r"first_action_order_offsets.\1"),
    (r"cross__((?:last|first)_minus_.+)", r"action_type_offsets.\1"),
    (r"cross__(state_.+)", r"premium_state_by_last_time.\1"),
    (r"cross__((?:none|plain|premium)_type.+)", r"premium_state_by_type_count.\1"),
)
PLACES = ("country", "continent")


def feature_names(matrix: DataFrame) -> dict[str, str]:
    """The features among the matrix columns: column and feature name. External ones are numbered from 1."""
    found = {c: re.sub(f"^{pattern}$", name, c) for pattern, name in FEATURES for c in matrix.columns if re.fullmatch(pattern, c)}
    external = [c for c in matrix.columns if c.startswith("external__")]
    return found | {c: f"external_feature_import.ext_{i}" for i, c in enumerate(external, 1)}


def significant(value: Column, digits: int = 12) -> Column:
    """A DOUBLE rounded to so many significant digits, so that rounding errors do not part equal values."""
    whole = (F.abs(value) < 10.0**digits) & (value == F.rint(value))
    return F.when(whole, value).otherwise(F.format_string(f"%.{digits - 1}e", value).cast("double"))


def _place_name(place: str) -> Column:
    return F.concat(F.lit(f"order_{place}_histogram."), F.col(place))


def _place_values(orders: DataFrame, place: str) -> DataFrame:
    """(userid, feature, value): how many orders a user has at each place they ordered at."""
    counts = orders.where(F.col(place).isNotNull()).groupBy(USER, place).agg(F.count("*").cast("double").alias("value"))
    return counts.select(USER, _place_name(place).alias("feature"), "value")


def _by_split() -> list[Column]:
    """The number of train users as _p and of test users as _n."""
    return [F.count_if(F.col("split") == split).alias(name) for split, name in (("train", "_p"), ("test", "_n"))]


def feature_drift(actions: DataFrame, orders: DataFrame, reviews: DataFrame, profiles: DataFrame, future: DataFrame,
                  external: DataFrame) -> DataFrame:
    """(feature, train_share, test_share, ks) for every feature.

    The shares tell how many of a split's users have a value, NULL without users. `ks` is the largest distance between
    the two distributions of values (Kolmogorov-Smirnov), NULL when a split has no value. A user who has orders
    has a count of 0 for all places without one.
    """
    spark = future.sparkSession
    work_root(spark)  # the checkpoints go to the shared work folder
    matrix = feature_matrix(actions, orders, reviews, profiles, future, external)
    names = feature_names(matrix)
    flag = comment_without_order(reviews, orders)
    flag_name = "comment_without_order.no_order"
    wide = matrix.select(USER, "split", *names).join(flag.select(USER, F.col("no_order").cast("int").alias("no_order")), USER, "left")
    values = F.array(*(F.col(c).cast("double") for c in (*names, "no_order")))
    stored = wide.select((F.col("split") == "train").alias("positive"), values.alias("values")).checkpoint()
    counts = column_counts(stored).withColumn("score", significant(F.col("score")))
    all_features = spark.createDataFrame([(str(i), n) for i, n in enumerate((*names.values(), flag_name))], "feature string, name string")

    users = modelling_spine(future).select(USER, "split")
    ordering = users.join(orders.select(USER).distinct(), USER, "left_semi").agg(*_by_split()).first()
    for place in PLACES:
        at_place = orders.where(F.col(place).isNotNull()).select(_place_name(place).alias("feature")).distinct()
        all_features = all_features.union(at_place.select("feature", "feature"))
        found = _place_values(orders, place).join(users, USER).groupBy("feature", F.col("value").alias("score")).agg(*_by_split()).checkpoint()
        others = found.groupBy("feature").agg(F.sum("_p").alias("p"), F.sum("_n").alias("n"))
        zeros = at_place.join(others, "feature", "left").select(
            "feature", F.lit(0.0).alias("score"), (ordering["_p"] - F.coalesce("p", F.lit(0))).alias("_p"),
            (ordering["_n"] - F.coalesce("n", F.lit(0))).alias("_n"))
        counts = counts.unionByName(found).unionByName(zeros.where("_p + _n > 0"))

    found = compare_classes(counts, "feature", "score")
    totals = users.agg(*_by_split()).first()

    def share(count: str, total: int) -> Column:
        return F.coalesce(count, F.lit(0)) / F.lit(total) if total else F.lit(None).cast("double")

    return all_features.join(found, "feature", "left").select(
        F.col("name").alias("feature"), share("pos", totals["_p"]).alias("train_share"), share("neg", totals["_n"]).alias("test_share"), "ks")
