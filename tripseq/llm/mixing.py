"""Mix document sources along a time-varying curriculum.

Every source has a schedule: phases of training time (0 to 1), each with a weight. The integral of a
schedule is the source's claim on the training tokens. Dividing the running demand of a source by its
target says when each of its documents is due, and sorting all documents by that time gives the order
in which to train.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.llm.lineage import free_name, written

#: Rows of one source that are ordered together in one task.
ROWS_PER_BUCKET = 10_000


def _area(phase: Column) -> Column:
    return (phase["until"] - phase["since"]) * phase["weight"]


def _total(phases: Column) -> Column:
    return F.aggregate(phases, F.lit(0.0), lambda total, phase: total + _area(phase))


def source_targets(sources: DataFrame, schedules: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Tokens that each source gives to the mix.

    ``sources`` has one row per source (source, source_size); ``schedules`` has source and phases, an
    array of (since, until, weight) in order of time. All sizes together are shared in proportion to the
    integrals of the schedules. No target passes ``max_epochs`` times the source's size; what is cut there
    is shared again among the others. A source without a schedule gets nothing. Null is a source like
    any other. Adds phases and target.

    The windows run over one row per source, not over documents.
    """
    planned = schedules.select(F.col("source").alias("_planned"), "phases")
    claims = (
        sources.join(planned, F.col("source").eqNullSafe(F.col("_planned")), "left")
        .drop("_planned")
        .withColumn("_area", F.coalesce(_total(F.col("phases")), F.lit(0.0)))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_full_at", F.when(F.col("_area") > 0, F.col("_cap") / F.col("_area")).otherwise(math.inf))
    )
    everything = Window.partitionBy()
    in_order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rest = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    rest_area = F.sum("_area").over(rest)
    level = claims.withColumn("_level", F.when(rest_area > 0, left_over / rest_area).otherwise(0.0))
    open_level = F.max(F.when(F.col("_full_at") > F.col("_level"), F.col("_level"))).over(everything)
    return (
        level.withColumn("_open", F.coalesce(open_level, F.lit(math.inf)))
        .withColumn(
            "target",
            F.when(F.col("_area") > 0, F.least("_cap", F.col("_open") * F.col("_area"))).otherwise(F.lit(0.0)),
        )
        .drop("_area", "_cap", "_full_at", "_level", "_open")
    )


def _time_of(share: Column, phases: Column) -> Column:
    """When a source's running demand reaches this share of its target: the inverse of its integral."""
    goal = share * _total(phases)
    start = F.struct(F.lit(0.0).alias("done"), F.lit(None).cast("double").alias("time"))

    def step(state: Column, phase: Column) -> Column:
        reached = state["done"] + _area(phase)
        inside = state["time"].isNull() & (reached >= goal) & (phase["weight"] > 0)
        time = F.when(inside, phase["since"] + (goal - state["done"]) / phase["weight"]).otherwise(state["time"])
        return F.struct(reached.alias("done"), time.alias("time"))

    return F.least(F.coalesce(F.aggregate(phases, start, step, lambda state: state["time"]), F.lit(1.0)), F.lit(1.0))


def training_plan(docs: DataFrame, schedules: DataFrame, max_epochs: int = 3, key: str = "doc_id") -> DataFrame:
    """How often, and at which times, each document is trained on.

    ``docs`` has doc_id, source and size; other columns are ignored. Returns doc_id, size, source,
    source_size, target, times (array of training times, one for each use of the document, empty if
    it is left out) and taken (size times the number of uses). If ids repeat or are missing, ``key`` can
    name another column that tells rows apart; the plan then has it too.

    Within a source, documents come in the order of a hash of their id, so reruns agree. Runs of equal
    ids may change places among themselves only. A null size counts as 0; a document is used at most
    ``max_epochs`` times. An empty table gives an empty plan.

    A large source is ordered in many tasks: its documents are cut into ranges of the hash, the sizes
    of the ranges are added up first, and each range then starts from the sum before it.
    """
    names = dict.fromkeys(("doc_id", key))
    rows = docs.select(
        *names, "source", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id")).alias("_order"),
    )
    rows = written(rows)
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / ROWS_PER_BUCKET)))
    rows = rows.withColumn("_bucket", F.shiftright("_order", 64 - bits) if bits else F.lit(0).cast("long"))
    ranges = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_range_size"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
    ranges = written(ranges)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size")), schedules, max_epochs)
    targets = targets.withColumnRenamed("source", "_from")
    starts = (
        ranges.join(targets, F.col("source").eqNullSafe(F.col("_from")))
        .select(F.col("source").alias("_from"), F.col("_bucket").alias("_range"), "_before", "source_size", "phases", "target")
    )
    so_far = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("size").over(so_far) - F.col("size") / 2
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda epoch: epoch * F.col("source_size") + F.col("_middle")),
        lambda demand: (demand <= F.col("target")) & (F.col("target") > 0),
    )
    return (
        rows.join(starts, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_bucket") == F.col("_range")))
        .withColumn("_middle", middle)
        .withColumn("times", F.transform(uses, lambda demand: _time_of(demand / F.col("target"), F.col("phases"))))
        .select(
            *names, "size", "source", "source_size", "target", "times",
            (F.col("size") * F.size("times")).alias("taken"),
        )
    )


def training_order(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents as they are trained on: one row for each use, range-sorted by training time.

    Adds training_time, replacing a column of that name. ``key`` is the column of both tables that tells
    rows apart; each row gets all uses that the plan has under its key.
    """
    docs = docs.drop("training_time")
    used = free_name(docs, "_used")
    uses = plan.select(F.col(key).alias(used), F.explode("times").alias("training_time"))
    return (
        docs.join(uses, F.col(key).eqNullSafe(F.col(used))).drop(used)
        .orderBy("training_time", "doc_id")
    )


def alternating_schedules(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Schedules for all sources: sorted by name, null last, they get these weights in turn.

    Heavy sources (the first weight) fade over the training time and the others grow, each around its
    own mean weight.
    """
    names = sources.select("source").distinct()
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    early = F.when(place == 0, 1.5).otherwise(0.5)

    def phase(since: float, until: float, factor: Column) -> Column:
        return F.struct(F.lit(since).alias("since"), F.lit(until).alias("until"), (weight * factor).alias("weight"))

    return names.select("source", F.array(phase(0.0, 0.5, early), phase(0.5, 1.0, 2 - early)).alias("phases"))
