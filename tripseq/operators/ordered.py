"""Whole-history ordered scans that stay balanced when one user holds many rows.

Gaps, second differences, global recency ranks and session numbers need every
action's neighbours in the user's newest-first order. A window partitioned by
user alone would put a user's entire history into one task, and one account
may hold a large share of all rows. The scan below splits each history into
time chunks (default one hour) and works in two levels:

1. A window partitioned by (user, chunk) gives local ranks, local neighbours
   and local session breaks. Each task holds one chunk of one user.
2. A per-(user, chunk) summary (row count, newest and oldest row, internal
   breaks) is small: one row per active chunk. A window over the summaries of a
   user gives the rows and breaks in all newer chunks and the neighbours across
   chunk boundaries; it is joined back on (user, chunk).

The result is exact: the same ranks, neighbours and sessions as one sorted
pass over the user's history, for any chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import TIME, TYPE, USER, is_valid_action

CHUNK_SECONDS = 3600


def ordered_scan(rows: DataFrame, session_gap: int | None = None, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Attach newest-first rank and the times of older neighbours to every row.

    `rows` holds (userid, actionType, actionTime) rows that all count; the order
    is actionTime desc, actionType desc. Adds:
      rn        newest-first position within the user, from 1 (INT)
      newest_t  time of the user's newest row
      next_t    time of the next-older row, NULL for the oldest
      next2_t   time of the row after that, NULL for the two oldest
      session   session number (when `session_gap` is given): walking newest
                first, a gap over session_gap starts a new session; 1 = newest.
    """
    return across_chunks(within_chunks(rows, session_gap, chunk_seconds), rows.columns, session_gap)


def within_chunks(rows: DataFrame, session_gap: int | None = None, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The first level of the scan: ranks, neighbours and session breaks inside each chunk of a user."""
    time = F.col(TIME)
    # The explicit not-null filter makes both uses of this frame plan identically,
    # so the shuffle of the rows by (user, chunk) runs once and is reused.
    chunked = (rows.withColumn("_chunk", F.floor(time / F.lit(chunk_seconds)))
               .where(F.col(USER).isNotNull() & F.col("_chunk").isNotNull()))
    local = Window.partitionBy(USER, "_chunk").orderBy(time.desc(), F.col(TYPE).desc())
    scanned = chunked.select("*", F.row_number().over(local).alias("_lrn"), F.lead(TIME).over(local).alias("_lnext"),
                             F.lead(TIME, 2).over(local).alias("_lnext2"))
    if session_gap is None:
        return scanned
    brk = F.coalesce((F.lag(TIME).over(local) - time) > session_gap, F.lit(False))
    return (scanned.withColumn("_brk", brk.cast("int"))
            .withColumn("_lbrk", F.sum("_brk").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def across_chunks(scanned: DataFrame, columns: list[str], session_gap: int | None = None) -> DataFrame:
    """The second level of the scan: `columns` of the rows that `within_chunks` gave, with all that the scan adds."""
    # Only plain maxima, minima and sums, so that the summary is a hash aggregate.
    summary_aggs = [F.count(F.lit(1)).alias("_n"), F.max(TIME).alias("_newest"), F.min(TIME).alias("_oldest"),
                    F.max(F.when(F.col("_lrn") == 2, F.col(TIME))).alias("_second")]
    if session_gap is not None:
        summary_aggs.append(F.sum("_brk").alias("_ibrk"))
    summary = scanned.groupBy(USER, "_chunk").agg(*summary_aggs)

    across = Window.partitionBy(USER).orderBy(F.col("_chunk").desc())
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    parts = [USER, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
             F.first("_newest").over(across).alias("newest_t"), F.lead("_newest").over(across).alias("_older"),
             F.coalesce(F.lead("_second").over(across), F.lead("_newest", 2).over(across)).alias("_older2")]
    if session_gap is not None:
        edge = F.coalesce((F.lag("_oldest").over(across) - F.col("_newest")) > session_gap, F.lit(False)).cast("int")
        summary = summary.withColumn("_edge", edge)
        parts += ["_edge", F.coalesce(F.sum(F.col("_ibrk") + F.col("_edge")).over(before), F.lit(0)).alias("_brk_before")]

    joined = scanned.join(summary.select(*parts), [USER, "_chunk"])
    added = [(F.col("_rows_before") + F.col("_lrn")).cast("int").alias("rn"), "newest_t",
             F.coalesce("_lnext", "_older").alias("next_t"),
             F.coalesce("_lnext2", F.when(F.col("_lnext").isNotNull(), F.col("_older")).otherwise(F.col("_older2")))
             .alias("next2_t")]
    if session_gap is not None:
        added.append((1 + F.col("_brk_before") + F.col("_edge") + F.col("_lbrk")).cast("int").alias("session"))
    return joined.select(*columns, *added)


def user_scan(actions: DataFrame, session_gap: int, subset: Column) -> DataFrame:
    """The ordered scan for users whose whole history fits into one task: one shuffle and one sort by user.

    Every action keeps its row, but an invalid one has no type, no time and no neighbour. Adds rn, newest_t, next_t
    and session, and for actions in `subset` also newer_t, the time of the next-newer action in it.
    """
    user = Window.partitionBy(USER).orderBy(F.col(TIME).desc(), F.col(TYPE).desc())
    upto = user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = is_valid_action()
    rows = actions.select(USER, F.when(valid, F.col(TYPE)).alias(TYPE), F.when(valid, F.col(TIME)).alias(TIME))
    scanned = rows.select(
        "*", F.row_number().over(user).alias("rn"), F.first(TIME).over(upto).alias("newest_t"),
        F.lead(TIME).over(user).alias("next_t"), F.lag(TIME).over(user).alias("_previous"),
        F.last(F.when(subset, F.col(TIME)), ignorenulls=True)
        .over(user.rowsBetween(Window.unboundedPreceding, -1)).alias("_newer"))
    breaks = F.coalesce((F.col("_previous") - F.col(TIME) > session_gap).cast("int"), F.lit(0))
    return scanned.select(USER, TYPE, TIME, "rn", "newest_t", "next_t", (1 + F.sum(breaks).over(upto)).alias("session"),
                          F.when(subset, F.col("_newer")).alias("newer_t"))


def valid_rows(actions: DataFrame, selected: Column | None = None) -> DataFrame:
    """Valid actions (optionally also matching `selected`), user, type and time only."""
    return actions.where(_scan_condition(selected)).select(USER, TYPE, TIME)


def _scan_condition(selected: Column | None) -> Column:
    cond = is_valid_action()
    if selected is not None:
        cond = cond & F.coalesce(selected, F.lit(False))
    return cond


def spine_rows(actions: DataFrame, selected: Column | None = None) -> DataFrame:
    """One bare row per action left out of the scan, so that every user keeps a row."""
    return actions.where(~_scan_condition(selected)).select(USER)


def with_spine(scanned: DataFrame, actions: DataFrame, selected: Column | None = None) -> DataFrame:
    """Scanned rows plus the rows left out of the scan (values NULL), for a group by user."""
    return scanned.unionByName(spine_rows(actions, selected), allowMissingColumns=True)
