"""Features of each user's newest actions: last-N windows, slots and differences.

Every operator here ranks a user's valid actions newest first with
`row_number()` and keeps ranks <= w. Catalyst plans that filter as a
`WindowGroupLimit`, whose partial form runs before the shuffle: each map
partition sends at most w rows per user, so a user holding a large share of
all actions costs no more shuffle than any other user.

A user whose rows are all invalid still needs a row of output. Invalid rows
therefore stay in the ranking but sort after every valid row; the first of
them survives the limit and yields a row of NULLs. This gives one row per
distinct user of the raw table with a single exchange, instead of a distinct
spine and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import ACTION_TYPES, TIME, TYPE, USER, is_valid_action
from tripseq.functions.slots import slot_columns
from tripseq.functions.stats import GAP_STATS, TIME_STATS, summary_stats

SEL = "_sel"
RN = "rn"

# Valid actions and the user spine as DuckDB views, shared by the SQL checks below.
VALID_ACTIONS_CTE = """
WITH v AS (
  SELECT userid, actionType, actionTime FROM user_actions
  WHERE actionType BETWEEN 1 AND 9 AND actionTime BETWEEN 0 AND 10000000000
),
users AS (SELECT DISTINCT userid FROM user_actions),
r AS (
  SELECT userid, actionType AS k, actionTime AS t,
         row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, actionType DESC) AS rn
  FROM v
)
"""


def recency_window(*partition: str):
    """Newest first within a user (and further columns), with rows whose `_sel` is false at the end."""
    return Window.partitionBy(USER, *partition).orderBy(F.col(SEL).desc(), F.col(TIME).desc(), F.col(TYPE).desc())


def ranked_recent(actions: DataFrame, w: int, selected: Column | None = None,
                  partition: list[str] | None = None, keep: list[str] | None = None):
    """Rank each user's selected actions newest first and keep the w newest.

    Returns (frame, window). The frame has the input columns, `_sel` (the row
    counts for the feature) and `rn`; rows with `_sel` false sort last, so ranks
    1..n of selected rows are exact. The window is returned so that callers can
    add `lead` over the limited rows without a second shuffle.
    """
    cond = is_valid_action()
    if selected is not None:
        cond = cond & F.coalesce(selected, F.lit(False))
    cols = list(dict.fromkeys([USER, TYPE, TIME] + list(partition or []) + list(keep or [])))
    win = recency_window(*(partition or []))
    ranked = (actions.select(*cols, cond.alias(SEL))
              .withColumn(RN, F.row_number().over(win))
              .where(F.col(RN) <= w))
    return ranked, win


def newest_per_type(actions: DataFrame, w: int) -> DataFrame:
    """Each user's w newest valid actions of every type, as raw action rows.

    Every last-N operator in this module with window <= w gives the same result
    on this frame as on the full table, whether it ranks all types, one type or
    a group of types: the w newest actions of any set of types are among the w
    newest of each member type. Ranking the full table once and reusing this
    bounded frame (at most 9 * w rows per user) replaces one full ranking per
    feature. A user whose rows are all invalid keeps up to w of them, so the
    user keeps an output row.
    """
    sel = is_valid_action()
    win = Window.partitionBy(USER, TYPE).orderBy(sel.desc(), F.col(TIME).desc())
    return (actions.select(USER, TYPE, TIME)
            .withColumn("_r", F.row_number().over(win))
            .where(F.col("_r") <= w).drop("_r"))


def _lead_ok(win, n: int = 1) -> Column:
    """True when the n-th next-older row exists and counts."""
    return F.coalesce(F.lead(SEL, n).over(win), F.lit(False))


def lead_difference(value: str, win, n: int = 1) -> Column:
    """value minus the n-th next-older row's value, NULL when that row is missing."""
    return F.when(_lead_ok(win, n), F.col(value) - F.lead(value, n).over(win))


def last_n_actions(actions: DataFrame, w: int = 6) -> DataFrame:
    """Each user's w newest valid actions with rank rn (1 = newest), long form."""
    ranked, _ = ranked_recent(actions, w)
    return ranked.where(F.col(SEL)).select(USER, F.col(RN).cast("int").alias(RN), TYPE, TIME)


def recent_gaps(actions: DataFrame, w: int = 6, selected: Column | None = None,
                name: str = "gap") -> DataFrame:
    """gap_i = t_i - t_(i+1) over the newest w valid actions, for i = 1..w-1."""
    ranked, win = ranked_recent(actions, w, selected)
    gap = lead_difference(TIME, win)
    return (ranked.withColumn("_gap", gap).groupBy(USER)
            .agg(*slot_columns(F.col("_gap"), F.col(RN), w - 1, name)))


def recent_gaps_by_type(actions: DataFrame, ttype: int = 5, w: int = 6) -> DataFrame:
    """recent_gaps within one action type; the type filter comes before the ranking."""
    return recent_gaps(actions, w, F.col(TYPE) == ttype)


TYPE_GROUPS = {"browse": (2, 3, 4), "funnel": (5, 6, 7, 8, 9)}


def group_of_type(groups: dict[str, tuple]) -> Column:
    """Name of the group that holds the action's type, NULL if none does."""
    grp = F.lit(None).cast("string")
    for gname, members in reversed(list(groups.items())):
        grp = F.when(F.col(TYPE).isin(*members), F.lit(gname)).otherwise(grp)
    return grp


def recent_gaps_by_type_group(actions: DataFrame, w: int = 6, groups=None) -> DataFrame:
    """recent_gaps within each named group of types, in one ranking partitioned by group."""
    groups = groups or TYPE_GROUPS
    prepared = actions.withColumn("_grp", group_of_type(groups))
    ranked, win = ranked_recent(prepared, w, F.col("_grp").isNotNull(), partition=["_grp"])
    ranked = ranked.withColumn("_gap", lead_difference(TIME, win))
    aggs = []
    for gname in groups:
        aggs += slot_columns(F.col("_gap"), F.col(RN), w - 1, f"{gname}_gap",
                             cond=F.col("_grp") == gname)
    return ranked.groupBy(USER).agg(*aggs)


def recent_type_deltas(actions: DataFrame, w: int = 6) -> DataFrame:
    """delta_i = k_i - k_(i+1): type codes of consecutive recent actions as numbers."""
    ranked, win = ranked_recent(actions, w)
    delta = lead_difference(TYPE, win).cast("long")
    return (ranked.withColumn("_d", delta).groupBy(USER)
            .agg(*slot_columns(F.col("_d"), F.col(RN), w - 1, "delta")))


def recent_lag2_gaps(actions: DataFrame, w: int = 6) -> DataFrame:
    """lag2_i = t_i - t_(i+2) for i = 1..w-2."""
    ranked, win = ranked_recent(actions, w)
    return (ranked.withColumn("_d", lead_difference(TIME, win, 2)).groupBy(USER)
            .agg(*slot_columns(F.col("_d"), F.col(RN), w - 2, "lag2")))


def second_difference(win) -> Column:
    t = F.col(TIME)
    return F.when(_lead_ok(win, 2),
                  t - 2 * F.lead(TIME, 1).over(win) + F.lead(TIME, 2).over(win))


def recent_second_differences(actions: DataFrame, w: int = 6) -> DataFrame:
    """diff2_i = g_i - g_(i+1) = t_i - 2 t_(i+1) + t_(i+2) for i = 1..w-2."""
    ranked, win = ranked_recent(actions, w)
    return (ranked.withColumn("_d", second_difference(win)).groupBy(USER)
            .agg(*slot_columns(F.col("_d"), F.col(RN), w - 2, "diff2")))


def second_differences_by_type(actions: DataFrame, w: int = 6) -> DataFrame:
    """Per (user, type) with a valid action: the newest w-2 second differences of that type."""
    valid = actions.where(is_valid_action())
    ranked, win = ranked_recent(valid, w, partition=[TYPE])
    return (ranked.withColumn("_d", second_difference(win)).groupBy(USER, TYPE)
            .agg(*slot_columns(F.col("_d"), F.col(RN), w - 2, "diff2")))


def recent_difference_stats(actions: DataFrame, k: int = 5) -> DataFrame:
    """Statistics of the newest k first differences and newest k second differences."""
    ranked, win = ranked_recent(actions, k + 2)
    ranked = (ranked.withColumn("_g", F.when(F.col(RN) <= k, lead_difference(TIME, win)))
              .withColumn("_d", F.when(F.col(RN) <= k, second_difference(win))))
    return ranked.groupBy(USER).agg(*summary_stats(F.col("_g"), "gap", GAP_STATS),
                                    *summary_stats(F.col("_d"), "diff2", GAP_STATS))


def recent_type_slots(actions: DataFrame, w: int = 6) -> DataFrame:
    """type_i = type code of the i-th newest valid action, i = 1..w."""
    ranked, _ = ranked_recent(actions, w)
    return ranked.groupBy(USER).agg(
        *slot_columns(F.when(F.col(SEL), F.col(TYPE)), F.col(RN), w, "type"))


def recent_time_slots(actions: DataFrame, w: int = 6, selected: Column | None = None) -> DataFrame:
    """time_i = time of the i-th newest selected valid action, i = 1..w."""
    ranked, _ = ranked_recent(actions, w, selected)
    return ranked.groupBy(USER).agg(
        *slot_columns(F.when(F.col(SEL), F.col(TIME)), F.col(RN), w, "time"))


def recent_time_slots_by_type(actions: DataFrame, ttype: int = 5, w: int = 6) -> DataFrame:
    """Times of the w newest valid actions of one type."""
    return recent_time_slots(actions, w, F.col(TYPE) == ttype)


def _cascade_stats(value: str, prefix: str) -> list[Column]:
    """Row statistics where each one from the mean on also counts the earlier ones.

    Order of computation: min, max, mean, median, std, sum, range; the list of
    values grows by each statistic as it is computed. NULL slots are skipped.
    """
    vals = F.array_compact(F.collect_list(F.col(value).cast("double")))

    def _mean(a):
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)

    def _median(a):
        s = F.array_sort(a)
        n = F.size(s)
        lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
        hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
        return (lo + hi) / 2

    def _std(a):
        m = _mean(a)
        ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
        return F.sqrt(ss / (F.size(a) - 1))

    mn = F.array_min(vals)
    mx = F.array_max(vals)
    a1 = F.concat(vals, F.array(mn, mx))
    mean = _mean(a1)
    a2 = F.concat(a1, F.array(mean))
    median = _median(a2)
    a3 = F.concat(a2, F.array(median))
    std = _std(a3)
    a4 = F.concat(a3, F.array(std))
    total = F.aggregate(a4, F.lit(0.0), lambda acc, x: acc + x)
    a5 = F.concat(a4, F.array(total))
    rng = F.array_max(a5) - F.array_min(a5)
    empty = F.size(vals) == 0
    named = {"min": mn, "max": mx, "range": rng, "mean": mean, "median": median,
             "std": std, "sum": total}
    return [F.when(~empty, named[s]).alias(f"{prefix}_{s}") for s in TIME_STATS + ("sum",)]


def _recent_stats(actions: DataFrame, w: int, value: str, prefix: str, compat: bool) -> DataFrame:
    ranked, _ = ranked_recent(actions, w)
    ranked = ranked.withColumn("_v", F.when(F.col(SEL), F.col(value)))
    if compat:
        return ranked.groupBy(USER).agg(*_cascade_stats("_v", prefix))
    return ranked.groupBy(USER).agg(*summary_stats(F.col("_v"), prefix, TIME_STATS + ("sum",)))


def recent_type_stats(actions: DataFrame, w: int = 6, compat: bool = False) -> DataFrame:
    """min, max, range, mean, median, std and sum of the w newest type codes.

    compat=True reproduces the cascading form in which each statistic from the
    mean on is taken over the codes plus all statistics computed before it.
    """
    return _recent_stats(actions, w, TYPE, "type", compat)


def recent_time_stats(actions: DataFrame, w: int = 6, compat: bool = False) -> DataFrame:
    """Statistics of the w newest action times; compat as in recent_type_stats."""
    return _recent_stats(actions, w, TIME, "time", compat)


def type_counts(sel: Column, types) -> list[Column]:
    return [F.sum(F.when(sel & (F.col(TYPE) == k), F.lit(1))).alias(f"type{k}_count")
            for k in types]


def type_shares(sel: Column, types) -> list[Column]:
    n = F.sum(F.when(sel, F.lit(1)))
    return [(F.sum(F.when(sel & (F.col(TYPE) == k), F.lit(1))) / n).alias(f"type{k}_share") for k in types]


def recent_type_histogram(actions: DataFrame, w: int = 6, types=ACTION_TYPES) -> DataFrame:
    """Count of each type among the w newest valid actions; NULL, not 0, when absent."""
    ranked, _ = ranked_recent(actions, w)
    return ranked.groupBy(USER).agg(*type_counts(F.col(SEL), types))


def recent_type_user_share(actions: DataFrame, w: int = 6, types=ACTION_TYPES) -> DataFrame:
    """Share of the user's window taken by each type; NULL when the type is absent."""
    ranked, _ = ranked_recent(actions, w)
    return ranked.groupBy(USER).agg(*type_shares(F.col(SEL), types))


def recent_type_totals(hist: DataFrame, types=ACTION_TYPES) -> Column:
    """Struct of all users' window counts of each type (t1, t2, ...), as one scalar subquery."""
    return hist.select(F.struct(*[F.sum(f"type{k}_count").alias(f"t{k}") for k in types])).scalar()


def recent_type_population_share(actions: DataFrame, w: int = 6, types=ACTION_TYPES) -> DataFrame:
    """A user's window count of each type over all users' window counts of it.

    The per-type totals are one scalar subquery over the histogram, so the
    division needs neither a cross join nor a global window.
    """
    return population_shares(recent_type_histogram(actions, w, types), types)


def population_shares(hist: DataFrame, types=ACTION_TYPES) -> DataFrame:
    """Each count of a `recent_type_histogram` over all users' counts of that type."""
    totals = recent_type_totals(hist, types)
    return hist.select(USER, *[
        (F.col(f"type{k}_count") / totals.getField(f"t{k}")).alias(f"type{k}_share")
        for k in types])


def recent_action_count(actions: DataFrame, w: int = 6) -> DataFrame:
    """min(n, w) valid actions per user; a count and a cap, no ranking needed."""
    n = F.count(F.when(is_valid_action(), F.lit(1)))
    return actions.groupBy(USER).agg(F.least(n, F.lit(w).cast("long")).alias("window_count"))


def recent_distinct_types(actions: DataFrame, w: int = 6) -> DataFrame:
    """Number of distinct type codes among the w newest valid actions (0 when none)."""
    ranked, _ = ranked_recent(actions, w)
    return ranked.groupBy(USER).agg(
        F.size(F.collect_set(F.when(F.col(SEL), F.col(TYPE)))).cast("long").alias("distinct_types"))


def _slot_sql(expr: str, n: int, name: str, start: int = 1) -> str:
    return ", ".join(f"max(CASE WHEN rn = {i} THEN {expr} END) AS {name}_{i}"
                     for i in range(start, start + n))


def _stats_sql(expr: str, prefix: str, stats) -> str:
    parts = {
        "min": f"min({expr})", "max": f"max({expr})", "range": f"max({expr}) - min({expr})",
        "mean": f"avg({expr})", "median": f"median({expr})", "std": f"stddev_samp({expr})",
        "sum": f"sum({expr})",
    }
    return ", ".join(f"CAST({parts[s]} AS DOUBLE) AS {prefix}_{s}" for s in stats)


RECENT_GAPS_SQL = VALID_ACTIONS_CTE + f"""
, d AS (SELECT userid, rn, t - lead(t) OVER (PARTITION BY userid ORDER BY rn) AS g FROM r)
SELECT users.userid, {_slot_sql('g', 5, 'gap')}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

RECENT_TYPE_DELTAS_SQL = VALID_ACTIONS_CTE + f"""
, d AS (SELECT userid, rn, CAST(k - lead(k) OVER (PARTITION BY userid ORDER BY rn) AS BIGINT) AS g FROM r)
SELECT users.userid, {_slot_sql('g', 5, 'delta')}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

RECENT_LAG2_GAPS_SQL = VALID_ACTIONS_CTE + f"""
, d AS (SELECT userid, rn, t - lead(t, 2) OVER (PARTITION BY userid ORDER BY rn) AS g FROM r)
SELECT users.userid, {_slot_sql('g', 4, 'lag2')}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

RECENT_SECOND_DIFFERENCES_SQL = VALID_ACTIONS_CTE + f"""
, d AS (SELECT userid, rn, t - 2 * lead(t) OVER (PARTITION BY userid ORDER BY rn)
               + lead(t, 2) OVER (PARTITION BY userid ORDER BY rn) AS g FROM r)
SELECT users.userid, {_slot_sql('g', 4, 'diff2')}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

RECENT_GAPS_BY_TYPE_SQL = VALID_ACTIONS_CTE + f"""
, rt AS (SELECT userid, actionTime AS t,
                row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC) AS rn
         FROM v WHERE actionType = 5),
d AS (SELECT userid, rn, t - lead(t) OVER (PARTITION BY userid ORDER BY rn) AS g FROM rt)
SELECT users.userid, {_slot_sql('g', 5, 'gap')}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

RECENT_GAPS_BY_TYPE_GROUP_SQL = VALID_ACTIONS_CTE + f"""
, gv AS (SELECT userid, actionType, actionTime,
                CASE WHEN actionType IN (2, 3, 4) THEN 'browse' WHEN actionType >= 5 THEN 'funnel' END AS grp
         FROM v),
rg AS (SELECT userid, grp, actionTime AS t,
              row_number() OVER (PARTITION BY userid, grp ORDER BY actionTime DESC, actionType DESC) AS rn
       FROM gv WHERE grp IS NOT NULL),
d AS (SELECT userid, grp, rn, t - lead(t) OVER (PARTITION BY userid, grp ORDER BY rn) AS g FROM rg)
SELECT users.userid,
  {_slot_sql("CASE WHEN grp = 'browse' THEN g END", 5, 'browse_gap')},
  {_slot_sql("CASE WHEN grp = 'funnel' THEN g END", 5, 'funnel_gap')}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

RECENT_TYPE_SLOTS_SQL = VALID_ACTIONS_CTE + f"""
SELECT users.userid, {_slot_sql('k', 6, 'type')}
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

RECENT_TIME_SLOTS_SQL = VALID_ACTIONS_CTE + f"""
SELECT users.userid, {_slot_sql('t', 6, 'time')}
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

RECENT_TIME_SLOTS_BY_TYPE_SQL = VALID_ACTIONS_CTE + f"""
, rt AS (SELECT userid, actionTime AS t,
                row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC) AS rn
         FROM v WHERE actionType = 5)
SELECT users.userid, {_slot_sql('t', 6, 'time')}
FROM users LEFT JOIN rt USING (userid) GROUP BY users.userid
"""

RECENT_TYPE_STATS_SQL = VALID_ACTIONS_CTE + f"""
SELECT users.userid, {_stats_sql('CASE WHEN rn <= 6 THEN CAST(k AS DOUBLE) END', 'type', TIME_STATS + ('sum',))}
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

RECENT_TIME_STATS_SQL = VALID_ACTIONS_CTE + f"""
SELECT users.userid, {_stats_sql('CASE WHEN rn <= 6 THEN CAST(t AS DOUBLE) END', 'time', TIME_STATS + ('sum',))}
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

RECENT_TYPE_HISTOGRAM_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, """ + ", ".join(
    f"CAST(sum(CASE WHEN rn <= 6 AND k = {k} THEN 1 END) AS BIGINT) AS type{k}_count" for k in ACTION_TYPES) + """
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

RECENT_TYPE_USER_SHARE_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, """ + ", ".join(
    f"sum(CASE WHEN rn <= 6 AND k = {k} THEN 1 END) / sum(CASE WHEN rn <= 6 THEN 1 END) AS type{k}_share"
    for k in ACTION_TYPES) + """
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

RECENT_TYPE_POPULATION_SHARE_SQL = VALID_ACTIONS_CTE + """
, h AS (SELECT users.userid, """ + ", ".join(
    f"sum(CASE WHEN rn <= 6 AND k = {k} THEN 1 END) AS c{k}" for k in ACTION_TYPES) + """
        FROM users LEFT JOIN r USING (userid) GROUP BY users.userid),
tot AS (SELECT """ + ", ".join(f"sum(c{k}) AS s{k}" for k in ACTION_TYPES) + """ FROM h)
SELECT h.userid, """ + ", ".join(f"c{k} / s{k} AS type{k}_share" for k in ACTION_TYPES) + """
FROM h, tot
"""

RECENT_ACTION_COUNT_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, CAST(least(count(v.userid), 6) AS BIGINT) AS window_count
FROM users LEFT JOIN v USING (userid) GROUP BY users.userid
"""

RECENT_DISTINCT_TYPES_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, CAST(count(DISTINCT CASE WHEN rn <= 6 THEN k END) AS BIGINT) AS distinct_types
FROM users LEFT JOIN r USING (userid) GROUP BY users.userid
"""

LAST_N_ACTIONS_SQL = VALID_ACTIONS_CTE + """
SELECT userid, CAST(rn AS INTEGER) AS rn, CAST(k AS INTEGER) AS actionType, t AS actionTime
FROM r WHERE rn <= 6
"""

RECENT_DIFFERENCE_STATS_SQL = VALID_ACTIONS_CTE + f"""
, d AS (SELECT userid, rn,
               t - lead(t) OVER (PARTITION BY userid ORDER BY rn) AS g,
               t - 2 * lead(t) OVER (PARTITION BY userid ORDER BY rn)
                 + lead(t, 2) OVER (PARTITION BY userid ORDER BY rn) AS d2
        FROM r)
SELECT users.userid,
  {_stats_sql('CASE WHEN rn <= 5 THEN CAST(g AS DOUBLE) END', 'gap', GAP_STATS)},
  {_stats_sql('CASE WHEN rn <= 5 THEN CAST(d2 AS DOUBLE) END', 'diff2', GAP_STATS)}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""

SECOND_DIFFERENCES_BY_TYPE_SQL = VALID_ACTIONS_CTE + f"""
, rt AS (SELECT userid, actionType, actionTime AS t,
                row_number() OVER (PARTITION BY userid, actionType ORDER BY actionTime DESC) AS rn
         FROM v),
d AS (SELECT userid, actionType, rn,
             t - 2 * lead(t) OVER (PARTITION BY userid, actionType ORDER BY rn)
               + lead(t, 2) OVER (PARTITION BY userid, actionType ORDER BY rn) AS g
      FROM rt)
SELECT userid, CAST(actionType AS INTEGER) AS actionType, {_slot_sql('g', 4, 'diff2')}
FROM d GROUP BY userid, actionType
"""
