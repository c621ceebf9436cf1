"""Features over a user's whole action history.

Plain aggregates (counts, latest time per type, spans) are one group by user
with conditional expressions: map-side partial aggregation reduces a heavy
user to one row per partition before the shuffle. Features that need each
action's neighbour (gaps, second differences) use the chunked ordered scan,
which never puts a whole history into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import ACTION_TYPES, TIME, TYPE, USER, is_valid_action
from tripseq.functions.dates import utc_date
from tripseq.functions.stats import GAP_STATS, TIME_STATS, summary_stats
from tripseq.operators.medians import MEDIAN_TIME, with_median_times
from tripseq.operators.ordered import ordered_scan, valid_rows, with_spine
from tripseq.operators.recent import VALID_ACTIONS_CTE, _stats_sql

VALID = is_valid_action


def _valid_time(k: int | None = None):
    cond = VALID()
    if k is not None:
        cond = cond & (F.col(TYPE) == k)
    return F.when(cond, F.col(TIME))


def profile_columns(types=ACTION_TYPES) -> list[Column]:
    """Aggregates of a user's actions with every whole-history summary.

    Columns: action_count; type{k}_count (NULL when absent); last_time and
    first_time; last_type{k} (L_k, the latest time of type k); newest_type and
    oldest_type. The features below are projections of it: a single query
    keeps only the aggregates it uses (Catalyst prunes the rest), and a
    matrix computes all of them in one scan and one shuffle.
    """
    v = VALID()
    t = F.when(v, F.col(TIME))
    # Time and type in one number: its maximum, unlike that of a struct, needs no aggregate by sorting.
    key = F.when(v, F.col(TIME) * 16 + F.col(TYPE))
    return [
        F.count(F.when(v, F.lit(1))).alias("action_count"),
        *[F.sum(F.when(v & (F.col(TYPE) == j), F.lit(1))).alias(f"type{j}_count") for j in types],
        F.max(t).alias("last_time"),
        F.min(t).alias("first_time"),
        *[F.max(_valid_time(j)).alias(f"last_type{j}") for j in types],
        (F.max(key) % 16).cast("int").alias("newest_type"),
        (F.min(key) % 16).cast("int").alias("oldest_type")]


def action_profile(actions: DataFrame, types=ACTION_TYPES) -> DataFrame:
    """profile_columns of each user."""
    return actions.groupBy(USER).agg(*profile_columns(types))


def totals_columns(types=ACTION_TYPES):
    # The valid types are exactly `types`, so the distinct count is the number of non-NULL type counts.
    distinct = sum((F.col(f"type{j}_count").isNotNull().cast("long") for j in types), F.lit(0).cast("long"))
    return [F.col("action_count"), distinct.alias("distinct_types")]


def span_columns():
    return [F.col("last_time"), F.col("first_time"), (F.col("last_time") - F.col("first_time")).alias("span")]


def pair_gap_columns():
    return [(F.col("last_type6") - F.col("last_type5")).alias("gap_6_5"),
            (F.col("last_type7") - F.col("last_type6")).alias("gap_7_6"),
            (F.col("last_type5") - F.col("last_type4")).alias("gap_5_4")]


def recency_columns(types=(1, 5, 6)):
    return [F.col("last_time"),
            *[(F.col("last_time") - F.col(f"last_type{j}")).alias(f"since_type{j}") for j in types]]


def action_totals(actions: DataFrame) -> DataFrame:
    """Number of valid actions and of distinct type codes among them (0 when none)."""
    return action_profile(actions).select(USER, *totals_columns())


def action_type_histogram(actions: DataFrame, types=ACTION_TYPES) -> DataFrame:
    """Valid actions per type code; NULL, not 0, for a type the user never used."""
    return action_profile(actions, types).select(USER, *[f"type{j}_count" for j in types])


def action_time_span(actions: DataFrame) -> DataFrame:
    """Last and first valid action time and the span between them."""
    return action_profile(actions).select(USER, *span_columns())


def first_last_action_type(actions: DataFrame) -> DataFrame:
    """Type of the newest and of the oldest valid action (NULL without any).

    The order is (time, type): among equal times the higher type is newer, so
    the largest and the smallest such pair give both ends in one aggregate.
    """
    return action_profile(actions).select(USER, "newest_type", "oldest_type")


def action_time_stats_by_type(actions: DataFrame) -> DataFrame:
    """Per (user, type) with valid actions: count and statistics of the action times."""
    return (with_median_times(valid_rows(actions), [USER, TYPE], actions).groupBy(USER, TYPE)
            .agg(F.count(TIME).alias("n"), *summary_stats(F.col(TIME), "time", TIME_STATS, F.col(MEDIAN_TIME))))


def last_time_by_type(actions: DataFrame, types=ACTION_TYPES) -> DataFrame:
    """L_k: latest valid action time of each type, NULL when the type is absent."""
    return action_profile(actions, types).select(USER, *[f"last_type{j}" for j in types])


def type_pair_gaps(actions: DataFrame) -> DataFrame:
    """Signed L_6 - L_5, L_7 - L_6 and L_5 - L_4; NULL when either side is absent."""
    return action_profile(actions).select(USER, *pair_gap_columns())


def type_recency(actions: DataFrame, types=(1, 5, 6)) -> DataFrame:
    """Last action time and how long before it each listed type was last used."""
    return action_profile(actions).select(USER, *recency_columns(types))


def last_day_type_share(actions: DataFrame, ttype: int = 5, compat: bool = False) -> DataFrame:
    """Share of one type among the actions of the user's last active UTC date.

    Two aggregations and no join: per (user, date) counts first, which bounds the
    rows of any user by their active days, then the latest date's counts. With
    compat=True only the day of the month is compared, so every date with the
    last date's day number counts (15 January matches 15 February).
    """
    day = F.when(VALID(), utc_date(F.col(TIME)))
    daily = (actions.withColumn("_day", day).groupBy(USER, "_day")
             .agg(F.count(F.when(VALID(), F.lit(1))).alias("_n"),
                  F.count(F.when(VALID() & (F.col(TYPE) == ttype), F.lit(1))).alias("_n5")))
    if not compat:
        last = daily.groupBy(USER).agg(F.max_by(F.struct("_n", "_n5"), "_day").alias("_last"))
        n, n5 = F.col("_last._n"), F.col("_last._n5")
        return last.select(USER, F.when(n5 > 0, n5 / n).alias("share"))
    per_user = Window.partitionBy(USER)
    marked = (daily.withColumn("_lastday", F.dayofmonth(F.max("_day").over(per_user)))
              .where(F.col("_day").isNull() | (F.dayofmonth("_day") == F.col("_lastday"))))
    agg = marked.groupBy(USER).agg(F.sum(F.when(F.col("_day").isNotNull(), F.col("_n"))).alias("n"),
                                   F.sum(F.when(F.col("_day").isNotNull(), F.col("_n5"))).alias("n5"))
    return agg.select(USER, F.when(F.col("n5") > 0, F.col("n5") / F.col("n")).alias("share"))


def action_gaps(actions: DataFrame, selected=None, **kw) -> DataFrame:
    """Every valid action with its newest-first rank and gap to the next-older one."""
    scanned = ordered_scan(valid_rows(actions, selected), **kw)
    return scanned.withColumn("gap", F.col(TIME) - F.col("next_t"))


def gap_stats(actions: DataFrame, **kw) -> DataFrame:
    """Statistics of all gaps of the user's history; NULL with fewer than two actions."""
    gaps = with_spine(action_gaps(actions, **kw), actions)
    return gaps.groupBy(USER).agg(*summary_stats(F.col("gap"), "gap", GAP_STATS))


def gap_stats_excluding_recent(actions: DataFrame, w: int = 3, **kw) -> DataFrame:
    """Statistics of all gaps except the w newest ones (g_(w+1), g_(w+2), ...)."""
    return excluding_recent_stats(user_gaps(actions, **kw), w)


def user_gaps(actions: DataFrame, **kw) -> DataFrame:
    """action_gaps plus one bare row per invalid action, ready for a group by user."""
    return with_spine(action_gaps(actions, **kw), actions)


def excluding_recent_stats(gaps: DataFrame, w: int) -> DataFrame:
    """gap_stats_excluding_recent over a user_gaps frame, so that one scan serves many w."""
    kept = F.when(F.col("rn") > w, F.col("gap"))
    return gaps.groupBy(USER).agg(*summary_stats(kept, "gap", GAP_STATS))


def type_subset_gap_stats(actions: DataFrame, types=(5, 6), **kw) -> DataFrame:
    """Statistics of negated gaps (older minus newer) between actions of the listed types."""
    sel = F.col(TYPE).isin(*types)
    gaps = with_spine(action_gaps(actions, sel, **kw), actions, sel)
    return gaps.groupBy(USER).agg(*summary_stats(-F.col("gap"), "gap", GAP_STATS))


def second_difference_stats(actions: DataFrame, **kw) -> DataFrame:
    """Statistics of all second differences d_i = t_i - 2 t_(i+1) + t_(i+2) of the user's history."""
    scanned = with_spine(ordered_scan(valid_rows(actions), **kw), actions)
    second = F.col(TIME) - 2 * F.col("next_t") + F.col("next2_t")
    return scanned.groupBy(USER).agg(*summary_stats(second, "diff2", GAP_STATS))


def approx_gap_quantiles(actions: DataFrame, accuracy: int = 10000, **kw) -> DataFrame:
    """Exact gap count and approximate median and 90th percentile of all gaps.

    percentile_approx keeps a bounded sketch per user (rank error at most
    1/accuracy of the count) and merges partial sketches across partitions, so
    no history is ever gathered whole.
    """
    gaps = with_spine(action_gaps(actions, **kw), actions)
    q = F.percentile_approx(F.col("gap"), [0.5, 0.9], accuracy)
    agg = gaps.groupBy(USER).agg(F.count("gap").alias("n_gaps"), q.alias("_q"))
    return agg.select(USER, "n_gaps", F.col("_q")[0].alias("gap_p50"), F.col("_q")[1].alias("gap_p90"))


FIRST_LAST_ACTION_TYPE_SQL = VALID_ACTIONS_CTE + """
SELECT u.userid, n.k AS newest_type, o.k AS oldest_type
FROM users u
LEFT JOIN (SELECT userid, k FROM r WHERE rn = 1) n USING (userid)
LEFT JOIN (SELECT userid, arg_min(k, (t, k)) AS k FROM r GROUP BY userid) o USING (userid)
"""

ACTION_TOTALS_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, count(v.userid) AS action_count, count(DISTINCT v.actionType) AS distinct_types
FROM users LEFT JOIN v USING (userid) GROUP BY users.userid
"""

ACTION_TYPE_HISTOGRAM_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, """ + ", ".join(
    f"CAST(sum(CASE WHEN actionType = {k} THEN 1 END) AS BIGINT) AS type{k}_count" for k in ACTION_TYPES) + """
FROM users LEFT JOIN v USING (userid) GROUP BY users.userid
"""

ACTION_TIME_SPAN_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, max(actionTime) AS last_time, min(actionTime) AS first_time,
       max(actionTime) - min(actionTime) AS span
FROM users LEFT JOIN v USING (userid) GROUP BY users.userid
"""

ACTION_TIME_STATS_BY_TYPE_SQL = VALID_ACTIONS_CTE + f"""
SELECT userid, actionType, count(*) AS n, {_stats_sql('CAST(actionTime AS DOUBLE)', 'time', TIME_STATS)}
FROM v GROUP BY userid, actionType
"""

LAST_TIME_BY_TYPE_SQL = VALID_ACTIONS_CTE + """
SELECT users.userid, """ + ", ".join(
    f"max(CASE WHEN actionType = {k} THEN actionTime END) AS last_type{k}" for k in ACTION_TYPES) + """
FROM users LEFT JOIN v USING (userid) GROUP BY users.userid
"""

TYPE_PAIR_GAPS_SQL = VALID_ACTIONS_CTE + """
, l AS (SELECT users.userid, """ + ", ".join(
    f"max(CASE WHEN actionType = {k} THEN actionTime END) AS l{k}" for k in (4, 5, 6, 7)) + """
        FROM users LEFT JOIN v USING (userid) GROUP BY users.userid)
SELECT userid, l6 - l5 AS gap_6_5, l7 - l6 AS gap_7_6, l5 - l4 AS gap_5_4 FROM l
"""

TYPE_RECENCY_SQL = VALID_ACTIONS_CTE + """
, l AS (SELECT users.userid, max(actionTime) AS last_time, """ + ", ".join(
    f"max(CASE WHEN actionType = {k} THEN actionTime END) AS l{k}" for k in (1, 5, 6)) + """
        FROM users LEFT JOIN v USING (userid) GROUP BY users.userid)
SELECT userid, last_time, last_time - l1 AS since_type1, last_time - l5 AS since_type5,
       last_time - l6 AS since_type6 FROM l
"""

LAST_DAY_TYPE_SHARE_SQL = VALID_ACTIONS_CTE + """
, d AS (SELECT userid, actionType, CAST(to_timestamp(actionTime) AS DATE) AS day FROM v),
m AS (SELECT userid, max(day) AS last_day FROM d GROUP BY userid),
c AS (SELECT d.userid, count(*) AS n_all, count(CASE WHEN actionType = 5 THEN 1 END) AS n5
      FROM d JOIN m ON d.userid = m.userid AND d.day = m.last_day GROUP BY d.userid)
SELECT users.userid, CASE WHEN n5 > 0 THEN n5 / n_all END AS share
FROM users LEFT JOIN c USING (userid)
"""

_GAPS_CTE = VALID_ACTIONS_CTE + """
, g AS (SELECT userid, rn, t - lead(t) OVER (PARTITION BY userid ORDER BY rn) AS gap FROM r)
"""

GAP_STATS_SQL = _GAPS_CTE + f"""
SELECT users.userid, {_stats_sql('CAST(gap AS DOUBLE)', 'gap', GAP_STATS)}
FROM users LEFT JOIN g USING (userid) GROUP BY users.userid
"""

GAP_STATS_EXCLUDING_RECENT_SQL = _GAPS_CTE + f"""
SELECT users.userid, {_stats_sql('CASE WHEN rn > 3 THEN CAST(gap AS DOUBLE) END', 'gap', GAP_STATS)}
FROM users LEFT JOIN g USING (userid) GROUP BY users.userid
"""

TYPE_SUBSET_GAP_STATS_SQL = VALID_ACTIONS_CTE + f"""
, s AS (SELECT userid, lead(actionTime) OVER (PARTITION BY userid ORDER BY actionTime DESC, actionType DESC)
                       - actionTime AS ng
        FROM v WHERE actionType IN (5, 6))
SELECT users.userid, {_stats_sql('CAST(ng AS DOUBLE)', 'gap', GAP_STATS)}
FROM users LEFT JOIN s USING (userid) GROUP BY users.userid
"""

SECOND_DIFFERENCE_STATS_SQL = VALID_ACTIONS_CTE + f"""
, d AS (SELECT userid, t - 2 * lead(t) OVER (PARTITION BY userid ORDER BY rn)
                       + lead(t, 2) OVER (PARTITION BY userid ORDER BY rn) AS d2 FROM r)
SELECT users.userid, {_stats_sql('CAST(d2 AS DOUBLE)', 'diff2', GAP_STATS)}
FROM users LEFT JOIN d USING (userid) GROUP BY users.userid
"""
