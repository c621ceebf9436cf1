"""Feature sweeps: every family over its grid of windows and action types.

Each grid point becomes one stored feature table named by family, window and
type (`store.table_name`). The sweep does the expensive work once:

* last-N families rank each user's newest actions twice, among all actions and
  by type. A few aggregates over these give every window, stored as one
  column for each grid point, so that no point reads the actions again;
* session end gaps and gaps before an order are computed once at the largest
  window; smaller windows are its first columns;
* gap statistics without the newest w gaps read one checkpointed gap frame;
* recent order statistics compute all their windows in one aggregate.

Grid points are written concurrently from a small thread pool; each write is
an ordinary distributed job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripseq.functions.columns import ACTION_TYPES, TIME, TYPE, USER
from tripseq.functions.slots import slot_columns
from tripseq.functions.stats import TIME_STATS, summary_stats
from tripseq.operators import anchored as A
from tripseq.operators import history as H
from tripseq.operators import orders as O
from tripseq.operators import recent as R
from tripseq.operators import sessions as S
from tripseq.session import fresh_dir, work_root
from tripseq.sources import store

TYPES = (1, 5, 6, 7, 8, 9)

# Windows (and types) of each family's sweep.
RECENT_GRIDS = {
    "recent_type_deltas": (range(3, 8), None),
    "recent_type_histogram": ((*range(2, 16), 20), None),
    "recent_type_population_share": ((*range(2, 16), 20), None),
    "recent_type_user_share": ((*range(2, 16), 20), None),
    "recent_type_slots": ((6,), None),
    "recent_type_stats": ((6,), None),
    "recent_action_count": ((4, 7, 13, 17, 20, 25, 30), None),
    "recent_distinct_types": ((4, 7, 13, 17, 20, 25, 30), None),
    "recent_gaps": ((6,), None),
    "recent_time_slots": ((3, 6, 10, 14), None),
    "recent_time_stats": ((3, 6, 10, 14), None),
    "recent_lag2_gaps": (range(3, 9), None),
    "recent_second_differences": (range(3, 11), None),
    "recent_gaps_by_type_group": ((6,), None),
    "recent_gaps_by_type": ((6,), TYPES),
    "recent_time_slots_by_type": ((4, 7, 10), TYPES),
}
GAPS_BEFORE_ORDER = (7, 8, 10, 11)
GAPS_BEFORE_PREMIUM = (2, 4)
SESSION_END_GAPS = (2, 3, 4, 5, 6, 7, 10, 15)
GAPS_EXCLUDING_RECENT = tuple(range(3, 10))
RECENT_ORDERS = (2, 3, 4)


def _over_all_types(recent: DataFrame, w: int) -> list[DataFrame]:
    """(userid, <table name>...): a struct for each grid point whose windows count actions of all types.

    Statistics with medians come in a frame of their own: Spark sorts the rows of an aggregate with medians, which
    is slow with hundreds of columns.
    """
    ranked, order = R.ranked_recent(recent, w)
    steps = {"delta": R.lead_difference(TYPE, order).cast("long"), "gap": R.lead_difference(TIME, order),
             "lag2": R.lead_difference(TIME, order, 2), "diff2": R.second_difference(order)}
    rows = ranked.select("*", *[step.alias(name) for name, step in steps.items()])
    rank, counts = F.col(R.RN), F.col(R.SEL)

    def within(w: int, value: str):
        return F.when(counts & (rank <= w), F.col(value))

    def distinct_types(w: int):
        return F.size(F.array_compact(F.array(*R.type_counts(counts & (rank <= w), ACTION_TYPES)))).cast("long")

    statistics = {
        "recent_type_stats": lambda w: summary_stats(within(w, TYPE), "type", TIME_STATS + ("sum",)),
        "recent_time_stats": lambda w: summary_stats(within(w, TIME), "time", TIME_STATS + ("sum",)),
    }
    others = {
        "recent_type_deltas": lambda w: slot_columns(F.col("delta"), rank, w - 1, "delta"),
        "recent_type_histogram": lambda w: R.type_counts(counts & (rank <= w), ACTION_TYPES),
        "recent_type_user_share": lambda w: R.type_shares(counts & (rank <= w), ACTION_TYPES),
        "recent_type_slots": lambda w: slot_columns(within(w, TYPE), rank, w, "type"),
        "recent_action_count": lambda w: [F.count(within(w, TYPE)).alias("window_count")],
        "recent_distinct_types": lambda w: [distinct_types(w).alias("distinct_types")],
        "recent_gaps": lambda w: slot_columns(F.col("gap"), rank, w - 1, "gap"),
        "recent_time_slots": lambda w: slot_columns(within(w, TIME), rank, w, "time"),
        "recent_lag2_gaps": lambda w: slot_columns(F.col("lag2"), rank, w - 2, "lag2"),
        "recent_second_differences": lambda w: slot_columns(F.col("diff2"), rank, w - 2, "diff2"),
    }
    return [rows.groupBy(USER).agg(*[F.struct(*columns(w)).alias(store.table_name(family, w))
                                     for family, columns in families.items() for w in RECENT_GRIDS[family][0]])
            for families in (statistics, others)]


def _by_type(recent: DataFrame, w: int) -> DataFrame:
    """(userid, <table name>...): a struct for each grid point whose windows count actions of one type."""
    ranked, order = R.ranked_recent(recent, w, partition=[TYPE])
    rows, rank = ranked.withColumn("gap", R.lead_difference(TIME, order)), F.col(R.RN)
    families = {
        "recent_gaps_by_type": lambda w, k: slot_columns(F.col("gap"), rank, w - 1, "gap", cond=F.col(TYPE) == k),
        "recent_time_slots_by_type": lambda w, k: slot_columns(F.when(F.col(R.SEL), F.col(TIME)), rank, w, "time", cond=F.col(TYPE) == k),
    }
    return rows.groupBy(USER).agg(*[F.struct(*columns(w, k)).alias(store.table_name(family, w, k))
                                    for family, columns in families.items() for w in RECENT_GRIDS[family][0]
                                    for k in RECENT_GRIDS[family][1]])


def _recent_points(spark: SparkSession, actions: DataFrame):
    """The grid points of RECENT_GRIDS."""
    max_w = max(max(ws) for ws, _ in RECENT_GRIDS.values())
    # Dealt out by user once, so that no ranking or aggregate below moves the rows again.
    recent = R.newest_per_type(actions, max_w).repartition(USER).checkpoint()
    base, stored = fresh_dir(spark, "sweep_windows"), {}
    for i, frame in enumerate([*_over_all_types(recent, max_w), _by_type(recent, max_w)]):
        store.write_table(frame, base, f"part_{i}")
        wide = store.read_table(spark, base, f"part_{i}")
        stored |= {column: wide.select(USER, f"{column}.*") for column in wide.columns if column != USER}
    for family, (windows, types) in RECENT_GRIDS.items():
        for ttype in (types or (None,)):
            for w in windows:
                if family == "recent_type_population_share":
                    frame = R.population_shares(stored[store.table_name("recent_type_histogram", w)])
                elif family == "recent_gaps_by_type_group":
                    frame = R.recent_gaps_by_type_group(recent, w)
                else:
                    frame = stored[store.table_name(family, w, ttype)]
                yield family, w, ttype, frame


def _first_columns(frame: DataFrame, prefix: str, n: int) -> DataFrame:
    return frame.select(USER, *[f"{prefix}_{i}" for i in range(1, n + 1)])


def grid_points(spark: SparkSession, actions: DataFrame, orders: DataFrame):
    """(family, window, type, DataFrame) for every grid point; shared inputs are checkpointed."""
    work_root(spark)  # checkpoints below go to the shared work folder
    points = list(_recent_points(spark, actions))
    # Gap i does not depend on the window: smaller windows are the first columns of the largest one.
    before_order = A.gaps_before_last_order(actions, orders, max(GAPS_BEFORE_ORDER)).checkpoint()
    points += [("gaps_before_last_order", w, None, _first_columns(before_order, "gap", w - 1))
               for w in GAPS_BEFORE_ORDER]
    before_premium = A.gaps_before_last_premium(actions, orders, max(GAPS_BEFORE_PREMIUM)).checkpoint()
    points += [("gaps_before_last_premium", w, None, _first_columns(before_premium, "gap", w - 1))
               for w in GAPS_BEFORE_PREMIUM]
    ends = S.session_end_gaps(actions, max(SESSION_END_GAPS)).checkpoint()
    points += [("session_end_gaps", w, None, _first_columns(ends, "end_gap", w)) for w in SESSION_END_GAPS]
    gaps = H.user_gaps(actions).repartition(USER).checkpoint()
    for w in GAPS_EXCLUDING_RECENT:
        points.append(("gap_stats_excluding_recent", w, None, H.excluding_recent_stats(gaps, w)))
    orders_recent = O.recent_order_stats(orders, RECENT_ORDERS)
    for w in RECENT_ORDERS:
        cols = [c for c in orders_recent.columns if c.startswith(f"last{w}_")]
        points.append(("recent_order_stats", w, None, orders_recent.select(USER, *cols)))
    return points


def feature_sweep(spark: SparkSession, actions: DataFrame, orders: DataFrame, base: str,
                  parallel: int = 4) -> DataFrame:
    """Write one feature table per grid point under `base`; return the list of tables.

    Output: (family, window, action_type, table, rows, columns), rows read from
    the written files' metadata.
    """
    points = grid_points(spark, actions, orders)

    def write(point):
        family, w, ttype, frame = point
        name = store.table_name(family, w, ttype)
        path = store.write_table(frame, base, name)
        rows = spark.read.parquet(path).count()
        return (family, w, ttype, name, rows, len(frame.columns))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        listing = list(pool.map(write, points))
    schema = "family string, window int, action_type int, table string, rows bigint, columns int"
    return spark.createDataFrame(listing, schema).orderBy("family", "action_type", "window")
