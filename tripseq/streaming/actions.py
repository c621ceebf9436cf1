"""Streaming jobs over the action log: clean ingest, recent gaps, sessions and gaps between session ends.

The source is a folder of Parquet files with the `user_actions` schema that
grows as rows arrive; Spark's file source takes new files in modification
order, so batches follow arrival. Rows may be up to 30 days late and none is
dropped: no watermark discards data.

Tables of actions are kept by month, and a batch builds only the months it
touches anew. Tables of features are kept from a bounded state for each user. Both stand
under their names as plain Parquet after every batch (`streaming.tables`).

The runners use `trigger(availableNow=True)`: they take everything that has
arrived and stop, which suits scheduled runs; the same query with a
processing-time trigger runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripseq.functions.columns import TIME, TYPE, USER, is_valid_action
from tripseq.functions.dates import utc_date
from tripseq.operators.ordered import across_chunks, within_chunks
from tripseq.operators.sessions import SESSION_GAP, sessionize
from tripseq.sources import store
from tripseq.sources.ingest import validate_actions
from tripseq.sources.tables import USER_ACTIONS
from tripseq.streaming.tables import MONTH, update_months, update_state

FILES_PER_BATCH = 1000
#: How long after an action its row may still arrive.
MAX_LATE_SECONDS = 30 * 86_400


def run_batches(spark: SparkSession, landing: str, checkpoint: str, add: Callable[[DataFrame, int], None],
                files_per_batch: int = FILES_PER_BATCH) -> None:
    """Pass all files that arrived in `landing` since the last run to `add`, in batches."""
    rows = spark.readStream.schema(USER_ACTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def action_month() -> Column:
    """The first day of the UTC month of an action."""
    return F.trunc(utc_date(TIME), "month")


# --- Clean ingest -----------------------------------------------------------

def _distinct_actions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(USER, TYPE, TIME, MONTH).agg(F.sum("copies").alias("copies"),
                                                   F.min("first_arrived").alias("first_arrived"))


def run_action_ingest(spark: SparkSession, landing: str, out_base: str, checkpoints: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Validate the stream: bad rows go to the quarantine, good ones to the clean table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        checked = validate_actions(batch)
        checked.quarantine.write.mode("overwrite").parquet(f"{out_base}/actions_quarantine/batch={batch_id}")
        update_months(checked.clean.withColumn(MONTH, action_month()), batch_id, f"{out_base}/actions_clean", _distinct_actions)

    run_batches(spark, landing, f"{checkpoints}/clean", add, files_per_batch)


def clean_actions(spark: SparkSession, out_base: str) -> DataFrame:
    """One row per distinct good action, with its copies and first arrival."""
    return spark.read.parquet(f"{out_base}/actions_clean").select(USER, TYPE, TIME, "copies", "first_arrived")


def quarantined_actions(spark: SparkSession, out_base: str) -> DataFrame:
    """Every bad row as it came, with the reason."""
    return spark.read.parquet(f"{out_base}/actions_quarantine").drop("batch")


# --- Recent gaps ------------------------------------------------------------

def newest_times(actions: DataFrame, w: int) -> DataFrame:
    """Per user an array of up to w newest valid times, empty without any.

    The rank limit also applies before the shuffle, so a very active user sends w rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(USER).orderBy(F.col(TIME).desc_nulls_last()))
    return (actions.select(USER, F.when(is_valid_action(), F.col(TIME)).alias(TIME))
            .withColumn("rank", rank).where(F.col("rank") <= w)
            .groupBy(USER).agg(F.collect_list(TIME).alias("times")))


def run_recent_gaps(spark: SparkSession, landing: str, out_base: str, checkpoints: str, w: int = 6,
                    files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep gap_1..gap_(w-1) of every user current; late rows land in their true position."""

    def newest(rows: DataFrame) -> DataFrame:
        times = F.sort_array(F.flatten(F.collect_list("times")), asc=False)
        return rows.groupBy(USER).agg(F.slice(times, 1, w).alias("times"))

    def add(batch: DataFrame, batch_id: int) -> None:
        known = update_state(newest_times(batch, w), batch_id, f"{out_base}/newest_times_{w}", newest)
        gaps = [(F.get("times", F.lit(i - 1)) - F.get("times", F.lit(i))).alias(f"gap_{i}") for i in range(1, w)]
        store.write_table(known.select(USER, *gaps), out_base, f"recent_gaps_{w}")

    run_batches(spark, landing, f"{checkpoints}/recent_gaps_{w}", add, files_per_batch)


def recent_gaps_table(spark: SparkSession, out_base: str, w: int = 6) -> DataFrame:
    """gap_1..gap_(w-1) of every user seen so far, NULL where the user has too few valid actions."""
    return store.read_table(spark, out_base, f"recent_gaps_{w}")


# --- Sessions ---------------------------------------------------------------

def run_sessionize(spark: SparkSession, landing: str, out_base: str, checkpoints: str, session_gap: int = SESSION_GAP,
                   files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep a table of valid actions with their place and session breaks within each hour."""

    def add(batch: DataFrame, batch_id: int) -> None:
        actions = batch.where(is_valid_action()).select(USER, TYPE, TIME, action_month().alias(MONTH))
        update_months(actions, batch_id, f"{out_base}/sessions_{session_gap}", lambda rows: within_chunks(rows, session_gap))

    run_batches(spark, landing, f"{checkpoints}/sessions_{session_gap}", add, files_per_batch)


def sessions_table(spark: SparkSession, out_base: str, session_gap: int = SESSION_GAP) -> DataFrame:
    """Every valid action with its newest-first rank and session number, as of the last batch.

    Numbers count from the newest action, so each new action shifts those of all older ones of its user. The table
    keeps what new actions leave as it is, and reading it adds how many rows and sessions are newer than each hour.
    """
    stored = spark.read.parquet(f"{out_base}/sessions_{session_gap}")
    return across_chunks(stored, [USER, TYPE, TIME], session_gap).select(USER, "rn", TYPE, TIME, "session")


# --- Gaps between session ends ----------------------------------------------

def joined_sessions(sessions: DataFrame, session_gap: int) -> DataFrame:
    """Sessions of one user that overlap or lie at most `session_gap` apart become one."""
    order = Window.partitionBy(USER).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - reached > session_gap, F.lit(True)).cast("int")
    numbered = sessions.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    return (numbered.groupBy(USER, "number")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("arrived").alias("arrived")).drop("number"))


def run_session_end_gaps(spark: SparkSession, landing: str, out_base: str, checkpoints: str, w: int = 6,
                         session_gap: int = SESSION_GAP, max_late: int = MAX_LATE_SECONDS,
                         files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep end_gap_1..end_gap_w of every user current, see `operators.sessions.session_end_gaps`.

    Late actions can join sessions, but none older than `max_late` before the latest arrival. The state of a user
    is therefore the sessions since then and the w + 1 newest before; a user without valid actions has one without times.
    """

    def kept(sessions: DataFrame) -> DataFrame:
        latest = F.unix_seconds(sessions.select(F.max("arrived")).scalar())
        joined = joined_sessions(sessions, session_gap)
        settled = F.coalesce(F.col("end") < latest - max_late - session_gap, F.lit(True))
        rank = F.row_number().over(Window.partitionBy(USER, "settled").orderBy(F.col("end").desc_nulls_last()))
        return (joined.withColumn("settled", settled).withColumn("rank", rank)
                .where(~F.col("settled") | (F.col("rank") <= w + 1)).drop("settled", "rank"))

    def add(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.groupBy(USER).agg(F.max("arrived_at").alias("arrived"))
        spans = sessionize(batch, session_gap).groupBy(USER, "session").agg(F.min(TIME).alias("start"), F.max(TIME).alias("end"))
        sessions = arrivals.join(spans.drop("session"), USER, "left").select(USER, "start", "end", "arrived")
        known = update_state(sessions, batch_id, f"{out_base}/newest_sessions_{session_gap}_{w}", kept)
        ends = F.sort_array(F.collect_list("end"), asc=False)
        gaps = [(F.get("ends", F.lit(i)) - F.get("ends", F.lit(i - 1))).alias(f"end_gap_{i}") for i in range(1, w + 1)]
        store.write_table(known.groupBy(USER).agg(ends.alias("ends")).select(USER, *gaps), out_base, f"session_end_gaps_{session_gap}_{w}")

    run_batches(spark, landing, f"{checkpoints}/session_end_gaps_{session_gap}_{w}", add, files_per_batch)


def session_end_gaps_table(spark: SparkSession, out_base: str, w: int = 6, session_gap: int = SESSION_GAP) -> DataFrame:
    """end_gap_1..end_gap_w of every user seen so far, NULL where the user has too few sessions."""
    return store.read_table(spark, out_base, f"session_end_gaps_{session_gap}_{w}")
