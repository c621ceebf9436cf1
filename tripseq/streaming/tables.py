"""Plain Parquet tables that streaming batches keep current.

After a restart the last batch may run again. Both kinds of table take that: a batch only replaces what it wrote
itself, or starts again from the table that the batch before it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "month"


def _replace(rows: DataFrame, folder: str, *partitions: str) -> None:
    """Replace the partitions that `rows` fall into and leave all others."""
    # Rows of a partition meet in one task, or in several if it is large, instead of a file for it from each task.
    rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(folder)


def update_months(rows: DataFrame, batch_id: int, folder: str, build: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch to a table by month, and build anew the months it touches.

    `rows` has a date column `month`. They go to `<folder>_arrived` as partitions of their month and batch. The table in
    `folder` has `build` applied to all arrived rows of each month; months are built independently. Late rows
    thus cost the month or two they belong to, however long the history is.
    """
    spark, arrived = rows.sparkSession, f"{folder}_arrived"
    _replace(rows.withColumn("batch", F.lit(batch_id)), arrived, MONTH, "batch")
    known = spark.read.schema(rows.schema.add("batch", "long")).parquet(arrived)
    touched = [r[MONTH] for r in known.where(F.col("batch") == batch_id).select(MONTH).distinct().collect()]
    _replace(build(known.where(F.col(MONTH).isin(touched)).drop("batch")), folder, MONTH)


def update_state(rows: DataFrame, batch_id: int, folder: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge a batch into a table that holds a bounded state for each user; returns the new state.

    Even and odd batches write to two folders in turn, each from what the other holds. `merge` gets the rows of
    both, and what it returns has the columns of `rows`.
    """
    spark, path = rows.sparkSession, f"{folder}/{batch_id % 2}"
    if batch_id > 0:
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{(batch_id - 1) % 2}").unionByName(rows)
    merge(rows).write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
