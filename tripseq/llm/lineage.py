"""Cut a plan's lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripseq.session import fresh_dir, work_root


def written(frame: DataFrame) -> DataFrame:
    """The frame as a checkpoint in the session's shared work folder, computed now and once."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def free_name(frame: DataFrame, name: str) -> str:
    """The name, lengthened until the frame has no column of that name."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a table in the shared work folder, with a number for each row in a new column ``name``.

    The numbers are written once, so every reading of the table agrees on them.
    """
    folder = fresh_dir(frame.sparkSession, "numbered")
    frame.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)
