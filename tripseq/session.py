"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed for: AQE re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "tripseq", cores: int | str = "*", partitions: int = 8,
                  work_dir: str | None = None) -> SparkSession:
    """A local session for development and tests, with the web UI off.

    `spark.checkpoint.dir` is a static setting, so it is fixed here: the given
    folder, or a fresh local one (a local session has no shared storage).
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", work_dir or tempfile.mkdtemp(prefix="tripseq-work-")))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the session's `spark.checkpoint.dir` (or its checkpoint folder),
    which on a cluster must name storage that every executor can reach. Only a
    local session without either gets a fresh local folder, registered as its
    checkpoint folder so that later calls agree; a cluster session without the
    setting is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage reachable by all executors")
        root = tempfile.mkdtemp(prefix="tripseq-work-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
