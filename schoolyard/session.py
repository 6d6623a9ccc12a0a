"""Session helpers: recommended configuration and the shared work folder.

Jobs that write tables (landing, bronze, gold, quarantine, streaming state)
write under one folder that every executor can reach. On a cluster that is
the folder the cluster names in ``spark.checkpoint.dir``; a local session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcast only when the measured side is small), coalesces
# small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "schoolyard",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and trials).

    ``spark.checkpoint.dir`` is set to ``checkpoint_dir``, or to a new
    temporary folder when none is given. Cluster sessions are built by the
    caller with the cluster's shared ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="schoolyard-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Session setting naming the work folder chosen for a local session without
# ``spark.checkpoint.dir``, so every job of that session uses the same folder.
LOCAL_WORK_DIR_KEY = "spark.schoolyard.localWorkDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session may
    lack it; then a new temporary folder is taken once per session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_WORK_DIR_KEY, None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="schoolyard-")
        spark.conf.set(LOCAL_WORK_DIR_KEY, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base.rstrip("/")


def table_path(spark: SparkSession, layer: str, name: str) -> str:
    """Location of a table written by these jobs, e.g. ``gold/dim_school``."""
    return os.path.join(work_dir(spark), "schoolyard", layer, name)
