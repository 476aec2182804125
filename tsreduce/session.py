"""Session helpers: a configured local session for tests and tools, and shared storage folders.

Jobs never assume a machine-local folder on a cluster. Anything written (checkpoints, tables,
streaming state) goes below the folder named by ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tsreduce") -> SparkSession:
    """A local session with the settings the jobs are written for (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -XX:CICompilerCount=4")
        .getOrCreate()
    )


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir``. When it is unset and the master is local, a fresh folder is
    made and registered as the checkpoint folder; on a cluster the setting is required.
    """
    value = _configured_dir(spark)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors on a cluster")
    folder = tempfile.mkdtemp(prefix="tsreduce-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder."""
    shared_root(spark)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder below the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "tables", name, uuid.uuid4().hex)
