"""Session helpers: the shared work folder and sensible defaults for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    The cluster names this folder; jobs write their tables and checkpoints below it. Only a
    local session without the setting gets a fresh folder of its own (as tests do); a
    cluster session without it is refused, since a machine-local folder would lose data
    when an executor goes away.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="chairside-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/chairside/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 4, shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: UTC, no web UI, AQE on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("chairside")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
