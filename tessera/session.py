"""Session helpers: where jobs keep durable output, and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_DIRS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a private folder, made
    once per session and registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
    key = id(spark.sparkContext)
    if key not in _OWN_DIRS:
        own = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(own)
        _OWN_DIRS[key] = own
    return _OWN_DIRS[key]


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for a job's durable output under the checkpoint root.

    ``fresh`` gives a new, never used subfolder, so that writing never has to
    remove what an earlier run left behind.
    """
    path = f"{checkpoint_root(spark)}/tessera/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def local_session(cores: int = 8, app: str = "tessera") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TESSERA_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
