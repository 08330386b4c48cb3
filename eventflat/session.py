"""Session construction and the shared work folder.

Jobs that write tables put them under a work folder on the cluster's shared file
system.  It is ``spark.eventflat.workDir`` when set, otherwise the session's
checkpoint folder (``spark.checkpoint.dir``).  Only a local-mode session with neither
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.eventflat.workDir"


def build_session(app_name: str = "eventflat", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time; skew-join splitting handles hot keys; the UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="eventflat-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir (or spark.eventflat.workDir) to a folder on the shared file system"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the work root."""
    return f"{work_root(spark)}/eventflat/{name}-{uuid.uuid4().hex[:12]}"