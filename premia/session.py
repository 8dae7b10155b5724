"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that write intermediate tables (to cut lineage or to stage an upsert)
write them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  A local session without that setting
gets a fresh temporary folder; a cluster session without it is an error,
since a machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "premia") -> SparkSession:
    """A local session for command-line runs and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if it is local and unset."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder that every "
                "executor can reach")
        configured = tempfile.mkdtemp(prefix="premia-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path for this run's tables under the shared checkpoint folder.

    Nothing exists there yet: the first write creates it, on whatever file
    system the checkpoint folder is."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/premia/{purpose}-{uuid.uuid4().hex}"
