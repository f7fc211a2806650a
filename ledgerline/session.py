"""Session settings the jobs are written for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs assume.

    On a cluster the master comes from spark-submit; pass ``master`` only for
    local runs.  The web UI stays off: batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the session's shared checkpoint folder.

    Without one, a local session gets a new temporary folder; a cluster must
    name shared storage in ``spark.checkpoint.dir``.
    """
    root = checkpoint_root(spark)
    if root:
        return f"{root.rstrip('/')}/ledgerline-work/{name}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"ledgerline-{name}-")
    raise RuntimeError("set spark.checkpoint.dir to shared storage for jobs that write files")
