"""Versioned publishing: new tables go to a fresh folder, and a commit marker written
last makes a version current.  Nothing is renamed or overwritten, so a failed or
stopped build leaves the previous version readable, also on object stores."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version_id() -> str:
    """An ID that sorts after every earlier one, to the nanosecond."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{rest:09d}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def commit_version(spark: SparkSession, root: str, version: str, detail: dict[str, int] | None = None) -> None:
    """Write the commit marker of ``version``; only committed versions are ever read."""
    rows = [(version, name, int(count)) for name, count in (detail or {}).items()] or [(version, "", 0)]
    marker = spark.createDataFrame(rows, "version string, table_name string, row_count long")
    marker.coalesce(1).write.mode("error").json(f"{root.rstrip('/')}/commits/{version}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None when nothing was committed."""
    path = f"{root.rstrip('/')}/commits"
    try:
        commits = spark.read.schema("version string").option("recursiveFileLookup", True).json(path)
        row = commits.agg(F.max("version").alias("v")).collect()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["v"]
