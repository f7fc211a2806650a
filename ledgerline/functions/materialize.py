"""Cutting a shared layer out of the plans that use it."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _layer_path(df: DataFrame) -> str | None:
    root = checkpoint_root(df.sparkSession)
    if not root:
        return None
    return f"{root.rstrip('/')}/ledgerline-layers/{uuid.uuid4().hex}"


def materialize_counted(df: DataFrame, compression: str = "snappy") -> tuple[DataFrame, int]:
    """Compute a layer that many plans share once, and count its rows in the same job.

    With a checkpoint folder configured on the session (the cluster's shared
    storage), the layer is written there as a Parquet table and read back.
    That cuts its lineage, survives lost executors, and gives later plans a
    columnar leaf with column pruning, filter pushdown and size statistics.
    Without one it is persisted to memory and local disk; lost blocks are then
    recomputed from lineage.
    """
    path = _layer_path(df)
    if path is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        return kept, kept.count()
    obs = Observation("layer_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``materialize_counted`` without the count."""
    return materialize_counted(df, compression)[0]
