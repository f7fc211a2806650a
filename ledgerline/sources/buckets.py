"""A stored table in hash buckets of its key, so that a merge rewrites only the buckets it touches.

Every merge writes the buckets it changes to a new folder.  A commit marker, written last,
lists the folder of each bucket: readers so see all of a merge or nothing of it, and
nothing is renamed or overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerline.sources.versions import latest_version, new_version_id

ROWS_PER_BUCKET = 2_000_000
BUCKET = "__bucket"


class BucketTable:
    """The rows of ``columns`` under ``root``, in buckets of ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema

    def parts(self) -> list[Row]:
        """``bucket, buckets, folder, row_count`` of the current version, a row for each bucket; none before the first merge."""
        version = latest_version(self.spark, self.root)
        if version is None:
            return []
        schema = "version string, bucket int, buckets int, folder string, row_count long"
        return self.spark.read.schema(schema).json(f"{self.root}/commits/{version}").drop("version").collect()

    def _rows(self, parts: list[Row]) -> DataFrame:
        folders = [f"{self.root}/data/{p.folder}" for p in parts if p.row_count]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"no committed table under {self.root}")
        return self._rows(parts)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, str], DataFrame], buckets: int | None = None) -> int:
        """Merge a batch and return the number of buckets rewritten.

        ``combine`` gets the old and new rows of the touched buckets, spread by the column
        it is told, and returns those to keep with that column.  The first merge sets the number of
        buckets: by its rows, unless given."""
        parts = self.parts()
        if parts:
            buckets = parts[0].buckets
        elif buckets is None:
            buckets = max(16, min(4096, batch.count() // ROWS_PER_BUCKET))
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}  # at most one row per bucket
        rows = batch.select(*self.schema.fieldNames())
        old = [p for p in parts if p.bucket in touched and p.row_count]
        if old:
            rows = self._rows(old).unionByName(rows)
        version = new_version_id()
        combine(rows.withColumn(BUCKET, bucket).repartition(BUCKET), BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/data/{version}")
        counts = {}
        if touched:
            written = self.spark.read.schema(StructType([*self.schema, StructField(BUCKET, IntegerType())])).parquet(f"{self.root}/data/{version}")
            counts = {r[0]: r[1] for r in written.groupBy(BUCKET).count().collect()}
        kept = {p.bucket: tuple(p) for p in parts} or {b: (b, buckets, "", 0) for b in range(buckets)}
        kept |= {b: (b, buckets, f"{version}/{BUCKET}={b}", n) for b, n in counts.items()}
        marker = self.spark.createDataFrame([(version, *p) for p in kept.values()],
                                            "version string, bucket int, buckets int, folder string, row_count long")
        marker.coalesce(1).write.mode("error").json(f"{self.root}/commits/{version}")
        return len(counts)
