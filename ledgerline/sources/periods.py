"""A stored table in months, so that publishing it again writes only the months that changed.

A month is known by a digest of its rows.  A commit marker, written last, lists the folder of
every month; versions share the folders of months that are equal in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerline.sources.manifest import part_digests
from ledgerline.sources.versions import latest_version, new_version_id

MONTH = "__month"
NO_MONTH = -1
_MARKER = "version string, month int, digest string, folder string, row_count long"


class MonthTable:
    """Rows of ``schema`` under ``root``, in parts by ``month_col``, a whole number such as 202501."""

    def __init__(self, spark: SparkSession, root: str, month_col: str, schema: StructType):
        self.spark, self.root, self.month_col, self.schema = spark, root.rstrip("/"), month_col, schema

    def months(self) -> list[Row]:
        """``month, digest, folder, row_count`` of the current version; none before the first publication."""
        version = latest_version(self.spark, self.root)
        if version is None:
            return []
        rows = self.spark.read.schema(_MARKER).json(f"{self.root}/commits/{version}")
        return rows.filter("month is not null").drop("version").orderBy("month").collect()

    def read(self) -> DataFrame:
        """The current version; no rows before the first publication."""
        folders = [f"{self.root}/data/{m.folder}" for m in self.months()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def publish(self, rows: DataFrame) -> list[int]:
        """Make ``rows`` the current version; returns the months written, in order.

        ``rows`` is read twice, for its digests and for the changed months, and must give the same
        rows both times.  Months that it lacks leave the table.  Rows without a month are kept together."""
        month = F.coalesce(F.col(self.month_col).cast("int"), F.lit(NO_MONTH))
        rows = rows.select(*self.schema.fieldNames()).withColumn(MONTH, month)
        found = {r[MONTH]: r for r in part_digests(rows, [MONTH]).collect()}  # one row per month
        earlier = {m.month: m for m in self.months()}
        changed = sorted(m for m, r in found.items() if m not in earlier or earlier[m].digest != r.digest)
        version = new_version_id()
        if changed:
            (rows.filter(F.col(MONTH).isin(changed)).write.partitionBy(MONTH).parquet(f"{self.root}/data/{version}"))
            written = self.spark.read.schema(StructType([*self.schema, StructField(MONTH, IntegerType())])).parquet(
                f"{self.root}/data/{version}")
            counts = {r[0]: r[1] for r in written.groupBy(MONTH).count().collect()}
            if counts != {m: found[m].row_count for m in changed}:
                raise RuntimeError("the rows changed while they were published")
        marker = [(version, m, r.digest, f"{version}/{MONTH}={m}" if m in changed else earlier[m].folder, r.row_count)
                  for m, r in found.items()]
        (self.spark.createDataFrame(marker or [(version, None, None, None, 0)], _MARKER).coalesce(1)
         .write.mode("error").json(f"{self.root}/commits/{version}"))
        return changed
