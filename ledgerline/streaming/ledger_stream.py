"""Monthly ledger totals maintained from a stream of extract rows.

The stream's state holds every posting's versions on local disk (RocksDB), saved with the
checkpoint.  When a version arrives, the posting's earlier amount is taken out of its
month and category and the new one is added, also when that moves the posting.  Each
micro-batch appends these changes, a few rows, to a table; the totals are their sums.  So
a restarted stream reads new files only, and no run adds up the ledger again.  There is
no watermark, because a row may arrive however late.  All of it runs on built-in operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.sources.schemas import ERP_TRANSACTIONS
from ledgerline.sources.versions import new_version_id

GROUP = ["period", "account_category"]
CHANGES = "period string, account_category string, amount decimal(28,2), amounts long, postings long"
INTAKE = "period string, account_category string, rows_read long"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def extract_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ledger rows from extract files as they arrive.

    ``path`` names a folder of files, as Spark writes a table, or one file.
    ``max_files_per_trigger`` splits a backlog into smaller batches."""
    reader = spark.readStream.schema(ERP_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A pattern that matches this name alone: a stream takes a pattern for a file as well as for a folder.
    return reader.parquet(f"{parent}/[{name[0]}]{name[1:]}")


def posting_changes(stream: DataFrame) -> DataFrame:
    """For each posting that a micro-batch touches, its current version ``new`` and that before the batch, ``old``.

    Versions carry the time of the batch that brought them, which tells new from old.
    Rows equal in posting ID and extraction time are copies and change nothing."""
    arriving = stream.withColumn("arrived", F.current_timestamp())
    state = arriving.groupBy("transaction_id").agg(
        F.collect_set(F.struct("extracted_at", *GROUP, "amount", "arrived")).alias("v"), F.max("arrived").alias("now"))
    # The largest struct has the greatest extracted_at; without any version it is NULL.
    return state.select("transaction_id", F.array_max("v").alias("new"),
                        F.array_max(F.filter("v", lambda v: v["arrived"] < F.col("now"))).alias("old"))


def change_totals(changes: DataFrame) -> DataFrame:
    """What a batch changes in each month and category: ``amount``, the non-NULL ``amounts`` in it and ``postings``."""
    def part(sign: int, version: str) -> Column:
        return F.when(F.col(version).isNotNull(), F.struct(F.lit(sign).alias("sign"), *[
            F.col(f"{version}.{c}").alias(c) for c in (*GROUP, "amount")]))

    moved = changes.filter("old is null or old.extracted_at < new.extracted_at")
    rows = moved.select(F.inline(F.array_compact(F.array(part(1, "new"), part(-1, "old")))))
    return rows.groupBy(*GROUP).agg(
        F.coalesce(F.sum(F.col("amount") * F.col("sign")), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))), F.lit(0)).cast("long").alias("amounts"),
        F.sum("sign").cast("long").alias("postings"))


def _appended(path: str, summary: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A sink that appends each batch's summary, a few rows, with the batch's number and this attempt at it."""
    def write(batch: DataFrame, number: int) -> None:
        (summary(batch).withColumn("batch", F.lit(number).cast("long")).withColumn("attempt", F.lit(new_version_id()))
         .coalesce(1).write.mode("append").parquet(path))
    return write


def _read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batches' summaries; of a batch that ran again after a failure, the last attempt."""
    try:
        rows = spark.read.schema(f"{schema}, batch long, attempt string").parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], f"{schema}, batch long, attempt string")
    last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(last), ["batch", "attempt"])  # one row per batch


def _drain(spark: SparkSession, rows: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all files that have arrived, with state in RocksDB, and stop."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = (rows.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()


def run_ledger_stream(spark: SparkSession, source_path: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the totals under ``work_dir`` up to date with the extract files under ``source_path``, and stop.

    Running it again goes on where the last run stopped, also after a failure."""
    root = work_dir.rstrip("/")
    done = _read_appended(spark, f"{root}/changes", CHANGES).agg(F.max("attempt")).first()[0]
    if done and done > new_version_id():
        raise RuntimeError("this machine's clock is behind that of the last run, so new versions could not be told from old")
    _drain(spark, posting_changes(extract_stream(spark, source_path, max_files_per_trigger)), "update",
           _appended(f"{root}/changes", change_totals), f"{root}/checkpoint")


def monthly_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """``period, account_category, amount, postings``, also of groups that all postings have left."""
    changes = _read_appended(spark, f"{work_dir.rstrip('/')}/changes", CHANGES)
    totals = changes.groupBy(*GROUP).agg(F.sum("amount").alias("amount"), F.sum("amounts").alias("amounts"),
                                         F.sum("postings").alias("postings"))
    return totals.select(*GROUP, F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(28,2)").alias("amount"), "postings")


def erp_stream_monthly_pnl(spark: SparkSession, source_path: str, work_dir: str) -> DataFrame:
    """Run the ledger stream over ``source_path`` with state under ``work_dir`` and return the totals."""
    run_ledger_stream(spark, source_path, work_dir)
    return monthly_totals(spark, work_dir).filter("postings > 0")


def run_intake_stream(spark: SparkSession, source_path: str, work_dir: str) -> None:
    """Count the rows that arrived for each month and category, copies and earlier versions included."""
    root = work_dir.rstrip("/")
    counts = extract_stream(spark, source_path).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows_read"))
    _drain(spark, counts, "update", _appended(f"{root}/intake", lambda rows: rows), f"{root}/intake-checkpoint")


def stream_in_two_runs(spark: SparkSession, extract: DataFrame, work_dir: str) -> DataFrame:
    """Land an extract in dated files, stopping the stream after the first half of the dates and starting it again.

    Every file holds whole UTC dates of extraction.  Returns the totals after the last
    file with ``rows_read``, the rows that both runs took in; these sum to the extract's rows
    only if no file was read twice or left out."""
    root = work_dir.rstrip("/")
    day = F.floor(F.unix_micros("extracted_at") / 86_400_000_000)
    days = sorted(r[0] for r in extract.select(day.alias("d")).distinct().collect())  # one row per date
    middle = days[len(days) // 2] if days else 0
    for part in (extract.filter(day < middle), extract.filter(day >= middle)):
        part.repartition(day).write.mode("append").parquet(f"{root}/extracts")
        run_ledger_stream(spark, f"{root}/extracts", root)
        run_intake_stream(spark, f"{root}/extracts", root)
    counts = _read_appended(spark, f"{root}/intake", INTAKE).groupBy(*GROUP).agg(F.max("rows_read").alias("rows_read"))
    totals = monthly_totals(spark, root)
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in GROUP]
    return (counts.alias("c").join(totals.alias("t"), same[0] & same[1], "left")
            .select(*[F.col(f"c.{c}") for c in GROUP], "amount", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                    "rows_read"))
