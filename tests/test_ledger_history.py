"""Late postings and corrections: restated totals and the restartable stream.  All postings are made up."""

import datetime as dt
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from ledgerline.sources.schemas import ERP_TRANSACTIONS
from ledgerline.streaming.ledger_stream import erp_stream_monthly_pnl, stream_in_two_runs


def version(posting, extracted, period, category, amount):
    return (posting, dt.date(2024, 1, 15), period, "Account", category, "Engineering", None, None, None,
            None if amount is None else D(amount), dt.datetime.fromisoformat(extracted))


FIRST = [version("A", "2024-02-01 10:00:00", "2024-01", "OpEx", "-10.00"),
         version("A", "2024-02-01 10:00:00", "2024-01", "OpEx", "-10.00"),
         version("B", "2024-02-02 10:00:00", "2024-01", "OpEx", "-5.00"),
         version("B", "2024-02-29 23:59:59", "2024-01", "OpEx", "-6.00"),
         version("N", "2024-02-03 10:00:00", "2024-01", "COGS", None)]
LATER = [version("A", "2024-03-05 10:00:00", "2024-02", "OpEx", "-12.00"),
         version("B", "2024-04-01 00:00:00", "2024-01", "COGS", "-6.00"),
         version("C", "2024-03-09 10:00:00", "2024-01", "OpEx", "-1.00")]


@pytest.mark.parametrize("batches", [[FIRST, LATER], [LATER, FIRST], [FIRST, FIRST + LATER]])
def test_stream_goes_on_after_a_stop(spark, tmp_path, batches):
    for rows in batches:
        spark.createDataFrame(rows, ERP_TRANSACTIONS).write.mode("append").parquet(f"{tmp_path}/extracts")
        totals = erp_stream_monthly_pnl(spark, f"{tmp_path}/extracts", f"{tmp_path}/work")
    assert sorted(tuple(r) for r in totals.collect()) == [
        ("2024-01", "COGS", D("-6.00"), 2), ("2024-01", "OpEx", D("-1.00"), 1), ("2024-02", "OpEx", D("-12.00"), 1)]


def test_stream_reads_one_file_or_many(spark, tmp_path):
    """A table as Spark writes it, in a folder that looks like a file's name, beside another table."""
    rows = spark.createDataFrame(FIRST + LATER, ERP_TRANSACTIONS)
    rows.repartition(3).write.parquet(f"{tmp_path}/many/erp_transactions.parquet")
    rows.write.parquet(f"{tmp_path}/many/terp_transactions.parquet")
    pq.write_table(rows.toArrow(), tmp_path / "erp_transactions.parquet")
    got = [sorted(tuple(r) for r in erp_stream_monthly_pnl(spark, f"{tmp_path}/{path}", f"{tmp_path}/work{i}").collect())
           for i, path in enumerate(["many/erp_transactions.parquet", "erp_transactions.parquet"])]
    assert got[0] == got[1] == [("2024-01", "COGS", D("-6.00"), 2), ("2024-01", "OpEx", D("-1.00"), 1),
                                ("2024-02", "OpEx", D("-12.00"), 1)]


def test_restart_reads_new_files_only(spark, tmp_path):
    moved = version("M", "2024-02-01 10:00:00", "2023-12", "Revenue", "3.00"), version("M", "2024-05-01 10:00:00", "2024-01", "OpEx", None)
    extract = spark.createDataFrame([*FIRST, *LATER, *moved], ERP_TRANSACTIONS)
    got = stream_in_two_runs(spark, extract, f"{tmp_path}/work").collect()
    assert sorted(tuple(r) for r in got) == [
        ("2023-12", "Revenue", None, 0, 1), ("2024-01", "COGS", D("-6.00"), 2, 2),
        ("2024-01", "OpEx", D("-1.00"), 2, 6), ("2024-02", "OpEx", D("-12.00"), 1, 1)]
    assert stream_in_two_runs(spark, extract.limit(0), f"{tmp_path}/none").count() == 0
