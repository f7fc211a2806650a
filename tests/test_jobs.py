"""Manifest digests, ordered exports and versioned publishing."""

import csv
import tempfile

from pyspark.sql import functions as F

from fixture_model import fixture_sources
from ledgerline.sources.manifest import manifest_row
from ledgerline.sources.versions import  new_version_id


def test_digest_ignores_order_and_sees_changes(spark):
    erp = fixture_sources(spark).erp_transactions
    base = manifest_row(erp, "erp", F.col("period")).collect()[0]
    shuffled = manifest_row(erp.repartition(3).orderBy(F.rand(3)), "erp", F.col("period")).collect()[0]
    assert base.digest == shuffled.digest and base.row_count == 9
    assert (base.period_min, base.period_max) == ("2024-01", "2025-01")
    changed = erp.withColumn("amount", F.when(F.col("transaction_id") == "T9", F.col("amount") + 1)
                             .otherwise(F.col("amount")))
    assert manifest_row(changed, "erp", F.col("period")).collect()[0].digest != base.digest
    repeated = erp.unionByName(erp.filter(F.col("transaction_id") == "T1"))
    assert manifest_row(repeated, "erp", F.col("period")).collect()[0].digest != base.digest
    swapped = erp.withColumn("customer_id", F.col("product_id")).withColumn("product_id", F.col("customer_id"))
    assert manifest_row(swapped, "erp", F.col("period")).collect()[0].digest != base.digest


def test_digest_adds_hashes_as_integers(spark):
    erp = fixture_sources(spark).erp_transactions
    plan = manifest_row(erp, "erp", F.col("period"))._jdf.queryExecution().executedPlan().toString()
    per_row = [line for line in plan.splitlines() if "functions=[partial_count(1)" in line]
    assert per_row and not any("decimal" in line or "SortAggregate" in line for line in per_row)


def test_digest_sees_microseconds_but_no_time_zone(spark):
    erp = fixture_sources(spark).erp_transactions
    later = erp.withColumn("extracted_at", F.col("extracted_at") + F.expr("interval 1 microsecond"))
    digests = [manifest_row(x, "erp", F.col("period")).first().digest for x in (erp, later)]
    assert digests[0] != digests[1]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert manifest_row(erp, "erp", F.col("period")).first().digest == digests[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_version_ids_increase():
    ids = [new_version_id() for _ in range(200)]
    assert ids == sorted(ids)
