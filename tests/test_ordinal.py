"""Distributed positions, dense ranks and running sums against plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.ordinal import _in_ranges, with_dense_rank, with_ordinal, with_running_sum


def sample(spark, n=400):
    rnd = random.Random(7)
    rows = [(rnd.choice([2023, 2024, 2025]), f"C{i:04d}", rnd.choice([None, 0.0, 5.0, 5.0, float(rnd.randint(-50, 900))]))
            for i in range(n)]
    return spark.createDataFrame(rows, "year int, customer_id string, revenue double")


def test_ordinal_is_dense_and_ordered(spark):
    df = sample(spark)
    got = with_ordinal(df, ["year", "customer_id"], "k", partitions=5).collect()
    keys = sorted(r.k for r in got)
    assert keys == list(range(1, len(got) + 1))
    by_key = sorted(got, key=lambda r: r.k)
    assert [(r.year, r.customer_id) for r in by_key] == sorted((r.year, r.customer_id) for r in got)


def test_dense_rank_matches_window(spark):
    df = sample(spark)
    got = {(r.year, r.customer_id): r.rank for r in with_dense_rank(df, ["year"], "revenue", "rank", buckets=4).collect()}
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc_nulls_last())
    want = {(r.year, r.customer_id): r.rank for r in df.withColumn("rank", F.dense_rank().over(w)).collect()}
    assert got == want


def test_dense_rank_without_groups_ascending(spark):
    df = sample(spark)
    got = {r.customer_id: r.rank for r in with_dense_rank(df, [], "revenue", "rank", descending=False).collect()}
    w = Window.orderBy(F.col("revenue").asc_nulls_last())
    want = {r.customer_id: r.rank for r in df.withColumn("rank", F.dense_rank().over(w)).collect()}
    assert got == want


def test_running_sum_matches_window(spark):
    df = sample(spark)
    got = {(r.year, r.customer_id): r.run for r in
           with_running_sum(df, ["year"], "revenue", ["customer_id"], "run", buckets=3).collect()}
    w = (Window.partitionBy("year").orderBy(F.col("revenue").desc_nulls_last(), "customer_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    want = {(r.year, r.customer_id): r.run for r in
            df.withColumn("run", F.sum(F.coalesce("revenue", F.lit(0.0))).over(w)).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert abs(got[k] - want[k]) < 1e-6


def test_running_sum_splits_equal_values(spark):
    df = spark.range(4000).select(F.lit(2024).alias("year"), F.format_string("C%05d", "id").alias("customer_id"),
                                  F.lit(5).alias("revenue"))
    summed = with_running_sum(df, ["year"], "revenue", ["customer_id"], "run", buckets=8)
    assert summed.filter("run != 5 * (cast(substr(customer_id, 2) as int) + 1)").count() == 0
    ranges = _in_ranges(df, [F.col("year"), F.col("revenue").desc(), F.col("customer_id")], 8).groupBy("__bucket").count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 1000


def test_ordinal_returns_only_wanted_columns(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "name string, n int")
    got = with_ordinal(df, ["name"], "k", partitions=2, keep=["n"])
    assert got.columns == ["n", "k"] and sorted(map(tuple, got.collect())) == [(1, 2), (2, 1), (3, 3)]
