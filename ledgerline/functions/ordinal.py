"""Positions, dense ranks and running sums without a single-task window.

A window with no partition, or partitioned by a handful of values such as the
year, sends every row through one task.  These helpers split the rows into
ordered ranges instead, number, rank or sum them inside each range, and add
the totals of the ranges before it, which come from a table with one row per
range.  Positions and running sums use Spark's range partitioning; ranks use
approximate quantiles as range bounds, so they add no eager sampling job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize

_PID = "__part"
_MID = "__mono"
_LOCAL = "__local"


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    return (df.repartitionByRange(_partitions(df, partitions), *order)
            .sortWithinPartitions(*order)
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_MID, F.monotonically_increasing_id()))


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str,
                 partitions: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, no gaps.

    Rows tied on every ordering column take consecutive positions in an
    arbitrary order.  ``keep`` names the columns to return, so that those which
    only give the order are not written.
    """
    # Both the per-partition counts and the positions read the same materialized
    # partitions; computing them twice could place rows differently.
    ranged = _ranged(df, _cols(order), partitions)
    ranged = materialize(ranged.select(*keep, _PID, _MID) if keep else ranged)
    # The low 33 bits of monotonically_increasing_id are the row's index in its partition.
    ranged = ranged.withColumn(_LOCAL, F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = (ranged.join(F.broadcast(offsets), _PID)
           .withColumn(name, (F.col("__off") + F.col(_LOCAL) + 1).cast("long")))
    return out.drop(_PID, _MID, _LOCAL, "__off")


def _bucketed(values: DataFrame, group: Sequence[str], key: Column, buckets: int) -> DataFrame:
    """Tag rows with ``__bucket``: which of ``buckets`` value ranges of their group ``key`` falls in.

    The ranges come from approximate quantiles per group, an ordinary
    aggregate, so no eager sampling job runs.  Equal keys always share a bucket
    and buckets follow key order; a NULL key goes to a bucket after all others.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    tagged = values.withColumn("__key", key.cast("double"))
    bounds = tagged.groupBy(*group).agg(F.percentile_approx("__key", fractions, 1000).alias("__bounds"))
    if group:
        # One row per group, such as a year, so that the rows need not be shuffled by group.
        tagged = tagged.join(F.broadcast(bounds), list(group))
    else:
        # One row of bounds for the whole table, attached on a constant key.
        tagged = (tagged.withColumn("__one", F.lit(1))
                  .join(F.broadcast(bounds.withColumn("__one", F.lit(1))), "__one").drop("__one"))
    below = F.size(F.filter(F.array_distinct("__bounds"), lambda b: b < F.col("__key")))
    bucket = F.when(F.col("__key").isNull(), F.lit(buckets)).otherwise(below)
    return tagged.withColumn("__bucket", bucket).drop("__bounds")


def _bucket_offsets(tagged: DataFrame, group: Sequence[str], measure: Column, name: str) -> DataFrame:
    """Per (group, bucket): the total of ``measure`` over the group's earlier buckets."""
    per_bucket = tagged.groupBy(*group, "__bucket").agg(measure.alias("__m"))
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*group, "__bucket", F.coalesce(F.sum("__m").over(earlier), F.lit(0)).alias(name))


def with_dense_rank(df: DataFrame, group: Sequence[str], value: str, name: str,
                    descending: bool = True, buckets: int | None = None) -> DataFrame:
    """Add ``name``: dense rank of ``value`` within each group; equal values share a rank.

    NULL ranks after every number.  Distinct values are split into value ranges
    per group, as many as there are shuffle partitions unless ``buckets`` is
    given; each range is ranked in its own task, and the number of distinct
    values in earlier ranges is added.
    """
    v = F.col(value)
    key = -v if descending else v
    values = df.select(*group, value).distinct()
    tagged = _bucketed(values, group, key, _partitions(df, buckets))
    exact = v.desc_nulls_last() if descending else v.asc_nulls_last()
    local = Window.partitionBy(*group, "__bucket").orderBy(exact)
    ranked = tagged.withColumn("__local", F.dense_rank().over(local))
    offsets = _bucket_offsets(tagged, group, F.count(F.lit(1)), "__off")
    ranked = _join_null_safe(ranked, offsets, [*group, "__bucket"])
    ranked = ranked.select(*group, value, (F.col("__local") + F.col("__off")).cast("long").alias(name))
    return _join_null_safe(df, ranked, [*group, value])


def _in_ranges(df: DataFrame, order: list[Column], buckets: int | None) -> DataFrame:
    """Tag rows with ``__bucket``: which range of ``order`` they are in.  The cut comes from a sample, so it is made once."""
    return materialize(df.repartitionByRange(_partitions(df, buckets), *order).withColumn("__bucket", F.spark_partition_id()))


def with_running_sum(df: DataFrame, group: Sequence[str], value: str, tiebreak: Sequence[str], name: str,
                     buckets: int | None = None) -> DataFrame:
    """Add ``name``: the group's sum of ``value`` over rows ordered by ``value`` descending, then
    ``tiebreak`` ascending, up to and including this row.

    Rows are split into ranges over group, value and ``tiebreak`` together, so that a
    value which most rows share is split as well.  Each range is summed in its own task,
    and the totals of the group's earlier ranges are added.  A NULL value counts as 0
    and sorts last.
    """
    v = F.col(value)
    amount = F.coalesce(v, F.lit(0))
    within = [v.desc_nulls_last(), *[F.col(t).asc() for t in tiebreak]]
    ranged = _in_ranges(df, [*[F.col(g).asc() for g in group], *within], buckets)
    inside = Window.partitionBy(*group, "__bucket").orderBy(*within).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("__inside", F.sum(amount).over(inside))
    offsets = _bucket_offsets(ranged, group, F.sum(amount), "__off")
    summed = _join_null_safe(summed, offsets, [*group, "__bucket"])
    return summed.withColumn(name, F.col("__inside") + F.col("__off")).drop("__bucket", "__inside", "__off")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; the right side's keys are dropped.

    The right side is usually derived from the left, so its keys are renamed
    first to keep the self-join unambiguous.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__rk_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__rk_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond)
    return out.drop(*[f"__rk_{k}" for k in keys])
