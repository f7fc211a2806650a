"""Mix document sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize

DRAWS = 64
_UNIT = 1 << 31


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _draw(number: Column, key: Column) -> Column:
    """A number from 0 to below 2**31 that hashes a document's key; ``number`` picks one of the draws."""
    first, step = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_UNIT)) for seed in (1, 2))
    return F.pmod(first + number * step, F.lit(_UNIT))


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeat: int) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``.

    Sources by name, NULL last, take the weights in turn, and share the whole
    size by them.  None gets more than ``max_repeat`` times its own size: what it
    can't use is shared among the others by weight, until all fit.  A level ``t``
    then exists at which each source gets the smaller of its limit and its weight
    times ``t``; sources in the order of limit over weight reach their limits first.
    There is one row per source, so one task may hold them.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    limit = (F.col("source_size") * max_repeat).cast("double")
    everyone = Window.partitionBy()
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = (per_source.withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("level", level).withColumn("place", F.row_number().over(full_first)))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    common = F.min(fits).over(everyone)["level"]
    target = F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", target.alias("target"))


def _rates(sizes: DataFrame, weights: Sequence[int], max_repeat: int) -> DataFrame:
    """``source, source_size, target, whole, fraction, draw``: how often to repeat each source's documents.

    Any draw takes an extra copy with probability ``fraction``, but a few long
    documents can move a source's total.  So each source uses the one of ``DRAWS``
    draws whose extra copies come nearest to what its target still needs.
    """
    targets = materialize(source_targets(sizes, weights, max_repeat))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    keyed = rates.select(F.col("source").alias("k"), "fraction")
    chance = F.col("fraction") * _UNIT
    extra = [F.sum(F.when(_draw(F.lit(i), F.col("doc_id")) < chance, F.col("size")).otherwise(0)) for i in range(DRAWS)]
    taken = (sizes.join(keyed, sizes["source"].eqNullSafe(keyed["k"])).groupBy("k")
             .agg(F.array(*extra).alias("extra")))
    nearest = F.array_min(F.transform("extra", lambda x, i: F.struct(
        F.abs(x - F.col("fraction") * F.col("source_size")).alias("miss"), i.alias("draw"))))
    return (rates.join(taken, rates["source"].eqNullSafe(taken["k"]), "left")
            .select("source", "source_size", "target", "whole", "fraction",
                    F.coalesce(nearest["draw"], F.lit(0)).alias("draw")))


def _copies(doc_id: Column) -> Column:
    """The whole part of the source's rate, plus one copy with its fraction as probability."""
    extra = _draw(F.col("draw"), doc_id) < F.col("fraction") * _UNIT
    return F.col("whole") + extra.cast("long")


def _sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return materialize(docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc_id"),
                                   F.col(source_col).cast("string").alias("source"),
                                   word_count(F.col(text_col)).alias("size"), F.col(id_col).alias("id")))


def mixing_plan(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeat: int = 3, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words the mix takes of every document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the document's number of words, ``taken`` that times its copies.  The
    choice hashes the ID, so reruns agree and repeated rows get equal copies.  A NULL
    source is a source of its own; a NULL text has no words.
    """
    sizes = _sizes(docs, id_col, source_col, text_col)
    rates = materialize(_rates(sizes, weights, max_repeat)).withColumnRenamed("source", "k")
    return (sizes.join(rates, sizes["source"].eqNullSafe(rates["k"])).withColumn("copies", _copies(F.col("doc_id")))
            .select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeat: int = 3, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixing_plan`` says, with all its columns."""
    rates = materialize(_rates(_sizes(docs, id_col, source_col, text_col), weights, max_repeat))
    rates = rates.select(F.struct(*rates.columns).alias("__rate"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("__doc"))
    found = rows.join(rates, F.col("__doc")[source_col].cast("string").eqNullSafe(F.col("__rate.source")))
    key = F.coalesce(F.col("__doc")[id_col].cast("long"), F.lit(-1))
    number = found.select("__doc", "__rate.*", key.alias("__key")).select("__doc", _copies(F.col("__key")).alias("__n"))
    return (number.filter("__n > 0").select("__doc", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
            .select("__doc.*"))
