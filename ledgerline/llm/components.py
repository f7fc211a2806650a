"""Connected components of a link table, without holding a component or a neighbourhood in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize


def _to_smallest(links: DataFrame, among: DataFrame) -> DataFrame:
    """Each link's ``a`` and ``b`` attached to the smallest neighbour that ``a`` has in ``among``."""
    smallest = among.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest.withColumnRenamed("a", "k"), links["a"] == F.col("k")).select("a", "b", "m")


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node that it reaches.

    Alternates two rewrites until nothing changes.  In the first, every node's
    larger neighbours move to its smallest neighbour; in the second, its smaller
    ones do.  Both keep the components and shrink their diameter, so few steps
    are needed.  A smallest neighbour is an aggregate and its join can be split,
    so a node with very many links is no bottleneck.  Each step is written to
    shared storage, which bounds the plan and what a lost executor costs.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.filter("a <> b").select(larger, smaller).distinct())
    state = None
    while (now := _state(links)) != state:
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The smallest of a node's neighbours and itself, taken from the links that lead to smaller nodes.
        moved = _to_smallest(both, both).select("b", F.least("a", "m").alias("m"), "a").filter("b > a")
        links = materialize(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        moved = _to_smallest(links, links)
        links = materialize(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
                            .unionByName(moved.select("a", F.col("m").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
