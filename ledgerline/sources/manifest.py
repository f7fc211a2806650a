"""Order-independent summaries of the raw extracts, to show that two loads are identical."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import Sources


def _row_hash(df: DataFrame, seed: str) -> Column:
    """A 64-bit hash of the row's typed values; the markers keep NULLs apart, which the hash skips.

    Timestamps count as microseconds since 1970, whatever the session's time zone."""
    return F.xxhash64(F.lit(seed), *[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))])


# What a digest is made of.  Each row hash is summed in two halves: sums of long integers are far cheaper than
# decimal ones.  The lower half is centred on zero, so that its sum stays small however many rows there are.
_SUMS = ("row_count", "__a_high", "__a_low", "__b_high", "__b_low")


def _digest_sums(df: DataFrame) -> list[Column]:
    """Aggregates that a digest is made of: a row count and the exact sums of two independent row hashes."""
    sums = [F.count(F.lit(1)).alias("row_count")]
    for seed in ("a", "b"):
        value = _row_hash(df, seed)
        sums += [F.sum(F.shiftright(value, 32)).alias(f"__{seed}_high"),
                 F.sum(value.bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).alias(f"__{seed}_low")]
    return sums


def _added_sums() -> list[Column]:
    """The same aggregates for a whole, from those of its parts."""
    return [F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"), *[F.sum(c).alias(c) for c in _SUMS[1:]]]


def _digest() -> Column:
    def total(seed: str) -> Column:
        high, low, rows = (F.col(c).cast("decimal(20,0)") for c in (f"__{seed}_high", f"__{seed}_low", "row_count"))
        whole = high * F.lit(Decimal(2**32)) + low + rows * F.lit(Decimal(2**31))
        return F.coalesce(whole.cast("string"), F.lit(""))

    return F.sha2(F.concat_ws(":", F.col("row_count").cast("string"), total("a"), total("b")), 256)


def manifest_row(df: DataFrame, name: str, period: Column) -> DataFrame:
    """Row count, month range and digest of one extract.

    The digest does not depend on row order or partitioning, and a changed, added, removed or
    repeated row changes it.  Rows are summed per month first, so that months are compared once each.
    """
    months = df.groupBy(period.alias("__period")).agg(*_digest_sums(df))
    out = months.agg(*_added_sums(), F.min("__period").alias("period_min"), F.max("__period").alias("period_max"))
    return out.select(F.lit(name).alias("source_name"), F.col("row_count").cast("long"), "period_min", "period_max",
                      _digest().alias("digest"))


def part_digests(df: DataFrame, by: list[str]) -> DataFrame:
    """``by, row_count, digest``: a digest of the rows of each part of a table."""
    return df.groupBy(*by).agg(*_digest_sums(df)).select(*by, "row_count", _digest().alias("digest"))


def digest_tree(df: DataFrame, period: Column, key: str, ranges: int = 64) -> DataFrame:
    """Digests of a whole table, of each period, and of each period's ``ranges`` ranges of hashed keys.

    Returns ``depth`` (0 the table, 1 a period, 2 a range), ``period, key_range, row_count, digest``.
    Rows are read once: the digests above a range are made from its sums.  A NULL period or key
    has a part of its own."""
    place = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(F.lit("range"), key), F.lit(ranges)).cast("int"))
    leaves = (df.groupBy(period.alias("period"), place.alias("key_range")).agg(*_digest_sums(df)))
    depth = F.lit(2) - F.grouping("period") - F.grouping("key_range")
    return (leaves.rollup("period", "key_range").agg(depth.cast("int").alias("depth"), *_added_sums())
            .select("depth", "period", "key_range", "row_count", _digest().alias("digest")))


def changed_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """``period, key_range, old_rows, new_rows``: where two loads differ, from their digest trees.

    Ranges are compared only in periods whose own digests differ.  A range that one load lacks has 0 rows there."""
    def at(depth: int, by: list[str]) -> DataFrame:
        sides = [t.filter(F.col("depth") == depth).select(*by, "digest", F.col("row_count").alias("n"), F.lit(i).alias("side"))
                 for i, t in enumerate((old, new))]
        rows = [F.coalesce(F.sum(F.when(F.col("side") == i, F.col("n"))), F.lit(0)).alias(name)
                for i, name in enumerate(("old_rows", "new_rows"))]
        digests = [F.max(F.when(F.col("side") == i, F.col("digest"))) for i in (0, 1)]
        return (sides[0].unionByName(sides[1]).groupBy(*by).agg(*rows, (~digests[0].eqNullSafe(digests[1])).alias("differs"))
                .filter("differs").drop("differs"))

    periods = at(1, ["period"]).select(F.col("period").alias("__p"))
    return at(2, ["period", "key_range"]).join(periods, F.col("period").eqNullSafe(F.col("__p")), "left_semi")


def source_manifest(sources: Sources) -> DataFrame:
    """Five rows: the ledger, CRM, plan, pipeline and KPI extracts."""
    def month(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM")

    rows = [
        manifest_row(sources.erp_transactions, "erp_transactions", F.col("period")),
        manifest_row(sources.crm_customers, "crm_customers", month("contract_start")),
        manifest_row(sources.epm_plan, "epm_plan", F.col("period")),
        manifest_row(sources.sales_pipeline, "sales_pipeline", month("expected_close_date")),
        manifest_row(sources.operational_kpis, "operational_kpis", F.col("period")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def content_digest(sources: Sources, *settings: str) -> str:
    """One digest of all extracts and catalogues a model is built from, and of further settings.

    Commentary is left out: it is judged by the model, not part of it."""
    tables = {name: getattr(sources, name) for name in sources.names() if name != "commentary_docs"}
    rows = [df.agg(*_digest_sums(df)).select(F.lit(name).alias("source_name"), _digest().alias("digest"))
            for name, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    parts = sorted(f"{r.source_name}={r.digest}" for r in out.collect())
    return hashlib.sha256("\n".join([*parts, *settings]).encode()).hexdigest()
