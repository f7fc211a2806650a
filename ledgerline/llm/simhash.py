"""Near-duplicate documents by SimHash fingerprints, matched through pivot distance tables.

A pivot table holds a fingerprint's Hamming distances to fixed reference
fingerprints.  Two fingerprints that differ in at most ``d`` bits have distances
that differ by at most ``d``, for every reference, so most pairs are told apart
by their tables alone.

The references here are zero and, for each pair of neighbouring bits, the
fingerprint with just these bits set.  A bit that flips changes the distance to
zero and one other *relative* distance (that to a reference minus that to zero).
With the relative distances dealt into ``groups``, ``d`` flips leave all but ``d``
groups equal.  Fingerprints that agree in such a choice of groups are the only
pairs ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.batches import small_batches
from ledgerline.llm.components import connected_components

BITS = 64
REFERENCES = np.array([0, *(3 << i for i in range(0, BITS, 2))], np.uint64)
# References with half of the bits set, in runs of 1, 2, 4 to 32, and their distances' place in a packed table.
SPREAD = [sum(1 << b for b in range(BITS) if b >> k & 1) for k in range(6)]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's shingles, repeats included.

    A-Z are lowered and words end at ASCII white space.  Bit i is set if it is set
    in over half of the shingles' hashes (XXH64, seed 42).  A text with fewer words
    is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = max(len(words) - shingle_words, 0)
    starts = [0, *ends[:first].tolist()]
    stops = (ends[len(words) - first - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # eight bytes of a hash become 64
        counts += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row, the fingerprint as a signed long."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, fp long")


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to ``REFERENCES``."""
    return np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)


def _keyed(distinct: DataFrame, max_bits: int, groups: int) -> DataFrame:
    """``key, node, fp, spread``: one row per fingerprint and choice of groups; ``spread`` packs its
    distances to the ``SPREAD`` references, a byte each."""
    choices = list(combinations(range(groups), groups - max_bits))
    mix = np.random.default_rng(7).integers(1, 1 << 63, (len(choices), len(REFERENCES)), np.uint64) | np.uint64(1)
    member = np.array_split(np.arange(1, len(REFERENCES)), groups)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            table = pivot_table(prints)
            relative = (table - table[:, :1]).astype(np.int64).view(np.uint64)
            spread = np.zeros(len(prints), np.uint64)
            for k, reference in enumerate(SPREAD):
                spread |= np.bitwise_count(prints ^ np.uint64(reference)).astype(np.uint64) << np.uint64(8 * k)
            for weights, chosen in zip(mix, choices):
                used = np.concatenate([member[g] for g in chosen])
                key = (relative[:, used] * weights[used]).sum(axis=1, dtype=np.uint64) + weights[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column(0), batch.column(1), pa.array(spread.view(np.int64))],
                    ["key", "node", "fp", "spread"])

    return distinct.select("node", "fp").mapInArrow(keys, "key long, node long, fp long, spread long")


def _near(max_bits: int) -> Column:
    """The largest difference of the spread distances is within ``max_bits``, and then so is the distance."""
    close = F.lit(True)
    for k in range(len(SPREAD)):
        of = [F.shiftright(F.col(f"{side}.spread"), 8 * k).bitwiseAND(255) for side in "lr"]
        close &= F.abs(of[0] - of[1]) <= max_bits
    return close & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits)


def near_links(distinct: DataFrame, max_bits: int = 2, groups: int = 4) -> DataFrame:
    """``a, b``: the nodes of ``distinct(node, fp)`` whose fingerprints differ in at most ``max_bits`` bits.

    Complete: no pair is missed and none is capped.  A fingerprint has a bounded
    number of others within ``max_bits``, so links stay in proportion to the
    fingerprints.  More ``groups`` mean more rows but fewer chance meetings; raise
    them for billions of fingerprints.
    """
    keyed = materialize(_keyed(distinct, max_bits, groups))
    return (keyed.alias("l").join(keyed.alias("r"), (F.col("l.key") == F.col("r.key"))
                                  & (F.col("l.fp") < F.col("r.fp")) & _near(max_bits))
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The fingerprint and near-duplicate component of every document.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; a
    component is everything that links reach, named by its smallest ``doc_id``.
    Equal fingerprints are one node, so a group of copies costs no more than one
    document.  NULL and empty texts have fingerprint 0 and link like any other.
    Returns ``doc_id, fingerprint, component_id``, a row for every input row (a NULL ID
    takes part, but names no component that has another); other columns are ignored.
    """
    rows = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(distinct.filter("node is not null"), max_bits))
    named = materialize(distinct.join(components, "node", "left")
                        .select(F.col("fp").alias("k"), F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, rows["fp"] == named["k"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
