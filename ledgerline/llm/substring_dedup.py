"""Remove passages that an earlier document already holds, by seeds that are extended both ways.

Every window of ``window`` words picks one seed: the ``SEED``-word sequence in it
with the smallest hash, the last one on a tie (winnowing).  The choice depends on
the window's words alone, so equal windows have equal seeds at the same place, and
about one word in 18 starts a seed.

A seed with the windows that picked it is a *stretch*.  Documents are joined on
seeds in two steps.  Equal stretches mean that all their windows repeat.  Where
documents share a seed but not the whole stretch, which happens only at the edges
of a repeated passage, the seed is extended to each of its windows and these are
compared.  Adjacent repeats are then one maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.batches import small_batches

SEED = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << 28) - 1)


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _rolling(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every run of ``length`` values, by doubling; ``join(left, right, n)`` has ``n`` values on the right."""
    power, size, done, out = values, 1, 0, None
    while True:
        if length & size:
            out = power if out is None else join(out[: len(values) - done - size + 1], power[done:], size)
            done += size
            if done == length:
                return out
        power = join(power[:-size], power[size:], size)
        size *= 2


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position."""
    return _rolling(words, length, lambda a, b, n: a * np.uint64(pow(int(_BASE), n, 1 << 64)) + b)


class Winnowed:
    """The seeds and windows of several documents, whose words are laid end to end."""

    def __init__(self, texts: list[str | None], window: int):
        docs = [_words(t) for t in texts]
        lengths = np.array([len(d) for d in docs], np.int64)
        self.first = np.concatenate([[0], np.cumsum(lengths)])
        total = int(self.first[-1])
        digest = xxhash.xxh3_64_intdigest
        words = np.fromiter((digest(w) for d in docs for w in d), np.uint64, total)
        self.starts = self.seeds_at = self.doc = np.zeros(0, np.int64)
        if total < window:
            return
        self.seed_hash = _mixed(_sequence_hashes(words, SEED))
        self.window_hash = _mixed(_sequence_hashes(words, window))
        # The low bits fall with the position, so that the last of equal seeds is the smallest.
        place = np.arange(len(self.seed_hash), dtype=np.uint64)
        ranked = (self.seed_hash & ~_LOW) | (_LOW - (place & _LOW))
        count = window - SEED + 1
        smallest = _rolling(ranked, count, lambda a, b, n: np.minimum(a, b))
        doc = np.repeat(np.arange(len(docs)), lengths)
        starts = np.arange(total - window + 1)
        starts = starts[doc[starts] == doc[starts + window - 1]]
        offset = (_LOW - (smallest[starts] & _LOW)).astype(np.int64) - (starts & int(_LOW))
        self.starts, self.doc = starts, doc[starts]
        self.seeds_at = starts + np.where(offset < 0, offset + int(_LOW) + 1, offset)

    def stretches(self) -> tuple[np.ndarray, ...]:
        """Per stretch: document, first window (from the document's start), number of windows, seed hash, content hash."""
        if not len(self.starts):
            return (np.zeros(0, np.int64),) * 5
        new = np.flatnonzero(np.concatenate([[True], (np.diff(self.seeds_at) != 0) | (np.diff(self.doc) != 0)]))
        counts = np.diff(np.concatenate([new, [len(self.starts)]]))
        begin, seeds = self.starts[new], self.seeds_at[new]
        # Equal first and last windows, seed places and counts mean equal words, as the two windows overlap.
        last = self.starts[new + counts - 1]
        shape = ((seeds - begin) * 4096 + counts).astype(np.uint64)
        content = _mixed((self.window_hash[begin] * _BASE + self.window_hash[last]) * _BASE + shape)
        return self.doc[new], begin - self.first[self.doc[new]], counts, self.seed_hash[seeds], content


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _stretches(rows: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            doc, begin, counts, seed, content = Winnowed(batch.column(1).to_pylist(), window).stretches()
            ids = batch.column(0).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(begin, pa.int32()), pa.array(counts, pa.int32()), _longs(seed), _longs(content)],
                ["doc_id", "begin", "windows", "seed", "content"])

    return rows.mapInArrow(find, "doc_id long, begin int, windows int, seed long, content long")


def _extended(rows: DataFrame, contested: DataFrame, window: int) -> DataFrame:
    """``doc_id, begin, seed, extension`` for every window of the ``contested`` stretches."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = Winnowed(batch.column(1).to_pylist(), window)
            if not len(found.starts):
                continue
            wanted = [np.asarray(x.as_py(), np.int64) for x in batch.column(2)]
            asked = np.concatenate([w + found.first[i] for i, w in enumerate(wanted)])
            new = np.concatenate([[True], (np.diff(found.seeds_at) != 0) | (np.diff(found.doc) != 0)])
            stretch = np.maximum.accumulate(np.where(new, found.starts, -1))
            at = np.flatnonzero(np.isin(stretch, asked))
            start, seed = found.starts[at], found.seeds_at[at]
            extension = _mixed(found.window_hash[start] + (seed - start).astype(np.uint64))
            ids = batch.column(0).take(pa.array(found.doc[at]))
            begin = pa.array(start - found.first[found.doc[at]], pa.int32())
            yield pa.RecordBatch.from_arrays([ids, begin, _longs(found.seed_hash[seed]), _longs(extension)],
                                             ["doc_id", "begin", "seed", "extension"])

    per_doc = contested.groupBy(F.col("doc_id").alias("k")).agg(F.collect_list("begin").alias("begins"))
    return (rows.join(per_doc, rows["doc_id"] == per_doc["k"]).select("doc_id", "text", "begins")
            .mapInArrow(extend, "doc_id long, begin int, seed long, extension long"))


def _repeats(parts: DataFrame, *same: str) -> DataFrame:
    """Attach ``first``, the smallest document that has an equal part, to all parts that several documents have."""
    shared = (parts.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select(*[F.col(c).alias(f"k_{c}") for c in same], "first"))
    on = [F.col(c) == F.col(f"k_{c}") for c in same]
    return parts.join(shared, on).drop(*[f"k_{c}" for c in same])


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, begin, words``: what is covered by windows that also start in a document with a smaller ID.

    Runs may touch or overlap; ``begin`` counts words from 0.  Documents need a
    distinct ID; those without one, or with fewer than ``window`` words, have no repeats.
    """
    if not SEED < window <= 4096:
        raise ValueError(f"a window has more than {SEED} and at most 4096 words")
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .filter("doc_id is not null"))
    stretches = materialize(_stretches(rows, window))
    same = materialize(stretches.groupBy("seed", "content").agg(F.min("doc_id").alias("first"),
                                                                 F.max("doc_id").alias("last")))
    repeated = same.filter("first < last").select(F.col("seed").alias("k"), F.col("content").alias("c"), "first")
    whole = (stretches.join(repeated, (F.col("seed") == F.col("k")) & (F.col("content") == F.col("c")))
             .filter("doc_id > first").select("doc_id", "begin", "windows"))
    # Seeds with several stretches: only a stretch's first document can still gain by comparing single windows.
    several = same.groupBy(F.col("seed").alias("k")).agg(F.count("*").alias("n")).filter("n > 1").select("k")
    firsts = (same.join(several, F.col("seed") == F.col("k"))
              .select("k", F.col("content").alias("c"), "first"))
    contested = (stretches.join(firsts, (F.col("seed") == F.col("k")) & (F.col("content") == F.col("c"))
                                & (F.col("doc_id") == F.col("first"))).select("doc_id", "begin"))
    extended = materialize(_extended(rows, contested, window))
    edges = (_repeats(extended, "seed", "extension").filter("doc_id > first")
             .select("doc_id", "begin", F.lit(1).alias("windows")))
    return whole.unionByName(edges).select("doc_id", "begin", (F.col("windows") + (window - 1)).alias("words"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every document without the passages of ``window`` or more words that an earlier one holds.

    Passages are judged on the texts as they come in, and the first document to hold
    one, by ID, keeps it.  Returns ``doc_id, n_words, n_removed, kept`` with the
    remaining words joined by single spaces.  A NULL text has no words; a row without
    an ID keeps all of them; other columns are ignored.
    """
    passages = repeated_passages(docs, window, id_col, text_col)
    per_doc = passages.groupBy(F.col("doc_id").alias("k")).agg(F.collect_list(F.struct("begin", "words")).alias("cut"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = _words(text.as_py())
                drop = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid and len(spans):
                    begin, length = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(drop, begin, 1)
                    np.add.at(drop, begin + length, -1)
                gone = np.cumsum(drop)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (rows.join(per_doc, rows["doc_id"] == per_doc["k"], "left").select("doc_id", "text", "cut")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
