"""Token-ID files: frequency-ranked IDs in a byte-aligned code with separate control bytes.

A file set is a folder with two Parquet tables:

``vocabulary``
    ``rank int, token_id int``: IDs by falling number of occurrences, ties by ID.
``documents``
    One row per document in ascending document order: ``position long, doc_id
    long, n_tokens long, control binary, data binary``.  Each ID is replaced by
    its rank and written little-endian in 1 to 4 bytes of ``data``; ``control``
    holds the lengths minus one, two bits each, four to a byte from the low bits.

Frequent IDs so take one byte and a quarter.  Lengths stand apart from the data,
so a whole control byte is decoded by one table lookup.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.functions.materialize import materialize
from ledgerline.llm.batches import small_batches
from ledgerline.llm.chunks import ChunkCache

# The four lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """``(control, data)`` of unsigned 32-bit ranks."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


class _Encoder:
    """Encodes texts with the tokenizers library, caching the IDs of repeated chunks."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.width = "H" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "I"
        self.chunks = ChunkCache(self._encode)

    def _encode(self, chunk: str) -> bytes:
        return array(self.width, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        return b"".join(self.chunks.results(text))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> _Encoder:
    """One encoder per Python worker, shared by its tasks."""
    return _Encoder(spec)


def _tokenized(docs: DataFrame, spec: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        end = array(encoder.width, [end_id]).tobytes()
        for batch in small_batches(batches):
            ids = pa.array([encoder.ids(t.as_py() or "") + end for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def _frequencies(tokens: DataFrame, width: str, size: int) -> DataFrame:
    """``token_id, n`` over all documents; each task sends one row per ID it saw."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in small_batches(batches, 0):
            for ids in batch.column(0):
                seen = np.frombuffer(ids.as_py(), width)
                if len(seen) < size:
                    np.add.at(total, seen, 1)
                else:
                    total += np.bincount(seen, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["token_id", "n"])

    return (tokens.select("ids").mapInArrow(count, "token_id int, n long")
            .groupBy("token_id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text, append ``end_id`` and write a new file set to ``folder``.

    A NULL or empty text is the end ID alone.  Documents are ordered by ID, NULL
    first, and equal IDs by content, so repeated rows are kept side by side.  Other
    columns are ignored.  The vocabulary table has at most as many rows as the
    tokenizer has IDs, so each task can hold it.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    size = Tokenizer.from_str(spec).get_vocab_size(with_added_tokens=True)
    size, width = max(size, end_id + 1), "H" if size <= 1 << 16 else "I"
    tokens = materialize(_tokenized(docs, spec, end_id, id_col, text_col), compression="zstd")
    counts = _frequencies(tokens, width, size).toPandas()
    by_rank = counts.sort_values(["n", "token_id"], ascending=[False, True])["token_id"].to_numpy(np.int64)
    ranks = np.zeros(size, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [np.frombuffer(x.as_py(), width) for x in batch.column(1)]
            coded = [encode_ranks(ranks[x]) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, rows), pa.int64()),
                 pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                ["doc_id", "n_tokens", "control", "data"])

    spark = docs.sparkSession
    vocabulary = spark.createDataFrame([(r, int(t)) for r, t in enumerate(by_rank)], "rank int, token_id int")
    vocabulary.coalesce(1).write.parquet(f"{folder}/vocabulary")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.length("ids"), F.xxhash64("ids")]
    (tokens.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
     .mapInArrow(encode, "doc_id long, n_tokens long, control binary, data binary")
     .select(F.monotonically_increasing_id().alias("position"), "doc_id", "n_tokens", "control", "data")
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str, summary: bool = False) -> DataFrame:
    """``position, doc_id, n_tokens, ids``: the token IDs of each document as little-endian
    unsigned 32-bit integers in one binary value.  With ``summary``, their CRC-32 instead: ``ids_crc32``."""
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").toPandas().sort_values("rank")
    token_ids = vocabulary["token_id"].to_numpy().astype("<u4")
    name, kind = ("ids_crc32", pa.int64()) if summary else ("ids", pa.binary())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4):
            position, doc_id, n_tokens, control, data = batch.columns
            ids = (token_ids[decode_ranks(c.as_py(), d.as_py(), n.as_py())].tobytes()
                   for n, c, d in zip(n_tokens, control, data))
            last = pa.array([zlib.crc32(x) for x in ids] if summary else list(ids), kind)
            yield pa.RecordBatch.from_arrays([position, doc_id, n_tokens, last], ["position", "doc_id", "n_tokens", name])

    files = spark.read.parquet(f"{folder}/documents").select("position", "doc_id", "n_tokens", "control", "data")
    return files.mapInArrow(decode, f"position long, doc_id long, n_tokens long, {name} {'long' if summary else 'binary'}")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document starts in the files, its length and a checksum of its decoded IDs.

    ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the IDs of all documents before it.
    """
    rows = materialize(read_token_files(spark, folder, summary=True).withColumn("part", F.shiftright("position", 33)))
    # A position's high bits number the part that wrote it, so parts and the rows in them follow document order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(parts, "part")
            .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
