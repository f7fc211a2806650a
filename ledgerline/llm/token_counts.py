"""Count a byte-level BPE tokenizer's tokens without producing token IDs."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_batches
from ledgerline.llm.chunks import ChunkCache

# The split pattern of byte-level BPE: contractions, letters, digits, other marks, white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if visible in Latin-1, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain after byte-pair merging: the initial number minus the merges.

    A heap holds the mergeable adjacent pairs by rank, then position; a linked
    list joins neighbours.  A popped pair is stale, and skipped, when one of its
    symbols has been merged since.
    """
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    symbols, merges = list(symbols), 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= size or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (new, i))
        if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (new, h))
    return size - merges


class TokenCounter:
    """Counts tokens as the tokenizer described by a ``tokenizers`` JSON file would."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, pre = parsed["model"], parsed.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or parsed.get("normalizer") or pre.get("add_prefix_space"):
            raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space are supported")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.symbols = _byte_symbols()
        added = [t["content"] for t in parsed.get("added_tokens", [])]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.pieces: dict[str, int] = {}
        self.chunks = ChunkCache(self._chunk)

    def _piece(self, piece: str) -> int:
        count = self.pieces.get(piece)
        if count is None:
            count = merged_length([self.symbols[b] for b in piece.encode()], self.ranks)
            if len(self.pieces) > 200_000:
                self.pieces.clear()
            if len(piece) <= 64:
                self.pieces[piece] = count
        return count

    def _chunk(self, chunk: str) -> int:
        """Special strings inside a text are one token each, as the tokenizers library has it by default."""
        if self.added is None:
            return sum(map(self._piece, _PIECES.findall(chunk)))
        parts = self.added.split(chunk)
        return len(parts) - 1 + sum(self._piece(p) for part in parts for p in _PIECES.findall(part))

    def count(self, text: str) -> int:
        return sum(self.chunks.results(text))


@lru_cache(maxsize=2)
def token_counter(spec: str) -> TokenCounter:
    """One counter per Python worker, shared by its tasks."""
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    Each row is counted on its own in one pass without a shuffle; repeated rows
    give repeated results.  A NULL text counts as empty: 0 bytes, 0 tokens.  The
    tokenizer file is read here, so only this process needs it.  Returns
    ``doc_id, n_bytes, n_tokens, over_limit``; other columns are ignored.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(spec)
        for batch in small_batches(batches):
            texts = pc.fill_null(batch.column(1), "")
            tokens = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
