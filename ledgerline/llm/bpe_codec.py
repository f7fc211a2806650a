"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Merging pairs by rank gives every prefix of a word exactly one encoding, so exactly one
last token.  An automaton finds the tokens that end at each place of the word.  Of these,
the last token is the one that stays apart from the last token of the prefix before it.
Following the last tokens back from the end of the word gives its IDs, in time linear in
the word's length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.batches import small_batches

# str.split also cuts at the four information separators, which tokenizers keep as characters.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BETWEEN_SPACES = re.compile("(?:\\S|[\x1c-\x1f])+")
_LAST = 0x400  # added to the last character of a word, where the vocabulary marks word ends


class TokenAutomaton:
    """Finds every token that ends at each character of a word, by a trie with suffix links."""

    def __init__(self, tokens: dict[str, int]):
        self.edges: dict[int, int] = {}  # state and character: next state
        self.link, self.ends = [0], [()]  # per state: longest proper suffix, tokens that end there (longest first)
        depth, reached = [[]], {}
        for text, token in tokens.items():
            state = 0
            for place, char in enumerate(text):
                key = state << 21 | ord(char)
                if key not in self.edges:
                    if place == len(depth) - 1:
                        depth.append([])
                    depth[place].append((state, char))
                    self.edges[key] = len(self.link)
                    self.link.append(0)
                    self.ends.append(())
                state = self.edges[key]
            reached[state] = token, len(text)
        for place, level in enumerate(depth):
            for parent, char in level:
                state = self.edges[parent << 21 | ord(char)]
                self.link[state] = link = self.step(self.link[parent], char) if place else 0
                self.ends[state] = (reached[state], *self.ends[link]) if state in reached else self.ends[link]

    def step(self, state: int, char: str) -> int:
        """The state after one more character."""
        edges, code = self.edges, ord(char)
        while (after := edges.get(state << 21 | code)) is None:
            if not state:
                return 0
            state = self.link[state]
        return after


class PieceEncoder:
    """Encodes single words with a BPE vocabulary: ``vocab`` from token to ID, ``merges`` by rank.

    As in trained vocabularies, merging a token's own text gives that token, and every
    character of a word is a token."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end_of_word: str = ""):
        self.end_of_word = end_of_word
        self.pair_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, rank
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            if whole in self.parts or any(self.rank(part) >= rank for part in (left, right)):
                raise ValueError(f"merge {rank} is repeated or comes before its parts")
            self.pair_rank[left, right] = rank
            self.parts[whole] = left, right, rank
        texts = {self._marked(t.removesuffix(end_of_word)) if end_of_word and t.endswith(end_of_word) else t: i
                 for t, i in vocab.items()}
        self.automaton = TokenAutomaton({t: i for t, i in texts.items() if len(t) == 1 or i in self.parts})
        self.apart: dict[int, bool] = {}

    def rank(self, token: int) -> int:
        """When merging makes the token; -1 for a single symbol."""
        return self.parts[token][2] if token in self.parts else -1

    @staticmethod
    def _marked(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _LAST)

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined text gives these two tokens again.

        Undoes the merges inside both tokens, latest first.  At each step the two
        symbols that then meet at the border must not have merged before either went
        into its next larger symbol.  Equal ranks merge from left to right."""
        left_until = right_until = len(self.pair_rank)
        while True:
            rank = self.pair_rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            made_left, made_right = self.rank(left), self.rank(right)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left, left_until = self.parts[left][1], made_left
            else:
                right, right_until = self.parts[right][0], made_right

    def encode(self, word: str) -> list[int]:
        """The IDs of one word, which is given in the vocabulary's characters."""
        if not word:
            return []
        step, ends, apart = self.automaton.step, self.automaton.ends, self.apart
        state, last = 0, [(0, 0)]  # per prefix: its last token and that token's length
        for end, char in enumerate(self._marked(word) if self.end_of_word else word, 1):
            state = step(state, char)
            for found in ends[state]:
                token, length = found
                if length == end:
                    break
                pair = last[end - length][0] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) > 500_000:
                        apart.clear()
                    fits = apart[pair] = self.stays_apart(pair >> 32, token)
                if fits:
                    break
            last.append(found)
        ids, place = [], len(word)
        while place:
            token, length = last[place]
            ids.append(token)
            place -= length
        return ids[::-1]


class _Chunks(dict):
    """IDs, as bytes, of the text between two white spaces; emptied when it holds ``limit`` entries."""

    def __init__(self, compute, limit: int):
        self.compute, self.limit = compute, limit
        self.stops = {c: compute(c) for c in ".,;:!?"}

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1] in self.stops and chunk[-2:-1].isalnum() and chunk[-2] < "\u0130":  # that one's small form ends in a mark
            return self[chunk[:-1]] + self.stops[chunk[-1]]
        ids = self.compute(chunk)
        if len(chunk) <= 32:  # longer ones are rare and large
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids


class TextEncoder:
    """Encodes whole texts as the tokenizer of a ``tokenizers`` JSON file does.

    The library normalizes and splits each new chunk of text; the IDs come from ``PieceEncoder``."""

    def __init__(self, spec: str):
        parsed, self.tokenizer = json.loads(spec), Tokenizer.from_str(spec)
        model, added = parsed["model"], parsed.get("added_tokens", [])
        if model["type"] != "BPE" or model.get("ignore_merges") or self._pieces(" a b ") != self._pieces("a") + self._pieces("b"):
            raise ValueError("only BPE tokenizers that drop white space are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("only special tokens without white space or conditions are supported")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.pieces = PieceEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.simple = self._simple_letters()
        self.added = {t["content"]: t["id"] for t in added}
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if added else None
        self.chunks = _Chunks(self._chunk, 500_000)

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _simple_letters(self) -> dict[int, str]:
        """Latin letters with what the library makes of each, if it keeps a word of them together."""
        letters = {ord(c): "".join(self._pieces(c)) for c in map(chr, range(0x130)) if c.isalpha()}
        return letters if self._pieces("".join(map(chr, letters))) == ["".join(letters.values())] else {}

    def _plain(self, text: str) -> list[int]:
        if text.isalpha() and max(text) < "\u0130" and self.simple:
            return self.pieces.encode(text.translate(self.simple))
        return [i for piece in self._pieces(text) for i in self.pieces.encode(piece)] if text else []

    def _chunk(self, chunk: str) -> bytes:
        """Special strings inside a text are one ID each, as the tokenizers library has it by default."""
        ids, place = [], 0
        for found in self.special.finditer(chunk) if self.special else ():
            ids += [*self._plain(chunk[place:found.start()]), self.added[found.group()]]
            place = found.end()
        return array("I", ids + self._plain(chunk[place:])).tobytes()

    def encode(self, text: str) -> bytes:
        """IDs as little-endian unsigned 32-bit integers."""
        chunks = _BETWEEN_SPACES.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))


@lru_cache(maxsize=2)
def text_encoder(spec: str) -> TextEncoder:
    """One encoder per Python worker, shared by its tasks."""
    return TextEncoder(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text; ``ids`` holds little-endian unsigned 32-bit integers.

    Special tokens are not added, but their strings inside a text count as them.  A NULL
    or empty text has no IDs.  Each row is encoded on its own in one pass without a
    shuffle, so repeated rows give repeated results.  Other columns are ignored.  The
    tokenizer file is read here, so only this process needs it.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    TextEncoder(spec)  # refuses other kinds of tokenizers here, before any task starts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec)
        for batch in small_batches(batches):
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                              pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``decoded`` to the columns of ``encode_texts``: the tokens' texts joined by spaces, special ones included.

    That is how a tokenizer without a decoder gives IDs back; others are refused.  IDs
    that the vocabulary lacks are left out, and NULL ``ids`` give an empty text."""
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder are supported")
    tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            texts = [" ".join([tokens[i] for i in array("I", ids.as_py() or b"") if i in tokens]) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids", "decoded"])

    return (encoded.select("doc_id", "n_tokens", "ids")
            .mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded string"))
