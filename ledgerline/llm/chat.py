"""Format conversations as training windows of bounded length with a loss mask.

Each turn stands between markers that name its role::

    <<SYS>>...<</SYS>>  [INST]...[/INST]  <s>...</s>  [ROLE name]...[/ROLE]

for system, user, assistant and any other role.  Markers inside a text get a
backslash after their first character, and one more if they have some already, which
reading undoes.

A conversation that exceeds the token budget becomes several windows.  Each holds the
system turn, a limited number of earlier turns for context, then new turns.  The loss
mask covers the assistant's new turns only, so every answer is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.token_counts import token_counter

_MARKERS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_ESCAPE = re.compile(r"([<\[])(\\*)(?=(?:</?SYS>>|/?INST\]|/?s>|/ROLE\]|ROLE [^\]\s]*\]))")
_UNESCAPE = re.compile(r"([<\[])\\(\\*)(?=(?:</?SYS>>|/?INST\]|/?s>|/ROLE\]|ROLE [^\]\s]*\]))")
_TURN = re.compile(r"<<SYS>>(.*?)<</SYS>>|\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[ROLE ([^\]\s]*)\](.*?)\[/ROLE\]", re.S)

WINDOWS = ("conv_id long, window int, repeated int, text string, loss array<struct<begin: int, end: int>>, n_tokens long")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


@dataclass
class _Turn:
    role: str
    body: str  # the escaped text with its markers
    lead: int  # characters of the first marker
    tail: int
    tokens: int


def _turn(role: str, text: str, counter) -> _Turn:
    begin, end = _MARKERS.get(role) or (f"[ROLE {quote(role, safe='')}]", "[/ROLE]")
    body = f"{begin}{escape(text)}{end}"
    return _Turn(role, body, len(begin), len(end), counter.count(body))


def _windows(turns: Iterator[_Turn], budget: int, history: int) -> Iterator[tuple]:
    """``(repeated, text, loss, tokens)`` of each window, holding one window's turns at a time.

    The running sum of tokens decides where a span of turns ends.  History shrinks where it
    would leave no room for the next turn; a turn that is longer than the budget still comes whole.
    """
    system: list[_Turn] = []
    kept: list[_Turn] = []  # repeated turns, then new ones
    repeated = used = 0

    def window() -> tuple:
        loss, at = [], 0
        for i, t in enumerate(kept):
            if i >= repeated and t.role == "assistant":
                loss.append({"begin": at + t.lead, "end": at + len(t.body) - t.tail})
            at += len(t.body)
        return repeated, "".join(t.body for t in kept), loss, used

    first = True
    for turn in turns:
        if len(kept) > repeated and used + turn.tokens > budget:
            yield window()
            room = budget - turn.tokens - sum(t.tokens for t in system)
            recent: list[_Turn] = []
            for t in reversed(kept[len(system):][-history:] if history else []):
                if (room := room - t.tokens) < 0:
                    break
                recent.insert(0, t)
            kept = [*system, *recent]
            repeated, used = len(kept), sum(t.tokens for t in kept)
        if first and turn.role == "system":
            system = [turn]
        first = False
        kept.append(turn)
        used += turn.tokens
    if len(kept) > repeated:
        yield window()


def _ordered(rows: DataFrame, *order: str) -> DataFrame:
    """A conversation's rows together and in order; sorting can spill, and readers take them one by one."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, len(batch), 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(i, 256).columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(conversations: DataFrame, tokenizer_file: str, budget: int = 1024, history: int = 2) -> DataFrame:
    """Training windows of every conversation in ``conversations(conv_id, turn, role, text)``.

    Rows are ordered by turn, then role and text where turns tie; repeated rows are turns of
    their own.  NULL texts and roles are empty; rows without ``conv_id`` form one conversation.
    Returns ``conv_id, window, repeated, text, loss, n_tokens``: ``repeated`` is the number of
    leading turns that an earlier window has too, ``loss`` the character spans to learn.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("repeated", pa.int32()), ("text", pa.string()),
                        ("loss", pa.list_(span)), ("n_tokens", pa.int64())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(spec)

        def windows() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
                turns = (_turn(role, text, counter) for _, role, text in rows)
                for number, found in enumerate(_windows(turns, budget, history)):
                    yield conv_id, number, *found

        yield from _batched(windows(), schema)

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return _ordered(rows, "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(build, WINDOWS)


def read_turns(text: str) -> Iterator[tuple[str, str, int]]:
    """``(role, text, where the escaped text begins)`` of each turn in a window's text."""
    for m in _TURN.finditer(text):
        group = m.lastindex
        role = unquote(m[4]) if m[4] is not None else ("system", "user", "assistant")[group - 1]
        yield role, unescape(m[group]), m.start(group)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read windows back and sum up every conversation, to compare it with its source.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: turns are hashed as role,
    newline, text, newline, without the repeated ones; loss covers the unescaped text under the mask.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                for _, repeated, text, loss in rows:
                    chars += len(text)
                    for role, said, _ in list(read_turns(text))[repeated:]:
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                    for span in loss:
                        target = unescape(text[span["begin"]:span["end"]])
                        learned.update(target.encode())
                        loss_chars += len(target)
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars

        yield from _batched(digests(), schema)

    return (_ordered(windows, "window").select("conv_id", "repeated", "text", "loss")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long"))
