"""Cut texts where a byte-level tokenizer always starts a new piece, and remember the results.

A byte-level pre-tokenizer never joins a visible character to the white space after
it.  So a text can be cut at each such place, and every chunk tokenized on its own.
Ordinary text repeats its chunks, which makes them worth caching.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Generic, TypeVar

# Unicode's White_Space characters: what str.isspace accepts, without the four information separators.
_WHITE = re.escape("".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"))
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

T = TypeVar("T")


class _Irregular(Exception):
    """White space other than single spaces and line ends between words."""


class _Words(dict, Generic[T]):
    """Results by word, standing for the word and the space before it, or for a line end and the word after it.

    Emptied when it holds ``limit`` entries.  A word and a stop after it are looked up apart."""

    def __init__(self, compute: Callable[[str], T], limit: int):
        self.compute, self.limit = compute, limit
        self.stops = {c: compute(c) for c in ".,;:!?"}

    def __missing__(self, word: str) -> T:
        if not word or word[-1].isspace():
            raise _Irregular
        if word[-1] in self.stops and word[-2:-1].isalnum():
            return self[word[:-1]] + self.stops[word[-1]]
        result = self.compute(word if word[0] == "\n" else " " + word)
        if len(word) <= 32:  # longer ones are rare and large
            if len(self) >= self.limit:
                self.clear()
            self[word] = result
        return result


class ChunkCache(Generic[T]):
    """Applies ``compute`` to the chunks of texts, mostly from memory; for one Python worker.

    ``compute`` gives results that add up, such as counts or sequences, and no special
    string of the tokenizer may have a letter or digit before a stop."""

    def __init__(self, compute: Callable[[str], T], limit: int = 1_200_000):
        self.compute, self.words = compute, _Words(compute, limit)

    def results(self, text: str) -> list[T]:
        """The results of the text's chunks, in order."""
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if first and first[-1].isspace():
                raise _Irregular
            found = list(map(self.words.__getitem__, words))
            return [self.compute(first), *found] if first else found
        except _Irregular:
            return [self.words[c[1:]] if c[0] == " " and len(c) > 1 and not c[1].isspace() and not c[-1].isspace()
                    else self.compute(c) for c in _CHUNK.findall(text)]
