"""Keep what a task holds at once small, however long the texts of a batch are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts or binary values in ``column`` have about ``size`` bytes; a longer value comes whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), len(batch)]):
            if end > begin:
                yield batch.slice(begin, end - begin)
