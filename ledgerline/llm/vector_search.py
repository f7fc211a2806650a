"""Exact top-k search by inner product with vector-approximation files.

Each task keeps, beside its exact vectors, an approximation of them: which of 64
equal cells between a dimension's extremes each component lies in.  A scan of the
cells bounds every score from above.  Exact vectors are then read in the order of
their bounds until no unread one can reach the ``k`` best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize

CELLS = 64
QUERY_BYTES = 16 * 2**20  # a block of queries is sent to every task, so its size is fixed
_TILE = 1024


@dataclass
class _Best:
    """The best ``k`` scores so far of each query, best first; unused places have score -inf."""

    score: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def empty(cls, queries: int, k: int) -> "_Best":
        return cls(np.full((queries, k), -np.inf), np.full((queries, k), np.iinfo(np.int64).max))

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        """Merge found scores; ``query`` numbers the rows they belong to."""
        rows, k = np.unique(query), self.score.shape[1]
        owner = np.concatenate([np.repeat(rows, k), query])
        scores = np.concatenate([self.score[rows].ravel(), score])
        ids = np.concatenate([self.vec_id[rows].ravel(), vec_id])
        order = np.lexsort((ids, -scores, owner))
        begin = np.searchsorted(owner[order], rows)
        top = order[begin[:, None] + np.arange(k)]
        self.score[rows], self.vec_id[rows] = scores[top], ids[top]


def _search(best: _Best, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
    """Update ``best`` with what ``vectors`` hold; both matrices have whole numbers."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum((high - low) / CELLS, 1e-9)
    cells = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    middle = (low + (cells + 0.5) * width).astype(np.float32)
    # A component is at most half a cell from the middle; the rest covers single-precision rounding.
    largest = np.abs(middle).max(axis=0)
    slack = np.abs(queries) @ (width / 2 + 1e-5 * largest + 1e-6)
    k = best.score.shape[1]
    bounds = queries.astype(np.float32) @ middle.T + slack[:, None].astype(np.float32)
    bounds = np.nextafter(bounds, np.float32(np.inf))
    bounds[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k and np.isinf(best.score[:, -1]).any():  # the k-th largest lower bound is certain to be reached
        certain = np.partition(bounds, len(ids) - k, axis=1)[:, len(ids) - k] - 2.001 * slack - 1
    else:
        certain = np.full(len(queries), -np.inf)
    query, vector = np.nonzero((bounds >= np.maximum(certain, best.score[:, -1])[:, None]) & (bounds > -np.inf))
    bound = bounds[query, vector]
    order = np.lexsort((-bound, query))
    query, vector, bound = query[order], vector[order], bound[order]
    while len(query):
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        now = turn < k
        q, v = query[now], vector[now]
        best.add(q, np.einsum("ij,ij->i", queries[q], vectors[v]), ids[v])
        left = ~now & (bound >= best.score[query, -1])
        query, vector, bound = query[left], vector[left], bound[left]


def _scaled(col: str, scale: int) -> Column:
    """Components as whole numbers; NULL for a vector that is NULL, empty or has a NULL or non-finite component."""
    x = F.transform(F.col(col), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = (F.size(col) > 0) & F.forall(F.col(col), lambda v: v.isNotNull() & ~F.isnan(v)
                                          & (F.abs(v.cast("double")) < float("inf")))
    return F.when(usable, x)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for each row that ``is_query`` picks.

    Components x become floor(``scale`` * x), which makes scores whole numbers and
    ties well defined: the smaller ID wins.  Scores are exact while they stay below
    2**53.  A query is compared with every row but those of its own ID, as long as
    they have as many components; an ID that asks twice is answered once.  Vectors that are NULL, empty or have a NULL or
    non-finite component, and rows without an ID, take no part.  Returns ``query_id,
    rank, vec_id, score``; a query has fewer than ``k`` rows if there are no more.

    Queries go to the tasks in blocks of about ``QUERY_BYTES``, one pass over the vectors per
    block.  Blocks are searched one after the other, so only one is held at a time.  Every
    task returns at most ``k`` rows a query.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), _scaled(vector_col, scale).alias("x"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .filter("vec_id is not null and x is not null").withColumn("dims", F.size("x")))
    asked = rows.filter("asks")
    groups = asked.groupBy("dims").count().collect()
    found = None
    for dims, count in groups:
        same = rows.filter(F.col("dims") == dims)
        blocks = -(-count * dims * 8 // QUERY_BYTES)
        for block in range(blocks):
            part = same.filter("asks").filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
            hits = _block_hits(same, part.select("vec_id", "x").dropDuplicates(["vec_id"]).toArrow(), k)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _block_hits(rows: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """``query_id, vec_id, score``: each task's best ``k`` for every query of one block."""
    asked = asked.combine_chunks()
    query_ids = asked["vec_id"].to_numpy()
    queries = _matrix(asked["x"].combine_chunks()) if len(query_ids) else np.zeros((0, 1))
    shared = rows.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        best = [_Best.empty(len(q), k) for q in np.array_split(query_ids, -(-len(query_ids) // _TILE) or 1)]
        edges = np.cumsum([0, *(len(b.score) for b in best)])
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for i in range(0, len(ids), 4 * _TILE):
                for b, lo, hi in zip(best, edges, edges[1:]):
                    _search(b, queries[lo:hi], query_ids[lo:hi], vectors[i:i + 4 * _TILE], ids[i:i + 4 * _TILE])
        for b, lo, hi in zip(best, edges, edges[1:]):
            query, place = np.nonzero(b.score > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[lo:hi][query]), pa.array(b.vec_id[query, place]),
                 pa.array(b.score[query, place].astype(np.int64))], ["query_id", "vec_id", "score"])

    hits = materialize(rows.select("vec_id", "x").mapInArrow(search, "query_id long, vec_id long, score long"))
    shared.unpersist()
    return hits
