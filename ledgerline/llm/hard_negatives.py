"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are exact inner products of whole-number vectors.  For each group of eight
dimensions, a table holds the sums of every subset of an anchor's components.  A
candidate's bits of equal weight in those dimensions are one byte, which picks the
sum that the bits contribute.  Sums from all groups and weights, shifted and added,
give the score without a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.functions.ordinal import with_ordinal
from ledgerline.llm.vectors import fixed_point, matrix
from ledgerline.session import work_folder

BLOCK_BYTES = 32 << 20  # anchors that are sent to every task at once
_TILE = 128  # anchors whose tables are in use at once
_ROWS = 4096
_NONE = -np.iinfo(np.int64).max  # can be negated
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _padded(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))


def subset_sums(anchors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """``[group, byte, anchor]``: the sum of the anchor's components whose bits are set, for groups of eight."""
    grouped = _padded(anchors).astype(dtype).T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(grouped), 256, len(anchors)), dtype)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + grouped[:, bit, None]
    return tables


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """``[weight, group, row]``: the bits of equal weight in each group of eight dimensions as one byte.

    The last weight is negative, as in two's complement."""
    bits = max(int(candidates.max(initial=0)), -1 - int(candidates.min(initial=0))).bit_length() + 1
    padded = _padded(candidates)
    return np.stack([np.packbits((padded >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(bits)])


def table_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``[row, anchor]`` by lookups, shifts and additions, from the highest weight down."""
    score = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for weight, plane in enumerate(planes[::-1]):
        score <<= 1
        for table, byte in zip(tables, plane):
            if weight:
                score += table[byte]
            else:
                score -= table[byte]
    return score


@dataclass
class _Asked:
    """The anchors of one block, ordered by label; ``floor`` and ``ceiling`` bound the scores each of them looks for.

    Several searches of one anchor, such as one for each of its positives, are columns."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray


class _Best:
    """The best ``k`` candidates so far of each search, best first."""

    def __init__(self, searches: int, k: int):
        self.score = np.full((searches, k), _NONE)
        self.ids = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows, k = np.unique(search), self.score.shape[1]
        owner = np.concatenate([np.repeat(rows, k), search])
        score = np.concatenate([self.score[rows].ravel(), score])
        ids = np.concatenate([self.ids[rows].ravel(), ids])
        order = np.lexsort((ids, -score, owner))
        top = order[np.searchsorted(owner[order], rows)[:, None] + np.arange(k)]
        self.score[rows], self.ids[rows] = score[top], ids[top]


def _search(asked: _Asked, best: _Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool) -> None:
    """Update ``best`` with candidates of the anchors' own label, or of all others."""
    searches, k = asked.floor.shape[1], best.score.shape[1]
    largest = float(np.abs(vectors).max()) * float(np.abs(asked.vectors).max(initial=0)) * vectors.shape[1]
    planes = bit_planes(vectors)
    for begin in range(0, len(asked.ids), _TILE):
        tile = slice(begin, begin + _TILE)
        tile_labels = asked.labels[tile]
        wanted = np.isin(labels, tile_labels) if same else (labels != tile_labels[0]) | (tile_labels[0] != tile_labels[-1])
        if not wanted.any():
            continue
        # Subset sums times the highest weight stay within twice the largest score of any vectors of this size.
        tables = subset_sums(asked.vectors[tile], np.int32 if largest < 2 ** 28 else np.int64)
        score = table_scores(tables, planes[:, :, wanted]).astype(np.int64)
        allowed = ((labels[wanted][:, None] == tile_labels) == same) & (ids[wanted][:, None] != asked.ids[tile])
        for s in range(searches):
            place = (np.arange(len(asked.ids))[tile]) * searches + s
            fits = allowed & (score >= np.maximum(asked.floor[tile, s], best.score[place, -1])) & (score <= asked.ceiling[tile, s])
            if len(fits) > k:  # no more than the k best of this batch, and those equal to the last of them
                ranked = np.where(fits, score, _NONE)
                fits &= score >= np.partition(ranked, len(ranked) - k, axis=0)[len(ranked) - k]
            row, anchor = np.nonzero(fits)
            if len(row):
                best.add(place[anchor], score[row, anchor], ids[wanted][row])


def _pass(rows: DataFrame, asked: _Asked, k: int, same: bool) -> DataFrame:
    """``search, id, score``: for each search of a block, the best ``k`` rows that each task has."""
    shared = rows.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = _Best(asked.floor.size, k)
        for batch in batches:
            ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
            for i in range(0, len(ids), _ROWS):
                _search(asked, best, ids[i:i + _ROWS], labels[i:i + _ROWS], vectors[i:i + _ROWS], same)
        search, place = np.nonzero(best.score > _NONE)
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(best.ids[search, place]),
                                          pa.array(best.score[search, place])], ["search", "id", "score"])

    best_first = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "x").mapInArrow(run, "search long, id long, score long")
            .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels within a score range.

    Components x become floor(``scale`` * x), which makes scores whole numbers.  Higher
    scores come first, ties by smaller ID.  An anchor's positives are its first
    ``positives`` other rows of its label.  Negatives score at least ``low_percent`` and
    at most ``high_percent`` of the positive's score, which removes both easy rows and
    likely mislabelled ones; the first ``negatives`` of them are returned, or all if there
    are fewer.  Rows without an ID or label, and vectors that ``fixed_point`` makes NULL,
    take no part; vectors of another length are never compared.  A row is no partner of
    its own ID.  Repeated rows each take a rank; an anchor that occurs several times is answered once.

    Anchors go to the tasks in blocks of at most ``BLOCK_BYTES``; each block is two passes
    over the vectors and is written before the next starts.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        fixed_point(F.col(vector_col), scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
        .filter("id is not null and label is not null and x is not null").withColumn("dims", F.size("x")))
    anchors = (rows.filter("asks").groupBy("dims", "id").agg(F.min(F.struct("label", "x")).alias("a"))
               .select("dims", "id", "a.label", "a.x"))
    folder, written = work_folder(spark, "hard-negatives"), 0
    for dims, count in anchors.groupBy("dims").count().collect():
        same_length = rows.filter(F.col("dims") == dims)
        placed = with_ordinal(anchors.filter(F.col("dims") == dims).drop("dims"), ["label", "id"], "place")
        size = max(1, BLOCK_BYTES // (8 * dims + 16 * positives + 16))
        for begin in range(0, count, size):
            block = placed.filter(F.col("place").between(begin + 1, begin + size)).orderBy("place").toArrow().combine_chunks()
            _mine_block(same_length, block, positives, negatives, low_percent, high_percent).write.parquet(f"{folder}/block={written}")
            written += 1
    return spark.read.schema(RESULT).option("recursiveFileLookup", True).parquet(folder) if written else spark.createDataFrame([], RESULT)


def _mine_block(rows: DataFrame, block: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    ids, labels = (block[c].to_numpy() for c in ("id", "label"))
    x, n = matrix(block["x"].combine_chunks()), len(ids)
    anything = _Asked(ids, labels, x, np.full((n, 1), _NONE), np.full((n, 1), np.iinfo(np.int64).max))
    found = _pass(rows, anything, positives, same=True).toArrow()  # at most ``positives`` rows an anchor
    search, rank = found["search"].to_numpy(), found["rank"].to_numpy() - 1
    score, partner = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
    floor, ceiling = np.full((n, positives), 1), np.zeros((n, positives), np.int64)  # nothing fits where there is no positive
    score[search, rank], partner[search, rank] = found["score"].to_numpy(), found["id"].to_numpy()
    at = search, rank
    floor[at], ceiling[at] = -(-low * score[at] // 100), high * score[at] // 100
    hits = _pass(rows, _Asked(ids, labels, x, floor, ceiling), negatives, same=False)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "search": np.arange(n * positives), "anchor_id": np.repeat(ids, positives), "positive_id": partner.ravel(),
        "positive_score": score.ravel()}))
    return hits.join(pairs, "search").select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                             F.col("id").alias("negative_id"), "positive_score",
                                             F.col("score").alias("negative_score"))
