"""Toxic passages as maximum-scoring segments of token log-odds.

Words score by how much more often toxic texts hold them than clean ones.  The
estimate is smoothed by a Dirichlet prior that comes from the word's own beginning,
and that in turn from a shorter one, so inflected and unseen words inherit what is
known.  A constant charge per word makes ordinary text score below zero; a passage
whose sum can't be raised by growing or shrinking it is then a maximal segment.

How high the best segment of clean text gets by chance follows an extreme-value
distribution that depends on the text's length.  It turns segment scores into
comparable evidence, from which a logistic curve gives the text's probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.batches import small_batches

_WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 11)
END = "$"
# Both were compared by accuracy and log loss on labelled texts that the model had not learned from.
PRIOR = 10.0  # how many texts a word's beginning counts for
CHARGE = 1.6  # what each word costs a passage


def _nodes(word: str) -> list[str]:
    """The beginnings of a word by length, then the word itself."""
    return [*(word[:n] for n in PREFIXES if n <= len(word)), word + END]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments ``(begin, end, sum)`` of positive sum, in one pass.

    Each run of positive scores starts as a segment.  It joins an earlier one if the
    sum before that one is lower and the sum after it is lower too; links between
    candidates keep the search for it linear.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], scores > 0, [False]]).astype(np.int8)))
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, link
    for begin, end in edges.reshape(-1, 2).tolist():
        low, high = total[begin], total[end]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            begin, low = found[at][0], found[at][2]
            link = found[at][4]
            del found[at:]
            at = link
        found.append((begin, end, low, high, at))
    return [(b, e, float(high - low)) for b, e, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word scores and the calibration; ``rate`` and ``scale`` belong to the extreme-value distribution."""

    log_odds: dict[str, float]
    charge: float = CHARGE
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0
    _seen: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": {}}

    def _score(self, word: str) -> float:
        value = next((v for n in reversed(_nodes(word)) if (v := self.log_odds.get(n)) is not None), 0.0) - self.charge
        if len(self._seen) > 300_000:
            self._seen.clear()
        if len(word) <= 64:
            self._seen[word] = value
        return value

    def word_scores(self, text: str | None) -> np.ndarray:
        seen, score = self._seen.get, self._score
        values = [v if (v := seen(w)) is not None else score(w) for w in _WORD.findall((text or "").lower())]
        return np.array(values, np.float64)

    def evidence(self, words: int, segments: list[float]) -> float:
        """By how much a text's segment sums exceed what clean text of its length reaches by chance.

        The best segment always counts; further ones add what they have above that level.
        The logarithm keeps a few blatant texts from stretching the scale."""
        chance = np.log(self.scale * max(words, 1))
        values = sorted((self.rate * s - chance for s in segments), reverse=True)
        total = (values[0] if values else -chance) + sum(v for v in values[1:] if v > 0)
        return float(np.sign(total) * np.log1p(abs(total)))

    def probability(self, text: str | None) -> float:
        scores = self.word_scores(text)
        x = self.evidence(len(scores), [s for *_, s in maximal_segments(scores)])
        return float(1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -500, 500))))

    def passages(self, text: str | None, level: float = 3.0) -> list[tuple[int, int, float]]:
        """The significant segments as ``(first word, end, evidence)``; chance alone gives one in e**level clean texts."""
        scores = self.word_scores(text)
        chance = np.log(self.scale * max(len(scores), 1))
        return [(b, e, v) for b, e, s in maximal_segments(scores) if (v := self.rate * s - chance) > level]


def _log_odds(counts: dict[str, tuple[int, int]], toxic: int, clean: int, prior: float) -> dict[str, float]:
    """Smoothed log-odds of each node; those that add nothing to their beginning's are left out.

    Clean texts are weighted to count as much as the toxic ones in total."""
    weight, share, out = toxic / max(clean, 1), {"": 0.5}, {}
    kept = {"": 0.0}
    for node in sorted(counts, key=lambda n: (n.endswith(END), len(n))):
        t, c = counts[node]
        stem = node[:-1][: PREFIXES[-1]]
        while stem and stem not in share:
            stem = stem[:-1]
        share[node] = p = (t + prior * share[stem]) / (t + c * weight + prior)
        value = float(np.clip(np.log((p + 1e-9) / (1 - p + 1e-9)), -8, 8))
        kept[node] = kept[stem]
        if abs(value - kept[stem]) > 0.1:
            out[node] = kept[node] = value
    return out


@dataclass
class _Scored:
    """What calibration needs of a text: its label, length, segment sums and how often each level of score occurs."""

    toxic: bool
    words: int
    segments: list[float]
    levels: np.ndarray


LEVELS = np.arange(-10, 10, 0.1)


def _calibrate(model: ToxicityModel, texts: list[_Scored], odds: float) -> None:
    """Fit the extreme-value distribution to clean texts, then the logistic curve to all.

    ``odds`` are those of a toxic text among all labelled ones."""
    y = np.array([float(t.toxic) for t in texts])
    if not 0 < y.sum() < len(y):
        model.slope, model.intercept = 0.0, 50.0 if y.any() else -50.0
        return
    clean = [t for t in texts if not t.toxic]
    levels = np.sum([t.levels for t in clean], axis=0) / max(sum(t.words for t in clean), 1)
    low, high = 1e-3, 20.0
    for _ in range(50):  # the rate at which the mean of exp(rate * score) is one
        middle = (low + high) / 2
        low, high = (low, middle) if (levels * np.exp(middle * LEVELS)).sum() > 1 else (middle, high)
    model.rate = low
    chance = sum(max(t.words, 1) * np.exp(-low * max(t.segments, default=0.0)) for t in clean)
    model.scale = max(len(clean) / chance, 1e-12)
    x = np.array([model.evidence(t.words, t.segments) for t in texts])
    weight = np.where(y == 1, odds * len(clean) / y.sum(), 1.0)
    mean, spread = x.mean(), x.std() + 1e-9
    z, w = np.stack([(x - mean) / spread, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):  # Newton's method with a weak ridge
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (weight * (y - p)) - 0.1 * w
        w += np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), gradient)
    model.slope, model.intercept = float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def _node_counts(texts: DataFrame) -> DataFrame:
    """``node, toxic, clean``: how many texts of each kind hold a node."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            kinds = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                kinds[not toxic.as_py()].update({n for w in words for n in _nodes(w)})
            nodes = list(kinds[0] | kinds[1])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), *(
                pa.array([k[n] for n in nodes], pa.int64()) for k in kinds)], ["node", "toxic", "clean"])

    return (texts.select("text", "toxic").mapInArrow(count, "node string, toxic long, clean long")
            .groupBy("node").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _node_scores(counts: DataFrame, toxic: int, clean: int, prior: float) -> DataFrame:
    """``node, score`` of the nodes that the model needs.

    A node's score depends on its own beginnings alone, so tasks score the nodes that start
    alike, and those that add nothing never leave them."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = {n: (t, c) for batch in batches for n, t, c in zip(*(column.to_pylist() for column in batch.columns))}
        scores = _log_odds(here, toxic, clean, prior)
        yield pa.RecordBatch.from_arrays([pa.array(scores.keys(), pa.string()), pa.array(scores.values(), pa.float64())],
                                         ["node", "score"])

    return (counts.select("node", "toxic", "clean").repartition(F.substring("node", 1, PREFIXES[0]))
            .mapInArrow(score, "node string, score double"))


def _scored(texts: DataFrame, model: ToxicityModel) -> list[_Scored]:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            scores = [shared.value.word_scores(t.as_py()) for t in batch.column(0)]
            segments = [[s for *_, s in maximal_segments(x)] for x in scores]
            levels = [np.bincount(np.clip(np.rint((x + 10) * 10), 0, len(LEVELS) - 1).astype(np.int64),
                                  minlength=len(LEVELS)) for x in scores]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(map(len, scores), pa.int64()), pa.array(segments, pa.list_(pa.float64())),
                 pa.array(levels, pa.list_(pa.int64()))], ["toxic", "words", "segments", "levels"])

    rows = texts.select("text", "toxic").mapInArrow(
        score, "toxic boolean, words long, segments array<double>, levels array<long>")
    return [_Scored(r.toxic, r.words, list(r.segments), np.array(r.levels)) for r in rows.collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, min_texts: int = 3,
                   charge: float = CHARGE, prior: float = PRIOR, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the texts that ``labels(doc_id, toxic)`` marks 1 or 0; NULL labels are left out.

    Uses at most ``max_rows`` labelled texts of each kind, picked by a hash of their ID;
    that bounds the model and the time to fit it.  Three quarters give the word counts,
    with equal texts counted once and words of fewer than ``min_texts`` texts left out;
    the rest calibrates.  ``charge`` is what each word costs a passage, ``prior`` how many texts a
    word's beginning counts for.  Without texts of both kinds every score is 0 (or 1, if all are toxic).
    """
    marked = labels.select(F.col(id_col).cast("long").alias("k"), (F.col("toxic") == 1).alias("toxic")).dropna()
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    place = F.xxhash64("k")
    sample = (marked.filter("toxic").orderBy(place, "k").limit(max_rows)
              .unionByName(marked.filter("not toxic").orderBy(place, "k").limit(max_rows)))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # At most max_rows IDs of each kind are sent to the tasks.
    texts = materialize(rows.join(F.broadcast(sample), rows["doc_id"] == F.col("k"))
                        .select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(4)).alias("part")))
    fit = texts.filter("part > 0").dropDuplicates(["text"])
    kinds = {r.toxic: r["count"] for r in fit.groupBy("toxic").count().collect()}
    counts = _node_counts(fit).filter(F.col("toxic") + F.col("clean") >= min_texts)
    found = _node_scores(counts, kinds.get(True, 0), kinds.get(False, 0), prior).toArrow()
    model = ToxicityModel(dict(zip(found["node"].to_pylist(), found["score"].to_pylist())), charge)
    _calibrate(model, _scored(texts.filter("part = 0"), model), sizes.get(True, 0) / max(sizes.get(False, 0), 1))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every whole text: the probability that it is toxic, and 1 from one half on.

    One pass without a shuffle.  NULL and empty texts get the score of a text without
    toxic words; repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([shared.value.probability(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
