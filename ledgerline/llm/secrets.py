"""Find credentials in texts, with a random forest that removes false positives.

A candidate is a run of at least ``MIN_LENGTH`` characters as keys and tokens have them,
or a value of at least ``MIN_ASSIGNED`` characters of any kind that is assigned to a word
such as password, token, key or secret; white space ends either.  Long words, commit hashes, paths, dates and
identifiers look alike, so a forest that was trained on labelled findings judges each by
its length, the characters it is made of and how they follow each other, how much of it
is ordinary words, where the text comes from and which words stand around it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize

MIN_LENGTH = 16
MIN_ASSIGNED = 8
_KEY = "A-Za-z0-9+/_-"
_BLANK = r"\x20\x09-\x0D"
_RUN = f"(?<![{_KEY}])[{_KEY}]{{{MIN_LENGTH},}}+={{0,2}}"
# What assigns a value.  The value may be in the next word, so it gets a mark before texts are split into words.
_ASSIGNS = (rf"""((?<![\w.-])(?=[\w.-]*(?i:pass|pwd|secret|token|key|credential))[\w.-]++[\\"'`\])]{{0,4}}+[{_BLANK}]*+[:=]{{1,2}}+>?+[{_BLANK}]*+\\?+)"""
            f"(?=[^{_BLANK}]{{{MIN_ASSIGNED}}})")
_MARK = "\uFFFF"  # not a character, so texts don't hold it
# A quoted value ends at its quote; any other before the next ";name=" and the punctuation that ends a sentence.
_ENDS = {f"{_MARK}{q}": rf"\\?{q}" for q in "\"'`"} | {_MARK: rf"[&;,]\w{{1,30}}=|[,;.)]{{1,5}}(?:[{_BLANK}]|$)"}
_VALUE = "|".join(f"(?<={begin})(?![\"'`])(?:(?!{end})[^{_BLANK}{_MARK}]){{{MIN_ASSIGNED},}}+" for begin, end in _ENDS.items())
_CANDIDATE = f"{_VALUE}|{_RUN}"
_NEIGHBOURS = 3
_MEASURES = ["length", "distinct_share", "digit_share", "upper_share", "mark_share", "switches", "transition", "coverage",
             "path_depth", "path_of_examples"]


@dataclass(frozen=True)
class CorpusWords:
    """What ordinary text looks like: its frequent ``words(word)`` and the log-probabilities of
    letter pairs in them, ``pairs(pair, log_p)``."""

    words: DataFrame
    pairs: DataFrame


def corpus_words(docs: DataFrame, min_count: int = 5, text_col: str = "text") -> CorpusWords:
    """Count the words of 3 or more letters in all texts; those seen ``min_count`` times make the dictionary."""
    runs = F.split(F.lower(F.col(text_col).cast("string")), r"[^\p{L}]+")
    counts = (docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= 3)
              .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))
    words = materialize(counts)
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    pairs = (words.select("word", "n", places.alias("i")).groupBy(F.col("word").substr(F.col("i"), F.lit(2)).alias("pair"))
             .agg(F.sum("n").alias("n")).filter(F.col("pair").rlike("^[a-z]{2}$")))
    first = pairs.groupBy(F.substring("pair", 1, 1).alias("k")).agg(F.sum("n").alias("total"))
    log_p = F.log(F.col("n") / F.col("total")).alias("log_p")
    return CorpusWords(words.select("word"), materialize(
        pairs.join(first, F.substring("pair", 1, 1) == F.col("k")).select("pair", log_p)))


def secret_candidates(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep, at, candidate, around`` for each candidate in ``text``; ``at`` counts words from 0."""
    marked = F.regexp_replace("text", _ASSIGNS, f"$1{_MARK}")
    words = F.explode(F.array(F.split(marked, r"[\x20\x09-\x0D]+"))).alias("words")  # made once per row
    found = (rows.filter(F.col("text").rlike(f"{_ASSIGNS}|{_RUN}")).select(*keep, words)
             .select(*keep, "words", F.posexplode("words").alias("at", "word")).filter(F.col("word").rlike(_CANDIDATE)))
    start = F.greatest(F.col("at") - _NEIGHBOURS, F.lit(0))
    near = F.slice("words", start + 1, F.lit(2 * _NEIGHBOURS + 1))
    found = found.select(*keep, "at", F.explode(F.regexp_extract_all("word", F.lit(_CANDIDATE), F.lit(0))).alias("candidate"),
                         F.concat_ws(" ", near).alias("near"))
    return found.select(*keep, "at", "candidate", F.split(F.lower(F.regexp_replace(
        F.regexp_replace("near", _CANDIDATE, " "), r"[^\p{L}]+", " ")), " +").alias("around"))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def _measured(candidates: DataFrame, corpus: CorpusWords) -> DataFrame:
    """Add the forest's features to candidates, which have a ``path`` column."""
    rows = materialize(candidates.withColumn("row", F.monotonically_increasing_id()))
    letters = F.lower("candidate")
    pairs = (rows.select("row", F.explode(F.transform(F.sequence(F.lit(1), F.length("candidate") - 1),
                                                      lambda i: F.substr(letters, i, F.lit(2)))).alias("p"))
             .join(corpus.pairs, F.col("p") == F.col("pair"), "left")
             .groupBy(F.col("row").alias("r1")).agg(F.round(F.avg(F.coalesce("log_p", F.lit(-9.0))), 6).alias("transition")))
    parts = F.split(F.lower(F.regexp_replace("candidate", "([a-z])([A-Z])", "$1 $2")), "[^a-z]+")
    covered = (rows.select("row", F.explode(parts).alias("part")).filter(F.length("part") >= 3)
               .join(corpus.words, F.col("part") == F.col("word"))
               .groupBy(F.col("row").alias("r2")).agg(F.sum(F.length("part")).alias("covered")))
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    switches = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
    return (rows.join(pairs, F.col("row") == F.col("r1"), "left").join(covered, F.col("row") == F.col("r2"), "left")
            .withColumns({
                "length": F.length("candidate").cast("double"),
                "distinct_share": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
                "digit_share": _share("[0-9]"), "upper_share": _share("[A-Z]"),
                "mark_share": _share("[^A-Za-z0-9]"), "switches": _share(switches),
                "transition": F.coalesce("transition", F.lit(-9.0)),
                "coverage": F.coalesce("covered", F.lit(0)) / F.length("candidate"),
                "path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
                "path_of_examples": path.rlike("(?i)test|example|sample|fixture|doc|lock").cast("double")})
            .drop("row", "r1", "r2", "covered"))


def _features(measured: DataFrame) -> DataFrame:
    words = HashingTF(inputCol="around", outputCol="near_words", numFeatures=256, binary=True)
    return VectorAssembler(inputCols=[*_MEASURES, "near_words"], outputCol="features").transform(words.transform(measured))


def train_secret_filter(findings: DataFrame, corpus: CorpusWords, max_rows: int = 20_000,
                        trees: int = 40) -> RandomForestClassificationModel:
    """Fit the forest to ``findings(text, path, is_secret)``: snippets with a candidate and the verdict on it.

    Uses at most ``max_rows`` findings, picked by a hash of their text.  Findings with a
    NULL text or verdict, or without a candidate, are left out.  The forest draws rows by their
    place, so these few are put in one fixed order: however they were spread, it is the same forest."""
    labelled = findings.select(F.col("text").cast("string"), F.col("path").cast("string"), F.col("is_secret").cast("double").alias("label"))
    sample = labelled.dropna(subset=["text", "label"]).orderBy(F.xxhash64("text"), "text").limit(max_rows)
    rows = _features(_measured(secret_candidates(sample, "path", "label"), corpus))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=11, featureSubsetStrategy="onethird")
    # The copy leaves out the training summary, which can't be sent to tasks.
    order = ["candidate", "path", "label", "at", F.to_json("around")]
    return forest.fit(materialize(rows.coalesce(1).sortWithinPartitions(*order).select("features", "label"))).copy()


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, corpus: CorpusWords, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate in every whole text with the forest's verdict.

    ``doc_id, at, n_chars, secret_sha256, probability, is_secret``: ``at`` is the word it is in, from 0.
    The value itself is only given as a hash, so that the report can be shared.  Repeated rows give
    repeated findings; NULL and empty texts have none; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.col(path_col).cast("string").alias("path"))
    judged = forest.transform(_features(_measured(secret_candidates(rows, "doc_id", "path"), corpus)))
    probability = vector_to_array("probability")[1]
    return judged.select("doc_id", "at", F.length("candidate").alias("n_chars"), F.sha2("candidate", 256).alias("secret_sha256"),
                         probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
