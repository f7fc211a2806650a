"""The corpus pipeline: from raw documents to token files, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it
kept.  Its result is written as Parquet and read again, so a failed run can go on
from the last finished stage.

Stages decide on each row by itself: IDs may be NULL or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.mixing import mix
from ledgerline.llm.queries import read, toxicity_model, write_tokens
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.session import work_folder


ROW = "__row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own for each row; written, so that every reader sees the same keys."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), compression="zstd")


def _keep(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row key is in the first column of ``rows``, without the key."""
    kept = rows.select(F.col(rows.columns[0]).alias("__kept"))
    return keyed.join(kept, keyed[ROW] == F.col("__kept"), "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    keyed = _keyed(docs)
    scores = score_toxicity(keyed, toxicity_model(docs, read(spark, sf_dir, "labels")), id_col=ROW)
    return _keep(keyed, scores.filter("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ID, NULL last."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, id_col=ROW).select(F.col("doc_id").alias("member"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = (keyed.select("doc_id", ROW).join(groups, F.col(ROW) == F.col("member"))
             .groupBy("component_id").agg(F.min(place).alias("first")))
    return _keep(keyed, first.select(f"first.{ROW}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    keyed = _keyed(docs)
    return _keep(keyed, contamination(keyed, read(spark, sf_dir, "benchmark"), id_col=ROW).filter("not contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights.

    The choice hashes the ID, or the text where there is none, so reruns agree."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return mix(docs.withColumn(ROW, key), id_col=ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token files that hold the documents."""
    return write_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    root = work_folder(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
