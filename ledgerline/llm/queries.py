"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe_codec import decode_ids, encode_texts
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.mixing import mixing_plan
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_files import token_file_index, write_token_files
from ledgerline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ledgerline.llm.vector_search import top_k
from ledgerline.session import work_folder


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1024 tokens."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weights 1, 2, 3 takes of every document."""
    return mixing_plan(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items it has passages of."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts before and after removing passages that earlier documents hold, with a digest of the rest."""
    found = remove_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def write_tokens(docs: DataFrame) -> DataFrame:
    """Write token files under the session's shared folder and return their index as read back."""
    folder = work_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_file(), folder)
    return token_file_index(docs.sparkSession, folder)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token files and read them back."""
    return write_tokens(read(spark, folder, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    scores = score_toxicity(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near-duplicates it is in."""
    return near_duplicates(read(spark, folder, "documents"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token IDs and of the text that they decode to."""
    file = tokenizer_file("word_bpe_49k.json")
    both = decode_ids(encode_texts(read(spark, folder, "documents"), file), file)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
