"""Small rows that the tests of the corpus operators share."""

from __future__ import annotations

import os
import random

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, score string, k string, words string, first string"


def documents(spark, rows, schema=DOCS):
    """``documents`` of (doc_id, text, source), with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, s, "x", "x", "x", "x") for i, t, s in rows], schema)


def sentence(rnd: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(words))
