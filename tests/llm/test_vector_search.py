import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import vector_search
from ledgerline.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, x string, asks string, dims string"


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-4, 5, 6) / 16 for i in range(700)}  # few values, so scores tie
    vectors |= {i: rng.normal(size=6) * 1000 for i in range(700, 720)}
    rows = [(i, [float(x) for x in np.float32(v)], "", "", "") for i, v in vectors.items()]
    # Made up: damaged vectors and one of another length.
    rows += [(1000, None, "", "", ""), (1010, [], "", "", ""), (1020, [1.0, None, 0.0, 0.0, 0.0, 0.0], "", "", ""),
             (1030, [float("nan")] * 6, "", "", ""), (1040, [float("inf")] * 6, "", "", ""), (1050, [1.0], "", "", ""),
             (None, [1.0] * 6, "", "", "")]
    found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=5).collect()
    ids, x = np.array(list(vectors)), np.floor(64.0 * np.stack([np.float32(v) for v in vectors.values()]).astype(float))
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        others = ids != ids[i]
        score = x[others] @ x[i]
        order = np.lexsort((ids[others], -score))[:5]
        want += [(ids[i], r + 1, ids[others][j], int(score[j])) for r, j in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_fewer_rows_than_asked_for_and_none(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 32)]
    assert top_k(two, F.col("vec_id") == 5).count() == 0
    assert top_k(two.limit(0), F.lit(True)).count() == 0


def test_blocks_of_queries_give_the_same_matches(spark, monkeypatch):
    rnd = random.Random(5)
    rows = spark.createDataFrame([(i, [rnd.uniform(-1, 1) for _ in range(4)]) for i in range(200)], "vec_id long, embedding array<double>")
    whole = top_k(rows, F.col("vec_id") % 5 == 0, k=3).collect()
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 15 * 4 * 8)  # three blocks for 40 queries
    assert sorted(top_k(rows, F.col("vec_id") % 5 == 0, k=3).collect()) == sorted(whole) and len(whole) == 120
