import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import bit_planes, mine_hard_negatives, subset_sums, table_scores

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id string, place string"


def test_lookups_equal_inner_products():
    rng = np.random.default_rng(3)
    for dims, size in ((1, 1), (8, 3), (13, 200), (64, 70_000)):
        a, b = rng.integers(-size, size + 1, (5, dims)), rng.integers(-size, size + 1, (40, dims))
        assert (table_scores(subset_sums(a), bit_planes(b)) == b @ a.T).all()


def expected(rows, anchors, positives, negatives):
    """Everything against everything."""
    out = []
    for i in anchors:
        scored = sorted((-int(v @ rows[i][0]), j, label) for j, (v, label) in rows.items() if j != i)
        for p, pid, _ in [s for s in scored if s[2] == rows[i][1]][:positives]:
            fits = [(n, j) for n, j, label in scored if label != rows[i][1] and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(i, pid, r + 1, j, -p, -n) for r, (n, j) in enumerate(fits[:negatives])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 2000)  # several blocks
    rng = np.random.default_rng(2)
    vectors = {i: np.float32(rng.integers(-4, 5, 12) / 16) for i in range(600)}  # few values, so scores tie
    labels = {i: 0 if i % 3 else int(rng.integers(1, 5)) for i in vectors}
    labels[590] = 77  # no other row has this label
    data = [(i, [float(c) for c in v], labels[i], "", "", "") for i, v in vectors.items()]
    # Made up: damaged rows, and one vector of another length.
    data += [(1000, None, 1, "", "", ""), (1010, [], 1, "", "", ""), (1020, [None] * 12, 1, "", "", ""),
             (1030, [float("nan")] * 12, 1, "", "", ""), (1040, [1e30] * 12, 1, "", "", ""), (1050, [1.0], 1, "", "", ""),
             (1060, [1.0] * 12, None, "", "", ""), (None, [1.0] * 12, 1, "", "", "")]
    found = mine_hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    whole = {i: (np.floor(256.0 * v.astype(float)).astype(np.int64), labels[i]) for i, v in vectors.items()}
    want = expected(whole, range(0, 600, 10), 3, 4)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_repeated_rows_and_none(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.5], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = mine_hard_negatives(table, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 256 * 256, 256 * 128), (0, 1, 2, 2, 256 * 256, 256 * 128)]
    assert mine_hard_negatives(table, F.col("vec_id") == 5).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
