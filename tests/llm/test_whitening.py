import numpy as np
import pytest

from ledgerline.llm.vectors import fixed_point
from ledgerline.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, x array<long>, component string, n string"


@pytest.mark.parametrize("dims, values", [
    (3, [5, 2, 1]), (40, [9, 9, 9, 3, 3, 1]), (200, [1000, 999.9, 999.8, *np.linspace(50, 40, 60)]), (150, np.linspace(2, 1, 150)),
    (30, [4.0]), (12, [])])
def test_eigenpairs_reach_double_precision(dims, values):
    """Clustered, repeated and missing eigenvalues; the matrix is only ever multiplied."""
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(dims, dims)))[0]
    spectrum = np.zeros(dims)
    spectrum[:len(values)] = values
    whole = (turn * spectrum) @ turn.T
    found, vectors = leading_eigenpairs(lambda y: whole @ y, dims, 8)
    top = max(spectrum.max(), 1e-300)
    assert np.abs(found - spectrum[:8]).max() <= 1e-13 * top
    assert np.abs(whole @ vectors - vectors * found).max() <= 1e-12 * top
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_equals_dense_eigenvectors_for_a_large_mean(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(900, 20)) * np.linspace(90, 20, 20)).astype(np.int64) + 10_000_000
    rows = [(i, v.tolist(), "", "") for i, v in enumerate(x)]
    # Made up: vectors that take no part.
    rows += [(5000, None, "", ""), (5001, [], "", ""), (5002, [1, 2], "", "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components=5).toPandas().sort_values(["vec_id", "component"])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = found["whitened"].to_numpy().reshape(900, 5)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(found["explained"][:5], values[::-1][:5] / values.sum(), rtol=1e-12)
    exact = [sum((900 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert found["deviation"].tolist() == [d for d in exact for _ in range(5)]
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9 and (found["n"] == 900).all()


def test_few_dimensions_repeated_rows_and_none(spark):
    line = [(i % 3, [i % 3, 2 * (i % 3), 7], "", "") for i in range(6)]  # a line: one component
    found = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert len(found) == 6 and {r.component for r in found} == {1} and found[0].n == 6
    assert sum(r.whitened ** 2 for r in found) / 6 == pytest.approx(1) and found[0].explained == pytest.approx(1)
    assert whiten(spark.createDataFrame(line[:1], SCHEMA)).count() == 0  # no variance, no component
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fixed_point(spark):
    rows = [([0.26, -0.26],), (None,), ([],), ([None],), ([float("nan")],), ([float("inf")],), ([1e30],)]
    got = spark.createDataFrame(rows, "v array<float>").select(fixed_point("v", 10)).collect()
    assert [r[0] for r in got] == [[2, -3], None, None, None, None, None, None]
