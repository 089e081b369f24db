"""Whitened embeddings against numpy's own eigenvectors."""

import numpy as np
import pytest

from parcelspark.llm import whitening


@pytest.mark.parametrize("values", [[9, 4, 3, 1, 0.5], [5, 5, 5, 5, 1], [1e6, 1, 1 - 1e-9, 1e-6, 0], [2, 0, 0, 0, 0], [0] * 5, [3, 3, 1, 1, 1]])
def test_leading_components_have_the_right_numbers(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(5, 5)))[0]
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-1, 0.7, 2.5, 4.5, 100):
        assert whitening.count_above(matrix, shift) == sum(v > shift for v in values)
    found, vectors = whitening.leading_components(matrix)
    expected = sorted((v for v in values if v > 1e-11 * max(values)), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values))


def test_whitened_vectors(spark):
    """Made-up vectors with odd entries, a repeated vector and columns with other names' meanings."""
    rnd = np.random.default_rng(1)
    good = (rnd.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.1]).round(3)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(good)] + [(900 + i, good[0].tolist(), 0) for i in range(150)] + [
        (1000, None, 0), (1001, [], 0), (1002, [None] * 6, 0), (1003, [float("nan")] * 6, 0), (1004, [float("-inf")] + [0.0] * 5, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(7)
    got = whitening.whiten(df).toPandas()
    assert sorted(got.vec_id.unique()) == [*range(200), *range(900, 1050)] and len(got) == 350 * 4 and got.identity_error.max() < 1e-10
    x = np.floor(good.astype(np.float32).astype(float) * 256)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = got.sort_values(["component", "vec_id"])
    for k in range(1, 5):
        own = got[got.component == k]
        expected = centred @ vectors[:, -k] / np.sqrt(values[-k])
        mine = own.whitened.to_numpy()[:200]
        assert np.allclose(mine * np.sign(mine @ expected), expected, atol=1e-8) and np.allclose(own.explained, values[-k] / values.sum())
        assert own.deviation.tolist()[:200] == [int(((n * v - x.sum(axis=0)) ** 2).sum()) for v in x] and set(own.n) == {n}


def test_without_variance_or_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>"))
