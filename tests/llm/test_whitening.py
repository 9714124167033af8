"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from cadenza.llm import whitening
from cadenza.llm.singular import right_vectors


@pytest.mark.parametrize("kind", ["random", "few rows", "equal values", "graded", "constant columns"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(1)
    data = {"random": rng.normal(size=(90, 24)), "few rows": rng.normal(size=(5, 24)), "equal values": np.eye(24) * 3,
            "graded": rng.normal(size=(90, 24)) * 10.0 ** -np.arange(0, 6, 0.25), "constant columns": rng.normal(size=(90, 24))}[kind]
    if kind == "constant columns":
        data[:, [3, 9]] = 0
        data[:, 11] = data[:, 12]
    upper = np.linalg.qr(np.vstack([data, np.zeros((24, 24))]), mode="r")
    values, vectors = right_vectors(upper, 24)
    want = np.linalg.svd(upper, compute_uv=False) ** 2
    assert np.allclose(values, want, rtol=1e-9, atol=1e-13 * want[0])
    assert vectors.shape[1] == np.linalg.matrix_rank(data)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-9)
    assert np.allclose(upper.T @ (upper @ vectors), vectors * values[:vectors.shape[1]], atol=1e-12 * want[0])


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0.5]
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(1000 + k, data[0].tolist()) for k in range(100)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 5), (-4, [1.0] * 5 + [None]), (-5, [1.0] * 5 + [float("nan")]), (-6, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").repartition(7)
    vectors = whitening.rounded_vectors(table, "v")
    model = whitening.fit_whitening(vectors, components=3)
    levels = np.floor(data * 256)
    assert model.count == 300 and model.sums.tolist() == levels.sum(axis=0).tolist()
    values, directions = np.linalg.eigh(np.cov(levels.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-10) and np.isclose(model.total, values.sum())
    got = {r.vec_id: r.whitened for r in whitening.whiten(vectors, model).collect()}
    assert set(got) == {k for k, _ in rows} and np.allclose(got[1007], got[0])
    want = (levels - levels.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    white = np.array([got[k] for k in range(300)])
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-8)
    assert model.error < 1e-12


def test_without_variance(spark):
    none = whitening.rounded_vectors(spark.createDataFrame([], "v array<float>"), "v")
    assert whitening.fit_whitening(none) is None
    same = whitening.rounded_vectors(spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<float>"), "v")
    model = whitening.fit_whitening(same)
    assert model.count == 1 and [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 3
