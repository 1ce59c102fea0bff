"""Whitening against plain linear algebra."""

import numpy as np
import pytest

from shopframe.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


@pytest.mark.parametrize("values", [[5, 3, 1], [1, 2, 3, 2, 2], [4] * 6, [0] * 4, [1e9, 1, 1e-3, 0, 0], list(range(64)), [7]])
def test_eigenvectors(values):
    rng = np.random.default_rng(2)
    q, _ = np.linalg.qr(rng.standard_normal((len(values),) * 2))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    for wanted in (1, len(values)):
        e, v = leading_eigenvectors(a, wanted)
        scale = max(1, max(values))
        np.testing.assert_allclose(e, sorted(values, reverse=True)[:wanted], atol=1e-12 * scale)
        np.testing.assert_allclose(a @ v, v * e, atol=1e-12 * scale)
        np.testing.assert_allclose(v.T @ v, np.eye(wanted), atol=1e-12)


def test_whitened_vectors_equal_plain_algebra(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 6)) * [4, 3, 2, 1, 1, 1] + 5).astype(np.float32)
    vectors[200:] = vectors[0]  # copies count once
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (504, [float("inf")] * 6), (505, [1.0] * 5), (None, [1.0] * 6)]
    found = whiten(spark.createDataFrame(rows + [(i, v, "a", 1) for i, v in odd], SCHEMA)).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = np.zeros((400, 4))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and int(r["deviation"]) == int(((n * x[r["vec_id"]] - sums) ** 2).sum()) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[::-1][r["component"] - 1] / values.sum(), rel=1e-9)
    assert len(found) == 1600
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0
    assert {r["component"] for r in whiten(same.union(spark.createDataFrame([(3, [9.0, 2.0], "", 1)], SCHEMA))).collect()} == {1}


def test_deviation_beyond_a_long_is_exact(spark):
    far = spark.createDataFrame([(i, [float(i) * 1e9, 1.0], "", 1) for i in range(50)], SCHEMA)
    x = [int(np.float32(i * 1e9)) * 256 for i in range(50)]
    assert {r["vec_id"]: int(r["deviation"]) for r in whiten(far).collect()} == {i: (50 * v - sum(x)) ** 2 for i, v in enumerate(x)}
