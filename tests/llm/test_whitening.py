import math
from fractions import Fraction

import numpy as np
import pytest

from revledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string, whitened int"


def vectors(count, width, seed=0):
    random = np.random.default_rng(seed)
    return (random.normal(size=(count, width)) @ random.normal(size=(width, width)) / 8).astype(np.float32)


@pytest.mark.parametrize("values", [range(1, 31), [9, 9, 9, 4, 4, 1, 0, 0], [1e6, 1e3, 1, 1e-3, 1e-4, 1e-5], [5], [3, 3], [1.0] * 12, np.linspace(0.99, 1.01, 64), [5, *[1 + n * 1e-5 for n in range(40)]], [1e4, *range(1, 200)]])
def test_eigenpairs(values):
    random = np.random.default_rng(1)
    q, _ = np.linalg.qr(random.normal(size=(len(values), len(values))))
    matrix = q @ np.diag(np.array(values, float)) @ q.T
    matrix = (matrix + matrix.T) / 2
    expected = [v for v in sorted(values, reverse=True) if v > 0][:8]
    got, axes = whitening.leading_eigenpairs(matrix, 8)
    assert len(got) == len(expected)
    np.testing.assert_allclose(got, expected, atol=1e-12 * sum(values))
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(got)), atol=1e-12)
    np.testing.assert_allclose(matrix @ axes, axes * got, atol=1e-12 * sum(values))


def test_eigenvalue_counts():
    matrix = vectors(40, 40)
    matrix = matrix + matrix.T
    bands = whitening.tridiagonal(matrix)
    values = np.linalg.eigvalsh(matrix.astype(float))
    assert all(whitening.count_above(*bands, s) == (values > s).sum() for s in np.linspace(-3, 3, 50))


def test_whitening_equals_plain_algebra(spark):
    data = vectors(700, 12)
    rows = [(n, v.tolist(), 1, "x", 2) for n, v in enumerate(data)]
    rows += [(5, data[5].tolist(), 1, "x", 2), (None, data[6].tolist(), 1, "x", 2)]
    odd = [(900, None, 1, "x", 2), (901, [None, *data[0].tolist()[1:]], 1, "x", 2), (902, [math.inf] * 12, 1, "x", 2), (903, [math.nan] * 12, 1, "x", 2)]
    got = whitening.whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(got) == 8 * len(rows)
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in r[1]] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = centred @ axes / np.sqrt(values)
    by_id = {(-1 if r[0] is None else r[0]): at for at, r in enumerate(rows[:700] + rows[-1:])}
    at = {i: (a if i >= 0 else len(rows) - 1) for i, a in by_id.items()}
    signs = {}
    for r in got:
        row = at[-1 if r.vec_id is None else r.vec_id]
        expected = white[row, r.component - 1]
        if abs(expected) > 1e-6:
            assert signs.setdefault(r.component, np.sign(expected * r.whitened)) == np.sign(expected * r.whitened)
        assert abs(abs(r.whitened) - abs(expected)) < 1e-8
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[row], sums))
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-10
        assert r.identity_error < 1e-10


def test_products_stay_exact_for_large_components(spark):
    rows = [(n, [float(1 << 28) * (n % 3), 1.0 * n, 0.0]) for n in range(30)] + [(99, [2.0])]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=2)
    x = [[math.floor(1024 * c) + 100_000 for c in [*v, 0.0, 0.0][:3]] for _, v in rows]
    mean = [Fraction(sum(c), len(x)) for c in zip(*x)]
    trace = sum((a - m) ** 2 for row in x for a, m in zip(row, mean)) / len(x)
    assert model.sums == [sum(c) for c in zip(*x)]
    assert abs(model.explained.sum() - 1) < 1e-12 and trace > 0
    white, deviation = model.transform(np.array(x))
    assert max(deviation) <= (1 << 63) - 1 and white.shape == (31, len(model.explained))


def test_without_vectors_or_variance(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert whitening.whitened_components(none).count() == 0
    same = spark.createDataFrame([(n, [1.0, 2.0], 1, "x", 2) for n in range(3)], SCHEMA)
    assert whitening.whitened_components(same).count() == 0
    one = spark.createDataFrame([(n, [1.0, 2.0 * n], 1, "x", 2) for n in range(3)], SCHEMA)
    assert {r.component for r in whitening.whitened_components(one).collect()} == {1}
