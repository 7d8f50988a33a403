"""Whitened vectors against exact sums over Python integers."""

import numpy as np
import pytest

from retentio.llm.whitening import cross_products, fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>, deviation string"


@pytest.mark.parametrize("low, high, rows", [(-300, 300, 130), (5, 6, 7), (-2 ** 62, 2 ** 62, 65), (0, 1, 1)])
def test_cross_products_are_exact(low, high, rows):
    block = np.random.default_rng(rows).integers(low, high, (rows, 5))
    ones = np.hstack([np.ones((rows, 1), np.int64), block]).astype(object)
    assert (cross_products(block) == ones.T @ ones).all()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "kept") for i, v in rows], SCHEMA).repartition(3)


def test_covariance_becomes_the_identity(spark):
    random = np.random.default_rng(1)
    values = random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) + 1e4
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = vectors(spark, [*enumerate(values.tolist()), (7, values[7].tolist()), (None, values[8].tolist()), *odd])
    model = fit_whitening(table, components=4)
    result = whiten(table, model)
    rows = result.collect()

    kept = [*values, values[7], values[8]]
    steps = np.floor(np.array(kept) * 64).astype(np.int64).astype(object)
    centred = len(kept) * steps - steps.sum(axis=0)
    assert sorted(int(r.deviation) for r in rows) == sorted((centred ** 2).sum(axis=1))
    scaled = (centred / len(kept)).astype(float)
    expected = np.linalg.eigvalsh(scaled.T @ scaled / len(kept))[::-1]
    assert np.allclose(model.variances, expected[:4], rtol=1e-9) and np.isclose(model.total_variance, expected.sum())
    assert identity_error(result) < 1e-9
    whitened = np.array([r.whitened for r in rows])
    assert np.allclose(whitened.T @ whitened / len(rows), np.eye(4), atol=1e-9)


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        table = vectors(spark, rows)
        result = whiten(table, fit_whitening(table))
        assert [r.whitened for r in result.collect()] == [[] for _, v in rows if v is not None]
        assert identity_error(result) is None


def test_short_vectors_are_filled_up_and_huge_ones_stay_exact(spark):
    table = vectors(spark, [(1, [1.0]), (2, [1.0, 0.0]), (3, [0.0, 1e12]), (4, [1e300, 0.0])])
    deviation = {r.vec_id: r.deviation for r in whiten(table, fit_whitening(table)).collect()}
    assert deviation[1] == deviation[2]
    x, y = [64, 64, 0, 2 ** 62], [0, 0, 64 * 10 ** 12, 0]
    exact = [(4 * a - sum(x)) ** 2 + (4 * b - sum(y)) ** 2 for a, b in zip(x, y)]
    assert [deviation[i] for i in range(1, 5)] == [d if d < 10 ** 38 else None for d in exact]
