import numpy as np
import pytest

from retentio.operators.quantiles import _bands, banded_counts, exact_quantiles


def _numpy_q(values, p):
    v = np.sort(np.array([x for x in values if x is not None], dtype=float))
    return float(np.quantile(v, p)) if len(v) else None


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {
        "wide": list(rng.normal(size=900)),
        "ties": [1.0] * 400 + [2.0] * 5 + [3.0] * 300,
        "hot": [7.0] * 1000,
        "small": [1.0, 2.0, 3.0, 4.0, 100.0, None],
        "pair": [5.0, 9.0],
        "one": [3.5],
    }
    rows = [(g, None if v is None else float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.01, 0.5, 0.99]
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "x", probs, ("g",), accuracy).collect()}
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(_numpy_q(vals, p), abs=1e-12), (g, p)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "x double")
    r = exact_quantiles(df, "x", [0.5]).collect()[0]
    assert r["quantile"] == 50.5 and r["n"] == 100


def test_null_group_keeps_its_quantile(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, x double")
    got = {r["g"]: r["quantile"] for r in exact_quantiles(df, "x", [0.5], ("g",)).collect()}
    assert got == {None: 2.0, "a": 5.0}


def test_approx_bounds_are_data_values_within_rank_tolerance(spark):
    from retentio.operators.segmentation import approx_winsor_bounds
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.exponential(size=30000), np.full(5000, 2.5)])
    df = spark.createDataFrame([(float(v), 1.0) for v in x], "x double, flat double")
    got = {r["feature"]: r for r in approx_winsor_bounds(df, ["x", "flat"]).collect()}
    xs = np.sort(x)
    n = len(xs)
    for bound, q in (("lower_bound", 0.01), ("upper_bound", 0.99)):
        v = got["x"][bound]
        assert v in set(xs)
        lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right") - 1
        target = (n - 1) * q
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert got["flat"]["lower_bound"] == got["flat"]["upper_bound"] == 1.0


def test_only_values_near_a_quantile_are_shuffled(spark):
    values = np.random.default_rng(6).normal(size=60_000)
    probs = [0.01, 0.5, 0.99]
    vals = spark.createDataFrame([("x", float(v)) for v in values], "g string, _v double").repartition(4)
    counts = banded_counts(vals, _bands(vals, probs, ["g"], 1000), probs, ["g"]).toPandas()
    assert len(counts) < 60_000 / 30 and counts["_c"].sum() == len(values)
    assert counts["_v"].isna().sum() == 4  # below, between and above the three bands
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(vals, "_v", probs, ("g",), 1000).collect()}
    assert all(got[p] == pytest.approx(np.quantile(values, p), abs=1e-12) for p in probs)
