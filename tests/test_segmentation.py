import tracemalloc

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from retentio.operators import segmentation as seg


def test_winsor_bounds_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    lo, hi = seg.winsor_bounds(df, ["x"])["x"]
    assert lo == pytest.approx(1.04) and hi == pytest.approx(96.16)
    counts = seg.clip_counts(df, {"x": (lo, hi)}).first()
    assert (counts["n_clipped_low"], counts["n_clipped_high"]) == (1, 1)


def test_separation_metrics_on_two_clusters(spark):
    df = spark.createDataFrame([("a", 0, 0.0), ("b", 0, 2.0), ("c", 1, 10.0), ("d", 1, 12.0)],
                               "msno string, segment int, x double")
    m = seg.separation_metrics(df, ["x"])
    assert m["inertia"] == pytest.approx(4.0)
    assert m["davies_bouldin"] == pytest.approx(0.2)
    assert m["calinski_harabasz"] == pytest.approx(50.0)


def _brute_silhouette(x, labels):
    n = len(x)
    d = np.abs(x[:, None] - x[None, :]) if x.ndim == 1 else np.sqrt(((x[:, None] - x[None, :]) ** 2).sum(-1))
    out = []
    for i in range(n):
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        if not own:
            out.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j in range(n) if labels[j] == lab]].mean() for lab in set(labels) if lab != labels[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_silhouette_two_clusters(spark):
    df = spark.createDataFrame([("a", 0, 0.0), ("b", 0, 2.0), ("c", 1, 10.0), ("d", 1, 12.0)],
                               "msno string, segment int, x double")
    rows = {r["segment"]: r for r in seg.silhouette(df, ["x"]).collect()}
    assert rows[None]["silhouette"] == pytest.approx(0.797980, abs=1e-6)


def test_silhouette_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)) + np.repeat(np.array([[0, 0, 0], [3, 0, 0], [0, 3, 0]]), 100, axis=0)
    labels = np.repeat([0, 1, 2], 100)
    labels[5] = 7  # a singleton cluster
    rows = [(f"u{i}", int(labels[i]), *map(float, x[i])) for i in range(300)]
    df = spark.createDataFrame(rows, "msno string, segment int, f1 double, f2 double, f3 double")
    out = {r["segment"]: r for r in seg.silhouette(df, ["f1", "f2", "f3"], block_size=64).collect()}
    expected = _brute_silhouette(x, labels)
    assert out[None]["silhouette"] == pytest.approx(expected.mean(), abs=1e-9)
    assert out[0]["silhouette"] == pytest.approx(expected[labels == 0].mean(), abs=1e-9)
    assert out[7]["silhouette"] == 0.0


def test_clusterings_that_share_products_keep_their_own_sums():
    x = np.random.default_rng(5).normal(size=(200, 4))
    columns, centres = [0, 2, 3], [x[:3, [0, 2, 3]], x[[4, 4, 9, 7], :][:, [0, 2, 3]]]  # one centre twice
    got, row = seg.cluster_sums(x, columns, centres), 0
    for group in centres:
        squares = ((x[:, None, columns] - group) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        for number in range(len(group)):
            mine = nearest == number
            assert np.allclose(got[row], [mine.sum(), squares[mine, number].sum(), *x[mine].sum(axis=0)])
            row += 1


def test_silhouette_is_exact_when_blocks_grow(spark, monkeypatch):
    monkeypatch.setattr(seg, "MOST_SMALL_BLOCKS", 3)  # otherwise each point would be sent to 30 blocks
    frame, columns, expected = _scattered(spark, 240)
    rows = {r["segment"]: r for r in seg.silhouette(frame, columns, block_size=8).collect()}
    assert rows[None]["silhouette"] == pytest.approx(expected.mean(), abs=1e-7)
    assert rows[None]["n_points"] == 240 and rows[7]["silhouette"] == 0.0


def _scattered(spark, n):
    """Three overlapping clusters with long tails, a repeated point and a cluster of one."""
    rng = np.random.default_rng(8)
    x = rng.standard_t(4, size=(n, 6)) + np.repeat(np.eye(3, 6) * 4, n // 3, axis=0)
    x[:40] = x[0]
    labels = np.repeat([0, 1, 2], n // 3)
    labels[-1] = 7
    rows = [(f"u{i}", int(labels[i]), *map(float, x[i])) for i in range(n)]
    columns = [f"f{j}" for j in range(6)]
    frame = spark.createDataFrame(rows, "msno string, segment int, " + ", ".join(f"{c} double" for c in columns))
    return frame, columns, _brute_silhouette(x, labels)


@pytest.mark.parametrize("sample_size", [4096, 300])
def test_every_user_is_scored_within_the_error(spark, sample_size):
    frame, columns, expected = _scattered(spark, 1500)
    got = seg.user_silhouettes(frame, columns, sample_size=sample_size).toPandas().set_index("msno").loc[[f"u{i}" for i in range(1500)]]
    off = np.abs(got["silhouette"] - expected)
    if sample_size > 1500:
        assert off.max() < 1e-9 and got["standard_error"].max() == 0
    else:
        assert 0 < off.max() < 0.05 and abs(got["silhouette"].mean() - expected.mean()) < 0.01
        assert (off <= 5 * got["standard_error"] + 0.005).all()
    assert got["silhouette"].iloc[-1] == 0


def test_silhouettes_are_worked_out_in_small_blocks():
    rng = np.random.default_rng(3)
    clusters = [(label, 9000, rng.normal(size=5), 5.0, rng.normal(size=(4096, 5))) for label in (0, 1)]
    points, labels = rng.normal(size=(200, 5)), rng.integers(0, 2, 200)
    tracemalloc.start()
    blocks = seg._silhouettes_in_blocks(points, labels, clusters)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20  # All 200 points at once need several arrays of 6.5 MB.
    whole = seg._silhouettes_of(points, labels, clusters)
    assert all((blocks[name] == whole[name]).all() for name in whole)


def test_silhouettes_of_equal_points_and_of_one_cluster(spark):
    same = spark.createDataFrame([(f"u{i}", i % 2, 0.1) for i in range(50)], "msno string, segment int, x double")
    for sample_size in (10, 100):
        assert {r["silhouette"] for r in seg.user_silhouettes(same, ["x"], sample_size=sample_size).collect()} == {0.0}
    assert {r["silhouette"] for r in seg.user_silhouettes(same.where("segment = 0"), ["x"]).collect()} == {None}
    assert seg.user_silhouettes(same.limit(0), ["x"]).count() == 0


def test_kmeans_recovers_planted_clusters_and_is_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    sizes = [120, 80, 40]
    pts = np.vstack([rng.normal(size=(n, 2)) * 0.5 + c for n, c in zip(sizes, centres)])
    truth = np.repeat([0, 1, 2], sizes)
    df = spark.createDataFrame([(f"u{i:04d}", float(a), float(b)) for i, (a, b) in enumerate(pts)], "msno string, x double, y double")
    labelled, final = seg.kmeans_segments(df, ["x", "y"], k=3, n_init=3)
    got = {r["msno"]: r["segment"] for r in labelled.collect()}
    assigned = np.array([got[f"u{i:04d}"] for i in range(len(pts))])
    assert list(assigned) == list(truth)  # numbered by descending size
    for g in range(3):
        assert np.allclose(pts[assigned == g].mean(axis=0), final[g])


def test_kmeans_starts_keep_their_vectors_while_they_run(spark, monkeypatch):
    levels = []

    class Watched(seg.KMeans):
        def fit(self, dataset):
            levels.append(dataset.storageLevel)
            return super().fit(dataset)

    monkeypatch.setattr(seg, "KMeans", Watched)
    df = spark.createDataFrame([(f"u{i}", float(i % 7), float(i % 5)) for i in range(60)], "msno string, x double, y double")
    seg.kmeans_segments(df, ["x", "y"], k=3, n_init=2)
    # MLlib only stores the vectors of a dataset that is not stored already.
    assert levels == [StorageLevel.NONE] * 2


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0.5]])
    df = spark.createDataFrame([(f"u{i}", *map(float, r)) for i, r in enumerate(x)], "msno string, a double, b double, c double, d double")
    comps, ratios, means = seg.principal_components(df, ["a", "b", "c", "d"])
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(comps[:, j], v, atol=1e-8)
        assert ratios[j] == pytest.approx(vals[order[j]] / vals.sum())
    proj = seg.project(df, ["a", "b", "c", "d"], comps, means)
    stats = proj.agg(F.avg("pc1"), F.var_samp("pc1"), F.corr("pc1", "pc2")).first()
    assert abs(stats[0]) < 1e-9 and stats[1] == pytest.approx(vals[order[0]]) and abs(stats[2]) < 1e-9


def test_pca_of_constant_and_repeated_features(spark):
    df = spark.createDataFrame([(f"u{i}", float(i), 2.0 * i, 5.0) for i in range(20)], "msno string, a double, b double, c double")
    comps, ratios, _ = seg.principal_components(df, ["a", "b", "c"])
    assert np.allclose(comps[:, 0], np.array([1, 2, 0]) / np.sqrt(5))
    assert ratios == pytest.approx([1.0, 0.0])


def test_fits_that_share_their_passes_equal_single_fits(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3))
    points = spark.createDataFrame([(f"u{i}", *map(float, row)) for i, row in enumerate(x)], "msno string, a double, b double, c double")
    fits = {f"{k}-{len(columns)}": seg.KMeansFit(columns, seg.spread_centres(x[:, columns], k, rng))
            for k in (2, 5) for columns in ([0, 1, 2], [2, 0])}
    starts = {name: fit.centres for name, fit in fits.items()}
    seg.fit_together(points, ["a", "b", "c"], list(fits.values()), tolerance=0)
    rows = seg.label_together(points, ["a", "b", "c"], fits).toPandas()
    for name, fit in fits.items():
        seen, centres = x[:, fit.columns], starts[name]
        for _ in range(300):
            labels = ((seen[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([seen[labels == c].mean(axis=0) for c in range(len(centres))])
        assert np.allclose(fit.centres, centres)
        assert fit.cost == pytest.approx(((seen - centres[labels]) ** 2).sum())
        assert (rows.set_index("msno").loc[[f"u{i}" for i in range(300)], name] == labels).all()
