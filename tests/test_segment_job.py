"""End-to-end checks of the segmentation job on the small tables."""

import os

import numpy as np
from pyspark.sql import functions as F

from retentio.operators import segmentation as seg
from retentio.operators.matrix import CLUSTERING_FEATURES
from retentio.plans import features, segments
from retentio.plans.inputs import state_root
from retentio.sources.sinks import read_table


def test_segments_are_size_ordered_nearest_mean_clusters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = segments.segment_subscribers(spark, data_dir)
    matrix = features.feature_matrix(spark, data_dir)
    assert out.count() == matrix.count() == out.select("msno").distinct().count()
    held = {r["msno"] for r in matrix.where(F.col("has_no_transactions") == 1).select("msno").collect()}
    rows = out.collect()
    assert all(r["segment"] == 8 for r in rows if r["msno"] in held)
    clustered = [r for r in rows if r["msno"] not in held]
    assert {r["segment"] for r in clustered} == set(range(8))
    assert all(r["segment_name"] is not None for r in rows)
    # Recompute from the stored scaler: every user is nearest to its own segment's mean.
    stats = seg.ScalerStats.from_frame(read_table(spark, state_root(spark, "segment_scaler_stats", data_dir)))
    feats = list(CLUSTERING_FEATURES)
    stats.features = feats
    scaled = seg.apply_scaler(matrix.where(F.col("has_no_transactions") == 0), stats).toPandas().set_index("msno")
    labels = {r["msno"]: r["segment"] for r in clustered}
    x = scaled.loc[list(labels), feats].to_numpy()
    y = np.array([labels[m] for m in labels])
    sizes = np.bincount(y, minlength=8)
    assert list(sizes) == sorted(sizes, reverse=True)
    means = np.stack([x[y == g].mean(axis=0) for g in range(8)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(axis=1)
    assert (nearest == y).all()
