"""Segmentation jobs: clipping and scaling the clustering features, k-means
segments, cluster quality and principal components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.operators import members
from retentio.operators import segmentation as seg
from retentio.operators.cohorts import NO_PAYMENT, attach_segment_names
from retentio.operators.matrix import CLUSTERING_FEATURES
from retentio.operators.sampling import uniform_sample
from retentio.plans.features import feature_matrix
from retentio.plans.inputs import cohort_scores, delivery, raw, state_root, store
from retentio.session import ensure_checkpoint_dir
from retentio.sources.schemas import SUBSCRIBER_TABLES
from retentio.sources.sinks import latest_version, materialize, read_table

FEATURES = list(CLUSTERING_FEATURES)
N_SEGMENTS = 8
SEGMENT_COLUMNS = ("msno", "is_churn", "segment", "segment_name")
SILHOUETTE_SAMPLE = 10_000


def clustered_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-matrix rows of users with payments (the clustered population),
    stored (``clustered_matrix``) because fitting reads them more than once."""
    return store(spark, data_dir, feature_matrix(spark, data_dir).where(F.col("has_no_transactions") == 0).select(
        "msno", "is_churn", *FEATURES), "clustered_matrix")


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st/99th percentile bounds per clustering feature and the values each clips."""
    df = clustered_matrix(spark, data_dir)
    return seg.clip_counts(df, seg.winsor_bounds(df, FEATURES))


def approx_winsorize_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate clip bounds from quantile sketches, for very large inputs."""
    return seg.approx_winsor_bounds(clustered_matrix(spark, data_dir), FEATURES)


def fitted_scaler(spark: SparkSession, data_dir: str):
    df = clustered_matrix(spark, data_dir)
    return df, seg.fit_scaler(df, FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the scaler statistics (``scaler_stats``) and the scaled matrix
    (``scaled_features``); returns the statistics."""
    df, stats = fitted_scaler(spark, data_dir)
    store(spark, data_dir, seg.apply_scaler(df, stats), "scaled_features")
    return store(spark, data_dir, stats.to_frame(spark), "scaler_stats")


def scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled clustering features of the clustered users (not stored)."""
    df, stats = fitted_scaler(spark, data_dir)
    return seg.apply_scaler(df, stats)


def _with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_points(spark, data_dir).join(cohort_scores(spark, data_dir).select("msno", "segment"), "msno")


def cluster_separation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia, Davies-Bouldin and Calinski-Harabasz of the cohort segments in scaled space."""
    m = seg.separation_metrics(_with_cohort(spark, data_dir), FEATURES)
    return spark.createDataFrame(
        [(m["n_points"], m["n_clusters"], m["inertia"], m["davies_bouldin"], m["calinski_harabasz"])],
        "n_points bigint, n_clusters bigint, inertia double, davies_bouldin double, calinski_harabasz double",
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Euclidean silhouette of the cohort segments over every clustered user."""
    return seg.silhouette(_with_cohort(spark, data_dir), FEATURES)


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the cohort segments on a 10,000-user uniform sample."""
    pts = _with_cohort(spark, data_dir)
    return seg.silhouette(uniform_sample(pts, SILHOUETTE_SAMPLE), FEATURES)


def user_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each clustered user fits their cohort segment; below 0 another one is nearer."""
    points = store(spark, data_dir, _with_cohort(spark, data_dir), "cohort_points")
    return seg.user_silhouettes(points, FEATURES).select("msno", "segment", "silhouette")


def _pca(spark: SparkSession, data_dir: str):
    pts = store(spark, data_dir, scaled_points(spark, data_dir), "scaled_points")
    comps, ratios, means = seg.principal_components(pts, FEATURES)
    return pts, comps, ratios, means


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clustered user on the two leading principal components."""
    pts, comps, _, means = _pca(spark, data_dir)
    return seg.project(pts, FEATURES, comps, means)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the two leading components with explained shares and ranks."""
    _, comps, ratios, _ = _pca(spark, data_dir)
    return seg.loadings_table(spark, FEATURES, comps, ratios)


def segment_subscribers(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> DataFrame:
    """Cluster users into eight behavioural segments; users without payments get
    segment 8. Stores the scaler statistics, the centres and the segmented matrix.
    ``matrix`` is a stored feature matrix to start from; by default it is built
    from the raw tables and stored first."""
    ensure_checkpoint_dir(spark)
    if matrix is None:
        matrix = store(spark, data_dir, feature_matrix(spark, data_dir), "feature_matrix_for_segments")
    clustered = matrix.where(F.col("has_no_transactions") == 0)
    stats = seg.fit_scaler(clustered, FEATURES)
    store(spark, data_dir, stats.to_frame(spark), "segment_scaler_stats")
    scaled = seg.apply_scaler(clustered, stats).checkpoint()
    labelled, centres = seg.kmeans_segments(scaled, FEATURES, k=N_SEGMENTS)
    store(spark, data_dir, spark.createDataFrame(
        [(i, f, float(c[j])) for i, c in enumerate(centres) for j, f in enumerate(FEATURES)],
        "segment int, feature string, centre double"), "segment_centres")
    held_out = matrix.where(F.col("has_no_transactions") == 1).select("msno", F.lit(NO_PAYMENT).alias("segment"))
    segments = labelled.select("msno", F.col("segment").cast("int")).unionByName(held_out)
    named = attach_segment_names(matrix.join(segments, "msno"), raw(spark, data_dir, "segment_names"))
    return store(spark, data_dir, named, _segments_name(spark, data_dir)).select(*SEGMENT_COLUMNS)


def _segments_name(spark: SparkSession, data_dir: str) -> str:
    return f"segmented_matrix/{delivery(spark, data_dir, *SUBSCRIBER_TABLES)}"


def fitted_segments(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> DataFrame:
    """The segments that :func:`segment_subscribers` stored for the present tables; it runs first
    when they have none, from ``matrix`` if given."""
    stored = state_root(spark, _segments_name(spark, data_dir), data_dir)
    if latest_version(spark, stored) is None:
        return segment_subscribers(spark, data_dir, matrix)
    return read_table(spark, stored).select(*SEGMENT_COLUMNS)


def stored_segmentation(spark: SparkSession, data_dir: str,
                        matrix: DataFrame | None = None) -> tuple[seg.ScalerStats, list[list[float]]]:
    """Scaler statistics and segment centres as :func:`segment_subscribers` stored them last;
    it runs first when there are none, from ``matrix`` if given."""
    stats_root, centres_root = (state_root(spark, name, data_dir) for name in ("segment_scaler_stats", "segment_centres"))
    if latest_version(spark, stats_root) is None or latest_version(spark, centres_root) is None:
        segment_subscribers(spark, data_dir, matrix)
    stats = seg.ScalerStats.from_frame(read_table(spark, stats_root))
    stats.features = FEATURES
    # One row per segment and feature.
    centres = {(r["segment"], r["feature"]): r["centre"] for r in read_table(spark, centres_root).collect()}
    return stats, [[centres[s, f] for f in FEATURES] for s in sorted({s for s, _ in centres})]


#: Candidate feature sets of the cluster-count sweep: behavioural core, core plus
#: the five flags (the chosen set), core plus demographics, and all of them.
FLAG_FEATURES = ["has_no_demographics", "has_no_logs", "no_recent_tx_flag", "no_recent_log_flag", "inactive_payer"]
CORE_FEATURES = [f for f in CLUSTERING_FEATURES if f not in FLAG_FEATURES]
DEMOGRAPHIC_FEATURES = list(members.FEATURE_COLUMNS)
CANDIDATE_SETS = {
    "core": CORE_FEATURES,
    "core_flags": CORE_FEATURES + FLAG_FEATURES,
    "core_demographics": CORE_FEATURES + DEMOGRAPHIC_FEATURES,
    "all": CORE_FEATURES + FLAG_FEATURES + DEMOGRAPHIC_FEATURES,
}
#: Users among whom the starting centres are drawn; every user takes part in every fit.
STARTING_USERS = 10_000


def select_cluster_count(spark: SparkSession, data_dir: str, ks=range(3, 16), n_init: int = 10) -> DataFrame:
    """Score k-means clusterings for k in 3..15 over the four candidate feature sets.

    Every fit sees all clustered users and the best of ten starts counts. All fits share each
    pass over the scaled users. Silhouette, whose cost is quadratic, uses a 10,000-user uniform
    sample. Returns one row per set and k with inertia, silhouette, Davies-Bouldin and
    Calinski-Harabasz, and which k each metric prefers per set (the smaller k on ties).
    """
    features = CANDIDATE_SETS["all"]
    matrix = materialize(feature_matrix(spark, data_dir).where(F.col("has_no_transactions") == 0).select("msno", *features),
                         "sweep-users")
    points = materialize(seg.apply_scaler(matrix, seg.fit_scaler(matrix, features)), "sweep-points")
    fraction = min(1.0, STARTING_USERS / max(points.count(), 1))
    starting = points.select(*features).sample(fraction, seed=42).limit(2 * STARTING_USERS).toPandas().to_numpy()

    fits = {}
    for name, columns in CANDIDATE_SETS.items():
        places = [features.index(f) for f in columns]
        for k in ks:
            fits[name, k] = [seg.KMeansFit(places, seg.spread_centres(starting[:, places], k, np.random.default_rng(42 + i)))
                             for i in range(n_init)]
    seg.fit_together(points, features, [fit for starts in fits.values() for fit in starts])
    best_fits = {f"{name}_{k}": min(starts, key=lambda fit: fit.cost) for (name, k), starts in fits.items()}
    labelled = materialize(seg.label_together(points, features, best_fits), "sweep-labels")
    sampled = materialize(uniform_sample(labelled, SILHOUETTE_SAMPLE), "sweep-silhouette-users")

    rows = []
    for name, columns in CANDIDATE_SETS.items():
        labels = [f"{name}_{k}" for k in ks]
        # One pass over the point pairs scores every k of this feature set.
        silhouettes = {r["labelling"]: r["silhouette"] for r in
                       seg.silhouettes(sampled, columns, labels).where(F.col("segment").isNull()).collect()}
        metrics = seg.separation_metrics_multi(labelled, columns, labels)
        for k, label in zip(ks, labels):
            m = metrics[label]
            rows.append((name, k, len(columns), m["inertia"], silhouettes.get(label), m["davies_bouldin"],
                         m["calinski_harabasz"]))
    df = spark.createDataFrame(rows, "feature_set string, k int, n_features int, inertia double, silhouette double, "
                                     "davies_bouldin double, calinski_harabasz double")
    by = Window.partitionBy("feature_set")
    best = {
        "best_silhouette": Window.partitionBy("feature_set").orderBy(F.col("silhouette").desc_nulls_last(), "k"),
        "best_davies_bouldin": Window.partitionBy("feature_set").orderBy(F.col("davies_bouldin").asc_nulls_last(), "k"),
        "best_calinski_harabasz": Window.partitionBy("feature_set").orderBy(F.col("calinski_harabasz").desc_nulls_last(), "k"),
    }
    out = df.withColumns({n: F.row_number().over(w) == 1 for n, w in best.items()})
    return out.withColumn("n_candidates", F.count(F.lit(1)).over(by))
