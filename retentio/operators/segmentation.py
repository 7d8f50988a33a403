"""Behavioural segmentation: clipping, scaling, k-means and cluster quality.

Fitted statistics (clip bounds, means, deviations, centres) are small — one
value per feature or per cluster and feature — so, as with MLlib models, they
are brought to the driver and applied to the rows as literal expressions. User
rows themselves never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.numeric import clip
from retentio.operators.quantiles import exact_quantiles, long_features

LOWER_Q = 0.01
UPPER_Q = 0.99


# ---------------------------------------------------------------- clipping

def winsor_bounds(df: DataFrame, features: list[str], lower: float = LOWER_Q, upper: float = UPPER_Q) -> dict[str, tuple]:
    """Exact per-feature quantile bounds (linear interpolation at position (n - 1) q,
    NULLs skipped). Features are unpivoted and ranked by the distributed exact
    quantile; only the 2 x features bounds reach the driver."""
    q = exact_quantiles(long_features(df, features), "value", [lower, upper], ("feature",)).collect()
    got = {(r["feature"], r["prob"]): r["quantile"] for r in q}
    return {f: (got.get((f, lower)), got.get((f, upper))) for f in features}


def approx_winsor_bounds(df: DataFrame, features: list[str], lower: float = LOWER_Q, upper: float = UPPER_Q,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate bounds from mergeable quantile sketches: each bound is a value of the
    column whose rank is within ``n / accuracy`` of the exact rank; memory per
    feature is bounded by ``accuracy``, not by the number of distinct values."""
    wide = df.agg(*[F.percentile_approx(F.col(f).cast("double"), [lower, upper], accuracy).alias(f) for f in features])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f)[0].alias("lower_bound"), F.col(f)[1].alias("upper_bound"))
        for f in features
    ])).alias("r")
    return wide.select(rows).select("r.*")


def clip_counts(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Bounds with the number of values strictly below and above them, per feature."""
    aggs = []
    for f, (lo, hi) in bounds.items():
        c = F.col(f).cast("double")
        aggs.append(F.count_if(c < F.lit(lo)).alias(f"lo__{f}") if lo is not None else F.lit(0).alias(f"lo__{f}"))
        aggs.append(F.count_if(c > F.lit(hi)).alias(f"hi__{f}") if hi is not None else F.lit(0).alias(f"hi__{f}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("feature"), F.lit(lo).cast("double").alias("lower_bound"),
            F.lit(hi).cast("double").alias("upper_bound"),
            F.col(f"lo__{f}").cast("bigint").alias("n_clipped_low"),
            F.col(f"hi__{f}").cast("bigint").alias("n_clipped_high"),
        ) for f, (lo, hi) in bounds.items()
    ])).alias("r")
    return wide.select(rows).select("r.*")


# ---------------------------------------------------------------- scaling

@dataclass
class ScalerStats:
    """Clip bounds, means and population deviations of the scaled features."""

    features: list[str]
    lower: dict[str, float]
    upper: dict[str, float]
    mean: dict[str, float]
    std: dict[str, float]

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, self.lower[f], self.upper[f], self.mean[f], self.std[f]) for f in self.features]
        return spark.createDataFrame(rows, "feature string, lower_bound double, upper_bound double, mean double, std double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "ScalerStats":
        rows = df.collect()
        feats = [r["feature"] for r in rows]
        return cls(feats, {r["feature"]: r["lower_bound"] for r in rows}, {r["feature"]: r["upper_bound"] for r in rows},
                   {r["feature"]: r["mean"] for r in rows}, {r["feature"]: r["std"] for r in rows})


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    """Fit clip bounds, then the mean and population deviation of the clipped values."""
    bounds = winsor_bounds(df, features)
    clipped = [clip(F.col(f).cast("double"), bounds[f][0], bounds[f][1]).alias(f) for f in features]
    row = df.select(*clipped).agg(
        *[F.avg(f).alias(f"m__{f}") for f in features], *[F.stddev_pop(f).alias(f"s__{f}") for f in features]
    ).first()
    return ScalerStats(list(features), {f: bounds[f][0] for f in features}, {f: bounds[f][1] for f in features},
                       {f: row[f"m__{f}"] for f in features}, {f: row[f"s__{f}"] for f in features})


def scaled_columns(stats: ScalerStats) -> list:
    """``(clip(x) - mean) / std`` per feature, 0 where the deviation is 0."""
    out = []
    for f in stats.features:
        c = clip(F.col(f).cast("double"), stats.lower[f], stats.upper[f])
        std = stats.std[f]
        if std is None or std == 0:
            out.append(F.lit(0.0).alias(f))
        else:
            out.append(((c - F.lit(stats.mean[f])) / F.lit(std)).alias(f))
    return out


def apply_scaler(df: DataFrame, stats: ScalerStats, keep: tuple[str, ...] = ("msno",)) -> DataFrame:
    """Scale rows with fitted statistics; nothing is refitted."""
    return df.select(*keep, *scaled_columns(stats))


# ---------------------------------------------------------------- k-means

def _sq_dist(features: list[str], centre: list[float]):
    total = None
    for f, c in zip(features, centre):
        term = (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def assign_nearest(df: DataFrame, features: list[str], centres: list[list[float]], out: str = "segment") -> DataFrame:
    """Add the index of the nearest centre (squared Euclidean), ties to the lower index.

    Each distance is its own column and the arg-min compares columns with
    ``least``, so the expression grows linearly with the number of centres."""
    names = [f"_d{i}" for i in range(len(centres))]
    with_d = df.withColumns({n: _sq_dist(features, c) for n, c in zip(names, centres)})
    nearest = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    with_m = with_d.withColumn("_dmin", nearest)
    choice = None
    for i, n in enumerate(names):
        choice = F.when(F.col(n) == F.col("_dmin"), F.lit(i)) if choice is None else choice.when(F.col(n) == F.col("_dmin"), F.lit(i))
    return with_m.withColumn(out, choice).drop(*names, "_dmin")


def _cluster_means(assigned: DataFrame, features: list[str], label: str, key: str) -> pd.DataFrame:
    return assigned.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), F.min(key).alias("_first"), *[F.avg(f).alias(f) for f in features]
    ).toPandas()


def kmeans_segments(points: DataFrame, features: list[str], k: int = 8, n_init: int = 10, seed: int = 42,
                    max_iter: int = 300, key: str = "msno") -> tuple[DataFrame, list[list[float]]]:
    """Cluster scaled points into ``k`` segments numbered by descending size.

    MLlib k-means is run from ``n_init`` seeds (to its default tolerance) and the
    lowest-cost fit kept. Its centres are then refined by Lloyd steps over the
    DataFrame until every point's
    segment is the one whose member mean is nearest (ties to the lower id) with
    segments numbered by size, larger first, equal sizes by their smallest key.
    Returns the points with a ``segment`` column and the final centres.
    """
    base = points.select(key, *features).persist()
    # Not persisted itself: MLlib then keeps the vectors in blocks for as long as a fit runs. It would
    # otherwise decode every vector anew in every iteration.
    assembled = VectorAssembler(inputCols=features, outputCol="_vec").transform(base).select("_vec")

    def fit(start: int):
        model = KMeans(k=k, seed=seed + start, maxIter=max_iter, featuresCol="_vec").fit(assembled)
        return model.summary.trainingCost, start, [list(map(float, c)) for c in model.clusterCenters()]

    # The starts are independent Spark jobs; submitting them from threads lets the
    # scheduler run them side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=max(1, min(n_init, 8))) as pool:
        fits = list(pool.map(fit, range(n_init)))
    centres = min(fits, key=lambda f: (f[0], f[1]))[2]
    previous = None
    while True:
        assigned = assign_nearest(base, features, centres)
        stats = _cluster_means(assigned, features, "segment", key)
        if len(stats) < k <= base.select(*features).distinct().limit(k).count():
            # An empty cluster starts again at the point farthest from its centre.
            kept = [centres[i] for i in sorted(stats["segment"])]
            far = F.least(*[_sq_dist(features, c) for c in kept]) if len(kept) > 1 else _sq_dist(features, kept[0])
            worst = base.orderBy(far.desc(), key).first()
            centres = kept + [[float(worst[f]) for f in features]]
            continue
        stats = stats.sort_values(["_n", "_first"], ascending=[False, True]).reset_index(drop=True)
        new_centres = [[float(stats.loc[i, f]) for f in features] for i in range(len(stats))]
        # The same segments with the same members have the same sizes and means.
        if previous is not None and np.allclose(np.array(new_centres), previous, rtol=0, atol=1e-12):
            centres = new_centres
            break
        centres, previous = new_centres, np.array(new_centres)
    base.unpersist()
    return assign_nearest(base, features, centres).select(key, "segment"), centres


@dataclass
class KMeansFit:
    """One k-means clustering in the making: the features it sees (as positions), its centres
    and the sum of squared distances to them."""

    columns: list[int]
    centres: np.ndarray
    cost: float = math.inf


def _doubles(points: DataFrame, features: list[str]) -> DataFrame:
    return points.select(*[F.col(f).cast("double").alias(f) for f in features])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    squares = (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)
    return np.maximum(squares, 0)


def spread_centres(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` starting centres among ``rows``, each drawn in proportion to its squared distance
    from the ones before (k-means++)."""
    centres = rows[[rng.integers(len(rows))]]
    while len(centres) < k:
        weight = _distances(rows, centres).min(axis=1)
        total = weight.sum()
        chosen = rng.choice(len(rows), p=weight / total) if total > 0 else rng.integers(len(rows))
        centres = np.vstack([centres, rows[chosen]])
    return centres


def cluster_sums(x: np.ndarray, columns: list[int], centres: list[np.ndarray]) -> np.ndarray:
    """Members, squared distances and summed rows of ``x`` per cluster of several clusterings, one
    below the other. Each row belongs to its nearest centre by ``columns``, ties to the first."""
    every = np.vstack(centres)
    starts = np.cumsum([0, *(len(c) for c in centres)])
    seen, ones = x[:, columns], np.ones((len(x), 1))
    distance = np.hstack([-2 * every, (every ** 2).sum(axis=1, keepdims=True), np.ones((len(every), 1))]) @ np.hstack(
        [seen, ones, (seen ** 2).sum(axis=1, keepdims=True)]).T
    np.maximum(distance, 0, out=distance)
    member = np.empty_like(distance)
    for start, end in zip(starts, starts[1:]):
        np.equal(distance[start:end], distance[start:end].min(axis=0), out=member[start:end])
    if member.sum() != len(centres) * len(x):
        for start, end in zip(starts, starts[1:]):
            member[start:end] = np.eye(end - start)[:, distance[start:end].argmin(axis=0)]
    return np.column_stack([member.sum(axis=1), np.einsum("ij,ij->i", member, distance), member @ x])


def fit_together(points: DataFrame, features: list[str], fits: list[KMeansFit], tolerance: float = 1e-4,
                 max_iter: int = 300) -> None:
    """Run Lloyd's k-means for many starts at once, in place.

    Every step reads ``points`` once for all fits that still move, whatever their number; a
    task returns only sums per fit and cluster. A fit is done when no centre moves farther
    than ``tolerance``. A cluster without points keeps its centre.
    """
    rows = _doubles(points, features)
    names = [f"s{i}" for i in range(len(features))]
    schema = "fit int, cluster int, n double, cost double, " + ", ".join(f"{name} double" for name in names)
    moving = list(range(len(fits)))
    for _ in range(max_iter):
        if not moving:
            break
        # Fits that see the same features share one product per block of users.
        alike = {}
        for i in moving:
            alike.setdefault(tuple(fits[i].columns), []).append(i)
        state = [(list(columns), group, [fits[i].centres for i in group]) for columns, group in alike.items()]

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((sum(map(len, centres)), 2 + len(names))) for _, _, centres in state]
            for batch in batches:
                x = _matrix(batch)
                for at in range(0, len(x), 256):
                    for (columns, _, centres), total in zip(state, totals):
                        total += cluster_sums(x[at:at + 256], columns, centres)
            sums = {}
            for (_, group, centres), total in zip(state, totals):
                parts = np.split(total, np.cumsum([len(c) for c in centres])[:-1])
                sums |= {i: np.hstack([np.zeros((len(part), 2)), part]) for i, part in zip(group, parts)}
            for i, total in sums.items():
                total[:, 0], total[:, 1] = i, np.arange(len(total))
            table = np.vstack(list(sums.values()))
            keys = [pa.array(table[:, c].astype(np.int32)) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, table[:, 2:].T)], ["fit", "cluster", "n", "cost", *names])

        # One row per fit and cluster reaches the driver.
        totals = rows.mapInArrow(step, schema).groupBy("fit", "cluster").agg(
            *[F.sum(name).alias(name) for name in ("n", "cost", *names)]).orderBy("fit", "cluster").toPandas()
        still = []
        for i, total in totals.groupby("fit"):
            fit, n = fits[i], total["n"].to_numpy()[:, None]
            means = total[names].to_numpy()[:, fit.columns] / np.maximum(n, 1)
            centres = np.where(n > 0, means, fit.centres)
            if np.sqrt(((centres - fit.centres) ** 2).sum(axis=1)).max() > tolerance:
                still.append(i)
            fit.centres, fit.cost = centres, float(total["cost"].sum())
        moving = still


def label_together(points: DataFrame, features: list[str], fits: dict[str, KMeansFit], key: str = "msno") -> DataFrame:
    """``points`` with one column per named fit: the number of the nearest centre."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.select(features))
            labels = [pa.array(_distances(x[:, fit.columns], fit.centres).argmin(axis=1).astype(np.int32)) for fit in fits.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *labels], [*batch.schema.names, *fits])

    rows = points.select(key, *[F.col(f).cast("double").alias(f) for f in features])
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(label, schema + "".join(f", `{name}` int" for name in fits))


# ---------------------------------------------------------------- cluster quality

def cluster_stats(points: DataFrame, features: list[str], label: str = "segment") -> pd.DataFrame:
    """Per-cluster size and mean vector (a table of clusters x features)."""
    return points.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(f)).alias(f) for f in features]).toPandas()


def separation_metrics_multi(points: DataFrame, features: list[str], label_cols: list[str]) -> dict[str, dict]:
    """Inertia, Davies-Bouldin and Calinski-Harabasz of several labellings of the
    same points, in two passes over them whatever the number of labellings.

    Each point is paired with each labelling; one aggregation gives every
    cluster's size and mean, and a second, joined to those means (one row per
    labelling and cluster, a bounded broadcast), gives each cluster's sums of
    squared and plain distances to its own mean. The final combination works on
    the small clusters x clusters statistics."""
    long = points.select(*[F.col(f).cast("double").alias(f) for f in features], F.explode(F.array(*[
        F.struct(F.lit(c).alias("_labelling"), F.col(c).cast("int").alias("_lab")) for c in label_cols
    ])).alias("_l")).select("_l.*", *features)
    stats = long.groupBy("_labelling", "_lab").agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f"_c_{f}") for f in features])
    sq = None
    for f in features:
        term = (F.col(f) - F.col(f"_c_{f}")) * (F.col(f) - F.col(f"_c_{f}"))
        sq = term if sq is None else sq + term
    per = long.join(F.broadcast(stats), ["_labelling", "_lab"]).select("_labelling", "_lab", sq.alias("_sq")) \
        .groupBy("_labelling", "_lab").agg(F.sum("_sq").alias("_w"), F.avg(F.sqrt("_sq")).alias("_s"))
    centres = stats.toPandas()
    spread = per.toPandas()
    out = {}
    for name in label_cols:
        st = centres[centres["_labelling"] == name].sort_values("_lab").reset_index(drop=True)
        sp = spread[spread["_labelling"] == name].set_index("_lab")
        k = len(st)
        if k == 0:
            out[name] = {"n_points": 0, "n_clusters": 0, "inertia": None, "davies_bouldin": None, "calinski_harabasz": None}
            continue
        c = st[[f"_c_{f}" for f in features]].to_numpy(dtype=float)
        sizes = st["_n"].to_numpy(dtype=float)
        w_g = np.array([float(sp.loc[lab, "_w"]) for lab in st["_lab"]])
        s_g = np.array([float(sp.loc[lab, "_s"]) for lab in st["_lab"]])
        n, inertia = float(sizes.sum()), float(w_g.sum())
        if k < 2:
            out[name] = {"n_points": int(n), "n_clusters": k, "inertia": inertia, "davies_bouldin": None,
                         "calinski_harabasz": None}
            continue
        d = np.sqrt(((c[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = (s_g[:, None] + s_g[None, :]) / d
        np.fill_diagonal(ratio, -np.inf)
        ratio[np.isnan(ratio)] = 0.0
        overall = (c * sizes[:, None]).sum(axis=0) / n
        between = float((sizes * ((c - overall) ** 2).sum(axis=1)).sum())
        out[name] = {
            "n_points": int(n), "n_clusters": k, "inertia": inertia,
            "davies_bouldin": float(np.max(ratio, axis=1).mean()),
            "calinski_harabasz": 1.0 if inertia == 0 else (between / (k - 1)) / (inertia / (n - k)),
        }
    return out


def separation_metrics(points: DataFrame, features: list[str], label: str = "segment") -> dict:
    """Inertia, Davies-Bouldin and Calinski-Harabasz of one labelling; see
    :func:`separation_metrics_multi`."""
    return separation_metrics_multi(points, features, [label])[label]


#: Blocks of points into which the exact silhouette cuts a table before the blocks grow, and the
#: points that a block then holds at most.
MOST_SMALL_BLOCKS = 24
LARGEST_BLOCK = 131_072


def distance_sums(a: np.ndarray, b: np.ndarray, a_member: np.ndarray, b_member: np.ndarray, same: np.ndarray | None = None,
                  rows: int = 128, columns: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Summed distances of every row of ``a`` to each cluster of ``b``, and of every row of ``b`` to
    each cluster of ``a``; a member matrix has one column of 0 and 1 per cluster.

    With ``same``, both are the same points, and those of equal numbers in it are 0 apart. The
    distances are worked out in tiles that stay in the processor's cache.
    """
    centre = a.mean(axis=0) if len(a) else 0.0
    a, b = a - centre, b - centre
    ones = np.ones((len(a), 1)), np.ones((len(b), 1))
    left = np.hstack([-2.0 * a, (a * a).sum(axis=1, keepdims=True), ones[0]])
    right = np.hstack([b, ones[1], (b * b).sum(axis=1, keepdims=True)])
    to_b, to_a = np.zeros((len(a), b_member.shape[1])), np.zeros((len(b), a_member.shape[1]))
    space = np.empty(rows * columns)
    for j in range(0, len(b), columns):
        tile, members = np.ascontiguousarray(right[j:j + columns].T), b_member[j:j + columns]
        for i in range(0, len(a), rows):
            part = left[i:i + rows]
            d = np.matmul(part, tile, out=space[:len(part) * tile.shape[1]].reshape(len(part), -1))
            np.sqrt(np.maximum(d, 0.0, out=d), out=d)
            if same is not None:
                d[same[i:i + rows, None] == same[j:j + columns]] = 0.0
            to_b[i:i + rows] += d @ members
            if same is None:
                to_a[j:j + columns] += d.T @ a_member[i:i + rows]
    return to_b, to_b if same is not None else to_a


def silhouettes(points: DataFrame, features: list[str], label_cols: list[str], key: str = "msno",
                block_size: int = 2048) -> DataFrame:
    """Exact mean Euclidean silhouette of several labellings of the same points.

    The silhouette needs every point's mean distance to every cluster, a quadratic
    amount of arithmetic. Points are cut into hash blocks; each pair of blocks is one
    group, which computes the distances once for both sides and, for every labelling, emits
    one row per (point, cluster) with the distance sum — never the pairs themselves. Blocks
    hold about ``block_size`` points until there are ``MOST_SMALL_BLOCKS`` of them and grow
    from there to at most ``LARGEST_BLOCK`` points, since every point is sent once per block.

    Returns ``labelling, segment, n_points, silhouette``: one row per cluster and
    one with segment NULL for all points; NULL with fewer than two clusters.
    """
    points = points.select(key, *[F.col(c).cast("int").alias(c) for c in label_cols],
                           *[F.col(f).cast("double").alias(f) for f in features])
    n = points.count()
    n_blocks = max(1, math.ceil(n / LARGEST_BLOCK), min(MOST_SMALL_BLOCKS, math.ceil(n / block_size)))
    block, other = F.col("_blk"), F.col("_other")
    spread = points.select(
        key, F.array(*label_cols).alias("_labs"), F.array(*features).alias("_v"),
        F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int").alias("_blk")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select(
        key, "_labs", "_v", "_blk", (F.least(block, other) * n_blocks + F.greatest(block, other)).alias("_pair"))
    names = list(label_cols)

    def pair_sums(pair: tuple, rows: pa.Table) -> pa.Table:
        first, second = divmod(pair[0].as_py(), n_blocks)
        rows = rows.combine_chunks()
        side = rows["_blk"].to_numpy()
        x = rows["_v"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        labs = rows["_labs"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        # Equal keys lie in the same block.
        same = rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy() if first == second else None
        clusters = [(j, lab) for j in range(len(names)) for lab in np.unique(labs[:, j])]
        member = np.column_stack([labs[:, j] == lab for j, lab in clusters]).astype(float)
        left, right = np.flatnonzero(side == first), np.flatnonzero(side == second)
        sums, counts = np.zeros(member.shape), np.zeros(member.shape)
        sums[left], sums[right] = distance_sums(x[left], x[right], member[left], member[right], same)
        counts[left], counts[right] = member[right].sum(axis=0), member[left].sum(axis=0)
        if same is not None:
            repeats = np.zeros((same.max() + 1, len(clusters)))
            np.add.at(repeats, same, member)
            counts -= repeats[same]
        parts = [pa.table({key: rows[key], "labelling": pa.array([names[j]] * len(rows)), "_lab": labs[:, j],
                           "_olab": np.full(len(rows), lab, np.int32), "_sum": sums[:, c], "_cnt": counts[:, c].astype(np.int64)})
                 for c, (j, lab) in enumerate(clusters)]
        return pa.concat_tables(parts)

    key_type = points.schema[key].dataType.simpleString()
    partial = spread.repartition(n_blocks * (n_blocks + 1) // 2, "_pair").groupBy("_pair").applyInArrow(
        pair_sums, f"{key} {key_type}, labelling string, _lab int, _olab int, _sum double, _cnt long")
    per_cluster = partial.groupBy(key, "labelling", "_lab", "_olab").agg(
        F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    mean_d = F.try_divide(F.col("_sum"), F.col("_cnt").cast("double"))
    per_point = per_cluster.groupBy(key, "labelling", "_lab").agg(
        F.max(F.when(F.col("_olab") == F.col("_lab"), mean_d)).alias("_a"),
        F.max(F.when(F.col("_olab") == F.col("_lab"), F.col("_cnt"))).alias("_own"),
        F.min(F.when(F.col("_olab") != F.col("_lab"), mean_d)).alias("_b"),
    )
    a, b = F.coalesce(F.col("_a"), F.lit(0.0)), F.col("_b")
    s = (F.when(F.coalesce(F.col("_own"), F.lit(0)) == 0, F.lit(0.0))
         .when((a == 0) & (b == 0), F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    scored = per_point.select("labelling", F.col("_lab").alias("segment"), s.alias("_s"), b.isNull().alias("_single"))
    agg = scored.rollup("labelling", "segment").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("_s").alias("silhouette"),
        F.max(F.col("_single").cast("int")).alias("_one"), F.grouping("labelling").alias("_all"),
    ).where(F.col("_all") == 0)
    return agg.select(
        "labelling", "segment", "n_points",
        F.when(F.col("_one") == 1, F.lit(None).cast("double")).otherwise(F.col("silhouette")).alias("silhouette"),
    )


def silhouette(points: DataFrame, features: list[str], label: str = "segment", key: str = "msno",
               block_size: int = 2048) -> DataFrame:
    """Exact mean Euclidean silhouette per cluster and overall (segment NULL); see
    :func:`silhouettes`."""
    out = silhouettes(points, features, [label], key, block_size).drop("labelling")
    return out.withColumnRenamed("segment", label) if label != "segment" else out


def user_silhouettes(points: DataFrame, features: list[str], label: str = "segment", key: str = "msno",
                     sample_size: int = 4096) -> DataFrame:
    """How well each point fits its cluster: ``key``, ``label``, ``silhouette`` and ``standard_error``.

    Every point is scored, against about ``sample_size`` points of each cluster (all of them in
    clusters of up to that size, which gives the exact silhouette). The cost grows with the number
    of points instead of its square, and what is sent to each task with the number of clusters only.

    The mean *squared* distance to a whole cluster follows exactly from its mean and variance. How
    far the sample is off there corrects the mean distance, by the regression of distances on their
    squares. ``standard_error`` is estimated from what that leaves to chance.

    A point alone in its cluster gets 0; with fewer than two clusters every silhouette is null.
    """
    points = points.select(key, F.col(label).cast("int").alias(label), F.array(*[F.col(f).cast("double") for f in features]).alias("_v"))
    totals = points.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[
        stat for i in range(len(features)) for stat in (F.avg(F.col("_v")[i]).alias(f"m{i}"), F.var_pop(F.col("_v")[i]).alias(f"s{i}"))]).collect()
    schema = f"{key} {points.schema[key].dataType.simpleString()}, {label} int, silhouette double, standard_error double"
    if len(totals) < 2:
        return points.select(key, label, *(F.lit(None).cast("double").alias(c) for c in ("silhouette", "standard_error")))

    # A fixed hash of the key draws the sample, so that a task that runs again sees the same one.
    share = F.create_map(*[F.lit(x) for t in totals for x in (t[label], min(1.0, sample_size / t["n"]))])
    place = F.pmod(F.xxhash64(key, F.lit("silhouette")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = points.where(place < share[F.col(label)]).select(label, "_v").toPandas()
    clusters = []
    for t in totals:
        rows = drawn.loc[drawn[label] == t[label], "_v"]
        clusters.append((t[label], t["n"], np.array([t[f"m{i}"] for i in range(len(features))]),
                         sum(t[f"s{i}"] for i in range(len(features))), np.stack(rows.to_numpy())))
    summary = points.sparkSession.sparkContext.broadcast(clusters)

    def score(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({key: batch[key], label: batch[label], **_silhouettes_in_blocks(
                    np.stack(batch["_v"].to_numpy()), batch[label].to_numpy(), summary.value)})

    return points.mapInPandas(score, schema)


def _silhouettes_in_blocks(x: np.ndarray, labels: np.ndarray, clusters: list[tuple], rows: int = 16) -> dict[str, np.ndarray]:
    """As :func:`_silhouettes_of`, for few points at a time: their distances to a sample then stay in
    the processor's cache, which takes half the time of larger blocks."""
    parts = [_silhouettes_of(x[at:at + rows], labels[at:at + rows], clusters) for at in range(0, len(x), rows)]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _silhouettes_of(x: np.ndarray, labels: np.ndarray, clusters: list[tuple]) -> dict[str, np.ndarray]:
    """Silhouettes of the rows of ``x`` from the (label, size, mean, variance, sample) of each cluster."""
    own, own_error, alone = np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x), dtype=bool)
    other, other_error = np.full(len(x), np.inf), np.zeros(len(x))
    for name, n, mean, variance, sample in clusters:
        # Summed by feature, so that equal points are exactly 0 apart.
        squares, gap = np.zeros((len(x), len(sample))), np.empty((len(x), len(sample)))
        for column, values in enumerate(np.ascontiguousarray(sample.T)):
            np.subtract(x[:, column, None], values, out=gap)
            squares += np.square(gap, out=gap)
        distances = np.sqrt(squares)
        average, error = distances.mean(axis=1), np.zeros(len(x))
        if len(sample) < n:
            exact = ((x - mean) ** 2).sum(axis=1) + variance
            gaps = squares - squares.mean(axis=1, keepdims=True)
            slope = (gaps * distances).sum(axis=1) / np.maximum((gaps ** 2).sum(axis=1), 1e-18)
            average = np.maximum(average + slope * (exact - squares.mean(axis=1)), 0.0)
            average[average < 1e-8] = 0.0
            error = (distances - slope[:, None] * squares).std(axis=1) * np.sqrt((1 - len(sample) / n) / len(sample))
        mine = labels == name
        if n > 1:
            own[mine], own_error[mine] = (average * n / (n - 1))[mine], error[mine]
        alone[mine] = n == 1
        nearer = ~mine & (average < other)
        other[nearer], other_error[nearer] = average[nearer], error[nearer]
    widest = np.maximum(own, other)
    scale = np.where(widest > 0, widest, 1.0)
    silhouette = np.where(alone, 0.0, (other - own) / scale)
    ratio = np.minimum(own, other) / scale
    # The silhouette is one less the ratio of the two distances, or the reverse.
    error = np.hypot(np.where(own < other, own_error, other_error), ratio * np.where(own < other, other_error, own_error)) / scale
    return {"silhouette": silhouette, "standard_error": np.where(alone, 0.0, error)}


# ---------------------------------------------------------------- principal components

def principal_components(points: DataFrame, features: list[str], k: int = 2):
    """Leading principal components of the covariance (divisor n - 1) about the mean.

    Returns (components d x k, explained-variance ratios, feature means). Each
    component is signed so that its largest-magnitude loading is positive.
    """
    means_row = points.agg(*[F.avg(f).alias(f) for f in features]).first()
    means = np.array([float(means_row[f]) for f in features])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            centred = _matrix(batch) - means
            total += centred.T @ centred
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["i", "j", "value"])

    # One value per pair of features reaches the driver.
    sums = _doubles(points, features).mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).toPandas()
    scatter = np.zeros((len(means), len(means)))
    scatter[sums["i"], sums["j"]] = sums["value"]
    values, vectors = np.linalg.eigh(scatter)
    leading = np.argsort(-values, kind="stable")[:k]
    comps = vectors[:, leading]
    comps = comps * np.where(comps[np.abs(comps).argmax(axis=0), np.arange(comps.shape[1])] < 0, -1.0, 1.0)
    spread = float(values.sum())
    return comps, [max(float(v), 0.0) / spread if spread > 0 else 0.0 for v in values[leading]], means.tolist()


def project(points: DataFrame, features: list[str], comps: np.ndarray, means: list[float], key: str = "msno") -> DataFrame:
    """Centred points times each component, as columns ``pc1``, ``pc2``, ..."""
    cols = []
    for j in range(comps.shape[1]):
        total = None
        for i, f in enumerate(features):
            term = (F.col(f) - F.lit(means[i])) * F.lit(float(comps[i, j]))
            total = term if total is None else total + term
        cols.append(total.alias(f"pc{j + 1}"))
    return points.select(key, *cols)


def loadings_table(spark, features: list[str], comps: np.ndarray, ratios: list[float]) -> DataFrame:
    """One row per component and feature with the loading, the component's explained
    share and the feature's rank by loading both ways (ties by feature name)."""
    rows = [(j + 1, f, float(comps[i, j]), float(ratios[j])) for j in range(comps.shape[1]) for i, f in enumerate(features)]
    df = spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance_ratio double")
    desc = Window.partitionBy("component").orderBy(F.col("loading").desc(), F.col("feature").asc())
    asc = Window.partitionBy("component").orderBy(F.col("loading").asc(), F.col("feature").asc())
    return df.select("component", "feature", "loading", "explained_variance_ratio",
                     F.row_number().over(desc).alias("rank_desc"), F.row_number().over(asc).alias("rank_asc"))
