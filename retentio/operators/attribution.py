"""Per-user feature attributions of a boosted-tree churn score (TreeSHAP).

For a tree, the expected output given a feature subset S follows the user's
values on S and splits the rest by training cover ("path-dependent" tree
expectation). Per leaf this is ``v * prod_j (o_j if j in S else z_j)`` over the
distinct features j on the leaf's path, with ``o_j`` 1 when the user satisfies
every split on j along the path and ``z_j`` the product of cover fractions of
those splits. The Shapley value of such a product is exact and cheap:

    phi_i += v (o_i - z_i) sum_s w(s, p) e_s,   w(s, p) = s! (p - 1 - s)! / p!

where ``e_s`` is the coefficient of ``t^s`` in ``prod_{j != i} (z_j + o_j t)``.
All ``o_j`` are 0 or 1, so a leaf with ``p`` features knows at most ``2^p`` different
results. They are worked out once per leaf; each user only looks theirs up, in
batches with NumPy inside ``mapInPandas``. The trees (bounded by rounds x 2^depth
nodes) travel with the task, the users stay partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def tree_leaves(nodes: pd.DataFrame) -> list[tuple]:
    """Leaves of one tree as (value, features, z, conditions); conditions are per
    distinct feature a list of (threshold, goes_left)."""
    by_id = nodes.set_index("id")
    out = []

    def walk(node_id: int, path: list):
        row = by_id.loc[node_id]
        left, right = int(row["leftChild"]), int(row["rightChild"])
        if left < 0:
            feats: dict[int, list] = {}
            zs: dict[int, float] = {}
            for f, thr, goes_left, frac in path:
                feats.setdefault(f, []).append((thr, goes_left))
                zs[f] = zs.get(f, 1.0) * frac
            order = sorted(feats)
            out.append((float(row["prediction"]), order, np.array([zs[f] for f in order]), [feats[f] for f in order]))
            return
        f = int(row["featureIndex"])
        thr = float(row["threshold"])
        cover = float(row["rawCount"])
        lc, rc = float(by_id.loc[left, "rawCount"]), float(by_id.loc[right, "rawCount"])
        walk(left, path + [(f, thr, True, lc / cover)])
        walk(right, path + [(f, thr, False, rc / cover)])

    walk(int(nodes["id"].min()), [])
    return out


def model_trees(spark: SparkSession, model_path: str) -> list[tuple[float, list]]:
    """(weight, leaves) per tree, read from the stored model's node table. The table
    size is fixed by the number of rounds and the depth, not by the data."""
    data = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    ).toPandas()
    weights = spark.read.parquet(f"{model_path}/treesMetadata").select(
        F.col("_1").cast("int").alias("treeID"), F.col("_3").alias("weight")).toPandas()
    wmap = dict(zip(weights["treeID"], weights["weight"]))
    return [(float(wmap[t]), tree_leaves(g)) for t, g in data.groupby("treeID")]


def _weights(p: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(p - 1 - s) / math.factorial(p) for s in range(p)])


def leaf_contributions(value: float, z: np.ndarray) -> np.ndarray:
    """What each feature of a leaf contributes, for every pattern of satisfied features: row
    ``sum_j o_j 2^j``, one column per feature."""
    p = len(z)
    o = (np.arange(1 << p)[:, None] >> np.arange(p)) & 1
    w = _weights(p)
    out = np.empty((1 << p, p))
    for i in range(p):
        coeffs = np.zeros((1 << p, p))
        coeffs[:, 0] = 1.0
        for j in range(p):
            if j != i:
                shifted = coeffs[:, :-1] * o[:, j:j + 1]
                coeffs *= z[j]
                coeffs[:, 1:] += shifted
        out[:, i] = value * (o[:, i] - z[i]) * (coeffs @ w)
    return out


def contribution_tables(trees: list[tuple[float, list]], scale: float = 2.0) -> list[tuple]:
    """Features, conditions and :func:`leaf_contributions` of every leaf, on the log-odds scale."""
    return [(feats, conds, leaf_contributions(scale * weight * value, z))
            for weight, leaves in trees for value, feats, z, conds in leaves if feats]


def shap_batch(x: np.ndarray, tables: list[tuple]) -> np.ndarray:
    """Attributions (rows x features) of a batch of users."""
    phi = np.zeros(x.shape[::-1])
    columns = np.ascontiguousarray(x.T)
    for feats, conds, table in tables:
        pattern = np.zeros(len(x), np.intp)
        for k, f in enumerate(feats):
            met = None
            for threshold, goes_left in conds[k]:
                side = columns[f] <= threshold if goes_left else columns[f] > threshold
                met = side if met is None else met & side
            pattern |= met.astype(np.intp) << k
        for k, f in enumerate(feats):
            phi[f] += table[:, k][pattern]
    return phi.T


def attributions(scored: DataFrame, features: list[str], trees: list[tuple[float, list]], key: str = "msno") -> DataFrame:
    """One row per user and feature: the feature's value and its additive share of
    the user's churn log-odds. Rows are processed in Arrow batches per partition."""
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = contribution_tables(trees)
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            phi = shap_batch(x, tables)
            n, d = x.shape
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), d),
                "feature": np.tile(np.array(feats, dtype=object), n),
                "value": x.reshape(-1),
                "contribution": phi.reshape(-1),
            })

    cols = scored.select(key, *[F.col(f).cast("double").alias(f) for f in feats])
    return cols.mapInPandas(run, f"{key} string, feature string, value double, contribution double")


def base_value(trees: list[tuple[float, list]], scale: float = 2.0) -> float:
    """Cover-weighted expected log-odds: the attribution of the empty feature set."""
    return sum(scale * w * value * float(np.prod(z)) for w, leaves in trees for value, _, z, _ in leaves)


def attribution_summary(attr: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, the direction of its effect (sign of
    the value-contribution covariance, 0 when either is constant) and its rank."""
    agg = attr.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.covar_pop("value", "contribution").alias("_cov"),
        F.stddev_pop("value").alias("_sv"), F.stddev_pop("contribution").alias("_sc"),
    )
    direction = F.when((F.col("_sv") == 0) | (F.col("_sc") == 0), F.lit(0)).otherwise(F.signum("_cov").cast("int"))
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return agg.select("feature", "mean_abs_contribution", direction.alias("direction"),
                      F.row_number().over(w).alias("rank"))
