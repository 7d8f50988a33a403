"""Boosted-tree churn models: training with early stopping, scoring, storage and
per-feature gain, all on MLlib's gradient-boosted trees.

MLlib's classifier outputs ``p = 1 / (1 + exp(-2 F(x)))`` where ``F`` is the
weighted sum of tree outputs, so the log-odds of a user is ``2 F(x)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.operators.evaluation import auroc_of_counts

#: Boosting parameters shared by both churn models.
GBT_PARAMS = dict(stepSize=0.05, maxDepth=6, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=42)
PATIENCE = 20


@dataclass
class ChurnModel:
    """A fitted classifier with its feature list and the boosting rounds it uses."""

    name: str
    features: list[str]
    model: GBTClassificationModel
    n_rounds: int


def with_vector(df: DataFrame, features: list[str], out: str = "_vec") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(
        df.withColumns({f: F.col(f).cast("double") for f in features})
    )


def churn_probability(model: GBTClassificationModel, df: DataFrame, features: list[str], out: str = "prob") -> DataFrame:
    """Add the model's churn probability as a double column ``out``."""
    scored = model.setFeaturesCol("_vec").setProbabilityCol("_p").setPredictionCol("_pred").setRawPredictionCol("_raw") \
        .transform(with_vector(df, features))
    return scored.withColumn(out, vector_to_array("_p")[1]).drop("_vec", "_p", "_pred", "_raw")


def staged_score_counts(model: GBTClassificationModel, val_vec: DataFrame, label: str) -> DataFrame:
    """Users with (``pos``) and without (``neg``) the label per boosting round and score.

    The score after a round is the sum of the trees up to it. It rises with the probability, so
    it ranks users the same way. Scores are added up and counted within Arrow batches; a shuffle
    only sees the counts."""
    trees, weights = model.trees, model.treeWeights
    scored = val_vec
    for i, tree in enumerate(trees):
        scored = tree.setFeaturesCol("_vec").setPredictionCol(f"_t{i}").transform(scored)
    outputs = scored.select((F.col(label) == 1).alias("churned"), F.array(*(f"_t{i}" for i in range(len(trees)))).alias("outputs"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            churned = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            parts = batch.column(1).flatten().to_numpy().reshape(len(churned), -1) * np.array(weights)
            for number, score in enumerate(np.cumsum(parts, axis=1).T, start=1):
                values, place = np.unique(score, return_inverse=True)
                pos, n = np.bincount(place[churned], minlength=len(values)), np.bincount(place)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), number, np.int32)), pa.array(values), pa.array(pos), pa.array(n - pos)],
                    ["round", "score", "pos", "neg"])

    return outputs.mapInArrow(count, "round int, score double, pos long, neg long").groupBy("round", "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def staged_auroc(model: GBTClassificationModel, val_vec: DataFrame, label: str) -> dict[int, float]:
    """Validation AUROC after each boosting round."""
    counts = staged_score_counts(model, val_vec, label).persist()
    rounds = auroc_of_counts(counts, ("round",)).collect()
    counts.unpersist()
    return {row["round"]: row["auroc"] or 0.0 for row in rounds}


def best_round(curve: dict[int, float], patience: int = PATIENCE) -> tuple[int, bool]:
    """The best round and whether training would have stopped: stopping happens once
    ``patience`` rounds pass without a better score (the earliest best round wins)."""
    best_r, best_v = None, None
    for r in sorted(curve):
        v = curve[r]
        if best_v is None or v > best_v:
            best_r, best_v = r, v
        elif r - best_r >= patience:
            return best_r, True
    return best_r, False


def train_with_early_stopping(name: str, train: DataFrame, validation: DataFrame, features: list[str],
                              max_rounds: int, label: str = "is_churn", patience: int = PATIENCE,
                              first_chunk: int = 100, params: dict | None = None) -> ChurnModel:
    """Fit boosted trees, choosing the number of rounds by validation AUROC.

    A model with ``first_chunk`` rounds (doubled while no stop is found, up to
    ``max_rounds``) gives the staged validation AUROC; the round count is the
    best round under the patience rule. Later trees do not change earlier ones, so
    the model is cut to its first rounds instead of fitted again. Test rows are never read.
    """
    p = dict(GBT_PARAMS, **(params or {}))
    tr = with_vector(train, features).select(label, "_vec").persist()
    va = with_vector(validation, features).select(label, "_vec").persist()
    rounds = min(first_chunk, max_rounds)
    while True:
        probe = GBTClassifier(featuresCol="_vec", labelCol=label, maxIter=rounds, **p).fit(tr)
        chosen, stopped = best_round(staged_auroc(probe, va, label), patience)
        if stopped or rounds >= max_rounds:
            break
        rounds = min(rounds * 2, max_rounds)
    tr.unpersist()
    va.unpersist()
    return ChurnModel(name, list(features), first_rounds(probe, chosen), chosen)


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model that consists of the first ``rounds`` trees of ``model``."""
    context = SparkSession.active().sparkContext
    jvm, fitted = context._jvm, model._java_obj
    trees = context._gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(fitted.trees(), fitted.treeWeights())):
        if i < rounds:
            trees[i], weights[i] = tree, weight
    return GBTClassificationModel(
        jvm.org.apache.spark.ml.classification.GBTClassificationModel(fitted.uid(), trees, weights))


def save_model(model: ChurnModel, path: str) -> None:
    """Store the model (MLlib format), replacing an earlier copy."""
    model.model.write().overwrite().save(path)


def load_model(name: str, features: list[str], path: str) -> ChurnModel:
    m = GBTClassificationModel.load(path)
    return ChurnModel(name, list(features), m, m.getNumTrees)


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The stored model's nodes, one row per tree and node, with the tree weight."""
    data = spark.read.parquet(f"{model_path}/data")
    weights = spark.read.parquet(f"{model_path}/treesMetadata").select(
        F.col("_1").cast("int").alias("treeID"), F.col("_3").alias("weight"))
    return data.select("treeID", "nodeData.*").join(weights, "treeID")


def gain_importance(spark: SparkSession, model_path: str, features: list[str], top: int = 12) -> DataFrame:
    """Average gain per split of each feature, ranked, top ``top`` kept.

    The stored gain of a node is per row, so it is multiplied by the node's rows: a split of
    many users counts for more than one of a few.
    """
    nodes = node_table(spark, model_path).where(F.col("leftChild") >= 0)
    names = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("split.featureIndex") + 1)
    per = nodes.groupBy(names.alias("feature")).agg(
        F.avg(F.col("gain") * F.col("rawCount")).alias("avg_gain"), F.count(F.lit(1)).alias("n_splits"))
    w = Window.orderBy(F.col("avg_gain").desc(), F.col("feature").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
