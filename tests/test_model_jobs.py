"""The churn-model jobs on the small tables: reported quality equals a brute-force
recomputation from the stored models' scores, and reloaded models agree."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import churn_model
from retentio.plans import models, segments


def _auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def _ap(scores, labels):
    total = 0.0
    for t in np.unique(scores)[::-1]:
        at = scores >= t
        total += labels[scores == t].sum() / labels.sum() * labels[at].mean()
    return total


def test_reported_quality_matches_stored_models(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    report = {(r["model"], r["split"]): r for r in models.train_churn_models(spark, data_dir).collect()}
    stored = models.stored_models(spark, data_dir)
    matrix = models.split_matrix(spark, data_dir)
    for name, fm in stored.items():
        assert report[(name, "test")]["n_rounds"] == fm.model.getNumTrees
        for split in ("validation", "test"):
            part = churn_model.churn_probability(fm.model, matrix.where(F.col("split") == split), fm.features, out="p")
            pdf = part.select("p", "is_churn").toPandas()
            s, y = pdf["p"].to_numpy(), pdf["is_churn"].to_numpy()
            assert abs(report[(name, split)]["auroc"] - _auc(s, y)) < 1e-12
            assert abs(report[(name, split)]["average_precision"] - _ap(s, y)) < 1e-12
    train_ids = {r["msno"] for r in matrix.where(F.col("split") == "train").select("msno").collect()}
    test_ids = {r["msno"] for r in matrix.where(F.col("split") == "test").select("msno").collect()}
    assert not train_ids & test_ids


def test_comparison_and_predictions_follow_from_the_stored_models(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.01")
    stored = models.stored_models(spark, data_dir)
    labels = segments.fitted_segments(spark, data_dir).toPandas().set_index("msno")["segment"]
    for module, name in ((models, "fit_models"), (segments, "segment_subscribers"), (models, "segment_subscribers")):
        monkeypatch.setattr(module, name, None)  # neither models nor segments are fitted again

    rows = models.score_subscribers(spark, data_dir).toPandas().set_index("msno")
    test = models.split_matrix(spark, data_dir).where(F.col("split") == "test")
    assert set(rows.index) == {r["msno"] for r in test.select("msno").collect()} and rows.index.is_unique
    for name, fm in stored.items():
        expected = churn_model.churn_probability(fm.model, test, fm.features, out="p").select("msno", "p").toPandas().set_index("msno")["p"]
        assert np.allclose(rows[f"prob_churn_{name}"], expected[rows.index])
    assert (rows["segment"] == labels[rows.index]).all()
    assert ((rows["prob_churn_full"] >= 0.30) == (rows["flagged_0_30"] == 1)).all()

    quality = {(r["model"], r["split"]): r for r in models.compare_models(spark, data_dir).collect()}
    auc = {name: _auc(rows[f"prob_churn_{name}"].to_numpy(), rows["is_churn"].to_numpy()) for name in stored}
    for name in stored:
        row = quality[name, "test"]
        assert abs(row["auroc"] - auc[name]) < 1e-12 and abs(row["lift"] - (auc["full"] - auc["behavioral"])) < 1e-12
        assert abs(row["gap"] - (auc[name] - quality[name, "validation"]["auroc"])) < 1e-12


def test_importance_and_attributions_rank_every_feature(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    importance = models.feature_importance(spark, data_dir).toPandas()
    for name, (features, _) in models.MODELS.items():
        top = importance[importance["model"] == name].sort_values("rank")
        assert list(top["rank"]) == list(range(1, len(top) + 1)) and len(top) <= 12 and set(top["feature"]) <= set(features)
        assert top["avg_gain"].is_monotonic_decreasing and (top["n_splits"] > 0).all()
    summary = models.attribution_summary(spark, data_dir).toPandas().set_index("feature")
    users = models.attribution_table(spark, data_dir).toPandas()
    mean = users.assign(size=users["contribution"].abs()).groupby("feature")["size"].mean()
    assert set(summary.index) == set(models.MODELS["full"][0])
    assert np.allclose(summary["mean_abs_contribution"], mean[summary.index])
