"""Current subscribers are scored with what is stored, and saved predictions read as one table."""

import datetime as dt
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentio.operators.drift import feature_drift
from retentio.plans import campaign, features
from retentio.sources.predictions import load_predictions


def test_drift_is_the_largest_gap_of_the_distributions(spark):
    rng = np.random.default_rng(4)
    before = pd.DataFrame({"a": [1.0, 2, 3, 4] * 50, "b": rng.normal(size=200), "c": -1.0})
    now = pd.DataFrame({"a": [3.0, 4, 5, 6] * 75, "b": rng.normal(0.5, 2, size=300), "c": -1.0})
    rows = {r["feature"]: r for r in feature_drift(spark.createDataFrame(before), spark.createDataFrame(now), ["a", "b", "c"]).collect()}
    for name in "abc":
        x = np.concatenate([before[name], now[name]]).round(6)
        shares = [(np.sort(g[name].round(6))[None, :] <= x[:, None]).mean(axis=1) for g in (before, now)]
        assert rows[name]["max_gap"] == pytest.approx(np.abs(shares[0] - shares[1]).max())
        assert (rows[name]["mean_before"], rows[name]["mean_now"]) == pytest.approx((before[name].mean(), now[name].mean()))
    assert rows["a"]["max_gap"] == pytest.approx(0.5)
    empty = feature_drift(spark.createDataFrame(before), spark.createDataFrame(now).limit(0), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", None, None, None), ("b", None, None, None)]


def test_fitted_segments_cover_the_matrix(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = campaign.churn_by_fitted_segment(spark, data_dir).toPandas()
    users, churn = features.feature_matrix(spark, data_dir).agg(F.count("*"), F.avg("is_churn")).first()
    assert rows["n_users"].sum() == users
    assert abs((rows["churn_rate"] * rows["n_users"]).sum() / users - churn) < 1e-9


def test_older_predictions_get_the_current_name(spark, out_dir):
    spark.createDataFrame([("a", 0.1)], "msno string, prob_calibrated double").write.parquet(f"{out_dir}/older")
    spark.createDataFrame([(0.2, "b")], "prob_churn_full double, msno string").write.parquet(f"{out_dir}/current")
    rows = load_predictions(spark, f"{out_dir}/older", f"{out_dir}/current").collect()
    assert {(r["msno"], r["prob_churn_full"]) for r in rows} == {("a", 0.1), ("b", 0.2)}
