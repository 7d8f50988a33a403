import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import attribution, churn_model


@pytest.fixture(scope="module")
def tiny_model(spark, tmp_path_factory):
    # Planted signal: churn depends on two of four features.
    rng = random.Random(11)
    rows = []
    for i in range(600):
        a, b, c, d = (rng.random() for _ in range(4))
        y = 1 if (a > 0.6 and b < 0.5) or rng.random() < 0.05 else 0
        rows.append((f"u{i}", a, b, c, float(round(d * 4)), y))
    df = spark.createDataFrame(rows, "msno string, a double, b double, c double, d double, is_churn int")
    feats = ["a", "b", "c", "d"]
    from pyspark.ml.classification import GBTClassifier
    model = GBTClassifier(featuresCol="_vec", labelCol="is_churn", maxIter=4, maxDepth=3, seed=1, stepSize=0.3) \
        .fit(churn_model.with_vector(df, feats))
    path = str(tmp_path_factory.mktemp("gbt") / "model")
    model.write().overwrite().save(path)
    return df, feats, model, path


def _brute_force(x, trees, d):
    """Shapley values of the path-dependent tree expectation by enumerating subsets."""
    def expect(subset):
        total = 0.0
        for w, leaves in trees:
            for value, feats, z, conds in leaves:
                prod = 1.0
                for k, f in enumerate(feats):
                    if f in subset:
                        ok = all((x[f] <= thr) if left else (x[f] > thr) for thr, left in conds[k])
                        prod *= 1.0 if ok else 0.0
                    else:
                        prod *= z[k]
                total += 2 * w * value * prod
        return total
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for r in range(d):
            for s in itertools.combinations(others, r):
                wgt = math.factorial(r) * math.factorial(d - r - 1) / math.factorial(d)
                phi[i] += wgt * (expect(set(s) | {i}) - expect(set(s)))
    return phi


def test_attributions_equal_brute_force_shapley(spark, tiny_model):
    df, feats, model, path = tiny_model
    trees = attribution.model_trees(spark, path)
    x = np.array([[r[f] for f in feats] for r in df.limit(25).collect()])
    phi = attribution.shap_batch(x, attribution.contribution_tables(trees))
    for row in range(len(x)):
        assert np.allclose(phi[row], _brute_force(x[row], trees, len(feats)), atol=1e-9)


def test_attributions_add_up_to_log_odds(spark, tiny_model):
    df, feats, model, path = tiny_model
    trees = attribution.model_trees(spark, path)
    base = attribution.base_value(trees)
    attr = attribution.attributions(df, feats, trees).groupBy("msno").agg(F.sum("contribution").alias("s"))
    scored = churn_model.churn_probability(model, df, feats, out="p").select("msno", "p")
    for r in attr.join(scored, "msno").collect():
        assert r["s"] + base == pytest.approx(math.log(r["p"] / (1 - r["p"])), abs=1e-6)


def test_best_round_patience_rule():
    curve = {r: v for r, v in enumerate([0.5, 0.6, 0.7, 0.65] + [0.69] * 30, start=1)}
    assert churn_model.best_round(curve, patience=20) == (3, True)
    rising = {r: r / 100 for r in range(1, 41)}
    assert churn_model.best_round(rising, patience=20) == (40, False)


def test_reloaded_model_scores_identically(spark, tiny_model, tmp_path):
    df, feats, model, path = tiny_model
    again = churn_model.load_model("m", feats, path)
    a = churn_model.churn_probability(model, df, feats, out="_a")
    b = churn_model.churn_probability(again.model, a, feats, out="_b")
    assert b.agg(F.max(F.abs(F.col("_a") - F.col("_b")))).first()[0] == 0.0


def test_staged_scores_are_ranked_without_a_window(spark, tiny_model):
    df, feats, model, path = tiny_model
    rows = churn_model.with_vector(df, feats)
    counts = churn_model.staged_score_counts(model, rows, "is_churn")
    assert "Window" not in counts._jdf.queryExecution().toString()
    staged = churn_model.staged_auroc(model, rows, "is_churn")
    for rounds in range(1, 5):
        scored = churn_model.churn_probability(churn_model.first_rounds(model, rounds), df, feats, out="p").toPandas()
        pos, neg = (scored["p"][scored["is_churn"] == y].to_numpy() for y in (1, 0))
        wins = pos[:, None] - neg
        assert staged[rounds] == pytest.approx(np.mean((wins > 1e-12) + 0.5 * (abs(wins) <= 1e-12)), abs=1e-9)
