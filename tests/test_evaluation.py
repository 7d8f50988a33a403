import pytest

from retentio.operators import evaluation

# (score, label) pairs with a tie across classes at 0.8.
PAIRS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 1), (0.2, 0), (0.1, 0)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([(f"u{i}", s, y, 0) for i, (s, y) in enumerate(PAIRS)],
                                 "msno string, prob_churn double, is_churn int, segment int")


def test_auroc_counts_ties_half(scored):
    r = evaluation.auroc(scored).collect()[0]
    assert (r["n_pos"], r["n_neg"]) == (3, 3)
    assert r["auroc"] == pytest.approx(0.833333, abs=1e-6)


def test_average_precision_step_sum(scored):
    r = evaluation.average_precision(scored).collect()[0]
    assert r["average_precision"] == pytest.approx(0.805556, abs=1e-6)


def test_confusion_at_threshold(scored):
    r = evaluation.confusion_at_threshold(scored).collect()[0]
    assert (r["tp"], r["fp"], r["fn"], r["tn"], r["flagged"]) == (3, 1, 0, 2, 4)
    assert r["precision"] == 0.75 and r["recall"] == 1.0


def test_calibration_edges_go_to_lower_bin(spark):
    df = spark.createDataFrame([(s, 0) for s in (0.0, 0.1, 0.5, 0.55, 1.0)], "prob_churn double, is_churn int")
    bins = sorted(r["bin"] for r in evaluation.calibration_curve(df).collect())
    assert bins == [0, 4, 5, 9]
    counts = {r["bin"]: r["n_users"] for r in evaluation.calibration_curve(df).collect()}
    assert counts[0] == 2


def test_auroc_matches_brute_force_on_random_scores(spark):
    import random
    rng = random.Random(3)
    rows = [(f"u{i}", round(rng.random(), 2), rng.randint(0, 1)) for i in range(3000)]
    df = spark.createDataFrame(rows, "msno string, prob_churn double, is_churn int")
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert evaluation.auroc(df).collect()[0]["auroc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    # Average precision by its definition: one step per distinct score.
    ap = 0.0
    for t in sorted({s for _, s, _ in rows}, reverse=True):
        at = [y for _, s, y in rows if s >= t]
        step = sum(1 for _, s, y in rows if s == t and y == 1)
        ap += step / len(pos) * (sum(at) / len(at))
    assert evaluation.average_precision(df).collect()[0]["average_precision"] == pytest.approx(ap, abs=1e-12)


def test_grouped_metrics_equal_per_group_runs(spark):
    import random
    rng = random.Random(5)
    rows = [(f"u{i}", g, round(rng.random(), 3), rng.randint(0, 1)) for i in range(2000) for g in ("a", "b")]
    df = spark.createDataFrame(rows, "msno string, grp string, prob_churn double, is_churn int")
    grouped = {r["grp"]: r["auroc"] for r in evaluation.auroc(df, group_cols=("grp",)).collect()}
    for g in ("a", "b"):
        single = evaluation.auroc(df.where(df.grp == g)).collect()[0]["auroc"]
        assert grouped[g] == pytest.approx(single, abs=1e-12)


def test_top_risk_users_order_and_limit(spark):
    rows = [("b", 0, 0.5), ("a", 0, 0.5), ("C", 0, 0.5), ("z", 6, 0.9)] + [(f"x{i}", 8, 0.1) for i in range(200)]
    df = spark.createDataFrame(rows, "msno string, segment int, prob_churn double")
    out = evaluation.top_risk_users(df).orderBy("risk_rank").collect()
    assert len(out) == 100
    assert [r["msno"] for r in out[:4]] == ["z", "C", "a", "b"]
