import pytest

from retentio.operators import value

LTV_CASES = [
    # p, lambda, month-2 hazard, expected months, ltv
    (0.0, 2069137.0, 0.000001, 10.218007, 1522.48),
    (0.03, 39.453513, 0.027985, 8.648375, 1288.61),
    (0.30, 2.960002, 0.282782, 2.293205, 341.69),
    (0.86, 0.490838, 0.839934, 0.162000, 24.14),
]


def test_ltv_closed_form_matches_known_values(spark):
    df = spark.createDataFrame([(str(i), p) for i, (p, *_rest) in enumerate(LTV_CASES)], "msno string, prob_churn double")
    ltv = {r["msno"]: r for r in value.project_ltv(df).collect()}
    hz = {(r["msno"], r["month"]): r["hazard"] for r in value.hazard_schedule(value.add_weibull_scale(df)).collect()}
    for i, (p, lam, h2, months, money) in enumerate(LTV_CASES):
        row = ltv[str(i)]
        assert row["weibull_lambda"] == pytest.approx(lam, rel=1e-6)
        assert row["expected_months"] == pytest.approx(months, abs=1e-6)
        assert row["ltv_12m"] == pytest.approx(money, abs=0.01)
        assert hz[(str(i), 2)] == pytest.approx(h2, abs=1e-6)
        assert hz[(str(i), 1)] == pytest.approx(max(p, 1e-6), abs=1e-12)


def test_ltv_falls_as_risk_rises(spark):
    df = spark.createDataFrame([(str(i), i / 100) for i in range(101)], "msno string, prob_churn double")
    rows = sorted(value.project_ltv(df).collect(), key=lambda r: r["prob_churn"])
    months = [r["expected_months"] for r in rows]
    assert all(a > b for a, b in zip(months, months[1:]))
    assert max(months) <= 10.218008


def _summary(spark):
    # Four segments of a published per-segment summary (flagged count, mean LTV).
    rows = [(0, "A", 734, 1254.8977), (6, "B, with comma", 4103, 392.73145), (8, "C", 154, 265.8536), (3, "D", 1276, 29.55523)]
    return spark.createDataFrame(rows, "segment int, segment_name string, n_flagged bigint, avg_ltv_12m double")


def test_lifetime_histogram_edges(spark):
    vals = [(str(i), float(i), 0.5 if i > 5 else 0.1) for i in range(11)]
    df = spark.createDataFrame(vals, "msno string, expected_months double, prob_churn double")
    rows = reports_rows = value.lifetime_distribution(df).collect()
    allrows = {r["bin"]: r for r in rows if r["tier"] == "all"}
    assert allrows[0]["n_users"] == 1 and allrows[49]["n_users"] == 1
    assert sum(r["n_users"] for r in rows if r["tier"] == "all") == 11
    assert allrows[0]["median_months"] == 5.0 and allrows[0]["mean_months"] == 5.0
    assert reports_rows is rows
