"""Value jobs on a scored table: cohort scores, LTV, per-segment summaries and KPIs.

The scored table is the renewal-cohort stand-in; a table from fitted models has
the same columns and passes through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import reports, value
from retentio.plans.inputs import COHORT_CTE, LTV_CTE, SUMMARY_CTE, cohort_scores, state_root, store
from retentio.sources.schemas import SEGMENT_SUMMARY
from retentio.sources.sinks import new_version, read_csv_report, write_csv_report


def renewal_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled user's renewal cohort as segment and the cohort's churn rate as score."""
    return cohort_scores(spark, data_dir)


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored users with Weibull scale, expected paid months and twelve-month LTV (not stored)."""
    return value.project_ltv(cohort_scores(spark, data_dir))


def project_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected paid months and twelve-month LTV per scored user, stored as ``customer_ltv``."""
    return stored_ltv(spark, data_dir)


def weibull_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped churn probability and Weibull scale per user."""
    return value.add_weibull_scale(cohort_scores(spark, data_dir)).select("msno", "p_clipped", "weibull_lambda")


def hazard_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hazard per user over the twelve-month horizon."""
    return value.hazard_schedule(value.add_weibull_scale(cohort_scores(spark, data_dir)))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival for months 0..12 at each segment's mean churn score."""
    return value.survival_curves(cohort_scores(spark, data_dir))


def stored_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The LTV table written once and read back. Reports aggregate it several ways
    (means, exact medians, sketches); reading the stored table keeps each of those
    passes from recomputing the whole path from the raw tables."""
    return store(spark, data_dir, customer_ltv(spark, data_dir), "customer_ltv")


def lifetime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and 50-bin histogram of expected months, overall and per risk tier."""
    return value.lifetime_distribution(stored_ltv(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment summary of the scored users, from the stored LTV table."""
    return reports.summarize_by_segment(stored_ltv(spark, data_dir))


def summarize_ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment users, churn, scores, LTV and flagged count, stored as the
    ``ltv_segment_summary`` table and written as a headered CSV report."""
    summary = store(spark, data_dir, segment_summary(spark, data_dir), "ltv_segment_summary")
    write_csv_report(summary, new_version(state_root(spark, "ltv_segment_summary_csv", data_dir)))
    return summary


def read_summary_report(spark: SparkSession, path: str) -> DataFrame:
    """Read back the CSV report written by :func:`summarize_ltv_by_segment`."""
    return read_csv_report(spark, path, SEGMENT_SUMMARY)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, churn rate, mean LTV in USD and users at high risk."""
    return reports.portfolio_kpis(customer_ltv(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's share of users, churn percentage and mean value in USD."""
    return reports.segment_shares(segment_summary(spark, data_dir))


def approx_segment_median_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median LTV per segment from mergeable quantile sketches."""
    return reports.approx_median_by_segment(customer_ltv(spark, data_dir))


# Reference SQL (DuckDB) for the value jobs; see retentio.plans.inputs.

RENEWAL_COHORT_SCORES_SQL = "WITH " + COHORT_CTE + "\nSELECT * FROM scores"

PROJECT_CUSTOMER_LTV_SQL = "WITH " + LTV_CTE + "\nSELECT * FROM ltv"

WEIBULL_SCALE_SQL = "WITH " + LTV_CTE + """
SELECT msno, p AS p_clipped, pow(-ln(1 - p), -1 / 0.95) AS weibull_lambda FROM clipped"""

HAZARD_SCHEDULE_SQL = "WITH " + LTV_CTE + """,
lam AS (SELECT msno, pow(-ln(1 - p), -1 / 0.95) AS scale FROM clipped)
SELECT msno, CAST(t AS INTEGER) AS month,
       1 - exp(-pow(t / scale, 0.95)) / exp(-pow((t - 1) / scale, 0.95)) AS hazard
FROM lam CROSS JOIN range(1, 13) r(t)"""

SURVIVAL_CURVES_SQL = "WITH " + COHORT_CTE + """,
q AS (SELECT segment, least(greatest(avg(prob_churn), 1e-6), 1 - 1e-6) AS q FROM scores GROUP BY segment)
SELECT segment, CAST(t AS INTEGER) AS month, pow(1 - q, pow(t, 0.95)) AS survival
FROM q CROSS JOIN range(0, 13) r(t)"""

LIFETIME_DISTRIBUTION_SQL = "WITH " + LTV_CTE + """,
tiered AS (
    SELECT 'all' AS tier, expected_months AS x FROM ltv WHERE expected_months IS NOT NULL
    UNION ALL
    SELECT CASE WHEN prob_churn >= 0.30 THEN 'high' ELSE 'low' END, expected_months
    FROM ltv WHERE expected_months IS NOT NULL AND prob_churn IS NOT NULL
),
stats AS (
    SELECT tier, min(x) AS lo, max(x) AS hi, count(*) AS n_group, avg(x) AS mean_months, median(x) AS median_months
    FROM tiered GROUP BY tier
),
binned AS (
    SELECT t.tier, CASE WHEN s.hi = s.lo THEN 0 ELSE CAST(least(floor(50 * (t.x - s.lo) / (s.hi - s.lo)), 49) AS INTEGER) END AS bin
    FROM tiered t JOIN stats s USING (tier)
)
SELECT b.tier, b.bin, s.lo + b.bin * (s.hi - s.lo) / 50 AS bin_lo,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + (b.bin + 1) * (s.hi - s.lo) / 50 END AS bin_hi,
       count(*) AS n_users, s.n_group, s.mean_months, s.median_months
FROM binned b JOIN stats s USING (tier)
GROUP BY b.tier, b.bin, s.lo, s.hi, s.n_group, s.mean_months, s.median_months"""

SUMMARIZE_LTV_BY_SEGMENT_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

PORTFOLIO_KPIS_SQL = "WITH " + LTV_CTE + """
SELECT count(*) AS n_users, avg(is_churn) AS churn_rate, avg(ltv_12m) / 30 AS avg_ltv_usd,
       count(*) FILTER (WHERE prob_churn >= 0.30) AS n_high_risk
FROM ltv"""

SEGMENT_SHARES_SQL = "WITH " + SUMMARY_CTE + """
SELECT segment, segment_name, 100.0 * n_users / sum(n_users) OVER () AS pct_users,
       100 * actual_churn_rate AS churn_pct, 100 * actual_churn_rate > 20 AS high_churn, avg_ltv_12m_usd
FROM summary"""
