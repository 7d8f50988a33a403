"""Score-quality jobs on the renewal-cohort scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import evaluation
from retentio.plans.inputs import COHORT_CTE, cohort_scores


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of the cohort scores against the churn labels."""
    return evaluation.auroc(cohort_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the cohort scores."""
    return evaluation.average_precision(cohort_scores(spark, data_dir))


def segment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against predicted churn per segment."""
    return evaluation.segment_calibration(cohort_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed churn in ten equal-width score bins."""
    return evaluation.calibration_curve(cohort_scores(spark, data_dir))


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at the 0.30 threshold."""
    return evaluation.confusion_at_threshold(cohort_scores(spark, data_dir))


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-risk users for outreach lists."""
    return evaluation.top_risk_users(cohort_scores(spark, data_dir))


# Reference SQL (DuckDB) for the score-quality jobs; see retentio.plans.inputs.
# AUROC is stated by its pairwise definition, independently of the running-sum plan.

AUROC_SQL = "WITH " + COHORT_CTE + """,
pos AS (SELECT prob_churn AS s FROM scores WHERE is_churn = 1),
neg AS (SELECT prob_churn AS s FROM scores WHERE is_churn = 0),
pairs AS (
    SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins
    FROM pos p CROSS JOIN neg n
)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
       CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE (SELECT wins FROM pairs) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auroc"""

AVERAGE_PRECISION_SQL = "WITH " + COHORT_CTE + """,
by_score AS (
    SELECT prob_churn AS s, count(*) FILTER (WHERE is_churn = 1) AS pos, count(*) AS n FROM scores GROUP BY prob_churn
),
steps AS (
    SELECT pos, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS seen FROM by_score
)
SELECT sum(pos) AS n_pos,
       CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * tp / seen) / sum(pos) END AS average_precision
FROM steps"""

SEGMENT_CALIBRATION_SQL = "WITH " + COHORT_CTE + """,
agg AS (
    SELECT segment, count(*) AS n_users, avg(is_churn) AS actual_churn, avg(prob_churn) AS predicted_churn
    FROM scores GROUP BY segment
)
SELECT segment, n_users, actual_churn, predicted_churn, predicted_churn - actual_churn AS delta,
       abs(predicted_churn - actual_churn) > 0.05 AS suspect,
       CAST(row_number() OVER (ORDER BY actual_churn DESC, segment) AS INTEGER) AS order_rank
FROM agg"""

CALIBRATION_CURVE_SQL = "WITH " + COHORT_CTE + """,
binned AS (
    SELECT CAST((SELECT count(*) FROM range(1, 10) e(i) WHERE i / 10 < prob_churn) AS INTEGER) AS bin,
           prob_churn, is_churn
    FROM scores WHERE prob_churn IS NOT NULL
)
SELECT bin, count(*) AS n_users, avg(prob_churn) AS mean_score, avg(is_churn) AS observed_rate
FROM binned GROUP BY bin"""

CONFUSION_AT_THRESHOLD_SQL = "WITH " + COHORT_CTE + """,
c AS (
    SELECT count(*) FILTER (WHERE prob_churn >= 0.30 AND is_churn = 1) AS tp,
           count(*) FILTER (WHERE prob_churn >= 0.30 AND is_churn <> 1) AS fp,
           count(*) FILTER (WHERE prob_churn < 0.30 AND is_churn = 1) AS fn,
           count(*) FILTER (WHERE prob_churn < 0.30 AND is_churn <> 1) AS tn
    FROM scores
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       tp + fp AS flagged
FROM c"""

TOP_RISK_USERS_SQL = "WITH " + COHORT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY prob_churn DESC, msno) AS INTEGER) AS risk_rank, msno, segment, prob_churn
FROM scores ORDER BY prob_churn DESC, msno LIMIT 100"""
