"""Segment profile jobs over the feature matrix with the renewal-cohort segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import profiles
from retentio.operators.matrix import CLUSTERING_FEATURES
from retentio.plans.features import FILLED_MATRIX_CTE, feature_matrix
from retentio.plans.inputs import COHORT_CTE, LATEST_PLAN_CTE, cohort_scores


def segmented_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-matrix rows with the cohort segment of the same user."""
    return feature_matrix(spark, data_dir).join(cohort_scores(spark, data_dir).select("msno", "segment"), "msno")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each clustering feature and of churn per segment, to three decimals."""
    return profiles.segment_profile(segmented_matrix(spark, data_dir), [*CLUSTERING_FEATURES, "is_churn"])


def profile_heatmap_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment profile min-max scaled within each segment."""
    return profiles.scale_within_segment(segment_profile(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per segment, ranked, beside the overall rate."""
    return profiles.churn_by_segment(segmented_matrix(spark, data_dir))


# Reference SQL (DuckDB) for the profile jobs; see retentio.plans.features.

_SEGMENTED_CTE = FILLED_MATRIX_CTE + COHORT_CTE[len(LATEST_PLAN_CTE):] + """,
segmented AS (SELECT f.*, s.segment FROM filled f JOIN scores s ON s.msno = f.msno)"""

SEGMENT_PROFILE_SQL = "WITH " + _SEGMENTED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, segment, round_even(avg(CAST({c} AS DOUBLE)), 3) AS value FROM segmented GROUP BY segment"
    for c in (*CLUSTERING_FEATURES, "is_churn")
)

PROFILE_HEATMAP_SCALING_SQL = "WITH " + _SEGMENTED_CTE + ",\nprofile AS (" + SEGMENT_PROFILE_SQL[len("WITH " + _SEGMENTED_CTE):] + """)
SELECT feature, segment,
       CASE WHEN max(value) OVER w = min(value) OVER w THEN value
            ELSE (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w) END AS scaled
FROM profile WINDOW w AS (PARTITION BY segment)"""

CHURN_BY_SEGMENT_SQL = "WITH " + _SEGMENTED_CTE + """,
per AS (SELECT segment, count(*) AS n_users, avg(is_churn) AS churn_rate FROM segmented GROUP BY segment)
SELECT segment, n_users, churn_rate,
       CAST(row_number() OVER (ORDER BY churn_rate DESC, segment) AS INTEGER) AS churn_rank FROM per
UNION ALL
SELECT NULL, count(*), avg(is_churn), NULL FROM segmented"""
