"""Sampling jobs over the feature matrix: train/validation/test split and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import evaluation, sampling
from retentio.plans.features import FILLED_MATRIX_CTE, feature_matrix
from retentio.plans.inputs import store

STAGE1_SIZE = 200_000
STAGE2_SIZE = 50_000
UNIFORM_SIZE = 10_000


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-matrix users with their label and reproducible split (not stored)."""
    return sampling.stratified_split(feature_matrix(spark, data_dir).select("msno", "is_churn"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint 80/10/10 split with the churn mix preserved; the split of every user
    is stored as ``user_splits``. Returns users per split and label."""
    stored = store(spark, data_dir, split_users(spark, data_dir), "user_splits")
    return stored.groupBy("split", "is_churn").agg(F.count(F.lit(1)).alias("n_users"))


def clustered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix users with payments: the population that is clustered."""
    return feature_matrix(spark, data_dir).where(F.col("has_no_transactions") == 0)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two nested exact-size samples of clustered users with the churn mix preserved,
    stored as ``sample_stage1`` and ``sample_stage2``; returns users per stage and label."""
    users = clustered_users(spark, data_dir).select("msno", "is_churn")
    stage1 = store(spark, data_dir, sampling.stratified_sample(users, STAGE1_SIZE), "sample_stage1")
    stage2 = store(spark, data_dir, sampling.stratified_sample(stage1, STAGE2_SIZE, seed=sampling.SPLIT_SEED + 1), "sample_stage2")
    counts = [s.groupBy("is_churn").agg(F.count(F.lit(1)).alias("n_users")).select(F.lit(i).alias("stage"), "is_churn", "n_users")
              for i, s in ((1, stage1), (2, stage2))]
    return counts[0].unionByName(counts[1])


def uniform_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 10,000 distinct clustered users (or all), uniformly at random."""
    return sampling.uniform_sample(clustered_users(spark, data_dir).select("msno"), UNIFORM_SIZE)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC floor: validation users scored with the training majority class."""
    return evaluation.majority_baseline(split_users(spark, data_dir))


# Reference SQL (DuckDB) for the sampling jobs. Which users are drawn depends on
# the seeded hash; how many of each label are drawn is fixed by the rules below.

_LABEL_COUNTS_CTE = FILLED_MATRIX_CTE + """,
label_counts AS (SELECT is_churn, count(*) AS m FROM filled GROUP BY is_churn),
split_counts AS (
    SELECT is_churn, CAST(floor(m * 0.8 + 0.5) AS BIGINT) AS n_train,
           CAST(floor(m * 0.9 + 0.5) - floor(m * 0.8 + 0.5) AS BIGINT) AS n_validation,
           CAST(m - floor(m * 0.9 + 0.5) AS BIGINT) AS n_test
    FROM label_counts
)"""

STRATIFIED_SPLIT_SQL = "WITH " + _LABEL_COUNTS_CTE + """
SELECT * FROM (
    SELECT 'train' AS split, is_churn, n_train AS n_users FROM split_counts
    UNION ALL SELECT 'validation', is_churn, n_validation FROM split_counts
    UNION ALL SELECT 'test', is_churn, n_test FROM split_counts
) WHERE n_users > 0"""

MAJORITY_BASELINE_SQL = "WITH " + _LABEL_COUNTS_CTE + """
SELECT CASE WHEN coalesce(sum(n_train) FILTER (WHERE is_churn = 1), 0) > coalesce(sum(n_train) FILTER (WHERE is_churn = 0), 0)
            THEN 1 ELSE 0 END AS majority_class,
       CAST(sum(n_validation) AS BIGINT) AS n_validation,
       CASE WHEN coalesce(sum(n_validation) FILTER (WHERE is_churn = 1), 0) > 0
             AND coalesce(sum(n_validation) FILTER (WHERE is_churn = 0), 0) > 0 THEN 0.5 END AS auroc
FROM split_counts"""


def _quota_sql(source: str, size: int) -> str:
    return f"""
    SELECT is_churn, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_churn) <= target - sum(base) OVER () THEN 1 ELSE 0 END AS n_users
    FROM (
        SELECT is_churn, least({size}, sum(m) OVER ()) AS target,
               CAST(floor(least({size}, sum(m) OVER ()) * m / sum(m) OVER ()) AS BIGINT) AS base,
               (least({size}, sum(m) OVER ()) * m) % sum(m) OVER () AS rem
        FROM {source}
    )"""


STRATIFIED_SAMPLE_SQL = "WITH " + FILLED_MATRIX_CTE + """,
clustered_counts AS (SELECT is_churn, count(*) AS m FROM filled WHERE has_no_transactions = 0 GROUP BY is_churn),
stage1 AS (""" + _quota_sql("clustered_counts", STAGE1_SIZE) + """),
stage1_counts AS (SELECT is_churn, n_users AS m FROM stage1),
stage2 AS (""" + _quota_sql("stage1_counts", STAGE2_SIZE) + """)
SELECT 1 AS stage, is_churn, n_users FROM stage1 WHERE n_users > 0
UNION ALL
SELECT 2, is_churn, n_users FROM stage2 WHERE n_users > 0"""
