"""Shared inputs of the jobs: raw tables and the common derived tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from retentio import DEFAULT_CUTOFF
from retentio.operators.cohorts import renewal_cohort_scores
from retentio.operators.transactions import latest_plan, membership_intervals, merge_extracts
from retentio.session import output_dir
from retentio.sources.raw import path_exists, read_raw, table_path
from retentio.sources.schemas import USER_LOGS
from retentio.sources.sinks import store_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table, checked against its declared schema."""
    return read_raw(spark, data_dir, name)


def log_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An extract of the listening log, whatever its name."""
    return read_raw(spark, data_dir, name, declared=USER_LOGS)


def cut_transactions(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Distinct payment rows of both extracts dated on or before ``cutoff``, dates parsed."""
    return merge_extracts(raw(spark, data_dir, "transactions_v1"), raw(spark, data_dir, "transactions_v2"), cutoff=cutoff)


def payment_intervals(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Membership intervals of payments up to ``cutoff``, straight from both extracts."""
    return membership_intervals(raw(spark, data_dir, "transactions_v1"), raw(spark, data_dir, "transactions_v2"),
                                cutoff=cutoff)


def all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distinct payment history of both extracts, dates parsed, NULL dates kept."""
    return merge_extracts(raw(spark, data_dir, "transactions_v1"), raw(spark, data_dir, "transactions_v2"))


def cohort_scores(spark: SparkSession, data_dir: str, threshold: float = 0.30, cutoff=DEFAULT_CUTOFF,
                  dedupe: bool = False) -> DataFrame:
    """Renewal-cohort stand-in scores for every labelled user.

    The latest plan is a maximum, which repeated rows cannot change, so by default
    the payment rows are not deduplicated first; ``dedupe=True`` runs the full
    merge-and-dedupe of the extracts, with the same result.
    """
    payments = merge_extracts(raw(spark, data_dir, "transactions_v1"), raw(spark, data_dir, "transactions_v2"),
                              cutoff=cutoff, dedupe=dedupe)
    return renewal_cohort_scores(
        raw(spark, data_dir, "churn_labels"),
        latest_plan(payments),
        raw(spark, data_dir, "segment_names"),
        threshold=threshold,
    )


def state_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of a job that keeps state between runs (skip markers, ledgers, stream
    checkpoints), kept apart for each input folder so that state built from one
    set of tables is never applied to another."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/{name}/{tag}"


def delivery(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A tag of the files that hold the tables ``names``, which changes when any is delivered
    again, even under its old name."""
    jvm = spark.sparkContext._jvm
    seen = []
    for name in names:
        for path in (table_path(data_dir, name), table_path(data_dir, name, "csv")):
            if path_exists(spark, path):
                place = jvm.org.apache.hadoop.fs.Path(path)
                system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
                content = system.getContentSummary(place)
                seen.append((path, content.getLength(), content.getFileCount(),
                             system.getFileStatus(place).getModificationTime()))
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]


def store(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the newest version of table ``name`` for these inputs and return it
    read back from storage. Versions that earlier results read are left alone."""
    return store_table(df, state_root(spark, name, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. The fragments below are the common table expressions that the
# per-query reference statements build on; each states a derived table directly
# from its definition, independently of the Spark plans.

#: Distinct payment rows of both extracts with parsed dates, and the rows dated
#: on or before the feature date.
PAYMENTS_CTE = """
tx_distinct AS (
    SELECT * FROM transactions_v1 UNION SELECT * FROM transactions_v2
),
tx_parsed AS (
    SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
           CASE WHEN regexp_full_match(CAST(transaction_date AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS transaction_date,
           CAST(strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS membership_expire_date,
           is_cancel
    FROM tx_distinct
),
tx_cut AS (
    SELECT * FROM tx_parsed WHERE transaction_date <= DATE '2017-02-28'
)"""

#: Latest non-cancel plan per user of the cut table.
LATEST_PLAN_CTE = PAYMENTS_CTE + """,
latest_ranked AS (
    SELECT msno, is_auto_renew, payment_plan_days,
           row_number() OVER (PARTITION BY msno ORDER BY transaction_date DESC, membership_expire_date DESC,
                                                       is_auto_renew DESC, payment_plan_days DESC) AS rn
    FROM tx_cut WHERE is_cancel = 0
),
latest AS (
    SELECT u.msno, l.is_auto_renew AS auto_renew_current, l.payment_plan_days AS most_recent_plan_days
    FROM (SELECT DISTINCT msno FROM tx_cut) u LEFT JOIN latest_ranked l ON l.msno = u.msno AND l.rn = 1
)"""

#: Renewal-cohort scores of every labelled user, flagged at 0.30.
COHORT_CTE = LATEST_PLAN_CTE + """,
cohort_base AS (
    SELECT c.msno, c.is_churn,
           CASE WHEN l.auto_renew_current = 1 THEN 0 WHEN l.auto_renew_current = 0 THEN 6 ELSE 8 END AS segment
    FROM churn_labels c LEFT JOIN latest l ON l.msno = c.msno
),
cohort AS (
    SELECT b.msno, b.segment, n.segment_name, b.is_churn,
           avg(b.is_churn) OVER (PARTITION BY b.segment) AS prob_churn
    FROM cohort_base b LEFT JOIN segment_names n ON n.segment = b.segment
),
scores AS (
    SELECT *, CASE WHEN prob_churn >= 0.30 THEN 1 ELSE 0 END AS flagged_0_30 FROM cohort
)"""

#: Expected paid months as the twelve-term sum, for a clipped probability ``p``.
EXPECTED_MONTHS_SQL = " + ".join(
    f"pow(0.975, {t}) * pow(1 - p, pow({t}, 0.95))" for t in range(1, 13)
)

#: Scored users with LTV columns.
LTV_CTE = COHORT_CTE + """,
clipped AS (
    SELECT *, least(greatest(prob_churn, 1e-6), 1 - 1e-6) AS p FROM scores
),
ltv AS (
    SELECT msno, segment, segment_name, is_churn, prob_churn, flagged_0_30,
           pow(-ln(1 - p), -1 / 0.95) AS weibull_lambda,
           (""" + EXPECTED_MONTHS_SQL + """) AS expected_months,
           149 * (""" + EXPECTED_MONTHS_SQL + """) AS ltv_12m
    FROM clipped
)"""

#: Per-segment LTV summary.
SUMMARY_CTE = LTV_CTE + """,
summary AS (
    SELECT segment, segment_name, count(*) AS n_users, avg(is_churn) AS actual_churn_rate,
           avg(prob_churn) AS avg_churn_prob, avg(ltv_12m) AS avg_ltv_12m, median(ltv_12m) AS median_ltv_12m,
           avg(expected_months) AS avg_months_alive, sum(ltv_12m) AS total_ltv_12m,
           CAST(sum(flagged_0_30) AS BIGINT) AS n_flagged,
           round_even(avg(ltv_12m) / 30, 2) AS avg_ltv_12m_usd, round_even(sum(ltv_12m) / 30, 0) AS total_ltv_12m_usd
    FROM ltv GROUP BY segment, segment_name
)"""

#: Both log extracts, every row, cleaned, dated on or before the feature date.
LOGS_CTE = """
logs_all AS (
    SELECT * FROM user_logs UNION ALL SELECT * FROM user_logs_v2
),
logs_clean AS (
    SELECT msno, CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d,
           num_25 + num_50 + num_75 + num_985 + num_100 AS plays, num_25, num_100, num_unq,
           CASE WHEN total_secs < 0 THEN 0.0 WHEN total_secs > 86400 THEN 86400.0 ELSE total_secs END AS secs
    FROM logs_all
),
logs_cut AS (
    SELECT * FROM logs_clean WHERE d <= DATE '2017-02-28'
)"""

#: The sixteen payment features per user of the cut table.
TRANSACTION_FEATURES_CTE = LATEST_PLAN_CTE + """,
tx_agg AS (
    SELECT msno, count(*) AS n_transactions_total,
           count(DISTINCT payment_method_id) AS n_payment_methods,
           count(DISTINCT payment_plan_days) AS n_plan_days,
           CAST(sum(actual_amount_paid) AS BIGINT) AS total_amount_paid,
           CAST(sum(is_cancel) AS BIGINT) AS n_cancellations,
           count(*) FILTER (WHERE plan_list_price - actual_amount_paid > 0) AS n_discounted_tx,
           CAST(date_diff('day', max(transaction_date), DATE '2017-02-28') AS INTEGER) AS days_since_last_tx,
           CAST(max(CASE WHEN is_cancel = 1 THEN 1 ELSE 0 END) AS INTEGER) AS ever_canceled,
           avg(is_auto_renew) FILTER (WHERE is_cancel = 0) AS auto_renew_mean,
           count(*) FILTER (WHERE is_cancel = 0 AND transaction_date BETWEEN DATE '2016-08-28' AND DATE '2017-02-28') AS n_recent
    FROM tx_cut GROUP BY msno
),
tenure_days AS (
    SELECT msno, count(DISTINCT day) AS covered
    FROM (
        SELECT msno, unnest(generate_series(CAST(transaction_date AS TIMESTAMP),
                                            CAST(membership_expire_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                            INTERVAL 1 DAY)) AS day
        FROM tx_cut WHERE membership_expire_date > transaction_date
    ) GROUP BY msno
),
tx_features AS (
    SELECT a.msno, a.n_transactions_total, a.n_payment_methods, a.n_plan_days, a.total_amount_paid,
           a.n_cancellations, a.n_discounted_tx, a.days_since_last_tx, a.ever_canceled,
           a.n_discounted_tx / a.n_transactions_total AS pct_discounted,
           coalesce(a.auto_renew_mean, 0.0) AS auto_renew_pct,
           l.auto_renew_current, l.most_recent_plan_days,
           CASE WHEN a.n_recent = 0 THEN -1 ELSE a.n_recent END AS n_transactions_6m,
           CASE WHEN a.n_recent = 0 THEN 1 ELSE 0 END AS no_recent_tx_flag,
           coalesce(t.covered, 0) AS total_membership_days,
           l.auto_renew_current - a.auto_renew_mean AS auto_renew_delta
    FROM tx_agg a JOIN latest l ON l.msno = a.msno LEFT JOIN tenure_days t ON t.msno = a.msno
)"""

#: Listening features per user up to the feature date.
ACTIVITY_FEATURES_CTE = LOGS_CTE + """,
act_agg AS (
    SELECT msno, count(*) AS total_days, coalesce(sum(secs), 0.0) AS total_secs,
           CAST(sum(plays) AS BIGINT) AS total_plays, sum(num_100) AS n100, sum(num_25) AS n25,
           min(d) AS first_d, max(d) AS last_d
    FROM logs_cut GROUP BY msno
),
act_features AS (
    SELECT msno,
           CASE WHEN total_plays = 0 THEN 0.0 ELSE n100 / total_plays END AS completion_rate,
           CASE WHEN total_plays = 0 THEN 0.0 ELSE n25 / total_plays END AS skip_rate,
           total_secs / total_days AS avg_secs_per_day,
           CAST(date_diff('day', last_d, DATE '2017-02-28') AS INTEGER) AS days_since_last_active,
           CAST(date_diff('day', first_d, last_d) AS INTEGER) AS listening_tenure_days,
           CASE WHEN last_d < DATE '2016-08-28' THEN 1 ELSE 0 END AS no_recent_log_flag,
           total_days, total_plays
    FROM act_agg
)"""

#: Member features, one row per member.
MEMBER_FEATURES_CTE = """
member_feats AS (
    SELECT DISTINCT msno, city,
           CASE WHEN bd BETWEEN 8 AND 75 THEN bd ELSE -2 END AS bd,
           CASE WHEN gender = 'male' THEN 1 WHEN gender = 'female' THEN 0 ELSE 2 END AS gender,
           registered_via
    FROM members
)"""

#: Labelled users with all features and flags, before any drop or fill.
MATRIX_CTE = TRANSACTION_FEATURES_CTE + "," + ACTIVITY_FEATURES_CTE + "," + MEMBER_FEATURES_CTE + """,
flagged AS (
    SELECT c.msno, c.is_churn,
           t.n_transactions_total, t.n_payment_methods, t.n_plan_days, t.total_amount_paid, t.n_cancellations,
           t.n_discounted_tx, t.days_since_last_tx, t.ever_canceled, t.pct_discounted, t.auto_renew_pct,
           t.auto_renew_current, t.most_recent_plan_days, t.n_transactions_6m, t.no_recent_tx_flag,
           t.total_membership_days, t.auto_renew_delta,
           m.city, m.bd, m.gender, m.registered_via,
           a.completion_rate, a.skip_rate, a.avg_secs_per_day, a.days_since_last_active, a.listening_tenure_days,
           a.no_recent_log_flag, a.total_days, a.total_plays,
           CASE WHEN t.msno IS NULL THEN 1 ELSE 0 END AS has_no_transactions,
           CASE WHEN m.city IS NULL THEN 1 ELSE 0 END AS has_no_demographics,
           CASE WHEN a.msno IS NULL THEN 1 ELSE 0 END AS has_no_logs,
           CASE WHEN t.msno IS NOT NULL AND t.ever_canceled = 0 AND a.msno IS NOT NULL
                     AND a.no_recent_log_flag = 1 THEN 1 ELSE 0 END AS inactive_payer
    FROM churn_labels c
    LEFT JOIN tx_features t ON t.msno = c.msno
    LEFT JOIN member_feats m ON m.msno = c.msno
    LEFT JOIN act_features a ON a.msno = c.msno
),
unfilled AS (
    SELECT * FROM flagged WHERE NOT (has_no_transactions = 1 AND has_no_demographics = 1 AND has_no_logs = 1)
)"""
