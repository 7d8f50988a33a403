"""Payment jobs: merge the extracts and compute per-user payment features as of the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio import DEFAULT_CUTOFF
from retentio.operators import transactions as tx
from retentio.plans.inputs import (
    LATEST_PLAN_CTE, PAYMENTS_CTE, TRANSACTION_FEATURES_CTE, all_transactions, cut_transactions, payment_intervals,
    store,
)


def merge_transaction_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both payment extracts, keep identical rows once and parse dates.

    Stores the full distinct history (NULL dates kept) as ``transactions_full``
    and the table cut at the feature date as ``transactions_cut``; returns the
    cut table. The inputs are only read.
    """
    store(spark, data_dir, all_transactions(spark, data_dir), "transactions_full")
    return store(spark, data_dir, cut_transactions(spark, data_dir), "transactions_cut")


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user payment counts, amounts, cancellations, discounts, recency and auto-renew share."""
    return tx.transaction_rollup(cut_transactions(spark, data_dir), DEFAULT_CUTOFF)


def latest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan length and auto-renew setting of each user's latest payment up to the cutoff."""
    return tx.latest_plan(cut_transactions(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancel payments in the six months up to the cutoff, -1 and a flag when none."""
    return tx.recent_transactions(cut_transactions(spark, data_dir), DEFAULT_CUTOFF)


def membership_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days covered by the union of each user's membership intervals."""
    return tx.membership_tenure(cut_transactions(spark, data_dir), payment_intervals(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen payment features per user, stored as ``transaction_features``."""
    features = tx.transaction_features(cut_transactions(spark, data_dir), DEFAULT_CUTOFF,
                                       intervals=payment_intervals(spark, data_dir))
    return store(spark, data_dir, features, "transaction_features")


# Reference SQL (DuckDB) for the payment jobs; see retentio.plans.inputs.

MERGED_CUT_TRANSACTIONS_SQL = "WITH " + PAYMENTS_CTE + "\nSELECT * FROM tx_cut"

MERGED_FULL_TRANSACTIONS_SQL = "WITH " + PAYMENTS_CTE + "\nSELECT * FROM tx_parsed"

TRANSACTION_ROLLUP_SQL = "WITH " + TRANSACTION_FEATURES_CTE + """
SELECT msno, n_transactions_total, n_payment_methods, n_plan_days, total_amount_paid, n_cancellations,
       ever_canceled, n_discounted_tx, pct_discounted, days_since_last_tx, auto_renew_pct
FROM tx_features"""

LATEST_PLAN_SQL = "WITH " + LATEST_PLAN_CTE + "\nSELECT * FROM latest"

RECENT_TRANSACTIONS_SQL = "WITH " + TRANSACTION_FEATURES_CTE + """
SELECT msno, n_transactions_6m, no_recent_tx_flag FROM tx_features"""

MEMBERSHIP_TENURE_SQL = "WITH " + TRANSACTION_FEATURES_CTE + """
SELECT msno, total_membership_days FROM tx_features"""

TRANSACTION_FEATURES_SQL = "WITH " + TRANSACTION_FEATURES_CTE + "\nSELECT * FROM tx_features"
