"""Declared schemas of the raw subscriber tables.

Raw dates are ``yyyyMMdd`` integers exactly as delivered; they become DATE in
the operators that need them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _schema(
    ("msno", StringType()), ("city", IntegerType()), ("bd", IntegerType()),
    ("gender", StringType()), ("registered_via", IntegerType()),
    ("registration_init_time", IntegerType()),
)

CHURN_LABELS = _schema(("msno", StringType()), ("is_churn", IntegerType()))

TRANSACTIONS = _schema(
    ("msno", StringType()), ("payment_method_id", IntegerType()),
    ("payment_plan_days", IntegerType()), ("plan_list_price", IntegerType()),
    ("actual_amount_paid", IntegerType()), ("is_auto_renew", IntegerType()),
    ("transaction_date", IntegerType()), ("membership_expire_date", IntegerType()),
    ("is_cancel", IntegerType()),
)

USER_LOGS = _schema(
    ("msno", StringType()), ("date", IntegerType()), ("num_25", IntegerType()),
    ("num_50", IntegerType()), ("num_75", IntegerType()), ("num_985", IntegerType()),
    ("num_100", IntegerType()), ("num_unq", IntegerType()), ("total_secs", DoubleType()),
)

CAMPAIGN_SCENARIOS = _schema(
    ("scenario_id", LongType()), ("reach_pct", IntegerType()),
    ("response_pct", IntegerType()), ("cost_usd", IntegerType()),
)

SEGMENT_NAMES = _schema(("segment", IntegerType()), ("segment_name", StringType()))

#: Table name -> declared schema.
RAW_SCHEMAS: dict[str, StructType] = {
    "members": MEMBERS,
    "churn_labels": CHURN_LABELS,
    "transactions_v1": TRANSACTIONS,
    "transactions_v2": TRANSACTIONS,
    "user_logs": USER_LOGS,
    "user_logs_v2": USER_LOGS,
    "campaign_scenarios": CAMPAIGN_SCENARIOS,
    "segment_names": SEGMENT_NAMES,
}

#: The six tables that describe subscribers (the two lookups excluded).
SUBSCRIBER_TABLES = (
    "members", "churn_labels", "transactions_v1", "transactions_v2", "user_logs", "user_logs_v2",
)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""

#: Per-segment LTV summary, as stored and as written to the CSV report.
SEGMENT_SUMMARY = _schema(
    ("segment", IntegerType()), ("segment_name", StringType()), ("n_users", LongType()),
    ("actual_churn_rate", DoubleType()), ("avg_churn_prob", DoubleType()), ("avg_ltv_12m", DoubleType()),
    ("median_ltv_12m", DoubleType()), ("avg_months_alive", DoubleType()), ("total_ltv_12m", DoubleType()),
    ("n_flagged", LongType()), ("avg_ltv_12m_usd", DoubleType()), ("total_ltv_12m_usd", DoubleType()),
)
