"""Streaming jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.plans.inputs import PAYMENTS_CTE, state_root
from retentio.streaming.activity import run_rollup_stream
from retentio.streaming.batches import BATCH_BYTES
from retentio.streaming.payments import run_auto_renew_stream, run_dedupe_stream


def stream_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-user activity rollup current while log rows arrive as a stream."""
    root = state_root(spark, "activity_rollup_stream", data_dir)
    return run_rollup_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint", batch_bytes=BATCH_BYTES)


def stream_transaction_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a deduplicated, date-parsed payment history current from a stream."""
    root = state_root(spark, "payment_history_stream", data_dir)
    return run_dedupe_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint", batch_bytes=BATCH_BYTES)


def auto_renew_switched_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subscribers who have switched auto-renew off, while payments arrive as a stream."""
    root = state_root(spark, "auto_renew_stream", data_dir)
    return run_auto_renew_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint", batch_bytes=BATCH_BYTES)


# Reference SQL (DuckDB): each payment is numbered in its user's history.

AUTO_RENEW_SWITCHED_OFF_SQL = "WITH " + PAYMENTS_CTE + """,
placed AS (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY transaction_date, membership_expire_date, is_auto_renew,
                                                            payment_plan_days) AS place
    FROM tx_parsed WHERE is_cancel = 0 AND transaction_date IS NOT NULL
),
users AS (
    SELECT msno, max(place) AS last_place, max(place) FILTER (WHERE is_auto_renew = 1) AS last_on,
           count(*) FILTER (WHERE is_auto_renew = 1) AS n_auto_renewed, max(membership_expire_date) AS membership_until
    FROM placed GROUP BY msno
)
SELECT u.msno, p.transaction_date AS off_since, n_auto_renewed, membership_until
FROM users u JOIN placed p ON p.msno = u.msno AND p.place = u.last_on + 1"""
