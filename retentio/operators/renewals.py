"""Who has switched auto-renew off, from payments in any order.

Only a user's payments since the last one with auto-renew decide that, with a count of the renewed
ones before. Two such summaries merge into the summary of all their payments, so they can be kept
while payments arrive, late ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def renewal_steps(payments: DataFrame) -> DataFrame:
    """Each distinct payment with its place (``at``) in the user's history; cancellations are left out.

    Payments are ordered by date, then expiry, auto-renew and plan length."""
    return payments.where((F.col("is_cancel") == 0) & F.col("transaction_date").isNotNull()).select(
        "msno", F.struct("transaction_date", "membership_expire_date", "is_auto_renew", "payment_plan_days").alias("at"),
        F.col("is_auto_renew").cast("bigint").alias("n_auto_renewed"), F.col("membership_expire_date").alias("membership_until"))


def since_last_renewal(steps: DataFrame) -> DataFrame:
    """Drop what lies before each user's last payment with auto-renew, which takes over its counts."""
    user = Window.partitionBy("msno")
    # Copies of a place are combined before the shuffle by user.
    places = steps.groupBy("msno", "at").agg(
        F.sum("n_auto_renewed").alias("n_auto_renewed"), F.max("membership_until").alias("membership_until"))
    last = F.max(F.when(F.col("at.is_auto_renew") == 1, F.col("at"))).over(user)
    return places.select(
        "msno", "at", last.alias("last"), F.sum("n_auto_renewed").over(user).alias("renewed"),
        F.max("membership_until").over(user).alias("membership_until"),
    ).where(F.col("last").isNull() | (F.col("at") >= F.col("last"))).select(
        "msno", "at", F.when(F.col("at") == F.col("last"), F.col("renewed")).otherwise(0).alias("n_auto_renewed"), "membership_until")


def switched_off(steps: DataFrame) -> DataFrame:
    """Users whose last payment has no auto-renew while an earlier one had: ``msno``, ``off_since``
    (the first payment without), ``n_auto_renewed`` and ``membership_until``."""
    return since_last_renewal(steps).groupBy("msno").agg(
        F.min(F.when(F.col("at.is_auto_renew") == 0, F.col("at.transaction_date"))).alias("off_since"),
        F.sum("n_auto_renewed").alias("n_auto_renewed"),
        F.max("membership_until").alias("membership_until"),
    ).where(F.col("off_since").isNotNull() & (F.col("n_auto_renewed") > 0))
