"""Renewal cohorts: a transparent stand-in for fitted segments and churn scores.

Each labelled user falls in the cohort of their latest auto-renew setting (on,
off, or unknown when they have no payment up to the cutoff), and scores the
cohort's observed churn rate. Reports and value operators run unchanged on
this table or on one produced by fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cohort segment ids: auto-renew on, auto-renew off, no known renewal setting.
AUTO_RENEW_ON = 0
AUTO_RENEW_OFF = 6
NO_PAYMENT = 8


def attach_segment_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left-join display names by segment id; an id without a name gets NULL.
    ``names`` is a small lookup (one row per segment id), so Catalyst broadcasts it."""
    return df.join(names.select("segment", "segment_name"), "segment", "left")


def renewal_cohort_scores(labels: DataFrame, latest: DataFrame, names: DataFrame,
                          threshold: float = 0.30) -> DataFrame:
    """One row per labelled user: cohort segment and name, label, cohort churn rate as
    ``prob_churn`` and the flag ``prob_churn >= threshold``.

    ``latest`` is :func:`retentio.operators.transactions.latest_plan` over the cut table.
    """
    arc = F.col("auto_renew_current")
    users = labels.select("msno", "is_churn").join(latest.select("msno", "auto_renew_current"), "msno", "left")
    cohorts = users.select(
        "msno", "is_churn",
        F.when(arc == 1, F.lit(AUTO_RENEW_ON)).when(arc == 0, F.lit(AUTO_RENEW_OFF))
        .otherwise(F.lit(NO_PAYMENT)).alias("segment"),
    )
    # Partial aggregation per cohort; the result has at most three rows, so it is
    # broadcast back rather than shuffling every user onto three cohort keys.
    rates = cohorts.groupBy("segment").agg(F.avg("is_churn").alias("prob_churn"))
    scored = cohorts.join(F.broadcast(rates), "segment")
    named = attach_segment_names(scored, names)
    return named.select(
        "msno", "segment", "segment_name", "is_churn", "prob_churn",
        F.when(F.col("prob_churn") >= threshold, 1).otherwise(0).alias("flagged_0_30"),
    )
