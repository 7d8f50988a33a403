"""Monthly balance of the subscriber base: who joined, came back and left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.transactions import merge_intervals


def month_of(day: str) -> F.Column:
    """First day of the month of a date column."""
    return F.trunc(day, "month")


def active_months(intervals: DataFrame) -> DataFrame:
    """The unbroken runs of months, from ``start`` to before ``end``, in which each user is active.

    A user is active in a month with at least one day of a ``[start, end)`` membership. A membership
    of many years is still one row.
    """
    months = intervals.where(F.col("end") > F.col("start")).select(
        "msno", month_of("start").alias("start"), F.add_months(F.trunc(F.date_sub("end", 1), "month"), 1).alias("end"))
    return merge_intervals(months)


def monthly_changes(intervals: DataFrame) -> DataFrame:
    """How many users became active, came back and left in each month that has such a change."""
    runs = active_months(intervals).withColumn(
        "first", F.row_number().over(Window.partitionBy("msno").orderBy("start")) == 1)
    changes = runs.select(F.explode(F.array(
        F.struct(F.col("start").alias("month"), F.when(F.col("first"), "new").otherwise("returned").alias("change")),
        F.struct(F.col("end").alias("month"), F.lit("lost").alias("change")),
    )).alias("c")).select("c.*")
    return changes.groupBy("month").agg(*(
        F.count_if(F.col("change") == change).alias(f"n_{change}") for change in ("new", "returned", "lost")))


def subscriber_movements(intervals: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per calendar month from the earliest to the latest payment date.

    ``intervals`` are the ``[start, end)`` memberships, ``payments`` the distinct payment rows.
    Columns: ``month``, ``n_active``, ``n_new``, ``n_returned``, ``n_lost`` and ``revenue_ntd``,
    what was paid in the month without cancellations.
    """
    revenue = payments.where(F.col("transaction_date").isNotNull()).groupBy(month_of("transaction_date").alias("month")).agg(
        F.sum(F.when(F.col("is_cancel") == 0, F.col("actual_amount_paid"))).cast("bigint").alias("revenue_ntd"))
    # From here on there is one row per month, few enough for a window over all of them.
    in_order = Window.orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    calendar = revenue.withColumn("until", until).select(
        F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("gap", "month"), "revenue_ntd")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return calendar.join(monthly_changes(intervals), "month", "left").select(
        "month",
        F.sum(count("n_new") + count("n_returned") - count("n_lost")).over(in_order).alias("n_active"),
        *(count(name).alias(name) for name in ("n_new", "n_returned", "n_lost")),
        F.when(F.col("gap") == 0, count("revenue_ntd")).otherwise(0).alias("revenue_ntd"),
    )
