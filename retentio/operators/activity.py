"""Daily listening logs: per-user rollups, mergeable partials and listening features.

A rollup holds only sums, minima, maxima and counts, so partials over any split
of the rows merge into the rollup of all rows; rates are always ratios of
merged sums, never averages of rates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.dates import as_date, parse_yyyymmdd
from retentio.functions.numeric import clip, ratio_or_zero

#: Seconds in a day: a day's listening is clipped to [0, SECONDS_PER_DAY].
SECONDS_PER_DAY = 86400.0

ROLLUP_COLUMNS = (
    "total_days", "total_secs", "total_plays", "total_unique_songs", "num_100_sum", "num_25_sum",
    "first_active_date", "last_active_date",
)
RATE_COLUMNS = ("avg_secs_per_day", "avg_plays_per_day", "completion_rate", "skip_rate")

#: The eight listening features, in feature-matrix order.
FEATURE_COLUMNS = (
    "completion_rate", "skip_rate", "avg_secs_per_day", "days_since_last_active",
    "listening_tenure_days", "no_recent_log_flag", "total_days", "total_plays",
)


def _yyyymmdd(value) -> int:
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def clean_logs(logs: DataFrame, cutoff: str | _dt.date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: parsed date, plays across the five completion buckets, and seconds
    clipped to one day (NULL stays NULL). With ``cutoff`` only rows dated on or
    before it are kept; the test is on the raw integer so Parquet can skip data.
    Columns named in ``keep`` stay as they are."""
    if cutoff is not None:
        logs = logs.where(F.col("date") <= F.lit(_yyyymmdd(cutoff)))
    return logs.select(
        *keep, "msno",
        parse_yyyymmdd("date", strict=True).alias("date"),
        (F.col("num_25") + F.col("num_50") + F.col("num_75") + F.col("num_985") + F.col("num_100")).alias("plays"),
        "num_25", "num_100", "num_unq",
        clip("total_secs", 0.0, SECONDS_PER_DAY).alias("secs"),
    )


def rollup(clean: DataFrame, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """Per-key sums of a cleaned log: a row count (every row counts, repeats too),
    clipped seconds (0 when all NULL), plays, distinct-song counts, full plays,
    skips, and the first and last active dates. A partial aggregation, so a hot
    key is combined on the map side before any shuffle."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_days"),
        F.coalesce(F.sum("secs"), F.lit(0.0)).alias("total_secs"),
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.sum("num_unq").cast("bigint").alias("total_unique_songs"),
        F.sum("num_100").cast("bigint").alias("num_100_sum"),
        F.sum("num_25").cast("bigint").alias("num_25_sum"),
        F.min("date").alias("first_active_date"),
        F.max("date").alias("last_active_date"),
    )


def merge_rollups(partials: DataFrame, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """Merge partial rollups: sums of sums, earliest first date, latest last date."""
    return partials.groupBy(*keys).agg(
        F.sum("total_days").cast("bigint").alias("total_days"),
        F.sum("total_secs").alias("total_secs"),
        F.sum("total_plays").cast("bigint").alias("total_plays"),
        F.sum("total_unique_songs").cast("bigint").alias("total_unique_songs"),
        F.sum("num_100_sum").cast("bigint").alias("num_100_sum"),
        F.sum("num_25_sum").cast("bigint").alias("num_25_sum"),
        F.min("first_active_date").alias("first_active_date"),
        F.max("last_active_date").alias("last_active_date"),
    )


def with_rates(rolled: DataFrame) -> DataFrame:
    """Add per-day and completion rates from the rollup's sums; 0 on a zero denominator."""
    return rolled.withColumns({
        "avg_secs_per_day": ratio_or_zero("total_secs", "total_days"),
        "avg_plays_per_day": ratio_or_zero("total_plays", "total_days"),
        "completion_rate": ratio_or_zero("num_100_sum", "total_plays"),
        "skip_rate": ratio_or_zero("num_25_sum", "total_plays"),
    })


def activity_features(clean: DataFrame, cutoff: str | _dt.date, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """The eight listening features as of ``cutoff`` from cleaned rows dated up to it.

    ``cutoff`` may also name a DATE column in ``keys`` (one as-of date per row).
    """
    c = F.col(cutoff) if isinstance(cutoff, str) and cutoff in keys else F.lit(as_date(cutoff))
    return features_of_rollup(rollup(clean, keys), c, keys)


def features_of_rollup(rolled: DataFrame, c: F.Column, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """The eight listening features from a rollup of the rows dated up to ``c``."""
    return with_rates(rolled).select(
        *keys,
        "completion_rate", "skip_rate", "avg_secs_per_day",
        F.datediff(c, "last_active_date").alias("days_since_last_active"),
        F.datediff("last_active_date", "first_active_date").alias("listening_tenure_days"),
        F.when(F.col("last_active_date") < F.add_months(c, -6), 1).otherwise(0).alias("no_recent_log_flag"),
        "total_days", "total_plays",
    )


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Rows, plays and seconds of a cleaned log per user and calendar month."""
    return clean.groupBy("msno", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum("secs"), F.lit(0.0)).alias("secs"),
    )


def listening_trend(monthly: DataFrame, cutoff: str | _dt.date, months: int = 6) -> DataFrame:
    """Listening of the last ``months`` calendar months up to ``cutoff``, per user with any.

    ``plays_trend`` is the least-squares slope of monthly plays; a month without rows counts as
    zero plays. Month numbers are taken about their mean, so such a month adds nothing to the sum.
    """
    number = F.lit(months) - F.months_between(F.trunc(F.lit(as_date(cutoff)), "month"), "month")
    from_middle = number - F.lit((months + 1) / 2)
    return monthly.where((number >= 1) & (number <= months)).groupBy("msno").agg(
        F.count(F.lit(1)).cast("int").alias("active_months"),
        F.sum("days").alias("days_6m"),
        F.sum("plays").alias("plays_6m"),
        F.sum("secs").alias("secs_6m"),
        (F.sum(from_middle * F.col("plays")) / F.lit(months * (months ** 2 - 1) / 12)).alias("plays_trend"),
    )
