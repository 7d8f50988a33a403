"""Source coverage, missing-source flags, imputation statistics and range validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.numeric import round_half_even
from retentio.operators.quantiles import exact_median, long_features

#: Inclusive value ranges the filled feature matrix must respect.
VALIDATION_RANGES = (
    ("avg_secs_per_day", -1.0, 86400.0),
    ("total_membership_days", -1.0, 5000.0),
    ("days_since_last_tx", -1.0, 2000.0),
    ("total_amount_paid", -1.0, 500000.0),
    ("completion_rate", -1.0, 1.0),
    ("skip_rate", -1.0, 1.0),
    ("auto_renew_pct", -1.0, 1.0),
    ("n_cancellations", -1.0, 100.0),
    ("bd", -2.0, 75.0),
)


def source_presence(labels: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame) -> DataFrame:
    """For each distinct labelled user, whether each source has a row with its key.

    The three sources are tagged, unioned and reduced per key in one partial
    aggregation (so a hot key is combined map-side), then left-joined to the labels.
    """
    tagged = (
        members.select("msno", F.lit(1).alias("m"), F.lit(0).alias("t"), F.lit(0).alias("l"))
        .unionByName(payments.select("msno", F.lit(0).alias("m"), F.lit(1).alias("t"), F.lit(0).alias("l")))
        .unionByName(logs.select("msno", F.lit(0).alias("m"), F.lit(0).alias("t"), F.lit(1).alias("l")))
    )
    presence = tagged.groupBy("msno").agg(
        F.max("m").alias("in_members"), F.max("t").alias("in_transactions"), F.max("l").alias("in_user_logs"),
    )
    users = labels.select("msno").distinct()
    return users.join(presence, "msno", "left").select(
        "msno", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("in_members", "in_transactions", "in_user_logs")]
    )


def coverage_report(presence: DataFrame) -> DataFrame:
    """Labelled users found in each source, in all three and in none, with percentages."""
    m, t, l_ = (F.col(c) == 1 for c in ("in_members", "in_transactions", "in_user_logs"))
    agg = presence.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(m).alias("members"),
        F.count_if(t).alias("transactions"),
        F.count_if(l_).alias("user_logs"),
        F.count_if(m & t & l_).alias("all_three"),
        F.count_if(~m & ~t & ~l_).alias("none"),
    )
    long = agg.unpivot("n", ["members", "transactions", "user_logs", "all_three", "none"], "source", "n_users")
    return long.select(
        "source", F.col("n_users").cast("bigint").alias("n_users"),
        round_half_even(F.try_divide(F.lit(100.0) * F.col("n_users"), F.col("n").cast("double")), 1).alias("pct"),
    )


def add_missingness_flags(matrix: DataFrame) -> DataFrame:
    """Flags computed before any fill: no payments, no demographics (no member row or
    NULL city), no logs, and paying-but-silent users (payments, never cancelled,
    logs, none recent). Never NULL."""
    has_tx = F.col("n_transactions_total").isNotNull()
    has_logs = F.col("total_days").isNotNull()
    return matrix.withColumns({
        "has_no_transactions": F.when(has_tx, 0).otherwise(1),
        "has_no_demographics": F.when(F.col("city").isNull(), 1).otherwise(0),
        "has_no_logs": F.when(has_logs, 0).otherwise(1),
        "inactive_payer": F.when(
            has_tx & (F.col("ever_canceled") == 0) & has_logs & (F.col("no_recent_log_flag") == 1), 1
        ).otherwise(0),
    })


def unobserved(matrix: DataFrame) -> F.Column:
    """True for users missing from all three sources."""
    return (F.col("has_no_transactions") == 1) & (F.col("has_no_demographics") == 1) & (F.col("has_no_logs") == 1)


def median_fill_values(matrix: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median of each column's non-NULL values and its NULL count, one row per column.

    Columns are unpivoted to (column, value) rows so that every median is computed
    by the distributed exact quantile, without a per-column value buffer."""
    long = long_features(matrix, columns, name_col="column_name")
    nulls = long.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).cast("bigint").alias("n_filled"))
    medians = exact_median(long, "value", ("column_name",))
    return nulls.join(medians, "column_name", "left").select("column_name", "median", "n_filled")


def validate(matrix: DataFrame, columns: list[str], ranges=VALIDATION_RANGES) -> DataFrame:
    """One verdict per range rule plus a no-NULLs rule, from a single aggregation.

    A range rule passes when the column has a value and all values lie in range;
    the no-NULLs rule counts NULL cells over ``columns``. Data is not changed.
    """
    aggs = []
    for name, lo, hi in ranges:
        c = F.col(name).cast("double")
        aggs += [F.min(c).alias(f"min__{name}"), F.max(c).alias(f"max__{name}"),
                 F.count_if(c.isNull()).alias(f"nul__{name}")]
    total_nulls = None
    for c in columns:
        term = F.count_if(F.col(c).isNull())
        total_nulls = term if total_nulls is None else total_nulls + term
    aggs.append(total_nulls.alias("nul__all"))
    wide = matrix.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("rule"), F.lit(lo).alias("min_allowed"), F.lit(hi).alias("max_allowed"),
            F.col(f"min__{name}").alias("observed_min"), F.col(f"max__{name}").alias("observed_max"),
            F.col(f"nul__{name}").cast("bigint").alias("n_null"),
            (F.col(f"min__{name}").isNotNull() & (F.col(f"min__{name}") >= lo) & (F.col(f"max__{name}") <= hi)).alias("passed"),
        )
        for name, lo, hi in ranges
    ]
    rows.append(F.struct(
        F.lit("no_nulls").alias("rule"), F.lit(None).cast("double").alias("min_allowed"),
        F.lit(None).cast("double").alias("max_allowed"), F.lit(None).cast("double").alias("observed_min"),
        F.lit(None).cast("double").alias("observed_max"), F.col("nul__all").cast("bigint").alias("n_null"),
        (F.col("nul__all") == 0).alias("passed"),
    ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


class ValidationFailed(ValueError):
    """The feature matrix broke at least one validation rule."""


def assert_valid(report: DataFrame) -> DataFrame:
    """Raise :class:`ValidationFailed` naming the failed rules of a :func:`validate`
    report (a handful of rows); return the report otherwise."""
    failed = [r["rule"] for r in report.where(~F.col("passed")).select("rule").collect()]
    if failed:
        raise ValidationFailed("feature validation failed: " + ", ".join(sorted(failed)))
    return report
