"""The per-user feature matrix: labels joined to payment, member and listening features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators import activity, members, transactions
from retentio.operators.quality import add_missingness_flags, unobserved

FLAG_COLUMNS = ("has_no_transactions", "has_no_demographics", "has_no_logs", "inactive_payer")

#: Every column of the matrix after the key and label, in order.
FEATURE_COLUMNS = (
    *transactions.FEATURE_COLUMNS, *members.FEATURE_COLUMNS, *activity.FEATURE_COLUMNS, *FLAG_COLUMNS,
)
MATRIX_COLUMNS = ("msno", "is_churn", *FEATURE_COLUMNS)

#: Columns that can be missing before the fill: payment and listening features and age.
IMPUTABLE_COLUMNS = (*transactions.FEATURE_COLUMNS, *activity.FEATURE_COLUMNS, "bd")

#: The missing-source flag within whose groups a column's gaps are filled by medians.
GAP_GROUPS = {
    "has_no_transactions": transactions.FEATURE_COLUMNS, "has_no_logs": activity.FEATURE_COLUMNS,
    "has_no_demographics": ("bd",),
}

#: Clustering features: payment and listening features plus three flags.
CLUSTERING_FEATURES = (
    *transactions.FEATURE_COLUMNS, *activity.FEATURE_COLUMNS,
    "has_no_demographics", "has_no_logs", "inactive_payer",
)

#: Churn-model feature lists: behavioural, and full (behavioural plus demographics).
BEHAVIOURAL_FEATURES = (
    *transactions.FEATURE_COLUMNS, *activity.FEATURE_COLUMNS,
    "has_no_transactions", "has_no_logs", "inactive_payer",
)
FULL_FEATURES = (*BEHAVIOURAL_FEATURES, "bd", "gender", "city", "registered_via", "has_no_demographics")

#: The fill value of the default strategy, and the cap applied after validation.
FILL_VALUE = -1
SECONDS_CAP = 86400.0


def assemble(labels: DataFrame, tx_features: DataFrame, member_feats: DataFrame, activity_feats: DataFrame,
             keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """Left-join the three per-user feature tables to the labels and add the flags.

    Every labelled user keeps one row (each feature table has one row per key);
    unlabelled users never appear. Flags are computed before any fill. ``keys`` has a
    second column where labels and features belong to one of several dates.
    """
    joined = (
        labels.select(*keys, "is_churn")
        .join(tx_features, list(keys), "left")
        .join(member_feats, "msno", "left")
        .join(activity_feats, list(keys), "left")
    )
    return add_missingness_flags(joined).select(*(k for k in keys if k != "msno"), *MATRIX_COLUMNS)


def drop_unobserved(flagged: DataFrame) -> DataFrame:
    """Remove users found in none of the three sources."""
    return flagged.where(~unobserved(flagged))


def fill_missing(matrix: DataFrame, value: int = FILL_VALUE) -> DataFrame:
    """Replace every remaining NULL feature with ``value`` (the sentinel strategy)."""
    return matrix.fillna(value, subset=list(FEATURE_COLUMNS))


def impute(matrix: DataFrame, strategy: str = "sentinel", columns: tuple[str, ...] = IMPUTABLE_COLUMNS,
           group_cols: tuple[str, ...] = (), value: int = FILL_VALUE) -> DataFrame:
    """Fill NULLs in ``columns`` by one of three strategies.

    * ``sentinel``: the constant ``value`` (-1 by default), as the pipeline does.
    * ``observed_median``: each column's exact median over all non-NULL values.
    * ``group_median``: each column's exact median within the groups of
      ``group_cols`` (for example the missing-source flags), falling back to NULL
      when a group has no value for the column.

    Medians come from the distributed exact quantile; the per-group medians are
    joined back on the group keys, one row per group.
    """
    from retentio.operators.quantiles import exact_median, long_features

    cols = list(columns)
    if strategy == "sentinel":
        return matrix.fillna(value, subset=cols)
    if strategy == "observed_median":
        medians = exact_median(long_features(matrix, cols), "value", ("feature",)).collect()
        fills = {r["feature"]: r["median"] for r in medians if r["median"] is not None}
        return matrix.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c]).cast(matrix.schema[c].dataType))
                                   for c in cols if c in fills})
    if strategy == "group_median":
        g = list(group_cols)
        long = matrix.select(*g, F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("_r")).select(*g, "_r.*")
        med = exact_median(long, "value", (*g, "feature"))
        wide = med.groupBy(*g).pivot("feature", cols).agg(F.first("median"))
        wide = wide.select(*g, *[F.col(c).alias(f"_med_{c}") for c in cols])
        joined = matrix.join(wide, g, "left")
        return joined.withColumns({
            c: F.coalesce(F.col(c), F.col(f"_med_{c}").cast(matrix.schema[c].dataType)) for c in cols
        }).drop(*[f"_med_{c}" for c in cols])
    raise ValueError(f"unknown imputation strategy {strategy!r}")


def cap_seconds(matrix: DataFrame) -> DataFrame:
    """Cap seconds per day at one day, after validation has seen the values."""
    return matrix.withColumn("avg_secs_per_day", F.least(F.col("avg_secs_per_day"), F.lit(SECONDS_CAP)))
