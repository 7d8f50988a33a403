"""Segment profiles: per-segment feature means, their heatmap scaling and churn by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.numeric import round_half_even


def segment_profile(segmented: DataFrame, features: list[str], digits: int = 3) -> DataFrame:
    """Mean of each feature per segment, rounded half to even, one row per (feature, segment).

    One partial aggregation by segment yields a segments x features table, which
    is then unpivoted; no user row is shuffled more than once."""
    wide = segmented.groupBy("segment").agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features])
    long = wide.unpivot("segment", features, "feature", "value")
    return long.select("feature", "segment", round_half_even("value", digits).alias("value"))


def profile_wide(profile: DataFrame, segments: list[int]) -> DataFrame:
    """The profile as features x segments: one row per feature, one column per segment id."""
    return profile.groupBy("feature").pivot("segment", segments).agg(F.first("value"))


def scale_within_segment(profile: DataFrame, axis: str = "segment") -> DataFrame:
    """Min-max scale profile values within each segment (``axis="segment"``) or
    within each feature across segments (``axis="feature"``); a constant group
    keeps its values.

    Partitions hold one segment's feature rows (or one feature's segment rows), a
    number fixed by the feature list and the segment count."""
    if axis not in ("segment", "feature"):
        raise ValueError("axis must be 'segment' or 'feature'")
    w = Window.partitionBy(axis)
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    return profile.select(
        "feature", "segment",
        F.when(hi == lo, F.col("value")).otherwise((F.col("value") - lo) / (hi - lo)).alias("scaled"),
    )


def churn_by_segment(segmented: DataFrame) -> DataFrame:
    """Churn rate per segment ranked from highest, plus a NULL-segment row with the
    user-weighted overall rate (a rollup of the same aggregation)."""
    agg = segmented.rollup("segment").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("is_churn").alias("churn_rate"),
        F.grouping("segment").alias("_total"),
    )
    w = Window.partitionBy("_total").orderBy(F.col("churn_rate").desc_nulls_last(), F.col("segment").asc())
    return agg.select(
        "segment", "n_users", "churn_rate",
        F.when(F.col("_total") == 0, F.row_number().over(w)).alias("churn_rank"),
    )
