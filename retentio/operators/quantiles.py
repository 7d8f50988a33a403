"""Exact quantiles without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in a single
aggregation buffer. Here the answer is found in two passes instead:

1. A mergeable sketch (``percentile_approx``) gives, per group and requested
   quantile, a narrow value band that is guaranteed to contain the two order
   statistics the quantile interpolates between.
2. Values inside a band are counted one by one, those between two bands only
   together. So a task shuffles few rows besides the values near a quantile, and
   only these are ranked.

A group of ``n`` values ranks at most about ``8 n / accuracy`` distinct values per
quantile in one task (all of them when ``n`` is small), and a hot value is one row
with its count, never one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])


def _bands(vals: DataFrame, probs: list[float], g: list[str], accuracy: int) -> DataFrame:
    """Per group the number of values and, for each probability, the edges of its band."""
    delta = 4.0 / accuracy
    sketch = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - delta) for p in probs], accuracy).alias("_lo"),
        F.percentile_approx("_v", [min(1.0, p + delta) for p in probs], accuracy).alias("_hi"),
    )
    # Small groups are ranked whole: the band is unbounded below and above.
    small = F.col("_n") <= F.lit(4 * accuracy)
    edge = lambda name, whole: F.when(small, F.array(*[F.lit(whole)] * len(probs))).otherwise(F.col(name)).alias(name)
    return sketch.select(*g, "_n", edge("_lo", float("-inf")), edge("_hi", float("inf")))


def banded_counts(vals: DataFrame, bands: DataFrame, probs: list[float], g: list[str]) -> DataFrame:
    """How often each value ``_v`` inside a band occurs, per group; values between two bands are
    counted together, as a null. ``_place`` puts bands and gaps in order."""
    # One row per group: a bounded broadcast.
    near = _join_on(vals, F.broadcast(bands.drop("_n")), g)
    reached = [F.col("_v") >= F.col("_lo")[i] for i in range(len(probs))]
    passed = [F.col("_v") > F.col("_hi")[i] for i in range(len(probs))]
    place, inside = F.lit(0), F.lit(False)
    for r, p in zip(reached, passed):
        place, inside = place + r.cast("int") + p.cast("int"), inside | (r & ~p)
    return near.select(*g, place.alias("_place"), F.when(inside, F.col("_v")).alias("_v")).groupBy(*g, "_place", "_v").agg(
        F.count(F.lit(1)).alias("_c"))


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float], group_cols: tuple[str, ...] = (),
                    accuracy: int = ACCURACY) -> DataFrame:
    """Per group and probability ``p``: the value at position ``(n - 1) p`` of the
    group's sorted non-NULL values, interpolating linearly between neighbours.

    Returns ``group_cols..., prob, n, quantile``; groups without values are absent.

    The band table (one row per group) is broadcast, so ``group_cols`` should name a
    bounded grouping — segments, tiers, feature names — not a user key; the values
    themselves are never broadcast.
    """
    g = list(group_cols) or ["_all"]
    keys = group_cols or [F.lit(0).alias("_all")]
    vals = df.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bands = _bands(vals, probs, g, accuracy)
    upto = Window.partitionBy(*g).orderBy("_place", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = banded_counts(vals, bands, probs, g).withColumn("_upto", F.sum("_c").over(upto)).where(F.col("_v").isNotNull())
    position = F.col("prob") * (F.col("_n") - 1)
    targets = bands.select(*g, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob")).select(
        *g, "prob", "_n", F.floor(position).cast("bigint").alias("_r"), (position - F.floor(position)).alias("_frac"))
    # The value at 0-based rank r is the first distinct value whose running count exceeds r.
    picked = _join_on(ranked, F.broadcast(targets), g).groupBy(*g, "prob").agg(
        F.min(F.when(F.col("_upto") > F.col("_r"), F.col("_v"))).alias("_at_r"),
        F.min(F.when(F.col("_upto") > F.col("_r") + 1, F.col("_v"))).alias("_at_next"),
        F.first("_frac").alias("_frac"), F.first("_n").alias("n"),
    )
    nxt = F.coalesce(F.col("_at_next"), F.col("_at_r"))
    return picked.select(
        *group_cols, "prob", "n",
        F.when(F.col("_frac") == 0, F.col("_at_r")).otherwise(F.col("_at_r") + F.col("_frac") * (nxt - F.col("_at_r"))).alias("quantile"),
    )


def exact_median(df: DataFrame, value_col: str, group_cols: tuple[str, ...] = (), accuracy: int = ACCURACY) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, value_col, [0.5], group_cols, accuracy).select(*group_cols, F.col("quantile").alias("median"))


def long_features(df: DataFrame, features: list[str], name_col: str = "feature") -> DataFrame:
    """Unpivot feature columns into (feature, value) rows for per-feature statistics."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias(name_col), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_r")).select("_r.*")
