"""Lifetime value: Weibull churn lifetimes, hazards, expected paid months and survival.

A user's one-month churn probability ``p`` fixes the scale of a Weibull lifetime
with shape ``k``: ``S(t) = exp(-(t / lambda)^k) = (1 - p)^(t^k)``. Each month a
user also leaves for structural reasons with probability ``s``; a month pays
only if the user survives both. The expected number of paid months over a
horizon ``H`` is therefore ``sum_{t=1..H} (1 - s)^t (1 - p)^(t^k)``, which is
computed exactly, per row, with no simulation and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.numeric import clip
from retentio.operators.quantiles import exact_median

#: Defaults of the value model: Weibull shape, horizon in months, monthly revenue
#: in NTD, monthly structural churn, and the NTD per USD rate of the reports.
SHAPE = 0.95
HORIZON = 12
MONTHLY_REVENUE = 149.0
STRUCTURAL_CHURN = 0.025
NTD_PER_USD = 30.0
P_MIN = 1e-6
P_MAX = 1.0 - 1e-6


def clipped_probability(p: Column | str) -> Column:
    """``p`` clipped to ``[1e-6, 1 - 1e-6]`` so that logs and powers stay finite."""
    return clip(p, P_MIN, P_MAX)


def weibull_lambda(p_clipped: Column | str, shape: float = SHAPE) -> Column:
    """Weibull scale whose survival at month 1 equals ``1 - p``: ``(-ln(1 - p))^(-1/k)``."""
    p = F.col(p_clipped) if isinstance(p_clipped, str) else p_clipped
    return F.pow(-F.log(F.lit(1.0) - p), F.lit(-1.0 / shape))


def expected_months(p_clipped: Column | str, shape: float = SHAPE, horizon: int = HORIZON,
                    structural_churn: float = STRUCTURAL_CHURN) -> Column:
    """Exact expected paid months; the horizon is unrolled into plain arithmetic so
    the expression stays inside generated code."""
    p = F.col(p_clipped) if isinstance(p_clipped, str) else p_clipped
    keep = F.lit(1.0) - p
    terms = [
        F.lit((1.0 - structural_churn) ** t) * F.pow(keep, F.lit(float(t) ** shape))
        for t in range(1, horizon + 1)
    ]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def add_weibull_scale(scored: DataFrame, prob_col: str = "prob_churn", shape: float = SHAPE) -> DataFrame:
    """Add ``p_clipped`` and ``weibull_lambda``."""
    return scored.withColumn("p_clipped", clipped_probability(prob_col)).withColumn(
        "weibull_lambda", weibull_lambda("p_clipped", shape)
    )


def hazard_schedule(scaled: DataFrame, shape: float = SHAPE, horizon: int = HORIZON,
                    key: str = "msno") -> DataFrame:
    """One row per key and month ``1..horizon`` with hazard ``1 - S(t)/S(t-1)``.

    With ``S(t) = (1 - p)^(t^k)`` the ratio is ``(1 - p)^(t^k - (t-1)^k)``, so no
    division is needed and month 1 equals ``p``.
    """
    steps = F.array(*[
        F.struct(F.lit(t).alias("month"), F.lit(float(t) ** shape - float(t - 1) ** shape).alias("exponent"))
        for t in range(1, horizon + 1)
    ])
    exploded = scaled.select(key, "p_clipped", F.explode(steps).alias("step"))
    return exploded.select(
        key,
        F.col("step.month").alias("month"),
        (F.lit(1.0) - F.pow(F.lit(1.0) - F.col("p_clipped"), F.col("step.exponent"))).alias("hazard"),
    )


def project_ltv(scored: DataFrame, prob_col: str = "prob_churn", shape: float = SHAPE,
                horizon: int = HORIZON, monthly_revenue: float = MONTHLY_REVENUE,
                structural_churn: float = STRUCTURAL_CHURN) -> DataFrame:
    """Add ``weibull_lambda``, ``expected_months`` and ``ltv_12m`` to a scored table;
    every input column is kept."""
    p = clipped_probability(prob_col)
    months = expected_months(p, shape, horizon, structural_churn)
    return scored.withColumns({
        "weibull_lambda": weibull_lambda(p, shape),
        "expected_months": months,
    }).withColumn("ltv_12m", F.lit(float(monthly_revenue)) * F.col("expected_months"))


def survival_curves(scored: DataFrame, prob_col: str = "prob_churn", group_col: str = "segment",
                    shape: float = SHAPE, horizon: int = HORIZON, structural_churn: float = 0.0) -> DataFrame:
    """Survival for months ``0..horizon`` at each group's mean score.

    The mean is a partial aggregation; the per-group rows are then expanded by a
    fixed month grid, so the output has ``groups x (horizon + 1)`` rows.
    """
    means = scored.groupBy(group_col).agg(F.avg(prob_col).alias("_q"))
    months = F.array(*[F.lit(t) for t in range(0, horizon + 1)])
    q = clipped_probability("_q")
    return means.select(group_col, q.alias("_q"), F.explode(months).alias("month")).select(
        group_col,
        "month",
        (F.pow(F.lit(1.0) - F.col("_q"), F.pow(F.col("month").cast("double"), F.lit(shape)))
         * F.pow(F.lit(1.0 - structural_churn), F.col("month").cast("double"))).alias("survival"),
    )


def lifetime_distribution(ltv: DataFrame, bins: int = 50, threshold: float = 0.30,
                          value_col: str = "expected_months", prob_col: str = "prob_churn") -> DataFrame:
    """Mean, median and an equal-width histogram of expected months, overall and per risk tier.

    Each tier's histogram spans its own ``[min, max]``; the maximum falls in the
    last bin and a constant tier puts everything in bin 0. The per-tier statistics
    are a three-row table, broadcast back to bin the values.
    """
    x = F.col(value_col)
    p = F.col(prob_col)
    tier = F.when(p >= threshold, F.lit("high")).when(p < threshold, F.lit("low"))
    tiered = ltv.where(x.isNotNull()).select(
        x.alias("x"), F.explode(F.array(F.lit("all"), tier)).alias("tier")
    ).where(F.col("tier").isNotNull())
    stats = tiered.groupBy("tier").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n_group"),
        F.avg("x").alias("mean_months"),
    ).join(exact_median(tiered, "x", ("tier",)).withColumnRenamed("median", "median_months"), "tier")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bin_expr = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))),
                F.lit(bins - 1)).cast("int")
    )
    # At most three tiers, so the statistics table is tiny by construction.
    counts = tiered.join(F.broadcast(stats.select("tier", "lo", "hi")), "tier").select(
        "tier", bin_expr.alias("bin")
    ).groupBy("tier", "bin").agg(F.count(F.lit(1)).alias("n_users"))
    return counts.join(F.broadcast(stats), "tier").select(
        "tier",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        "n_users", "n_group", "mean_months", "median_months",
    )
