"""How far the distribution of each feature has moved between two groups of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.ranking import descending_running_sums


def feature_drift(before: DataFrame, now: DataFrame, features: list[str], decimals: int = 6) -> DataFrame:
    """Mean of each feature in both groups and the largest gap between their distributions.

    ``max_gap`` is the two-sample Kolmogorov-Smirnov statistic: the largest difference, over all x,
    between the shares of users whose value is at most x, with values rounded to ``decimals``. The
    values must not be null. All results are null if a group is empty.
    """
    groups = {"before": before, "now": now}
    sizes = {name: group.count() for name, group in groups.items()}
    if not all(sizes.values()):
        nothing = [F.lit(None).cast("double").alias(c) for c in ("mean_before", "mean_now", "max_gap")]
        return before.sparkSession.createDataFrame([(f,) for f in features], "feature string").select("feature", *nothing)
    values = reduce(DataFrame.unionByName, (
        group.select(F.lit(name).alias("group"), F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("exact")) for f in features])).alias("v"))
        for name, group in groups.items())).select("group", "v.*")
    # One row per feature and distinct value, combined before the shuffle.
    counts = values.groupBy("feature", F.round("exact", decimals).alias("value")).agg(*(
        stat for name in groups for stat in (
            F.count_if(F.col("group") == name).alias(f"n_{name}"),
            F.sum(F.when(F.col("group") == name, F.col("exact"))).alias(f"sum_{name}"))))
    ranked = descending_running_sums(counts, "value", ["n_before", "n_now"], ("feature",))
    gap = F.abs(F.col("cum_n_before") / sizes["before"] - F.col("cum_n_now") / sizes["now"])
    return ranked.groupBy("feature").agg(
        *((F.sum(f"sum_{name}") / size).alias(f"mean_{name}") for name, size in sizes.items()), F.max(gap).alias("max_gap"))
