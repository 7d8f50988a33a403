"""Member records: demographic features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Plausible ages, inclusive; any other age (or none) becomes the sentinel -2.
MIN_AGE, MAX_AGE = 8, 75
IMPLAUSIBLE_AGE = -2

FEATURE_COLUMNS = ("city", "bd", "gender", "registered_via")


def member_features(members: DataFrame) -> DataFrame:
    """One row per member: age kept when plausible else -2; gender 1 for exactly
    ``male``, 0 for exactly ``female``, 2 otherwise (case-sensitive, untrimmed);
    city and sign-up channel unchanged.

    Rows repeated for a member are identical copies, so the per-key dedupe keeps
    any one of them; it is a partial aggregation and collapses copies map-side.
    """
    one = members.dropDuplicates(["msno"])
    bd = F.col("bd")
    gender = F.col("gender")
    return one.select(
        "msno",
        "city",
        F.when(bd.between(MIN_AGE, MAX_AGE), bd).otherwise(F.lit(IMPLAUSIBLE_AGE)).alias("bd"),
        F.when(gender == "male", 1).when(gender == "female", 0).otherwise(2).alias("gender"),
        "registered_via",
    )
