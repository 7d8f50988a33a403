"""Exact global ranks and running sums without a single-partition window.

A window ordered over a whole table (no partition key) runs in one task. Here
rows are first cut into ordered buckets, per-bucket totals give each bucket an
offset (a table with one row per bucket, so broadcasting it is bounded), and
the running sum inside each bucket is a window partitioned by bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.hashing import uniform01


def descending_running_sums(df: DataFrame, score_col: str, sum_cols: list[str],
                            group_cols: tuple[str, ...] = (), n_buckets: int = 256) -> DataFrame:
    """For a table with one row per (group, distinct ``score_col``), add ``cum_<c>``: the
    sum of ``c`` over the group's rows whose score is greater than or equal to the row's.

    Bucket edges are approximate quantiles of the scores (a list of at most
    ``n_buckets`` doubles, the only thing that reaches the driver), so buckets hold
    similar numbers of distinct scores. Offsets come from a table of one row per
    (group, bucket), bounded by the bucket parameter times the group count.
    """
    g = list(group_cols)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = sorted({float(e) for e in df.approxQuantile(score_col, probs, 1.0 / (4 * n_buckets))}) if probs else []
    splits = [float("-inf")] + edges + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=score_col, outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn(score_col, F.col(score_col).cast("double"))
    )
    totals = bucketed.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*g).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    with_offsets = bucketed.join(F.broadcast(offsets), [*g, "_bucket"])
    w = Window.partitionBy(*g, "_bucket").orderBy(F.col(score_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return with_offsets.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(w)).alias(f"cum_{c}") for c in sum_cols],
    )


def rank_within(df: DataFrame, group_col: str, seed: int, key: str = "msno", n_buckets: int = 1024) -> DataFrame:
    """Add ``_rank`` (1-based) ordering rows at random within each value of ``group_col``.

    The random order is a seeded hash of ``key``, so it is the same on every run
    and partitioning. Rows are bucketed by the hash's top bits; each bucket of a
    group gets the count of the group's rows in earlier buckets as an offset, so
    no task ever holds a whole group.
    """
    u = uniform01(seed, key)
    keyed = df.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * F.lit(n_buckets)).cast("int"))
    counts = keyed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # groups x n_buckets rows at most: bounded by the bucket parameter and the group count.
    joined = keyed.join(F.broadcast(offsets), [group_col, "_bucket"])
    w = Window.partitionBy(group_col, "_bucket").orderBy("_u", key)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(w)).drop("_u", "_bucket", "_off")
