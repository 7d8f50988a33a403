"""Reproducible splits and exact-size samples.

Randomness comes from a seeded hash of the user key, so the same seed gives the
same users on every run and under any partitioning. Exact sizes come from exact
ranks (see :mod:`retentio.operators.ranking`), never from Bernoulli sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.hashing import uniform01
from retentio.operators.ranking import rank_within

SPLIT_SEED = 42


def stratified_split(df: DataFrame, label_col: str = "is_churn", seed: int = SPLIT_SEED,
                     train: float = 0.8, validation: float = 0.1, key: str = "msno") -> DataFrame:
    """Add ``split`` (train / validation / test) with the label mix preserved.

    Within a label with ``m`` users, the users ranked below ``round(train m)`` train,
    those below ``round((train + validation) m)`` validate and the rest test, so
    each share is its target rounded down or up and the three sum to ``m``.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"))
    cut1 = F.floor(F.col("_m") * F.lit(train) + F.lit(0.5))
    cut2 = F.floor(F.col("_m") * F.lit(train + validation) + F.lit(0.5))
    ranked = rank_within(df, label_col, seed, key=key)
    # One row per label value: a bounded broadcast.
    joined = ranked.join(F.broadcast(counts.select(label_col, cut1.alias("_c1"), cut2.alias("_c2"))), label_col)
    split = (F.when(F.col("_rank") <= F.col("_c1"), F.lit("train"))
             .when(F.col("_rank") <= F.col("_c2"), F.lit("validation")).otherwise(F.lit("test")))
    return joined.withColumn("split", split).drop("_rank", "_c1", "_c2")


def label_quotas(df: DataFrame, n: int, label_col: str = "is_churn") -> DataFrame:
    """Largest-remainder quotas: label ``c`` with ``m_c`` of ``N`` users gets
    ``floor(n' m_c / N)`` places with ``n' = min(n, N)``, and the leftover places go to
    the largest remainders, ties to the smaller label. Exact integer arithmetic."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"))
    total = Window.partitionBy()
    n_total = F.sum("_m").over(total)
    target = F.least(F.lit(n).cast("bigint"), n_total)
    with_base = counts.select(
        label_col, "_m",
        F.floor((target * F.col("_m")) / n_total).cast("bigint").alias("_base"),
        ((target * F.col("_m")) % n_total).alias("_rem"),
        target.alias("_target"),
    )
    leftover = F.col("_target") - F.sum("_base").over(total)
    order = Window.orderBy(F.col("_rem").desc(), F.col(label_col).asc())
    return with_base.select(
        label_col,
        (F.col("_base") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0)).alias("_quota"),
    )


def stratified_sample(df: DataFrame, n: int, label_col: str = "is_churn", seed: int = SPLIT_SEED,
                      key: str = "msno", replace: bool = False) -> DataFrame:
    """Exactly ``min(n, N)`` rows with per-label counts fixed by :func:`label_quotas`.

    Without replacement (the default) the rows are distinct and equally likely
    within a label. With ``replace=True`` each of a label's places independently
    draws one of the label's ranks uniformly, so a row may appear more than once;
    the draws are a generated table of quota size joined to the ranked rows.
    """
    quotas = label_quotas(df, n, label_col)
    if replace:
        counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"))
        # One row per label value, read once; the draws are then assigned to
        # labels by consecutive ranges of draw numbers.
        plan = sorted(quotas.join(counts, label_col).collect(), key=lambda r: r[label_col])
        total = sum(r["_quota"] for r in plan)
        label_of, size_of, start = None, None, 0
        draw = F.col("_draw")
        for r in plan:
            end = start + r["_quota"]
            hit = (draw >= start) & (draw < end)
            label_of = F.when(hit, F.lit(r[label_col])) if label_of is None else label_of.when(hit, F.lit(r[label_col]))
            size_of = F.when(hit, F.lit(r["_m"])) if size_of is None else size_of.when(hit, F.lit(r["_m"]))
            start = end
        draws = df.sparkSession.range(total).withColumnRenamed("id", "_draw")
        picked = draws.select("_draw", label_of.cast(df.schema[label_col].dataType).alias(label_col),
                              size_of.alias("_m"))
        picked = picked.withColumn("_rank", (F.floor(uniform01(seed, F.col("_draw")) * F.col("_m")) + 1).cast("bigint"))
        ranked = rank_within(df, label_col, seed + 1, key=key)
        return picked.select(label_col, "_rank", "_draw").join(ranked, [label_col, "_rank"]).drop("_rank", "_draw")
    ranked = rank_within(df, label_col, seed, key=key)
    # One row per label value: a bounded broadcast.
    return ranked.join(F.broadcast(quotas), label_col).where(F.col("_rank") <= F.col("_quota")).drop("_rank", "_quota")


def uniform_sample(df: DataFrame, n: int, seed: int = SPLIT_SEED, key: str = "msno") -> DataFrame:
    """Exactly ``min(n, N)`` distinct rows, every subset of that size equally likely:
    the rows with the ``n`` smallest seeded hashes. Planned as a per-partition top-n,
    so at most ``n`` rows per task move."""
    return df.withColumn("_u", uniform01(seed, key)).orderBy("_u", key).limit(n).drop("_u")
