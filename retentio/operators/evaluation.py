"""Scoring quality: AUROC, average precision, calibration and confusion counts.

Scores are first reduced to one row per distinct score with its churner and
non-churner counts (a partial aggregation), then ranked with exact running sums
over score-ordered buckets; no step holds the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.ranking import descending_running_sums


def _score_counts(scored: DataFrame, score_col: str, label_col: str, group_cols: tuple[str, ...]) -> DataFrame:
    return scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        *group_cols, F.col(score_col).cast("double").alias("score")
    ).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) != 1).alias("neg"),
    )


def _summarise(cum: DataFrame, group_cols: tuple[str, ...], *aggs) -> DataFrame:
    return cum.groupBy(*group_cols).agg(*aggs) if group_cols else cum.agg(*aggs)


def auroc(scored: DataFrame, score_col: str = "prob_churn", label_col: str = "is_churn",
          group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half; NULL without
    both classes. With ``group_cols``, one row per group."""
    return auroc_of_counts(_score_counts(scored, score_col, label_col, group_cols), group_cols)


def auroc_of_counts(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`auroc`, from the churners (``pos``) and others (``neg``) at each distinct ``score``."""
    cum = descending_running_sums(counts, "score", ["pos"], group_cols)
    # Churners strictly above a score = inclusive running sum less the score's own.
    contrib = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") * F.lit(0.5))
    agg = _summarise(cum, group_cols, F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                     F.sum(contrib).alias("_area"))
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return agg.select(
        *group_cols, n_pos.alias("n_pos"), n_neg.alias("n_neg"),
        F.when((n_pos > 0) & (n_neg > 0), F.col("_area") / (n_pos.cast("double") * n_neg.cast("double"))).alias("auroc"),
    )


def average_precision(scored: DataFrame, score_col: str = "prob_churn", label_col: str = "is_churn",
                      group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Step-wise average precision: each distinct score is one step, weighted by its
    share of churners, at the precision of all users scoring at least as high."""
    counts = _score_counts(scored, score_col, label_col, group_cols).withColumn("n", F.col("pos") + F.col("neg"))
    cum = descending_running_sums(counts, "score", ["pos", "n"], group_cols)
    agg = _summarise(cum, group_cols, F.sum("pos").alias("n_pos"),
                     F.sum(F.col("pos").cast("double") * F.col("cum_pos") / F.col("cum_n")).alias("_weighted"))
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    return agg.select(
        *group_cols, n_pos.alias("n_pos"),
        F.when(n_pos > 0, F.col("_weighted") / n_pos.cast("double")).alias("average_precision"),
    )


def confusion_at_threshold(scored: DataFrame, threshold: float = 0.30, score_col: str = "prob_churn",
                           label_col: str = "is_churn") -> DataFrame:
    """tp, fp, fn, tn, precision, recall and flagged count at ``score >= threshold``."""
    flagged = F.col(score_col) >= threshold
    churner = F.col(label_col) == 1
    agg = scored.agg(
        F.count_if(flagged & churner).alias("tp"),
        F.count_if(flagged & ~churner).alias("fp"),
        F.count_if(~flagged & churner).alias("fn"),
        F.count_if(~flagged & ~churner).alias("tn"),
    )
    return agg.select(
        "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
        (F.col("tp") + F.col("fp")).alias("flagged"),
    )


def calibration_curve(scored: DataFrame, n_bins: int = 10, score_col: str = "prob_churn",
                      label_col: str = "is_churn") -> DataFrame:
    """Mean score and observed churn in equal-width bins of [0, 1]. A score's bin is
    the number of inner edges strictly below it, so an edge goes to the lower bin."""
    s = F.col(score_col)
    bin_expr = F.lit(0)
    for i in range(1, n_bins):
        bin_expr = bin_expr + F.when(s > F.lit(i / n_bins), 1).otherwise(0)
    return scored.where(s.isNotNull()).groupBy(bin_expr.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(s).alias("mean_score"),
        F.avg(label_col).alias("observed_rate"),
    )


def segment_calibration(scored: DataFrame, score_col: str = "prob_churn", label_col: str = "is_churn",
                        suspect_delta: float = 0.05) -> DataFrame:
    """Observed against mean predicted churn per segment, ordered by observed churn."""
    agg = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(label_col).alias("actual_churn"),
        F.avg(score_col).alias("predicted_churn"),
    ).withColumn("delta", F.col("predicted_churn") - F.col("actual_churn"))
    order = Window.orderBy(F.col("actual_churn").desc_nulls_last(), F.col("segment").asc_nulls_last())
    return agg.select(
        "segment", "n_users", "actual_churn", "predicted_churn", "delta",
        (F.abs("delta") > F.lit(suspect_delta)).alias("suspect"),
        F.row_number().over(order).alias("order_rank"),
    )


def top_risk_users(scored: DataFrame, n: int = 100, score_col: str = "prob_churn") -> DataFrame:
    """The ``n`` highest-scoring users (ties by key, binary order). Spark plans the
    order-plus-limit as a per-partition top-n, so only ``n`` rows per task move."""
    top = scored.select("msno", "segment", score_col).orderBy(
        F.col(score_col).desc_nulls_last(), F.col("msno").asc()
    ).limit(n)
    w = Window.orderBy(F.col(score_col).desc_nulls_last(), F.col("msno").asc())
    return top.select(F.row_number().over(w).alias("risk_rank"), "msno", "segment", F.col(score_col).alias("prob_churn"))


def majority_baseline(split_users: DataFrame, label_col: str = "is_churn", split_col: str = "split") -> DataFrame:
    """Score validation users with the training majority class (0 on a tie) and
    report the AUROC of that constant: 0.5 with both classes, else NULL.

    One aggregation over the split-tagged users gives every count at once."""
    is_train = F.col(split_col) == "train"
    is_val = F.col(split_col) == "validation"
    label = F.col(label_col)
    agg = split_users.agg(
        F.count_if(is_train & (label == 1)).alias("_train_pos"),
        F.count_if(is_train & (label == 0)).alias("_train_neg"),
        F.count_if(is_val).alias("n_validation"),
        F.count_if(is_val & (label == 1)).alias("_val_pos"),
        F.count_if(is_val & (label == 0)).alias("_val_neg"),
    )
    return agg.select(
        F.when(F.col("_train_pos") > F.col("_train_neg"), 1).otherwise(0).alias("majority_class"),
        "n_validation",
        F.when((F.col("_val_pos") > 0) & (F.col("_val_neg") > 0), F.lit(0.5)).alias("auroc"),
    )
