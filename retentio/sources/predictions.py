"""Saved churn predictions of older and current releases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def load_predictions(spark: SparkSession, *paths: str) -> DataFrame:
    """Prediction tables read as one, with the current column names.

    Older tables call the full model's probability ``prob_calibrated``; it becomes
    ``prob_churn_full`` unless the table has that column too. Columns are matched by name.
    """
    def current(table: DataFrame) -> DataFrame:
        return table if "prob_churn_full" in table.columns else table.withColumnRenamed("prob_calibrated", "prob_churn_full")

    return reduce(DataFrame.unionByName, (current(spark.read.parquet(path)) for path in paths))
