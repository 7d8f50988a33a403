"""Rows of a corpus with a key of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.sinks import materialize


def has_unique_ids(table: DataFrame, key: str = "doc_id") -> bool:
    """Whether every row has an id and no two share one."""
    rows, ids = table.agg(F.count(F.lit(1)), F.countDistinct(F.col(key).cast("long"))).first()
    return rows == ids


def keyed_rows(table: DataFrame, key: str = "doc_id") -> DataFrame:
    """``table`` as ``document`` (a struct of all columns) and ``row``, a number that no two rows
    share and that rises with ``key``; rows without an id come last.

    Where ids are complete and unique they are the numbers. Otherwise the rows are numbered in
    order and stored, so that every later read finds the same numbers.
    """
    own = table.select(F.struct("*").alias("document"), F.col(key).cast("long").alias("row"))
    if has_unique_ids(table, key):
        return own
    ordered = own.orderBy(F.col("row").asc_nulls_last(), F.xxhash64(F.to_json("document")))
    return materialize(ordered.select("document", F.monotonically_increasing_id().alias("row")), "numbered-rows")
