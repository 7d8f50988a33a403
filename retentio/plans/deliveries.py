"""A stored listening rollup that takes in log extracts one delivery after the other.

An extract can be delivered again with corrections. Its old rows cannot be subtracted from the
rollup, because the earliest and latest dates do not say which extract they came from. So the
store also keeps the rollup of every extract by itself, and a list of which one is the newest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import activity
from retentio.sources.sinks import latest_version, new_version

#: Each version of the store holds the rollup of the extracts that arrived with it (``partials``),
#: the rollup of all current extracts (``rollup``), and the list of those (``extracts``), which is
#: written last and so marks the version as complete.
COMPLETE = "extracts/_SUCCESS"
EXTRACTS = "extract string, source string, version string"


def known_extracts(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """For each extract in the store the source it came from and the version with its rollup."""
    current = latest_version(spark, root, COMPLETE)
    # One row per extract.
    rows = spark.read.schema(EXTRACTS).parquet(f"{current}/extracts").collect() if current else []
    return {row["extract"]: (row["source"], row["version"]) for row in rows}


def current_partials(spark: SparkSession, known: dict[str, tuple[str, str]]) -> DataFrame:
    """The rollups of all current extracts: ``extract``, ``msno`` and the rollup columns."""
    by_version: dict[str, list[str]] = {}
    for extract, (_, version) in known.items():
        by_version.setdefault(version, []).append(extract)
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{version}/partials").where(F.col("extract").isin(extracts))
        for version, extracts in by_version.items()))


def merge_deliveries(spark: SparkSession, root: str, logs: DataFrame, sources: dict[str, str | None]) -> None:
    """Fold a delivery of one or more log extracts into the store at ``root``.

    ``logs`` has the columns of a listening log and ``extract``, the name of the extract that a
    row belongs to. ``sources`` names the delivered extracts, each with a text that tells one
    delivery from another (or ``None``). A name that the store knows replaces what that extract
    contributed, also by nothing if no row carries it.

    All extracts of a delivery are rolled up in one pass. New ones are added to the stored
    rollup; a replacement merges the small rollups of all extracts again, never their logs. A
    stop at any point leaves the last complete version in force. One delivery at a time.
    """
    known = known_extracts(spark, root)
    previous = latest_version(spark, root, COMPLETE)
    version = new_version(root)
    rows = activity.clean_logs(logs, keep=("extract",)).where(F.col("extract").isin(list(sources)))
    # Sorted, so that a read of some extracts skips the others.
    activity.rollup(rows, ("extract", "msno")).sortWithinPartitions("extract").write.parquet(f"{version}/partials")
    merged = known | {extract: (source, version) for extract, source in sources.items()}
    if previous and known.keys().isdisjoint(sources):
        columns = ("msno", *activity.ROLLUP_COLUMNS)
        parts = spark.read.parquet(f"{previous}/rollup").select(*columns).unionByName(
            spark.read.parquet(f"{version}/partials").select(*columns))
    else:
        parts = current_partials(spark, merged)
    activity.with_rates(activity.merge_rollups(parts)).write.parquet(f"{version}/rollup")
    spark.createDataFrame([(extract, *place) for extract, place in merged.items()], EXTRACTS).write.parquet(f"{version}/extracts")


def stored_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The per-user rollup of all extracts in the store, with rates."""
    return spark.read.parquet(f"{latest_version(spark, root, COMPLETE)}/rollup")


def extract_report(spark: SparkSession, root: str) -> DataFrame:
    """What each extract contributes: rows, users, users in no extract of an earlier name, plays."""
    known = known_extracts(spark, root)
    partials = current_partials(spark, known)
    first = partials.groupBy("msno").agg(F.min("extract").alias("extract")).groupBy("extract").agg(
        F.count(F.lit(1)).alias("n_new_users"))
    sums = partials.groupBy("extract").agg(
        F.sum("total_days").alias("n_rows"), F.count(F.lit(1)).alias("n_users"), F.sum("total_plays").alias("total_plays"))
    names = spark.createDataFrame([(extract,) for extract in known], "extract string")
    return names.join(sums, "extract", "left").join(first, "extract", "left").select(
        "extract", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_users", "n_new_users", "total_plays")))
