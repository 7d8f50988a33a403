"""Sinks: stored Parquet tables and the headered CSV report."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retentio.session import scratch_path


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Folder of the newest version below ``root`` that was written completely, if any.

    A version is complete once the file ``marker`` exists in its folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return None
    names = sorted((status.getPath().getName() for status in system.listStatus(path)), reverse=True)
    done = (f"{root}/{name}" for name in names
            if system.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{marker}")))
    return next(done, None)


def new_version(root: str) -> str:
    """A folder for one more version below ``root``; later ones sort last, and no two are equal."""
    return f"{root}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def store_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it read back.

    Earlier versions stay as they are, so results that still read them keep working, also
    while other runs store the same table. :func:`read_table` reads the newest complete one.
    """
    path = new_version(root)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of {root}")
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder of the shared storage and read it back.

    This cuts the lineage like a checkpoint, but stays columnar, and the files survive the
    loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report as one headered CSV file into the new folder ``path``; fields with
    commas or quotes are quoted. Meant for per-segment summaries, not user-level tables."""
    (
        df.coalesce(1)
        .write
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a report written by :func:`write_csv_report`."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
