"""Payment events as a stream: the deduplicated history, and who has switched auto-renew off."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from retentio.functions.dates import parse_yyyymmdd
from retentio.operators import renewals
from retentio.operators.transactions import RAW_COLUMNS
from retentio.sources.schemas import TRANSACTIONS
from retentio.streaming.batches import GROUP, file_stream, read_batches, run_to_end

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, on the executors' disks and in the
    checkpoint, not in memory. The session's own setting is back in force afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def payment_stream(spark: SparkSession, data_dir: str, pattern: str = "transactions_v*.parquet",
                   batch_bytes: int | None = None) -> DataFrame:
    """Payment rows of the matching tables (files or folders) in ``data_dir`` as a stream, in file order."""
    return file_stream(spark, TRANSACTIONS, f"{data_dir.rstrip('/')}/{pattern}", batch_bytes)


def distinct_history(payments: DataFrame) -> DataFrame:
    """Each raw row the first time it is seen, dates parsed; later copies, in any
    batch or extract, are dropped by the streaming dedupe state. No watermark, so
    nothing is dropped for arriving late."""
    first_seen = payments.select(*RAW_COLUMNS).dropDuplicates(list(RAW_COLUMNS))
    return first_seen.withColumns({
        "transaction_date": parse_yyyymmdd("transaction_date"),
        "membership_expire_date": parse_yyyymmdd("membership_expire_date", strict=True),
    })


def run_dedupe_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str,
                      batch_bytes: int | None = None) -> DataFrame:
    """Append new distinct rows to the history at ``table_path`` and return the table.

    Each micro-batch is stored once, also when it is replayed after a stop."""
    with rocksdb_state(spark):
        run_to_end(distinct_history(payment_stream(spark, data_dir, batch_bytes=batch_bytes)), table_path, checkpoint)
    return read_batches(spark, table_path).select(*RAW_COLUMNS)


def run_auto_renew_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str, group: int = GROUP,
                          batch_bytes: int | None = None) -> DataFrame:
    """Process every available payment and return the users who have switched auto-renew off.

    What is stored below ``table_path`` is each user's payments since the last renewed one; see
    :mod:`retentio.operators.renewals`. Late and repeated rows and stops change no result."""
    with rocksdb_state(spark):
        run_to_end(distinct_history(payment_stream(spark, data_dir, batch_bytes=batch_bytes)), table_path, checkpoint,
                   group=group, partial=lambda batch: renewals.since_last_renewal(renewals.renewal_steps(batch)),
                   merge=renewals.since_last_renewal)
    return renewals.switched_off(read_batches(spark, table_path))
