"""Per-user activity rollup kept current from a stream of daily log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import activity
from retentio.sources.schemas import USER_LOGS
from retentio.streaming.batches import GROUP, file_stream, read_batches, run_to_end


def log_stream(spark: SparkSession, data_dir: str, pattern: str = "user_logs*.parquet",
               batch_bytes: int | None = None) -> DataFrame:
    """Daily log rows of the matching tables (files or folders) in ``data_dir`` as a stream with the
    declared schema."""
    return file_stream(spark, USER_LOGS, f"{data_dir.rstrip('/')}/{pattern}", batch_bytes)


def run_rollup_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str, group: int = GROUP,
                      batch_bytes: int | None = None) -> DataFrame:
    """Process every available log row and return the rollup of all rows seen so far.

    Each micro-batch is rolled up on its own and stored below ``table_path``, and every ``group``
    partials are merged into a larger one. A batch costs no more when many users are known
    already, a read merges few partials, and rows that arrive late count in full. A restarted run
    resumes from ``checkpoint`` without counting any row twice or missing one.
    """
    run_to_end(log_stream(spark, data_dir, batch_bytes=batch_bytes), table_path, checkpoint, group=group,
               merge=activity.merge_rollups, partial=lambda batch: activity.rollup(activity.clean_logs(batch)))
    return activity.with_rates(activity.merge_rollups(read_batches(spark, table_path)))
