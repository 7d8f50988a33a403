"""Partial results of micro-batches, stored once each and merged in growing groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retentio.sources.sinks import latest_version, new_version

#: How many partials of a level are merged into one of the next.
GROUP = 8
#: Bytes of files that a job takes into one micro-batch.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, schema: StructType, path: str, batch_bytes: int | None = None) -> DataFrame:
    """Rows of the Parquet files below ``path`` as a stream, in the order in which the files arrived.

    A micro-batch takes files up to ``batch_bytes``, and at least one. Its fixed cost, a commit of every
    state partition and a stored partial, then arises per volume, not per file. Without
    ``batch_bytes`` each file is a micro-batch of its own.
    """
    reader = spark.readStream.schema(schema)
    limited = reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader.option("maxFilesPerTrigger", 1)
    return limited.parquet(path)


def _folder(root: str, first: int, last: int) -> str:
    return f"{root}/batch-{first:010d}" + (f"-{last:010d}" if last > first else "")


def store_once(result: DataFrame, path: str) -> None:
    """Write ``result`` below ``path`` unless an earlier attempt was completed there."""
    if latest_version(result.sparkSession, path) is None:
        result.write.parquet(new_version(path))


def batch_folders(spark: SparkSession, root: str, first: int = 0, last: int | None = None) -> list[str]:
    """The fewest complete folders that together hold the micro-batches ``first`` to ``last``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = (status.getPath().getName().split("-")[1:] for status in system.listStatus(path))
    spans = [(int(numbers[0]), int(numbers[-1])) for numbers in names]
    chosen, begin = [], first
    # The widest of those that begin with the same batch comes first.
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= begin and (last is None or end <= last):
            version = latest_version(spark, _folder(root, start, end))
            if version:
                chosen.append(version)
                begin = end + 1
    return chosen


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The stored partials of all micro-batches below ``root``."""
    return spark.read.parquet(*batch_folders(spark, root))


def run_to_end(stream: DataFrame, root: str, checkpoint: str, partial: Callable[[DataFrame], DataFrame] = lambda batch: batch,
               merge: Callable[[DataFrame], DataFrame] | None = None, group: int = GROUP) -> None:
    """Process all that has arrived on ``stream`` and store the ``partial`` of each micro-batch below ``root``.

    With ``merge`` every ``group`` partials are merged into one, every ``group`` of those into a
    larger one, and so on. A reader then opens a number of folders that grows with the logarithm of
    the number of batches. Smaller partials stay for readers that have opened them already.

    Progress lives in ``checkpoint``. A batch that is replayed after a stop is stored only if its first
    attempt was not completed, and merges that the stop prevented are made up for.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        store_once(partial(batch), _folder(root, batch_id, batch_id))
        size = group
        while merge and (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = batch_folders(batch.sparkSession, root, first, batch_id)
            store_once(merge(batch.sparkSession.read.parquet(*parts)), _folder(root, first, batch_id))
            size *= group

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
