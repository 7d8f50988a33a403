"""Token ids of a corpus in compact binary files, readable from any position.

The ids of all documents form one long sequence in ascending document order, dealt over files.
Within a file they are packed in blocks (patched frame of reference): a block stores its
smallest id, then every id's distance from it in a fixed number of bits. That number is chosen
so that most distances fit; the others follow in a list of exceptions.

A file holds, in little-endian order: its blocks; the start of each block (unsigned 64-bit); of
each document the id (signed 64-bit), a byte that is 0 if it has none, and the end of its token
ids (unsigned 64-bit); then the numbers of ids, blocks and documents and the ids of a full block
(unsigned 64-bit each).
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.storage import shared_files
from retentio.llm.tokens import byte_bpe, default_vocabulary, encode
from retentio.sources.sinks import materialize

#: Smallest id, number of ids, number of exceptions and bits for each distance.
BLOCK_HEAD = struct.Struct("<IIIB")
FILE_TAIL = struct.Struct("<QQQQ")
#: Ids that are written or read at a time.
STRETCH = 1 << 20


def pack_block(ids: np.ndarray, percentile: float) -> bytes:
    """Pack a block of at most 65,536 unsigned 32-bit ids, ``percentile`` of them without exception."""
    low = ids.min()
    distances = (ids - low).astype("<u4")
    place = int(np.ceil(percentile / 100 * (len(ids) - 1)))
    width = int(np.partition(distances, place)[place]).bit_length()
    exceptions = np.flatnonzero(distances.astype(np.uint64) >> np.uint64(width))
    bits = np.unpackbits(distances.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return (BLOCK_HEAD.pack(low, len(ids), len(exceptions), width) + np.packbits(bits, bitorder="little").tobytes()
            + exceptions.astype("<u2").tobytes() + distances[exceptions].tobytes())


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a packed block."""
    low, count, n_exceptions, width = BLOCK_HEAD.unpack_from(data)
    at = BLOCK_HEAD.size
    size = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little").reshape(count, width)
    distances = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u2", n_exceptions, at + size)
    distances[places] = np.frombuffer(data, "<u4", n_exceptions, at + size + 2 * n_exceptions)
    return distances + np.uint32(low)


class TokenFileWriter:
    """Appends documents to an open binary file; :meth:`close` completes it."""

    def __init__(self, out, block_ids: int, percentile: float):
        self.out, self.block_ids, self.percentile = out, block_ids, percentile
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.size = 0
        self.block_starts: list[int] = []
        self.documents: list[tuple[int, int, int]] = []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.documents.append((doc_id or 0, doc_id is not None, self.n_ids))
        if self.n_waiting >= STRETCH:
            self._write(self.n_waiting // self.block_ids * self.block_ids)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, count, self.block_ids):
            block = pack_block(ids[at:min(at + self.block_ids, count)], self.percentile)
            self.block_starts.append(self.size)
            self.size += self.out.write(block)
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self.n_waiting)
        doc_ids, present, ends = zip(*self.documents) if self.documents else ((), (), ())
        for values, kind in ((self.block_starts, "<u8"), (doc_ids, "<i8"), (present, "u1"), (ends, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(FILE_TAIL.pack(self.n_ids, len(self.block_starts), len(self.documents), self.block_ids))


class TokenFile:
    """Reads a file of token ids: ``doc_ids``, the ``ends`` of their documents, and any ids."""

    def __init__(self, source):
        self.source, size = source, source.size()
        self.n_ids, n_blocks, n_docs, self.block_ids = FILE_TAIL.unpack(source.read_at(FILE_TAIL.size, size - FILE_TAIL.size))
        index_size = 8 * n_blocks + 17 * n_docs
        index_start = size - FILE_TAIL.size - index_size
        index = source.read_at(index_size, index_start)
        self.block_starts = [*np.frombuffer(index, "<u8", n_blocks).tolist(), index_start]
        doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * n_blocks).tolist()
        present = np.frombuffer(index, "u1", n_docs, 8 * (n_blocks + n_docs))
        self.doc_ids = [doc_id if there else None for doc_id, there in zip(doc_ids, present)]
        self.ends = np.frombuffer(index, "<u8", n_docs, 8 * n_blocks + 9 * n_docs).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``, read from their blocks alone."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        starts = self.block_starts[first:last + 2]
        data = memoryview(self.source.read_at(starts[-1] - starts[0], starts[0]))
        blocks = [unpack_block(data[a - starts[0]:b - starts[0]]) for a, b in zip(starts, starts[1:])]
        return np.concatenate(blocks)[start - first * self.block_ids:end - first * self.block_ids]


def write_token_files(documents: DataFrame, folder: str, end_id: int = 0, vocabulary: str | None = None,
                      block_ids: int = 4096, percentile: float = 95) -> DataFrame:
    """Write the token ids of all documents below ``folder`` (shared storage), each followed by
    ``end_id``, in ascending ``doc_id`` order.

    Returns the list of files in that order: ``part``, ``file``, ``start`` (ids in the files
    before) and ``n_ids``. A null text is empty. Documents without id come first, and those that
    share one are ordered by text; repeated rows are written each time. Each writing attempt has
    a file of its own, and only listed files count, so repeated tasks do no harm. An empty table
    gives an empty list.
    """
    path = vocabulary or default_vocabulary()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie", "text").drop("tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(path)
        writer = out = name = None
        # Parts are numbered in document order, as they come from a range partitioning.
        part = TaskContext.get().partitionId()
        for batch in batches:
            if batch.num_rows and writer is None:
                system, place = shared_files(folder)
                system.create_dir(place, recursive=True)
                name = f"ids-{part:06d}-{uuid.uuid4().hex}.bin"
                out = system.open_output_stream(f"{place}/{name}", compression=None)
                writer = TokenFileWriter(out, block_ids, percentile)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.append(doc_id, np.append(encode(text.as_py(), encoder), np.uint32(end_id)).astype(np.uint32))
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_ids": [writer.n_ids]})

    files = materialize(ordered.mapInArrow(write, "part int, file string, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the documents of the listed files back: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (32-bit unsigned little-endian integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = shared_files(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{place}/{name}") as source:
                    file = TokenFile(source)
                    starts = np.concatenate([[0], file.ends[:-1]])
                    at = 0
                    while at < len(starts):
                        to = max(at + 1, int(np.searchsorted(file.ends, starts[at] + STRETCH, side="right")))
                        ids = file.ids(int(starts[at]), int(file.ends[to - 1]))
                        cuts = np.append(starts[at:to], file.ends[to - 1]) - starts[at]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(file.doc_ids[at:to], pa.int64()), pa.array(starts[at:to] + before, pa.int64()),
                             pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                            ["doc_id", "start", "ids"])
                        at = to

    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(
        read, "doc_id long, start long, ids binary")
