"""WARC archives of web pages, with an index that makes single records readable.

Every record is its own gzip member. The index, a table with file, offset, length, URL and
payload digest of each record, is what a reader starts from: it selects records there, sorts
them by position and fetches neighbours with one byte-range read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.storage import shared_files
from retentio.sources.sinks import materialize

INDEX_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                "file string, offset long, length long")
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, " \
                "payload_bytes long, payload string"
#: Records this close to each other are fetched by one read, up to so many bytes at once.
READ_GAP = 64 << 10
READ_BYTES = 8 << 20
#: Archive bytes that one reading task gets.
TASK_BYTES = 32 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        headers += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of one unpacked record; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    full_size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (full_size, digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": full_size,
            "payload": payload.decode() if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page below ``folder`` (shared storage) and return the index.

    The payload is the html in UTF-8; null html is empty. Of pages with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest ``page_id`` is a ``response``
    and the others are ``revisit`` records that refer to it. Each writing attempt has a file
    of its own, and only files that the index names count, so repeated tasks do no harm.

    Repeated rows of that largest ``page_id`` are all responses. A page without id is always
    a response. An empty table gives an empty index.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digested = rows.withColumn("payload_digest", F.sha1(F.encode("html", "UTF-8")))
    originals = (
        digested.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1").drop("pages")
    )
    decided = digested.join(originals, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", F.expr("CASE WHEN page_id < original THEN original END AS refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = shared_files(folder)
        system.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            offset = 0
            for batch in batches:
                offsets, lengths = [], []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    packer = zlib.compressobj(1, wbits=31)
                    packed = packer.compress(_record(page_id, url, html.encode(), digest, refers_to, date)) + packer.flush()
                    out.write(packed)
                    offsets.append(offset)
                    lengths.append(len(packed))
                    offset += len(packed)
                refers_to = batch.column(4)
                kinds = ["response" if r is None else "revisit" for r in refers_to.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(kinds, pa.string()), refers_to, batch.column(3),
                     pa.array([name] * batch.num_rows, pa.string()), pa.array(offsets, pa.int64()),
                     pa.array(lengths, pa.int64())],
                    ["page_id", "url", "record_type", "refers_to", "payload_digest", "file", "offset", "length"])

    return materialize(decided.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: headers, full payload size and digest, and the
    payload text of responses. Payloads that do not match their digest fail the job."""
    total = index.agg(F.sum("length")).first()[0] or 0

    def fetch(system: FileSystem, path: str, rows: list[tuple[int, int]]) -> Iterator[dict]:
        first = rows[0][0]
        with system.open_input_file(path) as source:
            data = source.read_at(rows[-1][0] + rows[-1][1] - first, first)
        for offset, length in rows:
            yield parse_record(zlib.decompress(data[offset - first:offset - first + length], wbits=31))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = shared_files(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.string())])
        current, rows = None, []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (file != current or offset - sum(rows[-1]) > READ_GAP
                             or offset + length - rows[0][0] > READ_BYTES):
                    yield pa.RecordBatch.from_pylist(list(fetch(system, f"{path}/{current}", rows)), schema)
                    rows = []
                current = file
                rows.append((offset, length))
        if rows:
            yield pa.RecordBatch.from_pylist(list(fetch(system, f"{path}/{current}", rows)), schema)

    placed = index.select("file", "offset", "length").repartitionByRange(-(-total // TASK_BYTES) or 1, "file", "offset")
    return placed.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)
