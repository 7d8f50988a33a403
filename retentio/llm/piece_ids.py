"""SentencePiece encoding and decoding of documents of any length.

A BPE model merges pieces by rank and has no score to add up along a path. But two characters
that stand side by side in no piece of the vocabulary are never merged, so the place between
them is a boundary in every encoding. Giant documents are cut at such places, their chunks are
encoded by different tasks, and the ids of the chunks in order are the ids of the document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from retentio.sources.sinks import materialize

#: What a space is inside a piece.
SPACE = "\u2581"
#: Stands before every later chunk, as the encoder puts a space before each text. Both are pieces of
#: their own, whatever follows.
START = "\n"
IDS = pa.list_(pa.int32())


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def neighbours(path: str) -> frozenset[str]:
    """All pairs of characters that stand side by side in a piece."""
    pieces = processor(path)
    names = (pieces.id_to_piece(i) for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i)))
    return frozenset(name[at:at + 2] for name in names for at in range(len(name) - 1))


def chunks(text: str, size: int, joined: frozenset[str]) -> list[str]:
    """The text cut at the first boundary after every ``size`` characters; a text in which any two
    neighbours can be ``joined`` stays whole. Later chunks begin with ``START``."""
    parts, at = [], 0
    while len(text) - at > size:
        end = at + size
        while end < len(text) and text[end - 1:end + 1].replace(" ", SPACE) in joined:
            end += 1
        parts.append(text[at:end])
        at = end
    return [START * (number > 0) + part for number, part in enumerate([*parts, text[at:]]) if part or not number]


def encode_documents(documents: DataFrame, chunk_chars: int = 50_000, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (as the library gives them for the whole text) and ``n_tokens``.

    Texts over ``chunk_chars`` characters are encoded in chunks by several tasks. Null and
    empty texts have no ids. Every row gives one result, also if it repeats another row or its id,
    or has no id.
    """
    path = model or default_model()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    giant = F.length("text") > chunk_chars

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = neighbours(path)
        for batch in batches:
            for row, doc_id, text in zip(*batch.columns):
                parts = chunks(text.as_py(), chunk_chars, joined)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * len(parts), pa.int64()), pa.array([doc_id.as_py()] * len(parts), pa.int64()),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    ["row", "doc_id", "chunk", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = pieces.encode(part.column("text").to_pylist(), num_threads=1)
                if "chunk" in part.schema.names:
                    ids = [found[2 * (number > 0):] for number, found in zip(part.column("chunk").to_pylist(), ids)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(ids, IDS)], [*part.schema.names[:-1], "ids"])

    short = rows.where(~giant).mapInArrow(encode, "doc_id long, ids array<int>")
    # Stored, so that a task that runs again finds the same row numbers.
    numbered = materialize(
        rows.where(giant).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long-texts")
    dealt = numbered.mapInArrow(cut, "row long, doc_id long, chunk int, text string").repartition("row", "chunk")
    encoded = dealt.mapInArrow(encode, "row long, doc_id long, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    long = encoded.groupBy("row", "doc_id").agg(
        F.flatten(F.transform(in_order, lambda c: c["ids"])).alias("ids")).drop("row")
    return short.unionByName(long).withColumn("n_tokens", F.size("ids").cast("long"))


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for."""
    path = model or default_model()
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                texts = pieces.decode(part.column("ids").to_pylist(), num_threads=1) if part.num_rows else []
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, text string")
