"""Byte-level BPE token ids and token pieces of documents."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A place where no token spans: a single space between two other characters.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Characters encoded at a time, so that very long texts need bounded memory.
STRETCH = 1 << 18


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoder of a ``tokenizers`` file with a byte-level BPE model.

    Ids equal those of the ``tokenizers`` library, which gives a special token in a text its own
    id; this encoder is several times faster.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Printable bytes stand for themselves, the others for characters from 256 upwards.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
             # Special tokens share the vocabulary with the merged ones, but no merge leads to them.
             if token not in special and all(c in byte_of for c in token)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, encoder: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a whole text."""
    parts, at = [], 0
    while at < len(text):
        found = BREAK.search(text, at + STRETCH) if len(text) - at > STRETCH else None
        end = found.start() if found else len(text)
        parts.append(np.array(encoder.encode(text[at:end], allowed_special="all"), dtype=np.uint32))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


def token_pieces(documents: DataFrame, max_tokens: int = 2048, end_id: int = 0,
                 vocabulary: str | None = None) -> DataFrame:
    """Documents as pieces of at most ``max_tokens`` tokens: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before the piece), ``length`` and ``ids`` (32-bit unsigned
    little-endian integers).

    Every document ends with ``end_id``. Only longer ones are cut; all their pieces but the
    first have full length. A null text is an empty one. Repeated rows give repeated pieces.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                rows: list[tuple] = []
                for doc_id, text in zip(batch.column(0)[at:at + 128].to_pylist(), batch.column(1)[at:at + 128]):
                    ids = np.append(encode(text.as_py() or "", encoder), np.uint32(end_id)).astype("<u4")
                    edges = [0, *range(len(ids) % max_tokens or max_tokens, len(ids), max_tokens), len(ids)]
                    rows += [(doc_id, piece, start, end - start, ids[start:end].tobytes())
                             for piece, (start, end) in enumerate(zip(edges, edges[1:]))]
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
