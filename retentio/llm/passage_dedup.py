"""Removal of passages that repeat across a corpus.

Texts are cut into units: whole lines, and the clauses of every line. Units are normalised and
hashed, and the digests are grouped over the whole corpus; the earliest occurrence of a unit, by
document id and then by position, stays. Later copies of a line are removed unless it is very short.
Later copies of clauses inside other lines are removed where enough of them stand in a row, so
that short phrases that recur by chance are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.rows import keyed_rows
from retentio.sources.sinks import materialize

#: A line without the white space before it; empty lines are none.
LINE = re.compile(r"\S[^\n]*")
#: A clause: text up to punctuation that white space follows, or to the end of the line.
UNIT = re.compile(r"\S(?:[^\n.!?,;:]+|[.!?,;:]+(?!\s|\Z))*[.!?,;:]*")
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_spans(text: str, repeats: set[int], min_words: int) -> list[tuple[int, int]]:
    """Spans of the repeated lines, and of the runs of repeated clauses that hold at least
    ``min_words`` words together. ``repeats`` has the places of both, as :func:`unit_digests`
    counts them.

    A span ends where the next kept clause begins, so that no white space is doubled.
    """
    spans: list[tuple[int, int]] = []
    run: list[tuple[int, bool]] = []  # start of a clause, and whether its whole line is repeated
    words = place = 0

    def close(end: int) -> None:
        """End the run of repeated clauses before ``end``, where the next clause begins."""
        edges = [start for start, _ in run[1:]] + [end]
        for (start, whole_line), stop in zip(run, edges):
            if whole_line or words >= min_words:
                if spans and spans[-1][1] == start:
                    start = spans.pop()[0]
                spans.append((start, stop))
        run.clear()

    for number, line in enumerate(LINE.finditer(text)):
        whole_line = 2 * number + 1 in repeats
        for unit in UNIT.finditer(text, line.start(), line.end()):
            if whole_line or 2 * place in repeats:
                run.append((unit.start(), whole_line))
                words += len(unit[0].split())
            elif run:
                close(unit.start())
                words = 0
            place += 1
    if run:
        close(len(text))
    return spans


def unit_digests(rows: DataFrame, min_line_words: int) -> DataFrame:
    """``high`` and ``low`` (a 128-bit digest), ``row`` and ``place`` of every clause and of every
    line with at least ``min_line_words`` words. ``rows`` has ``row`` and ``text``.

    Clauses have even places and lines odd ones, both in the order of the text. Their digests
    differ, so a line is a copy of lines only.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                places, digests, counts = [], [], []
                for text in batch.column(1)[at:at + 256].to_pylist():
                    before = len(places)
                    for odd, pattern in enumerate((UNIT, LINE)):
                        for number, unit in enumerate(pattern.findall(text)):
                            words = unit.lower().split()
                            if not odd or len(words) >= min_line_words:
                                digests.append(xxhash.xxh3_128_digest(" ".join(words), odd))
                                places.append(2 * number + odd)
                    counts.append(len(places) - before)
                halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
                owners = np.repeat(batch.column(0)[at:at + 256].to_numpy(), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owners), pa.array(places, pa.int32())],
                    ["high", "low", "row", "place"])

    return rows.where("text IS NOT NULL").mapInArrow(digest, "high long, low long, row long, place int")


def remove_repeated_passages(documents: DataFrame, min_words: int = 20, min_line_words: int = 9) -> DataFrame:
    """``documents`` with repeated lines and passages taken out of ``text``, and a column
    ``removed``: the spans taken out, as code point offsets into the original text.

    Every later copy of a line of at least ``min_line_words`` words goes; shorter ones recur by
    chance and stay. ``min_words`` holds for passages that do not fill their lines or consist of
    short ones.

    All other columns are kept as they are; if one is called ``removed``, the new column is
    ``removed_``. A repeated passage within one document is removed as well. Rows are told apart
    whether they share an id, have none or are equal; of equal rows the first keeps its text.
    Null and empty texts are returned unchanged. An empty table gives an empty result.
    """
    rows = keyed_rows(documents)
    units = unit_digests(rows.select("row", F.col("document.text").cast("string").alias("text")), min_line_words)
    # Stored, so that the join below deals both sides anew and can split a very common unit.
    first = materialize(
        units.groupBy("high", "low")
        .agg(F.min(F.struct("row", "place")).alias("first"), F.max(F.struct("row", "place")).alias("last"))
        .where("first < last").drop("last"),
        "repeated-units")
    later = units.join(first, ["high", "low"]).where((F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place")))
    repeats = later.groupBy("row").agg(F.collect_set("place").alias("repeats"))
    removed = "removed"
    while removed in documents.columns:
        removed += "_"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column(0).flatten()))
            texts, spans = [], []
            for text, places in zip(columns["text"], batch.column(1)):
                text, found = text.as_py(), []
                if places.is_valid:
                    found = repeated_spans(text, set(places.as_py()), min_words)
                    kept = zip([0, *(end for _, end in found)], [*(start for start, _ in found), len(text)])
                    text = "".join(text[start:end] for start, end in kept)
                texts.append(text)
                spans.append([{"start": start, "end": end} for start, end in found])
            columns |= {"text": pa.array(texts, pa.string()), removed: pa.array(spans, SPANS)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    names = documents.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return rows.join(repeats, "row", "left").select("document", "repeats").mapInArrow(
        cut, f"{fields}, `{removed}` array<struct<start: bigint, end: bigint>>")
