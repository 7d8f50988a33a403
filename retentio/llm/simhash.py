"""SimHash near-duplicate groups, found through a covering code of anchor points.

A document's fingerprint is one 64-bit word. Comparing every pair of fingerprints is
quadratic, so each is sent only to nearby *anchors*, the codewords of a perfect
single-error-correcting code, and compared with what else arrives there:

* The word is read as two disjoint 31-bit parts. If two fingerprints differ in at most
  ``max_bits`` bits, they differ in at most ``max_bits // 2`` bits of one part.
* Every 31-bit part lies within one bit (the covering radius) of exactly one codeword of
  the (31, 26) Hamming code, its home anchor. A partner is then within
  ``1 + max_bits // 2`` bits of that anchor, so a fingerprint sent to every anchor within
  that distance meets all its partners. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.components import connected_components
from retentio.llm.rows import keyed_rows
from retentio.sources.sinks import materialize

PART_BITS = 31
#: Words hashed at a time, so that a very long text needs no more memory than a short one.
HASH_CHUNK = 1 << 15


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; zero when it has no words.

    Words are runs of characters other than ASCII white space, with only A-Z lower-cased.
    Every run of ``shingle_words`` words counts, repeats included; a shorter text is one
    shingle. A bit is set when more than half of the shingle hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, HASH_CHUNK):
        part = words[at:min(at + HASH_CHUNK, n) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter((digest(s, 42) for s in shingles), dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's 64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(compute, "doc_id long, fp long")


def _error_patterns(radius: int) -> list[list[int]]:
    """For each of the 32 syndromes, the flips of at most ``radius`` bits that turn a word
    with that syndrome into a codeword. Bit ``j`` has syndrome ``j + 1``."""
    patterns: list[list[int]] = [[] for _ in range(PART_BITS + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(PART_BITS), weight):
            syndrome = flips = 0
            for j in places:
                syndrome ^= j + 1
                flips |= 1 << j
            patterns[syndrome].append(flips)
    return patterns


def anchored(classes: DataFrame, radius: int) -> DataFrame:
    """One row for each part of a fingerprint and each anchor within ``radius`` bits of it."""
    patterns = F.array(*[F.array(*map(F.lit, flips)) for flips in _error_patterns(radius)])
    masks = [sum(1 << j for j in range(PART_BITS) if (j + 1) >> k & 1) for k in range(5)]
    parts = []
    for number, shift in enumerate((0, 32)):
        part = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << PART_BITS) - 1))
        syndrome = sum((F.bit_count(F.col("part").bitwiseAND(F.lit(m))) % 2) * (1 << k) for k, m in enumerate(masks))
        parts.append(
            classes.withColumn("part", part)
            .select("fp", "first_id", "part", F.explode(F.get(patterns, syndrome)).alias("flips"))
            .select("fp", "first_id",
                    (F.col("part").bitwiseXOR(F.col("flips")) + F.lit(number << PART_BITS)).alias("anchor"))
        )
    return parts[0].unionByName(parts[1])


def fingerprint_links(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ``first_id`` whose distinct fingerprints differ in at most ``max_bits`` bits.

    ``classes`` has one row per distinct fingerprint, so the pairs are bounded by the words
    within ``max_bits`` of a fingerprint, whatever number of documents share them.

    Both sides are sorted and merged. Spark estimates them by the small file of ``classes``, of
    which they are many times the size, and would broadcast one.
    """
    homes = anchored(classes, 1).where(
        # The home anchor is the one within a single bit.
        F.bit_count((F.when(F.col("anchor") < F.lit(1 << PART_BITS), F.col("fp"))
                     .otherwise(F.shiftrightunsigned("fp", 32))
                     .bitwiseXOR(F.col("anchor"))).bitwiseAND(F.lit((1 << PART_BITS) - 1))) <= 1)
    visits = anchored(classes, 1 + max_bits // 2)
    return (
        homes.select("anchor", F.col("fp").alias("fp_a"), F.col("first_id").alias("a"))
        .join(visits.select("anchor", F.col("fp").alias("fp_b"), F.col("first_id").alias("b")).hint("merge"), "anchor")
        .where((F.col("fp_a") < F.col("fp_b"))
               & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits))
        .select("a", "b")
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate groups of documents: ``doc_id``, ``fingerprint`` and ``component_id``.

    Two documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable through links, itself included.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows give
    repeated result rows. A null ``doc_id`` has a fingerprint and belongs to the group of its
    fingerprint; it never names a group unless all its members lack an id. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-fingerprints")
    classes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    links = fingerprint_links(classes.where("first_id IS NOT NULL"), max_bits)
    components = connected_components(links)
    named = classes.join(components.withColumnRenamed("node", "first_id").hint("merge"), "first_id", "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named.hint("merge"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest ``doc_id``.

    All columns are kept as they are. Copies that share an id or have none are dropped as well; a
    row without an id stays only if its whole group has none.
    """
    rows = keyed_rows(docs)
    groups = simhash_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, max_bits)
    # Numbers rise with the id, so the smallest one of a group is the row to keep.
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept.hint("merge"), "row", "left_semi").select("document.*")
