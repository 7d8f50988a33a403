"""Near-duplicate embeddings: spherical k-means cells, blocked cosines inside each cell.

Vectors with equal labels are linked when their cosine reaches a threshold. Identical
vectors are first merged into one class, so a vector that a large part of the table shares
costs one comparison. The classes are assigned to the cells of a spherical k-means model;
two classes are compared in the lower-numbered of their two home cells, to which the other
one travels if that cell is nearly as close to it as its own. How near is enough follows from
the threshold, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.components import connected_components, merge_labels
from retentio.llm.rows import has_unique_ids, keyed_rows
from retentio.llm.vectors import is_comparable, to_matrix, unit_rows
from retentio.sources.sinks import materialize

#: Rows on either side of one comparison task; larger cells are split into such blocks.
BLOCK = 4096
#: Rows of one block multiplied at a time.
TILE = 512
#: Allowance for rounding in the comparison of a vector's closeness to two centroids.
ROUNDING = 1e-7


def spherical_kmeans(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centroids of ``cells`` cells (fewer if the sample has fewer rows), by cosine."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-12), centroids)
    return centroids


def _visits(classes: DataFrame, centroids: np.ndarray, min_cosine: float) -> DataFrame:
    """A row for each class and cell it is compared in: its home, and each lower-numbered
    cell that can be the home of a partner.

    Linked vectors x and y are at most ``reach`` apart. If y is at least as close to centroid c
    as to x's home h, then x(h - c) = y(h - c) + (x - y)(h - c) is at most ``reach`` * |h - c|.
    """
    reach = np.sqrt(2 * (1 - min_cosine))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, TILE) for batch in batches for at in range(0, batch.num_rows, TILE)):
            closeness = unit_rows(to_matrix(part.column("embedding"))) @ centroids.T
            home = closeness.argmax(axis=1)
            apart = np.sqrt(np.maximum(0.0, 2 - 2 * centroids[home] @ centroids.T))
            near = closeness.max(axis=1, keepdims=True) - closeness <= reach * apart + ROUNDING
            row, cell = np.nonzero(near & (np.arange(len(centroids)) <= home[:, None]))
            out = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                [*out.schema.names, "cell", "resident"])

    schema = "first_id long, label int, members long, embedding array<float>, cell int, resident boolean"
    return classes.select("first_id", "label", "members", "embedding").mapInArrow(assign, schema)


def _compare(min_cosine: float):
    """Compare the residents of one block with the rows of another."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("first_id").to_numpy()
        members = table.column("members").to_numpy()
        resident = table.column("resident").to_numpy(zero_copy_only=False)
        vectors = unit_rows(to_matrix(table.column("embedding")))
        left = np.nonzero(table.column("is_left").to_numpy(zero_copy_only=False))[0]
        right = np.nonzero(table.column("is_right").to_numpy(zero_copy_only=False))[0]
        same_block = table.column("left_block")[0].as_py() == table.column("right_block")[0].as_py()
        n_links = np.zeros(len(ids), dtype=np.int64)
        labels = np.arange(len(ids))
        for at in range(0, len(left), TILE):
            rows = left[at:at + TILE]
            for to in range(0, len(right), TILE):
                columns = right[to:to + TILE]
                i, j = np.nonzero(vectors[rows] @ vectors[columns].T >= min_cosine)
                i, j = rows[i], columns[j]
                if same_block:  # two residents meet twice here; keep one of the meetings
                    once = ~resident[j] | (i < j)
                    i, j = i[once], j[once]
                np.add.at(n_links, i, members[j])
                np.add.at(n_links, j, members[i])
                labels = merge_labels(labels, i, j)
        linked = np.nonzero(n_links)[0]
        return pa.table({"first_id": ids[linked], "n_links": n_links[linked], "joined_to": ids[labels[linked]]})

    return compare


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.93, cell_rows: int = 4096,
                     sample_rows: int = 50_000) -> DataFrame:
    """Links between embeddings of equal label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable through links, and ``kept`` marks
    that one representative.

    The cells are fitted on at most about ``sample_rows`` vectors and sized for ``cell_rows``
    vectors of the most frequent label; every vector is assigned to them. Every link is
    found, however the vectors are spread; the lower the threshold, the more cells a vector visits.

    Vectors that are null, zero or hold null or non-finite components, and those without a
    label, have no links and are kept. Repeated rows count as separate, identical vectors, also
    if they share an id or have none; a group is named by a null id only if it has no other.
    All vectors must have one length. An empty table gives an empty result.
    """
    if has_unique_ids(embeddings, "vec_id"):
        return _groups(embeddings, min_cosine, cell_rows, sample_rows)
    rows = keyed_rows(embeddings, "vec_id")
    ids = rows.select("row", F.col("document.vec_id").cast("long").alias("vec_id"))
    numbered = rows.select(F.col("row").alias("vec_id"), "document.label", "document.embedding")
    groups = _groups(numbered, min_cosine, cell_rows, sample_rows).select(
        F.col("vec_id").alias("row"), "n_links", F.col("component_id").alias("first_row"))
    named = groups.join(ids, "row").join(ids.toDF("first_row", "component_id"), "first_row")
    return named.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _groups(embeddings: DataFrame, min_cosine: float, cell_rows: int, sample_rows: int) -> DataFrame:
    """As :func:`embedding_groups`, for rows with ids of their own."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.col("embedding").cast("array<float>").alias("embedding"))
    usable = rows.where(is_comparable("embedding") & F.col("label").isNotNull())
    classes = materialize(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("members")),
        "vector-classes")
    sizes = classes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    largest, total = sizes[0] or 0, sizes[1] or 0
    centroids = np.ones((1, 1))
    if total:
        taken = classes.select("embedding").sample(min(1.0, sample_rows / total), seed=7).limit(2 * sample_rows)
        centroids = spherical_kmeans(unit_rows(to_matrix(taken.toArrow().column("embedding"))), -(-largest // cell_rows))
    visits = materialize(_visits(classes, centroids, min_cosine), "cell-visits")

    # Cells above the block size are split: block i of the residents meets block j of all rows.
    blocks = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    meetings = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = visits.join(blocks, ["label", "cell"]).withColumn("own", own)
    as_left = placed.where("resident").select("*", meetings.alias("other")).select(
        *visits.columns, F.col("own").alias("left_block"), F.col("other").alias("right_block"),
        F.lit(True).alias("is_left"), (F.col("own") == F.col("other")).alias("is_right"))
    as_right = placed.select("*", meetings.alias("other")).where(
        "(resident AND other < own) OR NOT resident").select(
        *visits.columns, F.col("other").alias("left_block"), F.col("own").alias("right_block"),
        F.lit(False).alias("is_left"), F.lit(True).alias("is_right"))
    found = materialize(
        as_left.unionByName(as_right).groupBy("label", "cell", "left_block", "right_block").applyInArrow(
            _compare(min_cosine), "first_id long, n_links long, joined_to long"),
        "vector-links")

    links = found.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("joined_to").alias("b")))
    named = (
        classes.join(links, "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id").hint("merge"), "first_id", "left")
        .select("label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    )
    linked = usable.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(is_comparable("embedding") & F.col("label").isNotNull())).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
