"""Approximate nearest neighbours: stable random projections under a kd-tree.

Each vector is projected to a few dimensions by a Gaussian matrix. The squared projected
distance of two vectors, divided by their squared true distance, follows a chi-square
distribution, whatever the data. So the search takes candidates in order of projected
distance, verifies each on the original vectors, and stops once a closer vector that is
still unseen would have landed this far away only with a small, chosen probability.

The kd-tree over the projections cuts the table into cells. A query first searches its own
cell, which bounds the distance of its k-th neighbour, and then only the cells whose box
the stopping test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.vectors import is_comparable, to_matrix
from retentio.sources.sinks import materialize

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
PROJECTED = 8
#: Candidates verified between two looks at the stopping test.
STEP = 256
#: Most cells of the tree, which every task gets a copy of; beyond them, cells are split into blocks.
MAX_CELLS = 4096
#: Queries searched together in one cell.
QUERY_BLOCK = 4096


def chi_square_quantile(probability: float, dims: int = PROJECTED) -> float:
    """The value that a chi-square variable of an even number of ``dims`` stays below with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))
        low, high = (x, high) if below < probability else (low, x)
    return high


def build_boxes(points: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of about ``cells`` kd-tree leaves: the widest dimension is cut
    at the median until there are enough. The boxes tile the whole space."""
    boxes = [(np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf), points)]
    while len(boxes) < cells:
        split = []
        for low, high, inside in boxes:
            dim = int(np.ptp(inside, axis=0).argmax()) if len(inside) > 1 else 0
            cut = float(np.median(inside[:, dim])) if len(inside) > 1 else 0.0
            left = inside[:, dim] < cut
            if len(inside) < 2 or not left.any():
                split.append((low, high, inside))
                continue
            middle_high, middle_low = high.copy(), low.copy()
            middle_high[dim] = middle_low[dim] = cut
            split += [(low, middle_high, inside[left]), (middle_low, high, inside[~left])]
        if len(split) == len(boxes):
            break
        boxes = split
    return np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])


def _cell_of(projected: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    cells = np.zeros(len(projected), dtype=np.int32)
    for at in range(0, len(projected), STEP):
        part = projected[at:at + STEP, None]
        cells[at:at + STEP] = ((part >= low) & (part < high)).all(axis=2).argmax(axis=1)
    return cells


def _search(k: int, limit: float, projection: np.ndarray):
    """Search one block of the index for the queries that visit it."""

    def nearest(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if index.num_rows and queries.num_rows:
            ids = index.column("vec_id").to_numpy()
            vectors = to_matrix(index.column("embedding"))
            projected = vectors @ projection
            noise = 1e-9 * (1 + float((projected ** 2).sum(axis=1).max()))
            bounds = queries.column("bound").to_numpy()
            for own, query, bound in zip(queries.column("vec_id").to_numpy(), to_matrix(queries.column("embedding")), bounds):
                reach = ((projected - query @ projection) ** 2).sum(axis=1)
                order = np.argsort(reach, kind="stable")
                best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0)
                for at in range(0, len(order), STEP):
                    step = order[at:at + STEP]
                    if reach[step[0]] > limit * bound ** 2 + noise:
                        break
                    step = step[ids[step] != own]
                    best_ids = np.concatenate([best_ids, ids[step]])
                    best = np.concatenate([best, np.sqrt(((vectors[step] - query) ** 2).sum(axis=1))])
                    first = np.lexsort((best_ids, best))[:k]
                    best_ids, best = best_ids[first], best[first]
                    if len(best) == k:
                        bound = min(bound, best[-1])
                found["query_id"].append(np.full(len(best), own))
                found["vec_id"].append(best_ids)
                found["score"].append(best)
        columns = {name: np.concatenate(parts) if parts else [] for name, parts in found.items()}
        return pa.table(columns, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return nearest


def _visit(index: DataFrame, visits: DataFrame, k: int, limit: float, projection: np.ndarray) -> DataFrame:
    """Search the visited blocks. A block with very many queries gets several tasks."""
    where = ["cell", "block"]
    tasks = visits.groupBy(*where).agg(F.ceil(F.count("*") / F.lit(QUERY_BLOCK)).cast("int").alias("tasks"))
    keys = [*where, "task"]
    rows = index.join(tasks, where).select(*index.columns, F.expr("explode(sequence(0, tasks - 1)) AS task"))
    dealt = visits.join(tasks, where).select(*visits.columns, F.expr("int(pmod(xxhash64(vec_id), tasks)) AS task"))
    return rows.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(
        _search(k, limit, projection), "query_id long, vec_id long, score double")


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10, probability: float = 0.99,
                       cell_rows: int = 2048, sample_rows: int = 50_000, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` found for each row of ``queries``, by Euclidean
    distance: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the exact distance).

    Both tables have ``vec_id`` and ``embedding``. Equal distances are ranked by ``vec_id``,
    and a query never finds rows of its own id. Each true neighbour is missed with a
    probability of at most ``1 - probability``. The tree is fitted on about ``sample_rows``
    vectors; every vector is indexed.

    Vectors that are null, zero or hold null or non-finite components take no part, on
    either side. With fewer than ``k`` candidates all are returned; an empty table gives an
    empty result. A repeated row is a candidate each time it occurs, but one query: rows of
    ``queries`` that share an id ask once. All vectors must have one length.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("embedding")).where(is_comparable("embedding"))

    points = usable(embeddings)
    total = points.count()
    if not total:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    taken = points.select("embedding").sample(min(1.0, sample_rows / max(total, 1)), seed=seed).limit(2 * sample_rows)
    sample = to_matrix(taken.toArrow().column("embedding"))
    projection = np.random.default_rng(seed).standard_normal((sample.shape[1], PROJECTED))
    low, high = build_boxes(sample @ projection, min(MAX_CELLS, -(-total // cell_rows)))
    limit = chi_square_quantile(probability)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = _cell_of(to_matrix(batch.column("embedding")) @ projection, low, high)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], ["vec_id", "embedding", "cell"])

    schema = "vec_id long, embedding array<double>, cell int"
    placed = materialize(points.mapInArrow(place, schema), "neighbour-cells")
    # One number per cell of the tree, so at most MAX_CELLS.
    blocks = {row[0]: -(-row[1] // (2 * cell_rows)) for row in placed.groupBy("cell").count().collect()}
    per_cell = np.array([blocks.get(cell, 0) for cell in range(len(low))] or [0])
    block_of = F.pmod(F.xxhash64("vec_id"), F.greatest(F.get(F.array(*map(F.lit, per_cell.tolist())), F.col("cell")), F.lit(1)))
    index = placed.withColumn("block", block_of.cast("int"))

    once = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = materialize(once.mapInArrow(place, schema).withColumn("block", block_of.cast("int")), "neighbour-queries")
    at_home = materialize(
        _visit(index, asked.withColumn("bound", F.lit(float("inf"))), k, limit, projection), "neighbours-at-home")
    reached = at_home.groupBy("query_id").agg(F.count("*").alias("found"), F.max("score").alias("bound"))
    bounded = asked.join(reached, asked.vec_id == reached.query_id, "left").select(
        "vec_id", "embedding", "cell", "block",
        F.when(F.col("found") >= k, F.col("bound")).otherwise(F.lit(float("inf"))).alias("bound"))

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = to_matrix(batch.column("embedding")) @ projection
            bound = batch.column("bound").to_numpy()
            row, cell, block = [], [], []
            for i, (point, home, own) in enumerate(zip(at, batch.column("cell").to_numpy(), batch.column("block").to_numpy())):
                gap = np.maximum(np.maximum(low - point, point - high), 0)
                near = np.nonzero((gap ** 2).sum(axis=1) <= limit * bound[i] ** 2 + 1e-9)[0]
                for c in near:
                    for b in range(per_cell[c]):
                        if (c, b) != (home, own):
                            row.append(i)
                            cell.append(c)
                            block.append(b)
            out = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [out.column("vec_id"), out.column("embedding"), pa.array(cell, pa.int32()), pa.array(block, pa.int32()),
                 out.column("bound")], ["vec_id", "embedding", "cell", "block", "bound"])

    visits = bounded.mapInArrow(travel, f"{schema}, block int, bound double")
    found = at_home.unionByName(_visit(index, materialize(visits, "neighbour-visits"), k, limit, projection))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
