"""Uneven input of the vector and packing operators: few dimensions that vary, shared ids, taken names."""

import numpy as np
from pyspark.sql import functions as F

from retentio.llm.embedding_dedup import embedding_groups
from retentio.llm.neighbours import nearest_neighbours
from retentio.llm.packing import pack


def test_links_across_cells_are_found(spark):
    x = np.zeros((400, 256))
    x[:, :4] = np.random.default_rng(8).standard_normal((400, 4))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in embedding_groups(table, min_cosine=0.93, cell_rows=20).collect()}
    x = x.astype("float32").astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert got == dict(enumerate(((x @ x.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_vectors_may_share_an_id_or_have_none(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]
    rows = [(5, a, 0), (None, a, 0), (5, b, 0), (7, b, 0), (None, c, 0), (9, None, 0), (2, b, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in embedding_groups(table).collect())
    assert got == sorted([(5, 1, 5, True), (0, 1, 5, False), (5, 1, 5, True), (7, 1, 5, False), (0, 0, 0, True),
                          (9, 0, 9, True), (2, 0, 2, True)])


def test_repeated_queries_ask_once(spark):
    x = np.random.default_rng(2).standard_normal((50, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id < 3")
    got = nearest_neighbours(table, queries.unionByName(queries), k=5).collect()
    expected = {(q, rank, int(v)) for q in range(3) for rank, v in enumerate(
        np.argsort(np.linalg.norm(x - x[q], axis=1))[1:6], start=1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == expected and len(got) == 15


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "a", "b", "c", "d"), (2, 0, 3, "e", "f", "g", "h")],
                                   "doc_id long, piece int, length long, part string, first string, within string, at string")
    got = pack(pieces.withColumn("offset", F.lit("old")), capacity=8)
    assert sorted(got.select(*pieces.columns).collect()) == sorted(pieces.collect())
    assert sorted(r.offset for r in got.collect()) == [0, 5]
