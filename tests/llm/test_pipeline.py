"""The corpus pipeline from raw documents to packed sequences."""

import os

import corpus_pipeline


def test_most_documents_reach_a_sequence_without_gaps(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").toPandas()
    pieces = corpus_pipeline.run(spark, data_dir).toPandas()
    assert set(pieces["doc_id"]) <= set(documents["doc_id"])
    assert pieces["doc_id"].nunique() > 0.6 * len(documents)
    assert not pieces.duplicated(["doc_id", "piece"]).any()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
    texts = documents.groupby("text")["doc_id"].apply(set)
    assert all(len(copies & set(pieces["doc_id"])) <= 1 for copies in texts)
