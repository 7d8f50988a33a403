"""Corpus jobs over the tables of a data folder: ``f(spark, data_dir)`` returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.embedding_dedup import embedding_groups
from retentio.llm.html_text import extract_main_text
from retentio.llm.neighbours import nearest_neighbours
from retentio.llm.packing import pack
from retentio.llm.passage_dedup import remove_repeated_passages
from retentio.llm.piece_ids import decode_documents, encode_documents
from retentio.llm.simhash import simhash_groups
from retentio.llm.token_files import read_token_files, write_token_files
from retentio.llm.tokens import token_pieces
from retentio.llm.toxicity import fit_toxicity, score_toxicity
from retentio.llm.warc import read_records, write_archives
from retentio.llm.whitening import fit_whitening, identity_error, whiten
from retentio.session import scratch_path
from retentio.sources.sinks import materialize


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all, chosen by id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of at least 0.93, one representative per group."""
    return embedding_groups(table(spark, data_dir, "embeddings"), min_cosine=0.93)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences of 2,048 tokens, each with the
    checksum of its token ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), max_tokens=2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds already."""
    return remove_repeated_passages(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    folder = scratch_path(spark, "page-archives")
    index = write_archives(table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).drop("payload")


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and the length of the text that they decode to."""
    encoded = encode_documents(table(spark, data_dir, "documents"))
    return decode_documents(encoded).withColumn("decoded_chars", F.length("text").cast("long")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three words differ in at most three bits."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and describe what the files hold."""
    folder = scratch_path(spark, "token-ids")
    files = write_token_files(table(spark, data_dir, "documents"), folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the 32 directions of largest variance, one row per component, with
    the share of variance that it explains and how well the result is whitened as a whole."""
    embeddings = table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components=32)
    whitened = materialize(whiten(embeddings, model), "whitened-vectors")
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whitened.select(
        "vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"),
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"),
        F.lit(identity_error(whitened)).cast("double").alias("identity_error"))
