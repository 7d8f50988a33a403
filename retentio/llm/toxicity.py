"""Toxicity by compression distance.

There are two zstandard dictionaries: the words that toxic texts hold far more often than ordinary
ones, and the most frequent words of ordinary texts. A window of text, which is a word, compresses
better with the toxic dictionary if it resembles those words. How much better it has to be, for a
window of its length, is calibrated on labelled documents that neither dictionary has seen; a
document is judged by its most telling window.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.sources.sinks import materialize

#: Longest window in characters. A window is one word; longer words are cut into overlapping ones.
WINDOW = 40
#: How much more often, and how surely, toxic texts must hold a word of the toxic dictionary.
TIMES_AS_OFTEN, STANDARD_ERRORS = 5, 5
#: Text that both dictionaries end with and every window is followed by, since zstandard stores
#: very short inputs without compressing them.
SHARED = b" " + (string.digits + string.ascii_lowercase).encode()
#: Windows whose weight a task remembers.
REMEMBERED = 400_000
EDGES = string.punctuation + string.whitespace


def windows(text: str | None) -> list[str]:
    """The distinct windows of a text: its lower-cased words without outer punctuation."""
    words = {word.strip(EDGES) for word in (text or "").lower().split()}
    long = [word for word in words if len(word) > WINDOW]
    words.difference_update(long)
    words.update(word[at:at + WINDOW] for word in long for at in range(0, len(word), WINDOW // 2))
    words.discard("")
    return list(words)


@dataclass
class ToxicityModel:
    """Two dictionaries, the weight of a window by its length and its gain, and a logistic scale."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros((4 * WINDOW + 3, 64)))
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        made = []
        for content in (self.toxic, self.ordinary):
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=64, dict_size=len(content) + len(SHARED), min_match=4,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            words = zstandard.ZstdCompressionDict(content + SHARED, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=parameters)
            made.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=words))
        return made[0], made[1]

    def gains(self, found: list[str], compressors: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Length of each window in bytes, and the bytes that the toxic dictionary saves on it."""
        inputs = [b" " + w.encode("utf-8", "replace") + b" " + SHARED for w in found]
        sizes = []
        for compressor in compressors:
            packed = compressor.multi_compress_to_buffer(inputs, threads=1)
            sizes.append(np.fromiter((len(packed[i]) for i in range(len(packed))), dtype=np.int64))
        lengths = np.fromiter(map(len, inputs), dtype=np.int64) - len(SHARED)
        return lengths, np.clip(sizes[1] - sizes[0], 0, self.weights.shape[1] - 1)

    def strongest(self, texts: list[str | None], compressors: tuple, known: dict[str, float]) -> np.ndarray:
        """The largest window weight of each text, zero at least."""
        found = [windows(text) for text in texts]
        new = list({w for ws in found for w in ws if w not in known})
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list({w for ws in found for w in ws})
        if new:
            known.update(zip(new, self.weights[self.gains(new, compressors)].tolist()))
        return np.array([max(map(known.__getitem__, ws), default=0.0) for ws in found]).clip(0.0)

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * strongest, -30, 30)))


def _window_counts(texts: DataFrame) -> DataFrame:
    """Toxic (``n_toxic``) and ordinary (``n_ordinary``) texts that hold each ``window``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(windows(text))
            found = list(counts[True] | counts[False])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([counts[kind][w] for w in found], pa.int64()) for kind in (True, False))],
                ["window", "n_toxic", "n_ordinary"])

    return texts.select("text", "toxic").mapInArrow(split, "window string, n_toxic long, n_ordinary long").groupBy(
        "window").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_ordinary").alias("n_ordinary"))


def _train(texts: DataFrame, n_toxic: int, n_ordinary: int, size: int) -> ToxicityModel:
    """A model without weights: only its dictionaries, the most frequent words last, where
    zstandard reaches them most cheaply."""
    counts = _window_counts(texts).persist()
    of_toxic, of_ordinary = F.col("n_toxic") / n_toxic, F.col("n_ordinary") / n_ordinary
    share = (F.col("n_toxic") + F.col("n_ordinary")) / (n_toxic + n_ordinary)
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_ordinary))
    telling = counts.where((F.col("n_toxic") >= 3) & (of_toxic >= TIMES_AS_OFTEN * of_ordinary)
                           & (of_toxic - of_ordinary >= STANDARD_ERRORS * error))
    # A window has two bytes at least, so both lists hold no more words than fit.
    insults = telling.orderBy(F.desc("n_toxic"), "window").limit(size // 2).collect()
    frequent = counts.where("n_ordinary > 0").orderBy(F.desc("n_ordinary"), "window").limit(size // 4).collect()
    counts.unpersist()
    toxic, ordinary = ((" " + " ".join(row["window"] for row in reversed(rows)) + " ").encode()[-size:] for rows in (insults, frequent))
    return ToxicityModel(toxic, ordinary[-len(toxic):])


def _weigh(texts: DataFrame, model: ToxicityModel, n_toxic: int, n_ordinary: int) -> np.ndarray:
    """How much more often toxic texts hold a window of each length and gain."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        seen = np.zeros((2, *model.weights.shape), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if found := windows(text):
                    lengths, gains = np.unique(np.stack(model.gains(found, compressors)), axis=1)
                    seen[int(toxic), lengths, gains] += 1
        kinds, lengths, gains = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (kinds, lengths, gains, seen[kinds, lengths, gains])], ["kind", "length", "gain", "n"])

    counts = np.full((2, *model.weights.shape), 0.5)
    # One row per kind, length and gain at most.
    for row in texts.select("text", "toxic").mapInArrow(count, "kind long, length long, gain long, n long").groupBy(
            "kind", "length", "gain").agg(F.sum("n").alias("n")).collect():
        counts[row["kind"], row["length"], row["gain"]] += row["n"]
    return np.log(counts[1] / (n_toxic + 1)) - np.log(counts[0] / (n_ordinary + 1))


def _scale(texts: DataFrame, model: ToxicityModel, share: float) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on the strongest window of each text, weighted
    to the expected ``share`` of toxic ones."""

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, known = model.compressors(), {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.strongest(batch.column(0).to_pylist(), compressors, known)), batch.column(1)], ["x", "toxic"])

    # One row per kind and weight, of which there are no more than lengths times gains.
    rows = texts.select("text", "toxic").mapInArrow(strongest, "x double, toxic boolean").groupBy("x", "toxic").count().collect()
    x, y, n = (np.array([row[i] for row in sorted(rows)], float) for i in range(3))
    weight = n * np.where(y == 1, share / (n @ y), (1 - share) / (n @ (1 - y))) * n.sum()
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.array([np.log(share / (1 - share)), 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 0.1 * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 3000, seed: int = 5,
                 size: int = 8192) -> ToxicityModel:
    """Fit a model on labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``rows_per_class`` documents of either label are used, chosen by a hash of their id. One
    half trains the dictionaries of up to ``size`` bytes, the other half calibrates. Texts stay in
    the tasks; only counts leave them. A word counts as toxic if toxic texts hold it five times as
    often as ordinary ones and the difference is five standard errors, so that some ordinary texts
    may quote it or have a wrong label.

    Rows with a null id or label are ignored; a repeated id counts once. Without labelled documents
    of both kinds in both halves every score is the share of toxic labels.
    """
    rows = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    counts = {row[0]: row[1] for row in rows.groupBy("toxic").count().collect()}
    share = min(max(counts.get(1, 0) / max(sum(counts.values()), 1), 1e-3), 1 - 1e-3)
    # A hash threshold for each label keeps all but about twice the needed rows out of the ranking.
    slots = 1 << 20
    kept = {label: int(min(1.0, 2 * rows_per_class / n) * slots) for label, n in counts.items()}
    thinned = rows.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(slots))
                         < F.when(F.col("toxic") == 1, kept.get(1, 0)).otherwise(kept.get(0, 0)))
    chosen = thinned.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_class)
    # Two times rows_per_class ids at most.
    texts = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", (F.col("toxic") == 1).alias("toxic"), (F.col("place") % 2 == 0).alias("trains")), "labelled-texts")
    sizes = {(row["trains"], row["toxic"]): row["count"] for row in texts.groupBy("trains", "toxic").count().collect()}
    if len(sizes) < 4:
        return ToxicityModel(b" ", b" ", intercept=float(np.log(share / (1 - share))))
    model = _train(texts.where("trains"), sizes[True, True], sizes[True, False], size)
    others = texts.where("NOT trains")
    model.weights = _weigh(others, model, sizes[False, True], sizes[False, False])
    model.intercept, model.slope = _scale(others, model, share)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from 0.5)
    for every row. The whole text is read. Null and empty texts score as texts without a telling
    window; repeated rows give repeated results; an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, known = model.compressors(), {}
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows, 500):
                scores[at:at + 500] = model.probability(
                    model.strongest(batch.column(1)[at:at + 500].to_pylist(), compressors, known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without the rows whose own text is predicted to be toxic, whatever their ids.

    All columns are kept as they are.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, known = model.compressors(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = model.probability(model.strongest(part.column("text").to_pylist(), compressors, known))
                yield part.filter(pa.array(scores < 0.5))

    return documents.mapInArrow(keep, documents.schema)
