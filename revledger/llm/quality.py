"""Judge the quality of documents by their nearest labelled neighbours."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.tables import share

#: Classes of bytes; runs of three form the terms of a text's shape.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "|", "'\"`", "()[]{}", "<>/\\=", "-_+~", "#$%&*@^")
SHAPES = (len(CLASSES) + 2) ** 3
WORDS = 1 << 11
#: Terms: shapes, hashed words, and words that repeat the one before, as far as
#: they are more than a tenth of all.
TERMS = SHAPES + WORDS + 1
#: Bytes of a text counted at a time, which bounds memory for very long texts.
SPAN = 1 << 22
#: Documents scored at a time.
BLOCK = 512


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES))
    table[128:] = len(CLASSES) + 1
    for number, chars in enumerate(CLASSES):
        table[list(chars.encode())] = number
    return table


CLASS = _class_table()


def term_counts(text: bytes | None) -> np.ndarray:
    """How often each term occurs in the whole text."""
    text = text or b""
    counts = np.zeros(TERMS, np.float32)
    for at in range(0, max(0, len(text) - 2), SPAN):
        c = CLASS[np.frombuffer(text[at : at + SPAN + 2], np.uint8)]
        side = len(CLASSES) + 2
        counts[:SHAPES] += np.bincount((c[:-2] * side + c[1:-1]) * side + c[2:], minlength=SHAPES)
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    counts[SHAPES:-1] = np.bincount(hashes % WORDS, minlength=WORDS)
    counts[-1] = max(0, sum(map(eq, words, words[1:])) - len(words) // 10)
    return counts


class Neighbours:
    """Labelled documents as latent-semantic vectors.

    Counts are damped by a logarithm and weighted by how rare a term is; the
    leading singular vectors of the labelled documents span the latent space.
    """

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int, nearest: int):
        self.rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0).astype(np.float32))) + np.float32(0.1)
        self.rarity = self.rarity.astype(np.float32)
        weighted = self._unit(self._damp(counts) * self.rarity)
        _, vectors = np.linalg.eigh(weighted @ weighted.T)
        basis = weighted.T @ vectors[:, ::-1][:, :dimensions]
        self.basis = self._unit(basis.T).T
        self.known = self._unit(weighted @ self.basis)
        self.labels = labels.astype(np.float32)
        self.nearest = min(nearest, len(labels))

    @staticmethod
    def _damp(counts: np.ndarray) -> np.ndarray:
        return np.log1p(counts, dtype=np.float32)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's nearest neighbours;
        among all learned labels for a row that shares no term with any."""
        latent = self._unit(self._unit(self._damp(counts) * self.rarity) @ self.basis)
        cosines = latent @ self.known.T
        near = np.argpartition(-cosines, self.nearest - 1, axis=1)[:, : self.nearest]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 4
        votes = (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)
        return np.where(np.any(latent, axis=1), votes, self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2000, dimensions: int = 64, nearest: int = 15) -> Neighbours | None:
    """Learn from ``labels`` (doc_id, quality) and the whole texts of ``docs``.

    At most ``sample`` labelled documents take part, chosen by a hash of their
    id; that bounds what is held and broadcast. Null ids and labels take no
    part. Returns None if no labelled document is left.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        .collect()
    )
    known = {row["doc_id"]: row["quality"] for row in chosen}
    counted = {row["doc_id"]: row["counts"] for row in _counts(docs.where(F.col("doc_id").isin(list(known)))).collect()}
    if not counted:
        return None
    counts = np.empty((len(counted), TERMS), np.float32)
    for at, doc_id in enumerate(sorted(counted)):
        counts[at] = np.frombuffer(zlib.decompress(counted[doc_id]), np.float32)
    return Neighbours(counts, np.array([known[i] for i in sorted(counted)]), dimensions, nearest)


def _counts(docs: DataFrame) -> DataFrame:
    """Packed term counts; most are zero, so they take a few kilobytes a document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([zlib.compress(term_counts(text.as_py()).tobytes(), 1) for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts], ["doc_id", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(work, "doc_id long, counts binary")


def score_quality(docs: DataFrame, model: Neighbours | None) -> DataFrame:
    """Every document's ``quality_score`` from 0 to 1, beside all its columns.

    Documents are turned into latent-semantic vectors in blocks and compared
    exactly with all labelled ones, which are broadcast; the nearest vote with
    weights that grow with their cosine. Null and empty texts resemble nothing, so
    they get the share of label 1 among all that was learned; without a model all
    scores are 0.5. A column named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    shared = share(docs.sparkSession, model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                counts = np.array([term_counts((text.as_py() or "").encode()) for text in part["text"]])
                scores = known.score(counts).clip(0, 1).astype(np.float64)
                yield part.append_column("quality_score", pa.array(scores))

    return docs.mapInArrow(work, docs.withColumn("quality_score", F.lit(0.5)).schema)


def drop_low_quality(docs: DataFrame, model: Neighbours | None, least: float = 0.5) -> DataFrame:
    """Keep the documents whose score is ``least`` or more, with all their columns
    but ``quality_score``, if they have one."""
    return score_quality(docs, model).where(F.col("quality_score") >= least).select(*[c for c in docs.columns if c != "quality_score"])
