"""Runnable corpus jobs: each takes a Spark session and the folder that holds
the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels``, and applies one operator to the whole of its table."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm import contamination, language, licenses, mixing, packing, passages, quality, ranking, secret_scan, simhash, topk, warc, whitening
from revledger.llm.tables import read_table


def _id_remainder(divisor: int) -> Column:
    """Splits documents for learning and testing by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents: ``doc_id, part, license, score, notice``."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest doc_id of its
    group of near copies."""
    groups = simhash.near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts by known form, a digest of these spans, and
    all spans as ``kind:start:end``."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def spelled(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(spelled(base).cast("binary"), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, equal payloads once, and return what the
    records say when read back."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages"), min_bytes=0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training run takes from each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def _quality_model(docs: DataFrame, labels: DataFrame) -> quality.Neighbours | None:
    return quality.fit(docs, labels.where(_id_remainder(3) != 1))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), _quality_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        (_id_remainder(3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.detect_language(docs, language.fit(docs.where(_id_remainder(4) != 2)))
    return found.select("doc_id", (_id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark."""
    found = contamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.array_join(F.array_sort("near_items"), ",").alias("near_items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"), least_words=50)


def _token_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``tokens`` by the CRC-32 of their ids as little-endian 32-bit numbers."""
    for batch in batches:
        tokens = batch["tokens"]
        cuts = tokens.offsets.to_numpy()
        ids = tokens.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(ids[start:end]) for start, end in zip(cuts, cuts[1:])]
        yield batch.drop_columns("tokens").append_column("ids_crc32", pa.array(np.array(sums, np.int64)))


def training_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens: where each piece
    lies in its document and sequence, and a checksum of its token ids. The
    tokenizer is the word BPE in the folder that TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file, longest=2048, end=1)
    summed = pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "tokens").mapInArrow(
        _token_checksums, "doc_id long, start long, length int, doc_tokens long, sequence_id long, ids_crc32 long"
    )
    return summed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors along their eight leading uncorrelated components."""
    return whitening.whitened_components(read_table(spark, data_dir, "embeddings"), components=8)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each item of the benchmark best."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


# Stages of the corpus pipeline ----------------------------------------------


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, _quality_model(docs, read_table(spark, data_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.remove_passages(docs, read_table(spark, data_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def order_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Plan which documents a training run reads, how often and when."""
    return mixing.mix_sources(docs)
