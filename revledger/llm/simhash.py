"""Near copies of documents by 64-bit similarity fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.components import connected_components
from revledger.llm.tables import stored

BITS = 64
#: Fingerprints of a tile are compared in blocks of this many.
BLOCK = 4096
#: Population counts are taken over this many equal parts of a fingerprint.
PARTS = 4
#: Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> bytes:
    """The 8-byte fingerprint, most significant bit first: a bit is set when
    over half the hashes of the text's word shingles have it."""
    words = (text or b"").lower().split()
    count = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, SHINGLES):
        part = words[at : at + SHINGLES + shingle_words - 1]
        rows = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(row), 42) for row in rows])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > count).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document; the fingerprint
    is the signed long of its 64 bits."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join(fingerprint(text.as_py(), shingle_words) for text in batch["text"])
            longs = pa.array(np.frombuffer(prints, ">i8").astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], longs], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), text_hash(), F.col("text").cast("binary"))
    return rows.mapInArrow(work, "doc_id long, text_hash long, fingerprint long")


def text_hash() -> Column:
    """Tells apart rows that share a doc_id but not a text."""
    return F.xxhash64("text").alias("text_hash")


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of every ``i`` and ``j``; labels name a group's first member."""
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label = up


def link_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare every fingerprint of ``a`` with every one of ``b`` and return
    links that connect all pairs within the radius: a forest, so never more
    links than fingerprints, however many pairs match."""
    both = np.concatenate([a, b])
    label = np.arange(len(both))
    step = max(1, (1 << 20) // len(b))
    for at in range(0, len(a), step):
        i, j = np.nonzero(np.bitwise_count(a[at : at + step, None] ^ b[None, :]) <= radius)
        if len(i):
            label = _merge(label, i + at, j + len(a))
    joined = np.flatnonzero(label != np.arange(len(both)))
    return both[joined], both[label[joined]]


def _tile(value: Column, radius: int) -> Column:
    """Population counts of a fingerprint's parts, packed into one long. Each is
    raised by the radius so that a neighbour's count is never negative."""
    width = BITS // PARTS
    counts = [F.bit_count(F.shiftrightunsigned(value, width * k).bitwiseAND((1 << width) - 1)) for k in range(PARTS)]
    return sum((c.cast("long") + radius) * (1 << 8 * k) for k, c in enumerate(counts))


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within the radius.

    Fingerprints lie in tiles by the population counts of their four parts. The
    counts of two fingerprints differ by no more than the fingerprints do, so
    only tiles whose counts differ by the radius or less are compared, each
    pair exactly. Large tiles are split into blocks: no task holds more than
    two blocks at a time.
    """
    tiled = prints.select("fingerprint", _tile(F.col("fingerprint"), radius).alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = stored(
        tiled.join(sizes, "tile")
        .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"), "blocks")
        .agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )
    steps = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius]
    offsets = sorted(o for d in steps if (o := sum(x << 8 * k for k, x in enumerate(d))) >= 0)
    near = F.explode(F.array(*map(F.lit, offsets)).cast("array<long>"))
    sizes = blocks.groupBy(F.col("tile").alias("tile_b")).agg(F.max("blocks").alias("blocks_b"))
    pairs = (
        blocks.select("tile", "block", near.alias("offset"))
        .withColumn("tile_b", F.expr("tile + offset"))
        .join(sizes, "tile_b")
        .withColumn("block_b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks_b") - 1)))
        .where("offset > 0 or block_b >= block")
        .join(blocks.select("tile", "block", F.col("prints").alias("a")), ["tile", "block"])
        .join(blocks.select(F.col("tile").alias("tile_b"), F.col("block").alias("block_b"), F.col("prints").alias("b")), ["tile_b", "block_b"])
        .select("a", "b")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                found = link_tiles(*(x.values.to_numpy().view(np.uint64) for x in (a, b)), radius)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return pairs.mapInArrow(work, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``radius``
    differing bits or fewer.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (long),
    ``root``, the fingerprint that stands for the group, and ``component_id``,
    the smallest doc_id of the group. Words are what ASCII
    whitespace separates, with A-Z in lower case. A text of fewer words than a
    shingle is one shingle; a null, empty or blank text has the fingerprint
    zero and is linked like any other. Repeated rows stay. A null doc_id is
    grouped but never names a group with another id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "classes")
    roots = connected_components(links(classes, radius)).select(F.col("node").alias("fingerprint"), F.col("low").alias("root"))
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of every group of :func:`near_copies`: the one with the
    smallest doc_id (and, among rows that share it, the smallest text hash).
    All columns stay. Of rows with equal id and text, one stays."""
    groups = near_copies(docs, shingle_words, radius)
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = hashed["doc_id"].cast("long").eqNullSafe(kept["kept_id"]) & (hashed["_text_hash"] == kept["kept_hash"])
    order = Window.partitionBy("doc_id", "_text_hash").orderBy("doc_id", "_text_hash")
    return (
        hashed.join(kept, same, "left_semi")
        .withColumn("_copy", F.row_number().over(order))
        .where("_copy = 1")
        .select(*docs.columns)
    )
