"""Rank documents for the terms of search items with block maxima (MaxScore)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.contamination import tokens
from revledger.llm.tables import ascii_lower, share, stored

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Postings that are compressed together, and documents of one index segment.
BLOCK, SEGMENT = 128, 4096
#: Terms of items that are searched for in one pass, which bounds what is broadcast.
PASS_TERMS = 1_000_000
INDEX = (
    "ids array<long>, lengths array<long>, terms array<int>, firsts array<int>, sizes array<int>, blocks array<binary>, "
    "peaks array<int>, peak_times array<long>, peak_lengths array<long>"
)
FOUND = "item int, doc_id long, score long"


def pack(gaps: np.ndarray, times: np.ndarray) -> bytes:
    """One block: distances between its documents and each one's count, both in as
    few bytes as the largest needs."""
    widths = [1 if x.max() < 1 << 8 else 2 if x.max() < 1 << 16 else 4 for x in (gaps, times)]
    return bytes(widths) + b"".join(x.astype(f"<u{w}").tobytes() for x, w in zip((gaps, times), widths))


def unpack(block: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents, counted from the block's first one, and their counts."""
    gaps = np.frombuffer(block, f"<u{block[0]}", size, 2)
    return np.cumsum(gaps, dtype=np.int64), np.frombuffer(block, f"<u{block[1]}", size, 2 + size * block[0]).astype(np.int64)


def _peaks(block: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Postings whose document is shorter than all of the same block that have the
    term as often or more. One of them scores highest, whatever the corpus's
    average length, so an index can be searched with later statistics."""
    order = np.lexsort((length, -times, block))
    # A later block's values all lie below an earlier one's, so each starts anew.
    value = length[order] - block[order] * (int(length.max(initial=0)) + 1)
    least = np.minimum.accumulate(value)
    return np.sort(order[np.r_[True, value[1:] < least[:-1]]]) if len(order) else order


def build_segment(ids: list[int | None], texts: list[bytes | None], number: dict[bytes, int]) -> dict[str, list]:
    """The inverted index of some documents for the terms in ``number``."""
    lengths, own = np.zeros(len(ids), np.int64), []
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    for at, i in enumerate(order):
        words = tokens(texts[i])
        lengths[at] = len(words)
        known = [n for n in map(number.get, words) if n is not None]
        own.append(np.unique(np.array(known, np.int64), return_counts=True))
    doc = np.repeat(np.arange(len(ids)), [len(terms) for terms, _ in own])
    term, times = (np.concatenate([x[k] for x in own]) for k in (0, 1))
    by_term = np.argsort(term, kind="stable")
    doc, term, times = doc[by_term], term[by_term], times[by_term]
    place = np.arange(len(term)) - np.searchsorted(term, term)
    cuts = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(np.r_[cuts, len(term)])
    gaps = np.diff(doc, prepend=0)
    gaps[cuts] = 0
    block = np.repeat(np.arange(len(cuts)), sizes)
    peaks = _peaks(block, times, lengths[doc])
    return {
        "ids": [ids[i] for i in order],
        "lengths": lengths,
        "terms": term[cuts],
        "firsts": doc[cuts],
        "sizes": sizes,
        "blocks": [pack(gaps[at : at + size], times[at : at + size]) for at, size in zip(cuts, sizes)],
        "peaks": np.bincount(block[peaks], minlength=len(cuts)),
        "peak_times": times[peaks],
        "peak_lengths": lengths[doc[peaks]],
    }


def build_index(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Index ``docs`` (doc_id, text) for the terms in ``number``, one row for each
    segment of up to SEGMENT documents."""
    shared = share(docs.sparkSession, number)
    kinds = [pa.list_({"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split("<")[1][:-1]]) for c in INDEX.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        for batch in batches:
            for at in range(0, len(batch), SEGMENT):
                part = batch.slice(at, SEGMENT)
                segment = build_segment(part["doc_id"].to_pylist(), part["text"].to_pylist(), known)
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(segment.values(), kinds)], list(segment))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(work, INDEX)


class Statistics:
    """What scores take from the whole corpus: documents with a term, all terms,
    and the documents that hold each term."""

    def __init__(self, docs: int, words: int, holding: dict[int, int]):
        self.docs, self.words = docs, words
        self.weights = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for t, df in holding.items()}

    def size(self, lengths: np.ndarray) -> np.ndarray:
        """Each document's length by the average one, in whole percent of which 90 count."""
        if 90 * int(lengths.max(initial=0)) * self.docs < 1 << 63:
            return 10 + 90 * lengths * self.docs // max(1, self.words)
        return np.array([10 + 90 * int(n) * self.docs // self.words for n in lengths], np.int64)

    @staticmethod
    def share(times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term that occurs ``times`` times adds for each unit of its weight."""
        return 1_000_000_000 * times // (1000 * times + 8 * size)


class Segment:
    """A segment that is searched. Blocks are unpacked when first needed."""

    def __init__(self, row: dict[str, pa.ListScalar], statistics: Statistics):
        column = lambda name: row[name].values.to_numpy()
        self.statistics, self.ids, self.blocks = statistics, row["ids"].values, row["blocks"].values
        self.size = statistics.size(column("lengths"))
        self.firsts, self.sizes, terms = column("firsts"), column("sizes"), column("terms")
        gain = statistics.share(column("peak_times"), statistics.size(column("peak_lengths")))
        peaks = column("peaks")
        weights = np.array([statistics.weights[t] for t in terms.tolist()], np.int64)
        self.most = np.maximum.reduceat(gain, np.cumsum(peaks) - peaks) * weights if len(terms) else weights
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.lists = dict(zip(terms[starts].tolist(), zip(starts.tolist(), np.r_[starts[1:], len(terms)].tolist())))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, at: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to each one's score."""
        if at not in self.open:
            docs, times = unpack(self.blocks[at].as_py(), self.sizes[at])
            docs += self.firsts[at]
            self.open[at] = docs, weight * self.statistics.share(times, self.size[docs])
        return self.open[at]

    def search(self, terms: list[int], k: int, least: int) -> list[tuple[int, int | None]]:
        """The ``k`` best ``(score, doc_id)`` that score ``least`` or more.

        Lists are read from the highest bound down until the bounds of all that
        are left cannot reach the ``k``-th best score so far. Those only add to
        documents already found, and a block is unpacked only if its highest
        score could lift one of them to that score."""
        lists = [(int(self.most[slice(*self.lists[t])].max()), t) for t in terms if t in self.lists]
        lists.sort(reverse=True)
        rest = np.cumsum([0] + [bound for bound, _ in lists[::-1]])[::-1].tolist()
        scores = np.zeros(len(self.ids), np.int64)
        alive = np.empty(0, np.int64)
        essential = True
        for n, (_, term) in enumerate(lists):
            first, end = self.lists[term]
            weight = self.statistics.weights[term]
            if essential and rest[n] < least:
                essential, alive = False, np.flatnonzero(scores)
            if essential:
                needed = range(first, end)
            else:
                alive = alive[scores[alive] + rest[n] >= least]
                home = first + np.maximum(np.searchsorted(self.firsts[first:end], alive, "right") - 1, 0)
                needed = np.unique(home[scores[alive] + self.most[home] + rest[n + 1] >= least]).tolist()
            for at in needed:
                docs, gains = self.block(at, weight)
                scores[docs] += gains
            seen = scores[alive] if not essential else scores[scores > 0]
            if len(seen) >= k:
                least = max(least, int(np.partition(seen, len(seen) - k)[len(seen) - k]))
        alive = np.flatnonzero(scores) if essential else alive
        alive = alive[scores[alive] >= least]
        best = alive[np.lexsort((alive, -scores[alive]))[:k]]
        return [(int(scores[i]), self.ids[i].as_py()) for i in best]


def _search(index: DataFrame, items: list[list[int]], statistics: Statistics, k: int) -> DataFrame:
    """Every shard's ``k`` best documents of each item."""
    shared = share(index.sparkSession, (items, statistics))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, statistics = shared()
        best: list[list] = [[] for _ in items]
        for batch in batches:
            for at in range(len(batch)):
                segment = Segment({name: batch[name][at] for name in batch.schema.names}, statistics)
                for item, terms in enumerate(items):
                    least = best[item][-1][0] if len(best[item]) == k else 1
                    found = segment.search(terms, k, least)
                    if found:
                        best[item] = sorted(best[item] + found, key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        rows = [(item, doc, score) for item, own in enumerate(best) for score, doc in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    return index.mapInArrow(work, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that fit each of ``items``
    (item_id, text) best: ``item_id, rank, doc_id, score``.

    A term is a run of letters, digits and non-ASCII characters, A-Z in lower
    case. It weighs more the fewer documents hold it, and adds more the oftener a
    document has it for its length. Only scores above 0 count, equal ones rank by
    doc_id, nulls last. Null and empty texts have no terms; every row of ``docs``
    is a document. Rows of ``items`` with the same id, null included, are one item.

    The corpus is indexed in segments whose lists are cut into compressed blocks
    with their highest scores; see :meth:`Segment.search`. Each task carries its
    best scores from segment to segment, and the tasks' results are merged. Items
    of more than ``pass_terms`` terms in all take several passes.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), F.lit(0))
    queries = stored(
        items.select("item_id", F.explode(words).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms")), "search-items"
    )
    total = queries.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    passes = -(-total // pass_terms) or 1
    results = [_rank(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), k) for n in range(passes)]
    everything = results[0]
    for more in results[1:]:
        everything = everything.union(more)
    return everything


def _rank(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = queries.collect()
    number = {term: n for n, term in enumerate(sorted({term for row in rows for term in row["terms"]}))}
    index = stored(build_index(docs, {term.encode(): n for term, n in number.items()}), "search-index")
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    held = F.size(F.filter("lengths", lambda n: n > 0))
    count, words = index.agg(F.coalesce(F.sum(held), F.lit(0)), F.coalesce(F.sum(lengths), F.lit(0))).first()
    holding = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes")).collect()
    found = _search(index, [[number[t] for t in row["terms"]] for row in rows], Statistics(count, words, dict(map(tuple, holding))), k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = queries.sparkSession.createDataFrame([(n, row["item_id"]) for n, row in enumerate(rows)], queries.select(F.lit(0).alias("item"), "item_id").schema)
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")
