"""Find passages of test sets in a corpus with a positional inverted index."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.tables import ascii_lower, share, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Turns every ASCII byte outside 0-9 and a-z into a space.
SPACES = bytes(c if c > 127 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for c in range(256))
#: Windows of test items that are searched for in one pass over the corpus. They
#: take about 1.1 kB each in every worker, so a pass stays below 500 MB.
PASS_WINDOWS = 400_000
POSTINGS = "doc_id long, text_hash long, n_words long, terms array<int>, counts array<int>, positions array<int>"
MATCHES = "doc_id long, text_hash long, n_words long, hits array<int>, items array<string>, near_items array<string>"


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(SPACES).split()


def index_postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """The index, cut by documents: for each document the ``terms`` it has, how
    often, and their word positions, term after term."""
    shared = share(docs.sparkSession, terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared()
        for batch in batches:
            sizes, found = [], ([], [], [])
            for text in batch["text"]:
                words = tokens(text.as_py())
                sizes.append(len(words))
                ids = np.fromiter((number.get(w, -1) for w in words), np.int32, len(words))
                at = np.flatnonzero(ids >= 0)
                at = at[np.argsort(ids[at], kind="stable")]
                own, counts = np.unique(ids[at], return_counts=True)
                for column, values in zip(found, (own, counts, at)):
                    column.append(values.astype(np.int32))
            columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), *(pa.array(x, pa.list_(pa.int32())) for x in found)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in POSTINGS.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(work, POSTINGS)


class Phrases:
    """The windows of test items, each filed under its rarest term."""

    def __init__(self, windows: dict[tuple[int, ...], set[str]], frequency: dict[int, int]):
        self.by_rarest: dict[int, list] = defaultdict(list)
        for window, items in windows.items():
            order = sorted(range(len(window)), key=lambda k: (frequency.get(window[k], 0), window[k], k))
            self.by_rarest[window[order[0]]].append((window, order, sorted(items)))

    def search(self, postings: dict[int, np.ndarray], slack: int) -> tuple[np.ndarray, set[str], set[str]]:
        """Words inside exact matches, their items, and the items of which all
        words of a window lie within ``slack`` more words than it has."""
        hits, exact, near = [], set(), set()
        for term in postings.keys() & self.by_rarest.keys():
            for window, order, items in self.by_rarest[term]:
                if any(window[k] not in postings for k in order):
                    continue
                starts = postings[term] - order[0]
                for k in order[1:]:
                    starts = np.intersect1d(starts, postings[window[k]] - k, assume_unique=True)
                    if not len(starts):
                        break
                if len(starts):
                    exact.update(items)
                    hits.append((starts[:, None] + np.arange(len(window))).ravel())
                elif not near.issuperset(items) and self._close(window, postings, len(window) + slack):
                    near.update(items)
        return np.unique(np.concatenate(hits)) if hits else np.empty(0, int), exact, near - exact

    @staticmethod
    def _close(window: tuple[int, ...], postings: dict[int, np.ndarray], span: int) -> bool:
        """Whether some ``span`` words hold every word of the window, as often as it does."""
        need = Counter(window)
        at = np.concatenate([postings[t] for t in need])
        ends = np.sort(at)
        enough = np.ones(len(ends), bool)
        for term, times in need.items():
            enough &= np.searchsorted(postings[term], ends, "right") - np.searchsorted(postings[term], ends - span, "right") >= times
        return bool(enough.any())


def _search(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    shared = share(index.sparkSession, phrases)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared()
        for batch in batches:
            found = ([], [], [])
            for terms, counts, positions in zip(*(batch[c] for c in ("terms", "counts", "positions"))):
                cuts = np.cumsum(counts.values.to_numpy())[:-1]
                lists = np.split(positions.values.to_numpy(), cuts) if len(terms.values) else []
                for column, value in zip(found, known.search(dict(zip(terms.values.to_pylist(), lists)), slack)):
                    column.append(value.astype(np.int32) if isinstance(value, np.ndarray) else sorted(value))
            columns = [batch[c] for c in ("doc_id", "text_hash", "n_words")]
            columns += [pa.array(x, pa.list_(t)) for x, t in zip(found, (pa.int32(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in MATCHES.split(", ")])

    return index.mapInArrow(work, MATCHES)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(item_id, words)``: every run of ``window`` words of each item; an item of
    fewer words is one run, one without words has none."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(0))
    count = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        items.select(F.col("item_id").cast("string"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(1), count)).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), F.lit(window)).alias("words"))
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2, pass_windows: int = PASS_WINDOWS) -> DataFrame:
    """Where the texts of ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_words``,
    ``hits`` (positions of the words inside an occurrence of ``window``
    consecutive item words), ``items`` (ids of the items that occur) and
    ``near_items`` (ids of others of which some window's words all lie close
    together, with up to ``slack`` words more between them). Words are runs of
    letters, digits and non-ASCII characters, A-Z in lower case. Null and empty
    texts have no words; items without words can't occur; those without id count
    in ``hits`` alone; repeated rows stay.

    Positions of the items' words are stored as an inverted index. A window is
    looked up by its rarest word, and the other words' positions, moved by their
    places in the window, are intersected from rare to common. Items of more
    than ``pass_windows`` windows in all take several passes, each with its own
    part of them, whose results are joined by document.
    """
    windows = stored(item_windows(items, window).distinct(), "item-windows")
    passes = -(-windows.count() // pass_windows) or 1
    results = []
    for n in range(passes):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == n).collect()
        terms = {word: i for i, word in enumerate(sorted(set(chain.from_iterable(r["words"] for r in rows))))}
        own: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for row in rows:
            own[tuple(terms[w] for w in row["words"])].update({row["item_id"]} - {None})
        index = stored(index_postings(docs, {w.encode(): i for w, i in terms.items()}), "postings")
        counts = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        results.append(_search(index, Phrases(own, dict(map(tuple, counts))), slack))
    return results[0] if passes == 1 else _together(results)


def _together(results: list[DataFrame]) -> DataFrame:
    """Join the passes' rows of each document; a row that the corpus repeats is
    repeated in every pass and stays as often."""
    same = ["doc_id", "text_hash", "n_words"]
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("n_words")).alias("copy")
    rows = [r.select("*", copy) for r in results]
    everything = rows[0]
    for more in rows[1:]:
        everything = everything.union(more)
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")]
    out = everything.groupBy(*same, "copy").agg(*merged)
    return out.select(*same, "hits", "items", F.array_except("near_items", "items").alias("near_items"))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents in which a passage of ``items`` occurs. All columns and
    other rows stay."""
    found = find_passages(docs, items, window).where(F.size("hits") > 0).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
