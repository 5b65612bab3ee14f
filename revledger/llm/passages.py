"""Find passages that documents share, with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.tables import stored

#: Words of a run by whose hash suffixes are selected.
RUN = 5
ODD = np.uint64(0x9E3779B97F4A7C15)
SUFFIX = "prefix long, doc long, at int"
#: About how many suffixes with equal first words are compared together.
GROUP = 1 << 16
ENTRY = "doc long, doc_id long, at int, after int, before int, part int, suffix binary, lead binary"
MATCH = "doc long, doc_id long, start int, end int, partner_id long, window long, settled boolean"


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


def _rolled(values: np.ndarray, count: int, step: int) -> np.ndarray:
    """A hash of ``count`` values ``step`` apart, from every position that has them."""
    size = len(values) - step * (count - 1)
    out = np.zeros(max(0, size), np.uint64)
    for k in range(count if size > 0 else 0):
        out = (out ^ (out >> np.uint64(29))) * ODD + values[k * step : k * step + size]
    return out ^ (out >> np.uint64(32))


def selected(hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where suffixes start that are kept, and the hash of their first
    ``least_words // 2`` words (rounded down to whole runs).

    Of the runs in every half of a passage of ``least_words`` words the one with
    the smallest hash is selected, by content alone: copies of a passage have
    suffixes at the same places, and at least half of it follows the first."""
    half = least_words // 2 // RUN * RUN
    runs = _rolled(hashes.astype(np.uint64), RUN, 1)
    prefixes = _rolled(runs, half // RUN, RUN)
    width = least_words - half + 1
    if len(prefixes) < width:
        return np.empty(0, int), prefixes[:0]
    places = []
    for at in range(0, len(prefixes) - width + 1, 1 << 16):
        views = np.lib.stride_tricks.sliding_window_view(runs[at : min(at + (1 << 16), len(prefixes) - width + 1) + width - 1], width)
        places.append(np.unique(views.argmin(axis=1) + np.arange(len(views))) + at)
    at = np.unique(np.concatenate(places))
    return at, prefixes[at]


def _suffixes(docs: DataFrame, least_words: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [selected(word_hashes(text.as_py()), least_words) for text in batch["text"]]
            docs = np.repeat(batch["doc"].to_numpy(), [len(at) for at, _ in found])
            at, prefix = (np.concatenate([x[k] for x in found]) if found else np.empty(0) for k in (0, 1))
            columns = [pa.array(prefix.astype(np.uint64).view(np.int64)), pa.array(docs, pa.int64()), pa.array(at.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", "doc", "at"])

    return docs.select("doc", "text").mapInArrow(work, SUFFIX)


def _entries(docs: DataFrame, least_words: int) -> DataFrame:
    """The text that follows and precedes each suffix's start, as word hashes;
    the words before run backwards, as far as the first suffix of a passage can
    lie from its start. Where suffixes are compared in several parts, documents
    are dealt to these; ``part`` is -1 for others."""
    lead = least_words - least_words // 2 // RUN * RUN

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, doc_id, text, places in zip(*(batch[c] for c in ("doc", "doc_id", "text", "places"))):
                hashes = word_hashes(text.as_py())
                at, parts = (places.values.field(c).to_numpy() for c in ("at", "parts"))
                order = np.argsort(at)
                at = at[order]
                part = np.where(parts > 1, np.uint64(doc.as_py() % (1 << 64)) % parts.astype(np.uint64), -1)[order].astype(np.int32)
                padded = np.concatenate([np.zeros(lead, np.uint32), hashes, np.zeros(least_words, np.uint32)])
                for some, own_part in zip(*(np.array_split(x, -(-len(at) // 4096)) for x in (at, part))):
                    after = padded[some[:, None] + lead + np.arange(least_words)].astype(">u4")
                    before = padded[some[:, None] + lead - 1 - np.arange(lead)].astype(">u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([doc.as_py()] * len(some), pa.int64()),
                            pa.array([doc_id.as_py()] * len(some), pa.int64()),
                            pa.array(some.astype(np.int32)),
                            pa.array(np.minimum(len(hashes) - some, least_words).astype(np.int32)),
                            pa.array(np.minimum(some, lead).astype(np.int32)),
                            pa.array(own_part),
                            *(pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (after, before)),
                        ],
                        [c.split()[0] for c in ENTRY.split(", ")],
                    )

    return docs.mapInArrow(work, ENTRY)


def _common(texts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many first words rows ``i`` and ``j`` have in common."""
    differ = texts[i] != texts[j]
    equal = np.where(differ.any(axis=1), differ.argmax(axis=1), texts.shape[1])
    return np.minimum(equal, np.minimum(sizes[i], sizes[j]))


def window_hashes(suffix: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Hashes of the windows as long as ``suffix`` that begin 0, 1, ... words
    before it, one column for each."""
    words = np.hstack([lead[:, ::-1], suffix]).astype(np.uint64)
    words = (words + np.uint64(1)) * ODD
    words ^= words >> np.uint64(32)
    powers = np.cumprod(np.full(words.shape[1], ODD))
    sums = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    np.cumsum(words * powers, axis=1, out=sums[:, 1:])
    size = suffix.shape[1]
    # Multiplied so that equal windows get equal hashes wherever they begin.
    moved = (sums[:, size:] - sums[:, :-size]) * powers[: lead.shape[1] + 1][::-1]
    return moved[:, ::-1]


def compare_group(table: pa.Table, least_words: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Passages that sorted suffixes share (rows, starts, ends and partners' rows),
    and windows to look for in other parts (rows, starts, hashes, and whether
    they are settled).

    Each suffix is extended to the right and left along the nearest suffix of
    another document on either side. Suffixes of other documents can stand between
    two that share a passage, so the windows of ``least_words`` that a document
    further away may have are looked up by their hashes. No other document has
    more of a suffix's first words than the nearest ones, which bounds these
    windows. Of suffixes with equal surroundings the first and last stand for
    those between.

    Where suffixes are compared in several parts, documents of other parts may
    have any window. One that several documents of this part have is settled, and
    one row of it is enough for the others."""
    doc, at, after, before, part = (table[c].to_numpy() for c in ("doc", "at", "after", "before", "part"))
    suffix, lead = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32).reshape(len(doc), -1) for c in ("suffix", "lead"))
    rows = np.arange(len(doc))
    new = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    run = np.searchsorted(new, rows, "right") - 1
    out = []
    offsets = np.arange(lead.shape[1] + 1)
    most, found = np.where(part < 0, 0, least_words), np.zeros((len(doc), len(offsets)), bool)
    for other in (new[run] - 1, np.r_[new[1:], len(doc)][run]):
        i = rows[(other >= 0) & (other < len(doc))]
        j = other[i]
        right, left = _common(suffix, after, i, j), _common(lead, before, i, j)
        ok = right + left >= least_words
        out.append((i[ok], (at[i] - left)[ok], (at[i] + right)[ok], j[ok]))
        most[i] = np.maximum(most[i], right)
        found[i] |= (left[:, None] >= offsets) & (right[:, None] >= least_words - offsets)
    same = np.r_[False, (suffix[1:] == suffix[:-1]).all(axis=1) & (lead[1:] == lead[:-1]).all(axis=1), False]
    possible = (offsets <= before[:, None]) & (least_words - offsets <= np.minimum(most, after)[:, None])
    possible[same[:-1] & same[1:] & (found | ~possible).all(axis=1)] = False
    i, offset = np.nonzero(possible) if (possible & ~found).any() or (part >= 0).any() else (rows[:0], rows[:0])
    hashes = window_hashes(suffix, lead)[i, offset] if len(i) else np.empty(0, np.uint64)
    order = np.lexsort((doc[i], hashes))
    i, offset, hashes = i[order], offset[order], hashes[order]
    first = np.flatnonzero(np.r_[len(i) > 0, hashes[1:] != hashes[:-1]])
    window = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(i)]))
    low, high = i[first][window], i[np.r_[first[1:], len(i)][: len(first)] - 1][window]
    several, start = doc[low] != doc[high], at[i] - offset
    open_ = several & ~found[i, offset]
    partner = np.where(doc[i] == doc[low], high, low)
    out.append(tuple(x[open_] for x in (i, start, start + least_words, partner)))
    one = np.isin(np.arange(len(i)), first)
    asked = (part[i] >= 0) & (~several | one)
    return tuple(np.concatenate(x) for x in zip(*out)), tuple(x[asked] for x in (i, start, hashes.view(np.int64), several))


def _matches(entries: DataFrame, least_words: int) -> DataFrame:
    """Passages of suffixes that are sorted, with all of a part's equal first words
    in one partition, and windows to look for in other parts (rows with ``window``)."""
    first_bytes = 4 * (least_words // 2 // RUN * RUN)
    names = [c.split()[0] for c in MATCH.split(", ")]

    def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
        (rows, start, end, partner), (places, begin, hashes, settled) = compare_group(table, least_words)

        def batch(rows: np.ndarray, start: np.ndarray, end: np.ndarray, *more: pa.Array) -> pa.RecordBatch:
            own = [table[c].take(pa.array(rows)).combine_chunks() for c in ("doc", "doc_id")]
            return pa.RecordBatch.from_arrays([*own, pa.array(start, pa.int32()), pa.array(end, pa.int32()), *more], names)

        partners = table["doc_id"].take(pa.array(partner)).combine_chunks()
        yield batch(rows, start, end, partners, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.bool_()))
        if len(places):
            yield batch(places, begin, begin + least_words, pa.nulls(len(places), pa.int64()), pa.array(hashes), pa.array(settled))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = [(part, suffix.as_py()[:first_bytes]) for part, suffix in zip(batch["part"].to_pylist(), batch["suffix"])]
            cut = next((n for n in range(len(keys) - 1, -1, -1) if keys[n] != (keys[n - 1] if n else last)), None)
            if cut is not None:  # all groups before the last one are complete
                complete = [*held, batch.slice(0, cut)]
                if sum(map(len, complete)):
                    yield from result(pa.Table.from_batches(complete))
                held = []
            if keys:
                held.append(batch.slice(cut or 0))
                last = keys[-1]
        if held:
            yield from result(pa.Table.from_batches(held))

    return entries.mapInArrow(work, MATCH)


def _across_parts(windows: DataFrame) -> DataFrame:
    """Spans of the windows that documents of several parts have and that are not settled."""
    first, last = F.min("doc").alias("a"), F.max("doc").alias("b")
    ids = F.min_by("doc_id", "doc").alias("a_id"), F.max_by("doc_id", "doc").alias("b_id")
    shared = windows.groupBy("window").agg(first, last, *ids, F.min("settled").alias("all_settled")).where("a != b and not all_settled")
    partner = F.when(F.col("doc") == F.col("a"), F.col("b_id")).otherwise(F.col("a_id")).alias("partner_id")
    return windows.where("not settled").join(shared, "window").select("doc", "doc_id", "start", "end", partner)


def shared_passages(docs: DataFrame, least_words: int = 50, group: int = GROUP) -> DataFrame:
    """Passages of ``least_words`` words or more that occur in several documents.

    ``docs`` has ``doc_id`` and ``text``. Returns one row for each passage of each
    document: ``doc_id``, ``start`` and ``end`` (word positions, end exclusive) and
    ``partner_id``, another document that has it or part of it. Passages that
    overlap or touch are one. Words are what ASCII whitespace separates, compared
    exactly, case included. Documents without such a passage have no row, nor
    have null or empty texts. Rows of equal id and text count as one document.

    Suffixes are kept only at positions selected by content (see
    :func:`selected`). Those whose first words occur in one document alone are
    dropped early. The rest are sorted with the text that follows and precedes
    them, and neighbours are extended in both directions (see
    :func:`compare_group`). Suffixes that share a passage have their first words in
    common, so they are compared in one task; more than ``group`` of them are dealt
    to several parts, whose open windows are then compared by their hashes.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    suffixes = stored(_suffixes(keyed, least_words), "suffixes")
    # Stored, so that the join with them has shuffles of its own, of which Spark can split a hot one.
    repeated = suffixes.groupBy("prefix").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.count(F.lit(1)).alias("times"))
    repeated = stored(repeated.where("a != b").select("prefix", F.ceil(F.col("times") / group).cast("int").alias("parts")), "repeated")
    places = suffixes.join(repeated, "prefix").groupBy("doc").agg(F.collect_set(F.struct("at", "parts")).alias("places"))
    entries = _entries(keyed.join(places, "doc").select("doc", "doc_id", "text", "places"), least_words)
    first_words = F.substring("suffix", 1, 4 * (least_words // 2 // RUN * RUN))
    spread = entries.repartition("part", first_words).sortWithinPartitions("part", "suffix", "lead", "doc_id", "doc", "at")
    found = stored(_matches(spread, least_words), "matches")
    names = ["doc", "doc_id", "start", "end", "partner_id"]
    spans = found.where("window is null").select(*names).union(_across_parts(found.where("window is not null")))
    spans = spans.groupBy("doc", "doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "partner_id"))).alias("spans"))
    return spans.select("doc_id", F.inline(_merged(F.col("spans"))))


def _merged(spans):
    """Join spans that overlap or touch; they are sorted by start."""
    empty = F.array().cast("array<struct<start: int, end: int, partner_id: bigint>>")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), F.least(last["partner_id"], span["partner_id"]).alias("partner_id"))
        return F.when(F.coalesce(last["end"] >= span["start"], F.lit(False)), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, add)
