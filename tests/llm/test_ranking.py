import math
import re

import numpy as np
import pyarrow as pa

from revledger.llm import ranking
from tests.llm.rows import odd_texts, table, words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    """Every document scored for every item by the formula alone."""
    split = [(i, terms(t)) for i, t in docs]
    count, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in w for _, w in split) + 1))) for t in own}
        scores = []
        for doc, text in split:
            size = 100 - 90 + 90 * len(text) * count // total if total else 0
            score = sum(weight[t] * (1_000_000_000 * text.count(t) // (1000 * text.count(t) + 8 * size)) for t in own if t in text)
            scores += [(score, doc)] if score > 0 else []
        scores.sort(key=lambda x: (-x[0], x[1] is None, x[1]))
        out += [(item, n, doc, score) for n, (score, doc) in enumerate(scores[:k], 1)]
    return out


def key(row):
    return tuple(map(str, row))


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 4)
    docs = odd_texts() + [(200 + n, " ".join(words(n % 7, 5 + n) + words(3, n % 5) * 3)) for n in range(120)]
    items = [(1, " ".join(words(3, 6))), (1, "One more"), (2, None), (3, "..."), (4, " ".join(words(1, 40))), (None, "TWO a"), (6, "ünï cödé"), (7, "absent")]
    items += [(10 + n, " ".join(words(n, 12) + words(n + 1, 3))) for n in range(6)]
    source = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(plain(docs, items, 5), key=key)
    for pass_terms in (1000, 20):
        got = ranking.rank_documents(table(spark, docs), source, k=5, pass_terms=pass_terms).collect()
        assert sorted(map(tuple, got), key=key) == expected


def test_search_leaves_blocks_packed_that_cannot_matter():
    common, rare = b"the", b"rare"
    texts = [b"the " * (1 + n % 3) + b"other " * 40 for n in range(2000)]
    for n in range(5):
        texts[n] = b"the " * 9 + b"rare " * 4
    segment = ranking.build_segment(list(range(2000)), texts, {common: 0, rare: 1})
    row = {name: pa.array([values])[0] for name, values in segment.items()}
    search = ranking.Segment(row, ranking.Statistics(2000, sum(len(t.split()) for t in texts), {0: 2000, 1: 5}))
    assert [doc for _, doc in search.search([0, 1], 5, 1)] == [0, 1, 2, 3, 4]
    assert len(search.open) == 2 < len(search.blocks)


def test_blocks_round_trip():
    for most in (200, 60_000, 1 << 20):
        docs = np.cumsum(np.r_[0, np.full(9, most // 10)])
        times = np.arange(1, 11) * (most // 10)
        got = ranking.unpack(ranking.pack(np.diff(docs, prepend=0), times), 10)
        assert (got[0] == docs).all() and (got[1] == times).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranking.rank_documents(table(spark, odd_texts()), none).count() == 0
    assert ranking.rank_documents(table(spark, []).limit(0), some).count() == 0
