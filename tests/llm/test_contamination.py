import re

from revledger.llm.contamination import find_passages, remove_passages
from tests.llm.rows import odd_texts, table, words

BENCH = "item_id long, text string, hits int"


def tokens(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def case():
    """Documents and items, with passages of items put into documents."""
    items = [(n, " ".join(words(100 + n, 25))) for n in range(8)] + [(20, "Short item!"), (21, None), (22, "..."), (23, "the the the the the the the the the the the")]
    one, two = items[0][1].split(), items[1][1].split()
    filler = words(3, 50)
    docs = odd_texts() + [
        (300, " ".join([*filler, *one[5:15], *filler])),
        (301, " ".join([*filler, *one[5:14], *filler])),
        (302, ", ".join(w.upper() for w in [*one, *two[:12]])),
        (303, "a SHORT-item here, short item"),
        (304, "the " * 30),
        (305, " ".join([*one[:5], "extra", *one[5:12]])),
        (300, " ".join([*filler, *one[5:15], *filler])),
    ]
    return docs, items


def plain(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        doc, hit, ids = tokens(text), set(), set()
        for item_id, item in items:
            item = tokens(item)
            for window in {tuple(item[i : i + size]) for i in range(max(1, len(item) - size + 1))} - {()}:
                for at in range(len(doc) - len(window) + 1):
                    if doc[at] == window[0] and tuple(doc[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(str(item_id))
        out.append((doc_id, len(doc), sorted(hit), sorted(ids)))
    return sorted(out, key=str)


def test_equals_brute_force_in_one_or_several_passes(spark):
    docs, items = case()
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], BENCH)
    for pass_windows in (2_000_000, 5):
        got = find_passages(table(spark, docs), bench, pass_windows=pass_windows).collect()
        assert sorted(((r.doc_id, r.n_words, r.hits, sorted(r["items"])) for r in got), key=str) == plain(docs, items)
        assert [r.near_items for r in got if r.doc_id == 305] == [["0"]]


def test_items_without_id_count_as_hits(spark):
    text = " ".join(words(400, 30))
    docs = table(spark, [(1, f"before {text} after"), (2, " ".join(words(401, 30)))])
    bench = spark.createDataFrame([(None, text, 0)], BENCH)
    got = {r.doc_id: (len(r.hits), r["items"], r.near_items) for r in find_passages(docs, bench).collect()}
    assert got == {1: (30, [], []), 2: (0, [], [])}
    assert [r.doc_id for r in remove_passages(docs, bench).collect()] == [2]


def test_removal_keeps_clean_documents(spark):
    docs, items = case()
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], BENCH)
    kept = remove_passages(table(spark, docs), bench)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, _, hits, _ in plain(docs, items) if not hits)
    assert remove_passages(table(spark, docs), bench.limit(0)).count() == len(docs)
    assert find_passages(table(spark, []).limit(0), bench).count() == 0
