"""The corpus jobs and the pipeline over whole tables with nulls and repeated
rows, against plain versions of what they return."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revledger.llm import jobs
from revledger.llm.tables import read_table
from tests.llm.test_contamination import tokens
from tests.llm.test_mixing import plain_targets
from tests.llm.test_ranking import plain as plain_ranking
from tests.llm.test_simhash import plain_groups
from tests.llm.test_topk import plain as plain_nearest


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return read_table(spark, odd, "documents").collect()


def bag(rows):
    return Counter(map(tuple, rows))


def plain_passages(texts, items, size=10):
    """Per text: its words, the numbers of those hit, and the items found."""
    windows = defaultdict(set)
    for item_id, item in items:
        words = tokens(item)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[at : at + size])].add(item_id)
    for text in texts:
        words, hit, found = tokens(text), set(), set()
        for length in {len(w) for w in windows}:
            for at in range(len(words) - length + 1):
                if (ids := windows.get(tuple(words[at : at + length]))) is not None:
                    hit |= set(range(at, at + length))
                    found |= ids
        yield words, hit, found


def test_near_copy_groups(spark, odd, documents):
    expected = [(i, f"{print_:016x}", least) for i, print_, least, _ in plain_groups([(r.doc_id, r.text) for r in documents])]
    assert bag(jobs.near_copy_groups(spark, odd).collect()) == bag(expected)


def test_nearest_vectors(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    assert len({i for i, _ in rows}) == len(rows)
    got = jobs.nearest_vectors(spark, folder).collect()
    assert bag(got) == bag(plain_nearest(rows, [i for i, _ in rows if i % 100 == 0], 10))


def test_page_archives(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, odd, "pages").collect()]
    first = {}
    for page_id, data in pages:
        if page_id is not None:
            first[data] = min(page_id, first.get(data, page_id))
    expected = []
    for page_id, data in pages:
        to = first.get(data) if first.get(data) != page_id else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, "response" if to is None else "revisit", to))
    assert bag(jobs.page_archives(spark, odd).collect()) == bag(expected)


def test_source_mix(spark, odd, documents):
    got = jobs.source_mix(spark, odd).collect()
    sizes = Counter()
    for r in documents:
        sizes[r.source] += len([w for w in (r.text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w])
    targets = plain_targets(sizes, [5, 2, 1])
    assert sorted(r.target for r in got) == pytest.approx(sorted(targets[r.source] for r in documents))
    assert sum(r["size"] for r in got) == sum(sizes.values()) and all(r.taken <= 2 * r["size"] for r in got)
    assert sum(r.taken for r in got) == pytest.approx(sum(targets.values()), rel=0.05)


def test_benchmark_passages(spark, odd, documents):
    items = [(r.item_id, r.text) for r in read_table(spark, odd, "benchmark").collect()]
    expected = []
    for r, (words, hit, found) in zip(documents, plain_passages([r.text for r in documents], items)):
        ids = sorted(str(i) for i in found if i is not None)
        expected.append((r.doc_id, len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    assert any(row[5] for row in expected)
    assert bag(r[:6] for r in jobs.benchmark_passages(spark, odd).collect()) == bag(expected)


def test_training_sequences(spark, odd, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = defaultdict(list)
    for r in documents:
        ids[r.doc_id].append(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4"))
    got = jobs.training_sequences(spark, odd).collect()
    for r in got:
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        assert any(len(own) == r.doc_tokens and zlib.crc32(own[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for own in ids[r.doc_id])
    assert sum(r.length for r in got) == sum(len(own) for texts in ids.values() for own in texts)
    assert len({r.sequence_id for r in got}) == len(got)


def test_whitened_vectors(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, odd, "embeddings").collect()]
    rows = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows], float)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = defaultdict(list)
    for (vec_id, _), own in zip(rows, abs(centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))):
        for component, value in enumerate(own, 1):
            expected[vec_id, component].append(value)
    got = defaultdict(list)
    for r in jobs.whitened_vectors(spark, odd).collect():
        got[r.vec_id, r.component].append(abs(r.whitened))
        assert r.n == len(rows) and r.identity_error <= 1e-4
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-4)
    assert got.keys() == expected.keys()
    assert all(sorted(got[key]) == pytest.approx(sorted(expected[key]), abs=1e-6) for key in expected)


def test_best_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, items = ([tuple(r)[:2] for r in read_table(spark, folder, name).select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert bag(jobs.best_documents(spark, folder).collect()) == bag(plain_ranking(docs, items, 10))
