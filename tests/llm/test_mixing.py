import re
from collections import defaultdict

import pytest

from revledger.llm.mixing import mix_sources
from tests.llm.rows import odd_texts, table


def plain_targets(sizes, weights, share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    total, target, free = share * sum(sizes.values()), {}, set(order)
    while free:
        unit = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > most * sizes[s]}
        target |= {s: most * sizes[s] if over else unit * weight[s] for s in over or free}
        free -= over or free
    return target


def test_targets_and_taken_words(spark):
    rows = odd_texts()
    docs = table(spark, rows, ["web", "books", None, "code", "web", "web"])
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        count = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r["size"] == count and r.taken in (0, count, 2 * count) and len(r.positions) * count == r.taken
        sizes[r.source] += count
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], count)
    target = plain_targets(sizes, [5, 2, 1])
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    first = [min(r.positions, default=2) for r in got]
    assert first == sorted(first) and all(0 <= x <= 1 for r in got for x in r.positions)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_weights_change_during_training(spark):
    docs = table(spark, [(n, "word " * 10) for n in range(900)], ["a", "b", "c"])
    got = mix_sources(docs, curves=[(2.0, 0.0), (1.0, 1.0), (0.0, 2.0)], share=1.0).collect()
    middle = {s: [x for r in got if r.source == s for x in r.positions] for s in "abc"}
    early = {s: sum(x < 0.5 for x in xs) / len(xs) for s, xs in middle.items()}
    assert early["a"] == pytest.approx(0.75, abs=0.02) and early["b"] == pytest.approx(0.5, abs=0.02) and early["c"] == pytest.approx(0.25, abs=0.02)


def test_empty_table_and_empty_texts(spark):
    assert mix_sources(table(spark, []).limit(0)).count() == 0
    assert [r.taken for r in mix_sources(table(spark, [(1, None), (2, "")])).collect()] == [0, 0]
    with pytest.raises(ValueError):
        mix_sources(table(spark, [(1, "a")]), curves=[(0.0, 0.0)])
