import math
import random

import numpy as np

from revledger.llm.topk import LOWEST, Queries, search, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def plain(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and usable(v)}
    out = set()
    for q in queries:
        if q in whole:
            found = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(found[:k], 1)}
    return out


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    draw = random.Random(5)
    f32 = lambda x: round(x * 256) / 256
    rows = [(i, [f32(draw.gauss(0, 1)) for _ in range(9)]) for i in range(5000)]
    rows += [(i, [0.5] * 9) for i in range(6000, 6400)]  # ties
    rows += [(7000, None), (7100, [None] * 9), (7200, [float("nan")] * 9), (7300, [float("inf")] * 9), (None, [1.0] * 9), (7400, [-1.0] * 9), (7500, [2.0] * 3), (7600, [])]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA)
    got = top_k(table, table.where("vec_id % 100 = 0"), k=10)
    assert {tuple(r) for r in got.collect()} == plain(rows, [i for i, _ in rows if i is not None and i % 100 == 0], 10)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 0, ""), (1, [1.0, -3e12], 0, ""), (2, [3e12, 1.0], 0, "")], SCHEMA)
    rows = [(r.vec_id, r.embedding) for r in one.collect()]
    got = {tuple(r) for r in top_k(one, one, k=10).collect()}
    clamp = lambda s: max(-(2**63), min(2**63 - 1, s))
    assert got == {(q, n, i, clamp(s)) for q, n, i, s in plain(rows, [0, 1, 2], 10)}
    assert top_k(one.limit(0), one, k=10).count() == 0
    assert top_k(one, one.limit(0), k=10).count() == 0


def test_rows_of_one_id_are_all_candidates_and_queries(spark):
    rows = [(0, [1.0, 0.0]), (0, [2.0, 0.0]), (0, [2.0, 0.0]), (1, [3.0, 0.0]), (1, [0.0, 3.0])]
    docs = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)
    expected = []
    for n, (q, a) in enumerate(rows):
        if q == 0:
            found = sorted((-int(sum(x * y for x, y in zip(a, b)) * 1024**2), i) for m, (i, b) in enumerate(rows) if m != n)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(found[:3], 1)]
    assert sorted(map(tuple, top_k(docs, docs.where("vec_id = 0"), k=3).collect())) == sorted(expected)


def test_parts_of_queries_and_vectors_of_many_sizes(spark):
    draw = random.Random(6)
    rows = [(i, [draw.gauss(0, 1) * 2.0 ** draw.randint(-8, 3) for _ in range(6)]) for i in range(3000)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = top_k(table, table.where("vec_id % 100 = 0"), k=5, part_values=50)
    assert {tuple(r) for r in got.collect()} == plain(rows, range(0, 3000, 100), 5)


def test_blocks_too_short_for_a_cutoff_are_skipped():
    queries = Queries(np.array([1, 2]), np.array([1, 2]), np.array([[3, 0, 0, 4], [1, 0, 0, 0]]), np.array([100, LOWEST]))
    found = list(search(queries, np.array([7, 8]), np.array([7, 8]), np.array([[9, 0, 0, 9], [5, 0, 0, 5]]), k=2))
    assert [x.tolist() for x in found[0]] == [[1, 1], [7, 8], [9, 5]] and len(found) == 1
    assert queries.cutoffs.tolist() == [100, 5]
    assert list(search(queries, np.array([7]), np.array([7]), np.array([[4, 0, 0, 4]]), k=2)) == []
    assert 4.9 < queries.least_size() <= 5
