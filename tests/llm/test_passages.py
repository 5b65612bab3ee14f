from revledger.llm.passages import shared_passages
from tests.llm.rows import odd_texts, table, words


def plain(docs, least):
    """Words of each document inside a run of ``least`` words that another has."""
    split = {i: (t or "").encode().split() for i, t in docs}
    where = {}
    for doc, text in split.items():
        for at in range(len(text) - least + 1):
            where.setdefault(tuple(text[at : at + least]), set()).add(doc)
    covered = {}
    for doc, text in split.items():
        for at in range(len(text) - least + 1):
            if len(where[tuple(text[at : at + least])]) > 1:
                covered.setdefault(doc, set()).update(range(at, at + least))
    return covered


def test_passages_equal_comparing_all_windows(spark):
    shared, other = words(50, 80), words(51, 49)
    docs = [(i, t) for i, t in odd_texts() if i is not None]
    docs += [(500 + n, " ".join([*words(60 + n, 40 * n), *shared[: 80 - 10 * n], *words(70 + n, 90)])) for n in range(4)]
    docs += [(600 + n, " ".join([*words(80 + n, 70), *other, *words(90 + n, 70)])) for n in range(2)]
    docs += [(700 + n, " ".join(["same"] * 300)) for n in range(2)]
    docs += [(710 + n, " ".join((["same"] * 60 + ["other"]) * (n + 2))) for n in range(3)]
    expected = plain(docs, 50)
    assert not expected.keys() & {600, 601, 9}
    for group in (1 << 16, 2):  # compared together; in several parts
        covered = {}
        for r in shared_passages(table(spark, docs), group=group).collect():
            assert r.partner_id != r.doc_id
            covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
        assert covered == expected


def test_passages_whose_tail_many_others_have(spark):
    tail = words(5000, 45)
    docs = [(n, " ".join([*words(5100 + n, 30), *words(6000 + n // 2, 7), *tail, *words(7000 + n, 30)])) for n in range(60)]
    docs += [(1000 + n, " ".join([*words(8000 + n, 40), *tail, *words(9000 + n, 40)])) for n in range(300)]
    covered = {}
    for r in shared_passages(table(spark, docs)).collect():
        assert r.partner_id == r.doc_id ^ 1
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert len(covered) == 60 and covered == plain(docs, 50)


def test_repeats_over_several_partitions(spark):
    shared = words(40, 60)
    docs = [(1, " ".join([*words(41, 30), *shared, *words(42, 30)])), (2, " ".join(w for n in range(400) for w in [*words(100 + n, 8), *shared]))]
    docs += [(10 + n, " ".join([*words(1000 + n // 2, 80), *words(1100 + n, 30)])) for n in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = shared_passages(table(spark, docs)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r.end - r.start for r in got if r.doc_id == 2) == len(plain(docs, 50)[2]) == 400 * 60


def test_empty_table(spark):
    assert shared_passages(table(spark, []).limit(0)).count() == 0
