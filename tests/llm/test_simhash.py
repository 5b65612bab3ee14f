import xxhash

from revledger.llm.components import connected_components
from revledger.llm.simhash import drop_near_copies, near_copies
from tests.llm.rows import odd_texts, table


def plain_fingerprint(text, size=3):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        low = low.replace(space, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=2):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    least = {g: min((r[0] for r, k in zip(rows, group) if k == g and r[0] is not None), default=None) for g in group}
    return [(r[0], p, least[g], g) for r, p, g in zip(rows, prints, group)]


def test_groups_equal_comparing_all_pairs(spark):
    rows = odd_texts()
    got = near_copies(table(spark, rows)).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=key) == sorted((r[:3] for r in plain_groups(rows)), key=key)


def test_one_document_of_each_group_stays(spark):
    rows = odd_texts()
    docs = table(spark, rows)
    kept = drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len({g for *_, g in plain_groups(rows)})
    assert {1, 4, 6, 9} <= {r.doc_id for r in kept.collect()}


def test_empty_table(spark):
    assert drop_near_copies(table(spark, []).limit(0)).count() == 0


def test_large_near_group_and_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(500, n) for n in range(501, 700)] + [(7, 7), (900, 901), (901, 900), (None, 3)]
    got = {(r.node, r.low) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 61)} | {(n, 500) for n in range(501, 700)} | {(901, 900)}
