import textwrap

from revledger.llm.licenses import TEMPLATES, TEXTS, scan_licenses
from tests.llm.rows import odd_texts, table


def pairs(text):
    words = "".join(c.lower() if c.isascii() and c.isalnum() or not c.isascii() else " " for c in text).split()
    return list(zip(words, words[1:]))


def score(text, template):
    a, b = pairs(text), pairs(template)
    return 2 * len(set(a) & set(b)) / (len(a) + len(b)) if a and b else 0


def test_notices_equal_comparing_every_part(spark):
    mit = TEMPLATES["mit"][1]
    docs = odd_texts() + [
        (400, "Some words.\nReleased under the MIT License.\nMore words"),
        (401, mit.replace("free of charge", "without a charge").replace(" of this", "\nof this")),
        (402, "licensed under cc by 4.0\n\nLicensed under CC BY-NC 4.0.\n\nLicensed under CC BY-NC 4.0."),
        (403, "released under the moonlight by a license"),
    ]
    expected = set()
    for doc_id, text in docs:
        for part in {*(text or "").split("\n"), *(text or "").split("\n\n"), text or ""}:
            best = max((score(part, t), [-ord(c) for c in name], name) for name, texts in TEMPLATES.items() for t in texts)
            if best[0] >= 0.8:
                expected.add((doc_id, best[2], round(best[0], 9), part))
    got = [(r.doc_id, r.license, round(r.score, 9), r.notice) for r in scan_licenses(table(spark, docs)).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert {r[0] for r in got} == {400, 401, 402}
    assert scan_licenses(table(spark, []).limit(0)).count() == 0


def test_wrapped_embedded_and_whole_licences(spark):
    mit = (TEXTS / "mit.txt").read_text()
    gpl = TEMPLATES["gpl-3.0"][2]
    docs = [
        (1, f"Copyright (c) 2020 Someone\n\n{mit}"),
        (2, "Copyright 2020 Someone. " + " ".join(mit.split())),
        (3, "\n".join(f"# {line}" for line in textwrap.wrap(gpl, 60)) + "\nimport os\n"),
        (4, "A small tool for maps. Released under the MIT License. It may be used by anyone who likes maps."),
        (5, (TEXTS / "apache-2.0.txt").read_text()),
        (6, "You may use the work under the terms of a license that the authors grant to any person."),
    ]
    rows = scan_licenses(table(spark, docs)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(1, "mit"), (2, "mit"), (3, "gpl-3.0"), (4, "mit"), (5, "apache-2.0")}
    assert [r.notice for r in rows if r.doc_id == 4] == ["Released under the MIT License."]
    assert sum(len(r.notice.split()) for r in rows if r.doc_id == 5) > 0.95 * len(docs[4][1].split())


def test_neighbouring_notices_are_both_found(spark):
    loose = "This work is licensed under a Creative Commons Attribution International License."
    exact = TEMPLATES["cc-by-4.0"][1]
    rows = scan_licenses(table(spark, [(1, loose), (2, f"{loose} {exact}"), (3, f"{exact} {loose} {exact}")])).collect()
    # Equal notices of a document count once.
    assert sorted((r.doc_id, r.notice) for r in rows) == [(1, loose), (2, exact), (2, loose), (3, exact), (3, loose)]
