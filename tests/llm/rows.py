"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, start int, rank int, spans string"


def words(seed: int, count: int) -> list[str]:
    """Made-up words; equal seeds give equal words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghiklmnoprstuv", k=draw.randint(2, 7))) for _ in range(count)]


def table(spark, texts: list[tuple[int | None, str | None]], sources: list[str | None] = ("web", "books", None)):
    """Documents with extra columns whose names an operator might use itself."""
    rows = [(i, t, "en", sources[n % len(sources)], None if t is None else len(t), "x", 1, 2, "y") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, very long, repeated and nearly equal texts."""
    base = words(1, 400)
    near = [*base[:200], "changed", *base[201:]]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one two"), (6, " ".join(base)), (7, " ".join(base)), (8, " ".join(near))]
    rows += [(9, " ".join(words(2, 60_000))), (10, "a " * 500), (None, "null id"), (None, " ".join(base)), (12, "Ünï cödé \U0001f600 words"), (12, "Ünï cödé \U0001f600 words")]
    return rows + [(100 + n, " ".join(words(n + 10, 30 + n))) for n in range(40)]
