"""Find secrets in texts: known forms, and values that would be hard to guess."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.tables import stored

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Names before a colon or equals sign whose value is a credential.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|private[_-]?key|credentials?|auth)["']?\x20*[:=]\x20*["']?([^\s"'<>]+)""",
    re.I | re.A,
)
#: Words that people choose for passwords, commonest first.
WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "monkey", "dragon", "login", "princess", "sunshine", "master",
    "football", "baseball", "shadow", "superman", "batman", "trustno", "hello", "freedom", "whatever", "secret", "test",
    "guest", "root", "user", "changeme", "default", "example", "pass", "love", "iloveyou", "summer", "winter", "spring",
    "autumn", "flower", "cheese", "computer", "internet", "server", "database", "system", "token", "key", "the", "and",
    "you", "none", "null", "true", "false", "your", "here", "value", "string", "house", "dog", "cat", "blue", "red",
    "green", "black", "white", "happy", "lucky", "star", "angel", "king", "queen", "apple", "orange", "coffee", "http",
    "https", "www", "com", "org", "net", "basic", "bearer", "authentication", "required", "optional", "only",
)
KEYS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)\d{1,2}\1\d{1,2}|\d{1,2}([-/.]?)\d{1,2}\2(?:19|20)\d\d|(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,16}?)\1+", re.S)
#: Letters of the longest words that are looked up.
LONGEST = 64
WORD = re.compile(rf"(?<![\w+/=.-])[^\W\d_]{{3,{LONGEST}}}(?![\w+/=-])")
LETTERS = re.compile(r"[^\W\d_]{3,}")
#: What stands between the words of addresses and hyphenated terms.
BETWEEN = re.compile(r"[-./:_?&=#]+")
SPAN = "array<struct<kind: string, start: long, end: long>>"


def _brute(char: str) -> float:
    """log10 of the characters that a guesser has to try in one place."""
    return 1.0 if char.isdigit() else log10(26) if char.isascii() and char.isalpha() else log10(33)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses that find ``value`` by its cheapest segmentation into
    known words (``ranks``: by how common), dates, repeats, keyboard walks and
    spans tried by brute force. Known words with signs between them, as in an
    address or a hyphenated term, are ordinary text: the rarest one counts alone."""
    low, n = value.lower(), len(value)
    words = [word for word in BETWEEN.split(low) if word]
    if len(words) > 1 and all(word in ranks for word in words):
        return log10(max(ranks[word] for word in words) + 1)
    ends: dict[int, list[tuple[int, float]]] = {}

    def add(start: int, end: int, cost: float) -> None:
        ends.setdefault(end, []).append((start, cost))

    for match in DATE.finditer(value):
        add(*match.span(), log10(366 * 200) if len(match[0]) > 4 else 2)
    for match in REPEAT.finditer(value):
        if match.end() - match.start() > 2:
            unit = match[1]
            cost = log10(ranks[unit.lower()] + 1) if unit.lower() in ranks else sum(map(_brute, unit))
            add(*match.span(), cost + log10((match.end() - match.start()) // len(unit)))
    start = 0
    for at in range(1, n + 1):  # walks along a row of keys, in either direction
        pair = low[at - 1 : at + 1]
        if at == n or not any(pair in row or pair[::-1] in row for row in KEYS):
            if at - start > 2:
                add(start, at, log10(len("".join(KEYS)) * 2 * (at - start)))
            start = at
    best = [0.0] * (n + 1)
    for end in range(1, n + 1):
        best[end] = best[end - 1] + _brute(value[end - 1])
        for start in range(max(0, end - LONGEST), end - 1):
            if (rank := ranks.get(low[start:end])) is not None:
                cased = 0 if value[start:end] == low[start:end] else log10(2 if value[start + 1 : end].islower() else 2 ** min(end - start, 8))
                best[end] = min(best[end], best[start] + log10(rank + 1) + cased)
        for start, cost in ends.get(end, ()):
            best[end] = min(best[end], best[start] + cost)
    return best[n]


def known_forms(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """Spans ``(kind, start, end)`` of the known forms, by start and then kind, and
    the spans of other values in a credential's place. All in code points."""
    found, values = [("hex", *m.span()) for m in HEX.finditer(text)], []
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        starts = sorted(start for _, start, _ in found)
        reach = [0, *accumulate((end for _, _, end in sorted(found, key=lambda x: x[1])), max)]
        values = [m.span(1) for m in CONTEXT.finditer(text) if reach[bisect_right(starts, m.start(1))] < m.end(1)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]))), values


def _forms(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans`` and ``values`` (start, end, value) of every row."""
    value = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = [], []
            for text in (text.as_py() or "" for text in batch["text"]):
                found, open_ = known_forms(text)
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                values.append([{"start": a, "end": b, "value": text[a:b]} for a, b in open_])
            columns = [batch["doc_id"], batch["text_hash"], pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(value))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "spans", "values"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(work, f"doc_id long, text_hash long, spans {SPAN}, values array<struct<start: long, end: long, value: string>>")


def corpus_words(docs: DataFrame) -> DataFrame:
    """``(part, rank)``: all words of the texts, in whatever language, by how common
    they are. Values in a credential's place don't count, nor do words that occur
    only once, which may be secrets themselves. Words with about the same count
    share a rank, the number of words that are as common or more."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                counts.update(WORD.findall(CONTEXT.sub(" ", text.as_py() or "").lower()))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["part", "times"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(work, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
    words = stored(counts.where("times > 1").select("part", F.floor(F.log2("times") * 8).alias("level")), "corpus-words")
    levels = words.groupBy("level").agg(F.count(F.lit(1)).alias("words"))  # a few hundred rows at most
    ranks = levels.select("level", F.sum("words").over(Window.orderBy(F.desc("level"))).alias("rank"))
    return words.join(F.broadcast(ranks), "level").select("part", "rank")


def _parts(values: DataFrame) -> DataFrame:
    """``(value, part)``: every run of 3 to LONGEST letters in each value, in lower case."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                (value, run[at : at + size])
                for value in batch["value"].to_pylist()
                for run in LETTERS.findall(value.lower())
                for at in range(len(run) - 2)
                for size in range(3, min(LONGEST, len(run) - at) + 1)
            )
            while some := list(islice(pairs, 50_000)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*some)], ["value", "part"])

    return values.mapInArrow(work, "value string, part string").distinct()


def hard_values(values: DataFrame, words: DataFrame, common: tuple[str, ...], least_cost: float) -> DataFrame:
    """The rows of ``values`` (value) that take 10**least_cost guesses or more by
    words of the corpus (``words``: part, rank) and ``common`` ones."""
    own = {word: rank for rank, word in reversed(list(enumerate(common, 1)))}
    known = _parts(values).join(words, "part").groupBy("value").agg(F.collect_list("part").alias("parts"), F.collect_list("rank").alias("ranks"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hard = []
            for value, parts, ranks in zip(*(batch[c].to_pylist() for c in ("value", "parts", "ranks"))):
                # The corpus's own words come after the common ones.
                ranked = {part: rank + len(own) for part, rank in zip(parts or [], ranks or [])} | own
                hard.append(guess_cost(value, ranked) >= least_cost)
            yield batch.select(["value"]).filter(pa.array(hard, pa.bool_()))

    return values.join(known, "value", "left").mapInArrow(work, "value string")


def scan_secrets(docs: DataFrame, words: tuple[str, ...] = WORDS, least_cost: float = 9.0) -> DataFrame:
    """The secrets of every document: ``doc_id``, ``text_hash`` and ``spans``, an
    array of ``(kind, start, end)`` by start and then kind.

    Kinds: ``assign``, a name such as password with a value of 12 characters or
    more; ``access``, a cloud access key id; ``hex``, 16 hexadecimal digits or
    more; ``guess``, any other value in a credential's place that takes
    10**least_cost guesses or more and that no known form covers. Whole texts are
    read; null or empty texts have no spans; repeated rows and null ids stay.

    The guesser knows ``words`` and all words of the corpus (see
    :func:`corpus_words`). Only those inside credential values are looked up, by a
    join, and each different value is priced once.
    """
    found = stored(_forms(docs), "known-forms")
    values = found.select(F.explode("values.value").alias("value")).distinct()
    hard = stored(hard_values(values, corpus_words(docs), words, least_cost), "hard-values")
    texts = found.where(F.size("values") > 0).select("text_hash", "values").dropDuplicates(["text_hash"])
    open_ = texts.select("text_hash", F.inline("values")).join(hard, "value")
    guesses = open_.groupBy("text_hash").agg(F.collect_list(F.struct(F.lit("guess").alias("kind"), "start", "end")).alias("guesses"))
    order = {kind: F.lit(n) for n, kind in enumerate(KINDS)}

    def place(span):
        return F.struct(span["start"], F.coalesce(*[F.when(span["kind"] == kind, n) for kind, n in order.items()]), span["end"])

    both = F.array_sort(F.concat("spans", "guesses"), lambda a, b: F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0))
    return found.join(guesses, "text_hash", "left").select("doc_id", "text_hash", F.when(F.col("guesses").isNull(), F.col("spans")).otherwise(both).alias("spans"))


def redact_secrets(docs: DataFrame, words: tuple[str, ...] = WORDS, least_cost: float = 9.0, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret that :func:`scan_secrets` finds by ``mark``; spans that
    touch or overlap become one. Rows, other texts and columns stay as they are;
    ``n_chars``, where there is one, follows the new text."""
    secrets = scan_secrets(docs, words, least_cost).where(F.size("spans") > 0).dropDuplicates(["text_hash"])
    secrets = stored(secrets.select(F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_secrets")), "secrets")
    schema = docs.schema

    def clean(text: str, spans: list[dict]) -> str:
        parts, at = [], 0
        for start, end in ((span["start"], span["end"]) for span in spans):
            if start > at or not parts:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [clean(text.as_py(), spans.as_py()) if spans.is_valid else text.as_py() for text, spans in zip(batch["text"], batch["_secrets"])]
            rows = batch.select(schema.names)
            yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    marked = docs.join(secrets, F.xxhash64(docs["text"]) == secrets["_text_hash"], "left").select(*[docs[c] for c in docs.columns], "_secrets")
    cleaned = marked.mapInArrow(work, schema)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(schema["n_chars"].dataType), "n_chars"))
