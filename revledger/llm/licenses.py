"""Find licence notices in texts by their likeness to known templates."""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "license_texts"


def _sections(name: str, least_words: int = 100) -> list[str]:
    """A whole licence text, cut between paragraphs into sections of
    ``least_words`` or more. In longer pieces so many word pairs repeat that even
    an exact copy would score low."""
    sections, now = [], ""
    for paragraph in re.split(r"\n\s*\n", (TEXTS / f"{name}.txt").read_text()):
        now = f"{now}\n\n{paragraph}".strip()
        if len(now.split()) >= least_words:
            sections.append(now)
            now = ""
    if now and sections:
        sections[-1] += f"\n\n{now}"
    return sections


#: Notices by which texts state their licence, openings of licence texts, and whole texts.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under the License.",
        *_sections("apache-2.0"),
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        *_sections("mit"),
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the "
        "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU General Public License along "
        "with this program. If not, see <https://www.gnu.org/licenses/>.",
        *_sections("gpl-3.0"),
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        *_sections("bsd"),
    ],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        *_sections("mpl-2.0"),
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain.", *_sections("unlicense")],
}


#: Before a word: where a text is cut into words with what follows each.
BEFORE_WORD = r"(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
RUN = "struct<start:int,size:int,gain:double,score:double,license:string>"


def _pairs(text: Column) -> Column:
    """The pairs of neighbouring words of normalised text, repeats included."""
    words = F.split(text, " ")
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def normalised(text: Column) -> Column:
    """Words of letters and digits, in lower case, between single spaces."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _once(value: Column) -> Column:
    """A generator of one row: later filters that use the value don't compute it again."""
    return F.explode(F.array(value))


def _known(templates: dict[str, list[str]], least: float) -> list[dict]:
    """Each template's word pairs, how many of them any likely run has (``need``),
    and the ``sizes`` of runs to compare: all that can score ``least``, in steps
    of an eighth of the template."""
    known = []
    for name, text in sorted((name, text) for name, texts in templates.items() for text in texts):
        words = re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", text.lower()).split()
        pairs = [" ".join(pair) for pair in zip(words, words[1:])]
        n = len(pairs)
        need = max(1, math.ceil(n * least / (2 - least) - 1e-9))
        sizes = sorted({n, *range(n, need - 1, -max(1, n // 8)), *range(n, int(n * (2 - least) / least + 1e-9) + 1, max(1, n // 8))})
        if len(set(pairs)) >= need:
            known.append({"license": name, "pairs": sorted(set(pairs)), "n": n, "need": need, "sizes": sizes})
    return known


def _apart(runs: Column) -> Column:
    """The runs without overlap that have the greatest gain in all. ``runs`` are in
    order of their end; each adds the best choice among itself and those before."""
    choice = f"struct<end:int,gain:double,runs:array<{RUN}>>"
    none = F.lit(None).cast(choice)

    def add(choices: Column, run: Column) -> Column:
        last = F.try_element_at(choices, F.lit(-1))
        before = F.size(F.filter(choices, lambda c: c["end"] < run["start"]))
        free = F.when(before > 0, F.get(choices, before - 1)).otherwise(none)
        gain = F.coalesce(free["gain"], F.lit(0.0)) + run["gain"] + 1e-6  # a run that just scores enough gains nothing else
        end = (run["start"] + run["size"]).alias("end")
        chosen = F.concat(F.coalesce(free["runs"], F.array().cast(f"array<{RUN}>")), F.array(run))
        taken = F.struct(end, gain.alias("gain"), chosen.alias("runs")).cast(choice)
        left = F.struct(end, last["gain"].alias("gain"), last["runs"].alias("runs")).cast(choice)
        return F.concat(choices, F.array(F.when(F.coalesce(last["gain"] >= gain, F.lit(False)), left).otherwise(taken)))

    best = F.aggregate(runs, F.array().cast(f"array<{choice}>"), add, lambda choices: F.try_element_at(choices, F.lit(-1))["runs"])
    return F.coalesce(best, F.array().cast(f"array<{RUN}>"))


def _runs(pairs: Column, template: Column, least: float) -> Column:
    """For each start the run of ``pairs`` that is most like the template, if it is
    enough. Lengths are compared in steps, and all between those next to the best."""

    def compare(start: Column, size: Column) -> Column:
        common = F.size(F.array_intersect(F.slice(pairs, start, size), template["pairs"]))
        total = size + template["n"]
        return F.struct(start.alias("start"), size.alias("size"), (common * 2 - total * least).alias("gain"), (common * 2 / total).alias("score"), template["license"].alias("license")).cast(RUN)

    def best(start: Column, sizes: Column) -> Column:
        runs = F.transform(F.filter(sizes, lambda size: start + size - 1 <= F.size(pairs)), lambda size: compare(start, size))
        return F.array_max(F.transform(runs, lambda run: F.struct(run["gain"].alias("gain"), run.alias("run"))))["run"]

    def near(size: Column) -> Column:
        step = F.greatest(F.floor(template["n"] / 8).cast("int"), F.lit(1))
        return F.sequence(F.greatest(size - step + 1, F.lit(1)), size + step - 1)

    starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda at: F.array_contains(template["pairs"], F.get(pairs, at - 1)))
    # Half a step away from the right length a run scores at most an eighth less.
    likely = F.filter(F.transform(starts, lambda at: best(at, template["sizes"])), lambda run: run["score"] >= least * 7 / 8)
    return F.filter(F.transform(likely, lambda run: best(run["start"], near(run["size"]))), lambda run: run["score"] >= least)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): ``doc_id, part, license, score,
    notice``, one row for each run of words that is like a template.

    Runs may begin at any word, within a line or across lines, and have about the
    template's size. The score is the Dice coefficient of word pairs: twice the
    number of different pairs that both have, by the number of all pairs of both.
    It is ``least`` or more. Of runs that overlap, those count that together have
    most pairs in common beyond those they need. Equal notices of a document count
    once, and ``part`` is the number of the first one's first word. A whole
    licence text gives a row for each of its sections.

    A run that scores enough lacks only some of its template's pairs. Documents
    that have none of one pair more than it may lack are left out first. Null and empty texts have no notices; repeated rows and null ids
    stay.
    """
    known = _known(templates, least)
    anchors = {pair for t in known for pair in sorted(t["pairs"], key=lambda p: (-len(p), p))[: len(t["pairs"]) - t["need"] + 1]}
    schema = "array<struct<license:string,pairs:array<string>,n:int,need:int,sizes:array<int>>>"
    rows = docs.select("doc_id", "text", _once(_pairs(normalised(F.col("text")))).alias("pairs"))
    rows = rows.where(F.exists("pairs", lambda pair: pair.isin(*sorted(anchors))))
    rows = rows.select("*", F.explode(F.array(F.array_distinct("pairs"))).alias("own"))
    likely = F.filter(F.from_json(F.lit(json.dumps(known)), schema), lambda t: F.size(F.array_intersect(t["pairs"], F.col("own"))) >= t["need"])
    rows = rows.select("doc_id", "text", "pairs", _once(likely).alias("likely")).where(F.size("likely") > 0)
    runs = F.flatten(F.transform("likely", lambda t: _runs(F.col("pairs"), t, least)))
    by_end = F.transform(F.array_sort(F.transform(runs, lambda r: F.struct((r["start"] + r["size"]).alias("end"), r.alias("run")))), lambda x: x["run"])
    rows = rows.select("doc_id", "text", _once(by_end).alias("runs")).select("doc_id", "text", _once(_apart(F.col("runs"))).alias("runs")).where(F.size("runs") > 0)
    words = F.filter(F.split("text", BEFORE_WORD), lambda word: normalised(word) != "")
    rows = rows.select("doc_id", "runs", _once(words).alias("words"))
    notices = F.transform("runs", lambda r: F.btrim(F.array_join(F.slice("words", r["start"], r["size"] + 1), ""), F.lit(" \t\r\n")))
    rows = rows.select("doc_id", "runs", _once(notices).alias("notices"))
    rows = rows.select("doc_id", "runs", "notices", F.explode(F.array_distinct("notices")).alias("notice"))
    rows = rows.select("doc_id", "notice", F.element_at("runs", F.array_position("notices", F.col("notice")).cast("int")).alias("run"))
    return rows.select("doc_id", F.col("run.start").alias("part"), "run.license", "run.score", "notice")
