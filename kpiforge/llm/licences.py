"""Licences of files: what a file states itself, and what it inherits from a directory above it.

A file's header is the lines of its text that speak of licences; of a licence file, the whole text counts
too. Both are compared with licence templates (tags, sentences, standard headers and full texts) by the
cosine of sparse TF-IDF vectors, whose document frequencies come from all files. A directory that
holds a licence file passes its licence on to all files below it that state none; the nearest one counts.

Everything runs as DataFrame expressions; only the templates, a bounded list, are broadcast.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import stored

# Licences by SPDX identifier, with the names under which files refer to them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC0-1.0": ["CC0 1.0 public domain license"],
}
TAG = "SPDX-License-Identifier: "
SENTENCES = ["{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}."]
# Headers that the licences themselves ask for, or begin with.
HEADERS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause license that can be found in the LICENSE file.",
}
FULL_TEXTS = Path(__file__).parent / "licence_texts"
# Words of a name that don't tell licences apart.
UNSPECIFIC = {"license", "version", "v", "public", "general", "domain"}
MAX_TEMPLATES = 2_000
NOTICE = r"(?i)licen[sc]e|permission is hereby|public domain|SPDX"
COMMENT = r"^\s*(?:#|//|/?\*|--|;|%)"
COPYRIGHT = r"(?im)(?:copyright|\(c\)|\u00A9)[^\n.]*[0-9]{4}[^\n.]*|all rights reserved"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$"


def known_templates() -> list[tuple[str, str, str]]:
    """Templates as licence, text and the name that a match must mention; none for full texts."""
    found = []
    for licence, names in NAMES.items():
        for tag in (licence, f"{licence}-only", f"{licence}-or-later") if "GPL" in licence else (licence,):
            found.append((licence, TAG + tag, tag))
        found += [(licence, sentence.format(name), name) for name in names for sentence in SENTENCES]
    found += [(licence, text, "hereby granted charge" if licence == "MIT" else NAMES[licence][0]) for licence, text in HEADERS.items()]
    return found + [(path.stem, path.read_text("utf-8"), "") for path in sorted(FULL_TEXTS.glob("*.txt"))]


def words_of(text: Column) -> Column:
    """The words of a text in lower case, without copyright statements, which differ from file to file."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT, " ")), "licence", "license")
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def header(text: Column) -> Column:
    """The words of all lines that speak of licences, and of comment lines next to them; none if there is no such line."""
    lines = F.split(text, "\n")

    def near(line: Column, i: Column) -> Column:
        around = F.array_join(F.filter(F.slice(lines, F.greatest(i, F.lit(1)), F.lit(3)), lambda other: other.rlike(COMMENT)), "\n")
        return line.rlike(NOTICE) | (line.rlike(COMMENT) & around.rlike(NOTICE))

    return F.when(text.rlike(NOTICE), words_of(F.array_join(F.filter(lines, near), "\n")))


def word_counts(texts: DataFrame, key: str, parts: dict[bool, Column]) -> DataFrame:
    """How often each word is in the header (`whole` false) and in the whole text of each key."""
    both = F.array(*[F.struct(F.lit(whole).alias("whole"), words.alias("words")) for whole, words in parts.items()])
    return texts.select(key, F.explode(both).alias("part")).select(key, "part.whole", F.explode("part.words").alias("word")).groupBy(
        key, "whole", "word").agg(F.count(F.lit(1)).alias("tf"))


def match_templates(files: DataFrame, templates: list[tuple[str, str, str]] | None = None, min_similarity: float = 0.6) -> DataFrame:
    """Licence that each file (`path`, `text`) states: `path`, `licence`, `similarity`; only files that state one.

    Words that no template has, such as names of people and projects, don't count. A header must also
    name the licence, and a whole text must have half of the words of the licence's. Of equally similar templates the
    first one counts.
    """
    templates = known_templates() if templates is None else templates
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} templates")
    spark = files.sparkSession
    rows = [(i, text, sorted(set(re.findall(WORD, name.lower())) - UNSPECIFIC)) for i, (_, text, name) in enumerate(templates)]
    named = spark.createDataFrame(rows, "template int, text string, name array<string>")
    full = F.size("name") == 0
    wanted = word_counts(named, "template", {False: F.when(~full, words_of(F.col("text"))), True: F.when(full, words_of(F.col("text")))})
    wanted = wanted.join(named.select("template", "name"), "template").withColumn("named", (F.col("whole") | F.array_contains("name", F.col("word"))).cast("int"))
    wanted = wanted.checkpoint()
    counts = word_counts(files.where("path is not null"), "path", {
        False: header(F.col("text")), True: F.when(F.col("path").rlike(LICENCE_FILE), words_of(F.col("text")))})
    words = stored(counts.join(F.broadcast(wanted.select("whole", "word").distinct()), ["whole", "word"]), "licence-words")
    totals = words.groupBy("whole").agg(F.countDistinct("path").alias("total"))
    frequency = words.groupBy("whole", "word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((1.0 + F.coalesce("total", F.lit(0))) / (1 + F.coalesce("df", F.lit(0)))) + 1
    known = wanted.select("whole", "word").distinct().join(frequency, ["whole", "word"], "left").join(
        F.broadcast(totals), "whole", "left").select("whole", "word", idf.alias("idf")).checkpoint()
    vectors = wanted.join(F.broadcast(known), ["whole", "word"]).withColumn("weight", F.col("tf") * F.col("idf"))
    needed = F.when(F.first("whole"), F.ceil(F.count(F.lit(1)) / 2)).otherwise(F.size(F.first("name"))).alias("needed")
    norms = vectors.groupBy("template", "whole").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), needed)
    part = F.struct("template", (F.col("weight") / F.col("norm")).alias("part"), "named", "needed")
    by_word = vectors.join(norms, ["template", "whole"]).groupBy("whole", "word").agg(F.collect_list(part).alias("parts"), F.first("idf").alias("idf"))
    weighed = words.join(F.broadcast(by_word.checkpoint()), ["whole", "word"]).withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = weighed.groupBy("path", "whole").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    pairs = weighed.select("path", "whole", "weight", F.explode("parts").alias("of")).groupBy("path", "whole", "of.template", "of.needed").agg(
        F.sum(F.col("weight") * F.col("of.part")).alias("common"), F.sum("of.named").alias("named")).where("named >= needed")
    similarity = F.least(F.lit(1.0), F.round(F.col("common") / F.col("norm"), 9)).alias("similarity")
    best = pairs.join(lengths, ["path", "whole"]).groupBy("path").agg(F.max(F.struct(similarity, (-F.col("template")).alias("template"))).alias("best"))
    names = F.array(*(F.lit(licence) for licence, _, _ in templates))
    return best.select("path", F.element_at(names, 1 - F.col("best.template")).alias("licence"), "best.similarity").where(
        F.col("similarity") >= min_similarity)


def directory(path: Column) -> Column:
    """The part of a path before its last slash; empty for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, templates: list[tuple[str, str, str]] | None = None, min_similarity: float = 0.6) -> DataFrame:
    """Licence of every file (`path`, `text`).

    Returns `path`, `licence`, `similarity` of the notice it rests on, and `found_in`: `file`, or the
    directory whose licence file it comes from (`/` for the top). All are null where nothing applies, and
    for a null path. If a directory has several licence files, the one whose path comes first counts. Paths
    that repeat are one file with all their texts; each row is returned. Other columns are ignored.
    """
    own = stored(match_templates(files, templates, min_similarity), "stated-licences")
    holders = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("holder")).agg(
        F.min_by(F.struct("licence", "similarity"), "path").alias("passed"))
    folders = files.where("path is not null").select(directory(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.when(F.col("folder") == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))))
    inherited = folders.select("folder", F.explode(F.array_distinct(above)).alias("holder")).join(holders, "holder").groupBy("folder").agg(
        F.max_by(F.struct("holder", "passed"), F.length("holder")).alias("nearest"))
    every = files.select("path", directory(F.col("path")).alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
    stated = F.col("licence").isNotNull()
    source = F.when(F.col("nearest.holder") == "", "/").otherwise(F.col("nearest.holder"))
    return every.select("path", F.coalesce("licence", "nearest.passed.licence").alias("licence"),
                        F.coalesce("similarity", "nearest.passed.similarity").alias("similarity"), F.when(stated, "file").otherwise(source).alias("found_in"))
