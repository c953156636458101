"""Licences of made-up files, among few and many other files."""

from __future__ import annotations

import pytest

from kpiforge.llm import licences

STATED = {
    "a/LICENSE": ("Copyright 2021 Acme. Released under the MIT License.", "MIT"),
    "b/LICENSE": ("SPDX-License-Identifier: MIT", "MIT"),
    "c/COPYING": (f"Copyright (c) 2019 Jane Roe\n\n{(licences.FULL_TEXTS / 'GPL-3.0.txt').read_text()}", "GPL-3.0"),
    "d/LICENSE.txt": ((licences.FULL_TEXTS / "Apache-2.0.txt").read_text(), "Apache-2.0"),
    "e/LICENCE": ((licences.FULL_TEXTS / "BSD-3-Clause.txt").read_text().replace("BSD 3-Clause License\n", ""), "BSD-3-Clause"),
    "f/x.py": ("#" + licences.HEADERS["GPL-2.0"].replace("\n", "\n# ") + "\nimport x", "GPL-2.0"),
    "g/x.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;", "GPL-2.0"),
    "h/x.py": ("# Released under the Sunshine License.", None),
    "i/x.txt": ("They lost their driving licence in the public garden", None),
    "j/x.txt": ("", None),
}


@pytest.mark.parametrize("others", [20, 20_000])
def test_licences_are_recognised_among_any_number_of_files(spark, others):
    other = spark.range(others).selectExpr(
        "concat('z/', id, '.txt') path", "concat('file x', id, if(id % 3 = 0, ' is licensed under the CC BY 4.0.', ' tells a long story')) text")
    files = spark.createDataFrame([(path, text) for path, (text, _) in STATED.items()], "path string, text string").unionByName(other)
    found = {row["path"]: row["licence"] for row in licences.match_templates(files).collect()}
    assert {path: found.get(path) for path in STATED} == {path: licence for path, (_, licence) in STATED.items()}
    assert sum(found.get(f"z/{i}.txt") == "CC-BY-4.0" for i in range(others)) == len(range(0, others, 3))


def test_no_files_have_no_licences(spark):
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
    odd = spark.createDataFrame([(None, "MIT License", 1), ("a", None, 2), ("a", "MIT License", 3), ("a", "MIT License", 3)], "path string, text string, licence int")
    assert sorted(str(row["licence"]) for row in licences.scan_licences(odd).collect()) == ["MIT", "MIT", "MIT", "None"]
