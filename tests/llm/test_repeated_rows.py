"""Stages that drop or mix documents, on tables with repeated rows, repeated ids and null ids."""

from __future__ import annotations

from collections import Counter

import pytest

from kpiforge.llm import exact_duplicates, mixing, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 1) for i, text, source in rows], SCHEMA)


ROWS = [(5, "a b", "x"), (5, "other words", "x"), (3, "a  b", "y"), (7, "same row", "x"), (7, "same row", "x"), (7, "same row", "x"),
        (None, "no id", "y"), (None, "no id", "y"), (None, "a b", "y"), (None, None, None)]


def test_each_text_stays_once(spark):
    found = exact_duplicates.drop_exact_duplicates(table(spark, ROWS))
    assert found.columns == table(spark, []).columns
    assert Counter((row["doc_id"], row["text"]) for row in found.collect()) == Counter(
        [(3, "a  b"), (5, "other words"), (7, "same row"), (None, "no id"), (None, None)])


def test_near_duplicates_lose_no_text_of_a_shared_id(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words), "x"), (2, " ".join(words[:59]), "x"), (2, "quite another text with six words", "x"), (3, " ".join(words[1:]), "x")]
    kept = {(row["doc_id"], row["text"]) for row in near_duplicates.drop_near_duplicates(table(spark, rows)).collect()}
    assert kept == {(i, text) for i, text, _ in rows[:3]}


def test_a_mix_returns_each_row_once(spark):
    found = mixing.mixed_documents(table(spark, ROWS))
    assert found.columns == [*table(spark, []).columns, "taken"]
    rows = Counter((row["doc_id"], row["text"], row["source"]) for row in found.collect())
    assert all(n <= ROWS.count(row) for row, n in rows.items()) and (7, "same row", "x") in rows


@pytest.mark.parametrize("empty", [[], None, [None]])
def test_documents_without_a_source_are_mixed(spark, empty):
    rows = spark.createDataFrame([(1, "one two three", empty), (2, "four five", ["a"]), (3, "six", [None])], "doc_id long, text string, source array<string>")
    found = {row["doc_id"]: row for row in mixing.mix_sources(rows).collect()}
    assert set(found) == {1, 2, 3} and found[1]["source_size"] == found[3]["source_size"] == 4
    assert abs(sum(row["taken"] for row in found.values()) - 9) <= 1
