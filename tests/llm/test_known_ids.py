"""Filters by id: exact with any size of the bit map, and most rows stay in their partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpiforge.llm import exact_duplicates, known_ids, near_duplicates


@pytest.fixture()
def no_broadcast(spark):
    """Tables count as too large to broadcast, unless the code asks for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("most", [1, known_ids.MAX_WORDS])
def test_filters_by_id_are_exact(spark, monkeypatch, most):
    monkeypatch.setattr(known_ids, "MAX_WORDS", most)
    rows = spark.range(-500, 500).selectExpr("cast(nullif(id, 0) as int) doc_id", "id text")
    ids = spark.range(-600, 600, 3).selectExpr("id doc_id")
    listed = {n for n in range(-500, 500) if n % 3 == 0 and n}
    assert sorted(r["text"] for r in known_ids.with_ids(rows, ids, "doc_id").collect()) == sorted(listed)
    assert sorted(r["text"] for r in known_ids.without_ids(rows, ids, "doc_id").collect()) == sorted({*range(-500, 500)} - listed)
    assert known_ids.with_ids(rows, ids.limit(0), "doc_id").count() == 0
    assert known_ids.without_ids(rows, ids.limit(0), "doc_id").count() == 1000


def test_documents_without_near_duplicates_are_not_moved(spark, no_broadcast):
    docs = spark.range(0, 300, 1, 3).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 9), i -> sha2(concat(id % 299, '-', i), 256))) text")
    kept = near_duplicates.drop_near_duplicates(docs).select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(row["doc_id"] for row in kept) == list(range(299))
    assert sum(row["part"] == row["doc_id"] // 100 for row in kept) > 270


def test_documents_without_exact_duplicates_are_not_moved(spark, no_broadcast):
    docs = spark.range(0, 300, 1, 3).selectExpr("id doc_id", "concat('text ', id % 299) text")
    kept = exact_duplicates.drop_exact_duplicates(docs).select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(row["doc_id"] for row in kept) == list(range(299))
    assert sum(row["part"] == row["doc_id"] // 100 for row in kept) > 270
