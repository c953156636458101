"""Joins with frequent keys and sums of kernels, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from kpiforge.functions import split_join
from kpiforge.operators.stats import MOMENTS, kernel_sums


@pytest.mark.parametrize("limit", [0, 100])
@pytest.mark.parametrize("how", ["inner", "right"])
def test_split_join_matches_a_plain_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(split_join, "PARTNERS", limit)
    rows = spark.createDataFrame([(1 if i % 3 == 0 else i if i % 7 else None, i) for i in range(300)], "k long, a long")
    partners = spark.createDataFrame([(k, b) for k in (1, 1, 2, 4, 4, 999, None) for b in (0, 1)], "k long, b long")
    found = split_join.split_join(rows, partners, "k", how, share=0.1)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(partners, "k", how).collect()))


def test_split_join_of_empty_tables(spark):
    empty, one = spark.createDataFrame([], "k long, a long"), spark.createDataFrame([(1, 2)], "k long, b long")
    assert [tuple(row) for row in split_join.split_join(empty, one, "k", "right").collect()] == [(1, None, 2)]
    with pytest.raises(ValueError):
        split_join.split_join(empty, one, "k", "full")


def test_rows_with_a_frequent_key_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, -1, id) k", "id a")
    plan = split_join.split_join(rows, spark.createDataFrame([(-1, 2), (4, 5)], "k long, b long"), "k")._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan


def test_kernel_sums_match_the_direct_sum():
    values = np.random.default_rng(3).normal(0, 4, 500)
    box = np.floor(values * 2)
    boxes = np.unique(box)
    moments = np.array([[((values[box == b] - (b + 0.5) / 2) ** k).sum() for k in range(MOMENTS)] for b in boxes])
    grid = np.linspace(-30, 1e6, 50).tolist() + np.linspace(-30, 30, 200).tolist()
    direct = np.exp(-0.5 * (np.array(grid)[:, None] - values[None, :]) ** 2).sum(axis=1)
    assert np.allclose(kernel_sums((boxes + 0.5) / 2, moments, np.array(grid)), direct, rtol=1e-9, atol=1e-9)
