"""Generic column passes, duplicate strategies and file readers on small built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kpiforge.operators import quality
from kpiforge.sources import files


def test_duplicate_strategies(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, "k1", None, t[0]), (2, "k1", "full", t[1]), (3, "k1", "late", t[2]), (4, None, None, t[0]),
            (5, None, "x", t[1])]
    df = spark.createDataFrame(rows, "row_id bigint, key string, note string, ts timestamp_ntz")
    mc = {r["key"]: r["row_id"] for r in quality.drop_key_duplicates(df, ["key"], "most_complete", ["ts"]).collect()}
    assert mc == {"k1": 2, None: 5}
    first = {r["key"]: r["row_id"] for r in quality.drop_key_duplicates(df, ["key"], "first", ["ts"]).collect()}
    last = {r["key"]: r["row_id"] for r in quality.drop_key_duplicates(df, ["key"], "last", ["ts"]).collect()}
    assert first == {"k1": 1, None: 4} and last == {"k1": 3, None: 5}
    exact = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "row_id bigint, v string")
    assert sorted(r["row_id"] for r in quality.drop_exact_duplicates(exact, "first", ["row_id"]).collect()) == [1, 3]
    assert sorted(r["row_id"] for r in quality.drop_exact_duplicates(exact, "last", ["row_id"]).collect()) == [2, 3]
    none = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    assert [r["v"] for r in quality.drop_exact_duplicates(none, "none").collect()] == ["b"]
    groups, surplus = quality.find_exact_duplicates(none)
    assert groups.count() == 2 and surplus.first()["surplus_copies"] == 1


def test_impute_mean_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,), (float("nan"),)], "v double")
    med = sorted(r["v"] for r in quality.impute_mean_median(df, ["v"], "median").collect())
    mean = sorted(r["v"] for r in quality.impute_mean_median(df, ["v"], "mean").collect())
    assert med == [1.0, 2.0, 2.0, 2.0, 10.0]
    assert mean == pytest.approx([1.0, 2.0, 13 / 3, 13 / 3, 10.0])


def test_file_readers(spark, scratch):
    root = scratch.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/a.csv", "w") as fh:
        fh.write("id;name\n1;NA\n2;Bo\n")
    with open(f"{root}/b.json", "w") as fh:
        fh.write('[{"id": 1, "customer": {"id": 7, "name": "Z"}}]')
    df = files.csv_scan(spark, f"{root}/a.csv", sep=";", null_tokens=["NA"])
    assert [tuple(r) for r in df.orderBy("id").collect()] == [("1", None), ("2", "Bo")]
    flat = files.format_dispatch_scan(spark, f"{root}/b.json", nested=True)
    assert sorted(flat.columns) == ["customer.id", "customer.name", "id"]
    with pytest.raises(FileNotFoundError):
        files.csv_scan(spark, f"{root}/missing.csv")
    with pytest.raises(ValueError):
        files.format_dispatch_scan(spark, f"{root}/c.xlsx")


def test_column_summary_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in quality.column_summary(df).collect()}
    assert got == {"x": (2, 66.67), "s": (1, 33.33)}
