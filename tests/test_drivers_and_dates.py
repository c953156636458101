"""Explained variation against plain least squares, and date orders of made-up sources."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from kpiforge.operators import date_orders, drivers
from kpiforge.session import scratch_path

SCHEMA = "y double, a double, b double, c double"


def made_up_rows(n):
    pick = random.Random(2)
    for _ in range(n):
        a, b = pick.gauss(1e6, 3), pick.random()
        yield (a - 1e6 + 2 * b + pick.gauss(0, 1), a, b, pick.choice([None, float("nan"), a * b, 1.0]))


def explained(rows, columns):
    matrix = np.array([[1.0] + [row[c] for c in columns] for row in rows])
    matrix[:, 1:] -= matrix[:, 1:].mean(axis=0)
    y = np.array([row[0] for row in rows])
    found = np.linalg.lstsq(matrix, y, rcond=None)[0]
    return 100 * (1 - ((y - matrix @ found) ** 2).sum() / ((y - y.mean()) ** 2).sum()), found


def test_explained_variation_matches_least_squares(spark):
    rows = list(made_up_rows(400))
    found = {row["feature"]: row for row in drivers.explained_variation(spark.createDataFrame(rows, SCHEMA), "y", ["a", "b", "c"]).collect()}
    used = [row for row in rows if row[3] is not None and row[3] == row[3]]
    whole, slopes = explained(used, [1, 2, 3])
    assert found["all"]["customers"] == len(used) and found["all"]["alone_pct"] == pytest.approx(whole)
    for i, name in enumerate("abc", 1):
        others = explained(used, [j for j in (1, 2, 3) if j != i])[0]
        assert found[name]["alone_pct"] == pytest.approx(explained(used, [i])[0])
        assert found[name]["added_pct"] == pytest.approx(whole - others, abs=1e-6)
        assert found[name]["coefficient"] == pytest.approx(slopes[i], rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(1.0, 1.0, 2.0, 3.0)], [(float(i % 2), float(i), 2.0 * i, float(i * i)) for i in range(9)],
                                  [(1.0, float(i), float(i * i), float(i ** 3)) for i in range(9)]])
def test_dependent_measures_explain_nothing(spark, rows):
    found = drivers.explained_variation(spark.createDataFrame(rows, SCHEMA), "y", ["a", "b", "c"]).collect()
    assert [tuple(row)[1:] for row in found] == [(len(rows), None, None, None)] * 4


def test_covariances_count_the_rows_of_each_pair(spark):
    rows = list(made_up_rows(200))
    matrix, counts = drivers.covariances(spark.createDataFrame(rows, SCHEMA), ["a", "c"])
    both = np.array([(row[1], row[3]) for row in rows if row[3] is not None and row[3] == row[3]])
    assert counts.tolist() == [[200, len(both)], [len(both), len(both)]]
    assert matrix[0, 1] == pytest.approx(np.cov(both.T, bias=True)[0, 1], rel=1e-9)


def test_one_date_settles_a_source(spark):
    texts = {1: ["03/04/2024", "25/04/2024"], 2: ["03/04/2024", "04/25/2024"], 3: ["03/04/2024"], 4: ["25/04/2024", "04/25/2024"],
             5: ["01/02/2024", "31/02/2024"], 6: [None, "25/04/2024"], 7: ["1/2/2024"]}
    rows = spark.createDataFrame([(i, text) for i, found in texts.items() for text in found], "source_id long, date_text string")
    out = scratch_path(spark, "dates")
    found = {row["source_id"]: tuple(row)[1:] for row in date_orders.date_order_job(rows, out).collect()}
    assert found == {1: (2, "dd/MM/yyyy", dt.date(2024, 4, 3), dt.date(2024, 4, 25)), 2: (2, "MM/dd/yyyy", dt.date(2024, 3, 4), dt.date(2024, 4, 25)),
                     3: (1, "ambiguous", None, None), 4: (2, "none", None, None), 5: (2, "none", None, None), 6: (2, "none", None, None),
                     7: (1, "none", None, None)}
    dates = spark.read.parquet(f"{out}/dates").collect()
    assert {(row["source_id"], row["date"]) for row in dates} == {
        (1, dt.date(2024, 4, 3)), (1, dt.date(2024, 4, 25)), (2, dt.date(2024, 3, 4)), (2, dt.date(2024, 4, 25))}
