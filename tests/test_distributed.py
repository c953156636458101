"""Distributed order statistics against pandas/NumPy, and invariance to partitioning."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpiforge.functions.distributed import average_rank, exact_percentiles, percentile_columns, row_positions
from kpiforge.functions.fill import forward_fill


def _frame(spark, n=500, seed=3, parts=5):
    rng = np.random.default_rng(seed)
    g = rng.choice(["a", "b", "c", None], size=n, p=[0.6, 0.2, 0.15, 0.05])
    v = np.round(rng.normal(100, 30, n), 0)
    v[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"id": np.arange(n), "g": g, "v": v})
    rows = [(int(r.id), r.g, None if np.isnan(r.v) else float(r.v)) for r in pdf.itertuples()]
    return spark.createDataFrame(rows, "id bigint, g string, v double").repartition(parts), pdf


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_percentiles_match_numpy(spark, parts):
    df, pdf = _frame(spark, parts=parts)
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r["prob"]: r["value"] for r in exact_percentiles(df, "v", probs).collect()}
    want = np.nanpercentile(pdf["v"], [p * 100 for p in probs])
    for p, w in zip(probs, want):
        assert got[p] == pytest.approx(w)
    by = {(r["g"], r["prob"]): r["value"] for r in exact_percentiles(df, "v", [0.5], by=["g"]).collect()}
    for g, sub in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        if sub["v"].notna().any():
            assert by[(key, 0.5)] == pytest.approx(np.nanpercentile(sub["v"], 50))


def test_percentile_columns_empty_input(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert percentile_columns(df, "v", {"m": 0.5}).first()["m"] is None


@pytest.mark.parametrize("descending", [False, True])
def test_average_rank_matches_pandas(spark, descending):
    df, pdf = _frame(spark)
    got = {r["id"]: r["r"] for r in average_rank(df, "v", "r", descending=descending).collect()}
    want = pdf["v"].rank(method="average", ascending=not descending)
    for i, w in zip(pdf["id"], want):
        if np.isnan(w):
            assert got[int(i)] is None
        else:
            assert got[int(i)] == pytest.approx(w)


def test_row_positions_unique_order(spark):
    df, pdf = _frame(spark)
    d = df.where(F.col("v").isNotNull())
    got = {r["id"]: (r["p"], r["p_n"]) for r in row_positions(d, ["v", "id"], "p").collect()}
    sub = pdf.dropna(subset=["v"]).sort_values(["v", "id"]).reset_index(drop=True)
    for pos, i in enumerate(sub["id"], start=1):
        assert got[int(i)] == (pos, len(sub))


@pytest.mark.parametrize("parts", [1, 6])
def test_forward_fill_matches_pandas(spark, parts):
    rng = np.random.default_rng(11)
    n = 400
    # One user holds most rows, as a guest or bot account would.
    users = rng.choice([1, 2, 3], size=n, p=[0.8, 0.15, 0.05])
    vals = rng.normal(size=n)
    vals[rng.random(n) < 0.4] = np.nan
    pdf = pd.DataFrame({"user_id": users, "t": np.arange(n), "v": vals})
    df = spark.createDataFrame([(int(a), int(b), None if np.isnan(c) else float(c)) for a, b, c in pdf.values],
                               "user_id bigint, t bigint, v double").repartition(parts)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        got = {r["t"]: r["f"] for r in forward_fill(df, "v", ["t"], "f", by=["user_id"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    want = pdf.sort_values("t").groupby("user_id")["v"].ffill()
    for t, w in zip(pdf["t"], want):
        if np.isnan(w):
            assert got[int(t)] is None
        else:
            assert got[int(t)] == pytest.approx(w)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40),
       parts=st.integers(1, 5), p=st.sampled_from([0.0, 0.1, 0.5, 0.75, 1.0]))
def test_positions_and_percentiles_property(spark, values, parts, p):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v double").repartition(parts)
    present = np.array([v for v in values if v is not None], dtype=float)
    got = {r["prob"]: r["value"] for r in exact_percentiles(df, "v", [p]).collect()}
    if len(present) == 0:
        assert got == {}
        return
    assert got[p] == pytest.approx(np.percentile(present, p * 100))
    ranks = {r["id"]: r["r"] for r in average_rank(df, "v", "r").collect()}
    want = pd.Series([np.nan if v is None else v for v in values], dtype=float).rank(method="average")
    for i, w in enumerate(want):
        assert (ranks[i] is None) if np.isnan(w) else ranks[i] == pytest.approx(w)


def test_order_sensitive_results_do_not_depend_on_partitioning(spark, tables_dir):
    from kpiforge.operators import stats
    from kpiforge.sources.tables import read_table
    accounts, orders = read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "order_headers")
    results = []
    for parts in (1, 7):
        features = stats.customer_features(accounts.repartition(parts), orders.repartition(parts))
        results.append(sorted(tuple(r) for r in stats.rfm_scores(features).collect()))
    assert results[0] == results[1]
    assert {r[4] for r in results[0]} <= set(range(3, 16))


@pytest.mark.parametrize("parts, reuse", [(64, "true"), (200, "false")])
def test_sampled_ranges_give_exact_results(spark, parts, reuse):
    """Many rows of mid-size groups, so that range borders fall inside groups and come from a sample."""
    n = 500_000
    wanted = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.exchange.reuse": reuse}
    before = {key: spark.conf.get(key, None) for key in wanted}
    mixed = F.xxhash64("id")
    rows = spark.range(n).select("id", F.pmod(mixed, F.lit(150)).alias("user"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10**9)).alias("t"),
                                 F.when(F.col("id") % 3 == 0, F.pmod(mixed, F.lit(90_001)).cast("double")).alias("v"))
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        filled = forward_fill(rows, "v", ["t", "id"], "filled", by=["user"]).toPandas()
        ranked = average_rank(rows.where("v is not null"), "v", "r").select("v", "r").toPandas()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    filled = filled.sort_values(["user", "t", "id"])
    assert len(filled) == n
    assert np.array_equal(filled["filled"], filled.groupby("user")["v"].ffill(), equal_nan=True)
    assert np.array_equal(ranked["r"], ranked["v"].rank())
