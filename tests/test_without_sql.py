"""Queries whose result SQL cannot state exactly, checked by brute force or by their tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kpiforge.operators import joins, sql_metrics, stats, timeseries
from kpiforge.plans import jobs
from tests.oracle import duck

PAID = "lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'success'"


def test_forward_fill_by_user_matches_pandas(spark, sf001_dir):
    got = timeseries.run_impute_forward_fill(spark, sf001_dir).toPandas()
    logins = duck(sf001_dir).execute("SELECT login_id, user_id, login_at, session_seconds FROM logins").df()
    # Ties on (user, time, id) have no defined order; compare the rows outside such ties.
    tied = logins.duplicated(["user_id", "login_at", "login_id"], keep=False)
    want = logins.sort_values(["user_id", "login_at", "login_id"], kind="stable")
    want["filled"] = want.groupby("user_id")["session_seconds"].ffill()
    want = want[~tied.loc[want.index]]
    merged = want.merge(got.drop_duplicates(["login_id", "user_id", "login_at"], keep=False),
                        on=["login_id", "user_id", "login_at"])
    assert len(merged) > 0.9 * len(want)
    both_null = merged["filled"].isna() & merged["session_seconds_filled"].isna()
    close = np.isclose(merged["filled"], merged["session_seconds_filled"])
    assert (both_null | close).all()


def test_approx_percentiles_within_rank_tolerance(spark, sf001_dir):
    got = {r["segment"]: r for r in stats.run_approx_amount_percentiles(spark, sf001_dir).collect()}
    rows = duck(sf001_dir).execute("""
        SELECT regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g') AS segment, amount FROM purchases
        WHERE amount IS NOT NULL AND NOT isnan(amount)""").df()
    for seg, sub in rows.groupby(rows["segment"].fillna("<null>")):
        vals = np.sort(sub["amount"].to_numpy())
        n = len(vals)
        r = got[None if seg == "<null>" else seg]
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            lo = np.searchsorted(vals, r[name], side="left")
            hi = np.searchsorted(vals, r[name], side="right")
            exact = p * n
            assert r[name] in set(vals)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_approx_monthly_active_users_within_five_percent(spark, sf001_dir):
    got = {r["month"]: r["approx_users"] for r in stats.run_approx_monthly_active_users(spark, sf001_dir).collect()}
    want = dict(duck(sf001_dir).execute(f"""
        SELECT CAST(date_trunc('month', transaction_date) AS DATE), count(DISTINCT customer_id) FROM purchases
        WHERE {PAID} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(want)
    for m, exact in want.items():
        assert abs(got[m] - exact) <= 0.05 * exact


def test_enriched_transactions_first_rows(spark, sf001_dir):
    got = joins.run_enriched_transactions(spark, sf001_dir).toPandas()
    want = duck(sf001_dir).execute("""
        SELECT o.order_date, o.order_id FROM order_headers o JOIN accounts a ON o.customer_id = a.customer_id
        WHERE o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2025-01-01'
        ORDER BY o.order_date DESC, o.order_id, a.updated_at DESC LIMIT 1000""").df()
    assert len(got) == 1000
    assert sorted(zip(got["order_date"], got["order_id"])) == sorted(zip(want["order_date"], want["order_id"]))
    assert list(got.columns) == ["order_id", "customer_id", "order_date", "order_amount", "order_status",
                                 "customer_name", "customer_type"]


def test_high_value_transactions_first_rows(spark, sf001_dir):
    got = joins.run_high_value_transactions(spark, sf001_dir).toPandas()
    want = duck(sf001_dir).execute("""
        SELECT o.order_amount, o.order_id, l.line_id
        FROM order_headers o JOIN accounts a ON o.customer_id = a.customer_id AND a.country = 'USA'
        JOIN order_lines l ON o.order_id = l.order_id JOIN products p ON l.product_id = p.product_id
        WHERE o.order_date >= TIMESTAMP '2024-01-01' AND o.order_amount > 100
        ORDER BY o.order_amount DESC, o.order_id, l.line_id LIMIT 5000""").df()
    assert sorted(zip(got["order_amount"], got["order_id"], got["line_id"])) == sorted(
        zip(want["order_amount"], want["order_id"], want["line_id"]))


def test_metric_assertions_and_reconciliation_pass(spark, tables_dir):
    checks = {r["check"]: r for r in sql_metrics.run_metric_assertions(spark, tables_dir).collect()}
    assert set(checks) == {"mau_not_empty", "mau_no_nulls", "revenue_not_empty", "revenue_positive",
                           "orders_positive", "conversion_not_empty", "conversion_in_range"}
    assert checks["conversion_in_range"]["passed"] and checks["mau_not_empty"]["passed"]
    recon = jobs.run_metric_reconciliation_job(spark, tables_dir).collect()
    assert {r["status"] for r in recon} == {"PASS"}


def test_sql_metric_catalogue_matches_dataframe_metrics(spark, tables_dir):
    summary = jobs.run_sql_metrics_run(spark, tables_dir).collect()
    rows = {r["metric"]: r["rows"] for r in summary}
    assert rows["monthly_active_users"] == sql_metrics.run_monthly_active_users(spark, tables_dir).count()
    assert rows["daily_signup_conversion"] == sql_metrics.run_daily_signup_conversion(spark, tables_dir).count()


@pytest.mark.parametrize("column", ["lifetime_value", "response_hours"])
def test_histogram_counts_all_values(spark, tables_dir, column):
    from kpiforge.sources.tables import read_table
    acc = read_table(spark, tables_dir, "accounts")
    h = stats.histogram(acc, column, bins=20).collect()
    n = acc.where(f"{column} IS NOT NULL AND NOT isnan({column})").count()
    assert sum(r["count"] for r in h) == n and len(h) == 20
