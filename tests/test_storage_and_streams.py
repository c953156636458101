"""Merges into stored tables and streams: idempotent replays, split invariance, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiforge.session import scratch_path
from kpiforge.sources import sinks
from kpiforge.sources.tables import read_table
from kpiforge.streaming import feeds, stored
from tests.oracle import assert_same_rows, duck

CURRENT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC,
             (transaction_id IS NULL)::INT + (customer_id IS NULL)::INT + (transaction_date IS NULL)::INT
             + (amount IS NULL OR isnan(amount))::INT + (customer_type IS NULL)::INT + (product IS NULL)::INT
             + (product_id IS NULL)::INT + (payment_status IS NULL)::INT + (payment_method IS NULL)::INT
             + (region IS NULL)::INT + (device_type IS NULL)::INT + (error_message IS NULL)::INT
             + (ingested_at IS NULL)::INT,
             payment_status DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             transaction_date DESC NULLS LAST, customer_type DESC NULLS LAST, product DESC NULLS LAST,
             product_id DESC NULLS LAST, payment_method DESC NULLS LAST, region DESC NULLS LAST,
             device_type DESC NULLS LAST, error_message DESC NULLS LAST) AS rn FROM purchases)
SELECT transaction_id, customer_id, transaction_date, amount, payment_status, payment_method, ingested_at
FROM r WHERE rn = 1
"""


def _split(df, n):
    part = F.pmod(F.xxhash64("transaction_id", "ingested_at"), F.lit(n))
    return [(i + 1, df.where(part == i)) for i in range(n)]


def _write_feed(spark, df, dest, parts):
    for _, b in _split(df, parts):
        b.coalesce(1).write.mode("append").parquet(dest)


def test_stream_restart_counts_each_row_once(spark, tables_dir):
    purchases = read_table(spark, tables_dir, "purchases")
    src, table, ckpt = scratch_path(spark, "src"), scratch_path(spark, "tbl"), scratch_path(spark, "ckpt")
    first, second = _split(purchases, 2)
    first[1].coalesce(1).write.mode("append").parquet(src)
    feeds.streaming_daily_revenue(spark, src, purchases.schema, table, ckpt)
    second[1].coalesce(2).write.mode("append").parquet(src)
    got = feeds.streaming_daily_revenue(spark, src, purchases.schema, table, ckpt)
    want = duck(tables_dir).execute("""
        SELECT CAST(transaction_date AS DATE),
               sum(CASE WHEN lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'success'
                        AND NOT isnan(amount) THEN amount END), count(*),
               count(*) FILTER (WHERE lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) = 'success')
        FROM purchases WHERE transaction_date IS NOT NULL GROUP BY 1""").fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_export_bundle_round_trip(spark, tables_dir, scratch):
    orders = read_table(spark, tables_dir, "order_headers")
    m = sinks.export_bundle(orders, scratch, dt.datetime(2025, 1, 2, 3, 4, 5), "order_date").first()
    assert m["records"] == orders.count() and m["columns"] == 8 and m["verified"]
    assert os.path.isdir(scratch.replace("file:", "") + "/export_20250102_030405/data")
    empty = sinks.export_bundle(orders.limit(0), scratch, dt.datetime(2025, 1, 3), "order_date").first()
    assert empty["date_min"] == "N/A" and empty["records"] == 0


def test_table_load_modes(spark, tables_dir, scratch):
    df = read_table(spark, tables_dir, "products")
    check = sinks.load_table(spark, df, "t_products", f"{scratch}/t", "replace").first()
    assert check["exists"] and check["row_count_ok"]
    assert sinks.load_table(spark, df, "t_products", f"{scratch}/t", "append").first()["rows_stored"] == 2 * df.count()
    try:
        sinks.load_table(spark, df, "t_products", f"{scratch}/t", "fail")
        raise AssertionError("fail mode must refuse an existing table")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "TABLE_OR_VIEW_ALREADY_EXISTS" in str(exc)
    fams = {r["column_name"]: r["matches"] for r in sinks.schema_check(
        spark, "t_products", {"product_id": "integer", "unit_price": "numeric", "launched_at": "date",
                              "product_name": "integer"}).collect()}
    assert fams == {"product_id": True, "unit_price": True, "launched_at": True, "product_name": False}
