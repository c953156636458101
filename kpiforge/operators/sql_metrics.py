"""SQL-style business metrics over the order system and the CRM.

Each metric is a DataFrame function.  Where orders meet the CRM, orders are
aggregated to one row per customer (or per customer and month) *before* the
join: the CRM keeps one row per change version, so the join multiplies, and
pre-aggregation both shrinks the shuffle and turns the heavily skewed guest
account into a handful of rows.  Version multiplicity is carried as a count.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import (first_day_of_month, is_completed, nan_to_null, safe_div, status_is, strip_ws,
                                        whole_days_between)
from kpiforge.session import scratch_path
from kpiforge.sources.tables import Tables
from kpiforge.sources.versions import publish, read_version

DEFAULT_START = "2024-01-01"

# DuckDB expression for "trimmed status equals 'completed' ignoring case".
_DUCK_COMPLETED = "lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) = 'completed'"


def _ts(value) -> F.Column:
    """A timestamp_ntz literal from a datetime, date or text, independent of the session time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def resolve_as_of(df: DataFrame, column: str, as_of=None):
    """``as_of`` when given, else the latest non-null ``column`` value of ``df``.

    Without any value every date gives the same empty result, so the epoch stands in.
    """
    if as_of is not None:
        return as_of
    return df.agg(F.max(column)).first()[0] or dt.datetime(1970, 1, 1)


def valid_orders(orders: DataFrame, start=DEFAULT_START, positive: bool = True) -> DataFrame:
    """Completed orders on or after ``start`` with a customer; optionally amount > 0."""
    out = orders.where((F.col("order_date") >= _ts(start)) & is_completed("order_status")
                       & F.col("customer_id").isNotNull())
    if positive:
        out = out.where(F.col("order_amount") > 0)
    return out


def account_versions(accounts: DataFrame, *cols: str) -> DataFrame:
    """One row per (customer_id, cols...) with the number of CRM versions carrying it."""
    return (accounts.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", *cols).agg(F.count(F.lit(1)).alias("_versions")))


# --------------------------------------------------------------------------- customer revenue
def customer_revenue(orders: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Revenue and order rows per customer over valid, positive, completed orders."""
    return (valid_orders(orders, start).groupBy("customer_id")
            .agg(F.sum("order_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))


CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, sum(order_amount) AS revenue, count(*) AS orders
FROM order_headers
WHERE order_date >= TIMESTAMP '2024-01-01' AND {_DUCK_COMPLETED}
  AND order_amount > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
"""


def high_value_customers(orders: DataFrame, start=DEFAULT_START, min_revenue: float = 10000.0,
                         min_orders: int = 5) -> DataFrame:
    """Customers whose completed orders (any sign) sum above ``min_revenue``."""
    agg = (valid_orders(orders, start, positive=False).groupBy("customer_id")
           .agg(F.sum("order_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    return agg.where((F.col("revenue") > min_revenue) & (F.col("orders") >= min_orders))


HIGH_VALUE_CUSTOMERS_SQL = f"""
SELECT customer_id, sum(order_amount) AS revenue, count(*) AS orders
FROM order_headers
WHERE order_date >= TIMESTAMP '2024-01-01' AND {_DUCK_COMPLETED} AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING sum(order_amount) > 10000 AND count(*) >= 5
"""


# --------------------------------------------------------------------------- segment metrics
def _segment_rows(orders: DataFrame, accounts: DataFrame, start, positive: bool,
                  extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (customer, segment, extra keys): order rows, revenue and non-null amount count.

    Counts are already multiplied by the number of CRM versions, as a plain
    join of every order row to every version would do.
    """
    per_customer = (valid_orders(orders, start, positive).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_rows"), F.sum("order_amount").alias("_sum"),
                         F.count("order_amount").alias("_nn")))
    versions = account_versions(accounts, "customer_type", *extra_keys).where(F.col("customer_type").isNotNull())
    joined = per_customer.join(versions, "customer_id")
    return joined.select("customer_id", F.col("customer_type").alias("segment"), *extra_keys,
                         (F.col("_rows") * F.col("_versions")).alias("_rows"),
                         (F.col("_sum") * F.col("_versions")).alias("_sum"),
                         (F.col("_nn") * F.col("_versions")).alias("_nn"))


def qualified_segments(orders: DataFrame, accounts: DataFrame, start=DEFAULT_START,
                       min_revenue: float = 1000.0, min_customers: int = 1) -> DataFrame:
    rows = _segment_rows(orders, accounts, start, positive=True)
    agg = rows.groupBy("segment").agg(F.countDistinct("customer_id").alias("customers"),
                                      F.sum("_sum").alias("revenue"), F.sum("_rows").alias("_rows"))
    return (agg.where((F.col("revenue") > min_revenue) & (F.col("customers") >= min_customers))
            .select("segment", "customers", "revenue", safe_div("revenue", "_rows").alias("aov")))


_DUCK_SEGMENT_ROWS = f"""
  FROM order_headers o JOIN accounts a ON o.customer_id = a.customer_id
  WHERE o.order_date >= TIMESTAMP '2024-01-01' AND {_DUCK_COMPLETED.replace('order_status', 'o.order_status')}
    AND o.order_amount > 0 AND a.customer_type IS NOT NULL
"""

QUALIFIED_SEGMENTS_SQL = f"""
SELECT a.customer_type AS segment, count(DISTINCT o.customer_id) AS customers,
       sum(o.order_amount) AS revenue, sum(o.order_amount) / count(*) AS aov
{_DUCK_SEGMENT_ROWS}
GROUP BY a.customer_type
HAVING sum(o.order_amount) > 1000 AND count(DISTINCT o.customer_id) >= 1
"""


def revenue_share(orders: DataFrame, accounts: DataFrame, start=DEFAULT_START) -> DataFrame:
    rows = _segment_rows(orders, accounts, start, positive=True)
    agg = rows.groupBy("segment").agg(F.sum("_sum").alias("revenue"))
    total = Window.partitionBy()  # over one row per segment
    return agg.select("segment", "revenue",
                      F.round(safe_div(F.col("revenue") * 100.0, F.sum("revenue").over(total)), 2).alias("share_pct"))


REVENUE_SHARE_SQL = f"""
WITH s AS (
  SELECT a.customer_type AS segment, sum(o.order_amount) AS revenue
  {_DUCK_SEGMENT_ROWS}
  GROUP BY a.customer_type)
SELECT segment, revenue, round(100.0 * revenue / sum(revenue) OVER (), 2) AS share_pct FROM s
"""


def segment_industry_ranking(orders: DataFrame, accounts: DataFrame, start=DEFAULT_START,
                             top: int = 20) -> DataFrame:
    rows = _segment_rows(orders, accounts, start, positive=True, extra_keys=("industry",))
    agg = rows.groupBy("segment", "industry").agg(
        F.countDistinct("customer_id").alias("customers"), F.sum("_sum").alias("revenue"),
        F.sum("_rows").alias("_rows"))
    ranked = agg.withColumn("revenue_rank",
                            F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int"))
    return ranked.where(F.col("revenue_rank") <= top).select(
        "segment", "industry", "customers", "revenue", safe_div("revenue", "_rows").alias("aov"), "revenue_rank")


SEGMENT_INDUSTRY_RANKING_SQL = f"""
WITH g AS (
  SELECT a.customer_type AS segment, a.industry, count(DISTINCT o.customer_id) AS customers,
         sum(o.order_amount) AS revenue, sum(o.order_amount) / count(*) AS aov
  {_DUCK_SEGMENT_ROWS}
  GROUP BY a.customer_type, a.industry),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM g)
SELECT * FROM r WHERE revenue_rank <= 20
"""


def segment_month_activity(orders: DataFrame, accounts: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Per segment and month over completed orders, refunds included."""
    monthly = (valid_orders(orders, start, positive=False)
               .withColumn("month", first_day_of_month("order_date"))
               .groupBy("customer_id", "month")
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("order_amount").alias("_sum"),
                    F.count("order_amount").alias("_nn")))
    versions = account_versions(accounts, "customer_type").where(F.col("customer_type").isNotNull())
    joined = monthly.join(versions, "customer_id")
    agg = joined.groupBy(F.col("customer_type").alias("segment"), "month").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sum(F.col("_rows") * F.col("_versions")).alias("orders"),
        F.sum(F.col("_sum") * F.col("_versions")).alias("revenue"),
        F.sum(F.col("_nn") * F.col("_versions")).alias("_nn"))
    return agg.select("segment", "month", "customers", "orders", "revenue",
                      safe_div("revenue", "_nn").alias("mean_amount"))


SEGMENT_MONTH_ACTIVITY_SQL = f"""
SELECT a.customer_type AS segment, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(DISTINCT o.customer_id) AS customers, count(*) AS orders,
       sum(o.order_amount) AS revenue, avg(o.order_amount) AS mean_amount
FROM order_headers o JOIN accounts a ON o.customer_id = a.customer_id
WHERE o.order_date >= TIMESTAMP '2024-01-01' AND {_DUCK_COMPLETED.replace('order_status', 'o.order_status')}
  AND a.customer_type IS NOT NULL
GROUP BY 1, 2
"""


def segment_transaction_metrics(purchases: DataFrame) -> DataFrame:
    """Mean value, distinct transactions and revenue per trimmed segment of the feed."""
    rows = (purchases.select(strip_ws("customer_type").alias("segment"), nan_to_null("amount").alias("amount"),
                             "transaction_id")
            .where(F.col("segment").isNotNull() & F.col("amount").isNotNull()))
    return rows.groupBy("segment").agg(F.avg("amount").alias("mean_amount"),
                                       F.countDistinct("transaction_id").alias("transactions"),
                                       F.sum("amount").alias("revenue"))


SEGMENT_TRANSACTION_METRICS_SQL = """
WITH r AS (
  SELECT regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g') AS segment,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, transaction_id
  FROM purchases)
SELECT segment, avg(amount) AS mean_amount, count(DISTINCT transaction_id) AS transactions,
       sum(amount) AS revenue
FROM r WHERE segment IS NOT NULL AND amount IS NOT NULL GROUP BY segment
"""


# --------------------------------------------------------------------------- twelve-month metrics
def twelve_month_window(as_of) -> tuple[F.Column, F.Column]:
    """[first day of the month twelve months before as_of's month, as_of]."""
    as_of_col = _ts(as_of)
    start = F.add_months(F.trunc(F.to_date(as_of_col), "month"), -12).cast("timestamp_ntz")
    return start, as_of_col


def monthly_active_users(orders: DataFrame, accounts: DataFrame, as_of=None) -> DataFrame:
    """Distinct completed-order customers per month, with Enterprise and SMB counts."""
    as_of = resolve_as_of(orders, "order_date", as_of)
    start, end = twelve_month_window(as_of)
    active = (orders.where(is_completed("order_status") & F.col("customer_id").isNotNull()
                           & (F.col("order_date") >= start) & (F.col("order_date") <= end))
              .select(first_day_of_month("order_date").alias("month"), "customer_id").distinct())
    flags = (accounts.groupBy("customer_id")
             .agg(F.bool_or(status_is("customer_type", "enterprise")).alias("_ent"),
                  F.bool_or(status_is("customer_type", "smb")).alias("_smb")))
    joined = active.join(flags, "customer_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.coalesce(F.col("_ent"), F.lit(False))).alias("enterprise_users"),
        F.count_if(F.coalesce(F.col("_smb"), F.lit(False))).alias("smb_users"))


_DUCK_AS_OF = "(SELECT max(order_date) FROM order_headers)"
_DUCK_12M = (f"o.order_date >= CAST(date_trunc('month', {_DUCK_AS_OF}) - INTERVAL 12 MONTH AS TIMESTAMP)"
             f" AND o.order_date <= {_DUCK_AS_OF}")

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH f AS (
  SELECT customer_id,
         bool_or(lower(regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g')) = 'enterprise') AS ent,
         bool_or(lower(regexp_replace(customer_type, '^\\s+|\\s+$', '', 'g')) = 'smb') AS smb
  FROM accounts GROUP BY customer_id),
a AS (
  SELECT DISTINCT CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.customer_id
  FROM order_headers o
  WHERE {_DUCK_COMPLETED.replace('order_status', 'o.order_status')} AND o.customer_id IS NOT NULL AND {_DUCK_12M})
SELECT month, count(*) AS active_users,
       count(*) FILTER (WHERE coalesce(f.ent, false)) AS enterprise_users,
       count(*) FILTER (WHERE coalesce(f.smb, false)) AS smb_users
FROM a LEFT JOIN f USING (customer_id) GROUP BY month
"""


def monthly_segment_revenue(orders: DataFrame, accounts: DataFrame, as_of=None) -> DataFrame:
    as_of = resolve_as_of(orders, "order_date", as_of)
    start, end = twelve_month_window(as_of)
    per_order = (orders.where(is_completed("order_status") & F.col("customer_id").isNotNull()
                              & (F.col("order_date") >= start) & (F.col("order_date") <= end))
                 .groupBy("customer_id", first_day_of_month("order_date").alias("month"), "order_id")
                 .agg(F.sum("order_amount").alias("_sum")))
    versions = account_versions(accounts, "customer_type").where(F.col("customer_type").isNotNull())
    joined = per_order.join(versions, "customer_id")
    agg = joined.groupBy(F.col("customer_type").alias("segment"), "month").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.col("_sum") * F.col("_versions")).alias("revenue"),
        F.countDistinct("customer_id").alias("customers"))
    return agg.select("segment", "month", "orders", "revenue", safe_div("revenue", "orders").alias("aov"),
                      "customers", safe_div("revenue", "customers").alias("revenue_per_customer"))


MONTHLY_SEGMENT_REVENUE_SQL = f"""
SELECT a.customer_type AS segment, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders, sum(o.order_amount) AS revenue,
       sum(o.order_amount) / count(DISTINCT o.order_id) AS aov,
       count(DISTINCT o.customer_id) AS customers,
       sum(o.order_amount) / count(DISTINCT o.customer_id) AS revenue_per_customer
FROM order_headers o JOIN accounts a ON o.customer_id = a.customer_id
WHERE {_DUCK_COMPLETED.replace('order_status', 'o.order_status')} AND {_DUCK_12M} AND a.customer_type IS NOT NULL
GROUP BY 1, 2
"""


def daily_signup_conversion(signups: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    as_of = resolve_as_of(signups, "created_at", as_of)
    end = _ts(as_of)
    rows = signups.where((F.col("created_at") >= end - F.expr(f"INTERVAL {int(days)} DAYS"))
                         & (F.col("created_at") <= end))
    agg = rows.groupBy(F.to_date("created_at").alias("signup_date")).agg(
        F.count(F.lit(1)).alias("signups"), F.count("email_verified_at").alias("verified"),
        F.count("first_purchase_at").alias("purchased"))
    return agg.withColumn("conversion_pct", F.round(safe_div(F.col("purchased") * 100.0, "signups"), 1))


DAILY_SIGNUP_CONVERSION_SQL = """
SELECT CAST(created_at AS DATE) AS signup_date, count(*) AS signups,
       count(email_verified_at) AS verified, count(first_purchase_at) AS purchased,
       round(100.0 * count(first_purchase_at) / count(*), 1) AS conversion_pct
FROM signups
WHERE created_at >= (SELECT max(created_at) FROM signups) - INTERVAL 90 DAY
  AND created_at <= (SELECT max(created_at) FROM signups)
GROUP BY 1
"""


def metric_assertions(mau: DataFrame, revenue: DataFrame, conversion: DataFrame) -> DataFrame:
    """Health checks over the three SQL metric outputs, one row per check."""

    def check(name: str, df: DataFrame, violation=None, empty_is_violation: bool = True) -> DataFrame:
        cnt = F.count(F.lit(1))
        bad = F.count_if(violation) if violation is not None else F.lit(0)
        if empty_is_violation and violation is None:
            v = F.when(cnt == 0, F.lit(1)).otherwise(F.lit(0))
        else:
            v = bad
        return df.agg(v.cast("bigint").alias("violations")).select(F.lit(name).alias("check"), "violations")

    def any_null(df: DataFrame):
        cond = None
        for c in df.columns:
            cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
        return cond

    parts = [
        check("mau_not_empty", mau),
        check("mau_no_nulls", mau, any_null(mau)),
        check("revenue_not_empty", revenue),
        check("revenue_positive", revenue, ~F.coalesce(F.col("revenue") > 0, F.lit(False))),
        check("orders_positive", revenue, ~F.coalesce(F.col("orders") > 0, F.lit(False))),
        check("conversion_not_empty", conversion),
        check("conversion_in_range", conversion,
              ~F.coalesce(F.col("conversion_pct").between(0, 100), F.lit(False))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


# --------------------------------------------------------------------------- views
def vw_active_customers(accounts: DataFrame, orders: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Each non-deleted CRM row with its trailing-window order activity."""
    if "deleted_at" not in accounts.columns:
        accounts = accounts.withColumn("deleted_at", F.lit(None).cast("timestamp_ntz"))
    as_of = resolve_as_of(orders, "order_date", as_of)
    end = _ts(as_of)
    recent = (orders.where(F.col("customer_id").isNotNull()
                           & (F.col("order_date") >= end - F.expr(f"INTERVAL {int(days)} DAYS"))
                           & (F.col("order_date") <= end))
              .groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders_30d"),
                                          F.sum("order_amount").alias("_rev"),
                                          F.max("order_date").alias("last_order_date")))
    live = accounts.where(F.col("deleted_at").isNull()).select(
        "customer_id", "updated_at", "customer_name", F.col("customer_type").alias("segment"))
    joined = live.join(recent, "customer_id", "left")
    return joined.select(
        "customer_id", "updated_at", "customer_name", "segment",
        F.coalesce(F.col("orders_30d"), F.lit(0)).cast("bigint").alias("orders_30d"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue_30d"),
        "last_order_date",
        whole_days_between("last_order_date", end).alias("days_since_order"))


VW_ACTIVE_CUSTOMERS_SQL = """
WITH r AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders_30d, sum(order_amount) AS rev,
         max(order_date) AS last_order_date
  FROM order_headers
  WHERE customer_id IS NOT NULL
    AND order_date >= (SELECT max(order_date) FROM order_headers) - INTERVAL 30 DAY
    AND order_date <= (SELECT max(order_date) FROM order_headers)
  GROUP BY customer_id)
SELECT a.customer_id, a.updated_at, a.customer_name, a.customer_type AS segment,
       coalesce(r.orders_30d, 0) AS orders_30d, coalesce(r.rev, 0.0) AS revenue_30d, r.last_order_date,
       CAST(floor((epoch_us((SELECT max(order_date) FROM order_headers)) - epoch_us(r.last_order_date)) / 86400000000) AS INTEGER) AS days_since_order
FROM accounts a LEFT JOIN r ON a.customer_id = r.customer_id
WHERE a.deleted_at IS NULL
"""


def active_segment_summary(view: DataFrame) -> DataFrame:
    return view.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                       F.sum("revenue_30d").alias("total_revenue_30d"),
                                       F.avg("revenue_30d").alias("avg_revenue_30d"))


ACTIVE_SEGMENT_SUMMARY_SQL = f"""
WITH v AS ({VW_ACTIVE_CUSTOMERS_SQL})
SELECT segment, count(*) AS customers, sum(revenue_30d) AS total_revenue_30d, avg(revenue_30d) AS avg_revenue_30d
FROM v GROUP BY segment
"""


def top_customers(orders: DataFrame, accounts: DataFrame, as_of=None, days: int = 30, top: int = 20) -> DataFrame:
    """The ``top`` live customers by trailing-window order revenue (a top-k report)."""
    as_of = resolve_as_of(orders, "order_date", as_of)
    end = _ts(as_of)
    live_ids = accounts.where(F.col("deleted_at").isNull()).select("customer_id").distinct()
    revenue = (orders.where(F.col("customer_id").isNotNull()
                            & (F.col("order_date") >= end - F.expr(f"INTERVAL {int(days)} DAYS"))
                            & (F.col("order_date") <= end))
               .groupBy("customer_id").agg(F.sum("order_amount").alias("revenue_30d"))
               .join(live_ids, "customer_id", "left_semi"))
    best = revenue.orderBy(F.col("revenue_30d").desc_nulls_last(), F.col("customer_id")).limit(top)
    w = Window.orderBy(F.col("revenue_30d").desc_nulls_last(), F.col("customer_id"))
    return best.withColumn("revenue_rank", F.row_number().over(w).cast("int"))


TOP_CUSTOMERS_30D_SQL = """
WITH r AS (
  SELECT customer_id, sum(order_amount) AS revenue_30d FROM order_headers
  WHERE customer_id IS NOT NULL
    AND order_date >= (SELECT max(order_date) FROM order_headers) - INTERVAL 30 DAY
    AND order_date <= (SELECT max(order_date) FROM order_headers)
    AND customer_id IN (SELECT customer_id FROM accounts WHERE deleted_at IS NULL)
  GROUP BY customer_id)
SELECT customer_id, revenue_30d,
       CAST(row_number() OVER (ORDER BY revenue_30d DESC NULLS LAST, customer_id) AS INTEGER) AS revenue_rank
FROM r ORDER BY revenue_30d DESC NULLS LAST, customer_id LIMIT 20
"""


def vw_product_performance(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product over positive-quantity lines; each matching header row counts."""
    headers = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_hdr"),
                                             F.max("order_date").alias("_last"))
    good = lines.where(F.col("quantity") > 0).join(headers, "order_id")
    per_product = good.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum(F.col("quantity") * F.col("_hdr")).cast("bigint").alias("units_sold"),
        F.sum(F.col("quantity") * F.col("unit_price") * F.col("_hdr")).alias("total_revenue"),
        F.sum(F.col("unit_price") * F.col("_hdr")).alias("_price_sum"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("_hdr"))).alias("_price_n"),
        F.max("_last").alias("last_sold_date"))
    return per_product.join(products.select("product_id", "product_name", "category"), "product_id").select(
        "product_id", "product_name", "category", "total_orders", "units_sold", "total_revenue",
        safe_div("_price_sum", "_price_n").alias("avg_unit_price"), "last_sold_date")


VW_PRODUCT_PERFORMANCE_SQL = """
SELECT p.product_id, p.product_name, p.category, count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold, sum(l.quantity * l.unit_price) AS total_revenue,
       avg(l.unit_price) AS avg_unit_price, max(o.order_date) AS last_sold_date
FROM order_lines l JOIN products p ON l.product_id = p.product_id JOIN order_headers o ON l.order_id = o.order_id
WHERE l.quantity > 0
GROUP BY p.product_id, p.product_name, p.category
"""


def top_products(performance: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products of the performance view by revenue in whole cents (a top-k report)."""
    order = [F.round("total_revenue", 2).desc_nulls_last(), F.col("product_id")]
    best = performance.orderBy(*order).limit(top)
    return best.withColumn("revenue_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


TOP_PRODUCTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY round(total_revenue, 2) DESC NULLS LAST, product_id) AS INTEGER) AS revenue_rank
FROM ({VW_PRODUCT_PERFORMANCE_SQL}) ORDER BY revenue_rank LIMIT 20
"""


# --------------------------------------------------------------------------- stored daily table
def daily_revenue_metrics(orders: DataFrame, refreshed_at) -> DataFrame:
    """The stored daily table: exact decimal revenue and all rows per order date."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("aggregation_date"))
            .agg(F.sum(F.col("order_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("metric_value"),
                 F.count(F.lit(1)).alias("row_count"))
            .select("aggregation_date", F.lit("total_revenue").alias("metric_name"), "metric_value",
                    "row_count", _ts(refreshed_at).alias("updated_at")))


DATA_LAYER_REFRESH_SQL = """
SELECT CAST(order_date AS DATE) AS aggregation_date, 'total_revenue' AS metric_name,
       CAST(sum(CAST(order_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS metric_value, count(*) AS row_count,
       TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
"""


def summary_table_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("metric_name").agg(
        F.sum("metric_value").cast("decimal(28,2)").alias("total_value"),
        F.sum("row_count").alias("total_rows"))


SUMMARY_TABLE_TOTALS_SQL = """
SELECT 'total_revenue' AS metric_name,
       CAST(sum(CAST(order_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_value, count(*) AS total_rows
FROM order_headers WHERE order_date IS NOT NULL
"""


def register_views(spark: SparkSession, accounts: DataFrame, orders: DataFrame, lines: DataFrame,
                   products: DataFrame, as_of=None) -> None:
    """Register the reporting views as temporary views of the session."""
    vw_active_customers(accounts, orders, as_of).createOrReplaceTempView("vw_active_customers")
    vw_product_performance(products, lines, orders).createOrReplaceTempView("vw_product_performance")


def data_layer_refresh(spark: SparkSession, accounts: DataFrame, orders: DataFrame, lines: DataFrame,
                       products: DataFrame, refreshed_at, table_path: str) -> DataFrame:
    """Register the views and rebuild the stored daily table in full; returns the stored table."""
    register_views(spark, accounts, orders, lines, products)
    publish(daily_revenue_metrics(orders, refreshed_at), table_path)
    return read_version(spark, table_path)


# --------------------------------------------------------------------------- login activity and churn
def active_logins(logins: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """One row: distinct users with a login on or after ``as_of - days`` (and not after ``as_of``)."""
    as_of = resolve_as_of(logins, "login_at", as_of)
    end = _ts(as_of)
    return logins.where((F.col("login_at") >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("login_at") <= end)
                        ).agg(F.countDistinct("user_id").alias("active_users")).select(
        end.alias("as_of"), "active_users")


ACTIVE_LOGINS_SQL = """
SELECT (SELECT max(login_at) FROM logins) AS as_of, count(DISTINCT user_id) AS active_users FROM logins
WHERE login_at >= (SELECT max(login_at) FROM logins) - INTERVAL 30 DAY AND login_at <= (SELECT max(login_at) FROM logins)
"""


def calendar_month_churn(orders: DataFrame, as_of=None) -> DataFrame:
    """Customers with a positive order last calendar month and no order of any amount this month.

    Month bounds are half-open ranges on the bare order_date column, so the
    filters prune row groups by their statistics.
    """
    as_of = resolve_as_of(orders, "order_date", as_of)
    month = F.trunc(F.to_date(_ts(as_of)), "month")
    prev = orders.where(F.col("customer_id").isNotNull() & (F.col("order_amount") > 0)
                        & (F.col("order_date") >= F.add_months(month, -1).cast("timestamp_ntz"))
                        & (F.col("order_date") < month.cast("timestamp_ntz"))).select("customer_id").distinct()
    this = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") >= month.cast("timestamp_ntz"))
                        & (F.col("order_date") < F.add_months(month, 1).cast("timestamp_ntz"))).select("customer_id")
    return prev.join(this.distinct(), "customer_id", "left_anti")


CALENDAR_MONTH_CHURN_SQL = """
WITH a AS (SELECT date_trunc('month', max(order_date)) AS m FROM order_headers)
SELECT DISTINCT customer_id FROM order_headers, a WHERE customer_id IS NOT NULL AND order_amount > 0
  AND order_date >= m - INTERVAL 1 MONTH AND order_date < m
EXCEPT
SELECT DISTINCT customer_id FROM order_headers, a WHERE order_date >= m AND order_date < m + INTERVAL 1 MONTH
"""


def run_active_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_logins(Tables(spark, tables_dir).logins)


def run_calendar_month_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_month_churn(Tables(spark, tables_dir).order_headers)


# --------------------------------------------------------------------------- table bindings
DEFAULT_REFRESH_TIME = dt.datetime(2025, 1, 1)


def run_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_revenue(Tables(spark, tables_dir).order_headers)


def run_high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_value_customers(Tables(spark, tables_dir).order_headers)


def run_qualified_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return qualified_segments(t.order_headers, t.accounts)


def run_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue_share(t.order_headers, t.accounts)


def run_segment_industry_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return segment_industry_ranking(t.order_headers, t.accounts)


def run_segment_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return segment_month_activity(t.order_headers, t.accounts)


def run_segment_transaction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_transaction_metrics(Tables(spark, tables_dir).purchases)


def run_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_active_users(t.order_headers, t.accounts)


def run_monthly_segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_segment_revenue(t.order_headers, t.accounts)


def run_daily_signup_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_signup_conversion(Tables(spark, tables_dir).signups)


def run_metric_assertions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    as_of = max(resolve_as_of(t.order_headers, "order_date"), resolve_as_of(t.signups, "created_at"))
    return metric_assertions(monthly_active_users(t.order_headers, t.accounts, as_of=as_of),
                             monthly_segment_revenue(t.order_headers, t.accounts, as_of=as_of),
                             daily_signup_conversion(t.signups, as_of=as_of))


def run_vw_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vw_active_customers(t.accounts, t.order_headers)


def run_active_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return active_segment_summary(vw_active_customers(t.accounts, t.order_headers))


def run_top_customers_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_customers(t.order_headers, t.accounts)


def run_vw_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vw_product_performance(t.products, t.order_lines, t.order_headers)


def run_data_layer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return data_layer_refresh(spark, t.accounts, t.order_headers, t.order_lines, t.products,
                              DEFAULT_REFRESH_TIME, scratch_path(spark, "agg_daily_metrics"))


def run_summary_table_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_table_totals(run_data_layer_refresh(spark, tables_dir))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_products(vw_product_performance(t.products, t.order_lines, t.order_headers))
