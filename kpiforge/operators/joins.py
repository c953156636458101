"""Join validation and multi-table joins between the CRM and the order system.

Row counts of joins are derived from per-key counts (rows of a left join =
sum over keys of left_rows * max(right_rows, 1)), so the audit never
materialises a fan-out join just to count it, and a hot key costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.split_join import split_join
from kpiforge.operators.sql_metrics import _ts
from kpiforge.sources.tables import Tables


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null key value."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def join_audit(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Row counts of inner, left and full joins and the unmatched rows of each side.

    One row with one column per figure.  Null keys never match.
    """
    lk = key_counts(left, key, "_l")
    rk = key_counts(right, key, "_r")
    both = lk.join(rk, key, "full")
    per_key = both.agg(
        F.sum(F.coalesce("_l", F.lit(0)) * F.greatest(F.coalesce("_r", F.lit(0)), F.lit(1))
              * F.col("_l").isNotNull().cast("long")).alias("_left_join_matched"),
        F.sum(F.coalesce(F.col("_l") * F.col("_r"), F.lit(0))).alias("inner_rows"),
        F.sum(F.when(F.col("_r").isNull(), F.col("_l"))).alias("_unmatched_left_keyed"),
        F.sum(F.when(F.col("_l").isNull(), F.col("_r"))).alias("_orphan_keyed"),
        F.max("_r").alias("max_orders_per_key"),
        F.count("_l").alias("left_distinct_keys"),
        F.count("_r").alias("right_distinct_keys"))
    sides = left.agg(F.count(F.lit(1)).alias("left_rows"),
                     F.count_if(F.col(key).isNull()).alias("_left_null")).crossJoin(
        right.agg(F.count(F.lit(1)).alias("right_rows"),
                  F.count_if(F.col(key).isNull()).alias("_right_null")))
    out = sides.crossJoin(per_key)
    z = F.lit(0)
    return out.select(
        "left_rows", "right_rows",
        (F.coalesce("_left_join_matched", z) + F.col("_left_null")).alias("left_join_rows"),
        F.coalesce("inner_rows", z).alias("inner_rows"),
        (F.coalesce("_unmatched_left_keyed", z) + F.col("_left_null")).alias("unmatched_left"),
        (F.coalesce("_orphan_keyed", z) + F.col("_right_null")).alias("orphan_right"),
        "max_orders_per_key", "left_distinct_keys", "right_distinct_keys")


def join_validation_report(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Long-form (metric, value) report of :func:`join_audit` with derived ratios."""
    a = join_audit(left, right, key)
    a = (a.withColumn("row_change", F.col("left_join_rows") - F.col("left_rows"))
         .withColumn("row_change_pct", F.round(F.try_divide(F.col("row_change") * 100.0, F.col("left_rows")), 2))
         .withColumn("rows_per_left_row", F.round(F.try_divide(F.col("left_join_rows").cast("double"), F.col("left_rows")), 4))
         .withColumn("unmatched_left_pct", F.round(F.try_divide(F.col("unmatched_left") * 100.0, F.col("left_rows")), 2))
         .withColumn("orphan_right_pct", F.round(F.try_divide(F.col("orphan_right") * 100.0, F.col("right_rows")), 2))
         .withColumn("full_rows", F.col("left_join_rows") + F.col("orphan_right")))
    metrics = ["left_rows", "right_rows", "left_join_rows", "row_change", "row_change_pct", "rows_per_left_row",
               "max_orders_per_key", "unmatched_left", "unmatched_left_pct", "orphan_right", "orphan_right_pct",
               "inner_rows", "full_rows", "left_distinct_keys", "right_distinct_keys"]
    a = a.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    return a.unpivot([], metrics, "metric", "value")


JOIN_VALIDATION_JOB_SQL = """
WITH l AS (SELECT customer_id, count(*) AS n FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT customer_id, count(*) AS n FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1),
lr AS (SELECT count(*) AS left_rows, count(*) FILTER (WHERE customer_id IS NULL) AS lnull FROM accounts),
rr AS (SELECT count(*) AS right_rows, count(*) FILTER (WHERE customer_id IS NULL) AS rnull FROM order_headers),
k AS (
  SELECT coalesce(sum(CASE WHEN l.n IS NOT NULL THEN l.n * greatest(coalesce(r.n, 0), 1) END), 0) AS ljm,
         coalesce(sum(l.n * r.n), 0) AS inner_rows,
         coalesce(sum(CASE WHEN r.n IS NULL THEN l.n END), 0) AS ul,
         coalesce(sum(CASE WHEN l.n IS NULL THEN r.n END), 0) AS orr,
         max(r.n) AS max_orders_per_key, count(l.n) AS left_distinct_keys, count(r.n) AS right_distinct_keys
  FROM l FULL JOIN r ON l.customer_id = r.customer_id),
m AS (
  SELECT left_rows, right_rows, ljm + lnull AS left_join_rows, inner_rows, ul + lnull AS unmatched_left,
         orr + rnull AS orphan_right, max_orders_per_key, left_distinct_keys, right_distinct_keys
  FROM lr, rr, k)
SELECT * FROM (
  SELECT 'left_rows' AS metric, CAST(left_rows AS DOUBLE) AS value FROM m UNION ALL
  SELECT 'right_rows', right_rows FROM m UNION ALL
  SELECT 'left_join_rows', left_join_rows FROM m UNION ALL
  SELECT 'row_change', left_join_rows - left_rows FROM m UNION ALL
  SELECT 'row_change_pct', round(100.0 * (left_join_rows - left_rows) / left_rows, 2) FROM m UNION ALL
  SELECT 'rows_per_left_row', round(left_join_rows / left_rows, 4) FROM m UNION ALL
  SELECT 'max_orders_per_key', max_orders_per_key FROM m UNION ALL
  SELECT 'unmatched_left', unmatched_left FROM m UNION ALL
  SELECT 'unmatched_left_pct', round(100.0 * unmatched_left / left_rows, 2) FROM m UNION ALL
  SELECT 'orphan_right', orphan_right FROM m UNION ALL
  SELECT 'orphan_right_pct', round(100.0 * orphan_right / right_rows, 2) FROM m UNION ALL
  SELECT 'inner_rows', inner_rows FROM m UNION ALL
  SELECT 'full_rows', left_join_rows + orphan_right FROM m UNION ALL
  SELECT 'left_distinct_keys', left_distinct_keys FROM m UNION ALL
  SELECT 'right_distinct_keys', right_distinct_keys FROM m)
"""


def unmatched_left(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left rows without a matching right row (null keys never match)."""
    return left.join(right.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def orphan_right(left: DataFrame, right: DataFrame, key: str = "customer_id") -> DataFrame:
    """Right rows whose key matches no left row, null keys included."""
    return right.join(left.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def key_cardinality(accounts: DataFrame, orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows and distinct keys of both inputs and of their left join."""
    a = join_audit(accounts, orders, key)
    acc = accounts.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"))
    ords = orders.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"))
    lj = a.crossJoin(acc.select(F.col("distinct_keys").alias("_dk"))).select(
        F.col("left_join_rows").alias("rows"), F.col("_dk").alias("distinct_keys"))
    return (acc.select(F.lit("accounts").alias("source"), "rows", "distinct_keys")
            .unionByName(ords.select(F.lit("order_headers").alias("source"), "rows", "distinct_keys"))
            .unionByName(lj.select(F.lit("left_join").alias("source"), "rows", "distinct_keys")))


KEY_CARDINALITY_SQL = """
SELECT 'accounts' AS source, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys FROM accounts
UNION ALL
SELECT 'order_headers', count(*), count(DISTINCT customer_id) FROM order_headers
UNION ALL
SELECT 'left_join', count(*), count(DISTINCT a.customer_id)
FROM accounts a LEFT JOIN order_headers o ON a.customer_id = o.customer_id
"""


def customer_order_totals(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every CRM customer with distinct orders and total spend, zero when none."""
    per_customer = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.countDistinct("order_id").alias("_orders"), F.sum("order_amount").alias("_spent")))
    ids = accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (ids.join(per_customer, "customer_id", "left")
            .select("customer_id", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("_spent", F.lit(0.0)).alias("total_spent"))
            .orderBy(F.col("total_spent").desc_nulls_last(), "customer_id"))


CUSTOMER_ORDER_TOTALS_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM accounts WHERE customer_id IS NOT NULL),
o AS (SELECT customer_id, count(DISTINCT order_id) AS n, sum(order_amount) AS s FROM order_headers GROUP BY 1)
SELECT ids.customer_id, coalesce(o.n, 0) AS orders, coalesce(o.s, 0.0) AS total_spent
FROM ids LEFT JOIN o USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id
"""


def multi_table_lines(accounts: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                      segment: str = "Enterprise") -> DataFrame:
    """Lines of one segment's customers with order and product detail; every match multiplies.

    Orders of customers who place very many of them are joined without a shuffle.
    """
    acc = accounts.where(F.col("customer_type") == F.lit(segment)).select("customer_id")
    o = orders.select("customer_id", "order_id")
    ln = lines.select("order_id", "line_id", "product_id", "quantity", "unit_price")
    p = products.select("product_id", "product_name")
    joined = split_join(o, acc, "customer_id", "right").join(ln, "order_id", "left").join(p, "product_id", "left")
    return joined.select("customer_id", "order_id", "line_id", "product_name", "quantity", "unit_price",
                         (F.col("quantity") * F.col("unit_price")).alias("line_total"))


MULTI_TABLE_LINES_SQL = """
SELECT a.customer_id, o.order_id, l.line_id, p.product_name, l.quantity, l.unit_price,
       l.quantity * l.unit_price AS line_total
FROM accounts a
LEFT JOIN order_headers o ON a.customer_id = o.customer_id
LEFT JOIN order_lines l ON o.order_id = l.order_id
LEFT JOIN products p ON l.product_id = p.product_id
WHERE a.customer_type = 'Enterprise'
"""


def join_fanout_check(accounts: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                      segment: str = "Enterprise", tolerance: float = 0.01) -> DataFrame:
    """Compare the joined line total with the source line total of the same orders."""
    joined = multi_table_lines(accounts, orders, lines, products, segment)
    order_ids = joined.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    source = (lines.join(order_ids, "order_id", "left_semi")
              .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("source_total")))
    joined_total = joined.agg(F.sum("line_total").alias("joined_total"))
    return source.crossJoin(joined_total).withColumn(
        "passed", F.coalesce(F.abs(F.col("joined_total") - F.col("source_total")) <= tolerance, F.lit(False)))


JOIN_FANOUT_CHECK_SQL = f"""
WITH j AS ({MULTI_TABLE_LINES_SQL}),
s AS (SELECT sum(quantity * unit_price) AS source_total FROM order_lines
      WHERE order_id IN (SELECT order_id FROM j WHERE order_id IS NOT NULL)),
t AS (SELECT sum(line_total) AS joined_total FROM j)
SELECT source_total, joined_total, coalesce(abs(joined_total - source_total) <= 0.01, false) AS passed FROM s, t
"""


def enriched_transactions(orders: DataFrame, accounts: DataFrame, start="2024-01-01", end="2024-12-31",
                          limit: int = 1000) -> DataFrame:
    """Seven named columns of orders joined to customers in a date range, newest first.

    The first ``limit`` joined rows come from the first ``limit`` matching
    order rows, so only those (a proven bound) are joined to the CRM.
    """
    end_ts = F.date_add(F.to_date(F.lit(str(end))), 1).cast("timestamp_ntz")
    rows = orders.where((F.col("order_date") >= _ts(start)) & (F.col("order_date") < end_ts)).select(
        "order_id", "customer_id", "order_date", "order_amount", "order_status")
    ids = accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    matched = rows.join(ids, "customer_id", "left_semi")
    head = matched.orderBy(F.col("order_date").desc(), F.col("order_id")).limit(limit)
    acc = accounts.select("customer_id", "customer_name", "customer_type", "updated_at")
    joined = acc.join(F.broadcast(head), "customer_id")
    return (joined.orderBy(F.col("order_date").desc(), F.col("order_id"), F.col("updated_at").desc())
            .limit(limit)
            .select("order_id", "customer_id", "order_date", "order_amount", "order_status",
                    "customer_name", "customer_type"))


def high_value_transactions(orders: DataFrame, accounts: DataFrame, lines: DataFrame, products: DataFrame,
                            start="2024-01-01", min_amount: float = 100.0, country: str = "USA",
                            limit: int = 5000) -> DataFrame:
    """Large orders since a date from one country's customers, with product detail.

    Every order that has a customer and a line with a product gives at least one row, so the first ``limit``
    rows come from the first ``limit`` such orders. Only these are joined to the detail.
    """
    o = orders.where((F.col("order_date") >= _ts(start)) & (F.col("order_amount") > min_amount)).select(
        "order_id", "customer_id", "order_amount")
    a = accounts.where(F.col("country") == F.lit(country)).select("customer_id")
    ln = lines.select("order_id", "line_id", "product_id")
    p = products.select("product_id", "product_name", "category")
    sold = ln.join(p.select("product_id"), "product_id", "left_semi").select("order_id")
    complete = o.join(a, "customer_id", "left_semi").join(sold, "order_id", "left_semi")
    head = complete.orderBy(F.col("order_amount").desc(), "order_id").limit(limit)
    joined = ln.join(F.broadcast(head), "order_id").join(a, "customer_id").join(p, "product_id")
    return (joined.orderBy(F.col("order_amount").desc(), "order_id", "line_id").limit(limit)
            .select("order_id", "customer_id", "order_amount", "line_id", "product_name", "category"))


# --------------------------------------------------------------------------- table bindings
def run_join_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return join_validation_report(t.accounts, t.order_headers)


def run_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return key_cardinality(t.accounts, t.order_headers)


def run_customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_order_totals(t.accounts, t.order_headers)


def run_multi_table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return multi_table_lines(t.accounts, t.order_headers, t.order_lines, t.products)


def run_join_fanout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return join_fanout_check(t.accounts, t.order_headers, t.order_lines, t.products)


def run_enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enriched_transactions(t.order_headers, t.accounts)


def run_high_value_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return high_value_transactions(t.order_headers, t.accounts, t.order_lines, t.products)
