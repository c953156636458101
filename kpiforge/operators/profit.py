"""Profit of order lines: what they sold for against what they cost the seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.columns import nan_to_null
from kpiforge.sources.tables import Tables


def costed_lines(orders: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Lines with an order, a cost and no missing figure, each once, on their order's earliest date."""
    days = orders.groupBy("order_id").agg(F.to_date(F.min("order_date")).alias("day"))
    priced = lines.select("line_id", "order_id", "product_id", "quantity", nan_to_null(F.col("unit_price")).alias("unit_price"))
    spent = costs.select("line_id", nan_to_null(F.col("unit_cost")).alias("unit_cost"))
    return priced.dropna(subset=["quantity", "unit_price"]).join(spent.dropna(), "line_id").join(days, "order_id")


def margin(profit: Column, revenue: Column) -> Column:
    """Profit in per cent of revenue, null without revenue."""
    return F.round(F.when(revenue != 0, 100 * profit / revenue), 1)


def daily_profit(orders: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost, profit, orders and margin per day."""
    sums = costed_lines(orders, lines, costs).groupBy("day").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"), F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
        F.countDistinct("order_id").alias("orders"))
    rounded = sums.select("day", F.round("revenue", 2).alias("revenue"), F.round("cost", 2).alias("cost"),
                          F.round(F.col("revenue") - F.col("cost"), 2).alias("profit"), "orders")
    return rounded.withColumn("margin_pct", margin(F.col("profit"), F.col("revenue")))


DAILY_PROFIT_SQL = """
WITH d AS (SELECT order_id, CAST(min(order_date) AS DATE) AS day FROM order_headers GROUP BY order_id),
l AS (SELECT day, l.order_id, quantity * unit_price AS r, quantity * unit_cost AS c
      FROM order_lines l JOIN line_costs USING (line_id) JOIN d ON d.order_id = l.order_id
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price) AND unit_cost IS NOT NULL AND NOT isnan(unit_cost)),
s AS (SELECT day, round(sum(r), 2) AS revenue, round(sum(c), 2) AS cost, round(sum(r) - sum(c), 2) AS profit,
             count(DISTINCT order_id) AS orders FROM l GROUP BY day)
SELECT *, CASE WHEN revenue <> 0 THEN round(100 * profit / revenue, 1) END AS margin_pct FROM s
"""


def product_line_profit(orders: DataFrame, lines: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit, orders and margin per quarter and product category; lines without one share a null."""
    kinds = products.select("product_id", F.col("category").alias("product_line"))
    sums = costed_lines(orders, lines, costs).join(kinds, "product_id", "left").groupBy(
        F.trunc("day", "quarter").alias("quarter"), "product_line").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum(F.col("quantity") * (F.col("unit_price") - F.col("unit_cost"))).alias("profit"), F.countDistinct("order_id").alias("orders"))
    return sums.select("quarter", "product_line", F.round("revenue", 2).alias("revenue"), F.round("profit", 2).alias("profit"), "orders",
                       margin(F.col("profit"), F.col("revenue")).alias("margin_pct"))


def run_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_profit(t.order_headers, t.order_lines, t.line_costs)


def run_product_line_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_line_profit(t.order_headers, t.order_lines, t.line_costs, t.products)
