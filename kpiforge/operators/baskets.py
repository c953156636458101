"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import scratch_path
from kpiforge.sources.tables import read_table


def bought_together(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """For each product, the `top_n` others most often in the same order, with confidence and lift.

    Lines count if they name a product and a positive quantity; an order holds a product once. Each pair of an
    order is formed once, lower id first, and summed up before it is shuffled. Ties go to the smaller partner id.
    """
    path = scratch_path(lines.sparkSession, "baskets")
    lines.where("quantity > 0").select("order_id", "product_id").dropna().distinct().write.parquet(path)
    held = lines.sparkSession.read.parquet(path)
    other = held.select("order_id", F.col("product_id").alias("partner_id"))
    pairs = held.join(other, "order_id").where("product_id < partner_id").groupBy("product_id", "partner_id").agg(
        F.count(F.lit(1)).alias("orders_together"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("product_id").alias("a"), F.col("partner_id").alias("b")),
                                          F.struct(F.col("partner_id").alias("a"), F.col("product_id").alias("b")))).alias("p"), "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    top = both.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("partner_id"), "orders_together").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.countDistinct("order_id").alias("total"))
    partners = orders.select(F.col("product_id").alias("partner_id"), F.col("orders").alias("partner_orders"))
    confidence = F.col("orders_together") / F.col("orders")
    return top.join(orders, "product_id").join(partners, "partner_id").crossJoin(F.broadcast(total)).select(
        "product_id", "rank", "partner_id", "orders_together", confidence.alias("confidence"),
        (F.col("orders_together") * F.col("total") / (F.col("orders") * F.col("partner_orders"))).alias("lift"))


def run_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(read_table(spark, tables_dir, "order_lines"))


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY 1),
t AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS together FROM h a JOIN h b USING (order_id)
      WHERE a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id) AS rank FROM t)
SELECT r.product_id, rank, partner_id, together, together / a.orders,
       together / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM h))
FROM r JOIN n a USING (product_id) JOIN n b ON b.product_id = partner_id WHERE rank <= 5
"""
