"""Sales by month, product category and customer state with every subtotal, for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir
from ledgerline.sources.tables import Sources

LEVELS = ["month", "category_name", "customer_state"]


def sales_cube(items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per level and combination of values; null is a value like others.

    Lines are summed per order and category first. An order has one month and one state, so
    orders can then be added up: each counts once per category, and one of its rows stands
    for it where categories don't matter. Only the finest level, a small table, is expanded
    into all subtotals.
    """
    lines = (items.distinct().select("order_id", "product_id", "price", "freight_value")
             .join(products.select("product_id", "category_name"), "product_id", "left")
             .groupBy("order_id", "category_name")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("gmv"), F.sum("freight_value").alias("freight")))
    one_of_order = F.row_number().over(Window.partitionBy("order_id").orderBy("category_name")) == 1
    place = (orders.select("order_id", "customer_id", F.trunc("purchase_ts", "month").alias("month"))
             .join(customers.select("customer_id", F.col("state").alias("customer_state")), "customer_id", "left"))
    finest = (lines.withColumn("one", one_of_order.cast("long")).join(place, "order_id", "left").groupBy(*LEVELS)
              .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("per_category"), F.sum("one").alias("per_order"),
                   F.sum("gmv").alias("gmv"), F.sum("freight").alias("freight")))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in LEVELS])
    orders_here = F.when(F.grouping("category_name") == 0, F.sum("per_category")).otherwise(F.sum("per_order"))
    cube = finest.cube(*LEVELS).agg(
        level.alias("level"), F.sum("lines").alias("lines"), orders_here.alias("orders"),
        F.round(F.coalesce(F.sum("gmv"), F.lit(0.0)), 2).alias("gmv"),
        F.round(F.coalesce(F.sum("freight"), F.lit(0.0)), 2).alias("freight"))
    named = F.when(F.col("level") == "", "total").otherwise(F.col("level"))
    return cube.select(named.alias("level"), *LEVELS, "lines", "orders", "gmv", "freight")


def sales_cube_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the cube as Parquet, where BI tools can read it, and return it as written."""
    src = Sources(spark, base)
    cube = sales_cube(src.shop_order_items, src.shop_orders, src.shop_products, src.shop_customers)
    folder = work_dir(spark, "sales_cube")
    cube.write.parquet(folder)
    return spark.read.parquet(folder)


SALES_CUBE_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month, p.category_name, c.state AS customer_state,
         i.order_id, i.price, i.freight_value
  FROM (SELECT DISTINCT * FROM shop_order_items) i LEFT JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN shop_products p ON p.product_id = i.product_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id)
SELECT COALESCE(NULLIF(concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END,
                                 CASE WHEN GROUPING(category_name) = 0 THEN 'category_name' END,
                                 CASE WHEN GROUPING(customer_state) = 0 THEN 'customer_state' END), ''), 'total') AS level,
       month, category_name, customer_state, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       ROUND(COALESCE(SUM(price), 0), 2) AS gmv, ROUND(COALESCE(SUM(freight_value), 0), 2) AS freight
FROM l GROUP BY CUBE (month, category_name, customer_state)
"""
