"""Why the value of all order lines differs from the money received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import reuse, work_dir
from ledgerline.sources.tables import Sources


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """(order_id, price, freight, paid): sums per order; price and freight are null for orders
    without lines, paid for those without payments. Repeated rows count once."""
    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0.0))

    lines = items.distinct().groupBy("order_id").agg(total("price").alias("price"),
                                                     total("freight_value").alias("freight"))
    paid = payments.distinct().groupBy("order_id").agg(total("payment_value").alias("paid"))
    return lines.join(paid, "order_id", "full")


def payment_differences(balances: DataFrame) -> DataFrame:
    """Orders whose payments don't match their lines, to the cent."""
    difference = F.round(F.col("paid") - F.col("price") - F.col("freight"), 2)
    return balances.withColumn("difference", difference).where("difference <> 0")


def revenue_bridge(balances: DataFrame) -> DataFrame:
    """Six steps from gross merchandise value to revenue, all from one pass over the orders."""
    lines, paid = F.col("price").isNotNull(), F.col("paid").isNotNull()
    difference = F.col("paid") - F.col("price") - F.col("freight")
    always = F.lit(True)
    steps = [
        ("gmv", lines, F.col("price"), always),
        ("unpaid_orders", lines & ~paid, -F.col("price"), always),
        ("freight", lines & paid, F.col("freight"), always),
        ("orders_without_lines", paid & ~lines, F.col("paid"), always),
        ("payment_difference", lines & paid, difference, F.round(difference, 2) != 0),
        ("canonical_revenue", paid, F.col("paid"), always),
    ]
    sums = balances.agg(*[F.struct(
        F.lit(number).alias("step_no"), F.lit(step).alias("step"),
        # Adding 0.0 turns a rounded -0.0 into 0.0.
        (F.round(F.coalesce(F.sum(F.when(rows, amount)), F.lit(0.0)), 2) + F.lit(0.0)).alias("amount"),
        F.count_if(rows & counted).alias("orders")).alias(step)
        for number, (step, rows, amount, counted) in enumerate(steps, start=1)])
    return sums.select(F.inline(F.array(*[step for step, _, _, _ in steps])))


def revenue_bridge_job(spark: SparkSession, base: str) -> DataFrame:
    """The six steps; orders whose payments don't match are written to a table of their own."""
    src = Sources(spark, base)
    balances = reuse(order_balances(src.shop_order_items, src.shop_payments))
    payment_differences(balances).write.parquet(work_dir(spark, "payment_differences"))
    return revenue_bridge(balances)


REVENUE_BRIDGE_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items), p AS (SELECT DISTINCT * FROM shop_payments),
li AS (SELECT i.*, order_id IN (SELECT order_id FROM p) AS has_pay FROM i),
pa AS (SELECT p.*, order_id IN (SELECT order_id FROM i) AS has_lines FROM p),
d AS (SELECT order_id, SUM(v) AS diff FROM (
        SELECT order_id, payment_value AS v FROM pa WHERE has_lines
        UNION ALL SELECT order_id, -COALESCE(price, 0) - COALESCE(freight_value, 0) FROM li WHERE has_pay) GROUP BY 1)
SELECT 1 AS step_no, 'gmv' AS step, ROUND(COALESCE(SUM(price), 0), 2) AS amount, COUNT(DISTINCT order_id) AS orders FROM li
UNION ALL SELECT 2, 'unpaid_orders', ROUND(COALESCE(-SUM(price), 0), 2), COUNT(DISTINCT order_id) FROM li WHERE NOT has_pay
UNION ALL SELECT 3, 'freight', ROUND(COALESCE(SUM(freight_value), 0), 2), COUNT(DISTINCT order_id) FROM li WHERE has_pay
UNION ALL SELECT 4, 'orders_without_lines', ROUND(COALESCE(SUM(payment_value), 0), 2), COUNT(DISTINCT order_id)
  FROM pa WHERE NOT has_lines
UNION ALL SELECT 5, 'payment_difference', ROUND(COALESCE(SUM(diff), 0), 2), COUNT(*) FILTER (WHERE ROUND(diff, 2) <> 0) FROM d
UNION ALL SELECT 6, 'canonical_revenue', ROUND(COALESCE(SUM(payment_value), 0), 2), COUNT(DISTINCT order_id) FROM pa
"""
