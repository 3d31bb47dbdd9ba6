"""Month-by-month load of orders into the orders fact, merged by key and restartable.

Every calendar month of purchases is one batch. A batch is written to its own
folder of the fact's change log, then a marker records what the month held. A
restarted load skips months that still hold the same, and loads a month again
when orders came late or changed. The fact is the newest row per order_id across
the log (insert when new, replace when present); it is compacted into a plain
table at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_text
from ledgerline.session import path_exists, store_dir, work_dir, write_text
from ledgerline.sources.tables import read_table

FACT_COLUMNS = ["order_id", "customer_id", "website_session_id", "order_status", "purchase_ts",
                "approved_ts", "carrier_ts", "delivered_ts", "estimated_delivery"]


def month_batches(orders: DataFrame) -> dict[str, str]:
    """Calendar months with purchases, oldest first, each with a mark of what it holds."""
    held = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*FACT_COLUMNS))))
    months = (orders.where(F.col("purchase_ts").isNotNull())
              .groupBy(F.date_format(F.trunc("purchase_ts", "month"), "yyyy-MM").alias("m"))
              .agg(held.alias("held")).orderBy("m"))
    return {r["m"]: r["held"] for r in months.collect()}


def prepare(orders: DataFrame) -> DataFrame:
    return orders.select(*[norm_text(F.col(c)).alias(c) if c == "order_status" else F.col(c)
                           for c in FACT_COLUMNS])


def month_range(month: str) -> tuple[F.Column, F.Column]:
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    return start, start + F.expr("INTERVAL 1 MONTH")


def next_number(spark: SparkSession, state_dir: str) -> int:
    """Loads are numbered, so that the newest row of an order is known."""
    if not path_exists(spark, f"{state_dir}/log"):
        return 0
    return 1 + max(r["n"] for r in _log(spark, state_dir).select("n").distinct().collect())


def load_month(orders: DataFrame, month: str, state_dir: str, number: int | None = None) -> None:
    if number is None:
        number = next_number(orders.sparkSession, state_dir)
    # A range on the raw column is pushed to the Parquet scan (row-group skipping).
    start, end = month_range(month)
    batch = prepare(orders.where((F.col("purchase_ts") >= start) & (F.col("purchase_ts") < end)))
    batch.write.parquet(f"{state_dir}/log/batch={number}-{uuid.uuid4().hex[:8]}")


def incremental_load(spark: SparkSession, orders: DataFrame, state_dir: str,
                     stop_after: int | None = None) -> list[str]:
    """Load every month that is new or has changed; returns the months loaded by this call.

    ``stop_after`` ends the call after that many months (an interrupted run).
    """
    number = next_number(spark, state_dir)
    done = []
    for month, held in month_batches(orders).items():
        marker = f"{state_dir}/_done/{month}-{held}"
        if path_exists(spark, marker):
            continue
        if stop_after is not None and len(done) >= stop_after:
            break
        load_month(orders, month, state_dir, number + len(done))
        write_text(spark, marker, "")
        done.append(month)
    return done


def _log(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/log").withColumn("n", F.substring_index("batch", "-", 1).cast("long"))


def fact_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Newest row per order_id over the change log."""
    latest = _log(spark, state_dir).groupBy("order_id").agg(F.max_by(F.struct(*FACT_COLUMNS[1:]), "n").alias("r"))
    return latest.select("order_id", *[F.col(f"r.{c}").alias(c) for c in FACT_COLUMNS[1:]])


def orders_incremental_load_job(spark: SparkSession, base: str) -> DataFrame:
    state = store_dir(spark, "orders-load")
    orders = read_table(spark, base, "shop_orders")
    incremental_load(spark, orders, state)
    table = f"{work_dir(spark, 'orders')}/Fact_Orders"
    fact_orders(spark, state).write.parquet(table)
    return spark.read.parquet(table)


ORDERS_INCREMENTAL_LOAD_SQL = """
SELECT order_id, customer_id, website_session_id, lower(trim(order_status)) AS order_status,
       purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_delivery
FROM shop_orders WHERE purchase_ts IS NOT NULL
"""
