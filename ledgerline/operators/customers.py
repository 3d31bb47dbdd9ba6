"""What every person is worth: orders, revenue, refunds, reviews and the source that won them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_text
from ledgerline.sources.tables import Sources


def customer_value(customers: DataFrame, orders: DataFrame, payments: DataFrame, refunds: DataFrame,
                   reviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per person with an order.

    Payments, refunds and reviews are each summed per order before they meet, so several of
    one kind never multiply another. All of these steps share the partitioning by order.
    """
    person = customers.where(F.col("person_ref").isNotNull()).select("customer_id", "person_ref")
    paid = (payments.dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("order_id").agg(F.sum("payment_value").alias("paid")))
    refunded = (refunds.dropDuplicates(["refund_id"])
                .groupBy("order_id").agg(F.sum("refund_amount").alias("back")))
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"),
                                             F.count("review_score").alias("scores"))
    per_order = (orders.select("order_id", "customer_id", "purchase_ts", "website_session_id")
                 .join(paid, "order_id", "left").join(refunded, "order_id", "left").join(scores, "order_id", "left")
                 .join(person, "customer_id"))
    revenue, back = F.coalesce(F.sum("paid"), F.lit(0.0)), F.coalesce(F.sum("back"), F.lit(0.0))
    people = per_order.groupBy("person_ref").agg(
        F.count(F.lit(1)).alias("orders"), F.min("purchase_ts").alias("first_order_ts"),
        F.max("purchase_ts").alias("last_order_ts"), F.round(revenue, 2).alias("revenue"),
        F.round(back, 2).alias("refunded"), F.round(revenue - back, 2).alias("net_revenue"),
        F.try_divide(F.sum("score"), F.sum("scores")).alias("avg_review_score"),
        F.min_by("website_session_id", F.struct("purchase_ts", "order_id")).alias("website_session_id"))
    source = sessions.select("website_session_id", norm_text(F.col("utm_source")).alias("acquired_by"))
    return people.join(source, "website_session_id", "left").select(
        "person_ref", "orders", "first_order_ts", "last_order_ts", "revenue", "refunded", "net_revenue",
        "avg_review_score", "acquired_by")


def customer_value_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return customer_value(s.shop_customers, s.shop_orders, s.shop_payments, s.item_refunds, s.shop_reviews,
                          s.web_sessions)


CUSTOMER_VALUE_SQL = """
WITH o AS (SELECT c.person_ref, o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
p AS (SELECT o.person_ref, SUM(p.payment_value) AS v
      FROM (SELECT DISTINCT * FROM shop_payments) p JOIN o ON p.order_id = o.order_id GROUP BY 1),
r AS (SELECT o.person_ref, SUM(r.refund_amount) AS v
      FROM (SELECT DISTINCT * FROM item_refunds) r JOIN o ON r.order_id = o.order_id GROUP BY 1),
s AS (SELECT o.person_ref, AVG(s.review_score) AS v FROM shop_reviews s JOIN o ON s.order_id = o.order_id GROUP BY 1),
f AS (SELECT person_ref, website_session_id
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_ref ORDER BY purchase_ts, order_id) AS n FROM o) WHERE n = 1),
g AS (SELECT person_ref, COUNT(*) AS orders, MIN(purchase_ts) AS first_order_ts, MAX(purchase_ts) AS last_order_ts
      FROM o GROUP BY 1)
SELECT g.*, ROUND(COALESCE(p.v, 0), 2) AS revenue, ROUND(COALESCE(r.v, 0), 2) AS refunded,
       ROUND(COALESCE(p.v, 0) - COALESCE(r.v, 0), 2) AS net_revenue, s.v AS avg_review_score,
       lower(trim(w.utm_source)) AS acquired_by
FROM g LEFT JOIN p USING (person_ref) LEFT JOIN r USING (person_ref) LEFT JOIN s USING (person_ref)
LEFT JOIN f USING (person_ref) LEFT JOIN web_sessions w ON f.website_session_id = w.website_session_id
"""
