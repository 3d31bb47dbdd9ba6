"""Web shop revenue credited to the traffic sources of all visits that led to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_text
from ledgerline.sources.tables import Sources


def numbered_journeys(sessions: DataFrame) -> DataFrame:
    """Sessions with ``journey``, the number of orders the user placed in earlier sessions.

    ``sessions``: user_id, created_at, website_session_id, ordered. Orders are counted within a
    user's day and the totals of earlier days added, so a user with very many sessions is
    spread over as many tasks as there are days.
    """
    sessions = sessions.withColumn("day", F.to_date("created_at"))
    within = (Window.partitionBy("user_id", "day").orderBy("created_at", "website_session_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    orders = F.sum(F.col("ordered").cast("long"))
    days = (sessions.groupBy("user_id", "day").agg(orders.alias("orders"))
            .select("user_id", "day", F.coalesce(F.sum("orders").over(earlier), F.lit(0)).alias("before")))
    return (sessions.withColumn("today", F.coalesce(orders.over(within), F.lit(0))).join(days, ["user_id", "day"])
            .withColumn("journey", F.col("before") + F.col("today")).drop("day", "today", "before"))


def channel_attribution(sessions: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Journeys and revenue by first touch, last touch and equal shares, per traffic source.

    A journey is all of a user's sessions after the previous order up to the next. Its sessions are
    summed up per source before anything else, so that a long journey is never held in one task.
    """
    paid = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    revenue = (orders.where(F.col("website_session_id").isNotNull()).select("order_id", "website_session_id")
               .join(paid, "order_id", "left").groupBy("website_session_id")
               .agg(F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue")))
    visits = (sessions.select("website_session_id", "user_id", "created_at", norm_text(F.col("utm_source")).alias("utm_source"))
              .join(revenue, "website_session_id", "left").withColumn("ordered", F.col("revenue").isNotNull()))
    at = F.struct("created_at", "website_session_id")
    touched = numbered_journeys(visits).groupBy("user_id", "journey", "utm_source").agg(
        F.count(F.lit(1)).alias("visits"), F.min(at).alias("first"), F.max(at).alias("last"),
        F.sum("revenue").alias("revenue"))
    journey = Window.partitionBy("user_id", "journey")
    # Null for sessions after a user's last order, which belong to no journey.
    whole = F.sum("revenue").over(journey)
    shares = touched.select(
        "utm_source", whole.alias("whole"), (F.col("visits") / F.sum("visits").over(journey)).alias("share"),
        (F.col("first") == F.min("first").over(journey)).alias("is_first"),
        (F.col("last") == F.max("last").over(journey)).alias("is_last"))

    def credited(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0.0))

    return shares.groupBy("utm_source").agg(
        F.count("whole").alias("journeys"),
        credited(F.when(F.col("is_first"), F.col("whole"))).alias("first_touch_revenue"),
        credited(F.when(F.col("is_last"), F.col("whole"))).alias("last_touch_revenue"),
        credited(F.col("whole") * F.col("share")).alias("linear_revenue"))


def channel_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    return channel_attribution(src.web_sessions, src.shop_orders, src.shop_payments)


CHANNEL_ATTRIBUTION_SQL = """
WITH r AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1),
o AS (SELECT website_session_id, COALESCE(SUM(paid), 0) AS revenue FROM shop_orders LEFT JOIN r USING (order_id)
      WHERE website_session_id IS NOT NULL GROUP BY 1),
s AS (SELECT w.website_session_id AS id, w.user_id, w.created_at, lower(trim(w.utm_source)) AS utm_source, o.revenue
      FROM web_sessions w LEFT JOIN o ON o.website_session_id = w.website_session_id),
j AS (SELECT *, COUNT(revenue) OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC
                                     ROWS UNBOUNDED PRECEDING) AS back FROM s),
t AS (SELECT *, SUM(revenue) OVER w AS whole, COUNT(*) OVER w AS n,
             ROW_NUMBER() OVER (PARTITION BY user_id, back ORDER BY created_at, id) AS place
      FROM j WINDOW w AS (PARTITION BY user_id, back)),
u AS (SELECT *, back > 0 AS led FROM t)
SELECT utm_source, COUNT(DISTINCT CASE WHEN led THEN user_id || ' ' || back END) AS journeys,
       COALESCE(SUM(whole) FILTER (WHERE led AND place = 1), 0) AS first_touch_revenue,
       COALESCE(SUM(whole) FILTER (WHERE led AND place = n), 0) AS last_touch_revenue,
       COALESCE(SUM(whole / n) FILTER (WHERE led), 0) AS linear_revenue
FROM u GROUP BY 1
"""
