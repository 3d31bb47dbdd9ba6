"""Analytics sections of the KPI report.

Each function takes source DataFrames and returns one small result DataFrame.
Facts are de-duplicated first (exact repeated rows count once) and aggregated
before they meet another large table, so hot keys (a big seller, a crawler
session, a person with many orders) are combined map-side and never gather
their raw rows in one task. Windows only run over already-aggregated rows
(months, payment types, the ten top sellers) or over partitions bounded by the
calendar (months of one person).

Each ``*_job(spark, base)`` reads the source tables under ``base`` and runs one
section. The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.frames import combine_rows
from ledgerline.functions.text import norm_text
from ledgerline.operators.metric_spec import Band, MetricSpec, compute
from ledgerline.sources.tables import Sources


def _order_dates(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "purchase_ts")


def _revenue_per_order(payments: DataFrame) -> DataFrame:
    """Payment value per order over distinct payment rows."""
    return (payments.distinct()
            .groupBy("order_id")
            .agg(F.sum("payment_value").alias("order_revenue")))


# --------------------------------------------------------------------------- monthly trend

def monthly_revenue(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """(month, orders, revenue) with unrounded revenue, dated by the order's purchase."""
    pay = payments.distinct().select("order_id", "payment_value")
    dated = pay.join(_order_dates(orders), "order_id", "inner")
    return (dated.groupBy(F.trunc(F.col("purchase_ts"), "month").alias("month"))
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum("payment_value").alias("revenue_raw")))


def monthly_trend(payments: DataFrame, orders: DataFrame) -> DataFrame:
    m = monthly_revenue(payments, orders).where(F.col("month").isNotNull())
    # One row per month: the window runs over a calendar-bounded result.
    prev = F.lag("revenue_raw").over(Window.orderBy("month"))
    growth = F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        F.round((F.col("revenue_raw") - prev) / prev * 100, 2))
    return m.select("month", F.col("orders").cast("bigint").alias("orders"),
                    F.round("revenue_raw", 2).alias("revenue"),
                    growth.alias("mom_growth_pct"))


MONTHLY_TREND_SQL = """
WITH pay AS (SELECT DISTINCT * FROM shop_payments),
m AS (
  SELECT CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month,
         COUNT(DISTINCT p.order_id) AS orders, SUM(p.payment_value) AS rev
  FROM pay p JOIN shop_orders o ON p.order_id = o.order_id
  WHERE o.purchase_ts IS NOT NULL
  GROUP BY 1)
SELECT month, CAST(orders AS BIGINT) AS orders, ROUND(rev, 2) AS revenue,
       CASE WHEN LAG(rev) OVER (ORDER BY month) IS NULL
              OR LAG(rev) OVER (ORDER BY month) = 0 THEN NULL
            ELSE ROUND((rev - LAG(rev) OVER (ORDER BY month))
                       / LAG(rev) OVER (ORDER BY month) * 100, 2) END AS mom_growth_pct
FROM m
"""


def best_worst_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Highest and lowest revenue month; ties go to the earliest month."""
    t = monthly_trend(payments, orders)
    best = F.min(F.struct((-F.col("revenue")).alias("k"), F.col("month"), F.col("revenue")))
    worst = F.min(F.struct(F.col("revenue").alias("k"), F.col("month"), F.col("revenue")))
    agg = t.where(F.col("revenue").isNotNull()).agg(best.alias("b"), worst.alias("w"))
    return (agg.select(F.explode(F.array(
        F.struct(F.lit("best").alias("kind"), F.col("b.month").alias("month"),
                 F.col("b.revenue").alias("revenue")),
        F.struct(F.lit("worst").alias("kind"), F.col("w.month").alias("month"),
                 F.col("w.revenue").alias("revenue")))).alias("r"))
            .where(F.col("r.month").isNotNull())
            .select("r.*"))


BEST_WORST_MONTH_SQL = f"""
WITH t AS ({MONTHLY_TREND_SQL})
SELECT * FROM (
  SELECT 'best' AS kind, month, revenue FROM t ORDER BY revenue DESC, month LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'worst' AS kind, month, revenue FROM t ORDER BY revenue ASC, month LIMIT 1)
"""


def net_revenue(payments: DataFrame, refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue minus refunds per purchase month of the order.

    Payments and refunds are summed per order first, so the join to orders moves one
    row per order, and orders without any payment or refund never enter the join.
    """
    pay = payments.distinct().select("order_id", F.col("payment_value").alias("rev"),
                                     F.lit(None).cast("double").alias("ref"))
    ref = refunds.distinct().select("order_id", F.lit(None).cast("double").alias("rev"),
                                    F.col("refund_amount").alias("ref"))
    per_order = pay.unionByName(ref).groupBy("order_id").agg(F.sum("rev").alias("rev"),
                                                             F.sum("ref").alias("ref"))
    dated = per_order.join(_order_dates(orders), "order_id", "inner").where(F.col("purchase_ts").isNotNull())
    g = dated.groupBy(F.trunc(F.col("purchase_ts"), "month").alias("month")).agg(
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("r"), F.coalesce(F.sum("ref"), F.lit(0.0)).alias("f"))
    return g.select("month", F.round("r", 2).alias("revenue"), F.round("f", 2).alias("refunded"),
                    F.round(F.col("r") - F.col("f"), 2).alias("net_revenue"))


NET_REVENUE_SQL = """
WITH p AS (SELECT order_id, payment_value AS rev, NULL::DOUBLE AS ref FROM (SELECT DISTINCT * FROM shop_payments)
           UNION ALL
           SELECT order_id, NULL::DOUBLE, refund_amount FROM (SELECT DISTINCT * FROM item_refunds))
SELECT CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month,
       ROUND(COALESCE(SUM(p.rev), 0), 2) AS revenue, ROUND(COALESCE(SUM(p.ref), 0), 2) AS refunded,
       ROUND(COALESCE(SUM(p.rev), 0) - COALESCE(SUM(p.ref), 0), 2) AS net_revenue
FROM p JOIN shop_orders o ON p.order_id = o.order_id
WHERE o.purchase_ts IS NOT NULL
GROUP BY 1
"""


# --------------------------------------------------------------------------- payments

def payment_share(payments: DataFrame) -> DataFrame:
    p = payments.distinct().select(norm_text(F.col("payment_type")).alias("payment_type"),
                                   "payment_value")
    g = p.groupBy("payment_type").agg(F.count(F.lit(1)).alias("transactions"),
                                      F.sum("payment_value").alias("s"),
                                      F.avg("payment_value").alias("a"))
    total = F.sum("s").over(Window.partitionBy())  # over a handful of payment types
    return g.select("payment_type", "transactions",
                    F.round("s", 2).alias("total_revenue"),
                    F.round(F.try_divide(F.col("s") * 100, total), 2).alias("share_pct"),
                    F.round("a", 2).alias("avg_payment_value"))


PAYMENT_SHARE_SQL = """
WITH p AS (SELECT lower(trim(payment_type)) AS payment_type, payment_value
           FROM (SELECT DISTINCT * FROM shop_payments)),
g AS (SELECT payment_type, COUNT(*) AS transactions, SUM(payment_value) AS s,
             AVG(payment_value) AS a FROM p GROUP BY 1)
SELECT payment_type, transactions, ROUND(s, 2) AS total_revenue,
       ROUND(100 * s / SUM(s) OVER (), 2) AS share_pct, ROUND(a, 2) AS avg_payment_value
FROM g
"""


# --------------------------------------------------------------------------- sellers

def seller_revenue(items: DataFrame) -> DataFrame:
    """Orders and unrounded revenue per seller over distinct order lines."""
    return (items.distinct()
            .groupBy("seller_id")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum("price").alias("revenue_raw")))


def top_sellers(items: DataFrame, k: int = 10) -> DataFrame:
    s = seller_revenue(items)
    # Top-k is taken per partition and merged (TakeOrderedAndProject); only k rows
    # reach the ranking window.
    top = s.orderBy(F.col("revenue_raw").desc_nulls_last(), F.col("seller_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue_raw").desc_nulls_last(),
                                              F.col("seller_id").asc()))
    return top.select(rank.cast("int").alias("seller_rank"), "seller_id",
                      F.col("orders").cast("bigint").alias("orders"),
                      F.round("revenue_raw", 2).alias("revenue"),
                      F.round(F.try_divide(F.col("revenue_raw"), F.col("orders")), 2).alias("aov"))


TOP_SELLERS_SQL = """
WITH s AS (SELECT seller_id, COUNT(DISTINCT order_id) AS orders, SUM(price) AS rev
           FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY seller_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rev DESC NULLS LAST, seller_id) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS seller_rank, seller_id, orders, ROUND(rev, 2) AS revenue,
       ROUND(rev / orders, 2) AS aov
FROM r WHERE rk <= 10
"""


def top_seller_concentration(items: DataFrame, k: int = 10) -> DataFrame:
    s = seller_revenue(items)
    top = (s.orderBy(F.col("revenue_raw").desc_nulls_last(), F.col("seller_id").asc()).limit(k)
           .agg(F.sum("revenue_raw").alias("top_raw")))
    total = s.agg(F.sum("revenue_raw").alias("total_raw"))
    one = combine_rows([top, total])
    share = F.when(F.col("total_raw") == 0, F.lit(None).cast("double")).otherwise(
        F.round(F.try_divide(F.col("top_raw") * 100, F.col("total_raw")), 2))
    return one.select(F.round("top_raw", 2).alias("top10_revenue"),
                      F.round("total_raw", 2).alias("total_revenue"),
                      share.alias("share_pct"))


TOP_SELLER_CONCENTRATION_SQL = """
WITH s AS (SELECT seller_id, SUM(price) AS rev
           FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY seller_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rev DESC NULLS LAST, seller_id) AS rk FROM s),
a AS (SELECT SUM(rev) FILTER (WHERE rk <= 10) AS top_rev, SUM(rev) AS total FROM r)
SELECT ROUND(top_rev, 2) AS top10_revenue, ROUND(total, 2) AS total_revenue,
       CASE WHEN total = 0 THEN NULL ELSE ROUND(100 * top_rev / total, 2) END AS share_pct
FROM a
"""


# --------------------------------------------------------------------------- categories

def category_revenue(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    lines = items.distinct().select("order_id", "product_id", "price")
    prod = products.select("product_id", "category_name")
    g = (lines.join(prod, "product_id", "inner")
         .groupBy("category_name")
         .agg(F.round(F.sum("price"), 2).alias("revenue"),
              F.countDistinct("order_id").alias("orders")))
    names = categories.select("category_name", "category_name_english")
    return (g.join(names, "category_name", "left")
            .select("category_name", "category_name_english", "revenue",
                    F.col("orders").cast("bigint").alias("orders")))


CATEGORY_REVENUE_SQL = """
WITH g AS (
  SELECT p.category_name, ROUND(SUM(i.price), 2) AS revenue, COUNT(DISTINCT i.order_id) AS orders
  FROM (SELECT DISTINCT * FROM shop_order_items) i
  JOIN shop_products p ON i.product_id = p.product_id
  GROUP BY p.category_name)
SELECT g.category_name, c.category_name_english, g.revenue, CAST(g.orders AS BIGINT) AS orders
FROM g LEFT JOIN category_names c ON g.category_name = c.category_name
"""


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order, category of one of its lines); null category kept."""
    return (items.select("order_id", "product_id")
            .join(products.select("product_id", "category_name"), "product_id", "inner")
            .select("order_id", "category_name").distinct())


def reviews_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    pairs = scored.join(order_categories(items, products), "order_id", "inner")
    return (pairs.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_score").alias("avg_score")))


REVIEWS_BY_CATEGORY_SQL = """
WITH oc AS (SELECT DISTINCT i.order_id, p.category_name
            FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id)
SELECT oc.category_name, COUNT(*) AS reviews, AVG(r.review_score) AS avg_score
FROM shop_reviews r JOIN oc ON r.order_id = oc.order_id
WHERE r.review_score IS NOT NULL
GROUP BY oc.category_name
"""


# --------------------------------------------------------------------------- delivery

def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("delivered_ts").isNotNull() & F.col("estimated_delivery").isNotNull())


def _delay_days() -> F.Column:
    return F.datediff(F.to_date("delivered_ts"), F.col("estimated_delivery"))


def delivery_latency(orders: DataFrame) -> DataFrame:
    return (_delivered(orders)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(_delay_days().cast("double")).alias("avg_days")))


DELIVERY_LATENCY_SQL = """
SELECT COUNT(*) AS orders,
       AVG(CAST(CAST(delivered_ts AS DATE) - estimated_delivery AS DOUBLE)) AS avg_days
FROM shop_orders WHERE delivered_ts IS NOT NULL AND estimated_delivery IS NOT NULL
"""


def delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    d = _delivered(orders).select("customer_id", _delay_days().alias("days"))
    return (d.join(customers.select("customer_id", "state"), "customer_id", "inner")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(F.col("days").cast("double")).alias("avg_days")))


DELIVERY_BY_STATE_SQL = """
SELECT c.state, COUNT(*) AS orders,
       AVG(CAST(CAST(o.delivered_ts AS DATE) - o.estimated_delivery AS DOUBLE)) AS avg_days
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.delivered_ts IS NOT NULL AND o.estimated_delivery IS NOT NULL
GROUP BY c.state
"""


def late_vs_ontime_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    late = _delivered(orders).select(
        "order_id", (F.to_date("delivered_ts") > F.col("estimated_delivery")).alias("is_late"))
    return (scored.join(late, "order_id", "inner")
            .groupBy("is_late")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")))


LATE_VS_ONTIME_REVIEWS_SQL = """
SELECT CAST(o.delivered_ts AS DATE) > o.estimated_delivery AS is_late,
       COUNT(*) AS reviews, AVG(r.review_score) AS avg_score
FROM shop_reviews r JOIN shop_orders o ON r.order_id = o.order_id
WHERE r.review_score IS NOT NULL AND o.delivered_ts IS NOT NULL
  AND o.estimated_delivery IS NOT NULL
GROUP BY 1
"""

DELIVERY_BANDS = [Band("<=3 days", None, 4), Band("4-7 days", 4, 8), Band("8+ days", 8, None)]

# Average review score per agreed delivery-time band (days from purchase to delivery).
REVIEWS_PER_BAND = MetricSpec("avg_score", numerator="sum(review_score)", denominator="count(1)",
                              band_of="days", bands=DELIVERY_BANDS, digits=2)


def delivery_band_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    o = orders.where(F.col("delivered_ts").isNotNull()).select(
        "order_id", F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts")).alias("days"))
    m = compute(REVIEWS_PER_BAND, scored.join(o, "order_id", "inner"))
    return m.select("band", F.coalesce("denominator", F.lit(0)).cast("bigint").alias("reviews"), "avg_score")


DELIVERY_BAND_REVIEWS_SQL = """
WITH b AS (SELECT * FROM (VALUES ('<=3 days'), ('4-7 days'), ('8+ days')) t(band)),
d AS (
  SELECT CASE WHEN CAST(o.delivered_ts AS DATE) - CAST(o.purchase_ts AS DATE) <= 3 THEN '<=3 days'
              WHEN CAST(o.delivered_ts AS DATE) - CAST(o.purchase_ts AS DATE) <= 7 THEN '4-7 days'
              ELSE '8+ days' END AS band, r.review_score
  FROM shop_reviews r JOIN shop_orders o ON r.order_id = o.order_id
  WHERE r.review_score IS NOT NULL AND o.delivered_ts IS NOT NULL AND o.purchase_ts IS NOT NULL),
g AS (SELECT band, COUNT(*) AS reviews, AVG(review_score) AS a FROM d GROUP BY band)
SELECT b.band, COALESCE(g.reviews, 0) AS reviews, ROUND(g.a, 2) AS avg_score
FROM b LEFT JOIN g ON b.band = g.band
"""


# Agreed metric: late delivered orders over delivered orders, per customer state.
LATE_RATE = MetricSpec("late_rate_pct", numerator="count_if(late)", denominator="count(1)",
                       where="lower(trim(order_status)) = 'delivered' AND delivered_ts IS NOT NULL",
                       grain=["state"], scale=100.0, digits=2)


def late_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    o = orders.select("customer_id", "order_status", "delivered_ts",
                      F.coalesce(F.to_date("delivered_ts") > F.col("estimated_delivery"), F.lit(False)).alias("late"))
    j = o.join(customers.select("customer_id", "state"), "customer_id", "inner")
    m = compute(LATE_RATE, j)
    return m.select("state", F.col("denominator").alias("delivered_orders"),
                    F.col("numerator").alias("late_orders"), "late_rate_pct")


LATE_RATE_BY_STATE_SQL = """
SELECT c.state, COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (WHERE CAST(o.delivered_ts AS DATE) > o.estimated_delivery) AS late_orders,
       ROUND(100.0 * COUNT(*) FILTER (WHERE CAST(o.delivered_ts AS DATE) > o.estimated_delivery)
             / COUNT(*), 2) AS late_rate_pct
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE lower(trim(o.order_status)) = 'delivered' AND o.delivered_ts IS NOT NULL
GROUP BY c.state
"""


# --------------------------------------------------------------------------- web

def conversion_rate(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    converted = (orders.where(F.col("website_session_id").isNotNull())
                 .select("website_session_id").distinct()
                 .withColumn("converted", F.lit(True)))
    s = sessions.select("website_session_id").join(converted, "website_session_id", "left")
    g = s.agg(F.count(F.lit(1)).alias("sessions"),
              F.count_if(F.col("converted")).alias("converting_sessions"))
    return g.select("sessions", "converting_sessions",
                    F.round(F.try_divide(F.col("converting_sessions") * 100, F.col("sessions")), 2)
                    .alias("conversion_pct"))


CONVERSION_RATE_SQL = """
SELECT COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE website_session_id IN
         (SELECT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL))
         AS converting_sessions,
       ROUND(100.0 * COUNT(*) FILTER (WHERE website_session_id IN
         (SELECT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL))
         / COUNT(*), 2) AS conversion_pct
FROM web_sessions
"""


def channel_performance(sessions: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    src = sessions.select("website_session_id", norm_text(F.col("utm_source")).alias("utm_source"))
    counts = src.groupBy("utm_source").agg(F.count(F.lit(1)).alias("sessions"))
    order_src = (orders.where(F.col("website_session_id").isNotNull())
                 .select("order_id", "website_session_id")
                 .join(src, "website_session_id", "inner"))
    per = (order_src.join(_revenue_per_order(payments), "order_id", "left")
           .groupBy("utm_source")
           .agg(F.countDistinct("order_id").alias("orders"),
                F.sum("order_revenue").alias("rev")))
    j = counts.join(per, counts["utm_source"].eqNullSafe(per["utm_source"]), "left")
    orders_c = F.coalesce(per["orders"], F.lit(0)).cast("bigint")
    rev = F.round(F.coalesce(per["rev"], F.lit(0.0)), 2)
    return j.select(counts["utm_source"], counts["sessions"], orders_c.alias("orders"),
                    rev.alias("revenue"),
                    F.when(orders_c > 0, F.round(rev / orders_c, 2)).alias("aov"))


CHANNEL_PERFORMANCE_SQL = """
WITH s AS (SELECT website_session_id, lower(trim(utm_source)) AS utm_source FROM web_sessions),
c AS (SELECT utm_source, COUNT(*) AS sessions FROM s GROUP BY 1),
r AS (SELECT order_id, SUM(payment_value) AS rev
      FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id),
o AS (SELECT s.utm_source, COUNT(DISTINCT o.order_id) AS orders, SUM(r.rev) AS rev
      FROM shop_orders o JOIN s ON o.website_session_id = s.website_session_id
      LEFT JOIN r ON o.order_id = r.order_id
      GROUP BY 1)
SELECT c.utm_source, c.sessions, COALESCE(o.orders, 0) AS orders,
       ROUND(COALESCE(o.rev, 0), 2) AS revenue,
       CASE WHEN COALESCE(o.orders, 0) > 0 THEN ROUND(ROUND(COALESCE(o.rev, 0), 2) / o.orders, 2) END AS aov
FROM c LEFT JOIN o ON c.utm_source IS NOT DISTINCT FROM o.utm_source
"""


def session_views(pageviews: DataFrame) -> DataFrame:
    """Distinct page views per session; combined map-side so a hot session stays cheap."""
    return (pageviews.groupBy("website_session_id")
            .agg(F.countDistinct("website_pageview_id").alias("views")))


def bounce_rate(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    v = session_views(pageviews).join(sessions.select("website_session_id"),
                                      "website_session_id", "left_semi")
    g = v.agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("views") == 1).alias("bounced"))
    return g.select("sessions", "bounced",
                    F.round(F.try_divide(F.col("bounced") * 100, F.col("sessions")), 2)
                    .alias("bounce_pct"))


BOUNCE_RATE_SQL = """
WITH v AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS views
           FROM web_pageviews
           WHERE website_session_id IN (SELECT website_session_id FROM web_sessions)
           GROUP BY 1)
SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE views = 1) AS bounced,
       ROUND(100.0 * COUNT(*) FILTER (WHERE views = 1) / COUNT(*), 2) AS bounce_pct
FROM v
"""


# Steps of the shop's purchase funnel and the page paths (trimmed, lower case,
# without query or trailing slash) that count as reaching each step.
FUNNEL_STEPS = [
    ("products", ["/products"]),
    ("item", ["/item/"]),
    ("cart", ["/cart"]),
    ("shipping", ["/shipping"]),
    ("billing", ["/billing", "/billing-2"]),
    ("thank_you", ["/thank-you"]),
]


def _page(url: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(url)), r"\?.*$", ""), r"/+$", "")


def pageview_funnel(pageviews: DataFrame) -> DataFrame:
    """Sessions reaching each funnel step, with the share of the previous step.

    Flags are folded per session first (one row per session), so a session with a
    very large number of views is reduced map-side before the shuffle.
    """
    page = _page(F.col("pageview_url"))
    flags = []
    for step, paths in FUNNEL_STEPS:
        hit = F.lit(False)
        for p in paths:
            hit = hit | (page.startswith(p) if p.endswith("/") else page == p)
        flags.append(F.max(hit.cast("int")).alias(step))
    per_session = pageviews.groupBy("website_session_id").agg(*flags)
    totals = per_session.agg(F.count(F.lit(1)).alias("viewed"),
                             *[F.sum(step).alias(step) for step, _ in FUNNEL_STEPS])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(step).alias("step"),
                 F.coalesce(F.col(step), F.lit(0)).cast("bigint").alias("sessions"),
                 (F.col("viewed") if i == 0 else F.col(FUNNEL_STEPS[i - 1][0])).alias("prev"))
        for i, (step, _) in enumerate(FUNNEL_STEPS)])).alias("r")
    out = totals.select("viewed", rows).select("r.*", "viewed")
    return out.select("step_order", "step", "sessions",
                      F.round(F.try_divide(F.col("sessions") * 100.0, F.col("prev")), 2).alias("pct_of_previous"),
                      F.round(F.try_divide(F.col("sessions") * 100.0, F.col("viewed")), 2).alias("pct_of_viewed"))


PAGEVIEW_FUNNEL_SQL = """
WITH v AS (SELECT website_session_id,
                  regexp_replace(regexp_replace(lower(trim(pageview_url)), '\\?.*$', ''), '/+$', '') AS p
           FROM web_pageviews),
s AS (SELECT website_session_id,
             MAX(CASE WHEN p = '/products' THEN 1 ELSE 0 END) AS products,
             MAX(CASE WHEN p LIKE '/item/%' THEN 1 ELSE 0 END) AS item,
             MAX(CASE WHEN p = '/cart' THEN 1 ELSE 0 END) AS cart,
             MAX(CASE WHEN p = '/shipping' THEN 1 ELSE 0 END) AS shipping,
             MAX(CASE WHEN p IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing,
             MAX(CASE WHEN p = '/thank-you' THEN 1 ELSE 0 END) AS thank_you
      FROM v GROUP BY 1),
t AS (SELECT COUNT(*) AS viewed, SUM(products) AS products, SUM(item) AS item, SUM(cart) AS cart,
             SUM(shipping) AS shipping, SUM(billing) AS billing, SUM(thank_you) AS thank_you FROM s)
SELECT * FROM (
  SELECT 1 AS step_order, 'products' AS step, products AS sessions, ROUND(100.0 * products / viewed, 2) AS pct_of_previous, ROUND(100.0 * products / viewed, 2) AS pct_of_viewed FROM t
  UNION ALL SELECT 2, 'item', item, ROUND(100.0 * item / products, 2), ROUND(100.0 * item / viewed, 2) FROM t
  UNION ALL SELECT 3, 'cart', cart, ROUND(100.0 * cart / item, 2), ROUND(100.0 * cart / viewed, 2) FROM t
  UNION ALL SELECT 4, 'shipping', shipping, ROUND(100.0 * shipping / cart, 2), ROUND(100.0 * shipping / viewed, 2) FROM t
  UNION ALL SELECT 5, 'billing', billing, ROUND(100.0 * billing / shipping, 2), ROUND(100.0 * billing / viewed, 2) FROM t
  UNION ALL SELECT 6, 'thank_you', thank_you, ROUND(100.0 * thank_you / billing, 2), ROUND(100.0 * thank_you / viewed, 2) FROM t)
"""


# --------------------------------------------------------------------------- customers

def _orders_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id", "purchase_ts").join(
        customers.select("customer_id", "person_ref"), "customer_id", "inner")


def new_vs_returning(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    op = _orders_by_person(orders, customers)
    # First order per person by aggregation (partial aggregation absorbs a person
    # with very many orders); the result is a set of order ids joined back by id.
    first = (op.groupBy("person_ref")
             .agg(F.min(F.struct(F.col("purchase_ts"), F.col("order_id"))).alias("f"))
             .select(F.col("f.order_id").alias("order_id"), F.lit(True).alias("is_first")))
    typed = (op.join(first, "order_id", "left")
             .select("order_id", F.when(F.col("is_first"), "new").otherwise("returning")
                     .alias("customer_type")))
    return (typed.join(_revenue_per_order(payments), "order_id", "left")
            .groupBy("customer_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.round(F.coalesce(F.sum("order_revenue"), F.lit(0.0)), 2).alias("revenue")))


NEW_VS_RETURNING_SQL = """
WITH op AS (SELECT o.order_id, o.purchase_ts, c.person_ref
            FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
t AS (SELECT order_id, CASE WHEN ROW_NUMBER() OVER (PARTITION BY person_ref
                                ORDER BY purchase_ts NULLS LAST, order_id) = 1
                            THEN 'new' ELSE 'returning' END AS customer_type FROM op),
r AS (SELECT order_id, SUM(payment_value) AS rev
      FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id)
SELECT customer_type, COUNT(*) AS orders, ROUND(COALESCE(SUM(r.rev), 0), 2) AS revenue
FROM t LEFT JOIN r ON t.order_id = r.order_id
GROUP BY customer_type
"""


def order_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    op = _orders_by_person(orders, customers).where(F.col("purchase_ts").isNotNull())
    # Distinct (person, month) first: a person contributes at most one row per month.
    pm = op.select("person_ref", F.trunc(F.col("purchase_ts"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("person_ref"))
    pm = pm.withColumn("cohort_month", cohort)
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    return (pm.groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("persons")))


ORDER_COHORTS_SQL = """
WITH pm AS (SELECT DISTINCT c.person_ref, CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month
            FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
            WHERE o.purchase_ts IS NOT NULL),
x AS (SELECT *, MIN(month) OVER (PARTITION BY person_ref) AS cohort_month FROM pm)
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER)
         AS months_since,
       COUNT(*) AS persons
FROM x GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- jobs

def monthly_trend_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return monthly_trend(s.shop_payments, s.shop_orders)


def net_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return net_revenue(s.shop_payments, s.item_refunds, s.shop_orders)


def best_worst_month_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return best_worst_month(s.shop_payments, s.shop_orders)


def payment_share_job(spark: SparkSession, base: str) -> DataFrame:
    return payment_share(Sources(spark, base).shop_payments)


def top_sellers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_sellers(Sources(spark, base).shop_order_items)


def top_seller_concentration_job(spark: SparkSession, base: str) -> DataFrame:
    return top_seller_concentration(Sources(spark, base).shop_order_items)


def category_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return category_revenue(s.shop_order_items, s.shop_products, s.category_names)


def reviews_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return reviews_by_category(s.shop_reviews, s.shop_order_items, s.shop_products)


def delivery_latency_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_latency(Sources(spark, base).shop_orders)


def delivery_by_state_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return delivery_by_state(s.shop_orders, s.shop_customers)


def late_vs_ontime_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return late_vs_ontime_reviews(s.shop_reviews, s.shop_orders)


def delivery_band_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return delivery_band_reviews(s.shop_reviews, s.shop_orders)


def late_rate_by_state_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return late_rate_by_state(s.shop_orders, s.shop_customers)


def conversion_rate_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return conversion_rate(s.web_sessions, s.shop_orders)


def channel_performance_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return channel_performance(s.web_sessions, s.shop_orders, s.shop_payments)


def bounce_rate_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return bounce_rate(s.web_pageviews, s.web_sessions)


def new_vs_returning_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return new_vs_returning(s.shop_orders, s.shop_customers, s.shop_payments)


def order_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return order_cohorts(s.shop_orders, s.shop_customers)


def pageview_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return pageview_funnel(Sources(spark, base).web_pageviews)


def seller_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and orders per seller and purchase month; lines without an order are left out."""
    lines = items.dropDuplicates(["order_id", "order_item_id"]).select("order_id", "seller_id", "price")
    # One row per order and seller before the join, so a large seller's lines shrink first.
    per = lines.groupBy("order_id", "seller_id").agg(F.sum("price").alias("price"))
    month = F.trunc("purchase_ts", "month").alias("month")
    return (per.join(orders.select("order_id", month), "order_id").groupBy("seller_id", "month")
            .agg(F.count("*").alias("orders"), F.round(F.coalesce(F.sum("price"), F.lit(0.0)), 2).alias("revenue")))


SELLER_MONTHLY_REVENUE_SQL = """
SELECT i.seller_id, CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month,
       COUNT(DISTINCT i.order_id) AS orders, ROUND(COALESCE(SUM(i.price), 0), 2) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_orders o USING (order_id) GROUP BY 1, 2
"""


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Persons whose second order came within ``days`` of their first."""
    placed = (orders.select("customer_id", "purchase_ts")
              .join(customers.select("customer_id", "person_ref"), "customer_id"))
    # The first two moments of a person; equal ones count twice. Moments are counted before
    # they are gathered, and a person has few.
    moments = placed.groupBy("person_ref", "purchase_ts").agg(F.count("*").alias("n"))
    first = moments.groupBy("person_ref").agg(F.min(F.struct("purchase_ts", "n")).alias("first"))
    later = (moments.join(first, "person_ref").where(F.col("purchase_ts") > F.col("first.purchase_ts"))
             .groupBy("person_ref").agg(F.min("purchase_ts").alias("next")))
    gap = F.date_diff(F.col("next").cast("date"), F.col("first.purchase_ts").cast("date"))
    again = F.coalesce((F.col("first.n") > 1) | (gap <= days), F.lit(False))
    return first.join(later, "person_ref", "left").agg(
        F.count("*").alias("persons"), F.count_if(again).alias("repeat_persons"),
        F.try_divide(100.0 * F.count_if(again), F.count("*")).alias("repeat_pct"))


REPEAT_PURCHASE_RATE_SQL = """
WITH o AS (SELECT person_ref, purchase_ts, row_number() OVER (PARTITION BY person_ref ORDER BY purchase_ts) AS n
           FROM shop_orders JOIN shop_customers USING (customer_id)),
p AS (SELECT person_ref, MIN(purchase_ts) FILTER (WHERE n = 1) AS a, MIN(purchase_ts) FILTER (WHERE n = 2) AS b
      FROM o GROUP BY 1)
SELECT COUNT(*) AS persons, COUNT(*) FILTER (WHERE CAST(b AS DATE) - CAST(a AS DATE) <= 90) AS repeat_persons,
       100.0 * COUNT(*) FILTER (WHERE CAST(b AS DATE) - CAST(a AS DATE) <= 90) / NULLIF(COUNT(*), 0) AS repeat_pct
FROM p
"""


def refund_rate_by_category(refunds: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Refunded amount over revenue of the order lines of each product category."""
    key = ["order_id", "order_item_id"]
    refunded = (refunds.dropDuplicates(["refund_id"]).groupBy(*key).agg(F.sum("refund_amount").alias("refunded")))
    lines = items.dropDuplicates(key).select(*key, "product_id", "price").join(refunded, key, "left")
    per_product = lines.groupBy("product_id").agg(F.sum("price").alias("price"), F.sum("refunded").alias("refunded"))
    total = per_product.join(products.select("product_id", "category_name"), "product_id").groupBy("category_name").agg(
        *[F.round(F.coalesce(F.sum(c), F.lit(0.0)), 2).alias(n) for c, n in (("price", "revenue"), ("refunded", "refunded"))])
    return total.withColumn("refund_rate_pct", F.try_divide(100 * F.col("refunded"), F.col("revenue")))


REFUND_RATE_BY_CATEGORY_SQL = """
WITH r AS (SELECT order_id, order_item_id, SUM(refund_amount) AS refunded
           FROM (SELECT DISTINCT * FROM item_refunds) GROUP BY 1, 2),
t AS (SELECT p.category_name, ROUND(COALESCE(SUM(i.price), 0), 2) AS revenue,
             ROUND(COALESCE(SUM(r.refunded), 0), 2) AS refunded
      FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_products p USING (product_id)
      LEFT JOIN r USING (order_id, order_item_id) GROUP BY 1)
SELECT *, 100 * refunded / NULLIF(revenue, 0) AS refund_rate_pct FROM t
"""


def seller_monthly_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return seller_monthly_revenue(s.shop_order_items, s.shop_orders)


def repeat_purchase_rate_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return repeat_purchase_rate(s.shop_orders, s.shop_customers)


def refund_rate_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return refund_rate_by_category(s.item_refunds, s.shop_order_items, s.shop_products)
