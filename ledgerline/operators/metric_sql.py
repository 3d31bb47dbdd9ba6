"""Definitions of the agreed report metrics, compiled to SQL over the source tables.

This is the second way to the figures of the KPI report. It shares nothing with the functions that write the
report, so that each can be checked against the other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import read_table


@dataclass
class Definition:
    """A metric: measures of a relation at a grain, and the columns shown of them.

    ``relation`` names source tables in braces; ``distinct(table)`` stands for its rows without copies.
    ``shown`` may use the grain and the measures of all groups (windows too). ``first`` keeps that many rows
    by the order given.
    """

    relation: str
    measures: dict[str, str]
    shown: dict[str, str]
    grain: dict[str, str] = field(default_factory=dict)
    first: tuple[int, str] | None = None


def _list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


def to_sql(d: Definition) -> str:
    """One query: group the relation, then show columns of the groups."""
    relation = re.sub(r"distinct\((\{\w+\})\)", r"(SELECT DISTINCT * FROM \1)", d.relation)
    groups = f"SELECT {_list(d.grain | d.measures)} FROM {relation}"
    if d.grain:
        groups += f" GROUP BY {', '.join(d.grain.values())}"
    query = f"SELECT {_list(d.shown)} FROM ({groups})"
    if d.first:
        query += f" ORDER BY {d.first[1]} LIMIT {d.first[0]}"
    return query


def evaluate(spark: SparkSession, base: str, d: Definition) -> DataFrame:
    """Run a definition on the source tables under ``base``."""
    query = to_sql(d)
    return spark.sql(query, **{name: read_table(spark, base, name) for name in set(re.findall(r"\{(\w+)\}", query))})


_LINES = "distinct({shop_order_items}) i"
_SCORED = "(SELECT *, monotonically_increasing_id() AS row_id FROM {shop_reviews} WHERE review_score IS NOT NULL) r"

DEFINITIONS = {
    "recompute_core_metrics": Definition(
        relation="(SELECT order_id, payment_value, CAST(NULL AS DOUBLE) AS price FROM distinct({shop_payments}) "
                 "UNION ALL SELECT NULL, NULL, price FROM distinct({shop_order_items}))",
        measures={"revenue": "sum(payment_value)", "orders": "count(DISTINCT order_id)", "gmv": "sum(price)"},
        shown={"total_revenue": "round(revenue, 2)", "unique_orders": "orders",
               "aov": "round(try_divide(round(revenue, 2), orders), 2)", "gmv": "round(gmv, 2)"}),
    "category_revenue": Definition(
        relation=f"{_LINES} JOIN {{shop_products}} p ON i.product_id = p.product_id "
                 "LEFT JOIN {category_names} c ON p.category_name = c.category_name",
        grain={"category": "p.category_name", "english": "c.category_name_english"},
        measures={"revenue": "sum(i.price)", "orders": "count(DISTINCT i.order_id)"},
        shown={"category_name": "category", "category_name_english": "english", "revenue": "round(revenue, 2)", "orders": "orders"}),
    "delivery_by_state": Definition(
        relation="{shop_orders} o JOIN {shop_customers} c ON o.customer_id = c.customer_id "
                 "WHERE o.delivered_ts IS NOT NULL AND o.estimated_delivery IS NOT NULL",
        grain={"state": "c.state"},
        measures={"orders": "count(*)", "days": "avg(datediff(to_date(o.delivered_ts), o.estimated_delivery))"},
        shown={"state": "state", "orders": "orders", "avg_days": "days"}),
    "monthly_trend": Definition(
        relation="distinct({shop_payments}) p JOIN {shop_orders} o ON p.order_id = o.order_id",
        grain={"month": "to_date(date_trunc('MONTH', o.purchase_ts))"},
        measures={"orders": "count(DISTINCT p.order_id)", "revenue": "sum(p.payment_value)"},
        shown={"month": "month", "orders": "orders", "revenue": "round(revenue, 2)",
               "mom_growth_pct": "round(100 * try_divide(revenue - lag(revenue) OVER (ORDER BY month), "
                                 "lag(revenue) OVER (ORDER BY month)), 2)"}),
    "payment_share": Definition(
        relation="distinct({shop_payments})",
        grain={"type": "lower(trim(payment_type))"},
        measures={"n": "count(*)", "revenue": "sum(payment_value)", "mean": "avg(payment_value)"},
        shown={"payment_type": "type", "transactions": "n", "total_revenue": "round(revenue, 2)",
               "share_pct": "round(100 * try_divide(revenue, sum(revenue) OVER ()), 2)", "avg_payment_value": "round(mean, 2)"}),
    "top_sellers": Definition(
        relation=_LINES, grain={"seller_id": "seller_id"},
        measures={"orders": "count(DISTINCT order_id)", "revenue": "sum(price)"},
        shown={"seller_rank": "row_number() OVER (ORDER BY revenue DESC, seller_id)", "seller_id": "seller_id", "orders": "orders",
               "revenue": "round(revenue, 2)", "aov": "round(try_divide(revenue, orders), 2)"},
        first=(10, "seller_rank")),
    "reviews_by_category": Definition(
        relation="(SELECT DISTINCT r.row_id, r.review_score, p.category_name "
                 f"FROM {_SCORED} JOIN {{shop_order_items}} i ON r.order_id = i.order_id JOIN {{shop_products}} p ON i.product_id = p.product_id)",
        grain={"category": "category_name"}, measures={"reviews": "count(*)", "score": "avg(review_score)"},
        shown={"category_name": "category", "reviews": "reviews", "avg_score": "score"}),
    "late_vs_ontime_reviews": Definition(
        relation=f"{_SCORED} JOIN {{shop_orders}} o ON r.order_id = o.order_id "
                 "WHERE o.delivered_ts IS NOT NULL AND o.estimated_delivery IS NOT NULL",
        grain={"late": "to_date(o.delivered_ts) > o.estimated_delivery"},
        measures={"reviews": "count(*)", "score": "avg(r.review_score)"},
        shown={"is_late": "late", "reviews": "reviews", "avg_score": "score"}),
    "conversion_rate": Definition(
        relation="{web_sessions} s LEFT JOIN (SELECT DISTINCT website_session_id AS id FROM {shop_orders}) o ON s.website_session_id = o.id",
        measures={"n": "count(*)", "converting": "count(o.id)"},
        shown={"sessions": "n", "converting_sessions": "converting", "conversion_pct": "round(100 * try_divide(converting, n), 2)"}),
    "channel_performance": Definition(
        relation="(SELECT website_session_id AS session, lower(trim(utm_source)) AS source, CAST(NULL AS BIGINT) AS order_id, 0D AS paid FROM {web_sessions} "
                 "UNION ALL SELECT NULL, lower(trim(s.utm_source)), o.order_id, coalesce(p.paid, 0D) FROM {web_sessions} s "
                 "JOIN {shop_orders} o ON s.website_session_id = o.website_session_id LEFT JOIN "
                 "(SELECT order_id, sum(payment_value) AS paid FROM distinct({shop_payments}) GROUP BY order_id) p ON o.order_id = p.order_id)",
        grain={"source": "source"},
        measures={"sessions": "count(session)", "orders": "count(DISTINCT order_id)", "revenue": "sum(paid)"},
        shown={"utm_source": "source", "sessions": "sessions", "orders": "orders", "revenue": "round(revenue, 2)",
               "aov": "round(try_divide(round(revenue, 2), orders), 2)"}),
    "bounce_rate": Definition(
        relation="(SELECT v.website_session_id, count(DISTINCT v.website_pageview_id) AS views FROM {web_pageviews} v "
                 "LEFT SEMI JOIN {web_sessions} s ON v.website_session_id = s.website_session_id GROUP BY v.website_session_id)",
        measures={"n": "count(*)", "bounced": "count_if(views = 1)"},
        shown={"sessions": "n", "bounced": "bounced", "bounce_pct": "round(100 * try_divide(bounced, n), 2)"}),
}
