"""The KPI analytics report: every supported section, 'Not Available' for the rest.

Each section is a small aggregate computed by the analytics operators; the report
text is rendered from those few rows. Which sections apply is decided from the
warehouse's table and column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import analytics as A
from ledgerline.operators.metrics import Warehouse, core_sales, row_counts, section_flags
from ledgerline.session import work_dir
from ledgerline.sources.tables import Sources

NOT_AVAILABLE = "Not Available"
REPORT_SCHEMA = "section string, status string, rows bigint, content string"


def markdown_table(rows: list, columns: list[str]) -> str:
    lines = ["| " + " | ".join(columns) + " |", "| " + " | ".join("---" for _ in columns) + " |"]
    for r in rows:
        lines.append("| " + " | ".join(map(_cell, (r[c] for c in columns))) + " |")
    return "\n".join(lines)


def _cell(value) -> str:
    if value is None:
        return ""
    return f"{value:.2f}" if isinstance(value, float) else str(value)


def sections(spark: SparkSession, base: str, stored: dict[str, DataFrame] | None = None):
    """The report's sections as (title, flag that it needs, builder), and the flags.

    Core figures come from the ``stored`` warehouse tables if given, else from the sources.
    """
    s = Sources(spark, base)
    w = Warehouse(spark, base)
    w.frames.update(stored or {})
    flags = section_flags(w.catalog).collect()[0].asDict()
    return [
        ("Core sales", None, lambda: core_sales(w.frames, w.catalog)),
        ("Fact rows", None, lambda: row_counts(w.facts).orderBy("table_name")),
        ("Monthly trend", "has_date_col", lambda: A.monthly_trend(s.shop_payments, s.shop_orders).orderBy("month")),
        ("Best and worst month", "has_date_col", lambda: A.best_worst_month(s.shop_payments, s.shop_orders)),
        ("Payment share", "has_payment_type", lambda: A.payment_share(s.shop_payments).orderBy("payment_type")),
        ("Top sellers", "has_sellers", lambda: A.top_sellers(s.shop_order_items).orderBy("seller_rank")),
        ("Seller concentration", "has_sellers", lambda: A.top_seller_concentration(s.shop_order_items)),
        ("Revenue by category", None,
         lambda: A.category_revenue(s.shop_order_items, s.shop_products, s.category_names)
         .orderBy("revenue", ascending=False)),
        ("Delivery latency", "has_date_col", lambda: A.delivery_latency(s.shop_orders)),
        ("Delivery by state", "has_date_col", lambda: A.delivery_by_state(s.shop_orders, s.shop_customers).orderBy("state")),
        ("Reviews by category", "has_reviews",
         lambda: A.reviews_by_category(s.shop_reviews, s.shop_order_items, s.shop_products).orderBy("category_name")),
        ("Reviews by delivery band", "has_reviews", lambda: A.delivery_band_reviews(s.shop_reviews, s.shop_orders)),
        ("Late against on-time reviews", "has_reviews", lambda: A.late_vs_ontime_reviews(s.shop_reviews, s.shop_orders)),
        ("Conversion", "has_sessions", lambda: A.conversion_rate(s.web_sessions, s.shop_orders)),
        ("Bounce rate", "has_sessions", lambda: A.bounce_rate(s.web_pageviews, s.web_sessions)),
        ("Channels", "has_sessions",
         lambda: A.channel_performance(s.web_sessions, s.shop_orders, s.shop_payments).orderBy("utm_source")),
    ], flags


CONCURRENT_SECTIONS = 4


def kpi_report(spark: SparkSession, base: str, stored: dict[str, DataFrame] | None = None) -> tuple[DataFrame, str]:
    """Sections are independent small jobs; a few run at once from driver threads. A section
    that fails shows its error, and the others still appear."""
    from concurrent.futures import ThreadPoolExecutor

    parts, flags = sections(spark, base, stored)

    def run(part):
        title, flag, build = part
        if flag is not None and not flags.get(flag, False):
            return None
        try:
            df = build()
            return df.columns, df.collect()
        except Exception as exc:
            return str(exc).splitlines()[0][:500]

    with ThreadPoolExecutor(max_workers=CONCURRENT_SECTIONS) as pool:
        results = list(pool.map(run, parts))
    rows = []
    text = ["# KPI analytics report", ""]
    for (title, _, _), res in zip(parts, results):
        if res is None:
            rows.append((title, "not_available", 0, NOT_AVAILABLE))
            text += [f"## {title}", "", NOT_AVAILABLE, ""]
            continue
        if isinstance(res, str):
            rows.append((title, "error", 0, res))
            text += [f"## {title}", "", f"Error: {res}", ""]
            continue
        columns, result = res
        body = markdown_table(result, columns) if result else NOT_AVAILABLE
        rows.append((title, "ok" if result else "not_available", len(result), body))
        text += [f"## {title}", "", body, ""]
    return spark.createDataFrame(rows, REPORT_SCHEMA), "\n".join(text)


def kpi_analytics_report_job(spark: SparkSession, base: str) -> DataFrame:
    from ledgerline.sources.sinks import _write_text

    df, text = kpi_report(spark, base)
    _write_text(spark, f"{work_dir(spark, 'kpi-report')}/kpi_report.md", text)
    return df
