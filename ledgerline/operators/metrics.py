"""Verified warehouse metrics and the metadata rules behind them.

Warehouse tables are described by a catalog DataFrame (table_name, kind, ordinal,
column_name, data_type) built from their schemas. Which column holds revenue or
the order id, and which role a fact plays, are decided by name rules evaluated
on that catalog with DataFrame operations, so one job covers any number of
tables. The chosen columns then drive one aggregate per fact, all combined in a
single union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import combine_rows, union_all
from ledgerline.plans.star import kinds, warehouse_frames
from ledgerline.sources.tables import Sources

# Words that mark a revenue column; a name containing "id" is never revenue.
REVENUE_WORDS = ["amount", "revenue", "price", "total", "value", "sales", "gross"]

# Revenue roles of fact tables: the first role whose pattern the lower-case table
# name contains wins, in this order.
ROLE_PATTERNS = [
    ("payments", ["payment"]),
    ("order_items", ["orderitem", "orderline", "lineitem", "line_item"]),
    ("orders", ["order"]),
    ("financials", ["financial", "finance", "ledger"]),
    ("refunds", ["refund", "return"]),
]

# Which role is the primary fact, and which carries the canonical revenue.
PRIMARY_PRIORITY = ["payments", "financials", "orders", "order_items", "refunds"]

CATALOG_SCHEMA = "table_name string, kind string, ordinal int, column_name string, data_type string"


def catalog_frame(spark: SparkSession, frames: dict[str, DataFrame],
                  table_kinds: dict[str, str]) -> DataFrame:
    """One row per (table, column) from the tables' schemas (metadata only)."""
    rows = []
    for name, df in frames.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, table_kinds.get(name), i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for every frame, computed as one union job."""
    return union_all([df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows")
                      for name, df in frames.items()])


def _facts(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("kind") == "fact")


def revenue_columns(catalog: DataFrame) -> DataFrame:
    """First column per fact whose name holds a revenue word and not 'id'; else null."""
    c = _facts(catalog)
    name = F.lower("column_name")
    hit = F.lit(False)
    for w in REVENUE_WORDS:
        hit = hit | name.contains(w)
    cand = c.where(hit & ~name.contains("id"))
    first = cand.groupBy("table_name").agg(F.min_by("column_name", "ordinal").alias("revenue_column"))
    return c.select("table_name").distinct().join(first, "table_name", "left")


def order_columns(catalog: DataFrame) -> DataFrame:
    """Order id column per fact: name without '_' equal to 'orderid', else ending in it."""
    c = _facts(catalog)
    squeezed = F.regexp_replace(F.lower("column_name"), "_", "")
    prio = F.when(squeezed == "orderid", 0).when(squeezed.endswith("orderid"), 1)
    cand = c.select("table_name", "ordinal", "column_name", prio.alias("p")).where(F.col("p").isNotNull())
    first = cand.groupBy("table_name").agg(
        F.min(F.struct("p", "ordinal", "column_name")).alias("m"))
    return (c.select("table_name").distinct()
            .join(first.select("table_name", F.col("m.column_name").alias("order_column")),
                  "table_name", "left"))


def role_of(name: F.Column) -> F.Column:
    lowered = F.lower(name)
    expr = None
    for role, patterns in ROLE_PATTERNS:
        cond = F.lit(False)
        for p in patterns:
            cond = cond | lowered.contains(p)
        expr = F.when(cond, role) if expr is None else expr.when(cond, role)
    return expr


def table_roles(catalog: DataFrame) -> DataFrame:
    return (_facts(catalog).select("table_name").distinct()
            .select("table_name", role_of(F.col("table_name")).alias("role")))


def _priority(role: F.Column) -> F.Column:
    expr = None
    for i, r in enumerate(PRIMARY_PRIORITY):
        expr = F.when(role == r, i) if expr is None else expr.when(role == r, i)
    return expr


def primary_fact(catalog: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Fact with the best-priority role (ties: smallest name); else the largest fact."""
    roles = table_roles(catalog).where(F.col("role").isNotNull())
    by_role = (roles.select("table_name", "role", _priority(F.col("role")).alias("p"))
               .where(F.col("p").isNotNull())
               .agg(F.min(F.struct("p", "table_name", "role")).alias("m"))
               .where(F.col("m").isNotNull())
               .select("m.table_name", "m.role"))
    if counts is None:
        return by_role
    largest = (counts.join(_facts(catalog).select("table_name").distinct(), "table_name", "left_semi")
               .agg(F.max_by("table_name", "rows").alias("table_name"))
               .select("table_name", F.lit(None).cast("string").alias("role")))
    return combine_rows([by_role.select(F.col("table_name").alias("r_t"), F.col("role").alias("r_r")),
                         largest.select(F.col("table_name").alias("l_t"))]).select(
        F.coalesce("r_t", "l_t").alias("table_name"), F.col("r_r").alias("role"))


def _choices(catalog: DataFrame) -> dict[str, tuple[str | None, str | None]]:
    """table -> (revenue column, order column); metadata collected for planning."""
    rev = revenue_columns(catalog)
    order = order_columns(catalog)
    rows = rev.join(order, "table_name", "full_outer").collect()
    return {r["table_name"]: (r["revenue_column"], r["order_column"]) for r in rows}


def _metric_row(name: str, df: DataFrame, revenue: str | None, order: str | None) -> DataFrame:
    total = (F.round(F.coalesce(F.sum(F.col(f"`{revenue}`").try_cast("double")), F.lit(0.0)), 2)
             if revenue else F.lit(None).cast("double"))
    orders = F.countDistinct(F.col(f"`{order}`")) if order else F.lit(None).cast("bigint")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), total.alias("total_revenue"),
                 orders.cast("bigint").alias("unique_orders"))
    aov = F.when(F.col("unique_orders") > 0,
                 F.round(F.col("total_revenue") / F.col("unique_orders"), 2))
    return agg.select(F.lit(name).alias("table_name"), "rows", "total_revenue",
                      "unique_orders", aov.alias("aov"))


def fact_metrics(frames: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    choices = _choices(catalog)
    return union_all([_metric_row(t, frames[t], *choices.get(t, (None, None)))
                      for t in frames if t in choices])


def canonical_table(catalog: DataFrame) -> str | None:
    """Highest-priority fact that has a revenue column, else the primary fact."""
    roles = {r["table_name"]: r["role"] for r in table_roles(catalog).collect()}
    rev = {r["table_name"]: r["revenue_column"] for r in revenue_columns(catalog).collect()}
    ranked = sorted((PRIMARY_PRIORITY.index(role), t) for t, role in roles.items()
                    if role in PRIMARY_PRIORITY and rev.get(t))
    if ranked:
        return ranked[0][1]
    p = primary_fact(catalog).collect()
    return p[0]["table_name"] if p else None


def table_with_role(catalog: DataFrame, role: str) -> str | None:
    names = sorted(r["table_name"] for r in table_roles(catalog).where(F.col("role") == role).collect())
    return names[0] if names else None


def canonical_revenue(frames: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    t = canonical_table(catalog)
    choices = _choices(catalog)
    return _metric_row(t, frames[t], *choices[t]).select("table_name", "total_revenue",
                                                         "unique_orders", "aov")


def gmv(frames: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    t = table_with_role(catalog, "order_items")
    rev, order = _choices(catalog)[t]
    df = frames[t]
    return df.agg(F.round(F.sum(F.col(f"`{rev}`").try_cast("double")), 2).alias("gmv"),
                  F.countDistinct(F.col(f"`{order}`")).alias("unique_orders")).select(
        F.lit(t).alias("table_name"), "gmv", "unique_orders")


def core_sales(frames: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    canon = canonical_revenue(frames, catalog).select("total_revenue", "unique_orders", "aov")
    g = gmv(frames, catalog).select("gmv")

    def rows_of(role: str, alias: str) -> DataFrame:
        t = table_with_role(catalog, role)
        if t is None:
            return frames[next(iter(frames))].limit(0).agg(F.lit(None).cast("bigint").alias(alias))
        return frames[t].agg(F.count(F.lit(1)).alias(alias))

    return combine_rows([canon, g, rows_of("payments", "payment_rows"),
                         rows_of("order_items", "item_rows"), rows_of("orders", "order_rows")]).select(
        "total_revenue", "unique_orders", "aov", "gmv", "payment_rows", "item_rows", "order_rows")


def dim_metrics(frames: dict[str, DataFrame], table_kinds: dict[str, str]) -> DataFrame:
    return row_counts({t: df for t, df in frames.items() if table_kinds.get(t) == "dim"})


def section_flags(catalog: DataFrame) -> DataFrame:
    """Which analytics sections the warehouse supports, from names only."""
    c = catalog.select(F.lower("table_name").alias("t"), "kind", F.lower("column_name").alias("c"))
    is_fact = F.col("t").startswith("fact_")
    return c.agg(
        F.bool_or((F.col("t") == "fact_payments") & F.col("c").contains("payment_type")).alias("has_payment_type"),
        (F.bool_or(F.col("t") == "dim_sellers")
         & F.bool_or(is_fact & F.col("c").contains("seller_id"))).alias("has_sellers"),
        F.bool_or(is_fact & (F.col("c").contains("date") | F.col("c").contains("timestamp")
                             | F.col("c").endswith("_at"))).alias("has_date_col"),
        F.bool_or(F.col("t") == "fact_reviews").alias("has_reviews"),
        F.bool_or(F.col("t") == "fact_sessions").alias("has_sessions"),
    ).select(*[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in
               ["has_payment_type", "has_sellers", "has_date_col", "has_reviews", "has_sessions"]])


def warehouse_catalog(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    return (catalog.join(counts, "table_name", "left")
            .select("table_name", "ordinal", "column_name", "data_type", "rows"))


def recompute_core_metrics(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Core metrics straight from the sources, independent of the warehouse."""
    p = payments.distinct().agg(F.sum("payment_value").alias("rev"),
                                F.countDistinct("order_id").alias("orders"))
    i = items.distinct().agg(F.sum("price").alias("gmv_raw"))
    one = combine_rows([p, i])
    total = F.round(F.col("rev"), 2)
    return one.select(F.explode(F.array(
        F.struct(F.lit("total_revenue").alias("metric"), total.alias("value")),
        F.struct(F.lit("unique_orders").alias("metric"), F.col("orders").cast("double").alias("value")),
        F.struct(F.lit("aov").alias("metric"),
                 F.round(F.try_divide(total, F.col("orders")), 2).alias("value")),
        F.struct(F.lit("gmv").alias("metric"), F.round("gmv_raw", 2).alias("value")),
    )).alias("m")).select("m.metric", "m.value")


def core_sales_long(core: DataFrame) -> DataFrame:
    return core.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ["total_revenue", "unique_orders", "aov", "gmv"]])).alias("m")).select("m.*")


def reconcile(left: DataFrame, right: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Full join of two (metric, value) tables; matched when both agree within tolerance."""
    l = left.select("metric", F.col("value").alias("warehouse_value"))
    r = right.select("metric", F.col("value").alias("recomputed_value"))
    j = l.join(r, "metric", "full_outer")
    matched = F.coalesce(F.abs(F.col("warehouse_value") - F.col("recomputed_value")) <= tolerance,
                         F.lit(False))
    return j.select("metric", "warehouse_value", "recomputed_value", matched.alias("matched"))


# --------------------------------------------------------------------------- jobs

class Warehouse:
    """The lazy warehouse of one source folder, with its catalog."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.frames = warehouse_frames(spark, base)
        self.kinds = kinds()
        self.catalog = catalog_frame(spark, self.frames, self.kinds)

    @property
    def facts(self) -> dict[str, DataFrame]:
        return {t: df for t, df in self.frames.items() if self.kinds[t] == "fact"}

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {t: df for t, df in self.frames.items() if self.kinds[t] == "dim"}


def find_revenue_column_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_columns(Warehouse(spark, base).catalog)


def find_order_column_job(spark: SparkSession, base: str) -> DataFrame:
    return order_columns(Warehouse(spark, base).catalog)


def table_role_job(spark: SparkSession, base: str) -> DataFrame:
    return table_roles(Warehouse(spark, base).catalog)


def primary_fact_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    if primary_fact(w.catalog).count() > 0:
        return primary_fact(w.catalog)
    return primary_fact(w.catalog, row_counts(w.facts))


def fact_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return fact_metrics(w.facts, w.catalog)


def dim_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return dim_metrics(w.frames, w.kinds)


def canonical_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return canonical_revenue(w.frames, w.catalog)


def gmv_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return gmv(w.frames, w.catalog)


def core_sales_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return core_sales(w.frames, w.catalog)


def section_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return section_flags(Warehouse(spark, base).catalog)


def warehouse_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return warehouse_catalog(w.catalog, row_counts(w.frames))


def recompute_core_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return recompute_core_metrics(s.shop_payments, s.shop_order_items)


def reconcile_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    s = Sources(spark, base)
    return reconcile(core_sales_long(core_sales(w.frames, w.catalog)),
                     recompute_core_metrics(s.shop_payments, s.shop_order_items))


FACT_METRICS_SQL = """
SELECT 'Fact_Orders' AS table_name, COUNT(*) AS rows, CAST(NULL AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT order_id) AS unique_orders, CAST(NULL AS DOUBLE) AS aov
FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'Fact_OrderItems', COUNT(*), ROUND(COALESCE(SUM(price), 0), 2), COUNT(DISTINCT order_id),
       ROUND(ROUND(COALESCE(SUM(price), 0), 2) / COUNT(DISTINCT order_id), 2)
FROM (SELECT DISTINCT * FROM shop_order_items)
UNION ALL
SELECT 'Fact_Payments', COUNT(*), ROUND(COALESCE(SUM(payment_value), 0), 2), COUNT(DISTINCT order_id),
       ROUND(ROUND(COALESCE(SUM(payment_value), 0), 2) / COUNT(DISTINCT order_id), 2)
FROM (SELECT DISTINCT * FROM shop_payments)
UNION ALL
SELECT 'Fact_Reviews', COUNT(*), NULL, COUNT(DISTINCT order_id), NULL
FROM (SELECT DISTINCT * FROM shop_reviews)
UNION ALL
SELECT 'Fact_Refunds', COUNT(*), ROUND(COALESCE(SUM(refund_amount), 0), 2), COUNT(DISTINCT order_id),
       ROUND(ROUND(COALESCE(SUM(refund_amount), 0), 2) / COUNT(DISTINCT order_id), 2)
FROM (SELECT DISTINCT * FROM item_refunds)
UNION ALL
SELECT 'Fact_Sessions', COUNT(*), NULL, NULL, NULL FROM (SELECT DISTINCT * FROM web_sessions)
UNION ALL
SELECT 'Fact_Pageviews', COUNT(*), NULL, NULL, NULL FROM (SELECT DISTINCT * FROM web_pageviews)
"""

CORE_SALES_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments), i AS (SELECT DISTINCT * FROM shop_order_items),
a AS (SELECT ROUND(SUM(payment_value), 2) AS total_revenue, COUNT(DISTINCT order_id) AS unique_orders,
             COUNT(*) AS payment_rows FROM p)
SELECT a.total_revenue, a.unique_orders, ROUND(a.total_revenue / a.unique_orders, 2) AS aov,
       (SELECT ROUND(SUM(price), 2) FROM i) AS gmv, a.payment_rows,
       (SELECT COUNT(*) FROM i) AS item_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS order_rows
FROM a
"""

RECOMPUTE_CORE_METRICS_SQL = """
WITH p AS (SELECT ROUND(SUM(payment_value), 2) AS rev, COUNT(DISTINCT order_id) AS n
           FROM (SELECT DISTINCT * FROM shop_payments)),
g AS (SELECT ROUND(SUM(price), 2) AS gmv FROM (SELECT DISTINCT * FROM shop_order_items))
SELECT 'total_revenue' AS metric, rev AS value FROM p
UNION ALL SELECT 'unique_orders', CAST(n AS DOUBLE) FROM p
UNION ALL SELECT 'aov', ROUND(rev / n, 2) FROM p
UNION ALL SELECT 'gmv', gmv FROM g
"""

GMV_SQL = """
SELECT 'Fact_OrderItems' AS table_name, ROUND(SUM(price), 2) AS gmv,
       COUNT(DISTINCT order_id) AS unique_orders
FROM (SELECT DISTINCT * FROM shop_order_items)
"""

CANONICAL_REVENUE_SQL = """
SELECT 'Fact_Payments' AS table_name, ROUND(COALESCE(SUM(payment_value), 0), 2) AS total_revenue,
       COUNT(DISTINCT order_id) AS unique_orders,
       ROUND(ROUND(COALESCE(SUM(payment_value), 0), 2) / COUNT(DISTINCT order_id), 2) AS aov
FROM (SELECT DISTINCT * FROM shop_payments)
"""

DIM_METRICS_SQL = """
SELECT 'Dim_Customers' AS table_name, COUNT(*) AS rows FROM shop_customers
UNION ALL SELECT 'Dim_Sellers', COUNT(*) FROM shop_sellers
UNION ALL SELECT 'Dim_Products', COUNT(*) FROM shop_products
UNION ALL SELECT 'Dim_Date', CAST(MAX(CAST(purchase_ts AS DATE)) - MIN(CAST(purchase_ts AS DATE)) + 1 AS BIGINT)
FROM shop_orders
"""
