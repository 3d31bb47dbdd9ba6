"""Declarative star-schema warehouse over the marketplace sources.

A warehouse is a list of :class:`TableSpec` objects. Each spec names its source
tables and a function that returns the table as a lazy DataFrame, so every audit
and metric can run on the plan directly (Catalyst prunes what it does not need),
while :func:`build_all` writes the tables one by one and records each outcome.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import date_key
from ledgerline.session import path_exists, work_dir
from ledgerline.sources.tables import Sources


@dataclass
class TableSpec:
    """One warehouse table: its name, kind ('dim' or 'fact'), sources and builder."""

    name: str
    kind: str
    sources: list[str]
    build: Callable[[Sources], DataFrame]
    notes: str = field(default="")


# --------------------------------------------------------------------------- building blocks

def dim_date(dates: DataFrame, column: str) -> DataFrame:
    """Every calendar day from the first to the last value of ``column``.

    Only the two bounds are aggregated; the days are generated from them, so the
    work does not grow with the number of source rows.
    """
    bounds = dates.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    dow = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")  # 1 = Monday .. 7 = Sunday
    return days.select(
        date_key(F.col("date")).alias("date_key"),
        F.col("date"),
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def date_keys_union(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct dates (set union) of several date or timestamp columns, nulls ignored."""
    dates = F.explode(F.array(*[F.to_date(c) for c in columns])).alias("date")
    u = df.select(dates).where(F.col("date").isNotNull()).distinct()
    return u.select(date_key(F.col("date")).alias("date_key"), "date")


def fk_lookup(fact: DataFrame, dim: DataFrame, on: str, take: list[str]) -> DataFrame:
    """Left join of a fact to a dimension key: unresolved keys give nulls, rows stay."""
    return fact.join(dim.select(on, *take), on, "left")


def with_order_date_key(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Append order_date_key (yyyymmdd of the order's purchase) to a fact keyed by order_id.

    Orders are unique by order_id, so the left join never multiplies fact rows.
    """
    keys = orders.select("order_id", date_key(F.col("purchase_ts")).alias("order_date_key"))
    return fact.join(keys, "order_id", "left").select(*fact.columns, "order_date_key")


def unique_dim(df: DataFrame, key: str, order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest row in a declared column order (deterministic).

    An aggregation rather than a window, so a key shared by very many rows is
    reduced map-side instead of landing in one task.
    """
    order = order_by or [c for c in df.columns if c != key]
    rest = [c for c in df.columns if c != key and c not in order]
    best = df.groupBy(key).agg(F.min(F.struct(*[F.col(f"`{c}`") for c in order + rest])).alias("__r"))
    return best.select(*[F.col(f"`{key}`") if c == key else F.col(f"__r.`{c}`").alias(c) for c in df.columns])


def union_sources(frames: dict[str, DataFrame], tag: str = "source_system") -> DataFrame:
    """Stack sources with different columns by name, tagging each row with its source."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


# --------------------------------------------------------------------------- the warehouse

def _dim_products(s: Sources) -> DataFrame:
    names = s.category_names.select("category_name", "category_name_english")
    return s.shop_products.join(names, "category_name", "left").select(
        *s.shop_products.columns, "category_name_english")


def _items(s: Sources) -> DataFrame:
    return with_order_date_key(s.shop_order_items.dropDuplicates(["order_id", "order_item_id"]), s.shop_orders)


def _payments(s: Sources) -> DataFrame:
    return with_order_date_key(s.shop_payments.dropDuplicates(["order_id", "payment_sequential"]), s.shop_orders)


# Orders, reviews and sessions land once; rows of the other facts repeat only as whole copies,
# which their keys tell.
WAREHOUSE: list[TableSpec] = [
    TableSpec("Dim_Date", "dim", ["shop_orders"],
              lambda s: dim_date(s.shop_orders, "purchase_ts")),
    TableSpec("Dim_Customers", "dim", ["shop_customers"], lambda s: s.shop_customers),
    TableSpec("Dim_Sellers", "dim", ["shop_sellers"], lambda s: s.shop_sellers),
    TableSpec("Dim_Products", "dim", ["shop_products", "category_names"], _dim_products),
    TableSpec("Fact_Orders", "fact", ["shop_orders"], lambda s: s.shop_orders),
    TableSpec("Fact_OrderItems", "fact", ["shop_order_items", "shop_orders"], _items),
    TableSpec("Fact_Payments", "fact", ["shop_payments", "shop_orders"], _payments),
    TableSpec("Fact_Reviews", "fact", ["shop_reviews"], lambda s: s.shop_reviews),
    TableSpec("Fact_Refunds", "fact", ["item_refunds"], lambda s: s.item_refunds.dropDuplicates(["refund_id"])),
    TableSpec("Fact_Sessions", "fact", ["web_sessions"], lambda s: s.web_sessions),
    TableSpec("Fact_Pageviews", "fact", ["web_pageviews"], lambda s: s.web_pageviews.dropDuplicates(["website_pageview_id"])),
]


def build_order(specs: list[TableSpec]) -> list[TableSpec]:
    """Date dimension first, then the other dimensions, then facts (stable otherwise)."""
    def rank(t: TableSpec) -> int:
        if t.kind == "dim" and t.name.lower().startswith("dim_date"):
            return 0
        return 1 if t.kind == "dim" else 2
    return sorted(specs, key=rank)


def warehouse_frames(spark: SparkSession, base: str,
                     specs: list[TableSpec] | None = None) -> dict[str, DataFrame]:
    """The warehouse as lazy DataFrames, in build order."""
    s = Sources(spark, base)
    return {t.name: t.build(s) for t in build_order(specs or WAREHOUSE)}


def kinds(specs: list[TableSpec] | None = None) -> dict[str, str]:
    return {t.name: t.kind for t in (specs or WAREHOUSE)}


def nested_columns(df: DataFrame) -> list[str]:
    """Columns that are not scalar (struct, map or array)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType))]


BUILD_RESULT_SCHEMA = "table_name string, kind string, status string, rows bigint, error string"


def _build_one(spark: SparkSession, src: Sources, spec: TableSpec, target: str, fmt: str):
    path = f"{target.rstrip('/')}/{spec.name}"
    try:
        df = spec.build(src)
        nested = nested_columns(df)
        if nested:
            raise ValueError(f"nested columns are not allowed: {', '.join(nested)}")
        obs = Observation(f"rows_{spec.name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
        rows = int(obs.get["rows"])
        spark.read.format(fmt).load(path).schema  # missing after the write -> error
        if spec.kind == "fact" and rows == 0:
            raise ValueError("fact table is empty")
        return (spec.name, spec.kind, "built", rows, None), path
    except Exception as exc:
        return (spec.name, spec.kind, "failed", None, str(exc).splitlines()[0][:500]), None


def build_all(spark: SparkSession, base: str, target: str,
              specs: list[TableSpec] | None = None,
              fmt: str = "parquet", concurrency: int = 4, need_fact: bool = True) -> tuple[DataFrame, dict[str, str]]:
    """Write every table of the warehouse under ``target`` and record each outcome.

    Tables are written in build order: the date dimension first, then the other
    dimensions, then the facts; tables within one of these stages are independent
    and are written by concurrent jobs. The row count is observed in the same job
    as the write. A table that errors, is missing after the write, has nested
    columns, or is an empty fact is recorded as 'failed' and the rest go on.
    Raises when ``need_fact`` is set and no fact table was built. Returns (result rows, table -> path).
    """
    from concurrent.futures import ThreadPoolExecutor

    src = Sources(spark, base)
    ordered = build_order(specs or WAREHOUSE)
    stages: list[list[TableSpec]] = []
    for spec in ordered:
        rank = 0 if spec.kind == "dim" and spec.name.lower().startswith("dim_date") else (
            1 if spec.kind == "dim" else 2)
        if not stages or stages[-1][0][0] != rank:
            stages.append([(rank, spec)])
        else:
            stages[-1].append((rank, spec))
    results = []
    paths: dict[str, str] = {}
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        for stage in stages:
            for row, path in pool.map(lambda rs: _build_one(spark, src, rs[1], target, fmt), stage):
                results.append(row)
                if path:
                    paths[row[0]] = path
    if need_fact and not any(r[1] == "fact" and r[2] == "built" for r in results):
        raise RuntimeError("no fact table was built")
    return spark.createDataFrame(results, BUILD_RESULT_SCHEMA), paths


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> int:
    """Append rows to a warehouse table, creating it on first use.

    The existing table's schema is fixed: appending a frame whose column names or
    types differ raises instead of writing. ``partition_by`` names the last column of ``df``
    if the table is partitioned by it. Returns the rows appended (observed in the same job
    as the write).
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        current = spark.read.format(fmt).load(path).schema
        want = [(f.name, f.dataType.simpleString()) for f in current.fields]
        got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        if want != got:
            raise ValueError(f"schema of {path} is {want}, rows to append have {got}")
    obs = Observation("appended")
    write = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
    (write.partitionBy(partition_by) if partition_by else write).save(path)
    return int(obs.get["rows"])


def read_warehouse(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: spark.read.format(fmt).load(p) for name, p in paths.items()}


# --------------------------------------------------------------------------- jobs

def build_star_schema_job(spark: SparkSession, base: str) -> DataFrame:
    target = work_dir(spark, "warehouse")
    result, _ = build_all(spark, base, target)
    return result.select("table_name", "kind", "status", "rows")


def dim_date_job(spark: SparkSession, base: str) -> DataFrame:
    return dim_date(Sources(spark, base).shop_orders, "purchase_ts")


def order_date_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return date_keys_union(Sources(spark, base).shop_orders,
                           ["purchase_ts", "delivered_ts", "estimated_delivery"])


def fact_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Order lines with customer, date key and category resolved; no line is dropped."""
    lines = items.distinct()
    o = orders.select("order_id", "customer_id", date_key(F.col("purchase_ts")).alias("order_date_key"))
    p = products.select("product_id", "category_name")
    names = categories.select("category_name", "category_name_english")
    return (lines.join(o, "order_id", "left")
            .join(p, "product_id", "left")
            .join(names, "category_name", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value", "customer_id", "order_date_key", "category_name",
                    "category_name_english"))


def fact_order_items_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return fact_order_items(s.shop_order_items, s.shop_orders, s.shop_products, s.category_names)


def dim_geography(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per zip prefix with its most frequent city and state (ties: smallest text)."""
    rows = (customers.select("zip_prefix", "city", "state")
            .unionByName(sellers.select("zip_prefix", "city", "state")))
    counts = rows.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("source_rows"))

    def mode(col: str) -> DataFrame:
        v = rows.select("zip_prefix", F.trim(F.col(col)).alias("v")).where(F.col("v").isNotNull())
        freq = v.groupBy("zip_prefix", "v").agg(F.count(F.lit(1)).alias("n"))
        # Most frequent first, then the smallest text: min of (-n, v).
        best = freq.groupBy("zip_prefix").agg(F.min(F.struct((-F.col("n")).alias("k"), "v")).alias("b"))
        return best.select("zip_prefix", F.col("b.v").alias(col))

    return (counts.join(mode("city"), "zip_prefix", "left")
            .join(mode("state"), "zip_prefix", "left")
            .select("zip_prefix", "city", "state", "source_rows"))


def dim_geography_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return dim_geography(s.shop_customers, s.shop_sellers)


def category_catalog_merge(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Full outer merge of the catalog's categories with the translation list."""
    left = (products.where(F.col("category_name").isNotNull())
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("products")))
    right = categories.select("category_name", "category_name_english",
                              F.lit(True).alias("listed"))
    j = left.join(right, "category_name", "full_outer")
    return j.select("category_name", "category_name_english",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.col("products").isNotNull().alias("in_catalog"),
                    F.coalesce(F.col("listed"), F.lit(False)).alias("in_translation"))


def category_catalog_merge_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return category_catalog_merge(s.shop_products, s.category_names)


DIM_DATE_SQL = """
WITH b AS (SELECT CAST(MIN(purchase_ts) AS DATE) AS lo, CAST(MAX(purchase_ts) AS DATE) AS hi
           FROM shop_orders),
d AS (SELECT CAST(x AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(x))
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM d
"""

ORDER_DATE_KEYS_SQL = """
WITH d AS (SELECT CAST(purchase_ts AS DATE) AS date FROM shop_orders
           UNION SELECT CAST(delivered_ts AS DATE) FROM shop_orders
           UNION SELECT estimated_delivery FROM shop_orders)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date FROM d WHERE date IS NOT NULL
"""

FACT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.customer_id, CAST(strftime(CAST(o.purchase_ts AS DATE), '%Y%m%d') AS INTEGER) AS order_date_key,
       p.category_name, c.category_name_english
FROM (SELECT DISTINCT * FROM shop_order_items) i
LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN shop_products p ON i.product_id = p.product_id
LEFT JOIN category_names c ON p.category_name = c.category_name
"""

DIM_GEOGRAPHY_SQL = """
WITH r AS (SELECT zip_prefix, city, state FROM shop_customers
           UNION ALL SELECT zip_prefix, city, state FROM shop_sellers),
n AS (SELECT zip_prefix, COUNT(*) AS source_rows FROM r GROUP BY 1),
c AS (SELECT zip_prefix, trim(city) AS v, COUNT(*) AS k FROM r WHERE city IS NOT NULL GROUP BY 1, 2),
s AS (SELECT zip_prefix, trim(state) AS v, COUNT(*) AS k FROM r WHERE state IS NOT NULL GROUP BY 1, 2),
cb AS (SELECT zip_prefix, v FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY zip_prefix
         ORDER BY k DESC, v) AS rn FROM c) WHERE rn = 1),
sb AS (SELECT zip_prefix, v FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY zip_prefix
         ORDER BY k DESC, v) AS rn FROM s) WHERE rn = 1)
SELECT n.zip_prefix, cb.v AS city, sb.v AS state, n.source_rows
FROM n LEFT JOIN cb ON n.zip_prefix = cb.zip_prefix LEFT JOIN sb ON n.zip_prefix = sb.zip_prefix
"""

CATEGORY_CATALOG_MERGE_SQL = """
WITH l AS (SELECT category_name, COUNT(*) AS products FROM shop_products
           WHERE category_name IS NOT NULL GROUP BY 1)
SELECT COALESCE(l.category_name, c.category_name) AS category_name, c.category_name_english,
       COALESCE(l.products, 0) AS products, l.category_name IS NOT NULL AS in_catalog,
       c.category_name IS NOT NULL AS in_translation
FROM l FULL OUTER JOIN category_names c ON l.category_name = c.category_name
"""
