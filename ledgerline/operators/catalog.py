"""Checks over the names and sizes of sources and warehouse tables.

All of these work on small metadata frames (one row per table, file or column)
that Spark derives from schemas and row counts, so a lake with many datasets is
one job per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import union_all
from ledgerline.operators.audit import missing_sources
from ledgerline.operators.metrics import Warehouse, row_counts
from ledgerline.plans.star import WAREHOUSE
from ledgerline.sources import landing
from ledgerline.sources.tables import SOURCE_TABLES, Sources

# Abbreviations expanded when a column-name part equals the key exactly.
ABBREVIATIONS = {
    "txn": "transaction", "cust": "customer", "amt": "amount", "qty": "quantity",
    "pmt": "payment", "ref": "reference", "dt": "date", "nm": "name", "prc": "price",
    "ord": "order", "prod": "product", "inv": "invoice", "cat": "category", "src": "source",
    "dest": "destination", "addr": "address", "desc": "description", "cnt": "count",
    "no": "number", "num": "number", "pct": "percent", "curr": "currency",
    "dept": "department", "mgr": "manager",
}

# Columns some analyses need, by source table.
REQUESTED_COLUMNS = {
    "shop_orders": ["delivered_ts", "estimated_delivery", "customer_state"],
    "shop_order_items": ["seller_id", "price", "product_category"],
    "shop_payments": ["payment_type", "payment_value", "payment_date"],
    "web_sessions": ["utm_source", "order_id"],
}

LARGE_SOURCE_ROWS = 5000


def normalize_name(name: F.Column) -> F.Column:
    """lower, trim, non-alphanumerics -> '_', empty parts dropped, abbreviations expanded."""
    abbrev = F.create_map(*[F.lit(x) for kv in ABBREVIATIONS.items() for x in kv])
    parts = F.filter(F.split(F.regexp_replace(F.trim(F.lower(name)), "[^a-z0-9]", "_"), "_"),
                     lambda p: p != "")
    expanded = F.transform(parts, lambda p: F.coalesce(F.try_element_at(abbrev, p), p))
    return F.array_join(expanded, "_")


def column_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(t, f.name) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "source string, column_name string")


def csv_header_names(headers: DataFrame) -> DataFrame:
    """(source, column_name) from (path, header) rows."""
    return headers.select(F.col("path").alias("source"), F.explode("header").alias("column_name")).distinct()


def normalized_columns(names: DataFrame) -> DataFrame:
    return names.select("source", "column_name", normalize_name(F.col("column_name")).alias("normalized"))


def column_check(spark: SparkSession, tables: dict[str, DataFrame],
                 requested: dict[str, list[str]] | None = None) -> DataFrame:
    req = requested or REQUESTED_COLUMNS
    want = spark.createDataFrame([(t, c) for t, cs in req.items() for c in cs],
                                 "table_name string, missing_column string")
    have = column_names(spark, {t: tables[t] for t in req if t in tables}).select(
        F.col("source").alias("table_name"), F.col("column_name").alias("missing_column"))
    available = have.groupBy("table_name").agg(F.array_sort(F.collect_list("missing_column")).alias("available"))
    return (want.join(have, ["table_name", "missing_column"], "left_anti")
            .join(available, "table_name", "left"))


def auto_fact_name(words: F.Column) -> F.Column:
    caps = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.concat(F.lit("Fact_"), F.array_join(caps, "_"))


def plan_coverage(source_rows: DataFrame, planned: list[str], prefix: DataFrame) -> DataFrame:
    """Large sources that no plan entry uses, each with an automatic fact table name.

    ``source_rows``: (dataset, view_name, rows); ``prefix``: (dataset, word).
    """
    # The plan names source tables; a landed file of the same name is another source.
    used = F.col("dataset").isNull() & F.col("view_name").isin(planned)
    unused = source_rows.where(~used & (F.col("rows") >= LARGE_SOURCE_ROWS))
    words = F.filter(F.split(F.lower("view_name"), r"[_\-\s]+"), lambda w: w != "")
    per_ds = prefix.groupBy("dataset").agg(F.collect_set("word").alias("prefix"))
    u = unused.join(per_ds, "dataset", "left")
    kept = F.filter(words, lambda w: ~w.isin(landing.NOISE_WORDS)
                    & ~F.coalesce(F.array_contains(F.col("prefix"), w), F.lit(False)))
    return u.select("dataset", "view_name", F.col("rows").cast("bigint").alias("rows"),
                    auto_fact_name(kept).alias("auto_name"))


# --------------------------------------------------------------------------- jobs

def normalize_column_names_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    tables = column_names(spark, {t: s[t] for t in SOURCE_TABLES})
    headers = csv_header_names(landing.csv_headers(landing.landing_files(spark, base)))
    return normalized_columns(tables.unionByName(headers))


def column_check_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return column_check(spark, {t: s[t] for t in REQUESTED_COLUMNS})


def _file_sources(spark: SparkSession, base: str) -> DataFrame:
    return landing.source_row_counts(landing.landing_files(spark, base))


def plan_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    planned = sorted({src for spec in WAREHOUSE for src in spec.sources})
    tables = row_counts({t: s[t] for t in SOURCE_TABLES}).select(
        F.lit(None).cast("string").alias("dataset"), F.col("table_name").alias("view_name"), "rows")
    files = _file_sources(spark, base).select("dataset", "view_name", "rows")
    files = files.groupBy("dataset", "view_name").agg(F.sum("rows").alias("rows"))
    prefix = landing.prefix_words(landing.inventory(landing.landing_files(spark, base)))
    return plan_coverage(union_all([tables, files]), planned, prefix)


def missing_sources_job(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    tables = row_counts({t: s[t] for t in SOURCE_TABLES}).select(F.col("table_name").alias("source"), "rows")
    files = _file_sources(spark, base).select(
        F.concat_ws("/", "dataset", "view_name").alias("source"), "rows")
    w = Warehouse(spark, base)
    return missing_sources(union_all([tables, files]), row_counts(w.frames))


COLUMN_CHECK_SQL = """
WITH req(table_name, missing_column) AS (VALUES
  ('shop_orders', 'delivered_ts'), ('shop_orders', 'estimated_delivery'), ('shop_orders', 'customer_state'),
  ('shop_order_items', 'seller_id'), ('shop_order_items', 'price'), ('shop_order_items', 'product_category'),
  ('shop_payments', 'payment_type'), ('shop_payments', 'payment_value'), ('shop_payments', 'payment_date'),
  ('web_sessions', 'utm_source'), ('web_sessions', 'order_id')),
have AS (SELECT table_name, column_name FROM information_schema.columns),
av AS (SELECT table_name, list_sort(list(column_name)) AS available FROM have GROUP BY 1)
SELECT r.table_name, r.missing_column, av.available
FROM req r LEFT JOIN av ON r.table_name = av.table_name
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.table_name = r.table_name AND h.column_name = r.missing_column)
"""
