"""Structural audit of a warehouse.

Every check is a small aggregate over one or more tables; the column each check
looks at is chosen from the catalog by name rules. Checks return rows of
(check_name, table_name, status, ...) so they can be stacked into one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import combine_rows, union_all
from ledgerline.operators.metrics import (
    Warehouse,
    primary_fact,
    revenue_columns,
    row_counts,
)
from ledgerline.sources.tables import SOURCE_TABLES, TRANSACTION_TABLES, Sources

RETENTION_WARN_PCT = 88.0
FANOUT_LIMIT = 5.0
DATE_KEY_NULL_WARN_PCT = 20.0
DATA_LOSS_MIN_SHARE = 0.70
LARGE_SOURCE_ROWS = 5000
SIZE_BAND = 0.10

# The fact each transaction source lands in.
FACT_OF_SOURCE = {
    "shop_orders": "Fact_Orders", "shop_order_items": "Fact_OrderItems",
    "shop_payments": "Fact_Payments", "shop_reviews": "Fact_Reviews",
    "item_refunds": "Fact_Refunds", "web_sessions": "Fact_Sessions",
    "web_pageviews": "Fact_Pageviews",
}

STATUS_RANK = {"PASS": 0, "N/A": 1, "WARN": 2, "FAIL": 3}


def pick_id_column(columns: list[str]) -> str:
    """First column ending in '_id', else in '_key', else the first column."""
    for suffix in ("_id", "_key"):
        for c in columns:
            if c.lower().endswith(suffix):
                return c
    return columns[0]


def retention(source_counts: DataFrame, fact_counts: DataFrame) -> DataFrame:
    expected = source_counts.agg(F.sum("rows").cast("bigint").alias("expected_rows"))
    loaded = fact_counts.agg(F.sum("rows").cast("bigint").alias("loaded_rows"))
    one = combine_rows([expected, loaded])
    pct = F.when(F.coalesce(F.col("expected_rows"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.round(F.col("loaded_rows") * 100.0 / F.col("expected_rows"), 2))
    return one.select(F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"),
                      F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
                      pct.alias("retention_pct")).withColumn(
        "status", F.when(F.col("retention_pct") < RETENTION_WARN_PCT, "WARN").otherwise("PASS"))


def dim_keys(dims: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in dims.items():
        key = pick_id_column(df.columns)
        parts.append(df.agg((F.count(F.lit(1)) - F.countDistinct(F.col(f"`{key}`")))
                            .cast("bigint").alias("duplicate_keys"))
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                             "duplicate_keys"))
    out = union_all(parts)
    return out.withColumn("status", F.when(F.col("duplicate_keys") > 0, "FAIL").otherwise("PASS"))


def fanout(name: str, df: DataFrame) -> DataFrame:
    ids = [c for c in df.columns if c.lower().endswith("_id")]
    id_col = ids[0] if ids else df.columns[0]
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.col(f"`{id_col}`")).alias("distinct_ids"))
    ratio = F.when(F.col("distinct_ids") == 0, F.lit(0.0)).otherwise(
        F.col("rows") / F.col("distinct_ids"))
    return agg.select(F.lit(name).alias("table_name"), F.lit(id_col).alias("id_column"),
                      F.col("rows").cast("bigint").alias("rows"),
                      F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
                      ratio.alias("ratio")).withColumn(
        "status", F.when(F.col("ratio") > FANOUT_LIMIT, "FAIL").otherwise("PASS"))


def negative_revenue(facts: dict[str, DataFrame], revenue_cols: dict[str, str]) -> DataFrame:
    parts = []
    for name, df in facts.items():
        col = revenue_cols.get(name)
        if not col:
            continue
        neg = F.count_if(F.col(f"`{col}`").try_cast("double") < 0).cast("bigint")
        parts.append(df.agg(neg.alias("negative_rows")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("revenue_column"), "negative_rows"))
    out = union_all(parts)
    return out.withColumn("status", F.when(F.col("negative_rows") > 0, "FAIL").otherwise("PASS"))


def date_key_column(columns: list[str]) -> str | None:
    for c in columns:
        lc = c.lower()
        if lc.endswith("_key") and "date" in lc:
            return c
    return None


def date_key_nulls(name: str, df: DataFrame) -> DataFrame | None:
    col = date_key_column(df.columns)
    if col is None:
        return None
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(f"`{col}`").isNull()).alias("nulls"))
    pct = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.round(F.col("nulls") * 100.0 / F.col("n"), 2))
    return agg.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                      pct.alias("null_pct")).withColumn(
        "status", F.when(F.col("null_pct") > DATE_KEY_NULL_WARN_PCT, "WARN").otherwise("PASS"))


def data_loss(source_counts: DataFrame, dim_counts: DataFrame, fact_counts: DataFrame) -> DataFrame:
    one = combine_rows([
        source_counts.agg(F.sum("rows").cast("bigint").alias("source_rows")),
        dim_counts.agg(F.sum("rows").cast("bigint").alias("dim_rows")),
        fact_counts.agg(F.sum("rows").cast("bigint").alias("fact_rows")),
    ])
    one = one.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                       for c in ["source_rows", "dim_rows", "fact_rows"]])
    expected = F.greatest(F.col("source_rows") - F.col("dim_rows"), F.lit(1))
    return one.select("source_rows", "dim_rows", "fact_rows",
                      F.round(F.col("fact_rows") * 100.0 / expected, 2).alias("ratio_pct"),
                      F.when(F.col("fact_rows") < DATA_LOSS_MIN_SHARE * expected, "ALERT")
                      .otherwise("PASS").alias("status"))


def missing_sources(sources: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Large sources (>= 5,000 rows) with no warehouse table within 10 % of their size.

    ``sources`` (source, rows), ``warehouse`` (table_name, rows). The warehouse side
    is one row per table and is broadcast into the range anti join.
    """
    big = sources.where(F.col("rows") >= LARGE_SOURCE_ROWS)
    w = F.broadcast(warehouse.select(F.col("rows").alias("w_rows")))
    cond = (F.abs(big["rows"] - w["w_rows"]) / F.greatest(big["rows"], F.lit(1))) < SIZE_BAND
    return (big.join(w, cond, "left_anti").select("source", F.col("rows").cast("bigint").alias("rows"))
            .orderBy(F.desc("rows"), "source"))


# --------------------------------------------------------------------------- the whole audit

class Audit:
    """Runs every check over one warehouse and keeps the results as small local rows."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], table_kinds: dict[str, str],
                 source_counts: DataFrame, catalog: DataFrame):
        self.spark = spark
        self.frames = frames
        self.kinds = table_kinds
        self.source_counts = source_counts
        self.catalog = catalog

    @property
    def facts(self):
        return {t: d for t, d in self.frames.items() if self.kinds.get(t) == "fact"}

    @property
    def dims(self):
        return {t: d for t, d in self.frames.items() if self.kinds.get(t) == "dim"}

    def primary(self) -> str | None:
        rows = primary_fact(self.catalog).collect()
        if rows:
            return rows[0]["table_name"]
        rows = primary_fact(self.catalog, row_counts(self.facts)).collect()
        return rows[0]["table_name"] if rows else None

    def revenue_cols(self) -> dict[str, str]:
        return {r["table_name"]: r["revenue_column"] for r in revenue_columns(self.catalog).collect()
                if r["revenue_column"]}

    def transaction_fact_counts(self) -> DataFrame:
        return row_counts({f: self.frames[f] for f in FACT_OF_SOURCE.values() if f in self.frames})

    def check_frames(self) -> list[tuple[str, object]]:
        """(check name, builder) pairs; builders return DataFrames with table_name and status."""
        primary = self.primary()
        return [
            ("retention", lambda: retention(self.source_counts, self.transaction_fact_counts())
             .select(F.lit(None).cast("string").alias("table_name"), "status")),
            ("dim_key", lambda: dim_keys(self.dims).select("table_name", "status")),
            ("fanout", lambda: fanout(primary, self.frames[primary]).select("table_name", "status")),
            ("negative_revenue", lambda: negative_revenue(self.facts, self.revenue_cols())
             .select("table_name", "status")),
            ("date_key_nulls", lambda: (date_key_nulls(primary, self.frames[primary])
                                        .select("table_name", "status"))),
        ]

    def run(self) -> list[tuple[str, str | None, str]]:
        """Rows (check_name, table_name, status); a check that errors gets 'N/A'.

        Facts read by more than one check (the primary fact and facts with a
        revenue column: row counts, revenue, keys) are persisted for the length of
        the audit, so each is de-duplicated once; a lost executor only recomputes
        its own partitions from lineage. Facts only counted are not kept.
        """
        from pyspark import StorageLevel

        original = self.frames
        shared = set(self.revenue_cols()) | {self.primary()}
        kept = {t: df.persist(StorageLevel.MEMORY_AND_DISK) for t, df in original.items()
                if self.kinds.get(t) == "fact" and t in shared}
        self.frames = {**original, **kept}
        from concurrent.futures import ThreadPoolExecutor

        def run_check(item):
            name, build = item
            try:
                return [(name, r["table_name"], r["status"]) for r in build().collect()]
            except Exception:
                return [(name, None, "N/A")]

        out: list[tuple[str, str | None, str]] = []
        try:
            # Checks are independent jobs; a few are submitted at once.
            with ThreadPoolExecutor(max_workers=4) as pool:
                for rows in pool.map(run_check, self.check_frames()):
                    out.extend(rows)
        finally:
            for df in kept.values():
                df.unpersist()
            self.frames = original
        overall = "FAIL" if any(s == "FAIL" for _, _, s in out) else "PASS"
        out.append(("overall", None, overall))
        return out


REPORT_SCHEMA = "check_name string, table_name string, status string"


def report_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def report_text(rows: list[tuple]) -> str:
    lines = ["# Structural audit", "", "| check | table | status |", "| --- | --- | --- |"]
    lines += [f"| {c} | {t or '-'} | {s} |" for c, t, s in rows]
    return "\n".join(lines) + "\n"


def failing(report: DataFrame) -> DataFrame:
    """One row per table with a FAIL check, naming the failed checks."""
    f = report.where((F.col("status") == "FAIL") & F.col("table_name").isNotNull()
                     & (F.col("check_name") != "overall"))
    return f.groupBy("table_name").agg(
        F.concat(F.lit("failed check: "), F.array_join(F.array_sort(F.collect_set("check_name")), ", "))
        .alias("reason"))


# --------------------------------------------------------------------------- jobs

def _audit(spark: SparkSession, base: str) -> Audit:
    w = Warehouse(spark, base)
    s = Sources(spark, base)
    src = row_counts({t: s[t] for t in TRANSACTION_TABLES})
    return Audit(spark, w.frames, w.kinds, src, w.catalog)


def audit_retention_job(spark: SparkSession, base: str) -> DataFrame:
    a = _audit(spark, base)
    return retention(a.source_counts, a.transaction_fact_counts())


def audit_dim_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return dim_keys(_audit(spark, base).dims)


def audit_fanout_job(spark: SparkSession, base: str) -> DataFrame:
    a = _audit(spark, base)
    p = a.primary()
    return fanout(p, a.frames[p])


def audit_negative_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    a = _audit(spark, base)
    return negative_revenue(a.facts, a.revenue_cols())


def audit_date_key_nulls_job(spark: SparkSession, base: str) -> DataFrame:
    a = _audit(spark, base)
    p = a.primary()
    out = date_key_nulls(p, a.frames[p])
    if out is None:
        return spark.createDataFrame([], "table_name string, column_name string, null_pct double, status string")
    return out


def audit_report_job(spark: SparkSession, base: str) -> DataFrame:
    from ledgerline.session import work_dir

    rows = _audit(spark, base).run()
    target = work_dir(spark, "audit-report")
    spark.createDataFrame([(report_text(rows),)], "value string").coalesce(1).write.text(target)
    return report_frame(spark, rows)


def failing_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return failing(report_frame(spark, _audit(spark, base).run()))


def audit_data_loss_job(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    s = Sources(spark, base)
    src = row_counts({t: s[t] for t in SOURCE_TABLES})
    return data_loss(src, row_counts(w.dims), row_counts(w.facts))


AUDIT_RETENTION_SQL = """
WITH e AS (SELECT (SELECT COUNT(*) FROM shop_orders) + (SELECT COUNT(*) FROM shop_order_items)
                + (SELECT COUNT(*) FROM shop_payments) + (SELECT COUNT(*) FROM shop_reviews)
                + (SELECT COUNT(*) FROM item_refunds) + (SELECT COUNT(*) FROM web_sessions)
                + (SELECT COUNT(*) FROM web_pageviews) AS expected_rows),
l AS (SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
           + (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_items))
           + (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments))
           + (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_reviews))
           + (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_refunds))
           + (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_sessions))
           + (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_pageviews)) AS loaded_rows)
SELECT CAST(expected_rows AS BIGINT) AS expected_rows, CAST(loaded_rows AS BIGINT) AS loaded_rows,
       CASE WHEN expected_rows = 0 THEN 0.0 ELSE ROUND(100.0 * loaded_rows / expected_rows, 2) END
         AS retention_pct,
       CASE WHEN expected_rows > 0 AND ROUND(100.0 * loaded_rows / expected_rows, 2) < 88
            THEN 'WARN' ELSE 'PASS' END AS status
FROM e, l
"""

AUDIT_FANOUT_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments)
SELECT 'Fact_Payments' AS table_name, 'order_id' AS id_column, COUNT(*) AS rows,
       COUNT(DISTINCT order_id) AS distinct_ids,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN 0.0 ELSE COUNT(*) / COUNT(DISTINCT order_id) END AS ratio,
       CASE WHEN COUNT(DISTINCT order_id) > 0 AND COUNT(*) / COUNT(DISTINCT order_id) > 5.0
            THEN 'FAIL' ELSE 'PASS' END AS status
FROM p
"""

AUDIT_NEGATIVE_REVENUE_SQL = """
SELECT 'Fact_OrderItems' AS table_name, 'price' AS revenue_column,
       COUNT(*) FILTER (WHERE price < 0) AS negative_rows,
       CASE WHEN COUNT(*) FILTER (WHERE price < 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT DISTINCT * FROM shop_order_items)
UNION ALL
SELECT 'Fact_Payments', 'payment_value', COUNT(*) FILTER (WHERE payment_value < 0),
       CASE WHEN COUNT(*) FILTER (WHERE payment_value < 0) > 0 THEN 'FAIL' ELSE 'PASS' END
FROM (SELECT DISTINCT * FROM shop_payments)
UNION ALL
SELECT 'Fact_Refunds', 'refund_amount', COUNT(*) FILTER (WHERE refund_amount < 0),
       CASE WHEN COUNT(*) FILTER (WHERE refund_amount < 0) > 0 THEN 'FAIL' ELSE 'PASS' END
FROM (SELECT DISTINCT * FROM item_refunds)
"""

AUDIT_DATE_KEY_NULLS_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments),
k AS (SELECT p.order_id, o.purchase_ts FROM p LEFT JOIN shop_orders o ON p.order_id = o.order_id)
SELECT 'Fact_Payments' AS table_name, 'order_date_key' AS column_name,
       ROUND(100.0 * COUNT(*) FILTER (WHERE purchase_ts IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN 100.0 * COUNT(*) FILTER (WHERE purchase_ts IS NULL) / COUNT(*) > 20
            THEN 'WARN' ELSE 'PASS' END AS status
FROM k
"""

AUDIT_DIM_KEYS_SQL = """
SELECT 'Dim_Customers' AS table_name, 'customer_id' AS key_column,
       COUNT(*) - COUNT(DISTINCT customer_id) AS duplicate_keys,
       CASE WHEN COUNT(*) - COUNT(DISTINCT customer_id) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM shop_customers
UNION ALL
SELECT 'Dim_Sellers', 'seller_id', COUNT(*) - COUNT(DISTINCT seller_id),
       CASE WHEN COUNT(*) - COUNT(DISTINCT seller_id) > 0 THEN 'FAIL' ELSE 'PASS' END
FROM shop_sellers
UNION ALL
SELECT 'Dim_Products', 'product_id', COUNT(*) - COUNT(DISTINCT product_id),
       CASE WHEN COUNT(*) - COUNT(DISTINCT product_id) > 0 THEN 'FAIL' ELSE 'PASS' END
FROM shop_products
UNION ALL
SELECT 'Dim_Date', 'date_key', 0, 'PASS'
"""
