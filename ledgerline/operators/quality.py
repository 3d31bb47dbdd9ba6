"""Data quality of the sources: rule violations, referential gaps and a gating score.

Every rule is a conditional count inside one aggregate per table; foreign keys
are checked by an anti join after the child side is pre-aggregated per key, so a
key that holds a large share of the rows becomes a single row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import combine_rows, union_all
from ledgerline.functions.text import norm_text
from ledgerline.sources.tables import Sources

PASS_SCORE = 60

# rule -> (table, severity, condition on a row); counted over all rows, repeats included.
ROW_RULES = [
    ("negative_price", "shop_order_items", "high", lambda: F.col("price") < 0),
    ("missing_price", "shop_order_items", "medium", lambda: F.col("price").isNull()),
    ("delivered_before_purchase", "shop_orders", "high",
     lambda: F.col("delivered_ts") < F.col("purchase_ts")),
    ("status_format", "shop_orders", "low",
     lambda: F.col("order_status") != norm_text(F.col("order_status"))),
    ("bad_review_score", "shop_reviews", "medium",
     lambda: F.col("review_score").isNull() | ~F.col("review_score").between(1, 5)),
    ("zero_payment", "shop_payments", "low", lambda: F.col("payment_value") == 0),
]

# rule -> table whose repeated whole rows are counted.
REPEAT_RULES = [
    ("repeated_rows_items", "shop_order_items", "medium"),
    ("repeated_rows_payments", "shop_payments", "medium"),
    ("repeated_rows_refunds", "item_refunds", "medium"),
    ("repeated_rows_pageviews", "web_pageviews", "medium"),
]

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("shop_reviews", "order_id", "shop_orders", "order_id"),
    ("item_refunds", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "website_session_id", "web_sessions", "website_session_id"),
    ("web_pageviews", "website_session_id", "web_sessions", "website_session_id"),
]

FINDINGS_SCHEMA = "rule string, table_name string, violations bigint, severity string"


def quality_findings(src: Sources) -> DataFrame:
    parts = []
    by_table: dict[str, list] = {}
    for rule, table, sev, cond in ROW_RULES:
        by_table.setdefault(table, []).append((rule, sev, cond))
    for table, rules in by_table.items():
        agg = src[table].agg(*[F.count_if(F.coalesce(cond(), F.lit(False))).alias(rule)
                               for rule, _, cond in rules])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.col(rule).cast("bigint").alias("violations"), F.lit(sev).alias("severity"))
            for rule, sev, _ in rules])).alias("r")).select("r.*"))
    for rule, table, sev in REPEAT_RULES:
        df = src[table]
        total = df.agg(F.count(F.lit(1)).alias("t"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        one = combine_rows([total, distinct])
        parts.append(one.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                                (F.col("t") - F.col("d")).cast("bigint").alias("violations"),
                                F.lit(sev).alias("severity")))
    return union_all(parts)


def referential_gaps(src: Sources, keys: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in keys or FOREIGN_KEYS:
        per_key = (src[child].where(F.col(ccol).isNotNull())
                   .groupBy(F.col(ccol).alias("k")).agg(F.count(F.lit(1)).alias("n")))
        parents = src[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull())
        orphans = per_key.join(parents, "k", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                                 F.count(F.lit(1)).cast("bigint").alias("orphan_keys"))
                     .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_keys"))
    return union_all(parts)


GATE_TABLES = ["shop_customers", "shop_sellers", "shop_products", "shop_orders", "shop_order_items",
               "shop_payments", "shop_reviews", "item_refunds", "web_sessions", "web_pageviews"]


# What tells the rows of a table apart.
ROW_KEYS = {
    "shop_customers": ["customer_id"], "shop_sellers": ["seller_id"], "shop_products": ["product_id"],
    "shop_orders": ["order_id"], "shop_order_items": ["order_id", "order_item_id"],
    "shop_payments": ["order_id", "payment_sequential"], "shop_reviews": ["review_id", "order_id"],
    "item_refunds": ["refund_id"], "web_sessions": ["website_session_id"], "web_pageviews": ["website_pageview_id"],
}


def quality_score(src: Sources) -> DataFrame:
    """score = round(100 * mean(completeness, uniqueness, validity, referential)).

    completeness: share of non-null cells; uniqueness: share of rows that repeat
    neither a row nor a key; validity: 1 - rule violations / rows of the rule tables;
    referential: 1 - orphan rows / rows of the child tables. Each lies in [0, 1]
    and only rises when the data gets cleaner.
    """
    cells = []
    for t in GATE_TABLES:
        df = src[t]
        cols = df.columns
        nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in cols), F.lit(0))
        cells.append(df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("nulls"))
                     .select(F.lit(t).alias("t"), "rows", "nulls", F.lit(len(cols)).alias("ncols")))
    c = union_all(cells)
    comp = c.agg(F.sum("rows").alias("all_rows"),
                 (1 - F.try_divide(F.sum("nulls"), F.sum(F.col("rows") * F.col("ncols")))).alias("completeness"))
    dup = union_all([src[t].select(*ROW_KEYS[t]).distinct().agg(F.count(F.lit(1)).alias("d")) for t in GATE_TABLES]).agg(
        F.sum("d").alias("distinct_rows"))
    f = quality_findings(src).where(~F.col("rule").startswith("repeated_rows"))
    rule_rows = c.where(F.col("t").isin(sorted({t for _, t, _, _ in ROW_RULES}))).agg(
        F.sum("rows").alias("rule_rows"))
    viol = f.agg(F.sum("violations").alias("violations"))
    gaps = referential_gaps(src).agg(F.sum("orphan_rows").alias("orphans"))
    child_rows = c.where(F.col("t").isin(sorted({k[0] for k in FOREIGN_KEYS}))).agg(
        F.sum("rows").alias("child_rows"))
    one = combine_rows([comp, dup, rule_rows, viol, gaps, child_rows])

    def share(num, den):
        return F.coalesce(F.greatest(F.lit(0.0), 1 - F.try_divide(num, den)), F.lit(1.0))

    uniq = F.coalesce(F.try_divide(F.col("distinct_rows"), F.col("all_rows")), F.lit(1.0))
    valid = share(F.col("violations"), F.col("rule_rows"))
    ref = share(F.col("orphans"), F.col("child_rows"))
    comp_c = F.coalesce(F.col("completeness"), F.lit(1.0))
    score = F.round((comp_c + uniq + valid + ref) / 4 * 100).cast("int")
    return one.select(score.alias("score")).withColumn("passes", F.col("score") >= PASS_SCORE)


def quality_findings_job(spark: SparkSession, base: str) -> DataFrame:
    return quality_findings(Sources(spark, base))


def referential_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return referential_gaps(Sources(spark, base))


def quality_gate_job(spark: SparkSession, base: str) -> DataFrame:
    return quality_score(Sources(spark, base))


QUALITY_FINDINGS_SQL = """
SELECT 'negative_price' AS rule, 'shop_order_items' AS table_name,
       COUNT(*) FILTER (WHERE price < 0) AS violations FROM shop_order_items
UNION ALL SELECT 'missing_price', 'shop_order_items', COUNT(*) FILTER (WHERE price IS NULL)
  FROM shop_order_items
UNION ALL SELECT 'delivered_before_purchase', 'shop_orders',
  COUNT(*) FILTER (WHERE delivered_ts < purchase_ts) FROM shop_orders
UNION ALL SELECT 'status_format', 'shop_orders',
  COUNT(*) FILTER (WHERE order_status <> lower(trim(order_status))) FROM shop_orders
UNION ALL SELECT 'bad_review_score', 'shop_reviews',
  COUNT(*) FILTER (WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) FROM shop_reviews
UNION ALL SELECT 'zero_payment', 'shop_payments', COUNT(*) FILTER (WHERE payment_value = 0)
  FROM shop_payments
UNION ALL SELECT 'repeated_rows_items', 'shop_order_items',
  (SELECT COUNT(*) FROM shop_order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_items))
UNION ALL SELECT 'repeated_rows_payments', 'shop_payments',
  (SELECT COUNT(*) FROM shop_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments))
UNION ALL SELECT 'repeated_rows_refunds', 'item_refunds',
  (SELECT COUNT(*) FROM item_refunds) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_refunds))
UNION ALL SELECT 'repeated_rows_pageviews', 'web_pageviews',
  (SELECT COUNT(*) FROM web_pageviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_pageviews))
"""

REFERENTIAL_GAPS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
    f"COUNT(*) AS orphan_rows, COUNT(DISTINCT {cc}) AS orphan_keys FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in FOREIGN_KEYS)
