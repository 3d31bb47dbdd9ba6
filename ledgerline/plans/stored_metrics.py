"""Metrics of the repaired warehouse as it is stored, reconciled with the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import union_all
from ledgerline.operators.metrics import canonical_table, catalog_frame, fact_metrics, revenue_columns, table_with_role
from ledgerline.plans.repair import current_paths, repair_warehouse
from ledgerline.plans.star import WAREHOUSE, kinds, read_warehouse
from ledgerline.session import work_dir
from ledgerline.sources.tables import Sources


def _total(name: str, df: DataFrame, revenue: str, prefix: str) -> DataFrame:
    total = F.round(F.coalesce(F.sum(F.col(revenue).try_cast("double")), F.lit(0.0)), 2)
    return df.agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), total.alias(f"{prefix}_revenue")).withColumn(
        "table_name", F.lit(name))


def stored_metrics(spark: SparkSession, base: str, target: str, rejected: dict[str, int]) -> DataFrame:
    """One row per stored fact with a revenue column.

    ``target`` holds the repaired warehouse and ``rejected`` says how many rows of each table
    repair has set aside. Those rows explain the difference from the distinct source rows.
    """
    stored = read_warehouse(spark, current_paths(spark, target))
    catalog = catalog_frame(spark, stored, kinds())
    revenue = {r["table_name"]: r["revenue_column"] for r in revenue_columns(catalog).collect() if r["revenue_column"]}
    sources = Sources(spark, base)
    raw = {t.name: sources[t.sources[0]].distinct() for t in WAREHOUSE if t.name in revenue}
    aside = {t: spark.read.parquet(f"{target}/_rejects/{t}") if rejected[t] else stored[t].limit(0) for t in revenue}
    measure = F.when(F.col("table_name") == canonical_table(catalog), "canonical").when(
        F.col("table_name") == table_with_role(catalog, "order_items"), "gmv")
    return (fact_metrics({t: stored[t] for t in revenue}, catalog)
            .join(union_all([_total(t, aside[t], c, "rejected") for t, c in revenue.items()]), "table_name")
            .join(union_all([_total(t, raw[t], c, "source") for t, c in revenue.items()]), "table_name")
            .select("table_name", measure.alias("measure"), "rows", "total_revenue", "unique_orders", "aov",
                    "rejected_rows", "rejected_revenue", "source_revenue"))


def stored_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    target = work_dir(spark, "measured-warehouse")
    repaired = repair_warehouse(spark, base, target).collect()
    found = stored_metrics(spark, base, target, {r["table_name"]: r["rejected_rows"] for r in repaired})
    found.write.json(f"{target}/_metrics")
    return found
