"""Audit the written warehouse and rebuild failing tables, at most two rounds.

Repairs are deterministic: a dimension with repeated keys keeps one row per key
(first in a declared column order), a fact that fans out keeps distinct rows, and
a fact with negative revenue moves those rows to a rejects table. A repaired table
is written once, as a new version beside the old one. When the repair is done, a small log
names the version of every table that counts, so a stop midway never leaves half a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.audit import STATUS_RANK, Audit, pick_id_column
from ledgerline.operators.metrics import catalog_frame, revenue_columns, row_counts
from ledgerline.plans.star import build_all, kinds, read_warehouse, unique_dim
from ledgerline.session import work_dir
from ledgerline.sources.tables import TRANSACTION_TABLES, Sources

MAX_ROUNDS = 2
REPAIR_SCHEMA = "table_name string, rounds int, status_after string, rows_after bigint, rejected_rows bigint"


def _write(df: DataFrame, path: str) -> int:
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get["n"])


def current_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Where the current version of each table of the repaired warehouse lies."""
    log = spark.read.parquet(f"{target}/_current").groupBy("table_name").agg(F.max_by("path", "since").alias("path"))
    return {r["table_name"]: r["path"] for r in log.collect()}


def _statuses(rows: list[tuple]) -> dict[str, str]:
    worst: dict[str, str] = {}
    for _, table, status in rows:
        if table is None:
            continue
        if STATUS_RANK.get(status, 0) >= STATUS_RANK.get(worst.get(table, "PASS"), 0):
            worst[table] = status
    return worst


def repair_warehouse(spark: SparkSession, base: str, target: str,
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    _, paths = build_all(spark, base, target)
    table_kinds = kinds()
    src = Sources(spark, base)
    source_counts = row_counts({t: src[t] for t in TRANSACTION_TABLES})
    frames = read_warehouse(spark, paths)
    rounds = {t: 0 for t in frames}
    rejected = {t: 0 for t in frames}

    def audit() -> list[tuple]:
        cat = catalog_frame(spark, frames, table_kinds)
        return Audit(spark, frames, table_kinds, source_counts, cat).run()

    report = audit()
    for r in range(1, max_rounds + 1):
        failing: dict[str, set[str]] = {}
        for check, table, status in report:
            if status == "FAIL" and table is not None and check != "overall":
                failing.setdefault(table, set()).add(check)
        if not failing:
            break
        rev = {row["table_name"]: row["revenue_column"]
               for row in revenue_columns(catalog_frame(spark, frames, table_kinds)).collect()}
        for table, checks in sorted(failing.items()):
            df = frames[table]
            if "dim_key" in checks:
                df = unique_dim(df, pick_id_column(df.columns))
            if "fanout" in checks:
                df = df.distinct()
            if "negative_revenue" in checks and rev.get(table):
                neg = F.col(f"`{rev[table]}`").try_cast("double") < 0
                rejected[table] += _write(df.where(neg), f"{target}/_rejects/{table}/round={r}")
                df = df.where(~F.coalesce(neg, F.lit(False)))
            paths[table] = f"{target}/_repaired/{table}-{uuid.uuid4().hex[:12]}"
            df.write.parquet(paths[table])
            frames[table] = spark.read.parquet(paths[table])
            rounds[table] += 1
        report = audit()
    log = spark.createDataFrame(list(paths.items()), "table_name string, path string")
    log.withColumn("since", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{target}/_current")
    worst = _statuses(report)
    counts = {row["table_name"]: row["rows"] for row in row_counts(frames).collect()}
    rows = [(t, rounds[t], worst.get(t, "PASS"), counts.get(t), rejected[t]) for t in frames]
    return spark.createDataFrame(rows, REPAIR_SCHEMA)


def repair_warehouse_job(spark: SparkSession, base: str) -> DataFrame:
    return repair_warehouse(spark, base, work_dir(spark, "repaired-warehouse"))
