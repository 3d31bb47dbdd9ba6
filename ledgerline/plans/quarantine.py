"""Source rows that break a rule, kept apart from clean ones.

Every row is checked against the quality rules of its table and against its parents, and written
with its reasons. Clean rows and quarantined ones lie in partitions of their own, so a
reader of one never opens the other. Tables that have neither rules nor parents are clean as
they stand and aren't copied.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast, union_all
from ledgerline.operators.quality import FOREIGN_KEYS, ROW_KEYS, ROW_RULES
from ledgerline.session import reuse, work_dir
from ledgerline.sources.tables import Sources

CHECKED_TABLES = sorted({table for _, table, _, _ in ROW_RULES} | {child for child, _, _, _ in FOREIGN_KEYS})
# Tables written at the same time.
WRITERS = 3
# Keys without a parent that may be broadcast to the rows.
MOST_MISSING = 500_000


def with_reasons(src: Sources, table: str) -> DataFrame:
    """Rows of ``table`` with ``reasons``, the rules they break and ``orphan_<column>`` for each
    key without a parent.

    Missing keys are found from distinct keys, so a key that many rows share is looked up once;
    what comes back to the rows is only the short list of those without a parent.
    """
    rows = src[table]
    found = [F.when(condition(), rule) for rule, of, _, condition in ROW_RULES if of == table]
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == table:
            known = src[parent].select(F.col(parent_column).alias(column))
            reason = f"orphan_{column}"
            missing = (src[table].select(column).where(F.col(column).isNotNull()).distinct()
                       .join(known, column, "left_anti").withColumn(reason, F.lit(reason)))
            rows = rows.join(bounded_broadcast(reuse(missing), MOST_MISSING), column, "left")
            found.append(F.col(reason))
    return rows.select(*src[table].columns, F.array_sort(F.array_compact(F.array(*found))).alias("reasons"))


def quarantine(src: Sources, folder: str) -> dict[str, DataFrame]:
    """Write every checked table below ``folder`` and return it with ``reasons`` and ``clean``."""
    def write(table: str) -> DataFrame:
        checked = with_reasons(src, table).withColumn("clean", F.size("reasons") == 0)
        # One write each, as a write by partitions sorts, and so holds, all rows of a task.
        for clean in ("true", "false"):
            checked.where(F.col("clean") == (clean == "true")).drop("clean").write.parquet(f"{folder}/{table}/clean={clean}")
        # The schema is given, as a table without rows has no file to take it from.
        return src.spark.read.schema(checked.schema).parquet(f"{folder}/{table}")

    with ThreadPoolExecutor(WRITERS) as pool:
        return dict(zip(CHECKED_TABLES, pool.map(write, CHECKED_TABLES)))


def quarantined_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key with a quarantined row: the reasons of all rows that share the key."""
    parts = []
    for table, rows in tables.items():
        key = F.concat_ws("-", *[F.col(c).cast("string") for c in ROW_KEYS[table]])
        parts.append(rows.where("not clean").select(F.lit(table).alias("table_name"), key.alias("row_key"), "reasons"))
    return (union_all(parts).withColumn("reason", F.explode("reasons")).groupBy("table_name", "row_key")
            .agg(F.array_sort(F.collect_set("reason")).alias("reasons")))


def quality_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    return quarantined_keys(quarantine(Sources(spark, base), work_dir(spark, "quarantine")))
