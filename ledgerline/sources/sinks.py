"""Writing results out and running free SQL over sources and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_text
from ledgerline.session import work_dir
from ledgerline.sources.tables import SOURCE_TABLES, Sources, read_table

RESULT_CAP = 500


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def export_csv(df: DataFrame, path: str) -> int:
    """Write every row of ``df`` as CSV under ``path``; returns the rows written.

    Parts are written in parallel, each with one header line, so that any CSV reader can
    take the folder. Nothing is written for an empty result. Timestamps are ISO 8601 text.
    """
    spark = df.sparkSession
    if df.limit(1).count() == 0:
        return 0
    obs = Observation("export")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
     .option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return int(obs.get["rows"])


def delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.where(norm_text(F.col("order_status")) == "delivered")


def export_orders_csv_job(spark: SparkSession, base: str) -> DataFrame:
    orders = read_table(spark, base, "shop_orders")
    n = export_csv(delivered_orders(orders), work_dir(spark, "export-delivered-orders"))
    return spark.createDataFrame([(n,)], "rows_written bigint")


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, cap: int = RESULT_CAP) -> tuple[DataFrame, int, bool]:
    """Run SQL over the registered views; returns (first ``cap`` rows, total rows, capped).

    The total is counted by a second job only when the cap is reached.
    """
    df = spark.sql(text)
    head = df.limit(cap + 1)
    capped = head.count() > cap
    total = df.count() if capped else head.count()
    return df.limit(cap), total, capped


# The query behind the registered ad-hoc entry: revenue and orders by order status.
ADHOC_EXAMPLE = """
SELECT lower(trim(o.order_status)) AS order_status, COUNT(DISTINCT o.order_id) AS orders,
       ROUND(SUM(p.payment_value), 2) AS revenue, COUNT(DISTINCT s.website_session_id) AS web_sessions
FROM shop_orders o
LEFT JOIN (SELECT DISTINCT * FROM shop_payments) p ON o.order_id = p.order_id
LEFT JOIN web_sessions s ON o.website_session_id = s.website_session_id
GROUP BY lower(trim(o.order_status))
"""


def adhoc_sql_job(spark: SparkSession, base: str, text: str = ADHOC_EXAMPLE) -> DataFrame:
    from ledgerline.operators.metrics import Warehouse

    s = Sources(spark, base)
    register_views(spark, {t: s[t] for t in SOURCE_TABLES})
    register_views(spark, Warehouse(spark, base).frames)
    rows, total, capped = run_sql(spark, text)
    return rows.withColumn("total_rows", F.lit(total).cast("bigint")).withColumn("capped", F.lit(capped))
