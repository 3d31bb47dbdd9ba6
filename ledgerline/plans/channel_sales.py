"""One typed sales fact from all landed channel reports, loaded file by file.

A load appends the rows of files it has not seen to the stored fact as one batch, and lists
those files in a log when the batch is complete. A load that stops midway leaves a batch
that no log entry names; readers skip it and the next load takes its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast
from ledgerline.functions.text import as_null_token, decimal_or_null, integer_or_null
from ledgerline.session import path_exists, store_dir
from ledgerline.sources import landing

# Files whose names or date formats may be broadcast, some hundred bytes each.
MOST_FILES = 100_000

TEXT_COLUMNS = {"status": "Status", "channel": "Channel", "sku": "SKU", "style": "Style", "category": "Category",
                "size": "Size"}
PLACE_COLUMNS = {"ship_city": "Ship City", "ship_state": "Ship State", "promo_codes": "Promo Codes"}


def money(text: Column) -> Column:
    """A plain decimal number, thousands commas in their places allowed; else null."""
    grouped = F.trim(text).rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$")
    return decimal_or_null(F.when(grouped, F.regexp_replace(text, ",", "")).otherwise(text))


def once_per_file(records: DataFrame) -> DataFrame:
    """CSV records with null tokens applied; those of a file that are equal in all cells count once."""
    cells = F.transform("header", lambda _, i: as_null_token(F.get("fields", i)))
    return (records.select("path", "record_no", "header", cells.alias("fields"))
            .groupBy("path", "header", "fields").agg(F.min("record_no").alias("record_no")))


def date_formats(sample: DataFrame, column: str) -> DataFrame:
    """(path, format): how each file writes the dates of ``column``, from a sample of its records."""
    return (landing.infer_types(landing.csv_cells(sample)).where(F.col("column_name") == column)
            .select("path", F.col("date_format").alias("format")))


def channel_sales(files: DataFrame) -> DataFrame:
    """Typed lines of every sale report; lines of a file that are equal in all cells count once.

    Where a layout shifts partway, the amount stands in the currency column and is taken from there.
    """
    lines = once_per_file(landing.sale_records(landing.csv_records(files)))
    formats = date_formats(landing.sale_records(landing.csv_records(files, limit=landing.SAMPLE_RECORDS)), "Order Date")
    cell = landing.cell
    amount, currency = cell("Amount"), cell("Currency")
    path = F.col("path")
    return lines.join(bounded_broadcast(formats, MOST_FILES), "path", "left").select(
        landing.dataset_of(path).alias("dataset"), landing.view_name(landing.file_name(path)).alias("source_system"),
        "path", "record_no", cell("Order Ref").alias("order_ref"),
        landing.parse_with(cell("Order Date"), F.col("format")).alias("order_date"),
        *[cell(c).alias(name) for name, c in TEXT_COLUMNS.items()],
        integer_or_null(cell("Qty")).alias("qty"), money(F.coalesce(amount, currency)).alias("amount"),
        F.when(money(currency).isNull(), currency).alias("currency"),
        *[cell(c).alias(name) for name, c in PLACE_COLUMNS.items()])


def load_new_files(files: DataFrame, store: str) -> None:
    """Append the sale lines of all files that the fact under ``store`` doesn't hold yet."""
    spark = files.sparkSession
    if path_exists(spark, f"{store}/loaded"):
        loaded = spark.read.parquet(f"{store}/loaded").select("path")
        files = files.join(bounded_broadcast(loaded, MOST_FILES), "path", "left_anti")
    if files.isEmpty():
        return
    batch = uuid.uuid4().hex
    channel_sales(files).write.parquet(f"{store}/fact/batch={batch}")
    files.select("path", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{store}/loaded")


def stored_sales(spark: SparkSession, store: str) -> DataFrame:
    """The fact as far as it is loaded. There is one batch for each load that found new files."""
    batches = [r["batch"] for r in spark.read.parquet(f"{store}/loaded").select("batch").distinct().collect()]
    return spark.read.parquet(*[f"{store}/fact/batch={b}" for b in batches])


def channel_sales_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_dir(spark, "channel-sales")
    load_new_files(landing.landing_files(spark, base), store)
    return stored_sales(spark, store)
