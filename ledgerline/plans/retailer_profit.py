"""Monthly sales, refunds, expenses and profit of every retailer, from the files in its landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast, union_all
from ledgerline.plans.channel_sales import MOST_FILES, channel_sales, date_formats, money, once_per_file
from ledgerline.sources import landing

AMOUNTS = ["sales", "refunds", "expenses"]


def expense_lines(files: DataFrame) -> DataFrame:
    """(path, day, expenses) from CSV files with the columns ``total`` and ``date``."""
    def sheets(records: DataFrame) -> DataFrame:
        return records.where(F.array_contains("header", "total") & F.array_contains("header", "date"))

    formats = date_formats(sheets(landing.csv_records(files, limit=landing.SAMPLE_RECORDS)), "date")
    lines = once_per_file(sheets(landing.csv_records(files))).join(bounded_broadcast(formats, MOST_FILES), "path", "left")
    return lines.select("path", landing.parse_with(landing.cell("date"), F.col("format")).alias("day"),
                        money(landing.cell("total")).alias("expenses"))


def refund_lines(files: DataFrame) -> DataFrame:
    """(path, day, refunds) from JSON files of returns; equal records of a file count once."""
    returns = landing.json_records(files)
    day = F.when(F.col("returned_on").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_timestamp("returned_on", F.lit("yyyy-MM-dd")).cast("date"))
    return (returns.dropDuplicates([c for c in returns.columns if c != "record_no"])
            .select("path", day.alias("day"), F.col("refund_amount").alias("refunds")))


def retailer_profit(files: DataFrame) -> DataFrame:
    """One row per retailer (dataset folder) and month with any record.

    Records without a valid date share the month null, so that every column adds up to the
    total of its files. Sales, refunds and expenses are stacked and summed in one aggregate;
    none is joined with another.
    """
    sales = channel_sales(files).select("path", F.col("order_date").alias("day"), F.col("amount").alias("sales"))
    lines = union_all([sales, refund_lines(files), expense_lines(files)])
    sums = lines.groupBy(landing.dataset_of(F.col("path")).alias("dataset"), F.trunc("day", "month").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in AMOUNTS])
    profit = F.col("sales") - F.col("refunds") - F.col("expenses")
    return sums.select("dataset", "month", *[F.round(c, 2).alias(c) for c in AMOUNTS], F.round(profit, 2).alias("profit"))


def retailer_profit_job(spark: SparkSession, base: str) -> DataFrame:
    return retailer_profit(landing.landing_files(spark, base))
