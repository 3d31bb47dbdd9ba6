"""A stored profile of every landed CSV source, kept current over all its deliveries.

Files with the same view name are deliveries of one source. Each file is read once: what is kept of it is one row
per column with its counts, its smallest hashes of different texts and a sketch of all of them. These merge in any
order, so the profile of a source doesn't depend on when its files were read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast
from ledgerline.session import path_exists, reuse, store_dir
from ledgerline.sources import landing

# Up to this many different texts of a column in a file are listed, to be counted exactly.
EXACT_TEXTS = 1000
LG_REGISTERS = 14  # about 0.8 % standard error
MOST_FILES = 100_000
PROFILE_SCHEMA = ("path string, view_name string, modification_time timestamp, column_name string, rows long, nulls long, "
                  "texts array<long>, sketch binary, error string")


def file_profiles(files: DataFrame) -> DataFrame:
    """One row per file and column; a file without a header has one row that tells its error."""
    names = landing.inventory(files).select("path", "view_name").join(files.select("path", "modification_time"), "path")
    headers = landing.csv_headers(files)
    column = F.posexplode("header").alias("pos", "column_name")
    columns = headers.select("path", "header", column).where(F.array_position("header", F.col("column_name")) == F.col("pos") + 1)
    cells = landing.csv_cells(landing.csv_records(files).where(F.size("header") > 0))
    keys = ["path", "column_name", "ordinal"]
    text = F.when(F.col("value").isNotNull(), F.xxhash64("value")).alias("text")
    # Different texts are numbered before they are gathered, so the files are parsed once and no long list is built.
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("text").asc_nulls_last()))
    counted = cells.groupBy(*keys, text).agg(F.count("*").alias("n")).withColumn("number", number)
    found = counted.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.hll_sketch_agg("text", LG_REGISTERS).alias("sketch"), F.count("text").alias("different"),
        F.collect_list(F.when(F.col("number") <= EXACT_TEXTS, F.col("text"))).alias("texts"))
    profile = (columns.withColumn("ordinal", (F.col("pos") + 1).cast("int")).select(*keys)
               .join(found, keys, "left"))
    read = names.where(F.lower("path").endswith(".csv")).join(profile, "path", "left")
    empty = F.array().cast("array<long>")
    return read.select(
        "path", "view_name", "modification_time", "column_name", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
        # No list where the file alone has too many texts to count exactly.
        F.when(F.coalesce("different", F.lit(0)) <= EXACT_TEXTS, F.coalesce("texts", empty)).alias("texts"), "sketch",
        F.when(F.col("column_name").isNull(), "no header").alias("error"))


def stored_profiles(spark: SparkSession, store: str) -> DataFrame:
    """Profiles of all files read so far; of a file that two runs read at once, one."""
    if not path_exists(spark, f"{store}/files"):
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return spark.read.schema(PROFILE_SCHEMA + ", run string").parquet(f"{store}/files").dropDuplicates(["path", "column_name"]).drop("run")


def refresh(files: DataFrame, store: str) -> int:
    """Profile the files that the store doesn't know yet; returns their number.

    A file whose content can't be read gets an error entry, and the others go on.
    """
    spark = files.sparkSession
    known = stored_profiles(spark, store).select("path").distinct()
    new = files.where(F.lower("path").endswith(".csv")).join(bounded_broadcast(known, MOST_FILES), "path", "left_anti")
    count = new.count()
    if count:
        file_profiles(new).write.parquet(f"{store}/files/run={uuid.uuid4().hex}")
    return count


def source_profiles(profiles: DataFrame) -> DataFrame:
    """One row per source and column over all its deliveries."""
    rows = reuse(profiles.where("error is null"))
    keys = ["view_name", "column_name"]
    latest = F.max_by(F.struct("nulls", "rows"), F.struct("modification_time", "path"))
    merged = rows.groupBy(*keys).agg(
        F.count("*").alias("deliveries"), F.sum("rows").alias("row_count"), F.sum("nulls").alias("null_count"), latest.alias("latest"),
        F.hll_union_agg("sketch").alias("sketch"), F.bool_and(F.col("texts").isNotNull()).alias("listed"))
    exact = rows.where("texts is not null").select(*keys, F.explode("texts").alias("text")).distinct().groupBy(*keys).agg(
        F.count("*").alias("exact"))

    def share(nulls, rows):
        return F.when(rows == 0, 0.0).otherwise(F.round(100.0 * nulls / rows, 5))

    # Where every file lists its texts, their union is exact however many there are.
    different = F.when(F.col("listed"), F.coalesce("exact", F.lit(0))).otherwise(F.hll_sketch_estimate("sketch"))
    return merged.join(exact, keys, "left").select(
        *keys, "deliveries", "row_count", "null_count", share(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        share(F.col("latest.nulls"), F.col("latest.rows")).alias("latest_null_pct"), different.cast("long").alias("approx_distinct"))


# ------------------------------------------------------------------------------------- jobs

def landing_profile_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_dir(spark, "landing-profile")
    refresh(landing.landing_files(spark, base), store)
    return source_profiles(stored_profiles(spark, store))
