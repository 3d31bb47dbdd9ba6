"""A stored memory of past runs: saves by key, and answers to searches by nearest vectors.

The memory holds one record per key, dealt to buckets by the key. A save merges into the buckets that it
touches and writes these anew; a manifest names the newest version of each bucket. A save that stops midway
leaves no manifest and so changes nothing, and one that is repeated gives the same memory. Searches and
records are compared in blocks, and each pair of blocks returns only the few nearest records of every search.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.memory import (CATEGORIES, DEFAULT_LIMIT, MAX_DISTANCE, MIN_OVERLAP,
                                         MIN_OVERLAP_INSIGHTS)
from ledgerline.session import path_exists, reuse, ship_package, store_dir, write_text
from ledgerline.sources.tables import read_table

BLOCK_ROWS = 4096
# Parts of the memory that a save can leave alone.
BUCKETS = 64
NEAREST_SCHEMA = "search_id long, category string, memory_key string, distance double"


def newest(records: DataFrame) -> DataFrame:
    """The newest save of each category and key; of equal times, the one of the largest id."""
    latest = F.max_by(F.struct(*records.columns), F.struct("updated_at", "record_id")).alias("r")
    return records.groupBy("category", "memory_key").agg(latest).select("r.*")


def _manifest(spark: SparkSession, store: str) -> tuple[int, dict[str, int]]:
    """Number of the last save, and the version of each bucket that has records."""
    if not path_exists(spark, f"{store}/manifest"):
        return 0, {}
    last = spark.read.schema("save long, buckets map<string, long>").json(f"{store}/manifest").orderBy(F.desc("save")).first()
    return last["save"], last["buckets"]


def _read_buckets(spark: SparkSession, store: str, buckets: dict[str, int]) -> DataFrame:
    """Records of these buckets, each in its version."""
    live = [f"{version}-{bucket}" for bucket, version in buckets.items()]
    return spark.read.parquet(f"{store}/records").where(F.concat_ws("-", "version", "bucket").isin(live)).drop("version", "bucket")


def save(records: DataFrame, store: str) -> None:
    """Merge saves into the memory under ``store``; those of other categories go to ``rejected``.

    One save at a time may run on a store.
    """
    spark = records.sparkSession
    allowed = F.coalesce(F.col("category").isin(CATEGORIES), F.lit(False))
    number, buckets = _manifest(spark, store)
    number += 1
    bucket = F.pmod(F.xxhash64("category", "memory_key"), F.lit(BUCKETS)).cast("int")
    incoming = reuse(newest(records.where(allowed)))
    touched = [str(r["bucket"]) for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
    merged = incoming
    if held := {b: v for b, v in buckets.items() if b in touched}:
        merged = newest(_read_buckets(spark, store, held).unionByName(incoming))
    version = f"{store}/records/version={number}"
    if path_exists(spark, version):  # left by a save that stopped; its rows must not mix with these
        number = max(r["version"] for r in spark.read.parquet(f"{store}/records").select("version").distinct().collect()) + 1
        version = f"{store}/records/version={number}"
    merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(version)
    records.where(~allowed).write.parquet(f"{store}/rejected/save={number}")
    entry = {"save": number, "buckets": buckets | dict.fromkeys(touched, number)}
    write_text(spark, f"{store}/manifest/{number}.json", json.dumps(entry))


def stored(spark: SparkSession, store: str) -> DataFrame:
    """The memory: one record per category and key."""
    return _read_buckets(spark, store, _manifest(spark, store)[1])


def rejected(spark: SparkSession, store: str) -> DataFrame:
    """Saves whose category isn't allowed, of all finished saves."""
    saves = [r["save"] for r in spark.read.json(f"{store}/manifest").select("save").collect()]
    return spark.read.parquet(f"{store}/rejected").where(F.col("save").isin(saves)).drop("save")


def _vectors(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with a sound vector, its length and the block they belong to.

    Categories and vector lengths are few, so their block counts are broadcast.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    rows = rows.where(sound).select(*keys, vector.alias("vector"), F.size("embedding").alias("length"))
    blocks = rows.groupBy("category", "length").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    return rows.join(F.broadcast(blocks), ["category", "length"]).withColumn(
        "block", F.pmod(F.xxhash64(*keys), "blocks").cast("int"))


def _nearest(keep: int, max_distance: float):
    def run(searches: pd.DataFrame, records: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(searches) and len(records):
            records = records.sort_values("memory_key")  # so that the smaller key comes first among equals
            keys, all_vectors = records["memory_key"].to_numpy(), np.stack(records["vector"].to_numpy())
            for search_id, category, vector in zip(searches["search_id"], searches["category"], searches["vector"]):
                distance = np.square(all_vectors - vector).sum(axis=1)
                near = np.argsort(distance, kind="stable")[:keep]
                found += [(search_id, category, keys[i], distance[i]) for i in near if distance[i] <= max_distance]
        return pd.DataFrame(found, columns=["search_id", "category", "memory_key", "distance"])
    return run


def nearest(searches: DataFrame, records: DataFrame, keep: int, max_distance: float) -> DataFrame:
    """The ``keep`` nearest records of each search within its category, if near enough."""
    ship_package(searches.sparkSession)
    s, r = _vectors(searches, "search_id", "category"), _vectors(records, "memory_key", "category")
    sizes = ["category", "length"]
    search_blocks = s.select(*sizes, F.col("blocks").alias("n")).distinct()
    # Each side is sent to every block of the other.
    s = s.drop("blocks").join(F.broadcast(r.select(*sizes, "blocks").distinct()), sizes).select(
        *sizes, "search_id", "vector", F.col("block").alias("mine"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    r = r.join(F.broadcast(search_blocks), sizes).select(
        *sizes, "memory_key", "vector", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("mine"),
        F.col("block").alias("other"))
    pair = [*sizes, "mine", "other"]
    found = s.groupBy(*pair).cogroup(r.groupBy(*pair)).applyInPandas(_nearest(keep, max_distance), NEAREST_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("search_id").orderBy("distance", "memory_key"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= keep).drop("_rank")


def _types(column: str) -> Column:
    return F.coalesce(F.array_distinct(F.array_compact(column)), F.array().cast("array<string>"))


def recall(searches: DataFrame, records: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Answer each search with up to ``limit`` records that are near and share entity types.

    Of the 4 x ``limit`` nearest records of the search's category, those stay that share enough
    of their types with the search; insights need less in common. A side without types fits all.
    """
    records = reuse(records)
    near = nearest(searches, records, 4 * limit, MAX_DISTANCE)
    near = near.join(searches.select("search_id", _types("entity_types").alias("asked")), "search_id").join(
        records.select("category", "memory_key", "content", "dataset_tag", _types("entity_types").alias("held")),
        ["category", "memory_key"])
    least = F.when(F.col("category") == "analytics_insights", MIN_OVERLAP_INSIGHTS).otherwise(MIN_OVERLAP)
    shared = F.try_divide(F.size(F.array_intersect("asked", "held")), F.size("held"))
    fits = near.where((F.size("asked") == 0) | (F.size("held") == 0) | (shared >= least))
    rank = F.row_number().over(Window.partitionBy("search_id").orderBy("distance", "memory_key"))
    return fits.withColumn("result_rank", rank).where(F.col("result_rank") <= limit).select(
        "search_id", "result_rank", "memory_key", "content", "dataset_tag", "distance")


# ------------------------------------------------------------------------------------- jobs

def memory_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """Save all records and list what the memory holds then, next to what it refused."""
    store = store_dir(spark, "memory")
    save(read_table(spark, base, "memory_records"), store)
    shown = ["record_id", "category", "memory_key", "content", "updated_at"]
    return (stored(spark, store).select(*shown, F.lit("stored").alias("status"))
            .unionByName(rejected(spark, store).select(*shown, F.lit("rejected").alias("status"))))


def stored_memory_job(spark: SparkSession, base: str) -> DataFrame:
    store = store_dir(spark, "memory")
    save(read_table(spark, base, "memory_records"), store)
    return recall(read_table(spark, base, "memory_searches"), stored(spark, store))
