"""Sessionizing the page-view stream with Structured Streaming.

Views are de-duplicated by id in the state store (a view logged twice counts
once, however late the copy arrives) and aggregated per session. Each micro-batch
writes the sessions it changed to its own folder of a change log, keyed by batch
id, so a batch that is replayed after a failure overwrites its own output and
nothing is counted twice. The current state of every session is the newest row
per session in the log. Progress lives in the query's checkpoint folder: a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import stream_path, store_dir
from ledgerline.sources.tables import table_path

CONVERSION_PAGE = "/thank-you"
PAGEVIEW_SCHEMA = ("website_pageview_id bigint, created_at timestamp_ntz, "
                   "website_session_id bigint, pageview_url string")


def normalized_url(url: F.Column) -> F.Column:
    """Trimmed, lower-case path without a query part or trailing slashes."""
    path = F.regexp_replace(F.lower(F.trim(url)), r"\?.*$", "")
    return F.regexp_replace(path, r"/+$", "")


def session_state(views: DataFrame) -> DataFrame:
    """Streaming aggregate: one row per session over de-duplicated views."""
    unique = views.dropDuplicates(["website_pageview_id"])
    return unique.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("created_at").alias("first_view"),
        F.max("created_at").alias("last_view"),
        F.max((normalized_url(F.col("pageview_url")) == CONVERSION_PAGE).cast("int")).alias("conv"))


def _log_writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}"))
    return write


def run_sessionizer(spark: SparkSession, source_dir: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every view file available under ``source_dir`` and stop.

    ``state_dir`` holds the checkpoint and the change log; running again with the
    same folder continues where the last run stopped.
    """
    # Every view id seen stays in state (late copies must still be dropped), so the
    # state lives in RocksDB on local disk rather than on the JVM heap.
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(PAGEVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    views = reader.parquet(stream_path(source_dir))
    try:
        q = (session_state(views).writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(_log_writer(f"{state_dir}/log"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        spark.conf.set(key, before)


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Newest state per session from the change log."""
    log = spark.read.parquet(f"{state_dir}/log")
    latest = log.groupBy("website_session_id").agg(
        F.max_by(F.struct("views", "first_view", "last_view", "conv"), "batch_id").alias("s"))
    return latest.select("website_session_id", F.col("s.views").cast("bigint").alias("views"),
                         F.col("s.first_view").alias("first_view"), F.col("s.last_view").alias("last_view"),
                         (F.col("s.views") == 1).alias("bounced"), (F.col("s.conv") == 1).alias("converted"))


def pageview_stream_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    state = store_dir(spark, "pageview-sessions")
    run_sessionizer(spark, table_path(base, "web_pageviews"), state)
    return current_sessions(spark, state)


PAGEVIEW_STREAM_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url FROM web_pageviews)
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS views,
       MIN(created_at) AS first_view, MAX(created_at) AS last_view,
       COUNT(DISTINCT website_pageview_id) = 1 AS bounced,
       bool_or(regexp_replace(regexp_replace(lower(trim(pageview_url)), '\\?.*$', ''), '/+$', '')
               = '/thank-you') AS converted
FROM v GROUP BY website_session_id
"""
