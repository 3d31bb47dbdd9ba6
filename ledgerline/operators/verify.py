"""Checking published reports against recomputed figures, and question answerability.

A recomputed result (for example the monthly trend) is turned into numeric cells,
each cell into the text forms a writer might have used, and every report is
searched for those forms. Verdicts are aggregated per report and overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.analytics import MONTHLY_TREND_SQL, monthly_trend
from ledgerline.sources.landing import landing_files
from ledgerline.sources.tables import Sources, read_table

MIN_FIGURE = 0.005
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_cells(result: DataFrame) -> DataFrame:
    """(label, column_name, value) for each numeric, non-null, non-NaN cell with |v| >= 0.005.

    The label is the row's first non-numeric cell as text.
    """
    fields = result.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    labels = [f.name for f in fields if not isinstance(f.dataType, NUMERIC_TYPES)]
    label = F.col(f"`{labels[0]}`").cast("string") if labels else F.lit(None).cast("string")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"`{c}`").cast("double").alias("value"))
                                for c in numeric])).alias("c")
    out = result.select(label.alias("label"), cells).select("label", "c.column_name", "c.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") >= MIN_FIGURE))


def number_variants(cells: DataFrame) -> DataFrame:
    """Text forms of each figure: v, round(v, 2) and v rounded half-even to a whole number,
    each with and without thousands commas, with 2 and with 0 decimals."""
    v = F.col("value")
    nums = F.array(v, F.round(v, 2), F.bround(v, 0))
    forms = F.flatten(F.transform(nums, lambda x: F.array(
        F.format_number(x, 2), F.format_number(x, 0),
        F.regexp_replace(F.format_number(x, 2), ",", ""),
        F.regexp_replace(F.format_number(x, 0), ",", ""))))
    return cells.select("label", "column_name", F.explode(F.array_distinct(forms)).alias("variant"))


def reports(files: DataFrame) -> DataFrame:
    md = files.where(F.lower("path").endswith(".md"))
    return md.select("path", F.make_valid_utf8(F.col("content").cast("string")).alias("text"))


# Any run of characters that a figure's text form can be part of.
FIGURE_TEXT = "-?[0-9\u221e][0-9.,\u221e]*"
# Length of the longest text form: the largest double with commas, two decimals and a sign.
LONGEST_FORM = 415
# Parts in which the pairs of reports and figures are put together.
PAIR_PARTS = 32


def written_figures(report_texts: DataFrame) -> DataFrame:
    """(path, variant): every piece of every number in a report, so 5 is found inside 1,515."""
    runs = report_texts.select("path", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(FIGURE_TEXT), F.lit(0))))
                               .alias("run")).distinct()
    size = F.length("run")
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_FORM), size - at + 1)), lambda n: F.substring(F.col("run"), at, n))))
    return runs.select("path", F.explode(F.array_distinct(pieces)).alias("variant")).distinct()


def cross_check(cells: DataFrame, report_texts: DataFrame) -> DataFrame:
    """found per (report, figure): any text form of the figure occurs in the report.

    Each report is searched once for all numbers in it, which then meet the text forms of the
    figures as join keys. The result has a row for every pair of a report and a figure.
    """
    forms = number_variants(cells)
    found = (written_figures(report_texts).join(forms, "variant")
             .select("path", "label", "column_name", F.lit(True).alias("found")))
    figures = forms.select("label", "column_name").distinct().withColumn(
        "part", F.pmod(F.xxhash64("label", "column_name"), F.lit(PAIR_PARTS)).cast("int"))
    parts = report_texts.select("path", F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))).alias("part"))
    pairs = parts.join(figures, "part").select("path", "label", "column_name", F.lit(False).alias("found"))
    return pairs.unionByName(found).groupBy("path", "label", "column_name").agg(F.bool_or("found").alias("found"))


def verification_status(checks: DataFrame, all_reports: DataFrame) -> DataFrame:
    """Per report: figures, missing, status; plus an overall row with path null."""
    per = checks.groupBy("path").agg(F.count(F.lit(1)).alias("figures"),
                                     F.count_if(~F.col("found")).alias("missing"))
    per = all_reports.select("path").join(per, "path", "left").select(
        "path", F.coalesce("figures", F.lit(0)).cast("bigint").alias("figures"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))
    per = per.withColumn("status", F.when(F.col("figures") == 0, "EMPTY")
                         .when(F.col("missing") > 0, "DIVERGENT").otherwise("CONSISTENT"))
    overall = per.agg(
        F.lit(None).cast("string").alias("path"),
        F.coalesce(F.sum("figures"), F.lit(0)).cast("bigint").alias("figures"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.when(F.count(F.lit(1)) == 0, "N/A")
        .when(F.bool_or(F.col("status") == "DIVERGENT"), "REVIEW NEEDED")
        .when(F.bool_or(F.col("status") == "EMPTY"), "PARTIAL").otherwise("OK").alias("status"))
    return per.unionByName(overall)


# --------------------------------------------------------------------------- answerability

# Business questions and the source columns (table.column) each one needs.
QUESTIONS = [
    ("Q1", "delivery delay", ["shop_orders.delivered_ts", "shop_orders.estimated_delivery"]),
    ("Q2", "revenue by channel", ["web_sessions.utm_source", "shop_orders.website_session_id",
                                  "shop_payments.payment_value"]),
    ("Q3", "refunds by reason", ["item_refunds.refund_amount", "item_refunds.refund_reason"]),
    ("Q4", "margin by product", ["shop_order_items.price", "shop_order_items.cogs"]),
    ("Q5", "stock turnover", ["shop_products.stock_qty", "shop_order_items.quantity"]),
]


def answerability(spark: SparkSession, catalog: DataFrame, questions=None) -> DataFrame:
    """Verdict per question from the columns present in ``catalog`` (table_name, column_name)."""
    qs = questions or QUESTIONS
    req = spark.createDataFrame([(q, r) for q, _, rs in qs for r in rs], "question string, required string")
    have = catalog.select(F.concat_ws(".", "table_name", "column_name").alias("required"),
                          F.lit(True).alias("present"))
    j = req.join(have, "required", "left")
    g = j.groupBy("question").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("present").isNotNull()).alias("found"),
        F.array_sort(F.collect_list(F.when(F.col("present").isNull(), F.col("required")))).alias("missing"))
    verdict = (F.when(F.col("found") == F.col("n"), "answerable")
               .when(F.col("found") > 0, "partial").otherwise("unanswerable"))
    return g.select("question", verdict.alias("verdict"), "missing")


def answerability_blocks(verdicts: DataFrame) -> bool:
    """True when there are verdicts and none is answerable or partial (the run stops)."""
    row = verdicts.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("verdict").isin("answerable", "partial")).alias("ok")).collect()[0]
    return row["n"] > 0 and row["ok"] == 0


def source_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(t, f.name) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string")


# --------------------------------------------------------------------------- jobs

def _trend(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return monthly_trend(s.shop_payments, s.shop_orders)


def numeric_cells_job(spark: SparkSession, base: str) -> DataFrame:
    return numeric_cells(_trend(spark, base))


def number_variants_job(spark: SparkSession, base: str) -> DataFrame:
    return number_variants(numeric_cells(_trend(spark, base)))


def report_cross_check_job(spark: SparkSession, base: str) -> DataFrame:
    return cross_check(numeric_cells(_trend(spark, base)), reports(landing_files(spark, base)))


def verification_status_job(spark: SparkSession, base: str) -> DataFrame:
    reps = reports(landing_files(spark, base))
    return verification_status(cross_check(numeric_cells(_trend(spark, base)), reps), reps)


def answerability_job(spark: SparkSession, base: str) -> DataFrame:
    names = sorted({r.split(".")[0] for _, _, rs in QUESTIONS for r in rs})
    tables = {n: read_table(spark, base, n) for n in names}
    return answerability(spark, source_catalog(spark, tables))


NUMERIC_CELLS_SQL = f"""
WITH t AS ({MONTHLY_TREND_SQL})
SELECT * FROM (
  SELECT strftime(month, '%Y-%m-%d') AS label, 'orders' AS column_name, CAST(orders AS DOUBLE) AS value FROM t
  UNION ALL SELECT strftime(month, '%Y-%m-%d'), 'revenue', revenue FROM t
  UNION ALL SELECT strftime(month, '%Y-%m-%d'), 'mom_growth_pct', mom_growth_pct FROM t)
WHERE value IS NOT NULL AND NOT isnan(value) AND abs(value) >= 0.005
"""
