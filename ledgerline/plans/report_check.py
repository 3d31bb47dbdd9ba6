"""The KPI report checked against an independent recomputation of every figure it should hold.

The report is written by the analytics functions. The check takes the metrics' definitions instead, compiles
them to SQL and runs that on the source tables, so an error in one route doesn't hide in the other.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.metric_sql import DEFINITIONS, evaluate
from ledgerline.operators.verify import cross_check, numeric_cells
from ledgerline.plans.report import CONCURRENT_SECTIONS, kpi_report
from ledgerline.session import work_dir, write_text

# The section of the report that holds each metric.
SECTIONS = {
    "recompute_core_metrics": "Core sales", "category_revenue": "Revenue by category", "delivery_by_state": "Delivery by state",
    "monthly_trend": "Monthly trend", "payment_share": "Payment share", "top_sellers": "Top sellers",
    "reviews_by_category": "Reviews by category", "late_vs_ontime_reviews": "Late against on-time reviews",
    "conversion_rate": "Conversion", "channel_performance": "Channels", "bounce_rate": "Bounce rate",
}
CHECK_SCHEMA = "metric string, figures bigint, missing bigint, status string"


def check_metric(result: DataFrame, text: str) -> tuple[int, int]:
    """How many figures ``result`` has, and how many of them ``text`` lacks in any usual form."""
    spark = result.sparkSession
    # Rows get a number as their label, so that rows without a name of their own stay apart.
    cells = numeric_cells(result.select(F.monotonically_increasing_id().cast("string").alias("row_label"), "*"))
    report = spark.createDataFrame([("report", text)], "path string, text string")
    found = cross_check(cells, report).agg(F.count(F.lit(1)), F.count_if(~F.col("found"))).first()
    return found[0], found[1]


def replace_section(text: str, title: str, rows: list[Row], columns: list[str], metric: str) -> str:
    """The report with the recomputed rows in place of what the section ``title`` held, or added at its end."""
    def shown(value) -> str:
        return "" if value is None else format(value, ".2f") if isinstance(value, float) else str(value)

    lines = [columns, ["---"] * len(columns), *([shown(r[c]) for c in columns] for r in rows)]
    body = f"Corrected by a recomputation of {metric}.\n\n" + "".join(f"| {' | '.join(line)} |\n" for line in lines)
    section = re.compile(rf"(^## {re.escape(title)}\n).*?(?=^## |\Z)", re.M | re.S)
    if not section.search(text):
        return f"{text.rstrip()}\n\n## {title}\n\n{body}"
    return section.sub(lambda m: f"{m[1]}\n{body}\n", text, count=1)


def check_report(spark: SparkSession, base: str, text: str, checked=None) -> tuple[list[tuple], str]:
    """Outcome of every metric and overall, and the report with diverging sections written anew.

    A metric that can't be recomputed is an ERROR, one without figures EMPTY, one whose figures the report
    lacks DIVERGENT. The outcome is that of the report as it was written; the correction doesn't change it.
    """
    def run(item):
        name, job = item
        try:
            # Small results: read once, so that the check and the correction see the same rows.
            source = job(spark, base)
            rows = source.collect()
            figures, missing = check_metric(spark.createDataFrame(rows, source.schema), text)
            status = "EMPTY" if not figures else "DIVERGENT" if missing else "CONSISTENT"
            return (name, figures, missing, status), (rows, source.columns)
        except Exception as exc:
            return (name, 0, 0, "ERROR"), str(exc).splitlines()[0][:500]

    checked = checked or {name: lambda spark, base, d=d: evaluate(spark, base, d) for name, d in DEFINITIONS.items()}
    with ThreadPoolExecutor(max_workers=CONCURRENT_SECTIONS) as pool:
        results = list(pool.map(run, checked.items()))
    rows = [row for row, _ in results]
    for (name, _, _, status), found in results:
        if status == "DIVERGENT":
            text = replace_section(text, SECTIONS.get(name, name), *found, name)
        elif status == "ERROR":
            text = f"{text.rstrip()}\n\n## Not checked: {name}\n\n{found}\n"
    found = {status for *_, status in rows}
    overall = "REVIEW NEEDED" if "DIVERGENT" in found else "PARTIAL" if found & {"EMPTY", "ERROR"} else "OK"
    rows.append(("overall", sum(r[1] for r in rows), sum(r[2] for r in rows), overall))
    return rows, text


def kpi_report_selfcheck_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the KPI report and what its check found; one row per metric and one overall."""
    target = work_dir(spark, "checked-report")
    _, text = kpi_report(spark, base)
    rows, text = check_report(spark, base, text)
    write_text(spark, f"{target}/kpi_report.md", text)
    found = spark.createDataFrame(rows, CHECK_SCHEMA)
    found.write.json(f"{target}/verification")
    return found
