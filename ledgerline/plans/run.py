"""One full run: landed files and source tables to a checked report.

Steps: profile the sources and write the profile report; score data quality and
stop below the gate; check that the business questions can be answered and stop
when none can; build the warehouse and repair it; measure the stored tables
(written as JSON) and explain any difference from the sources by rejected rows;
write the KPI report; check it and the landed reports against the recomputed
monthly figures. Each step's outcome is one row of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import profile as P
from ledgerline.operators import verify as V
from ledgerline.operators.analytics import monthly_trend
from ledgerline.operators.metrics import dim_metrics
from ledgerline.operators.quality import quality_score
from ledgerline.plans.repair import current_paths, repair_warehouse
from ledgerline.plans.report import kpi_report
from ledgerline.plans.star import kinds, read_warehouse
from ledgerline.plans.stored_metrics import stored_metrics
from ledgerline.session import reuse, work_dir
from ledgerline.sources import landing
from ledgerline.sources.sinks import _write_text
from ledgerline.sources.tables import Sources, read_table

RUN_SCHEMA = "step string, status string, detail string"


class RunStopped(Exception):
    """Raised inside a run when a gate stops it; the run records it and ends."""


def full_run(spark: SparkSession, base: str, target: str) -> list[tuple[str, str, str]]:
    """Run every step; independent steps are submitted together from driver threads."""
    from concurrent.futures import ThreadPoolExecutor

    steps: list[tuple[str, str, str]] = []
    s = Sources(spark, base)
    files = landing.landing_files(spark, base)
    names = sorted({r.split(".")[0] for _, _, rs in V.QUESTIONS for r in rs})

    def landed():
        return landing.source_row_counts(files).agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("rows").alias("rows")).collect()[0]

    def profiled():
        tables, errors = P.read_sources(spark, base)
        found, damaged = P.profile_each(tables)
        errors.update(damaged)
        P.write_profile_report(spark, found, errors, f"{target}/profile")
        return len(tables) - len(damaged), len(errors)

    def gate():
        return quality_score(s).collect()[0]

    def verdicts():
        v = V.answerability(spark, V.source_catalog(spark, {n: read_table(spark, base, n) for n in names}))
        rows = v.orderBy("question").collect()
        return rows, V.answerability_blocks(v)

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            f_land, f_prof, f_gate, f_ans = (pool.submit(f) for f in (landed, profiled, gate, verdicts))
            counts, (n_tables, n_errors), g, (answers, blocked) = (
                f_land.result(), f_prof.result(), f_gate.result(), f_ans.result())
        steps.append(("landing", "ok", f"{counts['n']} readable files, {counts['rows']} rows"))
        steps.append(("profile", "ok" if not n_errors else "partial",
                      f"{n_tables} tables profiled, {n_errors} unreadable"))
        steps.append(("quality_gate", "pass" if g["passes"] else "stop", f"score {g['score']}"))
        if not g["passes"]:
            raise RunStopped("quality score below the gate")
        steps.append(("answerability", "stop" if blocked else "ok",
                      ", ".join(f"{r['question']}={r['verdict']}" for r in answers)))
        if blocked:
            raise RunStopped("no business question can be answered")

        repaired = repair_warehouse(spark, base, f"{target}/warehouse").collect()
        failed = [r["table_name"] for r in repaired if r["status_after"] == "FAIL"]
        steps.append(("warehouse", "ok" if not failed else "fail",
                      f"{len(repaired)} tables, repaired {sum(r['rounds'] > 0 for r in repaired)}, "
                      f"rejected rows {sum(r['rejected_rows'] for r in repaired)}"))

        stored = read_warehouse(spark, current_paths(spark, f"{target}/warehouse"))
        # Both checks of reports read the same few figures.
        figures = reuse(V.numeric_cells(monthly_trend(s.shop_payments, s.shop_orders)))

        def measured():
            found = stored_metrics(spark, base, f"{target}/warehouse", {r["table_name"]: r["rejected_rows"] for r in repaired})
            rows = found.collect()
            spark.createDataFrame(rows, found.schema).write.json(f"{target}/metrics/facts")
            dim_metrics(stored, kinds()).write.json(f"{target}/metrics/dims")
            return rows

        def reported():
            _, text = kpi_report(spark, base, stored)
            _write_text(spark, f"{target}/kpi_report.md", text)
            own = spark.createDataFrame([("kpi_report.md", text)], "path string, text string")
            return V.verification_status(V.cross_check(figures, own), own).where(F.col("path").isNull()).first()

        def verified():
            reps = V.reports(files)
            status = V.verification_status(V.cross_check(figures, reps), reps)
            return status.where(F.col("path").isNull()).collect()[0]

        with ThreadPoolExecutor(max_workers=3) as pool:
            f_met, f_rep, f_ver = (pool.submit(f) for f in (measured, reported, verified))
            metrics, own, overall = f_met.result(), f_rep.result(), f_ver.result()
        explained = all(abs(m["total_revenue"] + m["rejected_revenue"] - m["source_revenue"]) <= 0.02 for m in metrics)
        steps.append(("reconcile", "ok" if explained else "diverged",
                      ", ".join(f"{m['table_name']}={m['total_revenue']} (rejected {m['rejected_revenue']})" for m in metrics)))
        steps.append(("kpi_report", own["status"], f"{own['figures']} figures checked, {own['missing']} not found"))
        steps.append(("verification", overall["status"],
                      f"{overall['figures']} figures checked, {overall['missing']} not found"))
    except RunStopped as stop:
        steps.append(("run", "stopped", str(stop)))
    return steps


def end_to_end_run_job(spark: SparkSession, base: str) -> DataFrame:
    return spark.createDataFrame(full_run(spark, base, work_dir(spark, "run")), RUN_SCHEMA)
