"""The KPI report and its independent check."""

import pytest

from ledgerline.operators import analytics, metrics
from ledgerline.operators.metric_sql import DEFINITIONS, evaluate
from ledgerline.plans import report
from ledgerline.plans.report_check import check_report, replace_section

from .helpers import assert_same

REPORT_JOBS = {name: getattr(analytics, f"{name}_job") for name in DEFINITIONS if name != "recompute_core_metrics"}


def _job(rows, schema):
    return lambda spark, base: spark.createDataFrame(rows, schema)


def _fails(spark, base):
    raise ValueError("no such table")


@pytest.mark.parametrize("base", ["sf0001", "odd"])
@pytest.mark.parametrize("name", REPORT_JOBS)
def test_both_ways_to_a_metric_agree(spark, request, name, base):
    base = request.getfixturevalue(base)
    assert_same(REPORT_JOBS[name](spark, base), evaluate(spark, base, DEFINITIONS[name]).toPandas())


def test_core_metrics_agree(spark, sf0001):
    expected = {r["metric"]: r["value"] for r in metrics.recompute_core_metrics_job(spark, sf0001).collect()}
    assert evaluate(spark, sf0001, DEFINITIONS["recompute_core_metrics"]).first().asDict() == pytest.approx(expected)


def test_every_figure_is_looked_up(spark):
    # Rows without a text column must not be taken for one another. Figures and texts are made up for the test.
    checked = {"held": _job([(1, 1234.5), (2, 77.25)], "rank int, revenue double"),
               "lacking": _job([("a", 9876.5), ("b", 0.0)], "name string, revenue double"),
               "empty": _job([], "name string, revenue double"), "failing": _fails}
    rows, text = check_report(spark, "", "# Report\n\n## held\n\n1 has 1,234.50 and 2 has 77.25\n\n## lacking\n\na has 1111.00\n", checked)
    assert rows == [("held", 4, 0, "CONSISTENT"), ("lacking", 1, 1, "DIVERGENT"), ("empty", 0, 0, "EMPTY"),
                    ("failing", 0, 0, "ERROR"), ("overall", 5, 1, "REVIEW NEEDED")]
    # The wrong section holds the recomputed table now, the others are as they were.
    assert "1111.00" not in text and "9876.50" in text and "1 has 1,234.50 and 2 has 77.25" in text
    assert "no such table" in text


def test_a_wrong_formula_in_the_report_is_found(spark, sf0001, monkeypatch):
    right = analytics.payment_share

    def doubled(payments):
        return right(payments).selectExpr("payment_type", "transactions", "total_revenue * 2 + 0.77 AS total_revenue",
                                          "share_pct", "avg_payment_value")

    monkeypatch.setattr(analytics, "payment_share", doubled)
    _, text = report.kpi_report(spark, sf0001)
    rows, corrected = check_report(spark, sf0001, text)
    found = {r[0]: r for r in rows}
    assert found["payment_share"][2] > 0 and found["payment_share"][3] == "DIVERGENT" and found["overall"][3] == "REVIEW NEEDED"
    assert all(r[2] == 0 for name, r in found.items() if name not in ("payment_share", "overall"))
    monkeypatch.undo()
    for r in right(spark.read.parquet(f"{sf0001}/shop_payments.parquet")).collect():
        assert f"{r['total_revenue']:.2f}" in corrected and f"{r['total_revenue'] * 2 + 0.77:.2f}" not in corrected
    again, _ = check_report(spark, sf0001, corrected)
    assert again[-1][2:] == (0, "OK")


def test_sections_are_replaced_alone():
    text = "# R\n\n## A\n\nold\n\n## A b\n\nstays\n"
    assert replace_section(text, "A", [{"n": 1.5}], ["n"], "m").endswith("| 1.50 |\n\n## A b\n\nstays\n")
    assert "old" in replace_section(text, "C", [], ["n"], "m")
