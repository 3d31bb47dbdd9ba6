"""Revenue bridge, attribution, sales cube and quarantine against SQL and their own laws."""

import datetime as dt

import pytest

from ledgerline.operators import analytics, attribution, metrics, quality, revenue_bridge, sales_cube
from ledgerline.plans import quarantine
from ledgerline.session import work_dir
from ledgerline.sources.tables import Sources
from tests.helpers import assert_same, duck

CASES = [
    (revenue_bridge.revenue_bridge_job, revenue_bridge.REVENUE_BRIDGE_SQL),
    (attribution.channel_attribution_job, attribution.CHANNEL_ATTRIBUTION_SQL),
    (sales_cube.sales_cube_job, sales_cube.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(sql, base))


def test_bridge_leads_from_gmv_to_revenue(spark, sf001):
    steps = {r["step"]: r["amount"] for r in revenue_bridge.revenue_bridge_job(spark, sf001).collect()}
    assert steps["gmv"] == metrics.gmv_job(spark, sf001).first()["gmv"]
    assert steps["canonical_revenue"] == metrics.canonical_revenue_job(spark, sf001).first()["total_revenue"]
    assert abs(2 * steps["canonical_revenue"] - sum(steps.values())) <= 0.03


def test_last_touch_is_the_revenue_of_the_channel(spark, sf001):
    last = {r["utm_source"]: round(r["last_touch_revenue"], 2)
            for r in attribution.channel_attribution_job(spark, sf001).collect()}
    assert last == pytest.approx({r["utm_source"]: r["revenue"]
                                  for r in analytics.channel_performance_job(spark, sf001).collect()}, abs=0.011)


def test_journeys_over_several_days(spark):
    """One made-up user: two visits lead to the first order, one to the second, one to none."""
    day = dt.datetime(2023, 5, 1)
    visits = [(1, 7, day, "a"), (2, 7, day + dt.timedelta(days=3), " B"), (3, 7, day + dt.timedelta(days=3), "a"),
              (4, 7, day + dt.timedelta(days=9), "c")]
    sessions = spark.createDataFrame(visits, "website_session_id long, user_id long, created_at timestamp, utm_source string")
    orders = spark.createDataFrame([(10, 2), (11, 3), (12, 3)], "order_id long, website_session_id long")
    payments = spark.createDataFrame([(10, 1, 8.0), (10, 1, 8.0), (11, 1, 5.0)],
                                     "order_id long, payment_sequential int, payment_value double")
    got = {tuple(r) for r in attribution.channel_attribution(sessions, orders, payments).collect()}
    assert got == {("a", 2, 13.0, 5.0, 9.0), ("b", 1, 0.0, 8.0, 4.0), ("c", 0, 0.0, 0.0, 0.0)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_agrees_with_the_counts(spark, request, which):
    base = request.getfixturevalue(which)
    src = Sources(spark, base)
    tables = quarantine.quarantine(src, work_dir(spark, "quarantine"))
    counts = {}
    for table, rows in tables.items():
        assert rows.count() == src[table].count()
        assert rows.where("clean").drop("clean", "reasons").columns == src[table].columns
        for r in rows.selectExpr("explode(reasons) AS reason").groupBy("reason").count().collect():
            counts[table, r["reason"]] = r["count"]
    expected = {(r["table_name"], r["rule"]): r["violations"] for r in quality.quality_findings(src).collect()
                if not r["rule"].startswith("repeated_rows")}
    expected |= {(r["child_table"], "orphan_" + r["child_column"]): r["orphan_rows"]
                 for r in quality.referential_gaps(src).collect()}
    assert counts == {k: n for k, n in expected.items() if n}
    keys = quarantine.quarantined_keys(tables).collect()
    assert len({(r["table_name"], r["row_key"]) for r in keys}) == len(keys)
    assert {(r["table_name"], reason) for r in keys for reason in r["reasons"]} == set(counts)
    assert all(r["reasons"] == sorted(set(r["reasons"])) for r in keys)
