import pytest

from ledgerline.operators import audit as AU
from ledgerline.operators import metrics as M
from ledgerline.plans import star as S
from tests.helpers import assert_same, duck

CASES = [
    (S.dim_date_job, S.DIM_DATE_SQL),
    (S.order_date_keys_job, S.ORDER_DATE_KEYS_SQL),
    (S.fact_order_items_job, S.FACT_ORDER_ITEMS_SQL),
    (S.dim_geography_job, S.DIM_GEOGRAPHY_SQL),
    (S.category_catalog_merge_job, S.CATEGORY_CATALOG_MERGE_SQL),
    (M.fact_metrics_job, M.FACT_METRICS_SQL),
    (M.core_sales_job, M.CORE_SALES_SQL),
    (M.recompute_core_metrics_job, M.RECOMPUTE_CORE_METRICS_SQL),
    (M.gmv_job, M.GMV_SQL),
    (M.canonical_revenue_job, M.CANONICAL_REVENUE_SQL),
    (M.dim_metrics_job, M.DIM_METRICS_SQL),
    (AU.audit_retention_job, AU.AUDIT_RETENTION_SQL),
    (AU.audit_fanout_job, AU.AUDIT_FANOUT_SQL),
    (AU.audit_negative_revenue_job, AU.AUDIT_NEGATIVE_REVENUE_SQL),
    (AU.audit_date_key_nulls_job, AU.AUDIT_DATE_KEY_NULLS_SQL),
    (AU.audit_dim_keys_job, AU.AUDIT_DIM_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(sql, base))


def test_name_rules(spark, sf001):
    w = M.Warehouse(spark, sf001)
    rev = dict(M.revenue_columns(w.catalog).collect())
    assert rev == {"Fact_Orders": None, "Fact_OrderItems": "price", "Fact_Payments": "payment_value",
                   "Fact_Reviews": None, "Fact_Refunds": "refund_amount", "Fact_Sessions": None,
                   "Fact_Pageviews": None}
    orders = dict(M.order_columns(w.catalog).collect())
    assert orders["Fact_Payments"] == "order_id" and orders["Fact_Sessions"] is None
    roles = dict(M.table_roles(w.catalog).collect())
    assert roles == {"Fact_Orders": "orders", "Fact_OrderItems": "order_items",
                     "Fact_Payments": "payments", "Fact_Reviews": None, "Fact_Refunds": "refunds",
                     "Fact_Sessions": None, "Fact_Pageviews": None}
    assert M.primary_fact(w.catalog).collect()[0]["table_name"] == "Fact_Payments"
    flags = M.section_flags(w.catalog).collect()[0].asDict()
    assert all(flags.values())


def test_revenue_name_rule_refuses_id(spark):
    cat = spark.createDataFrame(
        [("Fact_X", "fact", 1, "paid_amount", "double"), ("Fact_X", "fact", 2, "gross_total", "double")],
        M.CATALOG_SCHEMA)
    assert M.revenue_columns(cat).collect()[0]["revenue_column"] == "gross_total"


def test_fanout_threshold(spark):
    exactly_five = spark.createDataFrame([(1,)] * 5 + [(2,)] * 5, "order_id int")
    assert AU.fanout("t", exactly_five).collect()[0]["status"] == "PASS"
    above = spark.createDataFrame([(1,)] * 6 + [(2,)] * 5, "order_id int")
    assert AU.fanout("t", above).collect()[0]["status"] == "FAIL"


def test_build_and_audit(spark, sf0001):
    res = S.build_star_schema_job(spark, sf0001).collect()
    assert len(res) == 11 and all(r["status"] == "built" for r in res)
    assert res[0]["table_name"] == "Dim_Date"
    report = AU.audit_report_job(spark, sf0001).collect()
    overall = [r for r in report if r["check_name"] == "overall"][0]
    failing = AU.failing_tables_job(spark, sf0001).collect()
    assert (overall["status"] == "FAIL") == bool(failing)


def _audit_rows(spark, base, change):
    from pyspark.sql import functions as F

    from ledgerline.sources.tables import TRANSACTION_TABLES, Sources

    w = M.Warehouse(spark, base)
    frames = dict(w.frames)
    frames["Fact_OrderItems"] = frames["Fact_OrderItems"].where(F.coalesce(F.col("price") >= 0, F.lit(True)))
    frames = change(frames)
    s = Sources(spark, base)
    src = M.row_counts({t: s[t] for t in TRANSACTION_TABLES})
    cat = M.catalog_frame(spark, frames, w.kinds)
    return [r for r in AU.Audit(spark, frames, w.kinds, src, cat).run() if r[0] != "overall"]


def test_clean_and_broken_warehouses(spark, sf0001):
    from pyspark.sql import functions as F

    def same(f):
        return f

    def dup_dim(f):
        f["Dim_Customers"] = f["Dim_Customers"].unionByName(f["Dim_Customers"].limit(3))
        return f

    def fan_out(f):
        p = f["Fact_Payments"]
        f["Fact_Payments"] = p.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(6)))).drop("k")
        return f

    def negative(f):
        r = f["Fact_Refunds"]
        f["Fact_Refunds"] = r.withColumn("refund_amount", -F.col("refund_amount"))
        return f

    def lost_rows(f):
        f["Fact_Pageviews"] = f["Fact_Pageviews"].where(F.col("website_pageview_id") % 2 == 0)
        return f

    assert all(s == "PASS" for _, _, s in _audit_rows(spark, sf0001, same))
    for change, check in [(dup_dim, "dim_key"), (fan_out, "fanout"), (negative, "negative_revenue"),
                          (lost_rows, "retention")]:
        bad = [(c, t) for c, t, s in _audit_rows(spark, sf0001, change) if s != "PASS"]
        assert [c for c, _ in bad] == [check], (check, bad)


def test_unique_dim_keeps_first_row_per_key(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "c"), (2, "z")], "k int, v string")
    assert sorted(S.unique_dim(df, "k").collect()) == [(1, "a"), (2, "z")]


def test_append_table_keeps_schema(spark):
    import tempfile

    import pytest as _pytest

    path = tempfile.mkdtemp(prefix="append-") + "/t"
    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    assert S.append_table(a, path) == 1
    assert S.append_table(a, path) == 1
    assert spark.read.parquet(path).count() == 2
    with _pytest.raises(ValueError):
        S.append_table(spark.createDataFrame([(1, 2)], "id bigint, v int"), path)


def test_metric_spec_same_on_warehouse_and_sources(spark, sf001):
    from ledgerline.operators.analytics import LATE_RATE
    from ledgerline.operators.metric_spec import compute
    from ledgerline.sources.tables import Sources
    from pyspark.sql import functions as F

    def prep(orders, customers):
        o = orders.withColumn("late", F.coalesce(F.to_date("delivered_ts") > F.col("estimated_delivery"), F.lit(False)))
        return o.join(customers.select("customer_id", "state"), "customer_id")

    w = M.Warehouse(spark, sf001)
    s = Sources(spark, sf001)
    a = compute(LATE_RATE, prep(w.frames["Fact_Orders"], w.frames["Dim_Customers"]))
    b = compute(LATE_RATE, prep(s.shop_orders, s.shop_customers))
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
