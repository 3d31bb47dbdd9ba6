import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import incremental as INC
from ledgerline.plans import repair as R
from ledgerline.plans import report as REP
from ledgerline.plans import run as RUN
from ledgerline.sources import sinks as SK
from ledgerline.sources.tables import read_table
from tests.helpers import assert_same, duck


def test_repair_rounds(spark, sf0001):
    rows = {r["table_name"]: r for r in R.repair_warehouse(spark, sf0001, tempfile.mkdtemp(prefix="wh-")).collect()}
    assert len(rows) == 11
    assert all(r["status_after"] != "FAIL" for r in rows.values())
    assert all(r["rounds"] <= 2 for r in rows.values())
    items = rows["Fact_OrderItems"]
    neg = duck("SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM shop_order_items) WHERE price < 0", sf0001)["n"][0]
    assert items["rejected_rows"] == neg
    assert (items["rounds"] == 1) == (neg > 0)


def test_repaired_tables_are_the_current_ones(spark, sf001):
    target = tempfile.mkdtemp(prefix="wh-")
    rows = {r["table_name"]: r for r in R.repair_warehouse(spark, sf001, target).collect()}
    paths = R.current_paths(spark, target)
    assert set(paths) == set(rows) and any(r["rounds"] for r in rows.values())
    for table, r in rows.items():
        assert spark.read.parquet(paths[table]).count() == r["rows_after"]
        assert paths[table].endswith(f"/{table}") == (r["rounds"] == 0)  # a repaired table is a new version


def test_incremental_load_restarts(spark, sf001):
    state = tempfile.mkdtemp(prefix="orders-load-")
    orders = read_table(spark, sf001, "shop_orders")
    first = INC.incremental_load(spark, orders, state, stop_after=3)
    assert len(first) == 3
    rest = INC.incremental_load(spark, orders, state)
    assert set(first).isdisjoint(rest)
    assert INC.incremental_load(spark, orders, state) == []
    # merging a finished month again changes nothing
    INC.load_month(orders, first[0], state)
    assert_same(INC.fact_orders(spark, state), duck(INC.ORDERS_INCREMENTAL_LOAD_SQL, sf001))


def test_export_csv(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "delivered")
    orders = read_table(spark, sf001, "shop_orders")
    n = SK.export_csv(SK.delivered_orders(orders), out)
    exp = duck("SELECT COUNT(*) AS n FROM shop_orders WHERE lower(trim(order_status)) = 'delivered'", sf001)["n"][0]
    assert n == exp
    back = spark.read.option("header", True).csv(out)
    assert back.columns == orders.columns and back.count() == n
    first = back.orderBy(back.order_id.cast("long")).first()
    expected = orders.where(orders.order_id == int(first["order_id"])).first()
    assert first["purchase_ts"].startswith(expected["purchase_ts"].isoformat(timespec="seconds"))
    empty = os.path.join(tempfile.mkdtemp(prefix="export-"), "none")
    assert SK.export_csv(orders.where("order_id < 0"), empty) == 0
    assert not os.path.exists(empty)


def test_adhoc_cap(spark, sf001):
    from ledgerline.sources.tables import SOURCE_TABLES, Sources
    s = Sources(spark, sf001)
    SK.register_views(spark, {t: s[t] for t in SOURCE_TABLES})
    rows, total, capped = SK.run_sql(spark, "SELECT * FROM web_pageviews", cap=500)
    assert capped and rows.count() == 500 and total == s.web_pageviews.count()
    rows, total, capped = SK.run_sql(spark, "SELECT * FROM category_names", cap=500)
    assert not capped and total == rows.count()


def test_report_sections(spark, sf0001):
    df, text = REP.kpi_report(spark, sf0001)
    rows = {r["section"]: r for r in df.collect()}
    assert rows["Core sales"]["status"] == "ok"
    assert "## Monthly trend" in text and "| month |" in text


def test_end_to_end(spark, sf0001):
    steps = {s: (st, d) for s, st, d in RUN.full_run(spark, sf0001, tempfile.mkdtemp(prefix="run-"))}
    assert steps["quality_gate"][0] == "pass"
    assert steps["reconcile"][0] == "ok"
    assert "verification" in steps


def test_gate_stops_before_building(spark, sf0001, monkeypatch):
    from ledgerline.operators import quality as Q

    monkeypatch.setattr(Q, "PASS_SCORE", 101)
    target = tempfile.mkdtemp(prefix="run-")
    steps = RUN.full_run(spark, sf0001, target)
    names = [s for s, _, _ in steps]
    assert ("quality_gate", "stop") in [(s, st) for s, st, _ in steps]
    assert "warehouse" not in names and names[-1] == "run"
    assert not os.path.exists(os.path.join(target, "warehouse"))


def test_answerability_blocks_when_nothing_answerable(spark):
    from ledgerline.operators import verify as V

    catalog = spark.createDataFrame([("t", "unrelated")], "table_name string, column_name string")
    assert V.answerability_blocks(V.answerability(spark, catalog))


def test_late_and_changed_orders_of_a_finished_month_arrive(spark, sf0001, tmp_path):
    state = str(tmp_path / "load")
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    INC.incremental_load(spark, orders.where("order_id % 3 <> 0"), state)
    changed = orders.withColumn("order_status", F.lit("delivered"))
    assert len(INC.incremental_load(spark, changed, state)) == len(INC.month_batches(orders))
    fact = INC.fact_orders(spark, state)
    assert fact.count() == orders.count() and fact.where("order_status <> 'delivered'").isEmpty()
