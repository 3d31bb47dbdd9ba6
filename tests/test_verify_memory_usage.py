import duckdb
import numpy as np
import pytest
from ledgerline.operators import stored_memory as SM
from ledgerline.operators import verify as V
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_numeric_cells(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(V.numeric_cells_job(spark, base), duck(V.NUMERIC_CELLS_SQL, base))


def _py_variants(v):
    out = set()
    for x in (v, round(v, 2), float(round(v))):
        for fmt in ("{:,.2f}", "{:,.0f}", "{:.2f}", "{:.0f}"):
            out.add(fmt.format(x))
    return out


def test_number_variants_match_python_formatting(spark, sf001):
    got = {}
    for r in V.number_variants_job(spark, sf001).collect():
        got.setdefault((r["label"], r["column_name"]), set()).add(r["variant"])
    cells = {(r["label"], r["column_name"]): r["value"] for r in V.numeric_cells_job(spark, sf001).collect()}
    assert got.keys() == cells.keys()
    for k, v in cells.items():
        assert got[k] == _py_variants(v), (k, v)


def test_half_even_whole_number(spark):
    df = spark.createDataFrame([("a", 2.5), ("b", 1516.0)], "label string, v double")
    forms = {r["variant"] for r in V.number_variants(V.numeric_cells(df)).collect()}
    assert "2" in forms and "3" not in forms and "1,516" in forms


def test_cross_check_and_status(spark):
    # made-up figures and report texts for this test
    cells = spark.createDataFrame([("m1", "revenue", 1515.0), ("m1", "orders", 5.0),
                                   ("m2", "revenue", 42.42)], "label string, column_name string, value double")
    reps = spark.createDataFrame([("/r/a.md", "Revenue was 1,515.00 in m1"),
                                  ("/r/b.md", "nothing here")], "path string, text string")
    found = {(r["path"], r["label"], r["column_name"]): r["found"]
             for r in V.cross_check(cells, reps).collect()}
    assert found[("/r/a.md", "m1", "orders")]  # 5 occurs inside 1,515
    assert found[("/r/a.md", "m1", "revenue")] and not found[("/r/a.md", "m2", "revenue")]
    status = {r["path"]: r["status"] for r in V.verification_status(V.cross_check(cells, reps), reps).collect()}
    assert status == {"/r/a.md": "DIVERGENT", "/r/b.md": "DIVERGENT", None: "REVIEW NEEDED"}


def test_answerability(spark, sf001):
    got = {r["question"]: (r["verdict"], list(r["missing"])) for r in V.answerability_job(spark, sf001).collect()}
    assert got["Q1"] == ("answerable", [])
    assert got["Q3"] == ("partial", ["item_refunds.refund_reason"])
    assert got["Q5"] == ("unanswerable", ["shop_order_items.quantity", "shop_products.stock_qty"])
    assert not V.answerability_blocks(V.answerability_job(spark, sf001))


def _brute_search(base, limit=3):
    rows = duckdb.connect().execute(
        f"SELECT vec_id, embedding, label FROM '{base}/embeddings.parquet' WHERE embedding IS NOT NULL").fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64)
    lab = [r[2] for r in rows]
    out = set()
    for i in range(len(ids)):
        d = ((x - x[i]) ** 2).sum(1)
        order = sorted((d[j], ids[j], j) for j in range(len(ids)) if j != i)[:4 * limit]
        kept = [(dd, jid) for dd, jid, j in order
                if dd <= 1.5 and (lab[j] is None or lab[i] is None or lab[j] == lab[i])][:limit]
        for rank, (dd, jid) in enumerate(kept, start=1):
            out.add((int(ids[i]), int(jid), rank))
    return out


def test_saves_replace_by_key_and_searches_go_on_in_a_later_run(spark, tmp_path):
    import datetime as dt

    schema = ("record_id long, category string, memory_key string, content string, dataset_tag string, "
              "entity_types array<string>, embedding array<float>, updated_at timestamp")

    def records(*rows):  # decisions made up for this test
        return spark.createDataFrame([(i, c, k, text, None, [], [x], dt.datetime(2024, day, 1)) for i, c, k, text, x, day in rows], schema)

    def content():
        return {(r["category"], r["memory_key"]): r["content"] for r in SM.stored(spark, store).collect()}

    store = str(tmp_path / "memory")
    SM.save(records((1, "data_quality", "k1", "old", 0.0, 1), (2, "data_quality", "k4", "stays", 9.0, 1)), store)
    batch = records((3, "data_quality", "k1", "new", 1.0, 2), (4, "schema_decisions", "k2", "x", 0.5, 2),
                    (5, "data_quality", "k1", "older", 1.0, 1), (6, "raw_sql", "k3", "no", 0.1, 2), (7, None, "k3", "no", 0.1, 2))
    for _ in range(2):  # the same save again changes nothing
        SM.save(batch, store)
        assert content() == {("data_quality", "k1"): "new", ("data_quality", "k4"): "stays", ("schema_decisions", "k2"): "x"}
    assert {r["record_id"] for r in SM.rejected(spark, store).collect()} == {6, 7}
    # What a save leaves that stopped before its manifest.
    SM.newest(records((9, "data_quality", "k1", "lost", 1.0, 3))).selectExpr("*", "0 AS bucket").write.partitionBy("bucket").parquet(
        f"{store}/records/version=4")
    assert content()["data_quality", "k1"] == "new"
    SM.save(records((10, "data_quality", "k1", "newest", 1.0, 4)), store)
    assert content()["data_quality", "k1"] == "newest" and SM.stored(spark, store).count() == 3
    asked = spark.createDataFrame([(1, "data_quality", [], [1.0])], "search_id long, category string, entity_types array<string>, embedding array<float>")
    assert [r["content"] for r in SM.recall(asked, SM.stored(spark, store)).collect()] == ["newest"]


def test_column_check(spark, sf001):
    from ledgerline.operators import catalog as C
    assert_same(C.column_check_job(spark, sf001), duck(C.COLUMN_CHECK_SQL, sf001))


def test_normalize_names(spark):
    from ledgerline.operators import catalog as C
    df = spark.createDataFrame([("Design No.",), (" Cust_Amt ",), ("order_notes",), ("prc__qty",)], "n string")
    got = [r[0] for r in df.select(C.normalize_name(df["n"])).collect()]
    assert got == ["design_number", "customer_amount", "order_notes", "price_quantity"]


def test_plan_coverage_names(spark):
    from ledgerline.operators import catalog as C
    src = spark.createDataFrame([("d1", "Sale_Report_Sep_2022", 6000), ("d1", "small", 10)],
                                "dataset string, view_name string, rows long")
    prefix = spark.createDataFrame([], "dataset string, word string")
    got = C.plan_coverage(src, [], prefix).collect()
    assert [(r["view_name"], r["auto_name"]) for r in got] == [("Sale_Report_Sep_2022", "Fact_Sale_Sep_2022")]


def test_figures_are_found_inside_longer_numbers(spark):
    """Made-up reports; a figure counts as written wherever one of its text forms occurs."""
    reports = spark.createDataFrame([("a.md", "Total: 1,515 (-7.25%), rank 3.\n|-----|"), ("b.md", ""), ("c.md", "v1..2,000,000.10")],
                                    "path string, text string")
    values = [5.0, 7.25, -7.25, -5.0, 1515.0, 2e6 + 0.1, 1e300, 0.3]
    cells = spark.createDataFrame([(None, f"c{i}", v) for i, v in enumerate(values)], "label string, column_name string, value double")
    forms = {}
    for r in V.number_variants(cells).collect():
        forms.setdefault(r["column_name"], []).append(r["variant"])
    expected = {(r["path"], c, any(f in r["text"] for f in fs)) for r in reports.collect() for c, fs in forms.items()}
    got = V.cross_check(cells, reports).collect()
    assert len(got) == len(expected) == 24
    assert {(r["path"], r["column_name"], r["found"]) for r in got} == expected
