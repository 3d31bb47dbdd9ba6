"""Results of small jobs over the landing folder and the warehouse, by plain counts and made-up files."""

import datetime as dt
import io
import zipfile

from ledgerline.operators import audit, metrics
from ledgerline.plans.star import WAREHOUSE
from ledgerline.sources import landing, sinks
from ledgerline.sources.tables import SOURCE_TABLES
from tests.helpers import assert_same, duck

FILES = "path string, modification_time timestamp, length long, content binary"
SHEET = '''<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Fee</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>1234.5</v></c></row>
<row r="4"><c r="C4"><v>17</v></c></row></sheetData></worksheet>'''


def workbook():
    """A small workbook made up for the test, with its first sheet in a part of another name."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" r:id="r2"/><sheet name="b" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/other.xml"/><Relationship Id="r2" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>Name</t></si><si><r><t>Van </t></r><r><t>é</t></r></si></sst>")
        z.writestr("xl/worksheets/first.xml", SHEET)
        z.writestr("xl/worksheets/other.xml", f"<worksheet {main}/>")
    return out.getvalue()


def files(spark, *named):
    return spark.createDataFrame([(p, dt.datetime(2023, 1, 1), len(c), bytearray(c)) for p, c in named], FILES)


def test_workbook_cells(spark):
    got = landing.xlsx_cells(files(spark, ("/landing/d/fees.xlsx", workbook()), ("/landing/d/broken.xlsx", b"PK"))).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(1, "Fee", "1234.5"), (1, "Name", "Van é"), (3, "Fee", "17")]


def test_file_name_words(spark):
    names = ["Acme_Sales-Jan 2022.csv", "acme sales export.CSV", "ACME-returns_sales.json", "notes.txt"]
    table = files(spark, *((f"/landing/acme/{n}", b"") for n in names))
    tokens = {r["path"].rsplit("/", 1)[1]: r["tokens"] for r in landing.filename_tokens(table).collect()}
    assert tokens == {names[0]: ["acme", "sales", "jan", "2022"], names[1]: ["acme", "sales", "export"],
                      names[2]: ["acme", "returns", "sales"], names[3]: ["notes", "txt"]}
    words = landing.prefix_words(landing.inventory(table)).collect()
    assert {tuple(r) for r in words} == {("acme", "acme"), ("acme", "sales")}


def test_preview_is_the_start_of_the_cells(spark, sf0001):
    cells = landing.csv_text_cells_job(spark, sf0001).where("record_no <= 5")
    assert_same(landing.preview_rows_job(spark, sf0001), cells.toPandas())


def test_widths_of_sale_reports(spark, sf0001):
    widths = landing.sale_report_widths_job(spark, sf0001).collect()
    headers = {r["path"]: r["header"] for r in landing.csv_headers(landing.landing_files(spark, sf0001)).collect()}
    assert {r["path"]: r["source_columns"] for r in widths} == {p: len(h) for p, h in headers.items() if "Order Ref" in h}
    assert {r["union_columns"] for r in widths} == {14}


def test_catalog_and_data_loss(spark, sf0001):
    got = metrics.warehouse_catalog_job(spark, sf0001).collect()
    rows = {r["table_name"]: r["rows"] for r in got}
    assert set(rows) == {t.name for t in WAREHOUSE}
    assert rows["Fact_Pageviews"] == duck("SELECT COUNT(DISTINCT website_pageview_id) n FROM web_pageviews", sf0001)["n"][0]
    orders = sorted((r["ordinal"], r["column_name"], r["data_type"]) for r in got if r["table_name"] == "Fact_Orders")
    assert orders[0] == (1, "order_id", "bigint") and [o[0] for o in orders] == list(range(1, len(orders) + 1))
    loss = audit.audit_data_loss_job(spark, sf0001).first()
    source = sum(duck(f"SELECT COUNT(*) n FROM {t}", sf0001)["n"][0] for t in SOURCE_TABLES)
    dims, facts = (sum(n for t, n in rows.items() if t.startswith(kind)) for kind in ("Dim_", "Fact_"))
    assert (loss["source_rows"], loss["dim_rows"], loss["fact_rows"]) == (source, dims, facts)
    assert loss["ratio_pct"] == round(100 * facts / (source - dims), 2) and loss["status"] == "PASS"


def test_reconciliation_and_its_tolerance(spark, sf0001):
    assert [r["matched"] for r in metrics.reconcile_metrics_job(spark, sf0001).collect()] == [True] * 4
    left = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "metric string, value double")
    right = spark.createDataFrame([("a", 1.005), ("b", 1.02), ("d", 1.0)], "metric string, value double")
    assert {r["metric"]: r["matched"] for r in metrics.reconcile(left, right).collect()} == {"a": True, "b": False, "c": False, "d": False}


def test_sql_over_all_views_is_capped_and_counted(spark, sf0001):
    text = "SELECT o.order_id FROM shop_orders o JOIN Fact_Orders f ON o.order_id = f.order_id"
    rows = sinks.adhoc_sql_job(spark, sf0001, text).collect()
    total = duck("SELECT COUNT(*) n FROM shop_orders", sf0001)["n"][0]
    assert len(rows) == min(total, sinks.RESULT_CAP)
    assert {(r["total_rows"], r["capped"]) for r in rows} == {(total, total > sinks.RESULT_CAP)}
    head, counted, capped = sinks.run_sql(spark, text, cap=7)
    assert (head.count(), counted, capped) == (7, total, True)
