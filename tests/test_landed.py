"""Typed tables from landed files of any layout."""

import csv
import datetime as dt
import io
import json

import pytest

from ledgerline.functions.text import NULL_TOKENS
from ledgerline.plans import landed
from ledgerline.sources import landing


def file_row(path, content):
    return path, dt.datetime(2023, 1, 1), len(content), bytearray(content if isinstance(content, bytes) else content.encode())


def land(spark, *files):
    return spark.createDataFrame([file_row(*f) for f in files],
                                 "path string, modification_time timestamp, length long, content binary")


@pytest.fixture
def two_datasets(spark):
    """Two unrelated datasets, made up for the test."""
    shipments = "Shipment No,Carrier,Shipped,Fee,Fee\n" + "".join(f"{i},van {i % 3},{i % 28 + 1:02}/12/2022,\"{i},500.25\",x\n" for i in range(1, 40))
    shipments += "1,van 1,02/12/2022,\"1,500.25\",x\nlost,NA,soon,\"1,50\",x\n"
    promotions = [{"coupon": f"C{i}", "discount": {"percent": i, "of": ["a", 1]}, "valid": i % 2 == 0} for i in range(9)]
    return land(spark, ("/landing/north/shipments.csv", shipments), ("/landing/south/coupons.json", json.dumps(promotions)),
                ("/landing/south/broken.xlsx", b"no workbook"), ("/landing/south/empty.csv", "a,b\n"), ("/landing/south/note.txt", "x"))


def test_unknown_datasets_become_typed_tables(spark, two_datasets, tmp_path):
    target = str(tmp_path / "warehouse")
    got = {(r["path"].rsplit("/", 1)[1], r["column_name"]): r for r in landed.load_landed(spark, two_datasets, target).collect()}
    assert {k: r["column_type"] for k, r in got.items()} == {
        ("shipments.csv", "Shipment No"): "bigint", ("shipments.csv", "Carrier"): "string", ("shipments.csv", "Shipped"): "date",
        ("shipments.csv", "Fee"): "string", ("coupons.json", "coupon"): "string", ("coupons.json", "discount_percent"): "bigint",
        ("coupons.json", "discount_of"): "string", ("coupons.json", "valid"): "string"}
    number = got["shipments.csv", "Shipment No"]
    assert (number["rows"], number["filled"], number["unparsed"], number["total"]) == (40, 39, 1, 780.0)
    day = got["shipments.csv", "Shipped"]
    assert (day["filled"], day["unparsed"], day["first_date"], day["last_date"]) == (39, 1, dt.date(2022, 12, 1), dt.date(2022, 12, 28))
    assert number["table_name"] == "Fact_Shipments" and got["coupons.json", "valid"]["table_name"] == "Fact_Promotions"
    table = spark.read.parquet(f"{target}/Fact_Shipments")
    assert table.dtypes == [("Shipment No", "bigint"), ("Carrier", "string"), ("Shipped", "date"), ("Fee", "string")]
    assert table.count() == 40
    first = spark.read.parquet(f"{target}/Fact_Promotions").orderBy("discount_percent").first()
    assert tuple(first) == ("C0", 0, '["a", 1]', "true")
    rejected = {(r["column_name"], r["value"]) for r in spark.read.parquet(f"{target}/rejected_cells").collect()}
    assert rejected == {("Shipment No", "lost"), ("Shipped", "soon")}
    notes = {r["path"].rsplit("/", 1)[1]: r["note"] for r in spark.read.parquet(f"{target}/load_status").collect()}
    assert notes == {"shipments.csv": None, "coupons.json": None, "broken.xlsx": "no records, or not readable",
                     "empty.csv": "no records, or not readable", "note.txt": "unsupported"}


def test_numbers_may_have_thousands_commas(spark, tmp_path):
    rows = "".join(f"{i},{i}.5\n" for i in range(20)) + '"1,234","1,234.5"\n"12,34","1,2"\n-7,1e3\n3.5,N/A\n'
    files = land(spark, ("/landing/d/expense.csv", "id,total\n" + rows))
    got = {r["column_name"]: r for r in landed.load_landed(spark, files, str(tmp_path / "w")).collect()}
    assert (got["id"]["column_type"], got["id"]["unparsed"], got["id"]["total"]) == ("bigint", 2, 190 + 1234 - 7)
    assert (got["total"]["column_type"], got["total"]["filled"], got["total"]["unparsed"]) == ("double", 22, 1)
    assert got["total"]["total"] == 200 + 1234.5 + 1000


def test_stored_rows_match_the_files(spark, sf0001):
    got = {}
    for r in landed.landed_warehouse_job(spark, sf0001).collect():
        got.setdefault(r["path"], {})[r["column_name"]] = (r["rows"], r["filled"] + r["unparsed"])
    files = landing.landing_files(spark, sf0001)
    texts = {r["path"]: r["text"] for r in landing.decoded_text(files).collect()}
    for path, text in texts.items():
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        cells = {tuple(None if c == "" or c in NULL_TOKENS else c for c in (r + [""] * len(header))[:len(header)]) for r in records}
        for at, name in enumerate(header):
            assert got[path][name.strip()] == (len(cells), sum(c[at] is not None for c in cells))
    assert len(got) == landing.source_row_counts(files).where("rows > 0").count()


def test_column_names_of_a_table_differ():
    assert landed.storage_names(["a", "A", "", "a_2", "b"]) == ["a", "A_2", "column_3", "a_2_2", "b"]


def test_files_of_one_layout_are_written_by_one_job(spark, tmp_path):
    # Made-up shipments of six places.
    files = land(spark, *[(f"/landing/place{i}/shipments.csv", "Shipment No,Carrier,Fee\n" + f"{i},van,1.5\n" * 3 + "7,van,2.5\n") for i in range(6)])
    got = landed.load_landed(spark, files, str(tmp_path / "w")).where("column_name = 'Fee'").collect()
    assert len({r["table_name"] for r in spark.read.parquet(str(tmp_path / "w/load_status")).where("status = 'built' and rows = 2").collect()}) == 6
    assert len(got) == 6 and len(list((tmp_path / "w/_written").iterdir())) == 1
    assert len(list((tmp_path / "w").glob("Fact_*/*.parquet"))) >= 6
