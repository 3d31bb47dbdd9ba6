"""Landed files with unusual contents. All files here are made up for the tests."""

import datetime as dt
import io
import random
import zipfile

from pyspark.sql import functions as F

from ledgerline.operators import audit, catalog
from ledgerline.sources import landing as L
from ledgerline.sources.csv_pieces import records_by_piece

FILES = "path string, modification_time timestamp_ntz, length long, content binary"


def landed(spark, files):
    now = dt.datetime(2023, 1, 1)
    rows = [(p, now, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, FILES)


def workbook(*rows):
    """A minimal workbook of text cells."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in r) + "</row>" for r in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="s" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f"<worksheet {main}><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


def test_wide_headers_and_lone_carriage_returns(spark):
    names = [f"column number {i:08d}" for i in range(5000)]
    files = landed(spark, {"/l/d/wide.csv": (",".join(names) + "\r\n" + ",".join(["1"] * 5000) + "\r\n").encode(),
                           "/l/d/cr.csv": b'a,"b\nc"\r\none\rtwo,"x ""y"""\r\n\n3,4\n'})
    headers = {r["path"]: r["header"] for r in L.csv_headers(files).collect()}
    assert headers == {"/l/d/wide.csv": names, "/l/d/cr.csv": ["a", "b\nc"]}
    cells = L.csv_cells(L.csv_records(files))
    assert cells.where("path like '%wide%'").count() == 5000
    got = cells.where("path like '%cr.csv'").orderBy("record_no", "ordinal").collect()
    assert [r["value"] for r in got] == ["one\rtwo", 'x "y"', "3", "4"]
    first = L.csv_cells(L.csv_records(files, limit=1)).where("path like '%cr.csv'").collect()
    assert {r["record_no"] for r in first} == {1}
    assert "Exchange" not in L.csv_records(files)._jdf.queryExecution().executedPlan().toString()


def test_badly_typed_json_fields_keep_their_objects(spark):
    lines = b'{"return_id": 1, "qty": 2}\n{"return_id": 2, "qty": "two"}\n\n{"return_id": 3, "qty": 4}\n'
    array = b'[{"return_id": 1, "qty": "two"},\n {"return_id": 2, "qty": 3}]'
    got = L.json_records(landed(spark, {"/l/d/lines.json": lines, "/l/d/array.json": array})).collect()
    assert sorted((r["path"][5:], r["record_no"], str(r["qty"])) for r in got) == [
        ("array.json", 1, "None"), ("array.json", 2, "3"), ("lines.json", 1, "2"), ("lines.json", 2, "None"), ("lines.json", 3, "4")]


def test_row_counts_include_empty_files(spark):
    files = landed(spark, {"/l/d/a.csv": b"x,y\n", "/l/d/b.json": b"[]", "/l/d/c.xlsx": workbook(["x"]), "/l/d/f.json": b"{no",
                           "/l/d/d.xlsx": workbook(["x"], ["1"], ["2"]), "/l/d/e.xlsx": b"no workbook", "/l/d/n.txt": b"note"})
    got = {r["view_name"]: r["rows"] for r in L.source_row_counts(files).collect()}
    assert got == {"a": 0, "b": 0, "c": 0, "d": 2}


def test_any_folder_name_can_be_registered(spark):
    files = landed(spark, {"/landing/shop-eu (1)/my file.csv": b"x\n1\n2\n", "/landing/shop-eu (1)/n.txt": b"note"})
    views = L.register_landing(spark, files)
    assert list(views) == [("shop-eu (1)", "my_file")]
    assert spark.table("shop_eu__1___my_file").count() == 2


def test_landed_file_named_like_a_planned_table(spark):
    rows = spark.createDataFrame([(None, "shop_orders", 9000), ("eu", "shop_orders", 6000)],
                                 "dataset string, view_name string, rows long")
    prefix = spark.createDataFrame([], "dataset string, word string")
    got = catalog.plan_coverage(rows, ["shop_orders"], prefix).collect()
    assert [(r["dataset"], r["auto_name"]) for r in got] == [("eu", "Fact_Shop_Orders")]


def test_missing_sources_come_largest_first(spark):
    sources = spark.createDataFrame([("a", 6000), ("b", 90_000), ("c", 5000), ("d", 20_000)], "source string, rows long")
    warehouse = spark.createDataFrame([("t", 19_500)], "table_name string, rows long")
    assert [r["source"] for r in audit.missing_sources(sources, warehouse).collect()] == ["b", "a", "c"]


def test_large_files_are_parsed_in_pieces(spark):
    """Made-up cells with line breaks, quotes and blank lines, cut at every few characters."""
    cells = ["plain", '"two\nlines"', '"said ""so""\n\n"', 'stray"quote', '""', "", '"a,b"', "\U0001f600é", '"open\n"tail', "a\rb"]
    rng = random.Random(5)
    texts = {f"/l/d/{i}.csv": ('"first\nname",second\r\n' + "".join(
        ",".join(rng.choices(cells, k=rng.randint(1, 3))) + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(60)))
        for i in range(20)}
    texts |= {"/l/d/header.csv": "a,b\n", "/l/d/unclosed.csv": 'a,b\n1,2\n3,"4\n5,6\n7,8', "/l/d/empty.csv": ""}
    files = landed(spark, {p: t.encode() for p, t in texts.items()})
    whole = {(r.path, r.record_no): (r.header, r.fields) for r in L.csv_records(files).collect()}
    frame = L.decoded_text(files).select("path", "text")
    for size in (1, 40, 700):
        rows = records_by_piece(frame, L.csv_headers(files), size).collect()
        assert len(rows) == len(whole)
        assert {(r.path, r.record_no): (r.header, r.fields) for r in rows} == whole
    mixed = L.csv_records(files, large_file=900)
    assert {(r.path, r.record_no): (r.header, r.fields) for r in mixed.collect()} == whole


def test_one_large_file_uses_several_tasks(spark):
    text = "a,b\n" + '1,"x\ny"\n' * 40_000
    files = landed(spark, {"/l/d/large.csv": text.encode()})
    records = records_by_piece(L.decoded_text(files).select("path", "text"), L.csv_headers(files), 20_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the pieces are small here
    tasks = records.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in tasks) == 40_000
    assert len(tasks) > 1


def test_files_of_one_row_group_are_dealt_over_tasks(spark, monkeypatch):
    files = landed(spark, {f"/l/d/{i}.csv": b"a,b\n" + b"1,2\n" * 100 for i in range(20)}).coalesce(1)
    assert L.csv_records(files).select(F.spark_partition_id()).distinct().count() == 1
    monkeypatch.setattr(L, "TASK_BYTES", 1000)
    tasks = L.csv_records(files).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000 and max(r["count"] for r in tasks) < 1000


def test_registering_files_starts_no_job_for_each(spark):
    files = landed(spark, {f"/landing/d/{i}.csv": b"a\n1\n" for i in range(12)} | {"/landing/d/x.json": b'{"return_id": 5}'})
    spark.sparkContext.setJobGroup("registering", "")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    views = L.register_landing(spark, files)
    assert len(views) == 13 and len(tracker.getJobIdsForGroup(None)) + len(tracker.getJobIdsForGroup("registering")) - before < 5
    assert spark.table("d__7").count() == 1 and spark.table("d__x").first()["return_id"] == 5
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
