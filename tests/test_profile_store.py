"""Stored profiles of landed sources, and profiles of tables that are damaged."""

import csv
import datetime as dt
import io
import os

import pytest

from ledgerline.functions.text import NULL_TOKENS
from ledgerline.operators import profile
from ledgerline.sources import landing, profile_store
from ledgerline.sources.tables import SOURCE_TABLES, table_path

FILES = "path string, modification_time timestamp, length long, content binary"


def deliveries(spark, *files):
    """Made-up CSV files, a day apart."""
    rows = [(path, dt.datetime(2023, 1, 1 + i), len(text), bytearray(text.encode())) for i, (path, text) in enumerate(files)]
    return spark.createDataFrame(rows, FILES)


def expected(files):
    """The profile from a plain reading of all files."""
    out = {}
    for r in sorted(files, key=lambda r: (r["modification_time"], r["path"])):
        name = r["path"].rsplit("/", 1)[1].rsplit(".", 1)[0]
        header, *records = filter(None, csv.reader(io.StringIO(r["content"].decode(), newline="")))
        for at, column in enumerate(header):
            if column.strip() in [h.strip() for h in header[:at]]:
                continue
            cells = [c[at] if at < len(c) and c[at] != "" and c[at] not in NULL_TOKENS else None for c in records]
            one = out.setdefault((name, column.strip()), [0, 0, 0, 0.0, set()])
            one[0] += 1
            one[1] += len(cells)
            one[2] += cells.count(None)
            one[3] = round(100 * cells.count(None) / len(cells), 5) if cells else 0.0
            one[4] |= set(cells) - {None}
    return out


def test_profile_is_the_same_in_any_order_of_runs(spark, tmp_path):
    many = "id,id,note\n" + "".join(f"{i},x,{'NA' if i % 3 else 'n'}\n" for i in range(3000))
    files = deliveries(spark, ("/landing/a/stock.csv", "id, note\n1,a\n1,a\n2,\n"), ("/landing/b/stock.csv", many), ("/landing/a/sale.csv", "k\n"),
                       ("/landing/c/stock.csv", "note\nn\nz\n"), ("/landing/c/blank.csv", ""), ("/landing/c/x.txt", "no"))
    want = expected([r for r in files.collect() if r["path"].endswith(".csv") and r["content"]])
    for number, runs in enumerate([["path like '%'"], ["path like '/landing/b%'", "path like '%.csv'"]]):
        store = str(tmp_path / str(number))
        read = [profile_store.refresh(files.where(some), store) for some in runs]
        assert sum(read) == 5 and profile_store.refresh(files, store) == 0
        found = profile_store.stored_profiles(spark, store)
        assert [r["path"] for r in found.where("error is not null").collect()] == ["/landing/c/blank.csv"]
        got = {(r["view_name"], r["column_name"]): r for r in profile_store.source_profiles(found).collect()}
        assert set(got) == set(want)
        for key, (n, rows, nulls, latest, texts) in want.items():
            r = got[key]
            assert (r["deliveries"], r["row_count"], r["null_count"], r["latest_null_pct"]) == (n, rows, nulls, latest)
            assert r["null_pct"] == (round(100 * nulls / rows, 5) if rows else 0.0)
            assert r["approx_distinct"] == pytest.approx(len(texts), rel=0.05 if len(texts) > 1000 else 0)


def test_files_are_parsed_once(spark):
    profiles = profile_store.file_profiles(deliveries(spark, ("/landing/a/stock.csv", "id,note\n1,a\n")))
    plan = profiles._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas run(") == 1


def test_stored_files(spark, sf0001):
    got = profile_store.landing_profile_job(spark, sf0001).collect()
    headers = landing.csv_headers(landing.landing_files(spark, sf0001)).collect()
    assert sum(r["deliveries"] for r in got) == sum(len(set(h["header"])) for h in headers)


def test_a_damaged_table_leaves_the_others(spark, sf0001, tmp_path):
    for name in SOURCE_TABLES:
        data = bytearray(open(table_path(sf0001, name), "rb").read())
        if name == "shop_orders":  # the footer stays, so only reading the rows fails
            data[100:len(data) // 2] = os.urandom(len(data) // 2 - 100)
        open(table_path(str(tmp_path), name), "wb").write(data)
    tables, errors = profile.read_sources(spark, str(tmp_path))
    found, damaged = profile.profile_each(tables)
    assert not errors and list(damaged) == ["shop_orders"]
    assert {r["table_name"] for r in found.collect()} == set(SOURCE_TABLES) - {"shop_orders"}
