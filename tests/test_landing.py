"""Landing-folder readers checked against a plain-Python reading of the same bytes."""

import csv
import io
import json
import math

import duckdb
import pytest

from ledgerline.functions.text import NULL_TOKENS
from ledgerline.sources import landing as L


def _files(base):
    con = duckdb.connect()
    return [(p, bytes(b)) for p, b in con.execute(
        f"SELECT path, content FROM '{base}/landing_files.parquet' ORDER BY path").fetchall()]


def _decode(b):
    bom = b[:3] == b"\xef\xbb\xbf"
    body = b[3:] if bom else b
    try:
        return bom, "utf-8", body.decode("utf-8")
    except UnicodeDecodeError:
        enc = "cp1252" if any(0x80 <= x <= 0x9F for x in body) else "latin-1"
        return bom, enc, body.decode(enc, errors="replace")


def _cells(base):
    out = {}
    for p, b in _files(base):
        if not p.lower().endswith(".csv"):
            continue
        _, _, text = _decode(b)
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = [h.strip() for h in recs[0]]
        for i, rec in enumerate(recs[1:], start=1):
            for j, name in enumerate(header):
                v = rec[j] if j < len(rec) else None
                if v == "" or v in NULL_TOKENS:
                    v = None
                out[(p, i, j + 1)] = (name, v)
    return out


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_encodings(spark, base):
    got = {r["path"]: (r["has_bom"], r["encoding"]) for r in L.file_encodings_job(spark, base).collect()}
    exp = {p: _decode(b)[:2] for p, b in _files(base) if p.lower().endswith(".csv")}
    assert got == exp


def test_csv_cells(spark, base):
    got = {(r["path"], r["record_no"], r["ordinal"]): (r["column_name"], r["value"])
           for r in L.csv_text_cells_job(spark, base).collect()}
    assert got == _cells(base)


def test_inventory(spark, base):
    rows = {r["path"]: r for r in L.landing_inventory_job(spark, base).collect()}
    r = rows["/landing/retail_00000/Channel Sales (2023-01).csv"]
    assert (r["dataset"], r["view_name"], r["extension"], r["format"], r["status"]) == (
        "retail_00000", "Channel_Sales__2023_01_", "csv", "csv", "ok")
    assert rows["/landing/retail_00000/notes.txt"]["status"] == "unsupported"
    assert rows["/landing/retail_00000/Warehouse Fee Chart.xlsx"]["format"] == "xlsx"


def test_json_records(spark, base):
    got = L.json_records_job(spark, base).collect()
    exp = []
    for p, b in _files(base):
        if not p.endswith(".json"):
            continue
        text = b.decode("utf-8")
        try:
            objs = [json.loads(line) for line in text.splitlines() if line.strip()]
        except json.JSONDecodeError:
            objs = json.loads(text)
        for i, o in enumerate(objs, start=1):
            refund = o.get("refund") or {}
            exp.append((p, i, o.get("return_id"), o.get("qty"), refund.get("amount"),
                        tuple(o.get("reasons") or []), o.get("note")))
    got_t = sorted((r["path"], r["record_no"], r["return_id"], r["qty"], r["refund_amount"],
                    tuple(r["reasons"] or []), r["note"]) for r in got)
    assert got_t == sorted(exp)


def _shifts(cells):
    by_file = {}
    for (p, i, j), (name, v) in cells.items():
        by_file.setdefault(p, {}).setdefault((j, name), {})[i] = v
    out = {}
    for p, cols in by_file.items():
        n = max(max(v) for v in cols.values())
        if n < 400:
            continue
        s = min(300, n // 6)
        half = n // 2
        for (j, name), vals in cols.items():
            def share(lo, hi):
                return sum(vals.get(i) is None for i in range(lo, hi + 1)) / (hi - lo + 1)
            h, m, t = share(1, s), share(half + 1, half + s), share(n - s + 1, n)
            if max(abs(h - m), abs(h - t), abs(m - t)) > 0.5:
                out[(p, name)] = (j, n, vals)
    return out


def test_layout_shift_and_bisection(spark, base):
    cells = _cells(base)
    exp = _shifts(cells)
    got = {(r["path"], r["column_name"]) for r in L.layout_shift_scan_job(spark, base).collect()}
    assert got == set(exp)
    located = {r["path"]: (r["column_name"], r["shift_row"])
               for r in L.locate_shift_row_job(spark, base).collect()}
    firsts = {}
    for (p, name), (j, n, vals) in exp.items():
        if p not in firsts or j < firsts[p][0]:
            firsts[p] = (j, name, n, vals)
    for p, (j, name, n, vals) in firsts.items():
        lo, hi = 0, n
        for _ in range(8):
            mid = (lo + hi) // 2
            chunk = range(mid, min(mid + 100, n))
            share = (sum(vals.get(i + 1) is None for i in chunk) / len(chunk)) if len(chunk) else 0
            if share > 0.5:
                hi = mid
            else:
                lo = mid
        assert located[p] == (name, lo)


def test_infer_types_and_samples(spark, base):
    cells = _cells(base)
    types = {(r["path"], r["column_name"]): (r["inferred_type"], r["date_format"])
             for r in L.infer_column_types_job(spark, base).collect()}
    samples = {(r["path"], r["column_name"]): list(r["samples"])
               for r in L.sample_values_job(spark, base).collect()}
    import re
    per = {}
    for (p, i, j), (name, v) in cells.items():
        if i <= 500:
            per.setdefault((p, name), []).append(v)
    for key, vals in per.items():
        n = len(vals)
        ints = sum(1 for v in vals if v is not None and re.fullmatch(r"[+-]?[0-9]+", v.strip()))
        if ints >= 0.8 * n:
            assert types[key][0] == "INTEGER", key
        distinct = sorted({v for v in vals if v is not None})
        assert samples[key] == distinct[:3], key
    p = [k for k in types if k[0].endswith("Sale Report Dec-2022.csv") and k[1] == "Order Date"][0]
    assert types[p] == ("DATE", "dd-MM-yyyy")


def test_row_counts(spark, base):
    got = {r["path"]: r["rows"] for r in L.source_row_counts_job(spark, base).collect()}
    cells = _cells(base)
    for p in {k[0] for k in cells}:
        assert got[p] == max(k[1] for k in cells if k[0] == p)
    assert "/landing/retail_00000/notes.txt" not in got
    assert not any(math.isnan(v) for v in got.values())


def test_headers_from_prefix(spark, base):
    got = {r["path"]: list(r["header"]) for r in L.csv_headers(L.landing_files(spark, base)).collect()}
    exp = {}
    for (p, i, j), (name, _) in _cells(base).items():
        exp.setdefault(p, {})[j] = name
    assert got == {p: [cols[j] for j in sorted(cols)] for p, cols in exp.items()}


def _records(cells):
    recs = {}
    for (p, i, j), (name, v) in cells.items():
        recs.setdefault((p, i), {}).setdefault(name, v)
    return recs


def _int(v):
    import re
    return int(v.strip()) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v.strip()) else None


def _dec(v):
    import re
    ok = v is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v.strip())
    return float(v.strip()) if ok else None


def test_sale_lines_and_union(spark, base):
    recs = _records(_cells(base))
    sale = {k: r for k, r in recs.items() if "Order Ref" in r}
    typed = {(r["path"], r["record_no"]): r for r in L.sale_lines_typed_job(spark, base).collect()}
    assert set(typed) == set(sale)
    for k, r in sale.items():
        t = typed[k]
        assert (t["order_ref"], t["status"], t["ship_city"]) == (r.get("Order Ref"), r.get("Status"), r.get("Ship City"))
        assert t["qty"] == _int(r.get("Qty")) and t["amount"] == _dec(r.get("Amount")), k
    union = {(r["path"], r["record_no"]): r for r in L.union_sale_reports_job(spark, base).collect()}
    assert set(union) == set(sale)
    for k, r in sale.items():
        assert union[k]["amount"] == r.get("Amount") and union[k]["promo_codes"] == r.get("Promo Codes")


def test_shifted_amounts(spark, base):
    recs = _records(_cells(base))
    shifts = {r["path"]: r["shift_row"] for r in L.locate_shift_row_job(spark, base).collect()
              if r["column_name"] == "Amount"}
    got = {(r["path"], r["record_no"]): r["amount"] for r in L.shifted_sale_amounts_job(spark, base).collect()}
    for (p, i), r in recs.items():
        if "Order Ref" not in r:
            continue
        text = r.get("Currency") if p in shifts and i - 1 >= shifts[p] else r.get("Amount")
        assert got[(p, i)] == _dec(text), (p, i)


def test_bad_records(spark, base):
    got = {(r["path"], r["record_no"]) for r in L.csv_bad_records_job(spark, base).collect()}
    exp = set()
    for p, b in _files(base):
        if not p.lower().endswith(".csv"):
            continue
        recs = [r for r in csv.reader(io.StringIO(_decode(b)[2], newline="")) if r]
        exp |= {(p, i) for i, rec in enumerate(recs[1:], start=1) if len(rec) != len(recs[0])}
    assert got == exp


def test_views_registered(spark, base):
    L.landing_inventory_job(spark, base)
    n = spark.sql("SELECT COUNT(DISTINCT record_no) AS n FROM retail_00000__Expense_2022").collect()[0]["n"]
    assert n == max(i for (p, i, _) in _cells(base) if p.endswith("Expense 2022.csv"))
