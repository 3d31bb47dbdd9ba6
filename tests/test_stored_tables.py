"""Jobs that keep a stored table: channel sales, past-run memory and warehouse metrics; and layout drift."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from ledgerline.operators import customers, stored_memory
from ledgerline.plans import channel_sales, stored_metrics
from tests.helpers import assert_same, duck

FILES = "path string, modification_time timestamp_ntz, length long, content binary"


def landed(spark, *files):
    """Made-up CSV files of a landing folder, a day apart."""
    rows = [(f"/landing/{path}", dt.datetime(2023, 1, 1 + i), len(text), bytearray(text.encode()))
            for i, (path, text) in enumerate(files)]
    return spark.createDataFrame(rows, FILES)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_customer_value_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(customers.customer_value_job(spark, base), duck(customers.CUSTOMER_VALUE_SQL, base))


def test_channel_sales_load_each_file_once(spark):
    head = "Order Ref,Order Date,Qty,Amount,Currency\n"
    files = landed(spark, ("s/jan.csv", head + 'A1,2023-01-02,1,"1,234.50",EUR\nA1,2023-01-02,1,"1,234.50",EUR\n'),
                   ("s/feb.csv", head + "B1,2023-02-02,2,,99.5\nB2,2023-02-03,x,\"1,23\",EUR\n"))
    store = tempfile.mkdtemp(prefix="sales-")
    channel_sales.load_new_files(files.where("path like '%jan%'"), store)
    # A load that stopped before its files were listed leaves rows that don't count.
    channel_sales.channel_sales(files).write.parquet(f"{store}/fact/batch=stopped")
    for _ in range(2):
        channel_sales.load_new_files(files, store)
    got = {r["order_ref"]: r for r in channel_sales.stored_sales(spark, store).collect()}
    assert channel_sales.stored_sales(spark, store).count() == 3
    assert (got["A1"]["amount"], got["A1"]["currency"], got["A1"]["record_no"]) == (1234.5, "EUR", 1)
    assert (got["B1"]["amount"], got["B1"]["currency"], got["B1"]["order_date"]) == (99.5, None, dt.date(2023, 2, 2))
    assert (got["B2"]["amount"], got["B2"]["qty"], got["B2"]["style"]) == (None, None, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recall_matches_plain_search(spark, request, which, monkeypatch):
    monkeypatch.setattr(stored_memory, "BLOCK_ROWS", 200)
    base = request.getfixturevalue(which)
    got = {}
    for r in stored_memory.stored_memory_job(spark, base).orderBy("search_id", "result_rank").collect():
        got.setdefault(r["search_id"], []).append(r["memory_key"])
    newest = {}
    for r in spark.read.parquet(f"{base}/memory_records.parquet").collect():
        key, when = (r["category"], r["memory_key"]), (r["updated_at"], r["record_id"])
        if r["category"] in stored_memory.CATEGORIES and (key not in newest or when > newest[key][0]):
            newest[key] = when, r
    expected = {}
    for s in spark.read.parquet(f"{base}/memory_searches.parquet").collect():
        near = []
        for (category, key), (_, r) in newest.items():
            v, w = r["embedding"], s["embedding"]
            if category == s["category"] and v and w and len(v) == len(w) and None not in v and None not in w:
                d = float(np.square(np.array(v, float) - np.array(w, float)).sum())
                near += [(d, key, r)] if d == d else []
        asked = set(s["entity_types"] or []) - {None}
        least = 0.1 if s["category"] == "analytics_insights" else 0.4
        fits = []
        for d, key, r in sorted(near, key=lambda x: x[:2])[:12]:
            held = set(r["entity_types"] or []) - {None}
            if d <= 1.5 and (not asked or not held or len(asked & held) / len(held) >= least):
                fits.append(key)
        if fits:
            expected[s["search_id"]] = fits[:3]
    assert got == expected and got


def test_stored_metrics_explain_rejected_rows(spark, sf001):
    rows = {r["table_name"]: r for r in stored_metrics.stored_metrics_job(spark, sf001).collect()}
    assert rows["Fact_OrderItems"]["measure"] == "gmv" and rows["Fact_OrderItems"]["rejected_rows"] > 0
    for r in rows.values():
        assert abs(r["total_revenue"] + r["rejected_revenue"] - r["source_revenue"]) <= 0.02
