"""Entities of source tables, from the shop's own tables and its landed files."""

import pytest

from ledgerline.operators import classify as C

# Columns as the order system, the web log and the landing folder name them.
TABLES = {
    "payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "reviews": ["review_id", "order_id", "review_score", "comment_title", "comment_message", "answered_at"],
    "pageviews": ["website_pageview_id", "created_at", "website_session_id", "pageview_url"],
    "sessions": ["website_session_id", "created_at", "user_id", "is_repeat_session", "utm_source", "device_type"],
    "refunds": ["refund_id", "created_at", "order_id", "order_item_id", "refund_amount"],
    "unknown": ["zeta", "kappa", "omicron"],
}


@pytest.fixture(scope="module")
def by_columns(spark):
    names = spark.createDataFrame([(t, c) for t, cs in TABLES.items() for c in cs], "source string, column_name string")
    return {r["source"]: r for r in C.classify(spark, names).collect()}


@pytest.fixture(scope="module")
def classified(spark, sf001):
    return C.classify_source_tables_job(spark, sf001)


def test_columns_tell_the_entity(by_columns):
    assert {t: r["entity"] for t, r in by_columns.items()} == {t: t for t in TABLES}
    assert by_columns["unknown"]["confidence"] == 0 and by_columns["unknown"]["matched"] == []
    assert all(0 < r["confidence"] <= 1 for t, r in by_columns.items() if t != "unknown")


def test_sources_of_the_shop(classified):
    got = {r["source"]: r for r in classified.collect()}
    assert got["shop_payments"]["entity"] == "payments" and got["web_pageviews"]["entity"] == "pageviews"
    assert got["/landing/retail_00000/returns.json"]["entity"] == "refunds"
    assert all(r["note"].startswith("ambiguous with ") for r in got.values() if r["note"])


def test_every_source_has_its_own_table(spark, classified):
    # Two made-up folders hold files of the same names.
    extra = [(f"/landing/{shop}/{name}", "refunds") for shop in ("north", "south-1") for name in ("a.csv", "b.csv")]
    more = spark.createDataFrame(extra, "source string, entity string")
    tables = C.entity_to_table(classified.select("source", "entity").unionByName(more)).collect()
    assert len({r["table_name"] for r in tables}) == len(tables) >= 4
    assert all(r["entity"] != "unknown" for r in tables)


def test_review_queue_holds_unsure_sources(classified):
    queue = {r["source"] for r in C.review_queue(classified).collect()}
    assert queue == {r["source"] for r in classified.collect() if r["confidence"] < 0.4}
