"""Retailer profit on made-up landing files, and its totals on the source tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.channel_sales import channel_sales
from ledgerline.plans.retailer_profit import retailer_profit
from ledgerline.sources import landing
from tests.test_landing_cases import landed


def test_months_of_made_up_retailers(spark):
    header = "Order Ref,Order Date,Status,Amount,Currency\n"
    files = landed(spark, {
        "/landing/one/may.csv": (header + "a,2023-05-01,ok,\"1,000.50\",EUR\na,2023-05-01,ok,\"1,000.50\",EUR\n"
                                 "b,2023-05-31,canceled,10,EUR\nc,2023-06-01,ok,,\nd,2023-06-02,ok,NA,7.25\n").encode(),
        "/landing/one/costs.csv": b"id,name, total ,date\n1,rent,100,2023-05-03\n2,rent,100,2023-05-03\n3,x,oops,\n4,y,1,2023-05-04\n"
                                  b"5,z,1,2023-05-05\n6,z,1,2023-05-05\n",
        "/landing/two/back.json": b'{"return_id": 1, "refund": {"amount": 3.5}, "returned_on": "2023-07-09"}\n'
                                  b'{"return_id": 1, "refund": {"amount": 3.5}, "returned_on": "2023-07-09"}\n'
                                  b'{"return_id": 2, "refund": {"amount": 2.0}, "returned_on": "soon"}\n',
        "/landing/two/notes.md": b"2023"})
    day = dt.date
    assert {tuple(r) for r in retailer_profit(files).collect()} == {
        ("one", day(2023, 5, 1), 1010.5, 0.0, 203.0, 807.5), ("one", day(2023, 6, 1), 7.25, 0.0, 0.0, 7.25),
        ("one", None, 0.0, 0.0, 0.0, 0.0),
        ("two", day(2023, 7, 1), 0.0, 3.5, 0.0, -3.5), ("two", None, 0.0, 2.0, 0.0, -2.0)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_columns_add_up_to_their_sources(spark, request, which):
    files = landing.landing_files(spark, request.getfixturevalue(which))
    total = retailer_profit(files).agg(F.sum("sales"), F.sum("refunds"), F.sum("expenses"), F.sum("profit")).first()
    returns = landing.json_records(files)
    back = returns.dropDuplicates([c for c in returns.columns if c != "record_no"]).agg(F.sum("refund_amount")).first()[0]
    assert total[0] == pytest.approx(channel_sales(files).agg(F.sum("amount")).first()[0])
    assert total[1] == pytest.approx(back)
    assert total[2] > 0
    assert total[3] == pytest.approx(total[0] - total[1] - total[2])
