"""Cells that cleaning replaces, on hand-written lines."""

from __future__ import annotations

from test_warehouse_load import _cust, _feed, _line

from cartlens.operators.cleaning import replaced_values
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, Feeds


def test_every_replaced_cell_is_listed_once(spark):
    # Deliberately wrong cells, made up for the test.
    good = _line(1, 1, "T1", "C1", "P1", "2024-02-28", qty=" 3", price="1e1", ret="0", deal="D001")
    wrong = {"feed_line": 2, "quantity": "-2.7", "unit_price": "$5", "discount": None, "transaction_date": "2024-02-30", "return_flag": None, "deal_id": "d001"}
    none = {"feed_line": 3, "batch_no": 2, "quantity": "many", "transaction_id": None, "transaction_date": None}
    deals = [{"feed_line": 1, "batch_no": 1, "deal_id": "D001", "discount_percent": "ten", "min_purchase": "5", "start_date": " 2024-01-01 ", "end_date": "soon"}]
    found = replaced_values(Feeds(
        _feed(spark, CUSTOMER_FEED, [_cust(1, 1, "C1", None, "Avon", signup="2023-02-29"), _cust(2, 1, None, "a@x.example.test", "Bath")]),
        _feed(spark, TRANSACTION_FEED, [good, good | wrong, good | none]), _feed(spark, DEAL_FEED, deals),
    ))
    assert {tuple(r) for r in found.collect()} == {
        ("customers", 1, 1, "signup_date", "2023-02-29", None), ("deals", 1, 1, "discount_percent", "ten", "0"), ("deals", 1, 1, "end_date", "soon", None),
        ("transactions", 2, 1, "quantity", "-2.7", "-2"), ("transactions", 2, 1, "unit_price", "$5", "0"), ("transactions", 2, 1, "discount", None, "0"),
        ("transactions", 2, 1, "transaction_date", "2024-02-30", None), ("transactions", 2, 1, "return_flag", None, "false"),
        ("transactions", 2, 1, "deal_id", "d001", None), ("transactions", 3, 2, "quantity", "many", "1"), ("transactions", 3, 2, "deal_id", "D001", None),
    }
    assert found.count() == 11
