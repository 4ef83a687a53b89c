"""People with several accounts, versions of customer records and groups of linked texts, on made-up rows."""

from __future__ import annotations

import pytest
from test_warehouse_load import RUN_TS, _cust, _feed, _line

from cartlens.functions.components import connected_components
from cartlens.operators import accounts, cleaning
from cartlens.plans import etl
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, Feeds
from cartlens.sources.warehouse import DIM_DEALS, DIM_PRODUCTS

# C1 moves away and back; C2 is missing from batch 2 and only changes the phone.
CUSTOMERS = [
    _cust(1, 1, "C1", "a@x.example.test", "Avon"), _cust(2, 1, "C2", "b@x.example.test", "Bath") | {"phone": "1"},
    _cust(3, 2, "C1", "a@x.example.test", "Bath"), _cust(4, 2, "C3", "c@x.example.test", None),
    _cust(5, 3, "C1", "a@x.example.test", "Avon"), _cust(6, 3, "C2", "b@x.example.test", "Bath") | {"phone": "2"},
    _cust(7, 3, "C3", "c@x.example.test", None), _cust(8, 3, "C1", "late@x.example.test", "Cork"),
]
LINES = [
    _line(1, 1, "T1", "C1", "P1", "2024-02-01"), _line(2, 2, "T2", "C1", "P1", "2024-01-01", qty="2"), _line(3, 2, "T3", "C1", "P1", "2024-01-02", ret="1"),
    _line(4, 3, "T4", "C1", "P1", "2024-02-01", qty="3"), _line(5, 3, "T5", "C2", "P1", "2024-02-01"), _line(6, 3, "T1", "C1", "P1", "2024-02-01"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(_feed(spark, CUSTOMER_FEED, CUSTOMERS), _feed(spark, TRANSACTION_FEED, LINES), _feed(spark, DEAL_FEED, []))


@pytest.fixture(scope="module")
def wh(spark, feeds, tmp_path_factory):
    seeds = [spark.createDataFrame([], s).drop(s.fieldNames()[0], "created_at") for s in (DIM_PRODUCTS, DIM_DEALS)]
    return etl.run_etl(spark, feeds, f"{tmp_path_factory.mktemp('accounts')}/warehouse", *seeds, RUN_TS)


def test_versions_carry_the_sales_of_their_batches(wh, feeds):
    records = cleaning.clean_customers(feeds.customers, ["batch_no", "customer_id"])
    rows = accounts.customer_versions(wh, records).orderBy("customer_id", "version_no").collect()
    assert [(r.customer_id, r.version_no, r.from_batch, r.to_batch, r.city, r.sales, float(r.revenue)) for r in rows] == [
        ("C1", 1, 1, 1, "Avon", 1, 10.0), ("C1", 2, 2, 2, "Bath", 1, 20.0), ("C1", 3, 3, None, "Avon", 1, 30.0),
        ("C2", 1, 1, None, "Bath", 1, 10.0), ("C3", 1, 2, None, None, 0, 0.0),
    ]


def test_accounts_are_linked_over_any_number_of_emails(spark, wh):
    emails = [("C1", "x"), ("C3", "x"), ("C3", "x"), ("C2", ""), ("C1", ""), ("C3", None), (None, "x")]
    rows = accounts.accounts_by_person(wh, spark.createDataFrame(emails, "customer_id string, email string")).orderBy("customer_id").collect()
    assert [(r.customer_id, r.person_id, r.accounts, r.frequency, float(r.monetary)) for r in rows] == [
        ("C1", "C1", 2, 3, 60.0), ("C2", "C2", 1, 1, 10.0), ("C3", "C1", 2, 3, 60.0),
    ]


def test_chains_and_stars_of_texts_get_their_smallest_member(spark):
    chain = [(f"a{i:03d}", f"a{i + 1:03d}") for i in range(60)]
    star = [("b500", f"b{i:03d}") for i in range(100)]
    found = connected_components(spark.createDataFrame(chain + star + [("c", "c")], "u string, v string")).collect()
    assert {r.node: r.root for r in found} == {f"a{i:03d}": "a000" for i in range(61)} | {f"b{i:03d}": "b000" for i in [*range(100), 500]}
    assert len(found) == 162
    assert connected_components(spark.createDataFrame([], "u string, v string")).isEmpty()
