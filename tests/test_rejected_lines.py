"""Rejected feed lines and loaded facts together are all lines of the feed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import cleaning
from cartlens.plans import jobs
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, Feeds
from test_warehouse_load import _cust, _feed, _line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_and_loaded_lines_are_all_lines(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rejected = jobs.rejected_feed_lines(spark, data)
    lines = jobs.feeds(spark, data)
    counts = {r["feed"]: r["count"] for r in rejected.groupBy("feed").count().collect()}
    assert counts["transactions"] + jobs.warehouse(spark, data).fact_transactions.count() == lines.transactions.count()
    kept = jobs.etl_row_counts(spark, data).where("feed = 'customers'").agg(F.sum("kept")).first()[0]
    assert counts["customers"] + kept == lines.customers.count()
    assert {r["reason"] for r in rejected.where("feed = 'transactions'").select("reason").distinct().collect()} == {
        "missing key", "unknown customer", "repeated", "missing product", "already loaded"
    }


def test_each_sale_is_read_once_and_lines_without_an_id_stay(spark, sf001):
    plan = jobs.rejected_feed_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert sum("ReadSchema: " in line and "transaction_id" in line for line in plan.splitlines()) == 1
    # Made-up lines: two without an id, a repeat within a batch, and a resent id.
    sales = [_line(1, 1, None, "C1", "P1", "2024-03-01"), _line(2, 1, None, "C1", "P1", "2024-03-01"), _line(3, 1, "T1", "C1", None, "2024-03-01"),
             _line(4, 1, "T1", "C1", "P1", "2024-03-01"), _line(5, 2, "T1", "C1", "P1", "2024-03-01"), _line(6, 3, "T1", "C1", "P1", "2024-03-01")]
    customers = [_cust(i, i, "C1", "a@x.example.test", "Avon") for i in (1, 2, 3)]
    feeds = Feeds(_feed(spark, CUSTOMER_FEED, customers), _feed(spark, TRANSACTION_FEED, sales), _feed(spark, DEAL_FEED, []))
    assert {r["feed_line"]: r["reason"] for r in cleaning.rejected_lines(feeds).where("feed = 'transactions'").collect()} == {
        1: "missing key", 2: "missing key", 3: "missing product", 4: "repeated", 6: "already loaded"
    }
