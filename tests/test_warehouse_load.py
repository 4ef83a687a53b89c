"""The batch-by-batch load and the reports on a tiny made-up extract."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cartlens.operators import constraints, kpis, rfm
from cartlens.plans import etl
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, Feeds, extract
from cartlens.sources.warehouse import DIM_DEALS, DIM_PRODUCTS, Warehouse

RUN_TS = dt.datetime(2026, 7, 1)
AS_OF = dt.date(2026, 7, 1)


def _feed(spark, schema, rows):
    cols = [f.name for f in schema.fields]
    return extract(spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema), schema)


def _cust(line, batch, cid, email, city, signup="2024-01-01", first="ann", last="lee"):
    return {"feed_line": line, "batch_no": batch, "customer_id": cid, "first_name": first, "last_name": last,
            "email": email, "city": city, "signup_date": signup, "segment": "premium"}


def _line(line, batch, tid, cid, pid, date, qty="1", price="10.00", ret="0", deal=None):
    return {"feed_line": line, "batch_no": batch, "transaction_id": tid, "customer_id": cid, "product_id": pid,
            "product_name": f"name {pid}", "category": "Office", "quantity": qty, "unit_price": price,
            "discount": "0", "transaction_date": date, "deal_id": deal, "return_flag": ret}


@pytest.fixture(scope="module")
def tiny(spark):
    # Made-up customers, sales and deals for the test.
    customers = _feed(spark, CUSTOMER_FEED, [
        _cust(1, 1, "C1", "a@x.example.test", "Avon"),
        _cust(2, 1, "C2", "b@x.example.test", "Bath", signup="2026-06-20"),
        _cust(3, 1, "C3", "c@x.example.test", "Cork"),
        _cust(4, 1, "C4", "d@x.example.test", "Dover", last="x" * 120),
        _cust(5, 2, "C1", "new@x.example.test", "Elsewhere"),
        _cust(6, 2, "C2", "b@x.example.test", "Bath"),
    ])
    transactions = _feed(spark, TRANSACTION_FEED, [
        _line(1, 1, "T1", "C1", "P1", "2024-02-28", qty="2"),
        _line(2, 1, "T2", "C2", "P2", "2024-03-02", deal="D001"),
        _line(3, 1, "T3", "C1", None, "2024-03-01"),
        _line(4, 2, "T1", "C1", "P1", "2026-06-15", qty="9"),
        _line(5, 2, "T4", "C1", "P1", "2026-06-15"),
        _line(6, 2, "T5", "C2", "P2", "2026-06-10", ret="1"),
    ])
    deals = _feed(spark, DEAL_FEED, [
        {"feed_line": 1, "batch_no": 1, "deal_id": "D001", "deal_name": " Spring ", "discount_percent": "10"},
        {"feed_line": 2, "batch_no": 2, "deal_id": "D001", "deal_name": "Spring Plus", "discount_percent": "12.5"},
    ])
    products = spark.createDataFrame([("P0", "seed", "Office", 5.0)], "product_id string, product_name string, category string, unit_price double")
    seeds = spark.createDataFrame([], DIM_DEALS).drop("deal_key", "created_at")
    root = tempfile.mkdtemp(prefix="run-")
    wh = etl.run_etl(spark, Feeds(customers, transactions, deals), root, products, seeds, RUN_TS)
    return wh, Feeds(customers, transactions, deals), products, seeds, root


def test_known_customer_updates_email_only(tiny):
    wh = tiny[0]
    c1 = wh.dim_customers.filter(F.col("customer_id") == "C1").first()
    assert (c1.customer_key, c1.email, c1.city) == (1, "new@x.example.test", "Avon")
    assert [r.customer_key for r in wh.dim_customers.orderBy("customer_key").collect()] == [1, 2, 3, 4]


def test_resent_transaction_keeps_first_values_and_null_product_is_dropped(tiny):
    wh = tiny[0]
    facts = {r.transaction_id: r for r in etl.fact_rows(wh).collect()}
    assert sorted(facts) == ["T1", "T2", "T4", "T5"]
    assert facts["T1"].quantity == 2


def test_calendar_keeps_gaps_between_batches(tiny):
    wh = tiny[0]
    dates = [r.full_date for r in wh.dim_dates.orderBy("date_key").collect()]
    assert dates[:4] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert dt.date(2025, 1, 1) not in dates
    last = wh.dim_dates.filter(F.col("full_date") == dt.date(2024, 3, 2)).first()
    assert (last.day_of_week, last.is_weekend, last.day_name, last.month_name) == (5, True, "Saturday", "March")


def test_products_and_deals(tiny):
    wh = tiny[0]
    prods = {r.product_id: r.product_key for r in wh.dim_products.collect()}
    assert prods == {"P0": 1, "P1": 2, "P2": 3}
    deal = wh.dim_deals.first()
    assert (deal.deal_name, float(deal.discount_percent)) == ("Spring Plus", 12.5)


def test_reloading_changes_nothing(spark, tiny):
    wh, feeds, products, seeds, root = tiny
    before = sorted(etl.fact_rows(wh).collect())
    again = etl.run_etl(spark, feeds, root, products, seeds, RUN_TS)
    assert sorted(etl.fact_rows(again).collect()) == before
    etl.load_batch(again, feeds, 2, 99, RUN_TS, label="batch-2-again")
    assert sorted(etl.fact_rows(Warehouse(spark, root)).collect()) == before


def test_churn_rates_follow_each_definition(tiny):
    wh = tiny[0]
    life = kpis.kpis_lifetime(wh, AS_OF).first()
    dash = kpis.dashboard_kpis(wh, AS_OF).first()
    # C1 bought recently, C2 lapsed (its recent line is a return), C3 and C4 never bought.
    assert (life.active_customers, life.churned_customers, life.churn_rate, life.retention_rate) == (2, 1, 50.0, 50.0)
    assert (dash.active_customers, dash.churned_customers, dash.churn_rate, dash.retention_rate) == (1, 1, 25.0, 75.0)
    assert dash.new_customers_30d == 1
    assert life.total_orders == 4 and dash.total_orders == 3 and life.total_returns == 1


def test_empty_warehouse_rates(spark):
    empty = Feeds(
        spark.createDataFrame([], CUSTOMER_FEED), spark.createDataFrame([], TRANSACTION_FEED),
        spark.createDataFrame([], DEAL_FEED),
    )
    products = spark.createDataFrame([], DIM_PRODUCTS).drop("product_key", "created_at")
    deals = spark.createDataFrame([], DIM_DEALS).drop("deal_key", "created_at")
    wh = etl.run_etl(spark, empty, tempfile.mkdtemp(prefix="run-"), products, deals, RUN_TS)
    life = kpis.kpis_lifetime(wh, AS_OF).first()
    dash = kpis.dashboard_kpis(wh, AS_OF).first()
    assert (life.retention_rate, dash.retention_rate, float(life.total_revenue), float(dash.avg_order_value)) == (0.0, 100.0, 0.0, 0.0)
    assert rfm.rfm_scores(wh, AS_OF).count() == 0
    assert rfm.class_balance(rfm.churn_labels(wh, AS_OF)).first().asDict() == {"total": 0, "churned": 0, "retained": 0}


def test_constraints_flag_only_the_long_name(tiny):
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in constraints.check_constraints(tiny[0]).collect()}
    assert got[("dim_customers", "last_name", "max_length")] == 1
    assert sum(v for k, v in got.items() if k != ("dim_customers", "last_name", "max_length")) == 0
    assert got[("fact_transactions", "deal_key", "foreign_key")] == 0


def test_rfm_scores_and_recency(tiny):
    wh = tiny[0]
    rows = {r.customer_id: r for r in rfm.rfm_scores(wh, AS_OF).collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"].recency_days == 16 and rows["C1"].frequency == 2
    assert rows["C2"].customer_name == "Ann Lee"


def test_scoring_features_cover_non_buyers(tiny):
    wh = tiny[0]
    got = {r.customer_id: (r.recency, r.frequency, float(r.monetary), r.deal_count) for r in rfm.scoring_features(wh, AS_OF).collect()}
    assert got["C3"] == (365, 0, 0.0, 0)
    assert got["C2"][3] == 1
