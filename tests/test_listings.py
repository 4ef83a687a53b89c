"""Filters and pages of the listings, against the same rows selected in Python."""

from __future__ import annotations

import datetime as dt

import pytest
from cartlens.plans import jobs


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return jobs.warehouse(spark, sf001)


def test_approximate_quintiles_are_near_the_exact_ones(spark, sf001):
    buyers = jobs.rfm_base(spark, sf001).collect()
    rows = jobs.approx_rfm_quintiles(spark, sf001).collect()
    assert len(rows) == 12
    for r in rows:
        values = sorted(float(b[r.measure]) for b in buyers)
        below, upto = sum(v < r.value for v in values), sum(v <= r.value for v in values)
        assert r.value in values
        assert below <= (r.q / 5 + 0.01) * len(values) and upto >= (r.q / 5 - 0.01) * len(values)


def test_every_cleaned_line_gets_the_keys_of_its_ids(spark, sf001):
    rows = jobs.resolve_fact_keys(spark, sf001).collect()
    usable = jobs.clean_transactions(spark, sf001).where("product_id is not null")
    assert {r.transaction_id for r in rows} == {r.transaction_id for r in usable.select("transaction_id").collect()}
    for id_column, key in (("customer_id", "customer_key"), ("product_id", "product_key"), ("full_date", "date_key"), ("deal_id", "deal_key")):
        pairs = {(r[id_column], r[key]) for r in rows}
        assert len(pairs) == len({i for i, _ in pairs}) == len({k for _, k in pairs})
        assert all((i is None) == (k is None) for i, k in pairs)
