"""Facts stored by month and customer, their daily sums, and repeats found through Bloom filters, on made-up rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from test_warehouse_load import RUN_TS, _cust, _feed, _line

from cartlens.operators import dimensions, kpis, loaded_ids
from cartlens.plans import etl
from cartlens.sources import warehouse
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, Feeds
from cartlens.sources.warehouse import DIM_DEALS, DIM_PRODUCTS


def ids(spark, numbers):
    return spark.createDataFrame([(f"T{i:011d}",) for i in numbers], "transaction_id string")


def found(frame):
    return {int(r[0][1:]) for r in frame.collect()}


def test_repeats_are_found_and_few_new_ids_looked_up(spark):
    filters, loaded = spark.createDataFrame([], loaded_ids.ID_FILTERS), ids(spark, [])
    counts = []
    for begin, end in ((0, 9_000), (9_000, 12_000), (12_000, 40_000), (40_000, 40_010)):
        fresh = ids(spark, range(begin, end))
        filters = loaded_ids.with_new_ids(filters, fresh, loaded).checkpoint()
        loaded = loaded.union(fresh).checkpoint()
        counts.append(filters.agg(F.max("filters"), F.sum("ids")).first())
    assert [c[1] for c in counts] == [9_000, 12_000, 40_000, 40_010]
    assert counts[0][0] == counts[1][0] < counts[2][0] == counts[3][0]
    assert found(loaded_ids.repeated_ids(ids(spark, range(39_990, 60_000)), loaded, filters)) == set(range(39_990, 40_010))
    # Were all ids loaded that the filters can't rule out, they would be the ones looked up.
    new = ids(spark, range(50_000, 70_000))
    assert loaded_ids.repeated_ids(new, new, filters).count() < 0.02 * 20_000


def test_shared_marks_lose_no_row(spark):
    loaded, new = ids(spark, range(100)), ids(spark, range(90, 200))
    full = loaded_ids.id_filters(loaded, 1).withColumn("bits", F.lit(bytearray(b"\xff" * 4096)))
    assert found(loaded_ids.repeated_ids(new, loaded, full)) == set(range(90, 100))
    assert found(loaded_ids.repeated_ids(new, loaded, full.limit(0))) >= set(range(90, 100))
    assert loaded_ids.repeated_ids(ids(spark, []), loaded, full).isEmpty()


def load(spark, root, customers, lines):
    feeds = Feeds(_feed(spark, CUSTOMER_FEED, customers), _feed(spark, TRANSACTION_FEED, lines), _feed(spark, DEAL_FEED, []))
    seeds = [spark.createDataFrame([], s).drop(s.fieldNames()[0], "created_at") for s in (DIM_PRODUCTS, DIM_DEALS)]
    return etl.run_etl(spark, feeds, f"{root}/warehouse", *seeds, RUN_TS)


CUSTOMERS = [_cust(i, i, "C1", "a@x.example.test", "Avon") for i in (1, 2, 3)]
LINES = [
    _line(1, 1, "T1", "C1", "P1", "2024-02-29"), _line(2, 1, "T2", "C1", "P1", "2024-03-01"), _line(3, 1, "T3", "C1", "P2", "2024-04-01"),
    _line(4, 2, "T2", "C1", "P1", "2024-05-05"), _line(5, 2, "T4", "C1", "P1", "2024-03-31"), _line(6, 2, "T5", "C1", "P1", "2025-03-31"),
]


@pytest.fixture
def wh(spark, tmp_path):
    return load(spark, tmp_path, CUSTOMERS[:2], LINES)


def test_daily_sums_follow_late_and_repeated_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(etl, "MERGE_AFTER", 3)
    late = [_line(7, 3, "T6", "C1", "P1", "2024-03-01", qty="4"), _line(8, 3, "T7", "C1", "P1", "2024-03-01", ret="1"), _line(9, 3, "T1", "C1", "P1", "2024-02-29")]
    wh = load(spark, tmp_path, CUSTOMERS, LINES + late)
    assert wh.catalog.parts(warehouse.DAILY_SALES) == 1
    got, want = wh.daily_sales, dimensions.daily_sums(wh.fact_transactions)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    months = {(r.year, r.month): (float(r.revenue), r.orders) for r in kpis.monthly_revenue(wh).collect()}
    assert months == {(2024, 2): (10.0, 1), (2024, 3): (60.0, 3), (2024, 4): (10.0, 1), (2025, 3): (10.0, 1)}
    batches = {r.transaction_id: r.batch_no for r in wh.facts_by_batch().collect()}
    assert batches == {"T1": 1, "T2": 1, "T3": 1, "T4": 2, "T5": 2, "T6": 3, "T7": 3}


def test_slices_grow_with_a_month_of_a_load():
    assert [warehouse.slice_bits(n, 2) for n in (0, 3_999_999, 4_000_000, 10**9, 10**15)] == [0, 0, 1, 8, 12]
