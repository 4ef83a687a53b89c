"""Batches that arrive later are added to a loaded warehouse, on made-up feeds."""

from __future__ import annotations

import glob
import os

import pytest
from test_warehouse_load import RUN_TS, _cust, _line

from cartlens.plans import etl
from cartlens.plans.incremental import SCHEMAS, load_new_batches
from cartlens.sources.feeds import Feeds, extract
from cartlens.sources.warehouse import DIM_DEALS, DIM_PRODUCTS, Warehouse

LINES = {
    "customers": [_cust(1, 1, "C1", "a@x.example.test", "Avon"), _cust(2, 2, "C1", "a@x.example.test", "Bath"), _cust(3, 2, "C2", "b@x.example.test", "Cork"),
                  _cust(4, 3, "C1", "a@x.example.test", "Bath")],
    "transactions": [_line(1, 1, "T1", "C1", "P1", "2024-02-28", qty="2"), _line(2, 1, "T2", "C1", "P2", "2024-03-02"), _line(3, 1, "T2", "C1", "P2", "2024-03-02"),
                     _line(4, 2, "T2", "C1", "P2", "2024-03-02", qty="5"), _line(5, 2, "T3", "C2", "P1", "2025-01-01", ret="1"),
                     _line(6, 3, "T4", "C1", "P1", "2025-06-01")],
    "deals": [{"feed_line": 1, "batch_no": 1, "deal_id": "D001", "deal_name": "Spring"}, {"feed_line": 2, "batch_no": 3, "deal_id": "D001", "deal_name": "Autumn"}],
}


@pytest.fixture
def feed(spark, tmp_path):
    """Delivers lines of a feed into a new file, or in place of an earlier one, and loads what is there."""
    paths = {name: f"{tmp_path}/feeds/{name}.parquet" for name in SCHEMAS}
    seeds = [spark.createDataFrame([], s).drop(s.fieldNames()[0], "created_at") for s in (DIM_PRODUCTS, DIM_DEALS)]

    def deliver(name, file, lines):
        columns = SCHEMAS[name].fieldNames()
        rows = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in lines], SCHEMAS[name])
        rows.coalesce(1).write.mode("overwrite").parquet(f"{paths[name]}/{file}")

    def load():
        report = load_new_batches(spark, paths, f"{tmp_path}/warehouse", *seeds, RUN_TS).collect()
        return {(r["feed"], r["batch_no"]): (r["status"], r["added_rows"], None if r["added_revenue"] is None else float(r["added_revenue"])) for r in report}

    def stored():
        return sorted(etl.fact_rows(Warehouse(spark, f"{tmp_path}/warehouse")).collect())

    def whole():
        rows = (extract(spark.createDataFrame([tuple(r.get(c) for c in s.fieldNames()) for r in LINES[n]], s), s) for n, s in SCHEMAS.items())
        return sorted(etl.fact_rows(etl.run_etl(spark, Feeds(*rows), f"{tmp_path}/whole", *seeds, RUN_TS)).collect())

    deliver.load, deliver.stored, deliver.whole, deliver.paths = load, stored, whole, paths
    return deliver


def batches(name, *numbers):
    return [r for r in LINES[name] if r["batch_no"] in numbers]


def test_only_new_batches_are_read_and_loaded(feed):
    for name in LINES:
        feed(name, "first", batches(name, 1, 2))
    first = feed.load()
    assert first == {
        ("customers", 1): ("new", 1, None), ("customers", 2): ("new", 1, None), ("deals", 1): ("new", 1, None),
        ("transactions", 1): ("new", 2, 30.0), ("transactions", 2): ("new", 1, 0.0),
    }
    # Old files lose their content but not their size and time of change, so reading one would fail.
    for file in glob.glob(f"{os.path.dirname(feed.paths['deals'])}/*/first/*.parquet"):
        state = os.stat(file)
        with open(file, "wb") as f:
            f.write(b"x" * state.st_size)
        os.utime(file, ns=(state.st_atime_ns, state.st_mtime_ns))
        os.path.exists(crc := f"{os.path.dirname(file)}/.{os.path.basename(file)}.crc") and os.truncate(crc, 0)
    for name in LINES:
        feed(name, "second", batches(name, 3))
    assert feed.load() == {k: ("unchanged", *v[1:]) for k, v in first.items()} | {
        ("customers", 3): ("new", 0, None), ("deals", 3): ("new", 0, None), ("transactions", 3): ("new", 1, 10.0)
    }
    assert feed.stored() == feed.whole()


def test_changed_batches_are_reported_and_stay_as_loaded(feed):
    for name in LINES:
        feed(name, "all", LINES[name])
    feed.load()
    before = feed.stored()
    # The same lines in another order and in two files are no change; a moved cell, a lost copy and a new line are.
    feed("customers", "all", batches("customers", 3, 2)[::-1])
    feed("customers", "rest", batches("customers", 1))
    feed("deals", "all", [{**LINES["deals"][0], "deal_name": None, "start_date": "Spring"}, LINES["deals"][1], {"feed_line": 9, "batch_no": 2, "deal_id": "D009"}])
    feed("transactions", "all", [r for r in LINES["transactions"] if r["feed_line"] != 3])
    status = {k: v[0] for k, v in feed.load().items()}
    assert {k for k, s in status.items() if s == "changed"} == {("deals", 1), ("deals", 2), ("transactions", 1)}
    assert set(status.values()) == {"changed", "unchanged"}
    assert feed.stored() == before
