"""The streaming loads end equal to the batch load, also with batches in several files and after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cartlens.plans import jobs
from cartlens.streaming import jobs as streaming
from cartlens.streaming.ingest import CustomerStream, TransactionStream


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _landing(spark, data_dir: str, name: str) -> str:
    """The feed with every batch in two files, the later lines in the first of them."""
    folder = tempfile.mkdtemp(prefix="run-") + "/landing"
    rows = jobs.read_table(spark, data_dir, name)
    for b in (1, 2, 3):
        for part in (1, 0):
            half = F.col("feed_line") % 2 == part
            rows.where((F.col("batch_no") == b) & half).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def restarted(spark, sf001):
    source, folder = _landing(spark, sf001, "transaction_feed"), tempfile.mkdtemp(prefix="run-")

    def stream(**options):
        return TransactionStream(
            spark, source, jobs.feeds(spark, sf001), jobs.read_table(spark, sf001, "preload_products"),
            jobs.read_table(spark, sf001, "preload_deals"), folder, jobs.RUN_TS, **options,
        )

    first = stream(fail_after=1)
    with pytest.raises(Exception, match="stopped on request"):
        first.run()
    partial = first.facts().count()
    again = stream()
    again.run()
    return partial, again


def test_ingest_equals_batch_load(restarted, spark, sf001):
    partial, stream = restarted
    facts = stream.facts()
    assert 0 < partial < facts.count() == facts.select("transaction_id").distinct().count()
    _same(facts, jobs.etl.fact_rows(jobs.warehouse(spark, sf001)))


def test_totals_equal_batch_reports(restarted, spark, sf001):
    _, stream = restarted
    _same(stream.monthly_revenue(), jobs.monthly_revenue(spark, sf001))
    _same(stream.rfm_base(), jobs.rfm_base(spark, sf001))


def test_replaying_everything_changes_nothing(restarted):
    _, stream = restarted
    before = stream.facts().count()
    stream.run()
    assert stream.facts().count() == before


def test_customer_upserts_survive_restart(spark, sf001):
    source, folder = _landing(spark, sf001, "customer_feed"), tempfile.mkdtemp(prefix="run-")
    with pytest.raises(Exception, match="stopped on request"):
        CustomerStream(spark, source, folder, jobs.RUN_TS, fail_after=2).run()
    again = CustomerStream(spark, source, folder, jobs.RUN_TS)
    again.run()
    _same(again.dimension(), jobs.upsert_customers(spark, sf001))


def test_feed_table_is_a_source(spark, sf001):
    _same(streaming.streaming_customer_upsert(spark, sf001), jobs.upsert_customers(spark, sf001))


def test_files_in_any_order_make_one_load_per_batch(spark, sf001):
    folder, feed = tempfile.mkdtemp(prefix="run-"), jobs.read_table(spark, sf001, "customer_feed")
    for i, (b, part) in enumerate([(3, 0), (1, 1), (2, 0), (1, 0), (3, 1), (2, 1)]):
        feed.where((F.col("batch_no") == b) & (F.col("feed_line") % 2 == part)).coalesce(1).write.parquet(f"{folder}/{i}")
    stream = CustomerStream(spark, f"{folder}/*", tempfile.mkdtemp(prefix="run-"), jobs.RUN_TS, files_per_trigger=1)
    stream.run()
    assert len([label for label in stream.warehouse().catalog.committed_labels() if label.startswith("loaded")]) == 3
    _same(stream.dimension(), jobs.upsert_customers(spark, sf001))


def test_lines_are_loaded_from_their_files_without_a_copy(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-") + "/new files"
    jobs.read_table(spark, sf001, "customer_feed").repartition(2).write.parquet(folder)
    stream = CustomerStream(spark, folder, tempfile.mkdtemp(prefix="run-"), jobs.RUN_TS)
    stream.run()
    _same(stream.dimension(), jobs.upsert_customers(spark, sf001))
    assert stream.warehouse().catalog.tables() == ["arrived_files", "dim_customers"]
    with pytest.raises(FileNotFoundError, match="batch 1"):
        stream._lines([f"file://{folder}/gone.parquet"], 1)
